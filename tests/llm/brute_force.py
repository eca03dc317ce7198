"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import xxhash


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def fingerprint(text: str | None) -> int:
    tokens = words(text)
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes: set[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(members) for node, members in components.items()}


def find_close_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def top_k(
    queries: list[tuple[int, list]], candidates: list[tuple[int, list]], k: int
) -> list[dict]:
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            rows.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return rows


def sainte_lague(votes: list[int], n_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(n_seats):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    return seats


def mix_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def kneser_ney(counts: Counter, ngram: tuple, vocab_size: int) -> float:
    """Return the interpolated probability of the last symbol of ``ngram``, given n-gram counts of the same order."""
    if not ngram:
        return 1 / vocab_size
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:], vocab_size
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[dict]:
    counts = defaultdict(
        int, Counter(token for text in train_texts for token in [*words(text), None])
    )
    total = sum(counts.values())
    vocab_size = len(counts)
    return [
        {
            "n_tokens": len(tokens := [*words(text), None]),
            "n_known": sum(counts[token] > 0 for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + vocab_size + 1))
                for token in tokens
            ),
        }
        for text in texts
    ]

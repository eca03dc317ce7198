"""Licence detection by sentence matching (German et al., 2010), using built-in Spark functions and no shuffle.

Each text is split into sentences. Licence-related sentences are normalised and mapped to known sentence ids, and the
id sequence is then rewritten by the ordered rules in ``license_rules``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewarden.functions.expressions import any_of, constant, aliased_columns, text
from scorewarden.llm.corpus import TEXT
from scorewarden.llm.license_rules import (
    KEYWORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    USAGE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"
# Licence headers are wrapped, so a single newline is not a sentence boundary. A line with only comment markers is.
SENTENCE_END_PATTERN = r"""[.!?](?<!\b(?:v|ver|inc|ltd)\.)["')]?\s|\n[ \t\r*#/;-]*\n"""
# An "all rights reserved" copyright header before a licence is boilerplate and does not restrict the grant.
COPYRIGHT_HEADER_PATTERN = "(?:(?:<copyright>)+<rights_reserved>)?"
RESULT_COLUMNS = ("licenses", "usage", "sentence_ids")


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Scan each row's full text and add ``licenses``, ``usage`` and ``sentence_ids``.

    ``licenses`` lists distinct SPDX identifiers in order of appearance. ``usage`` is their most restrictive usage
    category, or ``unstated``. ``sentence_ids`` lists the supporting matches; an unrecognised licence-related sentence
    appears as ``unknown`` and prevents rules from matching across it. If two rules match the same sentences, the
    earlier rule takes precedence. Null or empty text yields empty arrays, and duplicate rows get identical results.
    """
    lowercased = docs.drop(*RESULT_COLUMNS).select(
        F.struct("*").alias("document"), *aliased_columns(lowered=f"lower({TEXT})")
    )
    sentences_expr = f"filter(split(lowered, {text(SENTENCE_END_PATTERN)}), sentence -> {_has_keyword('sentence')})"
    ids_expr = f"flatten(transform(transform({sentences_expr}, raw -> {_normalize_text('raw')}), s -> {_match_sentence_ids('s')}))"
    guarded_ids_expr = f"IF({_has_keyword('lowered')}, {ids_expr}, array())"
    with_sentence_ids = lowercased.select(
        "document", *aliased_columns(sentence_ids=guarded_ids_expr)
    )
    with_licenses = with_sentence_ids.select(
        "*", _match_licenses(rules).alias("licenses")
    )

    usage_rank_map = constant(
        {rule.license: USAGE_CATEGORIES.index(rule.usage) for rule in rules},
        "map<string, int>",
    )
    usage_expr = f"{constant(USAGE_CATEGORIES, 'array<string>')}[array_max(transform(licenses, name -> {usage_rank_map}[name]))]"
    with_usage = with_licenses.select(
        "*", *aliased_columns(usage=f"coalesce({usage_expr}, 'unstated')")
    )
    return with_usage.select("document.*", *RESULT_COLUMNS)


def _has_keyword(lowercase_expr: str) -> str:
    return any_of(
        f"contains({lowercase_expr}, {text(keyword)})" for keyword in KEYWORDS
    )


def _normalize_text(lowercase_expr: str) -> str:
    standardized = (
        f"replace(replace({lowercase_expr}, 'licenc', 'licens'), '©', ' copyright ')"
    )
    dots_removed = rf"regexp_replace({standardized}, r'(?<![0-9])\.|\.(?![0-9])', ' ')"
    return f"trim(regexp_replace({dots_removed}, '[^a-z0-9.+]+', ' '))"


def _match_sentence_ids(sentence_expr: str) -> str:
    """Build a SQL expression for the ids of the patterns that match a sentence, ordered by position.

    Clauses and headings can run together, so one sentence may match several patterns.
    """
    position_structs = ", ".join(
        f"struct(regexp_instr({sentence_expr}, {text(pattern)}) AS place, {text(name)} AS name)"
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    # The unknown sentinel sorts last and is kept only if no pattern matched.
    matches = f"sort_array(filter(array({position_structs}, struct({2**31 - 1} AS place, '{UNKNOWN}' AS name)), x -> x.place > 0))"
    return f"filter({matches}.name, (name, i) -> i = 0 OR name != '{UNKNOWN}')"


def _match_licenses(rules: Sequence[LicenseRule]) -> Column:
    """Encode sentence ids as ``<a><b>``, replace matches with ``[name]`` in rule order, and extract the names."""
    sequence = F.expr("concat('<', array_join(sentence_ids, '><'), '>')")
    for rule in rules:
        pattern_parts = (
            f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        sequence = F.regexp_replace(
            sequence,
            COPYRIGHT_HEADER_PATTERN + "".join(pattern_parts),
            f"[{rule.license}]",
        )
    license_ids = F.array_distinct(
        F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"))
    )
    return F.when(
        F.expr(f"exists(sentence_ids, name -> name != '{UNKNOWN}')"), license_ids
    ).otherwise(F.array())

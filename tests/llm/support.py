"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewarden.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": ("ka", "ri", "tun", "vek", "sol", "mor", "ja", "the", "ing"),
    "south": ("la", "do", "que", "ción", "ñe", "os", "bu", "es", "gua"),
    "east": ("ни", "ко", "ва", "ст", "ер", "мы", "по", "ль", "же"),
}
# Names that collide with the operators' output and intermediate columns, plus case variants and names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "Score",
        "key",
        "document",
        "size",
        "rank",
        "count",
        "block",
        "slot",
        "word",
        "origin",
        "weight",
        "good",
    ),
    *(
        "priority",
        "fingerprint",
        "_fields",
        "lowered",
        "usage",
        "carried",
        "trains",
        "cell",
        "place",
        "a.b",
        "s",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÄÖ İ ß\u00a0glued\u2003together\x1c\x85",
    "12 345 !!!",
    "🙂 é \x00 漢字かな <|endoftext|>",
    "it's   they'll\n\n\n  DON'T  ",
)


def generate_text(language: str, n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling omitted ``lang`` and ``source`` values with null."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("kept").alias(name) for name in CONFLICTING_COLUMNS))


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if node in plan
    ]

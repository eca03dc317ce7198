"""Test SQL literals, rounding, fingerprints and strict JSON validation."""

import math

import pytest

from scorewarden.functions.documents import is_valid_json
from scorewarden.functions.expressions import (
    constant,
    double,
    format_fixed_point,
    aliased_columns,
    text,
)
from scorewarden.functions.hashing import (
    combine_fingerprints,
    content_fingerprint,
    fingerprint_sums,
    is_hex_digest,
)
from scorewarden.session import create_local_df


def test_literals_preserve_exact_values(spark):
    special_chars = 'it\'s \\ ${spark.master} %_ "é" \n\\n'
    numbers = [0.1, -1e-300, 5e-324, math.inf, -math.inf]
    row = (
        spark.range(1)
        .selectExpr(
            text(special_chars),
            constant([special_chars], "array<string>"),
            *map(double, numbers),
        )
        .first()
    )
    assert list(row) == [special_chars, [special_chars], *numbers]


@pytest.mark.parametrize("digits", [1, 2, 3, 4])
def test_fixed_point_rounds_the_exact_binary_value(spark, digits):
    values = [half_steps / (2 * 10**digits) for half_steps in range(-2100, 2100)] + [
        1234567.25,
        1e-9,
        99.95,
    ]
    formatted_df = create_local_df(
        spark, [(value,) for value in values], "x double"
    ).selectExpr(format_fixed_point("x", digits))
    assert [row[0] for row in formatted_df.collect()] == [
        f"{value:.{digits}f}" for value in values
    ]


def test_fingerprints_distinguish_multisets(spark):
    base = [(1.0, 2.0), (3.0, None), (0.0, math.nan)]
    datasets = {
        "base": base,
        "reordered, with a negative zero": [(-0.0, math.nan), *base[:2]],
        "a pair of copies more": [*base, base[0], base[0]],
        "swapped between rows": [(3.0, 2.0), (1.0, None), base[2]],
        "swapped between columns": [(2.0, 1.0), *base[1:]],
        "null moved": [base[0], (None, 3.0), base[2]],
        "null for NaN": [*base[:2], (0.0, None)],
    }
    rows = [(name, *row) for name in datasets for row in datasets[name]]
    groups = (
        create_local_df(spark, rows, "name string, a double, b double")
        .repartition(3)
        .groupBy("name")
    )
    fingerprints = dict(
        groups.agg(
            *aliased_columns(fingerprint=content_fingerprint(["a", "b"]))
        ).collect()
    )
    assert fingerprints.pop("reordered, with a negative zero") == fingerprints["base"]
    assert len(set(fingerprints.values())) == len(fingerprints)


@pytest.mark.parametrize("n_rows", [0, 50])
def test_combined_partial_fingerprints_match_full_fingerprint(spark, n_rows):
    df = spark.range(n_rows)
    partials = (
        df.groupBy(df.id % 3)
        .agg(*aliased_columns(sums=fingerprint_sums(["id"])))
        .collect()
    )
    assert (
        combine_fingerprints(row.sums for row in partials)
        == df.selectExpr(content_fingerprint(["id"])).first()[0]
    )


def test_hex_digest_requires_exactly_64_lowercase_hex_digits(spark):
    values = ["a" * 64, "A" * 64, "a" * 63, "a" * 64 + "\n", None]
    actual = (
        create_local_df(spark, [(value,) for value in values], "x string")
        .selectExpr(is_hex_digest("x"))
        .collect()
    )
    assert [row[0] for row in actual] == [True, False, False, False, None]


def test_is_valid_json_accepts_only_strict_json(spark):
    valid = [
        '{"a": 1}',
        ' [1, {"b": null}]\n',
        "null",
        "3e2",
        '"text"',
        "{}",
        '{"a": 1, "a": 2}',
        '{"a": "\\u00e9"}',
    ]
    # Synthetic, deliberately malformed JSON.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid += [
        '{"a": "\\x"}',
        '{"a": "line\nbreak"}',
        '{"a": {"b": tru}}',
        "{a: 1}",
        '{"a": [1}}',
        "[1,]",
        " ",
        None,
    ]
    invalid += [
        '{}],"x":[1',
        '1,2],"values":[3',
        '{},"x":1',
        '1],"envelope_end":true}',
        '1,"envelope_end":true}',
    ]
    bodies_df = create_local_df(spark, zip(valid + invalid), "body string")
    actual = dict(bodies_df.selectExpr("body", is_valid_json("body")).collect())
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)

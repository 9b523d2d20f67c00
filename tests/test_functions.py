import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from stopboard.functions import json as json_sql
from stopboard.functions import names, text, times
from stopboard.functions.quoting import identifier, literal
from tests.rows import frame, values


def evaluate(spark, sql_expr, inputs):
    df = frame(spark, "place INT, text STRING", list(enumerate(inputs)))
    return [
        row[1]
        for row in sorted(
            df.selectExpr("place", sql_expr).collect(), key=lambda row: row[0]
        )
    ]


@pytest.mark.parametrize(
    "value",
    [
        "",
        "it's",
        "a\\",
        "\\'",
        "${env:HOME}",
        "\\${x}",
        "`",
        "line\nbreak",
        "🚲",
        r"A",
        r"\%\_",
    ],
)
def test_literal_round_trips_special_characters(spark, value):
    df = spark.sql(f"SELECT {literal(value)}")
    assert values(df) == [value]


def test_identifier_escapes_backticks(spark):
    assert spark.sql(f"SELECT 1 AS {identifier('a`b c')}").columns == ["a`b c"]


def test_time_differences_truncate_towards_zero_and_ignore_session_timezone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    df = frame(
        spark,
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [
            (dst_gap_time, dst_gap_time + timedelta(seconds=s))
            for s in (-1.9995, 3600.9)
        ],
    )
    result_df = df.select(
        times.seconds_between("a", "b").alias("s"),
        times.milliseconds_between("a", "b").alias("ms"),
    )
    assert values(result_df) == [(-1, -1999), (3600, 3600900)]


def test_period_start_floors_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 15),
        datetime(2025, 3, 9, 2, 44, 59),
    ]
    result_df = frame(spark, "t TIMESTAMP_NTZ", [(t,) for t in timestamps]).select(
        times.period_start("t", 900).alias("start")
    )
    assert values(result_df) == [
        datetime(1969, 12, 31, 23, 45),
        datetime(2025, 3, 9, 2, 15),
        datetime(2025, 3, 9, 2, 30),
    ]


def test_format_iso_matches_python_isoformat(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, micros) for micros in (0, 1, 120000)]
    df = frame(spark, "t TIMESTAMP_NTZ", [(t,) for t in timestamps])
    result_df = df.select(
        times.format_iso("t", zero_fraction=False).alias("short"),
        times.format_iso("t").alias("long"),
    )
    assert values(result_df) == [
        (t.isoformat(), t.isoformat(timespec="microseconds")) for t in timestamps
    ]


def test_date_pattern_accepts_only_valid_dates(spark):
    def is_valid_date(date_str):
        try:
            return bool(date.fromisoformat(date_str))
        except ValueError:
            return False

    dates = [
        f"{year:04}-{month:02}-{day:02}"
        for year in (0, 1900, 2000, 2024, 2025)
        for month in range(14)
        for day in range(33)
    ]
    actual = evaluate(
        spark,
        f"concat(text, 'T08:00:00') RLIKE {literal(times.PLAIN_DATE_TIME)}",
        dates,
    )
    assert actual == [is_valid_date(date_str) for date_str in dates]


def test_parse_requires_exactly_one_json_value(spark):
    valid = ["{}", ' {"a": [1, "]"]}\n', "null", '"text"', "2.0"]
    # Deliberately malformed inputs.
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}]",
        "{}] x",
        "{},{}",
        "{}{}",
        "1 2",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        '{"a": 1',
        '{"a": 1.0.0}',
    ]
    assert evaluate(
        spark, f"{json_sql.parse('text')} IS NOT NULL", valid + invalid
    ) == [True] * len(valid) + [False] * len(invalid)


def test_infers_numeric_type_from_literal_syntax(spark):
    expected = {
        "2": "long",
        "-9223372036854775808": "long",
        "9223372036854775808": "decimal",
        "100000000000000000000000": "decimal",
        "2.0": "double",
        "-0.00": "double",
        "2.50": "double",
        "2e0": "double",
        "2.0E+3": "double",
        "100000000000000000000000.0": "double",
        '"2.0"': "string",
    }
    actual = evaluate(
        spark,
        json_sql.infer_type(json_sql.get_field(json_sql.parse("text"), ["a"])),
        [f'{{"a": {n} }}' for n in expected],
    )
    assert actual == list(expected.values())


def test_marking_float_literals_preserves_strings(spark):
    document = {
        "1.0,": 'a \\" 2.0, b',
        "list": [1.0, 2.5, 1e22, {"x": -3.0}],
        "long": "3.0]" * 50_000,
    }
    [actual] = evaluate(
        spark, f"to_json({json_sql.parse('text')})", [json.dumps(document)]
    )
    assert json.dumps(json.loads(actual), sort_keys=True) == json.dumps(
        document, sort_keys=True
    )


@pytest.mark.parametrize(
    "key", ["", "a.b", "a b", "[0]", "it's", 'say "hi"', "'\"", "${x}", "\\", "?"]
)
def test_reads_json_keys_with_special_characters(spark, key):
    document = json.dumps({key: {key: 7}})
    assert evaluate(
        spark, json_sql.scalar(json_sql.parse("text"), [key, key], "long"), [document]
    ) == [7]


def test_conform_to_type_does_not_coerce_mismatched_values(spark):
    schema = StructType.fromDDL(
        "n BIGINT, x DOUBLE, s STRING, tags ARRAY<BIGINT>, open MAP<STRING, BOOLEAN>"
    )
    documents = [
        '{"n": 1, "x": 2, "s": "a", "tags": [1, "2"], "open": {"a": true, "b": 1}}',
        '{"n": 1.0, "x": "2", "s": 3, "N": 1}',
        "[]",
    ]
    actual = evaluate(
        spark, json_sql.conform_to_type(json_sql.parse("text"), (), schema), documents
    )
    assert actual == [
        (1, 2.0, "a", [1, None], {"a": True, "b": None}),
        (None,) * 5,
        None,
    ]


def test_conform_to_type_rejects_non_json_types():
    with pytest.raises(TypeError, match="binary"):
        json_sql.conform_to_type("value", (), BinaryType())


@pytest.mark.parametrize(
    ("keys", "name"),
    [
        (["line", "transportMode"], "line__transport_mode"),
        (["gate no."], "gate_no_"),
        (["spårläge"], "sp_rl_ge"),
        (["line", "ID"], "line__id"),
        (["a1BCd"], "a1_bcd"),
        (["🚲İ"], "__"),
    ],
)
def test_column_names_match_between_python_and_spark(spark, keys, name):
    assert names.column_name(keys) == name
    assert values(
        frame(spark, "path ARRAY<STRING>", [(keys,)]).select(
            names.qualified_name("path").alias("name")
        )
    ) == [name]


def test_normalizes_to_nfc_and_collapses_only_ascii_whitespace(spark):
    df = frame(spark, "text STRING", [(" Södra\t\n torget  ",), (None,)])
    assert values(
        df.select(
            text.normalize_whitespace(text.normalize_nfc(F.col("text"))).alias("clean")
        )
    ) == [
        None,
        "Södra torget ",
    ]

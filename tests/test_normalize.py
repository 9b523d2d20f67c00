import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from stopboard.operators import census, normalize
from stopboard.operators.columns import (
    resolve_target_columns,
    declared_columns,
    cast_columns,
)
from stopboard.operators.execution import cached
from stopboard.operators.normalize import NormalizationRules
from stopboard.operators.queries import split_child_tables
from stopboard.plans import loading, queries
from stopboard.sources import landed
from stopboard.storage.store import STAGING
from tests import odd_tables
from tests.rows import START, frame, get_physical_plan, create_records_df, values

KEYS = st.sampled_from(
    ["a", "A", "b", "aB", "a_b", "value", "a/b", "[]", "é", '"', "1", "", "${x}`"]
)
SCALARS = st.sampled_from(
    [
        None,
        True,
        0,
        7,
        2**63 - 1,
        2**63,
        2.0,
        0.5,
        1e30,
        "",
        "7",
        "a: \\",
        "2025-03-09T02:30:00",
        "2025-02-30T02:30:00",
    ]
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(KEYS, inner, max_size=3),
    max_leaves=6,
)
BATCHES = st.lists(st.dictionaries(KEYS, VALUES, max_size=3), min_size=12, max_size=12)
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def normalize_to_tables(df, rules=NormalizationRules(), stored=None):
    layout = normalize.infer_layout(df, rules)
    return normalize.normalize(
        normalize.parse_records(df, layout), layout, "t", lambda table: stored or {}
    )


def walk(value, path=""):
    children = (
        value.items()
        if isinstance(value, dict)
        else [("[]", item) for item in value] if isinstance(value, list) else []
    )
    for key, child in children:
        yield f"{path}/{key}", child
        yield from walk(child, f"{path}/{key}")


def json_type(value):
    if type(value) is int:
        return "long" if -(2**63) <= value < 2**63 else "decimal"
    return {
        dict: "object",
        list: "array",
        bool: "boolean",
        str: "string",
        float: "double",
        type(None): "null",
    }[type(value)]


@hypothesis_settings
@given(BATCHES)
def test_inferred_schema_matches_python_reference(spark, batch):
    record_fields = [
        [(path, json_type(value)) for path, value in walk(document)]
        for document in batch
    ]
    n_values = Counter(field for fields in record_fields for field in fields)
    n_records = Counter(field for fields in record_fields for field in set(fields))
    assert values(census.infer_schema(create_records_df(spark, *batch))) == sorted(
        (*field, n, n_records[field]) for field, n in n_values.items()
    )


@hypothesis_settings
@given(BATCHES)
def test_every_scalar_is_stored_exactly_once_unless_record_is_quarantined(spark, batch):
    df = create_records_df(spark, *batch)
    layout = normalize.infer_layout(
        df, NormalizationRules(widen_longs=False, type_timestamps=False)
    )
    parsed_df = normalize.parse_records(df, layout)
    quarantined_ids = set(
        values(normalize.get_colliding_records(parsed_df), "int(_row_id)")
    )
    stored = Counter(
        repr(int(value) if isinstance(value, Decimal) else value)
        for table in normalize.normalize(parsed_df, layout, "t").values()
        for row in table.drop(*loading.LINEAGE_COLUMNS).collect()
        for value in row
        if value is not None
    )
    loaded = (
        value
        for n, document in enumerate(batch)
        if n not in quarantined_ids
        for _, value in walk(document)
    )
    assert stored == Counter(
        repr(value)
        for value in loaded
        if json_type(value) not in ("null", "object", "array")
    )


def test_shapes_distinguish_value_types_under_the_same_key(spark):
    escaped_timestamp = '"\\u0032025-03-09T02:30:00"'
    json_values = [
        "[1]",
        "[]",
        '["1"]',
        "9223372036854775807",
        "9223372036854775808",
        escaped_timestamp,
        '"\\u0032"',
        '"2025-03-09T02:30:00Z"',
    ]
    shapes_df = census.explode_shapes(
        create_records_df(spark, *(f'{{"a":{text}}}' for text in json_values))
    ).where("size(path) > 0")
    expected = [
        "array",
        "long",
        "empty",
        "array",
        "string",
        "long",
        "decimal",
        "timestamp_ntz",
        "string",
        "timestamp",
    ]
    assert values(shapes_df, "kind", "n_records") == sorted(
        (kind, 1) for kind in expected
    )


def test_schema_inference_has_no_depth_limit(spark):
    assert (
        census.infer_schema(
            create_records_df(spark, '{"a":' * 200 + "1" + "}" * 200)
        ).count()
        == 200
    )


def test_open_path_is_stored_as_single_variant_column(spark):
    df = create_records_df(
        spark,
        *({"id": n, "by": {"stop": {f"key{n}": [n]}}} for n in range(2)),
        {"by": {"stop": 5}},
    )
    [flat_df] = normalize_to_tables(
        df, NormalizationRules(open_paths=[("by", "stop")])
    ).values()
    assert flat_df.drop(*loading.LINEAGE_COLUMNS).dtypes == [
        ("by__stop", "variant"),
        ("id", "bigint"),
    ]
    assert values(flat_df, "to_json(by__stop)") == ["5", '{"key0":[0]}', '{"key1":[1]}']


def test_layout_includes_only_requested_paths(spark):
    layout = normalize.infer_layout(
        create_records_df(spark, {f"key{n}": n for n in range(500)}),
        NormalizationRules(),
        only=[("key7",)],
    )
    assert [field.keys for field in layout.fields[""]] == [(), ("key7",)]


def test_large_integers_are_inferred_as_decimal_without_precision_loss(spark):
    df = create_records_df(
        spark,
        {"n": 10**38 - 1},
        {"n": -(10**38) - 1, "alone": 10**50 + 1},
        {"n": "1" * 40},
    )
    assert values(census.infer_schema(df), "path", "json_type", "n_values") == [
        ("/alone", "decimal", 1),
        ("/n", "decimal", 2),
        ("/n", "string", 1),
    ]
    flat_df = normalize_to_tables(df)["t"]
    assert values(flat_df, "n", "n__as_digits", "n__as_string", "alone__as_digits") == [
        (None, None, "1" * 40, None),
        (None, str(-(10**38) - 1), None, str(10**50 + 1)),
        (Decimal(10**38 - 1), None, None, None),
    ]
    assert values(
        loading.describe_columns(flat_df, loading.ROOT_LINEAGE),
        "column_name",
        "data_type",
        "n_values",
    ) == [
        ("alone", "decimal", 1),
        ("n", "decimal", 2),
        ("n__as_string", "string", 1),
    ]


def test_large_ids_are_grouped_into_shapes_by_numeric_type(spark):
    ids = [
        base + offset
        for base in (7, 10**18, 2**63 - 30, 2**63, 10**37, 10**38, 10**60)
        for offset in range(30)
    ]
    shapes_df = census.explode_shapes(
        create_records_df(spark, *({"id": n} for n in [*ids, -(2**63), -(2**63) - 1]))
    )
    assert values(shapes_df.where("size(path) > 0"), "kind", "n_records") == [
        ("decimal", 1),
        ("decimal", 60),
        ("digits", 60),
        ("long", 1),
        ("long", 90),
    ]


def test_fields_with_metadata_names_are_preserved_and_nulls_do_not_collide(
    spark, tmp_path
):
    metadata_names = ["_parent_id", "_list_idx", "_ingest_date", "_row_id"]
    payloads = [
        json.dumps(dict.fromkeys(metadata_names, 1)),
        '{"id": 1, "ID": null, "Id": [], "x": 1}',
    ]
    records = [
        dict(record_id=n, load_id="1", extracted_at=START, payload=text)
        for n, text in enumerate(payloads)
    ]
    data_dir = odd_tables.write(str(tmp_path), {"departure_records": records})
    for job, columns in (
        (queries.normalize_records, metadata_names),
        (queries.evolve_schema, [*metadata_names, "id", "x"]),
    ):
        column_stats = values(
            job(spark, data_dir), "column_name", "data_type", "n_values"
        )
        assert column_stats == [(name, "long", 1) for name in sorted(columns)]


@pytest.mark.parametrize(
    ("counts", "stored", "expected"),
    [
        (
            {"long": 5, "string": 2},
            {},
            {"long": ("c", "long"), "string": ("c__as_string", "string")},
        ),
        (
            {"string": 2, "boolean": 2},
            {},
            {"boolean": ("c", "boolean"), "string": ("c__as_string", "string")},
        ),
        (
            {"long": 2, "double": 1},
            {},
            {"long": ("c", "double"), "double": ("c", "double")},
        ),
        (
            {"long": 2, "double": 9},
            {"c": "long"},
            {"long": ("c", "long"), "double": ("c__as_double", "double")},
        ),
        ({"long": 2}, {"c": "double"}, {"long": ("c", "double")}),
        ({"timestamp": 2}, {}, {"timestamp": ("c", "timestamp")}),
        (
            {"timestamp": 2, "timestamp_ntz": 9},
            {},
            {"timestamp": ("c", "string"), "timestamp_ntz": ("c", "string")},
        ),
        (
            {"timestamp": 2},
            {"c": "timestamp_ntz"},
            {"timestamp": ("c__as_string", "string")},
        ),
        (
            {"string": 1},
            {"c": "long", "c__as_string": "boolean"},
            {"string": ("c__as_string__as_string", "string")},
        ),
    ],
)
def test_resolves_target_columns(counts, stored, expected):
    assert resolve_target_columns("c", counts, stored) == expected


def test_type_suffixed_column_does_not_collide_with_source_field(spark):
    flat_df = normalize_to_tables(
        create_records_df(spark, {"c": "side", "c__as_string": "own"}),
        stored={"c": "long"},
    )["t"]
    assert values(flat_df, "c", "c__as_string", "c__as_string__as_string") == [
        (None, "own", "side")
    ]


def test_only_full_datetimes_are_cast_to_timestamps(spark):
    document = {
        "plain": "2025-03-09T02:30:00.5",
        "zoned": "2025-03-09T03:30:00+01:00",
        "code": "9192",
        "clock": "12:05",
        "day": "2025-03-09",
    }
    flat_df = normalize_to_tables(create_records_df(spark, document))["t"]
    assert values(flat_df, "plain", "unix_seconds(zoned)", "code", "clock", "day") == [
        (
            datetime(2025, 3, 9, 2, 30, 0, 500000),
            1741487400,
            "9192",
            "12:05",
            "2025-03-09",
        )
    ]


def test_object_is_not_written_to_string_column_at_same_path(spark):
    assert values(
        normalize_to_tables(
            create_records_df(spark, {"line": "4"}, {"line": {"id": 4}})
        )["t"],
        "line",
        "line__id",
    ) == [
        (None, 4),
        ("4", None),
    ]


def test_arrays_become_child_tables_without_cartesian_product(spark):
    tables = normalize_to_tables(
        create_records_df(
            spark,
            {
                "via": ["a", None],
                "cars": [{"no": 1, "doors": [5, 6]}, {"no": 2}],
                "tags": [],
                "shape": [[1]],
            },
        )
    )
    assert {name: df.count() for name, df in tables.items()} == {
        "t": 1,
        "t__via": 2,
        "t__cars": 2,
        "t__cars__doors": 2,
        "t__shape": 1,
        "t__shape__value": 1,
    }
    assert values(tables["t__via"], "_parent_id", "_list_idx", "_load_id", "value") == [
        ("0", 0, "001", "a"),
        ("0", 1, "001", None),
    ]
    [first_car_id] = values(tables["t__cars"].where("no = 1"), "_row_id")
    assert values(tables["t__cars__doors"], "_parent_id", "value") == [
        (first_car_id, 5),
        (first_car_id, 6),
    ]
    assert (
        len({row_id for df in tables.values() for row_id in values(df, "_row_id")}) == 9
    )
    assert not any("Exchange" in get_physical_plan(df) for df in tables.values())


def test_keep_colliding_prefers_lowercase_path_regardless_of_batch_contents(spark):
    df = create_records_df(
        spark, {"State": "upper", "state": "lower"}, {"State": "other"}
    )
    assert values(
        normalize_to_tables(df, NormalizationRules(keep_colliding=True))["t"], "state"
    ) == ["lower", "other"]


def test_quarantines_invalid_and_colliding_records_with_reason(spark, store):
    payloads = [
        '{"id": 1}',
        '{"ID": 2}',
        '{"id": 3, "ID": "x"}',
        '{"n": [{"a": 1, "A": 2}]}',
        "[]",
        "{bad",
    ]
    df = frame(
        spark,
        landed.TABLE_SCHEMAS["departure_records"],
        [(record_id, "001", None, text) for record_id, text in enumerate(payloads)],
    )
    assert loading.load_lines(store, df, "t") == ["t"]
    assert values(store.read(STAGING, "t").drop(*loading.LINEAGE_COLUMNS)) == [1, 2]
    assert values(store.read(STAGING, "t_set_aside"), "reason", "record", "paths") == [
        ("malformed", payloads[5], None),
        ("name_collision", payloads[2], ["/ID", "/id"]),
        ("name_collision", payloads[3], ["/n/[]/A", "/n/[]/a"]),
        ("not_object", payloads[4], None),
    ]


def test_cast_columns_reads_requested_type_regardless_of_inferred_type(spark):
    flat_df = normalize_to_tables(
        create_records_df(
            spark,
            {"id": "a", "t": "soon"},
            {"id": "b"},
            {"id": 3, "t": "2025-03-09T02:30:00"},
        )
    )["t"]
    typed_df = flat_df.select(
        *cast_columns(
            flat_df, {"id": "long", "t": "timestamp_ntz", "absent": "boolean"}
        )
    )
    assert values(typed_df) == [
        (None, None, None),
        (None, None, None),
        (3, datetime(2025, 3, 9, 2, 30), None),
    ]


def test_rejects_declared_schema_with_colliding_names(spark):
    with pytest.raises(ValueError, match="line.id and line.ID"):
        declared_columns(
            "value", StructType.fromDDL("line STRUCT<id: BIGINT, ID: STRING>")
        )


def test_child_table_parses_only_records_with_array_elements(spark):
    df = create_records_df(
        spark,
        '{"a":[]}',
        '{"a":[ ]}',
        '{"b":"[x]"}',
        '{"a":[[]]}',
        '{"a":["[]",null]}',
        '{"b":"c"}',
    )
    layout = normalize.infer_layout(df, NormalizationRules())
    child_df = normalize.normalize(
        normalize.parse_records(df.localCheckpoint(), layout), layout, "t"
    )["t__a"]
    assert "Filter" in get_physical_plan(child_df).rpartition("parseJson")[2]
    assert values(child_df, "_parent_id", "_list_idx", "value") == [
        ("3", 0, None),
        ("4", 0, "[]"),
        ("4", 1, None),
    ]


def test_scans_for_large_integers_only_when_inference_cannot_rule_them_out(spark):
    plain_df = create_records_df(spark, {"a": 1}, {"a": 2.0})
    nested_df = create_records_df(spark, {"a": 1, "b": [10**40]})
    assert not normalize.infer_layout(plain_df, NormalizationRules()).long_integers
    for rules in (NormalizationRules(), NormalizationRules(open_paths=[("b",)])):
        assert normalize.infer_layout(nested_df, rules).long_integers

    duplicate_key_df = create_records_df(spark, f'{{"a":{"9" * 2000},"a":7}}')
    layout = normalize.infer_layout(duplicate_key_df, NormalizationRules())
    assert values(
        normalize.normalize(
            normalize.parse_records(duplicate_key_df, layout), layout, "t"
        )["t"],
        "a",
    ) == [7]


@pytest.fixture
def cached_per_task(monkeypatch):
    """Count the cached records per partition, with a budget of 10,000 bytes of text per task."""
    counts = Counter()

    @contextmanager
    def cache_and_count(df):
        with cached(df):
            counts.update(values(df, "spark_partition_id()"))
            yield df

    monkeypatch.setattr(normalize, "CACHED_BYTES_PER_TASK", 10_000)
    monkeypatch.setattr(normalize, "cached", cache_and_count)
    return counts


def land_kilobyte_records(spark, data_dir, n_records):
    payload = json.dumps({"a": [1], "b": [2, 3], "text": "x" * 965})
    df = frame(
        spark,
        landed.TABLE_SCHEMAS["departure_records"],
        [(n, "001", START, payload) for n in range(n_records)],
    )
    df.coalesce(1).write.parquet(landed.path(str(data_dir), "departure_records"))
    return str(data_dir)


@pytest.mark.parametrize("n_records", [100, 400])
def test_cached_partition_size_stays_bounded_as_load_grows(
    spark, tmp_path, cached_per_task, n_records
):
    stats_df = queries.normalize_records(
        spark, land_kilobyte_records(spark, tmp_path, n_records)
    )
    expected = [
        ("records", n_records),
        ("records__a", n_records),
        ("records__b", 2 * n_records),
    ]
    assert values(stats_df, "table_name", "n_values") == expected
    assert cached_per_task.total() == n_records
    assert max(cached_per_task.values()) <= 15


def test_split_child_tables_caches_partitions_of_bounded_size(
    spark, tmp_path, cached_per_task
):
    elements_df = split_child_tables(spark, land_kilobyte_records(spark, tmp_path, 400))
    assert values(elements_df, "record_id", "long_value") == [
        (n, value) for n in range(400) for value in (1, 2, 3)
    ]
    assert cached_per_task.total() == 400
    assert max(cached_per_task.values()) <= 15

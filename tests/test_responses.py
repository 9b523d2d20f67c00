import json

import pytest
from pyspark.errors import PySparkException

from stopboard.operators import queries
from stopboard.operators import responses as steps
from stopboard.sources import landed
from tests.rows import make_departures_json, get_physical_plan, responses, values

# Synthetic (response, expected verdict, expected record count) cases. Most are intentionally invalid.
ENVELOPES = [
    ('{"departures":[{"a":1},{"a":1}],"other":1}', "ok", 2),
    ('{"departures":[{}]}', "ok", 1),
    ('{"departures":[1],"departures":[{"a":1,"a":2}]}', "ok", 1),
    ('{"departures":[]}', "ok", 0),
    ("{}", "ok", 0),
    ('{"Departures":[{}]}', "ok", 0),
    ('{"departures":{ }}', "ok", 0),
    ('{"departures":""}', "ok", 0),
    ('{"departures":null}', "not_array", None),
    ('{"departures":{"a":1}}', "not_array", None),
    ('{"departures":"[]"}', "not_array", None),
    ('{"departures":[{},1]}', "bad_element", None),
    ('{"departures":[null]}', "bad_element", None),
    ('{"departures":["{}"]}', "bad_element", None),
    ("[]", "not_object", None),
    ("null", "not_object", None),
    ("{bad", "malformed", None),
    ("{'departures':[]}", "malformed", None),
    ('{"departures":[]} trailing', "malformed", None),
    ("", "malformed", None),
    (None, "malformed", None),
    ({"status": 404, "body": "{}"}, "http_error", None),
    ({"status": 599, "body": "{bad"}, "http_error", None),
    ({"status": 304, "body": "{}"}, "ok", 0),
    ({"status": None, "body": "{}"}, "no_answer", None),
]


def test_classifies_responses_and_extracts_only_valid_records(spark):
    responses_df = responses(spark, *(response for response, _, _ in ENVELOPES))
    expected = [
        (request_id, verdict, n_records)
        for request_id, (_, verdict, n_records) in enumerate(ENVELOPES)
    ]
    assert (
        values(
            steps.validate_responses(responses_df), "request_id", "verdict", "n_records"
        )
        == expected
    )
    assert values(
        steps.extract_valid_records(responses_df), "request_id", "list_pos"
    ) == [(0, 0), (0, 1), (1, 0), (2, 0)]


@pytest.mark.parametrize(
    ("check", "answer", "cause"),
    [
        (steps.require_ok, {"status": 429}, "http_error"),
        (steps.require_ok, {"status": None}, "no_answer"),
        (steps.decode_json, "{bad", "malformed"),
        (
            lambda df: steps.validate_responses(df, strict=True),
            '{"departures":null}',
            "not_array",
        ),
    ],
)
def test_strict_checks_raise_with_request_id_even_if_no_column_is_read(
    spark, check, answer, cause
):
    assert check(responses(spark, "{}", "{}")).count() == 2
    with pytest.raises(PySparkException, match=f"request 1 failed: {cause}"):
        check(responses(spark, "{}", answer)).count()


def test_records_key_is_configurable(spark):
    assert values(
        steps.extract_valid_records(
            responses(spark, '{"a `b`": [{"x":1}], "departures": 3}'), "a `b`"
        ),
        "record",
    ) == ['{"x":1}']


def test_row_ids_are_unique_deterministic_and_ordered_by_request_and_position(spark):
    responses_df = responses(
        spark,
        *(
            {"request_id": request_id, "body": make_departures_json(*[{}] * 17)}
            for request_id in (-1, 0, 9, 10, 2**40)
        ),
    )
    records_df = steps.extract_valid_records(responses_df)
    actual = values(steps.add_lineage(records_df), "_row_id", "request_id", "list_pos")
    assert len({row[0] for row in actual}) == 85
    assert actual == sorted(actual, key=lambda row: row[1:])
    assert actual == values(
        steps.add_lineage(records_df.repartition(5)),
        "_row_id",
        "request_id",
        "list_pos",
    )


def test_add_record_metadata_preserves_other_fields_and_types(spark, odd_dir, odd_rows):
    responses_by_id = {row["request_id"]: row for row in odd_rows["site_responses"]}
    enriched_rows = queries.add_record_metadata(spark, odd_dir).collect()
    assert sorted((row.request_id, row.list_pos) for row in enriched_rows) == values(
        queries.explode_records(spark, odd_dir), "request_id", "list_pos"
    )
    for row in enriched_rows:
        response = responses_by_id[row.request_id]
        metadata = {
            "_site_id": response["site_id"],
            "_ingested_at": response["fetched_at"].isoformat(),
        }
        expected = json.loads(response["body"])["departures"][row.list_pos] | metadata
        assert json.dumps(json.loads(row.record), sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )
        assert row.record.count('"_site_id"') == 1
        assert (row["_site_id"], row["_ingested_at"], row.n_fields) == (
            *metadata.values(),
            len(expected),
        )


@pytest.mark.parametrize("others", ["", '"_site_id": false, '])
def test_numeric_literals_are_preserved_verbatim(spark, others):
    record = f'{{{others}"n": [1e400, -1E-400, {"1" * 40}, 0.{"3" * 30}, 2.0], "text": "1e400 \\" 2.0,"}}'
    tagged_df = steps.tag_source(
        steps.extract_valid_records(responses(spark, f'{{"departures": [{record}]}}'))
    )
    [actual] = values(steps.embed_fields(tagged_df, ["_site_id"]), "record")
    assert json.loads(actual, parse_float=str.encode) == json.loads(
        record, parse_float=str.encode
    ) | {"_site_id": 9}


def test_extraction_avoids_shuffles_and_python_udfs_and_pushes_down_filters(
    spark, small_dir
):
    plan = get_physical_plan(
        steps.extract_valid_records(
            landed.read(spark, small_dir, "site_responses")
        ).where("site_id = 1001")
    )
    assert "Exchange" not in plan
    assert "Python" not in plan and "Arrow" not in plan
    assert "EqualTo(site_id,1001)" in plan
    assert plan.count("parseJson") == plan.count("from_json") == 1

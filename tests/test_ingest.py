import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stopboard.plans import ingest, layers, project
from stopboard.plans.ingest import Feed, read_committed_rows, ingest_responses
from stopboard.sources import landed, service
from stopboard.sources.departure_feed import RECORD_SCHEMA, departure_fault
from stopboard.storage import maintenance
from stopboard.storage.store import STAGING, Store
from stopboard.storage.table import Table
from stopboard.streaming import ingest as declared
from stopboard.streaming import runner
from stopboard.streaming.landing import Landing
from tests.rows import START, make_departures_json, frame, responses, values

RAW = "departures_raw"
NOTICES = "departures_raw__notices"
LEDGER = "departures_raw_ledger"
RECORD_WITH_NOTICES = {"departureId": 1, "notices": [{"level": 1}, {"level": 2}]}


def test_ingests_from_live_source_end_to_end(spark, store):
    def fake_transport(url, timeout):
        return (
            200,
            '{"departures": [{"line": {"transportMode": "BUS"}, "_site_id": "false", "_ingested_at": 0}, {}]}',
        )

    source = service.live_source(
        store.table(STAGING, "responses"), "https://transit.invalid", fake_transport
    )
    report = ingest.ingest(
        store,
        service.create_load_requests(spark, [5, 5], "007"),
        source,
        Feed("boards"),
    )
    assert values(
        report, "load_id", "outcome", "n_responses", "n_sites", "row_counts.boards"
    ) == [("007", "loaded", 2, 1, 4)]
    stored_df = store.read(STAGING, "boards")
    assert (
        values(stored_df, "_load_id", "_site_id", "line__transport_mode")
        == [("007", 5, None)] * 2 + [("007", 5, "BUS")] * 2
    )
    assert dict(stored_df.dtypes)["_ingested_at"] == "timestamp_ntz"


def test_failed_load_writes_no_rows_and_reports_cause(spark, store):
    requests = [
        (0, "good", 1),
        (1, "error", 1),
        (2, "error", 2),
        (3, "null", 1),
        (8, "null", None),
        (9, "silent", 1),
    ]
    responses_df = responses(
        spark,
        make_departures_json({}),
        make_departures_json({}),
        {"status": 500},
        make_departures_json({}),
    )
    report = ingest.ingest(
        store,
        frame(spark, "request_id BIGINT, load_id STRING, site_id BIGINT", requests),
        service.replay_source(responses_df),
    )
    assert values(
        report,
        "load_id",
        "outcome",
        "cause",
        "first_bad_request",
        "finished_at IS NOT NULL",
    ) == [
        ("error", "failed", "http_error", 2, False),
        ("good", "loaded", None, None, True),
        ("null", "failed", "null_key", 8, False),
        ("silent", "failed", "no_answer", 9, False),
    ]
    assert values(store.read(STAGING, RAW), "_load_id") == ["good"]


def test_empty_input_creates_empty_tables_readable_by_models(spark, store):
    assert ingest_responses(store, responses(spark), project.FEED).isEmpty()
    assert layers.build_layers(store, project.core_models())[
        "site_punctuality"
    ].isEmpty()


def test_skips_loads_in_externally_written_ledger(spark, store):
    store.save(
        STAGING,
        LEDGER,
        frame(spark, "load_id STRING, finished_at TIMESTAMP_NTZ", [("001", START)]),
    )
    assert ingest_responses(store, responses(spark, make_departures_json({}))).isEmpty()
    assert store.read(STAGING, RAW).isEmpty()


def test_schema_drift_preserves_all_values(spark, store):
    records = [
        {"departureId": 1, "platform": 4, "note": None},
        {"departureId": 2, "note": "short train"},
        {"departureId": 3, "platform": "4X"},
        {"departureId": 4, "platform": 1.5},
    ]
    for index, record in enumerate(records):
        ingest_responses(
            store, responses(spark, make_departures_json(record), load_id=str(index))
        )
        assert ("note" in store.read(STAGING, RAW).columns) == (index > 0)
    columns = (
        "departure_id",
        "platform",
        "platform__as_string",
        "platform__as_double",
        "note",
    )
    assert values(store.read(STAGING, RAW), *columns) == [
        (1, 4, None, None, None),
        (2, None, None, None, "short train"),
        (3, None, "4X", None, None),
        (4, None, None, 1.5, None),
    ]


def test_ingest_is_idempotent_per_load_id(spark, store):
    responses_df = responses(spark, make_departures_json({"departureId": 1}))
    ingest_responses(store, responses_df.union(responses_df))
    assert ingest_responses(store, responses_df).isEmpty()
    assert store.read(STAGING, RAW).count() == store.read(STAGING, LEDGER).count() == 1
    ingest_responses(store, ingest.with_new_load_ids(responses_df))
    assert len(set(values(store.read(STAGING, RAW), "_row_id"))) == 2


@pytest.mark.parametrize("stops_before", [RAW, NOTICES, LEDGER])
def test_interrupted_load_stays_uncommitted_and_retry_commits_exactly_once(
    spark, store, monkeypatch, stops_before
):
    def append_or_fail(table, *args):
        if table.name.endswith(f".{stops_before}"):
            raise InterruptedError
        original_append(table, *args)

    first_load, second_load = (
        responses(
            spark,
            {
                "request_id": n,
                "body": make_departures_json(RECORD_WITH_NOTICES, RECORD_WITH_NOTICES),
            },
            load_id=str(n),
        )
        for n in (1, 2)
    )
    ingest_responses(store, first_load)
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_or_fail)
        ingest_responses(store, second_load)
    assert set(
        values(read_committed_rows(store), "_load_id")
        + values(read_committed_rows(store, table=NOTICES), "_load_id")
    ) == {"1"}

    restarted_store = Store(spark, store.root, f"again_{store.prefix}")
    report = ingest_responses(restarted_store, first_load.union(second_load))
    assert values(report, "load_id", f"row_counts.{RAW}", f"row_counts.{NOTICES}") == [
        ("2", 2, 4)
    ]
    assert values(read_committed_rows(restarted_store), "_load_id") == [
        "1",
        "1",
        "2",
        "2",
    ]
    assert values(
        read_committed_rows(restarted_store, table=NOTICES), "_parent_id"
    ) == sorted(values(read_committed_rows(restarted_store), "_row_id") * 2)


def test_quarantines_only_invalid_items_with_raw_content(spark, store):
    valid_record = {"departureId": 1, "scheduled": START.isoformat()}
    responses_df = responses(
        spark,
        make_departures_json(
            valid_record,
            "text",
            None,
            {"departureId": "1"},
            {**valid_record, "expected": 5},
        ),
        "{bad",
        {"status": None},
    )
    feed = Feed(record_fault=departure_fault)
    assert values(
        ingest_responses(store, responses_df, feed),
        "outcome",
        f"row_counts.{RAW}",
        f"row_counts.{feed.quarantine}",
    ) == [("loaded", 1, 6)]
    assert values(read_committed_rows(store), "departure_id", "scheduled") == [
        (1, START)
    ]
    assert values(
        store.read(STAGING, feed.quarantine),
        "_request_id",
        "list_pos",
        "reason",
        "content",
    ) == [
        (0, 1, "not_object", '"text"'),
        (0, 2, "not_object", "null"),
        (0, 3, "no_id", '{"departureId":"1"}'),
        (
            0,
            4,
            "bad_time",
            '{"departureId":1,"expected":5,"scheduled":"2025-03-03T08:00:00"}',
        ),
        (1, 0, "bad_response", "{bad"),
        (2, 0, "bad_response", None),
    ]


def test_record_with_name_collision_is_loaded_and_raw_copy_is_quarantined(spark, store):
    ingest_responses(
        store, responses(spark, make_departures_json({"id": 1}, {"id": 2, "ID": 3}))
    )
    assert values(store.read(STAGING, RAW), "id") == [1, 2]
    assert values(store.read(STAGING, f"{RAW}_set_aside"), "record") == [
        '{"id":2,"ID":3}'
    ]


def test_ingests_feed_with_custom_table_and_key_names(spark, store):
    responses_df = responses(spark, '{"docks": [{"freeBikes": 3}]}').selectExpr(
        "* EXCEPT (site_id)", "'north' AS district"
    )
    ingest_responses(
        store, responses_df, Feed("docks", key="district", records_key="docks")
    )
    assert values(store.read(STAGING, "docks"), "_district", "free_bikes") == [
        ("north", 3)
    ]


def test_ingests_wide_records_long_keys_and_deep_nesting_without_data_loss(
    spark, store
):
    long_key, nested = "k" * 260, {"leaf": 4}
    for _ in range(150):
        nested = {"a": nested}
    extreme_body = make_departures_json(
        {f"key{n}": n for n in range(10_001)}, {long_key: [{"inner": [5]}]}, nested
    )
    responses_df = responses(
        spark,
        {"load_id": "extreme", "body": extreme_body},
        make_departures_json({"departureId": 1}),
    )
    assert values(
        ingest_responses(store, responses_df), "outcome", f"row_counts.{RAW}"
    ) == [("loaded", 1), ("loaded", 3)]
    actual = values(
        read_committed_rows(store),
        f"coalesce(departure_id, key10000, {'a__' * 150}leaf)",
    )
    assert actual == [None, 1, 4, 10_000]

    child_tables = store.family(STAGING, f"{RAW}__{long_key}")
    maintenance.purge_uncommitted(child_tables, store.read(STAGING, LEDGER))
    assert values(child_tables[f"{RAW}__{long_key}__inner"].read(), "value") == [5]


def test_pinned_paths_match_declared_schema_parsing(spark, store):
    key_variants = {
        "DepartureId": 5,
        "State": "CANCELLED",
        "line": {"ID": 7},
        "Notices": [{}],
        "line__id": 8,
    }
    responses_df = responses(
        spark,
        make_departures_json(
            {"line": {"id": 1, "ID": 7}, "notices": [{"Level": 2}]}, *[key_variants] * 2
        ),
    )
    assert values(
        ingest_responses(store, responses_df, project.FEED), f"row_counts.{NOTICES}"
    ) == [1]
    landing = Landing(spark, f"{store.root}/landing", responses_df.schema)
    responses_df.write.parquet(landing.folder)
    runner.await_termination(
        declared.ingest_responses(store, landing.stream(), RECORD_SCHEMA)
    )
    for table in (RAW, declared.TABLE):
        assert values(
            store.read(STAGING, table), "departure_id", "state", "line__id"
        ) == [
            *[(None, None, None)] * 2,
            (None, None, 1),
        ]
    raw_df = store.read(STAGING, RAW)
    assert {
        *values(raw_df, *(name for name in raw_df.columns if "__alt_" in name))[-1]
    } == {5, "CANCELLED", 7, 8}


def test_reads_each_response_body_once_without_broadcast_joins(
    spark, store, configure, monkeypatch
):
    monkeypatch.setattr(ingest, "_MOST_IDS_BROADCAST", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(body):
        read_count.add(1)
        return body

    responses_df = responses(
        spark,
        make_departures_json(RECORD_WITH_NOTICES),
        {"load_id": "failing", "body": "{bad"},
    )
    report = ingest_responses(
        store, responses_df.union(responses_df).withColumn("body", count_reads("body"))
    )
    assert (
        values(report, f"row_counts.{NOTICES}") == [None, 2] and read_count.value == 4
    )


def inject_ledger_write_failure(patch):
    def append_or_fail(table, *args):
        if table.name.endswith(LEDGER):
            raise InterruptedError
        original_append(table, *args)

    original_append = Table.append
    patch.setattr(Table, "append", append_or_fail)


def test_stream_writes_raw_table_and_ledger_exactly_once_across_restarts(
    spark, store, monkeypatch
):
    landing = Landing(
        spark, f"{store.root}/landing", landed.TABLE_SCHEMAS["site_responses"]
    )
    responses_df = responses(
        spark, make_departures_json(RECORD_WITH_NOTICES), make_departures_json({}, 1)
    )
    responses_df.union(responses_df).write.parquet(landing.folder)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_ledger_write_failure(patch)
        runner.await_termination(ingest.ingest_stream(store, landing.stream()))
    for _ in range(2):
        runner.await_termination(ingest.ingest_stream(store, landing.stream()))
    assert values(
        store.read(STAGING, LEDGER),
        "n_bad",
        f"row_counts.{RAW}",
        f"row_counts.{NOTICES}",
    ) == [(1, 2, 4)]
    assert len(set(values(read_committed_rows(store), "_row_id"))) == 2
    assert (
        values(store.read(STAGING, Feed().quarantine), "reason") == ["bad_element"] * 2
    )


def test_backfill_ingests_each_file_exactly_once_across_restarts(
    store, tmp_path, monkeypatch
):
    (tmp_path / "extract_date=2025-03-17").mkdir()
    # Synthetic JSON lines, one of them intentionally malformed.
    lines = (
        f'{{"departureId": 1, "_site_id": 9, "_ingested_at": "{START.isoformat()}"}}\n'
        * 2
        + "{bad\n"
    )
    (tmp_path / "extract_date=2025-03-17" / "a [1].jsonl").write_text(lines)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_ledger_write_failure(patch)
        ingest.ingest_files(store, str(tmp_path))
    assert values(
        ingest.ingest_files(store, str(tmp_path)), "n_bad", f"row_counts.{RAW}"
    ) == [(1, 2)]
    (tmp_path / "extract_date=2025-03-17" / "b.jsonl").write_text(
        '{"departureId": 2, "_site_id": "9"}'
    )
    assert [ingest.ingest_files(store, str(tmp_path)).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert values(
        read_committed_rows(store), "departure_id", "_site_id", "_ingested_at"
    ) == [
        *[(1, 9, START)] * 2,
        (2, None, None),
    ]

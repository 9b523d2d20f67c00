"""Arrival order, batches that are delivered again, and stops in the middle of a batch."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stopboard.sources import landed
from stopboard.sources.departure_feed import RECORD_SCHEMA
from stopboard.storage.store import MART, STAGING, WAREHOUSE, Store
from stopboard.storage.table import Table
from stopboard.streaming import (
    departures,
    duckdb_sql,
    ingest,
    queries,
    requests,
    runner,
    windows,
)
from stopboard.streaming.landing import DELIVERY_COLUMN, Landing
from stopboard.warehouse.departures import delay_seconds, get_sightings
from tests.comparison import assert_matches_sql
from tests.rows import (
    timestamp_at,
    make_departures_json,
    frame,
    create_raw_df,
    responses,
    make_observation,
    unreadable,
    values,
    create_file_count_probe_df,
)

ORDER_INDEPENDENT_QUERIES = {
    queries.stream_latest_departures: duckdb_sql.LATEST_DEPARTURES,
    queries.stream_distinct_observations: duckdb_sql.DISTINCT_OBSERVATIONS,
    queries.stream_delay_alerts: duckdb_sql.DELAY_ALERTS,
    queries.stream_delay_windows: duckdb_sql.DELAY_WINDOWS,
    queries.stream_polling_sessions: duckdb_sql.POLLING_SESSIONS,
    queries.stream_unanswered_requests: duckdb_sql.REQUEST_OUTCOMES,
}


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_QUERIES, ids=lambda job: job.__name__)
def test_rows_in_random_order_with_every_batch_delivered_twice(
    spark, odd_dir, monkeypatch, job
):
    def start_with_repeats(store, name, stream, handle, every):
        return start(
            store, name, stream, lambda *batch: (handle(*batch), handle(*batch)), every
        )

    start = runner.start
    monkeypatch.setattr(runner, "start", start_with_repeats)
    monkeypatch.setattr(
        queries,
        "in_deliveries",
        lambda rows, time: rows.withColumn(
            DELIVERY_COLUMN, F.floor(F.rand(len(time)) * 3)
        ),
    )
    assert_matches_sql(job(spark, odd_dir), ORDER_INDEPENDENT_QUERIES[job], odd_dir)


def test_ingestion_takes_each_file_once_after_a_failed_batch_and_an_idle_restart(
    spark, store
):
    landing = Landing(
        spark, f"{store.root}/landing", landed.TABLE_SCHEMAS["site_responses"]
    )
    record = {"departureId": 1, "_site_id": 0, "notices": [{"level": 2}]}
    responses(
        spark, make_departures_json(record), "{bad", make_departures_json(record)
    ).write.parquet(landing.folder)
    with pytest.raises(StreamingQueryException):
        breaking = landing.stream().where(
            "IF(request_id = 2, raise_error('stopped'), true)"
        )
        runner.await_termination(
            ingest.ingest_responses(store, breaking, RECORD_SCHEMA)
        )

    restarted = Store(spark, store.root, f"again_{store.prefix}")
    for _ in range(2):
        runner.await_termination(
            ingest.ingest_responses(restarted, landing.stream(), RECORD_SCHEMA)
        )
        stored = restarted.read(STAGING, ingest.TABLE)
        assert (
            values(
                stored, "departure_id", "_site_id", "notices.level", "day(_ingest_date)"
            )
            == [(1, 9, [2], 3)] * 2
        )
        assert values(
            restarted.read(STAGING, ingest.quarantine_table_name()), "verdict", "body"
        ) == [("malformed", "{bad")]
        # A file that no batch committed stands for the output of a lost task.
        written = Path(urlparse(stored.inputFiles()[0]).path)
        written.with_name("part-stray.parquet").write_bytes(written.read_bytes())


def test_an_hour_is_published_once_and_later_rows_are_kept_apart(
    spark, store, monkeypatch
):
    def hours(layer, name):
        return values(store.read(layer, name), "hour(hour_start)", "n_rows")

    windows.close_hours(
        store, create_raw_df(spark, make_observation(0), make_observation(179.99)), 0
    )
    assert hours(MART, windows.CLOSED_HOURS_TABLE) == []
    windows.close_hours(
        store, create_raw_df(spark, make_observation(1), make_observation(180)), 1
    )
    assert (
        hours(MART, windows.CLOSED_HOURS_TABLE),
        hours(WAREHOUSE, windows.OPEN_HOURS_TABLE),
    ) == ([(8, 2)], [(10, 1), (11, 1)])

    last_batch = partial(
        windows.close_hours,
        store,
        create_raw_df(spark, make_observation(2, note="late"), make_observation(300)),
        2,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *arguments, **options: 1 / 0)
        last_batch()
    for step in (
        last_batch,
        last_batch,
        partial(windows.close_remaining_hours, store),
        partial(windows.close_remaining_hours, store),
    ):
        step()
    assert (
        hours(MART, windows.CLOSED_HOURS_TABLE),
        hours(WAREHOUSE, windows.OPEN_HOURS_TABLE),
    ) == (
        [(8, 2), (10, 1), (11, 1), (13, 1)],
        [],
    )
    assert values(store.read(WAREHOUSE, windows.LATE_ROWS_TABLE), "note") == ["late"]


def test_a_late_poll_joins_two_sessions_across_midnight(spark, store):
    midnight = 16 * 60
    for batch_id, minutes in enumerate(
        [(midnight - 20, midnight + 10), (midnight - 5,)]
    ):
        windows.merge_sessions(
            store,
            frame(
                spark,
                "site_id BIGINT, poll TIMESTAMP_NTZ",
                [(9, timestamp_at(minute)) for minute in minutes],
            ),
            batch_id,
        )
    assert values(
        store.read(WAREHOUSE, windows.SESSIONS_TABLE),
        "first_poll",
        "last_poll",
        "n_rows",
    ) == [(timestamp_at(midnight - 20), timestamp_at(midnight + 10), 3)]


def test_only_unpaired_halves_are_kept_and_settling_ends_them(spark, store):
    def batch(asked, answered, minute=0):
        sent = frame(
            spark,
            landed.TABLE_SCHEMAS["site_requests"],
            [{"request_id": n, "requested_at": timestamp_at(minute)} for n in asked],
        )
        return requests.union_requests_and_responses(
            sent,
            responses(
                spark,
                *(
                    {"request_id": number, "fetched_at": timestamp_at(0.5)}
                    for number in answered
                ),
            ),
        )

    requests.pair_up(store, batch([1, 3], [1, 2]), 0)
    assert values(store.read(WAREHOUSE, requests.UNMATCHED_TABLE), "request_id") == [
        2,
        3,
    ]
    requests.pair_up(store, batch([2], [1], 0), 1)
    assert values(store.read(WAREHOUSE, requests.UNMATCHED_TABLE), "request_id") == [3]
    assert store.read(WAREHOUSE, requests.OVERDUE_TABLE).isEmpty()
    requests.pair_up(store, batch([4], [], 1.01), 2)
    assert values(store.read(WAREHOUSE, requests.OVERDUE_TABLE), "request_id") == [3]
    requests.finalize_pending_requests(store)
    requests.finalize_pending_requests(store)
    assert values(
        store.read(WAREHOUSE, requests.OUTCOMES_TABLE),
        "request_id",
        "answered",
        "wait_ms",
    ) == [
        (1, True, 30_000),
        (2, True, 30_000),
        (3, False, None),
        (4, False, None),
    ]


def test_twenty_equal_batches_write_twenty_times_the_rows_into_one_partition(
    spark, store
):
    for batch_id in range(20):
        rows = create_raw_df(
            spark,
            *(
                make_observation(batch_id, departure_id=5 * batch_id + number)
                for number in range(10)
            ),
        )
        departures.merge_latest(
            store, get_sightings(rows, "scheduled", "expected", "state"), batch_id
        )
    files = list(Path(urlparse(store.root).path).rglob("*.parquet"))
    assert (
        sum(pq.read_metadata(file).num_rows for file in files) == 200
        and len({file.parent for file in files}) == 1
    )
    assert values(
        store.read(WAREHOUSE, departures.LATEST_TABLE), "count(*)", "sum(n_sightings)"
    ) == [(105, 200)]


def test_earlier_sightings_are_read_only_for_an_alert_that_comes_late(spark, store):
    def merge(batch_id, *rows):
        delays = get_sightings(
            create_raw_df(spark, *rows), "scheduled", "expected"
        ).withColumn("delay_s", delay_seconds())
        departures.merge_alerts(
            store,
            frame(spark, "site_id BIGINT, site_name STRING", []),
            delays,
            batch_id,
        )

    merge(0, make_observation(5))
    with unreadable(store.read(WAREHOUSE, departures.RECOVERIES_TABLE)):
        merge(1, make_observation(10, 400), make_observation(15))
    assert values(departures.read_current_alerts(store), "raised_at", "cleared_at") == [
        (timestamp_at(10), timestamp_at(15))
    ]
    merge(2, make_observation(0, 400))
    assert values(departures.read_current_alerts(store), "raised_at", "cleared_at") == [
        (timestamp_at(0), timestamp_at(5))
    ]


def test_observations_of_other_hours_of_the_day_are_not_read(spark, store):
    def append(*times):
        rows = create_raw_df(
            spark, *(make_observation(0, scheduled=time) for time in times)
        )
        departures.append_new_observations(
            store,
            get_sightings(rows, "scheduled", "expected", "state").drop(
                "seen_at", "row_id"
            ),
        )

    append(timestamp_at(0), None)
    with unreadable(store.read(WAREHOUSE, departures.OBSERVATIONS_TABLE)):
        append(timestamp_at(60))
    append(timestamp_at(0), timestamp_at(60), None)
    append(None)
    assert values(
        store.read(WAREHOUSE, departures.OBSERVATIONS_TABLE), "scheduled"
    ) == [None, timestamp_at(0), timestamp_at(60)]


def test_a_replay_lands_rows_as_they_come(spark, tmp_path):
    session = spark.newSession()
    landing = Landing(session, str(tmp_path), "n_begun BIGINT")
    in_view = [
        values(
            session.read.parquet(landing.folder, recursiveFileLookup=True),
            "count(*)",
            "max(n_begun)",
        )
        for _ in landing.replay(
            create_file_count_probe_df(session, tmp_path, DELIVERY_COLUMN)
        )
    ]
    assert in_view == [[(20_001, 2)], [(40_001, 2)]]

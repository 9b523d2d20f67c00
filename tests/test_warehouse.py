import gzip
import json
from collections import defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from stopboard.sources import landed
from stopboard.storage.merge import compact_merge_logs
from stopboard.storage.store import (
    INGEST_DATE,
    MART,
    STAGING,
    WAREHOUSE,
    with_ingest_date,
)
from stopboard.warehouse import boards, departures, incremental, timetable
from tests.rows import (
    timestamp_at,
    make_departures_json,
    frame,
    get_physical_plan,
    create_raw_df,
    responses,
    make_observation,
    unreadable,
    values,
)

MINUTES_PER_DAY = 24 * 60


def drop_null_fields(**fields):
    return {name: value for name, value in fields.items() if value is not None}


def test_exported_documents_match_stored_rows(spark, store, odd_dir, odd_rows):
    notices = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(
        odd_rows["departures_raw__notices"], key=lambda row: row["_list_idx"]
    ):
        notices[row["_parent_id"]].append(
            drop_null_fields(level=row["level"], message=row["message"])
        )
    for row in sorted(
        odd_rows["departures_raw"],
        key=lambda row: (
            "scheduled" not in row,
            row.get("scheduled", 0),
            row["_row_id"],
        ),
    ):
        expected[row["_load_id"], row["_site_id"], row["_ingested_at"]].append(
            drop_null_fields(
                departureId=row.get("departure_id"),
                **{
                    name: row[name].isoformat()
                    for name in ("scheduled", "expected")
                    if name in row
                },
                state=row.get("state"),
                platform=row.get("platform", row.get("platform__as_string")),
                line=drop_null_fields(
                    id=row.get("line__id"),
                    designation=row.get("line__designation"),
                    transportMode=row.get("line__transport_mode"),
                ),
                notices=notices[row["_row_id"]],
            )
        )

    export_dir = f"{store.root}/export"
    exported = boards.export_documents(
        boards.build_documents(
            landed.read_raw(spark, odd_dir), landed.read_notices(spark, odd_dir)
        ),
        export_dir,
    ).collect()
    assert len(exported) == len(expected)
    for row in exported:
        records = expected[row[:3]]
        assert json.loads(row.body) == {"departures": records}
        assert row[3:6] == (
            len(records),
            sum(len(record["notices"]) for record in records),
            records[0].get("departureId"),
        )
    assert {f"ingest_date={key[2].date()}" for key in expected} == set(
        store.files.names(export_dir)
    ) - {"_SUCCESS"}


def test_exported_files_are_compressed_json_lines(spark, tmp_path):
    raw_df = create_raw_df(
        spark,
        *(
            make_observation(0, departure_id=departure_id)
            for departure_id in range(200)
        ),
    )
    documents_df = boards.build_documents(
        raw_df, frame(spark, landed.TABLE_SCHEMAS["departures_raw__notices"], [])
    )
    [body] = values(
        boards.export_documents(documents_df, str(tmp_path / "export")), "body"
    )
    [file] = tmp_path.glob("export/ingest_date=2025-03-03/part-*")
    assert file.stat().st_size < len(body) / 5
    assert json.loads(gzip.decompress(file.read_bytes()))["body"] == body


def test_document_json_is_not_shuffled_and_duplicate_rows_keep_notices(spark):
    raw_df = create_raw_df(
        spark,
        *(make_observation(minute, _row_id="a") for minute in (0, 0, 1)),
        make_observation(1, _row_id=None),
    )
    notices_df = frame(
        spark,
        landed.TABLE_SCHEMAS["departures_raw__notices"],
        [{"_parent_id": "a"}, {"_parent_id": None}],
    )
    documents_df = boards.build_documents(raw_df, notices_df)
    post_shuffle_plan, _, pre_shuffle_plan = get_physical_plan(documents_df).partition(
        "Exchange"
    )
    assert "departureId" in post_shuffle_plan and "departureId" not in pre_shuffle_plan
    assert values(documents_df, "_ingested_at", "n_departures", "n_notices") == [
        (timestamp_at(0), 2, 2),
        (timestamp_at(1), 2, 1),
    ]


def test_large_document_round_trips_without_truncation(spark, store):
    raw_df = create_raw_df(spark, make_observation(0)).withColumn(
        "state", F.expr("repeat(state, 3000000)")
    )
    documents_df = boards.build_documents(
        raw_df, frame(spark, landed.TABLE_SCHEMAS["departures_raw__notices"], [])
    )
    assert values(
        boards.export_documents(documents_df, f"{store.root}/export"),
        "length(body) > 24000000",
    ) == [True]


def test_merge_upserts_only_strictly_newer_observations_and_is_idempotent(spark, store):
    table = incremental.fact_table(store)
    incremental.initialize_facts(
        table,
        create_raw_df(
            spark,
            *(make_observation(minute, departure_id=minute) for minute in (4, 5, 6)),
        ),
    )
    response = {
        "fetched_at": timestamp_at(5),
        "body": make_departures_json(
            *({"departureId": departure_id} for departure_id in (4, 5, 6, 7))
        ),
    }
    updates_df = incremental.extract_latest_facts(responses(spark, response))
    incremental.merge_facts(table, updates_df)
    files_before = table.read().inputFiles()
    incremental.merge_facts(table, updates_df)
    assert values(table.read(), "departure_id", "state", "origin") == [
        (4, None, "updated"),
        (5, "EXPECTED", "kept"),
        (6, "EXPECTED", "kept"),
        (7, None, "inserted"),
    ]
    assert table.read().inputFiles() == files_before


def test_merge_does_not_read_existing_rows_and_compaction_preserves_origin(
    spark, store
):
    def merge_departures(minute, *departure_ids):
        response = {
            "fetched_at": timestamp_at(minute),
            "body": make_departures_json(
                *({"departureId": departure_id} for departure_id in departure_ids)
            ),
        }
        with unreadable(table.log.read()):
            incremental.merge_facts(
                table, incremental.extract_latest_facts(responses(spark, response))
            )

    table = incremental.fact_table(store)
    incremental.initialize_facts(
        table,
        create_raw_df(
            spark,
            *(
                make_observation(5, departure_id=departure_id)
                for departure_id in (2, 3)
            ),
        ),
    )
    merge_departures(6, 1, 3, 4)
    compact_merge_logs(store)
    merge_departures(7, 4)
    merge_departures(4, 1, 2, 3, 4)
    assert values(table.read(), "departure_id", "minute(seen_at)", "origin") == [
        (1, 6, "inserted"),
        (2, 5, "kept"),
        (3, 6, "updated"),
        (4, 7, "updated"),
    ]


def test_refresh_overwrites_only_partitions_with_new_loads(spark, store):
    def refresh(*load_ids):
        completed_loads_df = frame(
            spark, "load_id STRING", [(load_id,) for load_id in load_ids]
        )
        return incremental.refresh_daily_lines(
            mart, store.table(WAREHOUSE, "included"), raw_df, completed_loads_df
        )

    mart = store.table(MART, "daily")
    raw_df = create_raw_df(
        spark,
        make_observation(0, _load_id="a"),
        make_observation(MINUTES_PER_DAY, _load_id="b"),
        make_observation(5, _load_id="late"),
    )
    assert refresh("a", "b") == [date(2025, 3, 3), date(2025, 3, 4)]
    files_before = set(mart.read().inputFiles())
    assert refresh("a", "b", "late", "late") == [date(2025, 3, 3)]
    assert [
        "2025-03-04" in file for file in files_before & set(mart.read().inputFiles())
    ] == [True]
    assert refresh("a", "b", "late") == []
    assert values(
        mart.read(), "day(ingest_date)", "n_rows", "n_departures", "build_no"
    ) == [(3, 2, 1, 2), (4, 1, 1, 1)]


def test_refresh_prunes_partitions_to_ledger_dates_of_new_loads(spark, store):
    def refresh(*load_ids):
        date_ranges = [
            (load_id, load_dates[load_id], load_dates[load_id]) for load_id in load_ids
        ]
        ledger_df = frame(
            spark, "load_id STRING, first_date DATE, last_date DATE", date_ranges
        )
        return incremental.refresh_daily_lines(
            store.table(MART, "daily"), store.table(MART, "in"), staged_df, ledger_df
        )

    def corrupt_partition(load_id):
        for file in Path(urlparse(store.root).path).glob(
            f"staging/raw/data/*/*={load_dates[load_id]}/*.parquet"
        ):
            file.write_text("corrupted on purpose, so that reading it fails")

    load_dates = {"a": date(2025, 3, 3), "b": date(2025, 3, 4)}
    raw_df = with_ingest_date(
        create_raw_df(
            spark,
            make_observation(0, _load_id="a"),
            make_observation(MINUTES_PER_DAY, _load_id="b"),
        )
    )
    staged_df = store.save(STAGING, "raw", raw_df, INGEST_DATE)
    assert refresh("a") == [load_dates["a"]]
    corrupt_partition("a")
    assert refresh("a", "b") == [load_dates["b"]]
    corrupt_partition("b")
    assert refresh("a", "b") == []


def test_timetable_is_reconstructed_from_partial_journeys(spark):
    offset_minutes_by_site = {10: 0, 11: 2, 12: 5, 13: 9}
    # Each journey is (start in minutes after 08:00 on Monday, observed site IDs). None covers the full route.
    partial_journeys = [
        (0, [11, 12, 13]),
        (10, [10, 11]),
        (MINUTES_PER_DAY + 10, [13]),
        (MINUTES_PER_DAY + 20, [12]),
        (2 * MINUTES_PER_DAY + 50, [11]),
        (5 * MINUTES_PER_DAY + 5, [12]),
    ]
    observations = [
        make_observation(
            start_minute,
            _site_id=site_id,
            departure_id=start_minute,
            journey__id=start_minute,
            line__id=4,
            direction_code=1,
            scheduled=timestamp_at(start_minute + offset_minutes_by_site[site_id]),
        )
        for start_minute, site_ids in partial_journeys
        for site_id in site_ids
    ]
    sites_df = frame(
        spark,
        landed.TABLE_SCHEMAS["transit_sites"],
        [{"site_id": 10, "site_name": "First"}],
    )
    tables = timetable.reconstruct(
        create_raw_df(
            spark,
            *observations,
            make_observation(0),
            make_observation(0, departure_id=None),
        ),
        sites_df,
    )
    assert values(
        tables["trips"], "service_id", "start_s DIV 60 - 480", "n_dates_seen"
    ) == [
        ("4-saturday", 5, 1),
        *(
            ("4-weekday", minute, n)
            for minute, n in ((0, 1), (10, 2), (20, 1), (30, 0), (40, 0), (50, 1))
        ),
    ]
    assert values(
        tables["route_stops"], "stop_sequence", "site_id", "after_start_s DIV 60"
    ) == [
        (1, 10, 0),
        (2, 11, 2),
        (3, 12, 5),
        (4, 13, 9),
    ]
    assert values(tables["calendar"], "service_id", "friday", "saturday", "sunday") == [
        ("4-saturday", False, True, False),
        ("4-weekday", True, False, False),
    ]
    assert values(tables["stops"], "site_id", "site_name") == [
        (10, "First"),
        (11, None),
        (12, None),
        (13, None),
    ]
    assert values(
        timetable.summarize_timetable(tables),
        "day_type",
        "n_stops",
        "run_s",
        "n_trips",
        "n_inferred",
        "headway_s",
    ) == [
        ("saturday", 4, 540, 1, 0, None),
        ("weekday", 4, 540, 6, 2, 600),
    ]


def test_branches_get_separate_patterns_and_lines_run_only_on_observed_days(spark):
    def make_journey_observations(journey_id, line_id, start_minute, site_ids):
        journey_fields = {
            "departure_id": journey_id,
            "journey__id": journey_id,
            "line__id": line_id,
            "direction_code": 1,
        }
        return [
            make_observation(
                start_minute,
                _site_id=site_id,
                scheduled=timestamp_at(start_minute + site_id),
                **journey_fields,
            )
            for site_id in site_ids
        ]

    branches = [[1, 2, 3, 4], [1, 2, 5], [7, 8, 9]]
    monday_rows = [
        row
        for journey_id, site_ids in enumerate(branches)
        for row in make_journey_observations(journey_id, 4, 10 * journey_id, site_ids)
    ]
    weekday_rows = [
        row
        for day in range(5)
        for row in make_journey_observations(10 + day, 5, day * MINUTES_PER_DAY, [1])
    ]
    tables = timetable.reconstruct(
        create_raw_df(spark, *monday_rows, *weekday_rows),
        frame(spark, landed.TABLE_SCHEMAS["transit_sites"], []),
    )
    stops = values(
        tables["route_stops"].where("line_id = 4"),
        "pattern_no",
        "stop_sequence",
        "site_id",
    )
    assert [
        [site_id for pattern_no, _, site_id in stops if pattern_no == branch_no]
        for branch_no in (1, 2, 3)
    ] == branches
    assert values(tables["journeys"], "journey_id") == [0, 1, 2, *range(10, 15)]
    assert set(values(timetable.summarize_timetable(tables), "line_id", "days")) == {
        (4, "mon"),
        (5, "mon,tue,wed,thu,fri"),
    }


def test_journeys_differing_only_in_travel_time_are_grouped_into_one_shape(
    spark, monkeypatch
):
    def fake_assemble(shapes, counts):
        if (shapes, counts) != ([{1: 0, 2: 300}], [30]):
            raise ValueError(f"expected the commonest timing alone, not {shapes}")
        return [(1, 0)]

    def make_stop_observation(journey_id, site_id, minute):
        journey_fields = {
            "departure_id": journey_id,
            "journey__id": journey_id,
            "line__id": 4,
            "direction_code": 1,
        }
        return make_observation(
            minute - 1,
            _site_id=site_id,
            scheduled=timestamp_at(minute),
            **journey_fields,
        )

    travel_minutes = [5] * 10 + list(range(6, 26))
    first_stop_rows = [
        make_stop_observation(journey_id, 1, 10 * journey_id)
        for journey_id in range(30)
    ]
    last_stop_rows = [
        make_stop_observation(journey_id, 2, 10 * journey_id + minutes)
        for journey_id, minutes in enumerate(travel_minutes)
    ]
    monkeypatch.setattr(timetable, "assemble", fake_assemble)
    tables = timetable.reconstruct(
        create_raw_df(spark, *first_stop_rows, *last_stop_rows),
        frame(spark, landed.TABLE_SCHEMAS["transit_sites"], []),
    )
    assert values(tables["route_stops"], "site_id", "after_start_s") == [
        (1, 0),
        (2, 300),
    ]
    assert values(tables["journeys"], "journey_id") == list(range(30))


def test_timetable_meets_recall_and_precision_thresholds_on_holdout_days(
    spark, medium_dir
):
    def seconds_of_day_sql(column):
        return f"hour({column}) * 3600 + minute({column}) * 60 + second({column})"

    raw_df = landed.read_raw(spark, medium_dir)
    is_holdout = F.expr(
        "CAST(scheduled AS DATE) IN (DATE '2025-03-12', DATE '2025-03-13')"
    )
    tables = timetable.reconstruct(
        raw_df.where(~is_holdout), landed.sites(spark, medium_dir)
    )
    stop_times_df = tables["trips"].join(
        tables["route_stops"], ["line_id", "direction_code", "pattern_no"]
    )
    daily_stop_times_df = stop_times_df.join(
        tables["calendar"], "service_id"
    ).selectExpr("*", "explode(map(12, wednesday, 13, thursday))")
    stop_key_cols = ("site_id", "line_id", "direction_code")
    predicted = set(
        values(
            daily_stop_times_df.where("value"),
            "key",
            *stop_key_cols,
            "(start_s + after_start_s) % 86400",
        )
    )
    observations_df = departures.get_sightings(
        raw_df.where(is_holdout), "line_id", "direction_code", "scheduled"
    ).dropna()
    actual = set(
        values(
            observations_df,
            "day(scheduled)",
            *stop_key_cols,
            seconds_of_day_sql("scheduled"),
        )
    )
    assert len(actual & predicted) > 0.75 * len(actual) > 500

    # A predicted stop time is verifiable only if a poll showed its line at that site in the preceding 15 minutes.
    poll_times = defaultdict(list)
    for *stop_key, poll_time in set(
        values(
            observations_df,
            "day(seen_at)",
            *stop_key_cols,
            seconds_of_day_sql("seen_at"),
        )
    ):
        poll_times[*stop_key].append(poll_time)
    verifiable = {
        stop_time
        for stop_time in predicted
        if any(
            0 < stop_time[-1] - poll_time < 900
            for poll_time in poll_times[stop_time[:-1]]
        )
    }
    assert len(verifiable & actual) > 0.9 * len(verifiable) > 400

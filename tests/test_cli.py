import pytest

from stopboard import cli
from stopboard.plans.duckdb_sql import FETCHED_SITE_PUNCTUALITY, STORED_SITE_PUNCTUALITY
from stopboard.sources import landed, service
from stopboard.storage.store import MART, STAGING, WAREHOUSE
from tests.comparison import assert_matches_sql
from tests.rows import (
    timestamp_at,
    make_departures_json,
    create_raw_df,
    responses,
    make_observation,
    values,
)


@pytest.fixture
def run(store):
    return lambda *args: cli.main(
        ["--root", store.root, "--prefix", store.prefix, *args], store.spark
    )


def test_builds_all_reports_from_landed_responses(run, store, small_dir, capsys):
    assert run("load", landed.path(small_dir, "site_responses")) == 1
    assert "failed" in capsys.readouterr().out
    assert (
        run("sites", landed.path(small_dir, "transit_sites"))
        == run("tidy")
        == run("build", "--reports")
        == 0
    )
    assert assert_matches_sql(
        store.read(MART, "site_punctuality"), FETCHED_SITE_PUNCTUALITY, small_dir
    )
    assert not store.read(MART, "punctuality_cube").isEmpty()

    run("test")
    assert "load_unfinished" in capsys.readouterr().out
    assert run("show", "mart", "notice_causes") == 0


def test_fetch_requests_each_site(run, store, monkeypatch):
    monkeypatch.setattr(
        service,
        "http_transport",
        lambda: lambda url, timeout: (200, f'{{"departures": [{{"note": "{url}"}}]}}'),
    )
    assert (
        run("fetch", "https://transit.invalid", "1", "2", "--template", "/{key}") == 0
    )
    assert values(store.read(STAGING, "departures_raw"), "_site_id", "note") == [
        (1, "https://transit.invalid/1"),
        (2, "https://transit.invalid/2"),
    ]


def test_ingestion_commands_feed_mart_through_custom_table(run, spark, store, tmp_path):
    def ingest_and_build(*command):
        assert run(*command, "--table", "mine") == run("build", "--table", "mine") == 0
        return values(store.read(MART, "site_punctuality"), "site_id", "n_departures")

    (tmp_path / "extract_date=2025-03-17").mkdir()
    (tmp_path / "extract_date=2025-03-17" / "a.jsonl").write_text(
        '{"departureId": 0, "_site_id": 9, "_ingested_at": "2025-03-17T08:00:00"}\n{"departureId": 0}'
    )
    assert (
        ingest_and_build("backfill", str(tmp_path))
        == ingest_and_build("backfill", str(tmp_path))
        == [(9, 1)]
    )
    for departure_id in (1, 2):
        responses(
            spark, make_departures_json({"departureId": departure_id})
        ).write.parquet(f"{store.root}/landing/{departure_id}")
        assert ingest_and_build("stream", f"{store.root}/landing") == [
            (9, 1 + departure_id)
        ]
    responses(
        spark, make_departures_json({"departureId": 3, "by": {"x": 1}})
    ).write.parquet(f"{store.root}/fetched")
    assert ingest_and_build("load", f"{store.root}/fetched", "--open", "by") == [(9, 4)]
    assert values(store.read(STAGING, "mine"), "departure_id", "to_json(by)") == [
        *((departure_id, None) for departure_id in (0, 0, 1, 2)),
        (3, '{"x":1}'),
    ]


def test_adopt_is_idempotent_and_supports_downstream_commands(
    run, store, odd_dir, odd_rows
):
    assert run("adopt", odd_dir) == run("adopt", odd_dir) == 0
    assert store.read(STAGING, "departures_raw").count() == len(
        odd_rows["departures_raw"]
    )
    assert run("tidy") == run("build") == 0
    assert assert_matches_sql(
        store.read(MART, "site_punctuality"), STORED_SITE_PUNCTUALITY, odd_dir
    )
    assert run("learn") == 0
    assert values(store.read(MART, "delay_forecast_quality"), "n_departures > 0") == [
        True
    ]
    assert run("test") == 1
    assert not {"load_unfinished", "parent_missing"} & set(
        values(store.read(STAGING, "quality_failures"), "test_name")
    )


def test_live_updates_all_streaming_tables_from_one_directory(run, spark, store):
    create_raw_df(spark, make_observation(0, 400), make_observation(200)).write.parquet(
        f"{store.root}/landing"
    )
    assert run("live", f"{store.root}/landing") == run("tidy") == 0
    assert values(store.read(MART, "delay_alerts"), "raised.delay_s", "cleared_at") == [
        (400, timestamp_at(200))
    ]
    assert values(store.read(MART, "closed_hours"), "hour_start") == [timestamp_at(0)]
    assert values(store.read(WAREHOUSE, "latest_departures"), "n_sightings") == [2]


def test_show_exits_with_error_for_missing_table(run):
    with pytest.raises(SystemExit, match="there is no .*mart.absent"):
        run("show", "mart", "absent")

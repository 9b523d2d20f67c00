from datetime import UTC, datetime
from uuid import uuid4

import pytest
import requests

from stopboard.sources import service
from stopboard.storage.store import STAGING
from tests.rows import frame, values

BASE = "https://transit.invalid/v1"


def make_recording_transport(log_dir):
    """Return a fake transport that echoes the URL and timeout and writes one file per call to `log_dir`."""

    def get(url, timeout):
        (log_dir / uuid4().hex).write_text(url)
        if "/13/" in url:
            raise TimeoutError
        return 200, f"{url} {timeout}"

    return get


@pytest.mark.parametrize("keys", [[], [9192], [9302, 9192], [9192, 9192]])
def test_builds_one_request_per_key_in_input_order(spark, keys):
    requests_df = service.build_requests(
        service.create_load_requests(spark, keys), BASE + "/"
    )
    assert values(requests_df, "list_pos", "url") == [
        (position, f"{BASE}/sites/{key}/departures")
        for position, key in enumerate(keys)
    ]


def test_null_key_is_rejected_without_building_url(spark):
    keys_df = service.create_load_requests(spark, [1, None, -2])
    assert values(
        service.build_requests(keys_df, BASE, "/{key}"), "list_pos", "url"
    ) == [
        (0, f"{BASE}/1"),
        (1, f"{BASE}/-2"),
    ]
    assert values(service.refused_requests(keys_df), "reason") == ["null_key"]


def test_string_keys_are_url_encoded(spark):
    assert values(
        service.with_url(
            frame(spark, "code STRING", [("a/b?",)]), BASE, "/{key}", "code"
        ),
        "url",
    ) == [f"{BASE}/a%2Fb%3F"]


def test_url_template_requires_key_placeholder(spark):
    with pytest.raises(ValueError, match="template"):
        service.with_url(service.create_load_requests(spark, [1]), BASE, "/sites")


def test_responses_are_persisted_once_and_read_without_refetching(
    spark, store, tmp_path
):
    source = service.live_source(
        store.table(STAGING, "responses"), BASE, make_recording_transport(tmp_path)
    )
    keys_df = service.create_load_requests(spark, [1, 1, 13, None])
    started_at = datetime.now(UTC).replace(tzinfo=None)
    source(keys_df)
    responses_df = source(keys_df)

    ok_response = (1, 200, f"{BASE}/sites/1/departures 10")
    assert values(responses_df, "site_id", "status", "body") == [
        ok_response,
        ok_response,
        (13, None, None),
    ]
    assert all(
        started_at <= fetched_at <= datetime.now(UTC).replace(tzinfo=None)
        for fetched_at in values(responses_df, "fetched_at")
    )
    assert len(list(tmp_path.iterdir())) == 3
    assert values(source(service.create_load_requests(spark, [2])), "site_id") == [2]


@pytest.mark.parametrize("calls_per_task", [10, service.CALLS_PER_TASK])
def test_retry_after_crash_sends_only_pending_requests(
    spark, store, tmp_path, calls_per_task
):
    def make_source(transport):
        landing_table = store.table(STAGING, "responses")
        return service.live_source(
            landing_table, BASE, transport, parallelism=2, calls_per_task=calls_per_task
        )

    keys_df = service.create_load_requests(spark, range(60))
    recording_transport = make_recording_transport(tmp_path)
    with pytest.raises(service.FetchError, match="sites/41/.*ZeroDivisionError"):
        make_source(
            lambda url, timeout: (
                1 / 0 if "/41/" in url else recording_transport(url, timeout)
            )
        )(keys_df)
    assert store.read(STAGING, "responses").count() == len(list(tmp_path.iterdir())) > 0
    assert (
        values(make_source(recording_transport)(keys_df), "site_id") == list(range(60))
        and len(list(tmp_path.iterdir())) == 60
    )


def test_parallelism_limits_fetch_task_count(spark, tmp_path):
    requests_df = service.with_url(service.create_load_requests(spark, range(20)), BASE)
    responses_df = service.fetch_by_key(
        requests_df, make_recording_transport(tmp_path), parallelism=2
    )
    assert set(values(responses_df, "spark_partition_id()")) <= {0, 1}


def test_http_transport_forwards_timeout_and_decodes_utf8(monkeypatch):
    def fake_get(session, url, timeout):
        response = requests.Response()
        response.status_code, response._content = 404, f"Södra {url} {timeout}".encode()
        response.headers["content-type"] = "text/plain"
        return response

    monkeypatch.setattr(requests.Session, "get", fake_get)
    assert service.http_transport()(BASE, 10) == (404, f"Södra {BASE} 10")

"""The REST page source: paging, retries and a multi-partition offline read."""

import json

import pytest

from orderlake.sources import rest


class Scripted:
    """A transport answering from a list of (status, headers, body) per call.

    All responses in these tests are made up for the test; no server is contacted.
    """

    def __init__(self, answers):
        self.answers = list(answers)
        self.calls = 0

    def get(self, url, attempt):
        self.calls += 1
        status, headers, body = self.answers.pop(0)
        return rest.Response(status, headers, body)


def test_retry_after_replaces_the_wait():
    waits = []
    t = Scripted([(429, {"Retry-After": "7"}, None), (200, {}, json.dumps({"x": 1}))])
    assert rest.fetch_page(t, "u", 5, 2.0, sleep=waits.append) == {"x": 1}
    assert waits == [7.0]


def test_client_error_fails_at_once():
    t = Scripted([(404, {}, None)])
    with pytest.raises(rest.FetchError):
        rest.fetch_page(t, "u", 5, 2.0, sleep=lambda s: None)
    assert t.calls == 1


def test_server_errors_back_off_then_give_up():
    waits = []
    t = Scripted([(503, {}, None)] * 5)
    with pytest.raises(rest.FetchError):
        rest.fetch_page(t, "u", 5, 2.0, sleep=waits.append)
    assert waits == [2.0, 4.0, 8.0, 16.0]


def saved(folder, **pages):
    """Save made-up pages by request; returns the URL to read them from."""
    for request, body in pages.items():
        (folder / request).write_text(json.dumps(body))
    return folder.as_uri()


def test_paged_read_splits_pages_across_partitions(spark, tmp_path):
    url = saved(tmp_path, **{f"widgets?skip={skip}&limit=100": {"widgets": [{"id": i} for i in range(skip, min(skip + 100, 250))], "total": 250}
                             for skip in (0, 100, 200)})
    df = rest.read_entity(spark, url, "widgets", pages_per_partition=1)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(json.loads(r.record)["id"] for r in df.collect()) == list(range(250))


def test_missing_page_is_reported(spark, tmp_path):
    url = saved(tmp_path, **{"widgets?skip=0&limit=1": {"widgets": [{"id": 1}], "total": 2}})
    rows = rest.read_entity(spark, url, "widgets", limit=1, backoff_seconds=0, on_error="skip").collect()
    assert [(r.page_skip, r.record_index, r.fetch_error is None) for r in rows] == [(0, 0, True), (1, None, False)]


def test_no_total_means_one_page(spark, tmp_path):
    url = saved(tmp_path, **{"widgets?skip=0&limit=100": {"data": [{"id": 1}, {"id": 2}]}})
    assert rest.read_entity(spark, url, "widgets").count() == 2


def test_page_numbered_endpoints(spark, tmp_path):
    url = saved(tmp_path, **{f"orders?page={n}&limit=1": {"data": [{"id": n}], "total": 2, "page": n} for n in (1, 2)})
    df = rest.read_entity(spark, url, "orders", paging="page", limit=1)
    assert sorted(json.loads(r.record)["id"] for r in df.collect()) == [1, 2]

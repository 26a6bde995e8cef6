"""Tests for page fetching, using fake HTTP responses with no network access."""

from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from feedlake.catalog import DEFAULT_CATALOG
from feedlake.plans.fetch import fetch_pages, http_get
from feedlake.plans.ingest import plan_requests
from tests.rows import table, values

URL = "https://feed.example/api/v3/post/list"


@pytest.mark.parametrize(
    ("reply", "expected"),
    [
        (addinfourl(BytesIO('["é"]'.encode()), {}, URL, 200), (200, '["é"]')),
        (HTTPError(URL, 429, "slow down", {}, None), (429, None)),
        (URLError("no such host"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_on_success_or_error(
    monkeypatch, reply, expected
):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (URL, 30)
        if isinstance(reply, Exception):
            raise reply
        return reply

    monkeypatch.setattr("feedlake.plans.fetch.urlopen", fake_urlopen)
    assert http_get(URL) == expected


def test_retries_only_failed_pages(spark, tmp_path):
    def fake_http_get(url):
        if "sort=New" in url:
            return None, None
        if "sort=Scaled" in url and not (tmp_path / "asked").exists():
            (tmp_path / "asked").touch()
            return 429, "slow down"
        return 200, f'["{url}"]'

    requests = plan_requests(DEFAULT_CATALOG, table(spark, "api_responses", []))
    responses = fetch_pages(requests, "run", fake_http_get, retry_seconds=0).where(
        "source = 'posts'"
    )
    assert values(
        responses.where("tag IN ('hot', 'new', 'scaled')"), "tag", "attempt", "status"
    ) == [
        ("hot", 1, 200),
        *[("new", attempt, None) for attempt in (1, 2, 3)],
        ("scaled", 1, 429),
        ("scaled", 2, 200),
    ]
    assert values(responses.where("tag = 'hot'"), "body") == [
        ('["https://feed.example/api/v3/post/list?sort=Hot&limit=50&type_=All"]',)
    ]

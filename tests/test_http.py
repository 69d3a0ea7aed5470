"""Fetching from a live service. The services here are made up for the tests and never touch a network."""

import json
from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from malthouse.errors import FetchError
from malthouse.plans.load import run_load
from malthouse.sources import http
from malthouse.sources.http import HttpSource, http_get, request_page
from malthouse.sources.paging import FetchOptions, Listing
from tests.support import RUN_1, frame, collect_sorted_rows


def service(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Return one record per page, an empty list for page number ``empty``, and no response for page number ``dead``."""
    query = {
        name: int(values[0]) for name, values in parse_qs(urlsplit(url).query).items()
    }
    if query["page"] == query.get("dead"):
        return None, None
    return 200, json.dumps(
        []
        if query["page"] == query["empty"]
        else [{"id": f"{query['empty']}-{query['page']}"}]
    )


def source(*queries: str, **settings: int) -> HttpSource:
    feeds_df = frame(
        enumerate(f"https://listing.example/?{query}" for query in queries),
        "feed_id int, url string",
    )
    return HttpSource(
        feeds_df,
        FetchOptions(backoff_seconds=0),
        service,
        block_pages=2,
        parallel_requests=2,
        **settings,
    )


@pytest.mark.parametrize(
    ("answers", "waits", "has_records"),
    [
        ([(200, '[{"id": "a"}]')], 0, True),
        ([(429, "[]"), (200, "[]")], 2, False),
        ([(None, None), (200, '[{"id": "cut'), (200, "[{}]")], 6, True),
        ([(200, "[1]"), (200, '[{"a": NaN}]'), (404, "[{}]")], 6, False),
    ],
)
def test_request_page_makes_up_to_three_attempts_with_backoff(
    monkeypatch, answers, waits, has_records
):
    delays, requests = [], []
    monkeypatch.setattr(http.time, "sleep", delays.append)

    def fake_transport(url, timeout_seconds):
        requests.append((url, timeout_seconds))
        return answers[len(requests) - 1]

    attempts = request_page(
        fake_transport, FetchOptions(), "https://listing.example/all", 7
    )
    assert requests == [("https://listing.example/all?page=7&per_page=200", 30)] * len(
        answers
    )
    assert (len(attempts), sum(delays), attempts[-1]["has_records"]) == (
        len(answers),
        waits,
        has_records,
    )


@pytest.mark.parametrize(
    ("reaction", "expected"),
    [
        (addinfourl(BytesIO("\ufeff[é]".encode()), {}, "", 200), (200, "[é]")),
        (addinfourl(BytesIO(b'[{"id": "\xff"}]'), {}, "", 200), (None, None)),
        (HTTPError("", 503, "busy", {}, None), (503, None)),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_without_raising(
    monkeypatch, reaction, expected
):
    def fake_urlopen(request, timeout):
        if isinstance(reaction, Exception):
            raise reaction
        return reaction

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http_get("https://listing.example/", 1) == expected


def test_pagination_stops_at_first_empty_page_of_each_feed():
    responses_df = source("empty=10&dead=11", "empty=1", "empty=3").responses([RUN_1])
    records = collect_sorted_rows(
        Listing.index(responses_df).numbered_records().select("record_no", "record")
    )
    expected_ids = [*(f"10-{page}" for page in range(1, 10)), "3-1", "3-2"]
    assert [(record_no, json.loads(text)["id"]) for record_no, text in records] == list(
        enumerate(expected_ids, 1)
    )


def test_load_fails_when_page_retries_are_exhausted(lake):
    with pytest.raises(FetchError, match="Page 1 of feed 1 gave no answer in 3 tries"):
        run_load(source("empty=2", "empty=5&dead=1"), lake)


def test_feed_exceeding_max_pages_raises_instead_of_truncating():
    with pytest.raises(FetchError, match="has not ended"):
        source("empty=0", max_pages=4).responses([RUN_1])


def test_rejects_invalid_fetch_options():
    with pytest.raises(ValueError):
        FetchOptions(max_tries=0)

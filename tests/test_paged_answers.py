"""Answers of a paged resource: links in headers, lost pages, odd bodies and stalled requests."""

from __future__ import annotations

import io
import json
import urllib.error

import pytest

from farebox.sources import api


class Answer(io.BytesIO):
    def __init__(self, body, link=None):
        super().__init__(json.dumps(body).encode())
        self.headers = {"Link": link} if link else {}


@pytest.fixture
def served(monkeypatch):
    """Answers by address, made up for the tests; an exception is raised instead of given."""
    answers, timeouts = {}, []

    def urlopen(request, timeout):
        timeouts.append(timeout)
        found = answers.get(request.full_url) or urllib.error.HTTPError(request.full_url, 404, "", {}, None)
        if isinstance(found, list):
            found = found.pop(0)
        if isinstance(found, Exception):
            raise found
        return found

    monkeypatch.setattr(api.urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(api.time, "sleep", lambda seconds: None)
    return answers, timeouts


def records(**options):
    reader = api.PagedJsonReader({"url": "http://x/items?page={page}", **options})
    return [json.loads(record) for part in reader.partitions() for _, record in reader.read(part)]


def test_bare_lists_are_followed_through_link_headers(served):
    served[0].update({
        "http://x/items?page=1": Answer([1, 2], '<http://x/items?page=9>; rel="last", </items?page=2>; rel="next"'),
        "http://x/items?page=2": Answer([3], '<http://x/items?page=1>; rel="prev"')})
    assert records(paginator="next_link") == [1, 2, 3]


def test_a_page_that_vanishes_is_an_error(served):
    served[0]["http://x/items?page=1"] = Answer({"items": [1], "next": "http://x/items?page=2"})
    with pytest.raises(FileNotFoundError):
        records(paginator="next_link")


def test_an_answer_without_records_is_an_error(served):
    served[0]["http://x/items?page=1"] = Answer({"message": "refused"})
    with pytest.raises(ValueError, match="message"):
        records()


def test_a_stalled_request_is_repeated(served):
    served[0]["http://x/items?page=1"] = [TimeoutError(), Answer({"items": [7]})]
    assert records(paginator="single", timeout="3") == [7]
    assert served[1] == [3, 3]

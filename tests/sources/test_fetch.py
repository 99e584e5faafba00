import io
from urllib.error import HTTPError

import pytest

from tests.support.compare import sorted_values
from tripframe.config import Service
from tripframe.sources import fetch as fetching

# Dummy credentials for testing only.
PARAMS = {"key": "made up/key"}
HEADERS = {"X-Key": "made-up-header"}


def echo(url, params, headers):
    if (params, headers) != (PARAMS, HEADERS):
        raise PermissionError("no credentials")
    if url.endswith("7"):
        raise OSError(f"cannot reach {url}?key=made+up%2Fkey with {headers['X-Key']}")
    if url.endswith("8"):
        raise TimeoutError
    return f"É {url}"


@pytest.mark.parametrize("threads", [1, 3])
def test_fetch_returns_body_or_redacted_error_per_request(spark, threads):
    def build_expected_row(url):
        errors = {"7": f"cannot reach {url}?key=*** with ***", "8": "TimeoutError"}
        return (
            (url, None, errors[url[-1]])
            if url[-1] in errors
            else (url, f"É {url}", None)
        )

    urls = [f"/{i:03}" for i in range(700)]
    requests_df = spark.createDataFrame([(url,) for url in urls], "url string")
    service = Service("", PARAMS, HEADERS, tasks=2, threads=threads)
    actual = sorted_values(
        fetching.fetch(requests_df, service, echo), "url", "body", "error_text"
    )
    assert actual == [build_expected_row(url) for url in urls]


def test_service_repr_hides_credentials():
    assert "made" not in repr(Service("https://example.invalid", PARAMS, HEADERS))


def test_http_get_sends_credentials_and_returns_body_on_http_error(monkeypatch):
    sent_requests = []

    def raise_rate_limit_error(request, timeout):
        sent_requests.append(request)
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(fetching, "urlopen", raise_rate_limit_error)
    assert (
        fetching.http_get("https://example.invalid/RR*/AMS ", PARAMS, HEADERS)
        == "slow down"
    )
    assert (
        sent_requests[0].full_url
        == "https://example.invalid/RR*/AMS%20?key=made+up%2Fkey"
    )
    assert sent_requests[0].unredirected_hdrs == {"X-key": "made-up-header"}

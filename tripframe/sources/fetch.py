"""Call a service from the executors, once per request row."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from urllib.error import HTTPError
from urllib.parse import quote, quote_plus, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from tripframe.config import Service
from tripframe.schemas import FETCH_RESULT, build_schema

# Takes the URL, the query parameters and the headers. Returns the response body or raises.
Transport = Callable[[str, Mapping[str, str], Mapping[str, str]], str]

# Response bodies are much larger than requests, so return them to Spark in small chunks.
_CALLS_PER_PORTION = 256


def http_get(
    url: str, params: Mapping[str, str], headers: Mapping[str, str], timeout: float = 30
) -> str:
    """Send a GET request and return the response body. This is the default transport.

    An HTTP error status does not raise, because its body describes the error.
    """
    request = Request(
        quote(url, safe=":/*") + (f"?{urlencode(params)}" if params else "")
    )
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.read().decode("utf-8", errors="replace")


def fetch(
    requests: DataFrame, service: Service, transport: Transport = http_get
) -> DataFrame:
    """Fetch each row's `url` and add `body`, `error_text` and `received_at` columns.

    Failed calls are recorded with credentials masked and are not retried. Every Spark action on
    the result calls the service again, so write it to a table before using it.
    """
    return fetch_distributed(distribute_requests(requests, service), service, transport)


def task_count(requests: DataFrame, service: Service) -> int:
    """Return the maximum number of tasks that may call the service concurrently."""
    return service.tasks or requests.sparkSession.sparkContext.defaultParallelism


def distribute_requests(requests: DataFrame, service: Service) -> DataFrame:
    """Repartition the requests evenly across the tasks that may call the service."""
    return requests.repartition(task_count(requests, service), *requests.columns)


def fetch_distributed(
    requests: DataFrame, service: Service, transport: Transport
) -> DataFrame:
    """Fetch requests already partitioned by `distribute_requests`, without another shuffle."""
    return requests.coalesce(task_count(requests, service)).mapInArrow(
        partial(_fetch_batches, service, transport),
        build_schema(requests.schema, FETCH_RESULT),
    )


def _fetch_batches(
    service: Service, transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fetch_url = partial(_call, service, transport)
    with ThreadPoolExecutor(service.threads) as pool:
        map_fn = pool.map if service.threads > 1 else map
        for batch in batches:
            for start in range(0, batch.num_rows, _CALLS_PER_PORTION):
                chunk = batch.slice(start, _CALLS_PER_PORTION)
                bodies, errors, timestamps = zip(
                    *map_fn(fetch_url, chunk["url"].to_pylist())
                )
                yield (
                    chunk.append_column("body", pa.array(bodies, pa.string()))
                    .append_column("error_text", pa.array(errors, pa.string()))
                    .append_column(
                        "received_at", pa.array(timestamps, pa.timestamp("us"))
                    )
                )


def _call(
    service: Service, transport: Transport, url: str
) -> tuple[str | None, str | None, datetime]:
    body = error_text = None
    try:
        body = transport(url, service.params, service.headers)
    except Exception as error:
        error_text = _mask_credentials(str(error) or type(error).__name__, service)
    return body, error_text, datetime.now().replace(microsecond=0)


def _mask_credentials(message: str, service: Service) -> str:
    secrets = filter(None, [*service.params.values(), *service.headers.values()])
    variants = {
        encode(secret) for secret in secrets for encode in (str, quote, quote_plus)
    }
    for variant in sorted(variants, key=len, reverse=True):
        message = message.replace(variant, "***")
    return message

"""Fetch listing pages over HTTP on the executors."""

import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake import __version__
from feedlake.operators.picks import union_all
from feedlake.plans.ingest import PAGE_KEYS, with_outcome
from feedlake.plans.scheduled import MAX_ATTEMPTS
from feedlake.sources.workspace import materialize

# Takes a URL and returns the HTTP status (None on a network error) and the response body.
Transport = Callable[[str], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "status": "int32",
        "elapsed_ms": "int32",
        "body": "string",
    }
)
_OUTPUT_SCHEMA = (
    "source string, tag string, page int, url string, "
    "fetched_at timestamp_ntz, status int, elapsed_ms int, body string"
)


def http_get(url: str, timeout_seconds: float = 30) -> tuple[int | None, str | None]:
    """Send a GET request, following redirects. This is the default `Transport`."""
    request = Request(url, headers={"User-Agent": f"feedlake/{__version__}"})
    try:
        with urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def fetch_pages(
    requests: DataFrame,
    run_id: str,
    get: Transport = http_get,
    max_connections: int = 4,
    retry_seconds: float = 300,
) -> DataFrame:
    """Fetch each page's `url` and return one response row per attempt.

    Failed pages are retried together after a delay on the driver, so no task sits idle. Each
    attempt is materialized immediately, so reading the result never repeats a request.
    """
    attempts = []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        pages = requests.select(*PAGE_KEYS, "url").repartition(max_connections, "url")
        responses = (
            pages.mapInArrow(partial(_fetch_batches, get), _OUTPUT_SCHEMA)
            .withColumns({"run_id": F.lit(run_id), "attempt": F.lit(attempt)})
            .withColumn("response_id", F.expr("xxhash64(run_id, attempt, url) >>> 1"))
        )
        attempts.append(materialize(responses))
        requests = with_outcome(attempts[-1]).where("outcome != 'success'")
        if attempt == MAX_ATTEMPTS or requests.isEmpty():
            break
        time.sleep(retry_seconds)
    return union_all(attempts).drop("url")


def _fetch_batches(
    get: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = pa.unify_schemas([batch.schema, _RESPONSE_SCHEMA])
        for page in batch.to_pylist():
            page["fetched_at"], start_time = datetime.now(UTC), time.monotonic()
            page["status"], page["body"] = get(page["url"])
            page["elapsed_ms"] = round(1000 * (time.monotonic() - start_time))
            yield pa.RecordBatch.from_pylist([page], schema)

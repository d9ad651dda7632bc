"""Fetching the store API as a distributed job, landing every response once.

The API has a count endpoint (``{"number_stores": n}``) and one endpoint per
store id. The count is one request on the driver and only sizes the job;
the per-store requests run on the executors, ``spark.range(n)`` split into
partitions whose number caps the concurrent requests. Each response is
landed as ``(store_id, fetched_at, status, body)``; failed attempts are
retried a bounded number of times, connection failures included, and a
store that still has no answer fails the job by name. Every attempt is kept, so the store
table is later derived from the log by a latest-wins merge
(``store_api.parse_store_responses``). Because a retried task repeats its
requests, the log should be written once and read from storage afterwards.

Headers (such as an API key) are passed to the fetch function only; they
never appear in a column or a log line.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Workers need only the standard library and pandas to run the fetch.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "store_id bigint, fetched_at timestamp_ntz, status int, body string"
NO_ANSWER = 0
RETRY_STATUSES = (NO_ANSWER, 429, 500, 502, 503, 504)


def http_get(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    """(status, body) of a GET; NO_ANSWER and the reason if the connection fails or times out.

    file:// URLs read a local file (status 200, or 404 if absent).
    """
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException) as err:
        if isinstance(getattr(err, "reason", None), FileNotFoundError):
            return 404, json.dumps({"message": "not found"})
        return NO_ANSWER, json.dumps({"message": f"no answer: {err}"})


def count_items(count_url: str, headers: dict | None = None, field: str = "number_stores",
                timeout: float = 30.0, get=http_get) -> int:
    """The item count from the count endpoint (one request, on the driver)."""
    status, body = get(count_url, headers or {}, timeout)
    if status != 200:
        raise RuntimeError(f"count endpoint answered {status}")
    return int(json.loads(body)[field])


def _fetcher(item_url: str, headers: dict, timeout: float, attempts: int, backoff: float, get):
    def fetch(batches):
        for pdf in batches:
            rows = []
            for store_id in pdf["id"]:
                url = f"{item_url}{int(store_id)}"
                for attempt in range(attempts):
                    status, body = get(url, headers, timeout)
                    rows.append((int(store_id), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                                 int(status), body))
                    if status not in RETRY_STATUSES:
                        break
                    time.sleep(backoff * (2 ** attempt))
                else:
                    raise RuntimeError(f"store {int(store_id)} gave no usable answer in {attempts} attempts, last status {status}")
            yield pd.DataFrame(rows, columns=["store_id", "fetched_at", "status", "body"])
    return fetch


def fetch_item_responses(spark: SparkSession, count_url: str, item_url: str, headers: dict | None = None,
                         partitions: int | None = None, timeout: float = 30.0, attempts: int = 4,
                         backoff: float = 0.5, get=http_get, get_count=http_get) -> DataFrame:
    """The response log of one request (plus bounded retries) per item id 0..n-1.

    ``get(url, headers, timeout) -> (status, body)`` can be replaced, for
    example by a client with connection pooling; ``get_count`` does the same
    for the one request of the count.
    """
    n = count_items(count_url, headers, timeout=timeout, get=get_count)
    parts = partitions or max(1, min(n, spark.sparkContext.defaultParallelism))
    ids = spark.range(0, n, numPartitions=parts)
    return ids.mapInPandas(_fetcher(item_url, dict(headers or {}), timeout, attempts, backoff, get),
                           RESPONSE_SCHEMA)

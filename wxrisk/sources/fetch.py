"""Fetching forecasts from the remote service, in parallel on the executors.

The transport is a caller-supplied factory returning a callable
``transport(request) -> (status, body)``; ``request`` is the request row as
a dict (``seq``, ``id``, ``url`` and any extra columns). Credentials live in
the transport, never in columns or plans. Failed calls and 429 or 5xx answers
are tried again, up to ``max_attempts`` times; a request that fails to the end
has a null status.

Lazy plans re-run side effects, so the fetched rows are landed once
(``land_responses``) and every later step reads the landed table.
"""

from __future__ import annotations

import queue
import threading
import time
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.schemas import FORECAST_RESPONSES
from wxrisk.session import checkpoint, ship_local_code

RETRY_STATUSES = {429, 500, 502, 503, 504}
#: Landed requests are numbered run by run: a run's number times this, plus the request's own.
RUN_STEP = 1 << 32
FETCHED_SCHEMA = "seq long, id string, url string, status int, body string, attempt int, fetched_at timestamp"

Transport = Callable[[Mapping], tuple]


def answer_within(transport: Transport, request: Mapping, seconds: float) -> tuple:
    """The transport's (status, body); both null when it fails or takes longer."""
    answers: queue.SimpleQueue = queue.SimpleQueue()

    def call() -> None:
        try:
            answers.put(transport(request))
        except Exception:
            answers.put((None, None))

    threading.Thread(target=call, daemon=True).start()
    try:
        return answers.get(timeout=seconds)
    except queue.Empty:
        return None, None


def fetch_forecasts(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    max_attempts: int = 3,
    parallelism: int | None = None,
    call_seconds: float = 60.0,
    wait_seconds: float = 1.0,
) -> DataFrame:
    """One fetched row per request: status, body, attempts used, fetch time.

    ``parallelism`` (default: the session's cores) caps the number of
    concurrent connections; requests are spread round-robin over them. A call
    may take ``call_seconds``. The requests of a batch that failed are tried
    again together, after a wait that starts at ``wait_seconds`` and doubles.
    """
    parallelism = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    ship_local_code()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            pending, fetched = pdf.to_dict("records"), []
            for attempt in range(1, max_attempts + 1):
                failed = []
                for request in pending:
                    status, body = answer_within(transport, request, call_seconds)
                    if attempt < max_attempts and (status is None or status in RETRY_STATUSES):
                        failed.append(request)
                    else:
                        fetched.append((request["seq"], request["id"], request["url"], status, body, attempt,
                                        pd.Timestamp.now(tz="UTC")))
                pending = failed
                if not pending:
                    break
                time.sleep(wait_seconds * 2 ** (attempt - 1))
            yield pd.DataFrame(fetched, columns=["seq", "id", "url", "status", "body", "attempt", "fetched_at"])

    return requests.repartition(parallelism).mapInPandas(run, FETCHED_SCHEMA)


def land_responses(fetched: DataFrame, run_id: int, path: str) -> DataFrame:
    """Append the fetched rows of one run to the landing table (partitioned by
    run_id) and return them read back from storage. ``seq`` becomes unique over
    runs and grows with them; a run fetched again supersedes its earlier rows.

    The fetch is materialised first (a reliable checkpoint), so the remote
    calls run once even if the write is retried, and ``landed_at`` is taken
    after the fetch completed.
    """
    fetched = checkpoint(fetched)
    landed = fetched.select(
        (F.lit(run_id).cast("long") * RUN_STEP + F.col("seq")).alias("seq"), F.lit(run_id).cast("int").alias("run_id"), "id", "status", "body", "attempt",
        "fetched_at", F.current_timestamp().alias("landed_at"),
    )
    landed.write.mode("append").partitionBy("run_id").parquet(path)
    return landed.sparkSession.read.schema(FORECAST_RESPONSES).parquet(path).where(
        F.col("run_id") == run_id).select(*[f.name for f in FORECAST_RESPONSES.fields])

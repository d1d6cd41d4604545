"""Publishing city documents to an external key-value store.

Each executor partition opens one client from a caller-supplied factory and
sends its documents in batches. Keys are ``<prefix>:<snapshot>:<city>``, so a
retried task rewrites the same keys with the same values (idempotent). The
pointer key ``<prefix>:current`` is switched to the new snapshot only after
every partition succeeded, so readers never follow a half-published snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.session import ship_local_code


class KeyValueClient(Protocol):
    def put_many(self, items: list[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


def document_key(prefix: str, snapshot: str):
    return F.concat(F.lit(f"{prefix}:{snapshot}:"), F.col("city"))


def publish_documents(
    docs: DataFrame,
    snapshot: str,
    client_factory: Callable[[], KeyValueClient],
    prefix: str = "risk",
    batch_size: int = 500,
) -> int:
    """Send (city, doc) rows as ``prefix:snapshot:city -> doc``; returns the row count."""
    keyed = docs.select(document_key(prefix, snapshot).alias("key"), F.col("doc").alias("value"))
    ship_local_code()

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: list[tuple[str, str]] = []
            for row in rows:
                batch.append((row["key"], row["value"]))
                if len(batch) >= batch_size:
                    client.put_many(batch)
                    batch = []
            if batch:
                client.put_many(batch)
        finally:
            client.close()

    keyed.foreachPartition(send)
    pointer = client_factory()
    try:
        pointer.put_many([(f"{prefix}:current", snapshot)])
    finally:
        pointer.close()
    return docs.count()

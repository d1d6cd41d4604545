"""Continuously maintained views over landed responses: current risk per
city and hazard counts per day.

Every fetch of a request (seq) belongs to the run of that request, so each
view is a combination of independent per-run partial results. Each
micro-batch
1. lands its rows exactly once (raw landing table, partitioned by run_id),
2. parses them and appends them, again exactly once, to a narrow parsed
   log (no body; partitioned by run_id),
3. recomputes the partial results of the runs it touches only, reading
   just those run partitions of the parsed log (the latest fetch of each
   seq wins, so refetches and late rows are handled in any arrival order),
4. replaces the partial results of those runs (one row per run and key,
   partitioned by run_id), and
5. stores a new version of the view combined from all partials.
Readers see whole versions of the view only, and a replayed batch replaces
the same partials again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wxrisk.functions import flags
from wxrisk.operators import responses as R
from wxrisk.operators import risk as K
from wxrisk.schemas import RISK
from wxrisk.sources.store import SnapshotStore
from wxrisk.streaming.landing import LANDED_COLUMNS, _read_any, append_new, runs_of

PARSED = ["reason", "city", "min_temp", "max_temp", "radiations", "wind_kmh"]

DAILY_COUNTS = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in [("day", "date"), ("records", "long"), ("frost", "long"),
                     ("heat", "long"), ("uv", "long"), ("wind", "long")]
    ],
})


def latest_valid_per_seq(log: DataFrame) -> DataFrame:
    return R.valid_records(R.latest_per_seq(log))


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


RISK_PARTIAL = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in [("run_id", "integer"), ("city", "string"), ("seq", "long"), ("min_temp", "double"),
                     ("max_temp", "double"), ("radiations", "string"), ("wind_kmh", "double")]
    ],
})

DAY_PARTIAL = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}}
        for n, t in [("run_id", "integer"), ("day", "date"), ("records", "long"), ("frost", "long"),
                     ("heat", "long"), ("uv", "long"), ("wind", "long")]
    ],
})


def risk_partials(log_runs: DataFrame) -> DataFrame:
    """Per (run, city): the valid record with the greatest seq in that run."""
    valid = latest_valid_per_seq(log_runs)
    return K.latest_by(valid, ["run_id", "city"], "seq", ["seq", *R.METRIC_COLUMNS])


def risk_combine(partials: DataFrame) -> DataFrame:
    """Current risk per city: the run winners' record with the greatest seq."""
    return K.risk_table(K.latest_metrics_per_city(partials))


def day_partials(log_runs: DataFrame) -> DataFrame:
    """Per (run, UTC day of fetch): valid current records and their flags."""
    valid = latest_valid_per_seq(log_runs).withColumn("day", utc_day(F.col("fetched_at")))
    return valid.groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(flags.frost_flag(F.col("min_temp"))).alias("frost"),
        F.sum(flags.heat_flag(F.col("max_temp"))).alias("heat"),
        F.sum(flags.uv_flag(F.col("radiations"))).alias("uv"),
        F.sum(flags.wind_flag(F.col("wind_kmh"))).alias("wind"),
    )


def day_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day").agg(*[F.sum(c).cast("long").alias(c) for c in ("records", "frost", "heat", "uv", "wind")])


class IncrementalView:
    """A view combined from per-run partial results, refreshed per micro-batch."""

    def __init__(self, root: str, key: str, partial: Callable[[DataFrame], DataFrame],
                 combine: Callable[[DataFrame], DataFrame], partial_schema: StructType, schema: StructType):
        self.root = root.rstrip("/")
        self.key = key
        self.partial = partial
        self.combine = combine
        self.partial_schema = partial_schema
        self.schema = schema

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def parsed_log(self) -> str:
        return f"{self.root}/parsed"

    def store(self, spark) -> SnapshotStore:
        return SnapshotStore(spark, f"{self.root}/view", self.schema, self.key, with_jsonl=False, by_range=False)

    def replace_partials(self, log_runs: DataFrame, runs: list[int]) -> DataFrame:
        """Replace the partial results of ``runs``; returns those of all runs.

        One row without a key stands for each run, so that a run left with
        no valid record replaces its earlier results too."""
        spark, path = log_runs.sparkSession, f"{self.root}/partials"
        marks = spark.createDataFrame([(run,) for run in runs], "run_id int").coalesce(1)
        fresh = self.partial(log_runs).unionByName(marks, allowMissingColumns=True)
        (fresh.select(*self.partial_schema.names).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
        return spark.read.schema(self.partial_schema).parquet(path).where(F.col(self.key).isNotNull())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = ["seq", "fetched_at"]
        rows = batch.select(*LANDED_COLUMNS)
        runs = runs_of(rows)
        if not runs:
            return
        # Each append is idempotent on its own table, so a batch replayed
        # after a failure between the two appends completes both. Bodies are parsed
        # before copies are dropped, so that only the landing moves them between tasks.
        append_new(rows, self.landing, key, runs)
        append_new(R.describe(rows, PARSED), self.parsed_log, key, runs)
        log_runs = _read_any(spark, self.parsed_log).where(F.col("run_id").isin(runs))
        view = self.combine(self.replace_partials(log_runs, runs))
        self.store(spark).write(view.select(*self.schema.names), label=f"batch {batch_id}")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def read(self, spark) -> DataFrame:
        return self.store(spark).read()


def risk_latest_view(root: str) -> IncrementalView:
    """Current risk per city, kept up to date as responses land."""
    return IncrementalView(root, "city", risk_partials, risk_combine, RISK_PARTIAL, RISK)


def daily_counts_view(root: str) -> IncrementalView:
    """Valid records and hazard flags per UTC day of fetch, late rows included."""
    return IncrementalView(root, "day", day_partials, day_combine, DAY_PARTIAL, DAILY_COUNTS)

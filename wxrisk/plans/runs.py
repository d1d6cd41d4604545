"""Run-by-run jobs that keep persistent tables and resume after a stop."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wxrisk.operators import responses as R
from wxrisk.operators import risk as K
from wxrisk.operators.history import differences
from wxrisk.plans.forecast import CLASSIFIED_RESPONSES_SQL, VALIDATION, latest_run_id, run_metrics
from wxrisk.schemas import CITY_METRICS, RISK
from wxrisk.session import checkpoint, fresh_dir
from wxrisk.sources.store import SnapshotStore, new_version
from wxrisk.sources.tables import forecast_responses

MERGED = StructType(
    [CITY_METRICS["city"], StructField("run_id", IntegerType(), True)]
    + [CITY_METRICS[c] for c in ("seq", "id", "min_temp", "max_temp", "radiations", "wind_kmh")]
)
HISTORY = StructType([StructField("run_id", IntegerType(), True)] + list(RISK.fields))
DONE = StructType([StructField("run_id", IntegerType(), False), StructField("version", StringType(), False)])


def per_run_latest(metrics: DataFrame) -> DataFrame:
    """Per (run_id, city), the valid record with the greatest seq in that run."""
    cols = ["seq", "id", "min_temp", "max_temp", "radiations", "wind_kmh"]
    return K.latest_by(metrics, ["run_id", "city"], "seq", cols)


def merge_city_metrics(spark: SparkSession, base: str, table_root: str) -> DataFrame:
    """Upsert each run's city metrics into the persistent table at
    ``table_root``, one run at a time in ascending run order.

    Every merged run is committed as a new table version labelled with the
    run, so a restart continues at the first run not yet merged and merging
    a run again is a no-op. Only runs not yet merged are parsed, all in one
    pass, and kept in a folder for each run; each round then reads that run's
    rows and the current table.
    """
    store = SnapshotStore(spark, table_root, MERGED, with_jsonl=False, by_range=False)
    done = {int(x) for x in store.labels()}
    pending, folder = run_metrics(spark, base, ~F.col("run_id").isin(sorted(done)) if done else None), fresh_dir(spark, "run-updates")
    per_run_latest(pending).repartitionByRange("run_id", "city").write.partitionBy("run_id").parquet(folder)
    updates = spark.read.schema(MERGED).parquet(folder)
    runs = sorted(r["run_id"] for r in updates.select("run_id").distinct().collect())
    version = store.current_version()
    cols = [f.name for f in MERGED.fields]
    for run in runs:
        upd = updates.where(F.col("run_id") == run).select(*cols)
        # Upsert as one aggregation: per city, the row of the newest run wins
        # (the stored row comes from an earlier run than the update).
        both = store.read(version).unionByName(upd)
        table = both.groupBy("city").agg(
            F.max_by(F.struct(*cols), F.struct("run_id", "seq")).alias("_r")
        ).select(*[F.col(f"_r.{c}").alias(c) for c in cols])
        version = store.write(table, label=str(run))
    return store.read(version)


def city_metrics_merge(spark: SparkSession, base: str) -> DataFrame:
    """Every run merged into a fresh persistent city table; the final table."""
    return merge_city_metrics(spark, base, fresh_dir(spark, "city-metrics"))


def backfill_snapshots(spark: SparkSession, base: str, root: str, runs: list[int] | None = None) -> DataFrame:
    """Store one risk snapshot per run under ``root`` and return all of them.

    All pending runs are scored in one pass over the landed history and
    written to a new version folder, split by run. Then a log names that
    version as the current one of each of those runs, with or without a valid
    record: readers follow the log, so a run's snapshot is replaced whole, by
    nothing if need be, and a write that was cut off is never seen. A restart
    resumes with the runs not yet logged. ``runs`` names runs to do, or do
    again, instead; only their snapshots are replaced.
    """
    data, log = f"{root}/snapshots", f"{root}/_done"

    def current() -> DataFrame:
        try:
            return spark.read.schema(DONE).json(log).groupBy("run_id").agg(F.max("version").alias("version"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], DONE)

    if runs is None:
        landed = forecast_responses(spark, base).select("run_id").distinct()
        runs = [r["run_id"] for r in landed.join(current(), "run_id", "left_anti").collect()]
    if runs:
        version = new_version()
        history = K.risk_per_run(run_metrics(spark, base, F.col("run_id").isin(list(runs)))).select(*HISTORY.names)
        (history.repartitionByRange("run_id", "city").sortWithinPartitions("run_id", "city")
         .write.partitionBy("run_id").parquet(f"{data}/version={version}"))
        spark.createDataFrame([(r, version) for r in sorted(set(runs))], DONE).coalesce(1).write.mode("append").json(log)
    done = current()
    if done.isEmpty():
        return spark.createDataFrame([], HISTORY)
    stored = spark.read.schema(StructType([*HISTORY.fields, DONE["version"]])).parquet(data)
    return stored.join(F.broadcast(done), ["run_id", "version"]).select(*HISTORY.names)


def risk_backfill_history_stored(spark: SparkSession, base: str) -> DataFrame:
    """The per-run snapshots stored under a fresh root and read back."""
    return backfill_snapshots(spark, base, fresh_dir(spark, "backfill"))


def late_landing_corrections(spark: SparkSession, base: str, hours: int = 6) -> DataFrame:
    """Per run, the cities whose risk changed through responses that landed more
    than ``hours`` after the run's first fetch, when its snapshot was due."""
    responses = forecast_responses(spark, base)
    due = responses.groupBy("run_id").agg((F.min("fetched_at") + F.make_dt_interval(hours=F.lit(hours))).alias("due"))
    landed = checkpoint(R.describe(responses, VALIDATION))
    first, final = (K.risk_per_run(R.valid_records(R.latest_per_seq(rows)))
                    for rows in (landed.join(due, "run_id").where("landed_at <= due").drop("due"), landed))
    return differences(first, final, ["run_id", "city"], ("first", "final"))


def stored_snapshot_changes(spark: SparkSession, base: str, old: int | None = None, new: int | None = None) -> DataFrame:
    """How the stored snapshot of run ``new`` differs from that of run ``old``;
    by default the latest run and the one before it."""
    runs = forecast_responses(spark, base)
    new = latest_run_id(spark, base) if new is None else new
    old = runs.where(F.col("run_id") < F.lit(new).cast("int")).agg(F.max("run_id")).first()[0] if old is None else old
    stored = backfill_snapshots(spark, base, fresh_dir(spark, "snapshots"), [r for r in (old, new) if r is not None])
    before, after = (stored.where(F.col("run_id") == F.lit(r).cast("int")) for r in (old, new))
    return differences(before, after, ["city"], ("old", "new"))


CITY_METRICS_MERGE_SQL = CLASSIFIED_RESPONSES_SQL + """
SELECT city, run_id, seq, payload_id AS id, min_temp, max_temp, radiations, wind_kmh FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY seq DESC) AS rn
  FROM classified WHERE reason IS NULL) WHERE rn = 1"""

"""Hazard alerts while responses land: one when a city comes under a hazard, one
when it is over.

A valid forecast with a hazard's flag is a signal. It opens an alert unless one is
open; an alert ends 60 hours after its last signal, since one failed fetch is no
all-clear. Landing times are the clock, so an end needs no response of its own city.

What is known of each city and hazard (the last signal, and whether its alert is
over) is kept between micro-batches. Of the signals of one hour only the first and
the last matter. So a city that holds many rows shrinks to a few before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxrisk.functions.flags import STANDARD, risk_flags
from wxrisk.operators import responses as R
from wxrisk.schemas import FLAG_COLUMNS, HAZARD_NAMES
from wxrisk.session import checkpoint

HOUR = 3_600_000_000
#: A forecast that lands later than this after its fetch is no news.
FRESH = 6 * HOUR
#: An alert is over this long after its last signal.
CALM = 60 * HOUR

ALERTS = "city string, hazard string, alert string, alerted_at timestamp"
STATE = "city string, hazard string, last long, over boolean"


def signals(responses: DataFrame) -> DataFrame:
    """Per city, hazard and hour, the first and the last signal (microseconds)."""
    landed, fetched = F.unix_micros("landed_at"), F.unix_micros("fetched_at")
    derived = ["reason", "city", *R.METRIC_COLUMNS]
    valid = R.valid_records(R.parsed_once(R.describe(responses, derived), derived)).where(landed - fetched <= FRESH)
    scored = valid.select("city", landed.alias("at"), *risk_flags(STANDARD))
    hazards = F.array(*[F.when(F.col(c) == 1, F.lit(HAZARD_NAMES[c])) for c in FLAG_COLUMNS])
    raised = scored.select("city", "at", F.explode(F.array_compact(hazards)).alias("hazard"))
    return raised.groupBy("city", "hazard", F.floor(F.col("at") / HOUR).alias("hour")).agg(
        F.min("at").alias("first"), F.max("at").alias("last")).drop("hour")


def followed(state: DataFrame, fresh: DataFrame, clock: int) -> DataFrame:
    """Known and fresh signals of each city and hazard in order, each with whether
    it opens an alert (``opens``), whether that alert is over by ``clock``
    (``ends``), and whether it is the last one (``newest``)."""
    key = Window.partitionBy("city", "hazard")
    known = state.select("city", "hazard", F.col("last").alias("first"), "last", F.lit(True).alias("known"), "over")
    rows = known.unionByName(fresh.withColumns({"known": F.lit(False), "over": F.lit(False)}))
    # Rows that land out of order can't take back what has been told already.
    told = F.max(F.when(F.col("known"), F.col("last") + F.when(F.col("over"), CALM).otherwise(0))).over(key)
    rows = rows.withColumns({"told": told, "was_over": F.max("over").over(key)}).where("known OR told IS NULL OR last > told")
    first = F.when(F.col("known") | F.col("told").isNull() | (F.col("first") > F.col("told")), F.col("first"))
    rows = rows.withColumn("first", first.when(F.col("was_over"), F.col("last")).otherwise(F.col("told")))

    order = key.orderBy("first", F.desc("known"))
    before, after = F.lag("last").over(order), F.lead("first").over(order)
    rows = rows.withColumns({"before": before, "after": after})
    quiet = F.col("after").isNull() | (F.col("after") > F.col("last") + CALM)
    return rows.select(
        "city", "hazard", "first", "last", "over",
        (~F.col("known") & (F.col("before").isNull() | (F.col("first") > F.col("before") + CALM))).alias("opens"),
        (~F.col("over") & quiet & (F.col("last") + CALM < clock)).alias("ends"),
        F.col("after").isNull().alias("newest"))


class HazardAlerts:
    """Alerts under ``root``, which belongs to one stream and its checkpoint.

    Each micro-batch writes its own part of the alerts, and its state beside that
    of the batch before. A batch run again after a stop starts from the same
    state and replaces its own part, so no alert is lost or told twice."""

    def __init__(self, root: str):
        self.alerts, self.state = f"{root.rstrip('/')}/alerts", f"{root.rstrip('/')}/alert-state"

    def _slot(self, batch_id: int) -> str:
        return f"{self.state}/{batch_id % 2}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(STATE).parquet(self._slot(batch_id - 1)) if batch_id else spark.createDataFrame([], STATE)
        # The row without a hazard holds the clock.
        times = batch.select(F.unix_micros("landed_at").alias("at")).union(before.where("hazard IS NULL").select("last"))
        clock = times.agg(F.max("at")).first()[0] or 0
        rows = checkpoint(followed(before.where("hazard IS NOT NULL"), signals(batch), clock))
        told = rows.select("city", "hazard", F.explode(F.array_compact(F.array(
            F.when(F.col("opens"), F.struct(F.lit("start").alias("alert"), F.col("first").alias("at"))),
            F.when(F.col("ends"), F.struct(F.lit("end").alias("alert"), (F.col("last") + CALM).alias("at")))))).alias("told"))
        told = told.select("city", "hazard", "told.alert", F.timestamp_micros("told.at").alias("alerted_at"))
        told.write.mode("overwrite").parquet(f"{self.alerts}/batch={batch_id}")
        now = spark.createDataFrame([(None, None, clock, None)], STATE)
        newest = rows.where("newest").select("city", "hazard", "last", (F.col("over") | F.col("ends")).alias("over"))
        newest.union(now).write.mode("overwrite").parquet(self._slot(batch_id))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every alert told so far: city, hazard, alert ('start' or 'end'), alerted_at."""
        return spark.read.schema(ALERTS).parquet(self.alerts).select("city", "hazard", "alert", "alerted_at")

"""A history of snapshots kept as validity ranges.

Most cities carry the same flags run after run. A range says so once: it holds
from ``from_run`` up to, but without, ``until_run``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxrisk.schemas import FLAG_COLUMNS


def joined_ranges(pieces: DataFrame) -> DataFrame:
    """Join the pieces (city, from_run, until_run, flags) of a city that follow
    each other without a gap under the same flags. Pieces must not overlap.

    The window holds one city's pieces, so at most one for each run.
    """
    in_order = Window.partitionBy("city").orderBy("from_run")
    flags = F.struct(*FLAG_COLUMNS)
    goes_on = F.lag("until_run").over(in_order).eqNullSafe(F.col("from_run")) & F.lag(flags).over(in_order).eqNullSafe(flags)
    starts = pieces.withColumn("starts", (~goes_on).cast("int")).withColumn("nth", F.sum("starts").over(in_order))
    return starts.groupBy("city", "nth", *FLAG_COLUMNS).agg(F.min("from_run").alias("from_run"), F.max("until_run").alias("until_run")).select(
        "city", "from_run", "until_run", *FLAG_COLUMNS)


def with_runs(ranges: DataFrame, history: DataFrame, runs: Iterable[int]) -> DataFrame:
    """``ranges`` after ``runs`` were done, or done again, with the snapshots that
    ``history`` (run_id, city, flags) has of them. Ranges around them are cut
    and joined as needed; a run without rows in ``history`` becomes a gap."""
    done = F.array(*[F.lit(run) for run in sorted(set(runs))]).cast("array<int>")
    inside = F.filter(done, lambda run: (run >= F.col("from_run")) & (run < F.col("until_run")))
    parts = F.arrays_zip(
        F.concat(F.array("from_run"), F.transform(inside, lambda run: run + 1)).alias("from_run"),
        F.concat(inside, F.array("until_run")).alias("until_run"))
    kept = ranges.select("city", F.explode(parts).alias("part"), *FLAG_COLUMNS).select("city", "part.*", *FLAG_COLUMNS).where("from_run < until_run")
    fresh = history.where(F.array_contains(done, F.col("run_id"))).select("city", F.col("run_id").alias("from_run"), (F.col("run_id") + 1).alias("until_run"), *FLAG_COLUMNS)
    return joined_ranges(kept.unionByName(fresh))


def snapshot_at(ranges: DataFrame, run: int) -> DataFrame:
    """The risk snapshot of one run, rebuilt from the ranges."""
    return ranges.where((F.col("from_run") <= run) & (F.col("until_run") > run)).select("city", *FLAG_COLUMNS)

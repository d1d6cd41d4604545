"""Run-by-run risk history: per-run snapshots, changes, stale cities, episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxrisk.schemas import FLAG_COLUMNS, HAZARD_NAMES, RISK_COLUMNS


def risk_changes(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Cities added, removed or changed between each run r and run r-1.

    ``history`` is (run_id, city, flags...); ``runs`` lists the run ids
    present. Only runs whose predecessor r-1 is present are compared. The
    previous run is aligned by shifting its run_id, so the comparison is one
    full outer equi-join on (run_id, city).
    """
    pairs = runs.select("run_id").distinct().join(
        runs.select((F.col("run_id") + 1).alias("run_id")).distinct(), "run_id"
    )
    cur = history.select(
        "run_id", "city", F.lit(True).alias("_in_cur"), *[F.col(c).alias("c_" + c) for c in FLAG_COLUMNS]
    )
    prev = history.select(
        (F.col("run_id") + 1).alias("run_id"), "city", F.lit(True).alias("_in_prev"),
        *[F.col(c).alias("p_" + c) for c in FLAG_COLUMNS],
    )
    joined = cur.join(prev, ["run_id", "city"], "full_outer").join(pairs, "run_id", "left_semi")
    in_cur = F.coalesce(F.col("_in_cur"), F.lit(False))
    in_prev = F.coalesce(F.col("_in_prev"), F.lit(False))
    differs = F.lit(False)
    for c in FLAG_COLUMNS:
        differs = differs | ~F.col("c_" + c).eqNullSafe(F.col("p_" + c))
    change = (
        F.when(in_cur & ~in_prev, F.lit("added"))
        .when(~in_cur & in_prev, F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return joined.select(
        "run_id", "city", change.alias("change"), *[F.col("c_" + c).alias(c) for c in FLAG_COLUMNS]
    ).where(F.col("change").isNotNull())


def stale_cities(latest: DataFrame, previous: DataFrame) -> DataFrame:
    """Cities of the previous run's risk that the latest run no longer has."""
    return previous.join(latest.select("city"), "city", "left_anti").select(*RISK_COLUMNS)


def hazard_episodes(history: DataFrame) -> DataFrame:
    """Maximal ranges of consecutive runs in which a city carries a hazard.

    Gaps-and-islands: within (city, hazard), run_id minus the row number of
    the flagged runs is constant along an unbroken range. The window holds
    at most one row per run for a (city, hazard), so it is bounded by the
    number of runs, not by data volume.
    """
    long = history.select(
        "run_id", "city",
        F.explode(F.array(*[F.struct(F.lit(HAZARD_NAMES[c]).alias("hazard"), F.col(c).alias("flag"))
                            for c in FLAG_COLUMNS])).alias("_h"),
    ).where(F.col("_h.flag") == 1).select("run_id", "city", F.col("_h.hazard").alias("hazard"))
    w = Window.partitionBy("city", "hazard").orderBy("run_id")
    islands = long.withColumn("_grp", F.col("run_id") - F.row_number().over(w))
    return (
        islands.groupBy("city", "hazard", "_grp")
        .agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
        .select(
            "city", "hazard", "first_run", "last_run",
            (F.col("last_run") - F.col("first_run") + 1).cast("long").alias("runs"),
        )
    )


def ongoing_streaks(episodes: DataFrame, latest_run: int | None) -> DataFrame:
    """The episodes still running at ``latest_run``: city, hazard, since_run, runs."""
    if latest_run is None:
        return episodes.where(F.lit(False)).select(
            "city", "hazard", F.col("first_run").alias("since_run"), "runs")
    return episodes.where(F.col("last_run") == F.lit(latest_run)).select(
        "city", "hazard", F.col("first_run").alias("since_run"), "runs")


def differences(before: DataFrame, after: DataFrame, keys: list[str], names: tuple[str, str]) -> DataFrame:
    """How ``after`` differs from ``before``, two risk tables with unique
    ``keys``: rows 'added', 'removed' or 'changed' (at least one flag), with the
    flags of both under the two ``names``. Equal rows are absent."""
    sides = [risk.select(*keys, F.lit(True).alias(name), *[F.col(c).alias(f"{name}_{c}") for c in FLAG_COLUMNS])
             for name, risk in zip(names, (before, after))]
    old, new = names
    differs = ~F.struct(*[f"{old}_{c}" for c in FLAG_COLUMNS]).eqNullSafe(F.struct(*[f"{new}_{c}" for c in FLAG_COLUMNS]))
    change = F.when(F.col(old).isNull(), "added").when(F.col(new).isNull(), "removed").when(differs, "changed")
    return (sides[0].join(sides[1], keys, "full_outer").withColumn("change", change).where("change IS NOT NULL")
            .select(*keys, "change", *[f"{name}_{c}" for name in names for c in FLAG_COLUMNS]))

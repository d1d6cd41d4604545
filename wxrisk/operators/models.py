"""Learning from the run history with Spark ML.

* Next-run frost: a logistic regression predicts a city's frost flag in run
  r+1 from its first-day metrics and flags in run r.
* UV label imputation: labels that only differ from the provider's
  vocabulary by case or spacing are normalised; labels that are missing or
  unknown are predicted by a random forest trained on the records whose
  label is exactly in the vocabulary, from temperatures, gust and run.

Training data are per-(run, city) or per-record rows, distributed like any
other DataFrame; Spark ML fits on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrisk.functions.flags import frost_flag, heat_flag, uv_flag, wind_flag
from wxrisk.operators.risk import latest_by
from wxrisk.session import checkpoint

# The provider's English UV vocabulary, in increasing order of intensity.
UV_VOCABULARY = ("low", "moderate", "high", "very high", "extreme")
METRICS = ["min_temp", "max_temp", "wind_kmh"]
#: Records that one task trains on at most. The forest holds a few hundred bytes for each.
TRAINING_ROWS = 200_000


def _clean(c: str):
    """A metric with NaN replaced by 0 (NaN is flagged separately)."""
    return F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0))


def frost_features(run_metrics: DataFrame) -> DataFrame:
    """Per (run_id, city): metrics and flags of the city's latest record in the run."""
    last = latest_by(run_metrics, ["run_id", "city"], "seq", ["min_temp", "max_temp", "wind_kmh", "radiations"])
    return last.select(
        "run_id", "city",
        *[_clean(c).alias(c) for c in METRICS],
        *[F.isnan(F.col(c)).cast("double").alias(c + "_nan") for c in METRICS],
        frost_flag(F.col("min_temp")).cast("double").alias("frost_now"),
        heat_flag(F.col("max_temp")).cast("double").alias("heat_now"),
        wind_flag(F.col("wind_kmh")).cast("double").alias("wind_now"),
        uv_flag(F.col("radiations")).cast("double").alias("uv_now"),
    )


FROST_FEATURES = METRICS + [c + "_nan" for c in METRICS] + ["frost_now", "heat_now", "wind_now", "uv_now"]


def frost_training_rows(features: DataFrame) -> DataFrame:
    """Features of run r labelled with the city's frost flag in run r+1."""
    nxt = features.select((F.col("run_id") - 1).alias("run_id"), "city", F.col("frost_now").alias("label"))
    return features.join(nxt, ["run_id", "city"])


def fit_frost_model(training: DataFrame):
    assembler = VectorAssembler(inputCols=FROST_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(training)


def predict_next_frost(model, features: DataFrame) -> DataFrame:
    """city, run_id (the features' run), predict_run = run_id + 1, probability and 0/1 prediction."""
    scored = model.transform(features)
    return scored.select(
        "city", "run_id", (F.col("run_id") + 1).alias("predict_run"),
        vector_to_array("probability")[1].alias("frost_probability"),
        F.col("prediction").cast("long").alias("frost_predicted"),
    )


def next_run_frost(run_metrics: DataFrame) -> DataFrame:
    """Train on every pair of consecutive runs; predict the run after the latest
    for every city, from the last run that has it."""
    feats = checkpoint(frost_features(run_metrics))
    latest = feats.agg(F.max("run_id")).first()[0]
    model = fit_frost_model(frost_training_rows(feats))
    last = feats.groupBy("city").agg(F.max_by(F.struct(*feats.columns), "run_id").alias("_r")).select("_r.*")
    return predict_next_frost(model, last).withColumn("predict_run", F.lit(latest + 1).cast(feats.schema["run_id"].dataType))


def in_training_parts(rows: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """``rows`` in so many partitions that each holds about ``most`` of them or fewer."""
    parts = -(-rows.count() // most)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


def normalise_label(c):
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def uv_label_imputation(valid: DataFrame, seed: int = 7, num_trees: int = 40) -> DataFrame:
    """Fill missing or unusable first-day UV labels.

    Returns one row per valid record whose label is not exactly in the
    vocabulary: seq, city, radiations as sent, the filled label and how it
    was obtained ('normalised' or 'model').
    """
    vocab = list(UV_VOCABULARY)
    # The narrow record set feeds three branches and the forest's passes, so
    # it is materialised once in the shared checkpoint folder.
    base = checkpoint(valid.select(
        "seq", "run_id", "city", "radiations",
        *[_clean(c).alias(c) for c in METRICS],
        normalise_label(F.col("radiations")).alias("_norm"),
    ))
    train = in_training_parts(base.where(F.col("radiations").isin(*vocab)))
    todo = base.where(~F.coalesce(F.col("radiations").isin(*vocab), F.lit(False)))
    fixable = todo.where(F.col("_norm").isin(*vocab))
    unknown = todo.where(~F.coalesce(F.col("_norm").isin(*vocab), F.lit(False)))
    indexer = StringIndexer(inputCol="radiations", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=METRICS + ["run_id"], outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="filled", labels=labels)
    predicted = to_label.transform(model.transform(unknown.withColumn("run_id", F.col("run_id").cast("double"))))
    out_cols = ["seq", "city", "radiations"]
    return fixable.select(*out_cols, F.col("_norm").alias("filled"), F.lit("normalised").alias("method")).unionByName(
        predicted.select(*out_cols, "filled", F.lit("model").alias("method"))
    )

from pyspark.sql import functions as F

from wxrisk.operators import models as M
from wxrisk.plans import forecast


def test_frost_model_beats_base_rate_on_held_out_runs(spark, data_root):
    import os

    base = os.path.join(data_root, "sf0.01")
    feats = M.frost_features(forecast.run_metrics(spark, base)).cache()
    rows = M.frost_training_rows(feats)
    cut = rows.agg(F.expr("percentile_approx(run_id, 0.75)")).first()[0]
    train, test = rows.where(F.col("run_id") <= cut), rows.where(F.col("run_id") > cut)
    model = M.fit_frost_model(train)
    scored = model.transform(test)
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = float(train.select(F.avg("label")).first()[0] >= 0.5)
    base_acc = test.select(F.avg((F.col("label") == F.lit(majority)).cast("double"))).first()[0]
    assert acc >= base_acc


def test_uv_imputation_fills_from_the_vocabulary(spark, small):
    out = M.uv_label_imputation(forecast.run_metrics(spark, small).withColumn("run_id", F.col("run_id").cast("double")))
    rows = out.collect()
    assert rows
    assert all(r["filled"] in M.UV_VOCABULARY for r in rows)
    assert all(r["radiations"] not in M.UV_VOCABULARY for r in rows)
    for r in rows:
        if r["method"] == "normalised":
            assert " ".join(r["radiations"].split()).lower() == r["filled"]


def test_every_city_gets_a_prediction_for_the_next_run(spark, small):
    metrics = forecast.run_metrics(spark, small)
    got = M.next_run_frost(metrics).collect()
    assert sorted(r["city"] for r in got) == sorted(r["city"] for r in metrics.select("city").distinct().collect())
    assert {r["predict_run"] for r in got} == {metrics.agg(F.max("run_id")).first()[0] + 1}

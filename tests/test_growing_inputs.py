"""Jobs whose single tasks must not grow with the landed history."""

from wxrisk.operators import models
from wxrisk.session import fresh_dir
from wxrisk.sources.tables import forecast_responses
from wxrisk.streaming import views


def plan(frame, kind="optimizedPlan"):
    return getattr(frame._jdf.queryExecution(), kind)().toString()


def test_a_view_parses_arriving_rows_without_storing_their_bodies_first(spark, small, monkeypatch):
    appended, append = {}, views.append_new
    monkeypatch.setattr(views, "append_new", lambda rows, path, *a: appended.update({path: plan(rows)}) or append(rows, path, *a))
    view = views.daily_counts_view(fresh_dir(spark, "daily"))
    view.process(forecast_responses(spark, small), 0)
    assert "parquet" in appended[view.parsed_log] and "LogicalRDD" not in appended[view.parsed_log]


def test_training_rows_are_dealt_to_as_many_tasks_as_they_need(spark):
    rows = spark.range(10).coalesce(1)
    dealt = models.in_training_parts(rows, 3)
    assert dealt.rdd.getNumPartitions() == 4 and sorted(r.id for r in dealt.collect()) == list(range(10))
    assert models.in_training_parts(rows, 10).rdd.getNumPartitions() == 1

import os
import tempfile
import time

from wxrisk.plans import forecast, store
from wxrisk.sources.fetch import fetch_forecasts
from wxrisk.sources.tables import forecast_responses, read_table


class FlakyTransport:
    """Fails the first call for every url, then answers; a made-up service."""

    def __init__(self):
        self.seen = set()

    def __call__(self, request):
        url = request["url"]
        if url.endswith("down"):
            raise ConnectionError("unreachable")
        if url not in self.seen:
            self.seen.add(url)
            return 503, '{"error":"busy"}'
        return 200, '{"ok":true}'


def test_fetch_retries_and_reports_transport_errors(spark):
    req = spark.createDataFrame([(1, "a", "http://x/a"), (2, "b", "http://x/down")], "seq long, id string, url string")
    got = {r["seq"]: r for r in fetch_forecasts(req, FlakyTransport, max_attempts=3, parallelism=2, wait_seconds=0.1).collect()}
    assert got[1]["status"] == 200 and got[1]["attempt"] == 2
    assert got[2]["status"] is None and got[2]["body"] is None and got[2]["attempt"] == 3


def test_a_call_that_hangs_is_given_up(spark):
    class HangingTransport:
        """Made-up service that answers one address only after a long time."""

        def __call__(self, request):
            if request["id"] == "slow":
                time.sleep(30)
            return 200, "{}"

    asked = spark.createDataFrame([(1, "slow", "u"), (2, "fast", "u")], "seq long, id string, url string")
    fetched = fetch_forecasts(asked, HangingTransport, max_attempts=2, parallelism=1, call_seconds=0.3, wait_seconds=0.1)
    assert sorted((r["seq"], r["status"], r["attempt"]) for r in fetched.collect()) == [(1, None, 2), (2, 200, 1)]


def _replay(spark, base, files):
    out = os.path.join(tempfile.mkdtemp(prefix="arrivals-"), "in")
    df = read_table(spark, base, "forecast_responses")
    df.repartitionByRange(files, "landed_at").write.parquet(out)
    return out


def test_views_do_not_depend_on_arrival_order(spark, odd):
    from pyspark.sql import functions as F

    from wxrisk.streaming import views as V

    src = forecast_responses(spark, odd)
    bounds = src.selectExpr("percentile_approx(landed_at, array(0.25, 0.5, 0.75))").first()[0]
    edges = [None, *bounds, None]
    batches = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.lit(hi))
        batches.append(src.where(cond))
    risk = V.risk_latest_view(tempfile.mkdtemp(prefix="rev-"))
    days = V.daily_counts_view(tempfile.mkdtemp(prefix="rev-"))
    for i, b in enumerate(reversed(batches)):
        risk.process(b, i)
        days.process(b, i)
    assert sorted(risk.read(spark).collect()) == sorted(forecast.risk_table(spark, odd).collect())
    total = sum(r["records"] for r in days.read(spark).collect())
    assert total == forecast.weather_metrics(spark, odd).count()

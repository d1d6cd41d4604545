"""Properties: results do not depend on partitioning or row order, and the
JSON round trip loses nothing for generated risk rows."""
from hypothesis import strategies as st
from pyspark.sql import functions as F
from wxrisk.operators import responses as R
from wxrisk.operators import risk as K
from wxrisk.sources.tables import forecast_responses


def _risk(df):
    cur = R.current_described(df, ["reason", "city", "payload_id", *R.METRIC_COLUMNS])
    metrics = R.weather_metrics(cur)
    return sorted(K.risk_table(K.last_per_city(metrics)).collect())


def test_partitioning_and_order_do_not_change_risk(spark, odd):
    src = forecast_responses(spark, odd)
    want = _risk(src)
    assert _risk(src.repartition(13, "id")) == want
    assert _risk(src.orderBy(F.rand(7)).repartition(3)) == want
    assert _risk(src.coalesce(1)) == want


names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
flag = st.integers(0, 1)

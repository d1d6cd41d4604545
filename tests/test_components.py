from wxrisk.operators.graph import components


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7), (None, 5)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}

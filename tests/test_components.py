"""Connected components: small graphs, and a hub that holds most edges."""

from pyspark.sql import functions as F

from shopfloor.operators.components import connected_components, large_star

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_components_of_chains_loops_and_single_nodes(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (9, 8), (8, 9), (6, 6)], "a long, b long")
    nodes = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 6, 7, 8, 9, 9, None)], "n long")
    got = {r["n"]: r["component"] for r in connected_components(nodes, "n", edges, "a", "b").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 6: 6, 7: 7, 8: 8, 9: 8}


def test_a_hub_with_most_edges_is_split_over_tasks(spark):
    edges = spark.range(1, 400_000, numPartitions=8).select(
        F.col("id").alias("hi"), F.when(F.col("id") % 10 == 0, F.col("id") - 1).otherwise(F.lit(0)).alias("lo"))
    before = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        linked = large_star(edges)
        assert linked.count() == 399_999
        linked.collect()
        plan = linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in plan

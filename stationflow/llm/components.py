"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps use a pre-aggregated minimum and a skew join, so the edges of a node with millions of
neighbors are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, when

from stationflow.cluster import new_scratch_path
from stationflow.llm.corpus import skew_join


def _truncate_lineage(edges: DataFrame) -> DataFrame:
    """Truncate the lineage by writing Parquet to the shared directory and reading it back.

    A checkpoint would keep the plan's size estimate, which each join multiplies. The number of
    digits in the estimate would grow exponentially across iterations and stall query planning.
    """
    spark = edges.sparkSession
    edges.write.parquet(path := new_scratch_path(spark, "edges"))
    return spark.read.schema(edges.schema).parquet(path)


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, "parent", ["node"])
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that minimum."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = skew_join(edges, _min_parents(edges), "node", ["parent"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(expr("stack(2, node, 1, parent, 0) AS (id, is_child)"))
    degrees = endpoints.groupBy("id").agg(
        F.sum("is_child").alias("parents"), count("*").alias("edges")
    )
    return not degrees.filter("parents > 0 AND edges > 1").count()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``component``, the minimum reachable node.

    The minimum node of each component is omitted from the result.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    edges = _truncate_lineage(pairs.filter("a <> b").select(*endpoints).distinct())
    while not _is_forest_of_stars(edges):
        edges = _truncate_lineage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")

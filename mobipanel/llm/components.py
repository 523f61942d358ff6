"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobipanel.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``root``, the smallest node that it
    reaches.  ``links`` has the columns ``a`` and ``b``, in either direction.

    In every pass a node takes the smallest root among its neighbours, then its
    root's root, so chains shorten by half; passes end when nothing changes.
    """
    ways = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    roots = stored(ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).withColumn("root", F.least("node", "root")), "roots")
    while True:
        near = ways.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("_node")).agg(F.min("root").alias("_near"))
        closer = roots.join(near, F.col("node") == F.col("_node")).select("node", F.least("root", "_near").alias("_next"), F.col("root").alias("_old"))
        above = closer.select(F.col("node").alias("_above"), F.col("_next").alias("_top"))
        moved = stored(
            closer.join(above, F.col("_next") == F.col("_above"), "left")
            .select("node", F.least("_next", F.coalesce("_top", "_next")).alias("root"), "_old"), "roots")
        roots = moved.select("node", "root")
        if moved.where("root != _old").isEmpty():
            return roots

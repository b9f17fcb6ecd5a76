"""Connected components of a link table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), each node with the smallest node it is connected to: (node, root).

    Alternates two steps until nothing changes: every node points its larger neighbours, then its smaller
    ones, at the smallest node it sees. The number of rounds grows with the logarithm of the longest chain.
    Links with a null end are left out. Each round is written to the checkpoint folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct(F.col("root").alias("node"), F.col("low").alias("root")), F.struct("node", F.col("low").alias("root")))).alias("x")
        )
        edges = written(smaller.select("x.*").where("node <> root").distinct(), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_000_007)).first()
        if after == before:
            return edges
        before = after

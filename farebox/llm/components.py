"""Connected components of a link table, by alternating star contractions.

Each pass hangs a node's larger neighbours on its smallest one (large star), then
its smaller neighbours likewise (small star); the number of passes grows with the
logarithm of the longest chain. Minima are combined before the shuffle and the
joins back are ones that Spark splits when a key is hot, so a node with very many
links is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b) that is not its component's smallest node."""
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    while True:
        nested = stars.join(stars.select(F.col("node").alias("root")), "root", "left_semi").limit(1).count()
        if not nested and stars.groupBy("node").count().where("count > 1").limit(1).count() == 0:
            return stars
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = stored(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")

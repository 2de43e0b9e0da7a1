"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.session import scratch_dir


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back: its lineage ends there."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``); the root names the component.

    Each node hooks onto its smallest neighbour, chains of hooks are followed
    to their ends by doubling, and links between the ends remain for the next
    round.  The number of rounds grows with the logarithm of the graph.
    """
    links = store(links.select("a", "b").where("a <> b"), "links")
    roots = None
    while not links.isEmpty():
        larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        hooks = store(links.select(larger, smaller).groupBy("node").agg(F.min("root").alias("root")), "hooks")
        while True:
            above = hooks.select(F.col("node").alias("root"), F.col("root").alias("above"))
            if hooks.join(above, "root", "left_semi").isEmpty():
                break
            hooks = store(hooks.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root")), "hooks")
        if roots is None:
            ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            roots = ends.select("node", F.col("node").alias("root"))
        hop = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(hop, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
        for end in ("a", "b"):
            hop = hooks.select(F.col("node").alias(end), F.col("root").alias("next"))
            links = links.join(hop, end, "left").withColumn(end, F.coalesce("next", end)).select("a", "b")
        links = store(links.where("a <> b").distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))

"""Connected components of a link table, as repeated joins in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import save


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links(a, b)``.

    Each round a node takes the smallest label among its neighbours and then
    the label of the node that its label names, so the distance covered about
    doubles. Labels are written and read again in each round. No links give
    no rows.
    """
    both = save(
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .distinct(),
        "component-links",
    )
    labels = save(both.groupBy("node").agg(F.min("other").alias("o")).select("node", F.least("node", "o").alias("component")), "component-labels")
    while True:
        heard = (
            both.join(labels, "node")
            .groupBy(F.col("other").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        pulled = labels.join(heard, "node", "left").select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("component")
        )
        named = pulled.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = save(
            pulled.join(named, "component", "left").select(
                "node", "before", F.least("component", "further").alias("component")
            ),
            "component-labels",
        )
        labels = moved.select("node", "component")
        if moved.filter("component <> before").isEmpty():
            return labels

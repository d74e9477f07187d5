"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sonora.session import materialize


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node, and the node, to the least of them.

    With ``both_ways`` a node sees all neighbours and moves the larger ones;
    otherwise it sees and moves the smaller ones. The least neighbours are
    written before the join, so both sides of it come straight from a shuffle
    and adaptive execution can split a node with very many neighbours.
    """
    down = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    seen = down.union(links.select(F.col("low").alias("node"), F.col("high").alias("near"))) if both_ways else down
    least = materialize(
        seen.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least")),
        "least",
    )
    moved = seen.join(least, "node")
    if both_ways:
        out = moved.filter(F.col("near") > F.col("node")).select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        out = moved.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return materialize(out.filter(F.col("high") > F.col("low")).distinct(), "links")


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``high`` > ``low``,
    integers) that is not the least node of its component.

    Alternates both kinds of star until the links no longer change; the number
    of rounds grows with the logarithm of the longest path. Only two numbers a
    round reach the driver.
    """
    links = materialize(links.select("high", "low").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
        links = _stars(_stars(links, True), False)

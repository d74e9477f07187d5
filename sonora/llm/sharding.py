"""Placing documents in shards by a weighted hash tree.

Shards hang in racks and racks in regions. From the root down, every child of
a node draws a number from the key's hash and its own name, scaled by its
weight, and the least draw wins; a child wins with a chance in proportion to
its weight. A draw depends on nothing but key, child and weight. So a changed
weight moves rows only into or out of the subtrees whose weight changed, and a
shard added as a subtree of its own takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sonora.operators.indexing import rank_within_groups

#: Nested dictionaries: region, rack, shard and the shard's weight.
Tree = dict[str, dict[str, dict[int, float]]]

SHARDS = 8
SHARDS_PER_RACK, RACKS_PER_REGION = 2, 2


def even_tree(shards: int) -> Tree:
    """Racks of two shards in regions of two racks, all shards of weight 1."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region {rack // RACKS_PER_REGION}", {}).setdefault(f"rack {rack}", {})[shard] = 1.0
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (int) of a key. Children of weight 0 get nothing; a null key
    is a key like any other."""

    def descend(node: dict, path: str) -> Column:
        children = [(name, child) for name, child in node.items() if _weight(child) > 0]
        if len(children) == 1:
            name, child = children[0]
            return descend(child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name)
        draws = []
        for i, (name, child) in enumerate(children):
            share = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 11) + 0.5) / float(1 << 53)
            draws.append(F.struct((-F.log(share) / _weight(child)).alias("draw"), F.lit(i).alias("child")))
        won = F.array_min(F.array(*draws))["child"]
        below = [descend(c, f"{path}/{n}") if isinstance(c, dict) else F.lit(n) for n, c in children]
        if not isinstance(children[0][1], dict):
            return F.element_at(F.array(*below), won + 1)
        chosen = F
        for i, option in enumerate(below):
            chosen = chosen.when(won == i, option)
        return chosen

    return descend(tree, "").cast("int")


def shard_documents(docs: DataFrame, tree: Tree, id_col: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with its ``shard`` and gapless ``slot`` from 0 in the shard.

    Slots follow a hash of the id. They are numbered without gathering a shard
    in one task. Rows with equal ids, null included, share a shard.
    """
    placed = docs.withColumn(name, shard_of(F.col(id_col), tree))
    order = [F.xxhash64(id_col), *[F.col(f"`{c}`") for c in docs.columns]]
    ranked = rank_within_groups(placed, name, order, "slot", "long")
    return ranked.withColumn("slot", F.col("slot") - 1)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document among eight, and among nine."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_documents(sized, even_tree(SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), even_tree(SHARDS + 1)).alias("grown_shard"),
    )

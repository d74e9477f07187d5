"""Dense integer ids and global ranks without a single-partition window.

A window with no ``PARTITION BY`` moves every row into one task. Instead the
rows are range-partitioned and sorted by the order, each row gets a
partition-local position, and each partition's offset is the number of rows in
the partitions before it. Only one count per partition reaches the driver-side
plan, so the work stays distributed at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sonora.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_global_row_number(df: DataFrame, order: list[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = position of each row in ``order`` (a total order), from ``start``.

    The sorted, numbered rows are checkpointed so the counting pass and the
    numbering pass see the same partitions.
    """
    numbered = df.orderBy(*order).withColumn("_row_uid", F.monotonically_increasing_id())
    numbered = materialize(numbered)
    part = F.shiftright("_row_uid", _LOCAL_BITS)
    # One row per partition: bounded by the partition count, not by the data.
    offsets = (
        numbered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col("_row_uid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + local + F.lit(start))
        .drop("_row_uid", "_part", "_offset")
    )


def build_dictionary(keys: DataFrame, key: str, id_col: str, order_by: str | None = None) -> DataFrame:
    """Dense ids 1..n for the distinct non-null values of ``key``, in ascending
    binary string order.

    With ``order_by``, a column of ``keys`` such as a time or a line number,
    ids follow the order in which the values were first seen.
    """
    known = keys.where(F.col(key).isNotNull())
    if order_by:
        distinct = known.groupBy(key).agg(F.min(order_by).alias("_first_seen"))
        order = [F.col("_first_seen"), F.col(key)]
    else:
        distinct, order = known.select(key).distinct(), [F.col(key)]
    return with_global_row_number(distinct, order, id_col).select(key, F.col(id_col).cast("int").alias(id_col))


def encode_ids(df: DataFrame, key: str, dictionary: DataFrame, id_col: str) -> DataFrame:
    """Replace string ``key`` by its integer id; keys absent from the
    dictionary drop out."""
    return df.join(dictionary.select(key, id_col), key).drop(key)


def decode_ids(df: DataFrame, id_col: str, dictionary: DataFrame, key: str, unknown: str = "-1") -> DataFrame:
    """Map integer ids back to keys; an id absent from the dictionary gives
    ``unknown``."""
    return (
        df.join(dictionary.select(key, id_col), id_col, "left")
        .withColumn(key, F.coalesce(F.col(key), F.lit(unknown)))
        .drop(id_col)
    )


def extend_dictionary(existing: DataFrame, keys: DataFrame, key: str, id_col: str, order_by: str | None = None) -> DataFrame:
    """Append keys not yet in ``existing`` without renumbering existing ones.

    New keys get ``max(existing id) + 1, + 2, ...`` in ascending binary order
    of the key, or, with ``order_by``, in the order in which they were first
    seen. The result carries ``is_new``; feeding it back as ``existing`` adds
    nothing.
    """
    existing = existing.select(key, F.col(id_col).cast("int").alias(id_col))
    first_seen = F.min(order_by) if order_by else F.lit(0)
    fresh = (
        keys.where(F.col(key).isNotNull()).groupBy(key).agg(first_seen.alias("_first_seen"))
        .join(existing.select(key), key, "left_anti")
    )
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    added = (
        with_global_row_number(fresh, [F.col("_first_seen"), F.col(key)], "_pos")
        .select(key, (base + F.col("_pos")).cast("int").alias(id_col))
        .withColumn("is_new", F.lit(True))
    )
    return existing.withColumn("is_new", F.lit(False)).unionByName(added)


def read_stored_dictionary(spark: SparkSession, path: str, key: str, id_col: str) -> DataFrame:
    """The dictionary kept at ``path``, with the ``load`` (0, 1, ...) that
    brought each key; empty if there is none yet."""
    schema = f"`{key}` string, `{id_col}` int, load int"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def grow_stored_dictionary(
    path: str, keys: DataFrame, key: str, id_col: str, order_by: str | None = None, load: int | None = None
) -> DataFrame:
    """Append the keys that the Parquet dictionary at ``path`` lacks, and
    return the whole dictionary.

    Stored ids never change, and a second run with the same keys adds nothing.
    New keys are ordered as in :func:`extend_dictionary` and stored with the
    number ``load``, by default the next one. A missing dictionary is created.
    One job at a time may grow a dictionary.
    """
    existing = read_stored_dictionary(keys.sparkSession, path, key, id_col)
    if load is None:
        last = existing.agg(F.max("load")).first()[0]
        load = 0 if last is None else last + 1
    added = extend_dictionary(existing, keys, key, id_col, order_by).where("is_new").drop("is_new")
    added.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(path)
    return read_stored_dictionary(keys.sparkSession, path, key, id_col).drop("load")


def rank_within_groups(df: DataFrame, group: str, order: list[Column | str], name: str = "rank", as_type: str = "int") -> DataFrame:
    """Position 1..n of each row within its group under a total order, for
    groups of any size.

    A window partitioned by the group would put a whole group into one task.
    Instead the rows are range-partitioned and sorted by (group, order), which
    splits a large group over many partitions, and are numbered group by group
    as they are written. Only a group at the edge of a partition can have rows
    in an earlier one. Their counts are at most two rows for each partition,
    small enough to send to all tasks, so the rows are not shuffled again.
    Rows with a null group are dropped.
    """
    rows = df.where(F.col(group).isNotNull()).orderBy(F.col(group), *order).withColumn("_part", F.spark_partition_id())
    schema = StructType([*rows.schema.fields, StructField("_place", LongType())])
    numbered = materialize(rows.mapInArrow(_place_in_runs(group), schema))
    edges = numbered.groupBy("_part").agg(F.min(group).alias("_least"), F.max(group).alias("_most"))
    edges = edges.select(F.explode(F.array("_least", "_most")).alias(group)).distinct()
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.join(F.broadcast(edges), group, "left_semi")
        .groupBy(group, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_part", F.sum("_rows").over(earlier).alias("_offset"))
        .where(F.col("_offset").isNotNull())
    )
    return (
        numbered.join(F.broadcast(offsets), [group, "_part"], "left")
        .withColumn(name, (F.col("_place") + F.coalesce("_offset", F.lit(0))).cast(as_type))
        .drop("_part", "_place", "_offset")
    )


def _place_in_runs(group: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to rows sorted by ``group`` their place 1..n in its run."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not len(batch):
                continue
            runs = pc.run_end_encode(batch.column(group))
            ends = runs.run_ends.to_numpy()
            starts = np.append(0, ends[:-1])
            place = np.arange(1, len(batch) + 1) - np.repeat(starts, ends - starts)
            if runs.values[0].as_py() == last:
                place[: ends[0]] += seen
            last, seen = runs.values[-1].as_py(), place[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "_place"])

    return number

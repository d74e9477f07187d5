"""Keep the song-details table current as catalog rows arrive.

Metadata rows and attribute rows arrive on two streams in any interleaving.
Both are read as one unioned stream tagged by side. Each micro-batch stores its
latest metadata row and attribute row of each track. The song-details table is
built on reading: the inner join of the latest stored rows of both sides, so a
track appears once both of its rows have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.operators.catalog import build_song_details
from sonora.plans.shared_sql import SONG_DETAILS_CTE
from sonora.session import scratch_path
from sonora.sources import schemas
from sonora.sources.tables import stream_source
from sonora.streaming.store import read_batches, write_batch

_META_COLS = schemas.METADATA_COLUMNS
_ATTR_COLS = ["track_id"] + schemas.ATTRIBUTE_COLUMNS


def _tagged(stream: DataFrame, side: str) -> DataFrame:
    """One row shape for both sides: the row of its own side as a struct,
    null for the other side."""
    meta = F.struct(*_META_COLS) if side == "metadata" else F.lit(None).cast(schemas.TRACK_METADATA)
    attrs = F.struct(*_ATTR_COLS) if side == "attributes" else F.lit(None).cast(schemas.SONG_ATTRIBUTES)
    source = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start")
    return stream.select(F.lit(side).alias("_side"), meta.alias("_meta"), attrs.alias("_attrs"), source.alias("_source"))


def _latest(batch: DataFrame, side: str, row: str) -> DataFrame:
    """The last row of each track: by the time of its file, then by its place."""
    arrived = F.struct("_source", "_place")
    last = batch.where(F.col("_side") == side).groupBy(F.col(f"{row}.track_id")).agg(F.max_by(row, arrived).alias(row))
    return last.select(f"{row}.*")


def _batch_writer(state_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("_place", F.monotonically_increasing_id())
        write_batch(_latest(placed, "metadata", "_meta"), f"{state_root}/metadata", batch_id)
        write_batch(_latest(placed, "attributes", "_attrs"), f"{state_root}/attributes", batch_id)

    return write


def run_catalog_upsert(
    spark: SparkSession, metadata_source: str, attributes_source: str, state_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume both catalog streams (all files available now) into the store."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    meta = _tagged(reader(schemas.TRACK_METADATA).parquet(metadata_source), "metadata")
    attrs = _tagged(reader(schemas.SONG_ATTRIBUTES).parquet(attributes_source), "attributes")
    query = (
        meta.unionByName(attrs)
        .writeStream.foreachBatch(_batch_writer(state_root))
        .option("checkpointLocation", f"{state_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_song_details(spark: SparkSession, state_root: str) -> DataFrame:
    def latest(side: str, schema) -> DataFrame:
        rows = read_batches(spark, f"{state_root}/{side}", schema)
        last = rows.groupBy("track_id").agg(F.max_by(F.struct(*schema.names), "batch").alias("_row"))
        return last.select("_row.*")

    return build_song_details(latest("metadata", schemas.TRACK_METADATA), latest("attributes", schemas.SONG_ATTRIBUTES))


def catalog_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both catalog tables through the upsert job; return the table."""
    root = scratch_path(spark, "catalog_upsert")
    run_catalog_upsert(spark, stream_source(tables_dir, "track_metadata"), stream_source(tables_dir, "song_attributes"), root)
    return read_song_details(spark, root)


# Final table once both catalog tables have streamed through.
CATALOG_UPSERT_STREAM_SQL = f"WITH {SONG_DETAILS_CTE} SELECT * FROM details"

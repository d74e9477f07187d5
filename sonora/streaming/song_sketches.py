"""Listener counts per song kept current without rereading old plays.

Each delivery of plays becomes one small listener sketch per song and is never
read again. The sketches of all deliveries are merged on reading. Merging a
delivery twice changes nothing, as a sketch only knows which listeners it has
seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonora.operators.plays import listener_sketches, merge_sketches, sketched_listeners
from sonora.session import scratch_path
from sonora.sources import schemas
from sonora.sources.tables import stream_source
from sonora.streaming.store import read_batches, write_batch


def run_song_sketches(spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None) -> None:
    """Sketch every delivery under ``source`` that has not been read yet."""
    reader = spark.readStream.schema(schemas.PLAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda rows, batch_id: write_batch(listener_sketches(rows), f"{state_root}/sketches", batch_id))
        .option("checkpointLocation", f"{state_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_song_sketches(spark: SparkSession, state_root: str) -> DataFrame:
    """``song_id, sketch, approx_listeners`` over all deliveries."""
    stored = read_batches(spark, f"{state_root}/sketches", "song_id string, sketch binary")
    return merge_sketches(stored).select("song_id", "sketch", sketched_listeners().alias("approx_listeners"))


def song_listener_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the plays table as a stream of deliveries; return the sketches."""
    root = scratch_path(spark, "song_sketches")
    run_song_sketches(spark, stream_source(tables_dir, "plays"), root)
    return read_song_sketches(spark, root)

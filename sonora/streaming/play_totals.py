"""Per-song listener and play totals maintained from a stream of play rows.

Each micro-batch keeps its usable rows and stores the largest count of each
(listener, song). The totals are built from these stored counts on reading:
the largest count of a pair over all batches is its trusted count, so an exact
or smaller repeat adds nothing and a larger one replaces what was known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonora.operators.plays import clean_plays, song_totals
from sonora.plans.shared_sql import CLEAN_PLAYS_CTE
from sonora.session import scratch_path
from sonora.sources import schemas
from sonora.sources.tables import stream_source
from sonora.streaming.store import read_batches, write_batch

PAIRS_SCHEMA = "user_id string, song_id string, play_count int"


def run_play_totals(spark: SparkSession, source: str, state_root: str, max_files_per_trigger: int | None = None) -> None:
    """Consume every play file under ``source`` available now, adding to
    the counts stored under ``state_root`` (stream checkpoint included)."""
    reader = spark.readStream.schema(schemas.PLAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda rows, batch_id: write_batch(clean_plays(rows), f"{state_root}/pairs", batch_id))
        .option("checkpointLocation", f"{state_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_play_totals(spark: SparkSession, state_root: str) -> DataFrame:
    return song_totals(clean_plays(read_batches(spark, f"{state_root}/pairs", PAIRS_SCHEMA)))


def play_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the plays table through the totals job and return the totals."""
    root = scratch_path(spark, "play_totals")
    run_play_totals(spark, stream_source(tables_dir, "plays"), root)
    return read_play_totals(spark, root)


# Final totals once the whole plays table has streamed through.
PLAY_TOTALS_STREAM_SQL = (
    f"WITH {CLEAN_PLAYS_CTE} SELECT song_id, CAST(count(*) AS BIGINT) AS listeners, "
    "CAST(sum(play_count) AS BIGINT) AS total_plays FROM clean GROUP BY song_id"
)

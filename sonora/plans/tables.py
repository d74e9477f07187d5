"""Shared inputs of the jobs: the tables of one folder and the frames every
job derives from them (clean plays, song details, similarity edges,
requested listeners)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sonora.operators import catalog, plays, similarity
from sonora.session import materialize
from sonora.sources import tables


class ListeningTables:
    """Lazily read tables of one folder; every frame is a lazy plan.

    Jobs that read the clean plays many times set ``reuse_plays``: the clean
    plays are then aggregated and written once, and read from there.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, reuse_plays: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.reuse_plays = reuse_plays

    def read(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @property
    def plays(self) -> DataFrame:
        return self.read("plays")

    @property
    def track_metadata(self) -> DataFrame:
        return self.read("track_metadata")

    @property
    def song_attributes(self) -> DataFrame:
        return self.read("song_attributes")

    @property
    def similar_lists(self) -> DataFrame:
        return self.read("similar_lists")

    @property
    def track_tags(self) -> DataFrame:
        return self.read("track_tags")

    @property
    def genre_lines(self) -> DataFrame:
        return self.read("genre_lines")

    @property
    def reco_requests(self) -> DataFrame:
        return self.read("reco_requests")

    @cached_property
    def clean_plays(self) -> DataFrame:
        clean = plays.clean_plays(self.plays)
        return materialize(clean, "clean_plays") if self.reuse_plays else clean

    @cached_property
    def song_details(self) -> DataFrame:
        return catalog.build_song_details(self.track_metadata, self.song_attributes)

    @cached_property
    def edges(self) -> DataFrame:
        return similarity.unpack_similar(self.similar_lists)

    @cached_property
    def requested_users(self) -> DataFrame:
        return plays.requested_listeners(self.reco_requests, self.clean_plays)

    @cached_property
    def requested_clean_plays(self) -> DataFrame:
        """Clean plays of the requested listeners, written once to the
        checkpoint folder: every serving job reads them several times (seeds,
        candidates, content features), and they are a small slice of plays."""
        return materialize(plays.plays_of(self.clean_plays, self.requested_users), "requested_plays")

    def back_catalog_seeds(self, clean: DataFrame) -> DataFrame:
        """``user_id, track_id, play_count`` of back-catalog tracks."""
        return catalog.listening_history(clean, self.song_details).select("user_id", "track_id", "play_count")


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Expose the tables of a folder to SQL as temporary views under their
    table names, plus the derived views ``clean_plays``, ``song_details`` and
    ``similar_edges``. Returns the view names."""
    t = ListeningTables(spark, tables_dir)
    names = []
    for name in ["plays", "track_metadata", "song_attributes", "similar_lists", "track_tags", "genre_lines", "reco_requests"]:
        t.read(name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in [("clean_plays", t.clean_plays), ("song_details", t.song_details), ("similar_edges", t.edges)]:
        df.createOrReplaceTempView(name)
        names.append(name)
    return names

"""Typed readers of the listening tables and the catalog sink."""

from sonora.sources.tables import (
    read_genre_lines,
    read_plays,
    read_reco_requests,
    read_similar_lists,
    read_song_attributes,
    read_table,
    read_track_metadata,
    read_track_tags,
    write_song_details,
)

__all__ = [
    "read_genre_lines",
    "read_plays",
    "read_reco_requests",
    "read_similar_lists",
    "read_song_attributes",
    "read_table",
    "read_track_metadata",
    "read_track_tags",
    "write_song_details",
]

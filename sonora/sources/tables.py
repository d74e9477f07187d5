"""Readers and writers for the listening tables.

The columnar readers load ``<tables_dir>/<name>.parquet`` with a declared
schema, so Catalyst prunes columns and pushes filters into the scan. The text
readers accept delimited text exports of the same data (tab-separated
plays and tags, header CSVs for the catalog, packed similarity lists, the raw
genre file), producing the same columns as the columnar readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonora.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> str:
    """Path pattern under which a file stream finds one table's files.

    A file stream source needs a folder or a glob; the single-alternative
    glob ``name.{parquet}`` matches a table stored as one file or as a folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one listening table from its Parquet file with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plays")


def read_track_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_metadata")


def read_song_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_attributes")


def read_similar_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "similar_lists")


def read_track_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_tags")


def read_genre_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "genre_lines")


def read_reco_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reco_requests")


# ---------------------------------------------------------------------------
# Delimited text exports
# ---------------------------------------------------------------------------

def read_plays_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated ``user, song, play count`` triplets."""
    return spark.read.csv(path, sep="\t", header=False, schema=schemas.PLAYS, mode="PERMISSIVE")


def read_track_tags_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated ``track, tag`` pairs; an empty tag is text."""
    pairs = spark.read.csv(path, sep="\t", header=False, schema=schemas.TRACK_TAGS, quote="")
    return pairs.fillna("", ["tag"])


# Null marker of the catalog CSV. Empty text is written as a quoted empty
# field, so null and empty stay distinct through a write and a read.
NULL_MARKER = "\\N"


def _read_header_csv(spark: SparkSession, path: str, schema, null_value: str | None = None) -> DataFrame:
    # Doubled quotes inside quoted fields are the CSV escape; the default
    # backslash escape would mis-split titles that contain quotes.
    options = {} if null_value is None else {"nullValue": null_value}
    return spark.read.csv(
        path, header=True, schema=schema, quote='"', escape='"', multiLine=True,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options,
    )


def read_track_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read_header_csv(spark, path, schemas.TRACK_METADATA)


def read_song_attributes_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read_header_csv(spark, path, schemas.SONG_ATTRIBUTES)


def read_song_details_csv(spark: SparkSession, path: str) -> DataFrame:
    """The combined catalog written by :func:`write_song_details`."""
    from pyspark.sql import types as T

    schema = T.StructType(schemas.TRACK_METADATA.fields + schemas.SONG_ATTRIBUTES.fields[1:])
    read = _read_header_csv(spark, path, schema, null_value=NULL_MARKER)
    return _with_text(read, r"^\\{2,}N\z", lambda c: F.substring(c, 2, 1 << 30))


def read_similar_lists_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV of ``tid`` and a quoted packed neighbour list ``target``."""
    return _read_header_csv(spark, path, schemas.SIMILAR_LISTS)


def read_genre_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw genre file (or folder of files) as ``line_no, line``.

    Lines are numbered 1..n in file order: by file path, then by position in
    the file (split start, then order within the split), through the
    distributed global numbering, so no single task reads the whole file.
    """
    from sonora.operators.indexing import with_global_row_number

    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = with_global_row_number(lines, [F.col("_file"), F.col("_start"), F.col("_pos")], "line_no")
    return numbered.select(F.col("line_no").cast("bigint"), "line")


def _with_text(df: DataFrame, pattern: str, change) -> DataFrame:
    """``df`` with ``change`` applied to text that matches ``pattern``."""
    text = [name for name, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: F.when(F.col(c).rlike(pattern), change(F.col(c))).otherwise(F.col(c)) for c in text}) if text else df


def write_song_details(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the catalog as a header CSV folder whose quoted text round-trips.

    Text keeps its commas, quotes, line breaks, padding and non-ASCII
    characters; nulls are written as ``\\N`` and empty text as ``""``.
    Text that reads like the null marker gets one more backslash.

    The default mode refuses to overwrite an existing output; pass
    ``mode="overwrite"`` to replace it.
    """
    (
        _with_text(df, r"^\\+N\z", lambda c: F.concat(F.lit("\\"), c))
        .write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

"""Genre and tag classification jobs.

Genre jobs read the raw genre file by position, derive rounded feature
vectors, number labels by frequency, split by a hash of the track id and train
a random forest. Tag jobs build examples from audio attributes and artist,
split 90/10 by a hash of the track id, and train one of four classifiers, or
test each feature's independence from the tag.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sonora.functions.features import LEGACY_GENRE_FIELDS
from sonora.operators import genres, tags
from sonora.plans.tables import ListeningTables
from sonora.session import materialize, scratch_path

LOG = logging.getLogger("sonora")

# Valid genre lines split into fields (blank, comment and malformed lines out).
_GENRE_FIELDS_CTE = (
    "raw AS (SELECT line_no, string_split(line, ',') AS f FROM genre_lines "
    "WHERE NOT regexp_full_match(line, '\\s*') AND NOT starts_with(line, '#')), "
    "valid AS (SELECT line_no, f FROM raw WHERE len(f) = 34 AND f[1] <> '' AND f[2] <> '' "
    "AND len(list_filter(f[5:34], lambda x: regexp_full_match(x, "
    "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))) = 30)"
)
_AUDIO_NAMES = (
    ["loudness", "tempo", "time_signature", "key", "mode", "duration"]
    + [f"avg_timbre{i}" for i in range(1, 13)]
    + [f"var_timbre{i}" for i in range(1, 13)]
)


def parse_genre_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed genre records of the valid lines (lazy; see :func:`genre_records_job`)."""
    return genres.parse_genre_lines(ListeningTables(spark, tables_dir).genre_lines)


def genre_records_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsing job: write the typed records and the quarantine of malformed
    lines (line number and reason) and return the records as written."""
    out_dir = out_dir or scratch_path(spark, "genre_records")
    lines = ListeningTables(spark, tables_dir).genre_lines
    genres.parse_genre_lines(lines).write.parquet(f"{out_dir}/records")
    genres.quarantine_genre_lines(lines).write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/records")


PARSE_GENRE_LINES_SQL = (
    f"WITH {_GENRE_FIELDS_CTE} SELECT line_no, f[1] AS track_id, f[2] AS genre, f[3] AS artist_name, "
    "f[4] AS title, "
    + ", ".join(f"CAST(f[{i + 5}] AS DOUBLE) AS {name}" for i, name in enumerate(_AUDIO_NAMES))
    + " FROM valid"
)


def genre_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.quarantine_genre_lines(ListeningTables(spark, tables_dir).genre_lines)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_genre_lines(spark, tables_dir)


def genre_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_features(_records(spark, tables_dir), "full")


GENRE_FEATURE_VECTORS_SQL = (
    f"WITH {_GENRE_FIELDS_CTE} SELECT line_no, f[1] AS track_id, f[2] AS genre, "
    "[floor(CAST(x AS DOUBLE) + 0.5) FOR x IN f[5:34]] AS features FROM valid"
)


def genre_feature_vectors_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.genre_features(_records(spark, tables_dir), "legacy")


GENRE_FEATURE_VECTORS_LEGACY_SQL = (
    f"WITH {_GENRE_FIELDS_CTE} SELECT line_no, f[1] AS track_id, f[2] AS genre, ["
    + ", ".join(f"floor(CAST(f[{i + 1}] AS DOUBLE) + 0.5)" for i in LEGACY_GENRE_FIELDS)
    + "] AS features FROM valid"
)


def genre_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.label_index(_records(spark, tables_dir))


GENRE_LABEL_INDEX_SQL = (
    f"WITH {_GENRE_FIELDS_CTE}, c AS (SELECT f[2] AS genre, count(*) AS n FROM valid GROUP BY f[2]) "
    "SELECT genre, CAST(row_number() OVER (ORDER BY n DESC, genre) - 1 AS INTEGER) AS label_index, "
    "CAST(n AS BIGINT) AS rows FROM c"
)


def genre_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.split(_records(spark, tables_dir))


_BUCKET_EXPR = "CAST(CAST(('0x' || substr(md5('42:' || f[1]), 1, 8)) AS BIGINT) % 100 AS INTEGER)"

GENRE_SPLIT_SQL = (
    f"WITH {_GENRE_FIELDS_CTE} SELECT line_no, f[1] AS track_id, {_BUCKET_EXPR} AS bucket, "
    f"{_BUCKET_EXPR} < 70 AS is_train FROM valid"
)


def genre_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    return genres.class_balance(genres.label_index(records), records)


GENRE_CLASS_BALANCE_SQL = (
    f"WITH {_GENRE_FIELDS_CTE}, c AS (SELECT f[2] AS genre, count(*) AS n, "
    f"count(*) FILTER (WHERE {_BUCKET_EXPR} < 70) AS tr, count(*) FILTER (WHERE {_BUCKET_EXPR} >= 70) AS te "
    "FROM valid GROUP BY f[2]) "
    "SELECT genre, CAST(row_number() OVER (ORDER BY n DESC, genre) - 1 AS INTEGER) AS label_index, "
    "CAST(tr AS BIGINT) AS train_rows, CAST(te AS BIGINT) AS test_rows FROM c"
)


def run_genre_job(
    spark: SparkSession, tables_dir: str, num_trees: int = 2, max_depth: int = 10, layout: str = "full",
    model_path: str | None = None,
) -> genres.GenreRun:
    """Train, save (model, label index and metrics) and evaluate the genre
    forest; the accuracy and test error are logged and, with ``model_path``,
    written beside the model."""
    # Parsed and written once: labels, fit, metrics and predictions all read the records.
    records = materialize(_records(spark, tables_dir), "genre_records")
    run = genres.classify_genres(records, num_trees=num_trees, max_depth=max_depth, layout=layout)
    if model_path:
        run.model.write().overwrite().save(f"{model_path}/forest")
        genres.label_index(records).write.mode("overwrite").parquet(f"{model_path}/label_index")
        run.metrics.write.mode("overwrite").parquet(f"{model_path}/metrics")
        metrics = spark.read.parquet(f"{model_path}/metrics").first()
        LOG.info("genre forest (%d trees, depth %d, %s layout): accuracy %.4f, test error %.4f",
                 num_trees, max_depth, layout, metrics["accuracy"], metrics["test_error"])
    return run


def genre_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small forest (2 trees, depth 10): test-set predictions."""
    return run_genre_job(spark, tables_dir, 2, 10, model_path=scratch_path(spark, "genre_forest")).predictions


def genre_classify_large(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large forest preset (20 trees, depth 30)."""
    return run_genre_job(spark, tables_dir, 20, 30, model_path=scratch_path(spark, "genre_forest_large")).predictions


def genre_predictions_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small forest on the legacy 28-value feature layout."""
    return run_genre_job(spark, tables_dir, 2, 10, layout="legacy",
                         model_path=scratch_path(spark, "genre_forest_legacy")).predictions


def genre_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genres.confusion_matrix(run_genre_job(spark, tables_dir, 2, 10).predictions)


# ---------------------------------------------------------------------------
# Tags
# ---------------------------------------------------------------------------

def _tag_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ListeningTables(spark, tables_dir)
    return tags.tag_examples(t.track_tags, t.song_attributes, t.track_metadata)


def tag_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_dictionary(ListeningTables(spark, tables_dir).track_tags)


TAG_DICTIONARY_SQL = (
    "SELECT tag, CAST(row_number() OVER (ORDER BY tag) AS INTEGER) AS tag_id "
    "FROM (SELECT DISTINCT tag FROM track_tags)"
)


def artist_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.artist_dictionary(ListeningTables(spark, tables_dir).track_metadata)


ARTIST_DICTIONARY_SQL = (
    "SELECT artist_id, CAST(row_number() OVER (ORDER BY artist_id) AS INTEGER) AS artist_int "
    "FROM (SELECT DISTINCT artist_id FROM track_metadata)"
)


def tag_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tag_examples(spark, tables_dir)


_TAG_EXAMPLES_CTE = (
    "tag_ids AS (SELECT tag, row_number() OVER (ORDER BY tag) AS tag_id FROM (SELECT DISTINCT tag FROM track_tags)), "
    "artists AS (SELECT artist_id, row_number() OVER (ORDER BY artist_id) AS artist_int "
    "FROM (SELECT DISTINCT artist_id FROM track_metadata)), "
    "ex AS (SELECT p.track_id, p.tag, CAST(t.tag_id AS INTEGER) AS tag_id, CAST(ar.artist_int AS INTEGER) AS artist_int, "
    "(a.danceability IS NOT NULL AND a.energy IS NOT NULL AND a.tempo IS NOT NULL AND a.key IS NOT NULL "
    "AND a.time_signature IS NOT NULL) AS complete, a.danceability, a.energy, a.tempo, a.key, a.time_signature, "
    "CAST(CAST(('0x' || substr(md5('42:' || p.track_id), 1, 8)) AS BIGINT) % 100 AS INTEGER) < 90 AS is_train "
    "FROM (SELECT DISTINCT track_id, tag FROM track_tags) p JOIN song_attributes a ON p.track_id = a.track_id "
    "JOIN track_metadata m ON p.track_id = m.track_id JOIN artists ar ON m.artist_id = ar.artist_id "
    "JOIN tag_ids t ON p.tag = t.tag)"
)

TAG_TRAINING_EXAMPLES_SQL = (
    f"WITH {_TAG_EXAMPLES_CTE} SELECT track_id, tag, tag_id, artist_int, complete, "
    "CASE WHEN complete THEN [floor(10 * danceability + 0.5), floor(10 * energy + 0.5), tempo, CAST(key AS DOUBLE), "
    "floor(time_signature / 10 + 0.5), CAST(artist_int AS DOUBLE)] END AS features, is_train FROM ex"
)


def tag_split_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.split_stats(_tag_examples(spark, tables_dir))


TAG_SPLIT_STATS_SQL = (
    f"WITH {_TAG_EXAMPLES_CTE} SELECT CAST(count(*) FILTER (WHERE is_train AND complete) AS BIGINT) AS train_rows, "
    "CAST(count(*) FILTER (WHERE NOT is_train) AS BIGINT) AS test_rows, "
    "CAST(count(DISTINCT artist_int) AS BIGINT) AS artists FROM ex"
)


def tag_track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_track_counts(ListeningTables(spark, tables_dir).track_tags)


def tag_chi_squared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.chi_squared(_tag_examples(spark, tables_dir))


def run_tag_job(spark: SparkSession, tables_dir: str, method: str, metrics_path: str | None = None) -> tags.TagRun:
    """Train and evaluate one tag classifier; with ``metrics_path`` the
    accuracy is written there and logged."""
    # Written once: the fit, the metrics and the predictions all read the examples.
    run = tags.classify_tags(materialize(_tag_examples(spark, tables_dir), "tag_examples"), method)
    if metrics_path:
        run.metrics.write.mode("overwrite").parquet(metrics_path)
        LOG.info("tag classifier %s: accuracy %.4f", method, spark.read.parquet(metrics_path).first()["accuracy"])
    return run


def tag_classify_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_tag_job(spark, tables_dir, "logistic", scratch_path(spark, "tag_logistic_metrics")).predictions


def tag_classify_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_tag_job(spark, tables_dir, "forest", scratch_path(spark, "tag_forest_metrics")).predictions


def tag_classify_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_tag_job(spark, tables_dir, "tree", scratch_path(spark, "tag_tree_metrics")).predictions


def tag_classify_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_tag_job(spark, tables_dir, "bayes", scratch_path(spark, "tag_bayes_metrics")).predictions


def tag_untagged_tracks(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict a tag for every catalog track that has none, and for the tagged
    tracks kept out of training, on which the classifier is checked.

    The model is saved with its dictionaries and the share of right tags under
    ``model_path`` (a fresh folder by default) and applied as read from there.
    """
    t, path = ListeningTables(spark, tables_dir), model_path or scratch_path(spark, "tagger")
    examples = materialize(_tag_examples(spark, tables_dir), "tag_examples")
    tags.fit_tagger(examples, tags.tag_dictionary(t.track_tags), tags.artist_dictionary(t.track_metadata)).save(path)
    tracks = tags.untagged_or_held_out(t.song_details, t.track_tags)
    predicted = tags.Tagger.load(spark, path).predict(tracks).select("track_id", "tagged", "predicted_tag")
    predicted = materialize(predicted, "predicted_tags")
    tags.share_of_right_tags(predicted, t.track_tags).write.mode("overwrite").parquet(f"{path}/metrics")
    found = spark.read.parquet(f"{path}/metrics").first()
    LOG.info("tagger: %s of %d tagged tracks right", found["right_tags"], found["tracks"])
    return predicted

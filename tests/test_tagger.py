"""Tags predicted for the rest of the catalog beat the most frequent tag."""

from __future__ import annotations

from pyspark.sql import functions as F

from sonora.operators import tags
from sonora.plans import classification
from sonora.plans.tables import ListeningTables
from sonora.sources.tables import read_track_tags_tsv
from table_folders import tables_dir


def test_untagged_tracks_get_tags(spark, scratch):
    folder = tables_dir("sf0.1")
    t = ListeningTables(spark, folder)
    found = {r.track_id: r for r in classification.tag_untagged_tracks(spark, folder, scratch).collect()}
    details = {r.track_id: r for r in t.song_details.collect()}
    own = {}
    for r in t.track_tags.collect():
        own.setdefault(r.track_id, set()).add(r.tag)
    examples = classification.tag_training_examples(spark, folder)
    trained = {r.tag: r["count"] for r in examples.where("is_train and complete").groupBy("tag").count().collect()}
    held_out = {r.track_id for r in examples.where("not is_train").select("track_id").distinct().collect()}
    assert found.keys() == {track for track in details if track not in own} | held_out
    needed = ("danceability", "energy", "tempo", "key", "time_signature")
    for track, r in found.items():
        assert r.tagged == (track in own)
        assert (r.predicted_tag is None) == any(details[track][a] is None for a in needed)
        assert r.predicted_tag is None or r.predicted_tag in trained
    checked = [r for r in found.values() if r.tagged and r.predicted_tag is not None]
    right = sum(r.predicted_tag in own[r.track_id] for r in checked) / len(checked)
    frequent = max(trained, key=trained.get)
    assert right > sum(frequent in own[r.track_id] for r in checked) / len(checked)
    metrics = spark.read.parquet(f"{scratch}/metrics").first()
    assert (metrics["tracks"], round(metrics["right_tags"], 9)) == (len(checked), round(right, 9))


def test_empty_tags_survive_reading(spark, scratch):
    spark.createDataFrame([("TR1\trock",), ("TR2\t",)], "value string").coalesce(1).write.text(f"{scratch}/tags")
    read = read_track_tags_tsv(spark, f"{scratch}/tags")
    assert sorted(tuple(r) for r in read.collect()) == [("TR1", "rock"), ("TR2", "")]
    assert tags.tag_dictionary(read).where(F.col("tag") == "").count() == 1

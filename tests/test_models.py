"""Model jobs: invariants of the factorisation, the per-listener content
model, the genre forest and the tag experiments."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from table_folders import tables_dir
from sonora.operators import tags
from sonora.plans import classification
from sonora.plans.tables import ListeningTables


@pytest.fixture(scope="module")
def small(spark):
    return ListeningTables(spark, tables_dir("sf0.001"))


def test_genre_forest_beats_majority_at_larger_scale(spark):
    run = classification.run_genre_job(spark, tables_dir("sf0.1"))
    preds = run.predictions.groupBy("genre").count().collect()
    total = sum(r["count"] for r in preds)
    majority = max(r["count"] for r in preds) / total
    assert total >= 1000
    assert run.metrics.first()["accuracy"] > majority


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("method", tags.CLASSIFIERS)
def test_tag_classifiers_predict_known_tags(spark, method, folder):
    t = ListeningTables(spark, tables_dir(folder))
    examples = tags.tag_examples(t.track_tags, t.song_attributes, t.track_metadata)
    run = tags.classify_tags(examples, method)
    train_ids = {r["tag_id"] for r in examples.where("is_train AND complete").collect()}
    complete = {(r["track_id"], r["tag"]) for r in examples.where("NOT is_train AND complete").collect()}
    test_rows = examples.where("NOT is_train").count()
    preds = run.predictions.collect()
    assert len(preds) == test_rows
    for r in preds:
        if (r["track_id"], r["tag"]) in complete:
            assert r["predicted_tag_id"] in train_ids
        else:
            assert r["predicted_tag_id"] == 0
    assert 0.0 <= run.metrics.first()["accuracy"] <= 1.0


def test_chi_squared_matches_brute_force(spark):
    t = ListeningTables(spark, tables_dir("sf0.001"))
    examples = tags.tag_examples(t.track_tags, t.song_attributes, t.track_metadata)
    train = [(r["tag_id"], r["features"]) for r in examples.where("is_train AND complete").collect()]
    got = {r["feature"]: r for r in tags.chi_squared(examples).collect()}
    for j in range(6):
        values = sorted({f[j] for _, f in train})
        labels = sorted({y for y, _ in train})
        n = len(train)
        observed = {}
        for y, f in train:
            observed[(f[j], y)] = observed.get((f[j], y), 0) + 1
        row_tot = {v: sum(c for (a, _), c in observed.items() if a == v) for v in values}
        col_tot = {y: sum(c for (_, b), c in observed.items() if b == y) for y in labels}
        stat = sum((observed.get((v, y), 0) - row_tot[v] * col_tot[y] / n) ** 2 / (row_tot[v] * col_tot[y] / n)
                   for v in values for y in labels)
        dof = (len(values) - 1) * (len(labels) - 1)
        assert got[j]["degrees_of_freedom"] == dof
        if dof == 0:
            assert got[j]["statistic"] == 0.0 and got[j]["p_value"] == 1.0
        else:
            assert got[j]["statistic"] == pytest.approx(stat, rel=1e-9)
            assert 0.0 <= got[j]["p_value"] <= 1.0


def test_genre_reports_cover_the_held_out_records(spark):
    folder = tables_dir("sf0.001")
    held_out = classification.genre_split(spark, folder).where("not is_train").count()
    assert classification.genre_confusion_matrix(spark, folder).groupBy().sum("rows").first()[0] == held_out
    for job in (classification.genre_classify_large, classification.genre_predictions_as_written):
        found = job(spark, folder).where("predicted_genre is not null")
        assert found.count() == found.select("line_no").distinct().count() == held_out

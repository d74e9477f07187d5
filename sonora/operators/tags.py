"""Tag classification experiments and tag statistics.

Tags and artists are encoded with dense dictionaries, examples are built by
joins on the track id, and the 90/10 split is a hash of the track id, so all
tags of a track fall on one side.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonora.functions.expressions import md5_bucket
from sonora.functions.features import tag_complete, tag_vector
from sonora.operators.indexing import build_dictionary, with_global_row_number

TAG_FEATURES = 6


def tag_dictionary(tags: DataFrame) -> DataFrame:
    """Distinct tags exactly as stored (the empty tag included), ids 1..n."""
    return build_dictionary(tags, "tag", "tag_id")


def artist_dictionary(meta: DataFrame) -> DataFrame:
    return build_dictionary(meta, "artist_id", "artist_int")


def tag_examples(tags: DataFrame, attrs: DataFrame, meta: DataFrame, train_percent: int = 90, seed: int = 42) -> DataFrame:
    """One example per distinct (track, tag) whose track has attributes and
    metadata: tag id, artist id, completeness, feature vector and split."""
    tag_ids = tag_dictionary(tags)
    artists = artist_dictionary(meta)
    track_artist = meta.select("track_id", "artist_id").join(artists, "artist_id")
    pairs = tags.select("track_id", "tag").distinct()
    joined = pairs.join(attrs, "track_id").join(track_artist, "track_id").join(tag_ids, "tag")
    complete = tag_complete()
    return joined.select(
        "track_id", "tag", F.col("tag_id").cast("int"), F.col("artist_int").cast("int"),
        complete.alias("complete"),
        F.when(complete, tag_vector()).alias("features"),
        (md5_bucket("track_id", seed=seed) < train_percent).alias("is_train"),
    )


def split_stats(examples: DataFrame) -> DataFrame:
    return examples.agg(
        F.count_if(F.col("is_train") & F.col("complete")).cast("bigint").alias("train_rows"),
        F.count_if(~F.col("is_train")).cast("bigint").alias("test_rows"),
        F.count_distinct("artist_int").cast("bigint").alias("artists"),
    )


def tag_track_counts(tags: DataFrame) -> DataFrame:
    """Tracks and raw spellings per normalised tag: surrounding white space
    (any Unicode white space) removed, then lower-cased."""
    normal = F.lower(F.regexp_replace(F.col("tag"), r"(?U)^\s+|\s+$", ""))
    return (
        tags.select("track_id", "tag", normal.alias("_norm"))
        .where(F.col("_norm") != "")
        .groupBy(F.col("_norm").alias("tag"))
        .agg(
            F.count_distinct("track_id").cast("bigint").alias("tracks"),
            F.count_distinct(F.col("tag")).cast("bigint").alias("spellings"),
        )
    )


CLASSIFIERS = ("logistic", "forest", "tree", "bayes")


def _estimator(method: str, seed: int):
    common = {"labelCol": "label", "featuresCol": "vec"}
    if method == "logistic":
        return LogisticRegression(family="multinomial", maxIter=100, regParam=0.0, **common)
    if method == "forest":
        return RandomForestClassifier(seed=seed, **common)
    if method == "tree":
        return DecisionTreeClassifier(seed=seed, **common)
    if method == "bayes":
        # Gaussian naive Bayes accepts every real feature value, negatives included.
        return NaiveBayes(modelType="gaussian", **common)
    raise ValueError(f"unknown tag classifier: {method}")


@dataclass
class TagRun:
    predictions: DataFrame
    metrics: DataFrame
    model: object


def classify_tags(examples: DataFrame, method: str = "logistic", seed: int = 42) -> TagRun:
    """Train the chosen classifier on complete training rows and predict every
    test row; incomplete test rows predict tag id 0.

    Logistic regression and the trees see the tag id as a nominal label with
    every tag id declared as a class. Naive Bayes keeps a prior and a
    Gaussian per declared class, so a tag absent from training could still
    win; it is trained on the training tags renumbered 0..m-1 and its
    predictions are mapped back, so it predicts only tags seen in training.
    """
    train_rows = examples.where(F.col("is_train") & F.col("complete"))
    test = examples.where(~F.col("is_train"))
    if method == "bayes":
        seen = with_global_row_number(
            train_rows.select("tag_id").distinct(), [F.col("tag_id")], "_class", start=0
        ).select("tag_id", F.col("_class").cast("double").alias("_class"))
        train = train_rows.join(seen, "tag_id").select(
            array_to_vector("features").alias("vec"), F.col("_class").alias("label")
        )
        model = _estimator(method, seed).fit(train)
        scored = (
            model.transform(test.where(F.col("complete")).withColumn("vec", array_to_vector("features")))
            .join(seen.select(F.col("_class").alias("prediction"), F.col("tag_id").alias("predicted_tag_id")), "prediction")
            .select("track_id", "tag", "tag_id", F.col("predicted_tag_id").cast("int"))
        )
    else:
        num_classes = examples.agg(F.max("tag_id")).first()[0] or 0
        meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes) + 1, "name": "label"}}
        label = F.col("tag_id").cast("double").alias("label", metadata=meta)
        model = _estimator(method, seed).fit(train_rows.select(array_to_vector("features").alias("vec"), label))
        scored = model.transform(test.where(F.col("complete")).withColumn("vec", array_to_vector("features"))).select(
            "track_id", "tag", "tag_id", F.col("prediction").cast("int").alias("predicted_tag_id")
        )
    incomplete = test.where(~F.col("complete")).select("track_id", "tag", "tag_id", F.lit(0).alias("predicted_tag_id"))
    predictions = scored.unionByName(incomplete)
    correct = F.avg(F.when(F.col("tag_id") == F.col("predicted_tag_id"), 1.0).otherwise(0.0))
    metrics = predictions.agg(correct.alias("accuracy"), F.count(F.lit(1)).alias("rows"))
    return TagRun(predictions, metrics, model)


@dataclass
class Tagger:
    """A fitted tag classifier with the dictionaries that its numbers need."""

    model: object
    tags: DataFrame  # tag, tag_id
    artists: DataFrame  # artist_id, artist_int

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/model")
        self.tags.write.mode("overwrite").parquet(f"{path}/tag_dictionary")
        self.artists.write.mode("overwrite").parquet(f"{path}/artist_dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        dictionaries = [spark.read.parquet(f"{path}/{name}_dictionary") for name in ("tag", "artist")]
        return cls(RandomForestClassificationModel.load(f"{path}/model"), *dictionaries)

    def predict(self, tracks: DataFrame) -> DataFrame:
        """``tracks`` with ``predicted_tag``, null where an attribute that the
        features need is missing. ``tracks`` has the audio attributes and
        ``artist_id``; an artist unknown to the dictionary counts as number 0."""
        numbered = tracks.join(self.artists, "artist_id", "left").fillna(0, ["artist_int"])
        complete = numbered.where(tag_complete()).withColumn("_vector", array_to_vector(tag_vector()))
        names = self.tags.select(F.col("tag_id").cast("double").alias("prediction"), F.col("tag").alias("predicted_tag"))
        predicted = self.model.transform(complete).join(names, "prediction")
        missing = tracks.where(~tag_complete()).withColumn("predicted_tag", F.lit(None).cast("string"))
        return predicted.select(*tracks.columns, "predicted_tag").unionByName(missing)


def fit_tagger(examples: DataFrame, tags: DataFrame, artists: DataFrame, seed: int = 42) -> Tagger:
    """Fit a random forest on the complete training rows. It can only predict
    tags that it has seen there."""
    train = examples.where(F.col("is_train") & F.col("complete"))
    classes = int(tags.agg(F.max("tag_id")).first()[0] or 0) + 1
    label = F.col("tag_id").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes, "name": "label"}})
    forest = RandomForestClassifier(seed=seed, labelCol="label", featuresCol="_vector")
    return Tagger(forest.fit(train.select(array_to_vector("features").alias("_vector"), label)), tags, artists)


def untagged_or_held_out(details: DataFrame, tags: DataFrame, train_percent: int = 90, seed: int = 42) -> DataFrame:
    """Catalog tracks without a tag, and tagged ones kept out of training;
    ``tagged`` tells them apart."""
    known = tags.select("track_id").distinct().withColumn("tagged", F.lit(True))
    marked = details.join(known, "track_id", "left").fillna(False, ["tagged"])
    return marked.where(~F.col("tagged") | (md5_bucket("track_id", seed=seed) >= train_percent))


def share_of_right_tags(predicted: DataFrame, tags: DataFrame) -> DataFrame:
    """One row: how many tagged tracks got a prediction, and the share of them
    whose predicted tag is one of their own."""
    own = tags.select("track_id", F.col("tag").alias("predicted_tag"), F.lit(1).alias("_own")).distinct()
    checked = predicted.where(F.col("tagged") & F.col("predicted_tag").isNotNull()).join(own, ["track_id", "predicted_tag"], "left")
    return checked.agg(F.count(F.lit(1)).alias("tracks"), F.avg(F.coalesce("_own", F.lit(0)).cast("double")).alias("right_tags"))


def chi_squared(examples: DataFrame) -> DataFrame:
    """Pearson's independence test of each feature position against the tag.

    Each distinct feature value is a category. Uses
    ``chi2 = N * (sum over observed cells of O^2 / (R * C) - 1)``, which equals
    the sum over all cells of ``(O - E)^2 / E``; only observed cells are
    materialised, so continuous features cost one row per observed
    (value, tag) pair rather than a dense table.
    """
    train = examples.where(F.col("is_train") & F.col("complete"))
    cells = train.select("tag_id", F.posexplode("features").alias("feature", "value"))
    observed = cells.groupBy("feature", "value", "tag_id").agg(F.count(F.lit(1)).alias("o"))
    rows = observed.groupBy("feature", "value").agg(F.sum("o").alias("r"))
    cols = observed.groupBy("feature", "tag_id").agg(F.sum("o").alias("c"))
    per_feature = (
        observed.join(rows, ["feature", "value"]).join(cols, ["feature", "tag_id"])
        .groupBy("feature")
        .agg(
            F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("_ratio"),
            F.sum("o").alias("n"),
            F.count_distinct("value").alias("_values"),
            F.count_distinct("tag_id").alias("_tags"),
        )
    )
    dof = ((F.col("_values") - 1) * (F.col("_tags") - 1)).cast("int")
    stat = F.when(dof > 0, F.col("n") * (F.col("_ratio") - 1.0)).otherwise(F.lit(0.0))
    result = per_feature.select(F.col("feature").cast("int"), stat.alias("statistic"), dof.alias("degrees_of_freedom"))
    return result.withColumn("p_value", chi2_upper_tail("statistic", "degrees_of_freedom"))


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), by series for x < a + 1 and by
    Lentz's continued fraction otherwise."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        while True:
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


@F.pandas_udf(T.DoubleType())
def _chi2_sf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    out = [
        1.0 if (k is None or k <= 0 or pd.isna(k)) else _upper_gamma_regularized(k / 2.0, s / 2.0)
        for s, k in zip(stat.astype(float), dof)
    ]
    return pd.Series(out, dtype="float64")


def chi2_upper_tail(statistic: str, dof: str):
    """Upper-tail chi-squared probability, vectorised over Arrow batches."""
    return _chi2_sf(F.col(statistic), F.col(dof))

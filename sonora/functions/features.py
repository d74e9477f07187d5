"""Feature vectors of the content, genre and tag models.

Vectors are built as ``array<double>`` column expressions and converted to ML
vectors only at the model boundary, so feature building stays in generated
code. ``half_up`` is round-half-toward-+infinity, the quantisation rule
of every feature.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sonora.functions.expressions import half_up, quantize
from sonora.sources.schemas import GENRE_AUDIO_FIELDS


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


CONTENT_REQUIRED = ["danceability", "energy", "key", "loudness", "tempo"]


def content_complete() -> Column:
    """All attributes the content vector reads are present."""
    return _all_present(CONTENT_REQUIRED)


def content_vector() -> Column:
    """``[r(10*danceability), r(10*energy), key, r(loudness), tempo]``."""
    return F.array(
        quantize("danceability", 10),
        quantize("energy", 10),
        F.col("key").cast("double"),
        half_up("loudness"),
        F.col("tempo").cast("double"),
    )


LEGACY_SCORING_REQUIRED = ["danceability", "energy", "tempo", "key", "time_signature"]


def legacy_scoring_complete() -> Column:
    return _all_present(LEGACY_SCORING_REQUIRED)


def legacy_scoring_vector() -> Column:
    """The legacy scoring layout, whose slots differ from training:
    ``[r(10*danceability), r(10*energy), tempo, key, time_signature]``."""
    return F.array(
        quantize("danceability", 10),
        quantize("energy", 10),
        F.col("tempo").cast("double"),
        F.col("key").cast("double"),
        F.col("time_signature").cast("double"),
    )


def as_written_content_example() -> tuple[Column, Column]:
    """Label and vector of the legacy content training rows.

    Rows missing danceability, energy or loudness become label 0 with a zero
    vector; otherwise the label is ``r(time_signature)`` and the vector is the
    content vector.
    """
    guarded = _all_present(["danceability", "energy", "loudness"])
    label = F.when(guarded, half_up("time_signature")).otherwise(F.lit(0.0))
    zeros = F.array(*[F.lit(0.0)] * 5)
    features = F.when(guarded, content_vector()).otherwise(zeros)
    return label, features


TAG_REQUIRED = ["danceability", "energy", "tempo", "key", "time_signature"]


def tag_complete() -> Column:
    return _all_present(TAG_REQUIRED)


def tag_vector(artist_int: str = "artist_int") -> Column:
    """``[r(10*danceability), r(10*energy), tempo, key, r(time_signature/10), artist]``."""
    return F.array(
        quantize("danceability", 10),
        quantize("energy", 10),
        F.col("tempo").cast("double"),
        F.col("key").cast("double"),
        half_up(F.col("time_signature") / F.lit(10.0)),
        F.col(artist_int).cast("double"),
    )


# Field numbers of the legacy 28-value genre layout, in vector order: the six
# scalar fields, field 9 a second time, then pairs of timbre mean and variance
# fields (27, 32 and 33 are never read).
LEGACY_GENRE_FIELDS = [4, 5, 6, 7, 8, 9, 9, 20, 10, 21, 11, 22, 12, 23, 13, 24, 14, 25, 15, 26, 16, 28, 17, 29, 18, 30, 19, 31]


def genre_vector(layout: str = "full") -> Column:
    """Rounded genre features from the parsed columns.

    ``full``: the 30 audio fields 4-33, each once. ``legacy``: the
    28-value layout of :data:`LEGACY_GENRE_FIELDS`.
    """
    if layout == "full":
        fields = GENRE_AUDIO_FIELDS
    elif layout == "legacy":
        fields = [GENRE_AUDIO_FIELDS[i - 4] for i in LEGACY_GENRE_FIELDS]
    else:
        raise ValueError(f"unknown genre layout: {layout}")
    return F.array(*[half_up(c) for c in fields])

"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents left by the stage before it and
the folder of tables, and returns a DataFrame. ``run`` writes every stage's
result as Parquet below the session's checkpoint folder and reads it back, so
a stage is computed once and a lost executor repeats only its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sonora.llm.mixing import mix_documents
from sonora.llm.near_duplicates import drop_near_duplicates
from sonora.llm.packing import pack_documents
from sonora.llm.personal_data import mask_personal_data
from sonora.llm.quality import judge_quality, language_references
from sonora.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_quality(docs, language_references(docs))
    return judged.filter("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_personal_data(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights, some of them twice or in part."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", masked_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of tables; ``corpus_pipeline.py`` at the top of the repository chains
five of them. Nothing outside this package imports it.
"""

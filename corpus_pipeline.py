"""From raw documents to tokenized training data, in stages.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the same columns; the last one returns piece ids' fingerprints.  Between
stages the documents are written as Parquet, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.llm import encoding, exact_dedup, language, mixing, near_dedup
from cardmart.llm.common import stored
from cardmart.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs)


def no_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the weighted mix of sources takes it."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and fingerprints of ids and decoded text."""
    return encoding.encoding_digests(docs)


STAGES = [
    ("language", identified_language),
    ("exact duplicates", no_copies),
    ("near duplicates", no_near_copies),
    ("mix", mixed_sources),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

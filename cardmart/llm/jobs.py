"""One entry point per corpus job.  Each takes the session and the folder that
holds the tables as Parquet, and returns the whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.llm import (counting, encoding, exact_dedup, exact_search, language, mixing, near_dedup,
                          neighbours, personal_data, repeated_lines)
from cardmart.sources.tables import read_table


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector by id."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    return repeated_lines.without_repeated_lines(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of equal text that stays."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail, network, card, phone and account numbers."""
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    return mixing.mix_plan(read_table(spark, folder, "documents"))


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document's piece ids and of the text decoded from them."""
    return encoding.encoding_digests(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return counting.token_counts(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.predict_languages(read_table(spark, folder, "documents"))


def exact_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector by id, by quantised components."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return exact_search.exact_top(vectors, vectors.where("vec_id % 50 = 0"))

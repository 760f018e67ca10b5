"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, reads whole tables and returns the
operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.languages import document_languages
from ledgerlens.llm.mixing import document_shares
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.outliers import structure_verdicts
from ledgerlens.llm.packing import packed_sequences
from ledgerlens.llm.personal_data import personal_data
from ledgerlens.llm.phrases import collocations
from ledgerlens.llm.quality import document_quality
from ledgerlens.llm.repeated_lines import repeated_stretches
from ledgerlens.llm.repeated_strings import without_repeated_strings
from ledgerlens.llm.top_matches import top_matches
from ledgerlens.llm.whitening import is_complete, whitened_components
from ledgerlens.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes of each document."""
    return document_shares(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in each document."""
    return personal_data(_table(spark, folder, "documents"))


def structure_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Structure counts of each document and whether it is ordinary for its language and source."""
    return structure_verdicts(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences and lines that an earlier document already has, with their places."""
    return repeated_stretches(_table(spark, folder, "documents")).drop("doc_key")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that repeat elsewhere."""
    return without_repeated_strings(_table(spark, folder, "documents"), 200).drop("kept")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the documents outside the held-out fold."""
    return document_languages(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0, 20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from the labelled ones outside the held-out fold."""
    return document_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4096 words."""
    return packed_sequences(_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding, in steps of 1/64, on the 32 axes along which embeddings differ most."""
    vectors = _table(spark, folder, "embeddings").where(is_complete("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    return whitened_components(vectors.select("vec_id", steps.alias("vector")), 32)

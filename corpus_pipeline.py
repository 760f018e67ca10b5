"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
as Parquet and read again for the next. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.mixing import mixed
from ledgerlens.llm.near_duplicates import without_near_duplicates
from ledgerlens.llm.outliers import with_ordinary_structure
from ledgerlens.llm.packing import packed_sequences
from ledgerlens.llm.personal_data import without_personal_data
from ledgerlens.llm.storage import stored
from ledgerlens.sources.tables import table_path


def drop_outliers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of ordinary structure for their language and source."""
    return with_ordinary_structure(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs, words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with emails, IP addresses, card and phone numbers replaced by their kind."""
    return without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 512 to 4096 words."""
    return packed_sequences(docs)


STAGES = [
    ("drop outliers", drop_outliers),
    ("drop near copies", drop_near_copies),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences made from ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Training rows for classifiers: the fold rule and a bounded labelled sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one fold of four, by its id's CRC-32."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, the same ones on every run.

    Rows without a label or an id, and held-out ones, are never taken. Rows are
    chosen by a hash of ``doc_id``. The labels themselves are few: their counts
    are fetched.
    """
    rows = docs.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    share = F.lit(0.0)
    for value, count in rows.groupBy(label).count().collect():
        share = F.when(F.col(label) == F.lit(value), F.lit(per_label / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * float(1 << 40))

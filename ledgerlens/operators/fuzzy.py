"""Near-equal text matching through shared keys instead of compared pairs.

Two strings are *near-equal* here when deleting at most one character from
each makes them equal (this covers one typo, one missing or extra letter,
and swapped neighbours). Each string yields itself and all of its
one-character deletions as keys (``with_deletion_variants``); near-equal strings share a key and
others never do. Joining rows through keys (as stars around each key's
smallest member) links near-equal rows without ever forming all pairs of
a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import as_column

# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "àáâãäåāăąçćčďèéêëēėęěìíîïīįłñńňòóôõöøōőŕřśšşťùúûüūůűųýÿźżž"
PLAIN = "aaaaaaaaacccdeeeeeeeeiiiiiilnnnoooooooorrssstuuuuuuuuyyzzz"


def skeleton(c: str | Column) -> Column:
    """Lower case, accents folded, everything but letters and digits removed."""
    folded = F.translate(F.lower(F.trim(as_column(c))), ACCENTED, PLAIN)
    return F.regexp_replace(folded, r"[^\p{L}\p{N}]", "")


def email_parts(c: str | Column) -> tuple[Column, Column]:
    """(skeleton of the local part without any +tag, lower-cased domain)."""
    e = F.lower(F.trim(as_column(c)))
    local = F.regexp_replace(F.substring_index(e, "@", 1), r"\+.*$", "")
    domain = F.when(F.instr(e, "@") > 0, F.substring_index(e, "@", -1))
    return skeleton(local), domain


def with_deletion_variants(df: DataFrame, c: str, out: str) -> DataFrame:
    """One row per variant of ``c``: the string itself and each one-character deletion.

    Generated as rows (an exploded position, then a substring cut), which
    stays inside whole-stage code generation; a variant reached by two
    deletions (a doubled letter) appears twice.
    """
    s = F.col(c)
    pos = F.explode(F.sequence(F.lit(0), F.length(s))).alias("__i")
    i = F.col("__i")
    variant = F.when(i == 0, s).otherwise(
        F.concat(F.expr(f"substring({c}, 1, __i - 1)"), F.expr(f"substring({c}, __i + 1)")))
    return (df.where(s.isNotNull()).select("*", pos)
            .withColumn(out, variant).drop("__i"))

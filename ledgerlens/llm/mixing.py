"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target number of words. Its documents are all taken equally
often on average, so each has a whole number of copies and a chance of one
more. The chances are settled together: three documents at a time move along
the one direction that changes neither the expected words nor the expected
documents, until one of them is decided. Blocks of a source are settled in
parallel and leave at most two open documents each; those are settled among
themselves in the next round, and the last one or two land on the nearer total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.operators.groups import broadcast_if_small

WEIGHTS = (5, 2, 1)
BLOCK = 2000  # documents settled together
_EDGE = 1e-9
_UNIT = "source string, block long, doc_id long, size long, n_rows long, place long, chance double"


def word_count(text: str = "text") -> Column:
    """Number of words (runs without space or ``\\t\\n\\v\\f\\r``); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, source_size``.

    Sources in code-point order, NULL last, take the weights in turn and divide
    ``share`` times the whole size by weight. No target exceeds ``most`` times
    its source; what it can't use goes to the others by weight. The table has
    a row per source, so it is ordered in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    every, before = Window.partitionBy(), Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, 0)
    rows = (sizes.withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("place") % len(weights) + 1))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("full_at", F.col("cap") / F.col("weight"))  # words per weight at which the source is used up
            .withColumn("goal", share * F.sum("source_size").over(every)))
    rows = (rows.withColumn("cap_before", F.sum("cap").over(before))
            .withColumn("weight_after", F.sum("weight").over(every) - F.sum("weight").over(before))
            .withColumn("full", F.col("cap_before") + F.col("full_at") * F.col("weight_after") <= F.col("goal") * (1 + 1e-12)))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    rest = F.col("goal") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(every), F.lit(0.0))
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", rest * F.col("weight") / open_weight)).alias("target"))


def settle(chance: np.ndarray, words: np.ndarray, rows: np.ndarray, land: bool, seed: int) -> np.ndarray:
    """Chances moved to 0 or 1 with the expected words and rows unchanged.

    At most two stay between; with ``land`` those are rounded to the total
    words nearest to the expected.
    """
    rng, result = np.random.default_rng(seed), chance.copy()
    held: list[int] = []
    for k in np.flatnonzero((chance > _EDGE) & (chance < 1 - _EDGE)).tolist():
        held.append(k)
        if len(held) < 3:
            continue
        (a, b, c), w, n = held, words[held].tolist(), rows[held].tolist()
        move = [w[1] * n[2] - w[2] * n[1], w[2] * n[0] - w[0] * n[2], w[0] * n[1] - w[1] * n[0]]
        if not any(move):
            move = [n[1], -n[0], 0.0]
        x = [result[a], result[b], result[c]]
        up = min((1 - v) / m if m > 0 else -v / m for v, m in zip(x, move, strict=True) if m)
        down = min(v / m if m > 0 else (v - 1) / m for v, m in zip(x, move, strict=True) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(held, move, strict=True):
            result[i] = min(1.0, max(0.0, result[i] + step * m))
            if not _EDGE < result[i] < 1 - _EDGE:
                result[i] = round(result[i])
        held = [i for i in held if 0 < result[i] < 1]
    if land and held:
        ways = [[]]
        for _ in held:
            ways = [w + [v] for w in ways for v in (0.0, 1.0)]
        expected = result[held]
        result[held] = min(ways, key=lambda v: (abs(float((v - expected) @ words[held])),
                                                abs(float((v - expected) @ rows[held]))))
    return result


def _settle_blocks(land: bool) -> Callable[[pa.Table], pa.Table]:
    def settle_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("place", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        rows = block["n_rows"].to_numpy().astype(float)
        settled = settle(block["chance"].to_numpy(), block["size"].to_numpy() * rows, rows, land,
                         int(block["place"][0].as_py()) & 0x7FFFFFFF)
        return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(settled))
    return settle_block


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words). Returns
    ``doc_id, source, size, n_rows, source_size, target, copies``. Rows equal in
    id, source and size are one unit of ``n_rows`` rows, taken equally often.
    The plan depends on the rows alone, not on their order or partitions.
    """
    units = stored(sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")), "mix-units")
    per_source = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
                                             F.count("*").alias("units"))
    targets = source_targets(per_source.select("source", "source_size"), weights, share, most)
    known = targets.join(per_source.select(F.col("source").alias("s"), "units"),
                         F.col("source").eqNullSafe(F.col("s"))).drop("s")
    known = broadcast_if_small(known.select(F.col("source").alias("s"), "source_size", "target", "units"), 100_000)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (units.join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s")
               .withColumn("rate", rate)
               .withColumn("place", F.xxhash64("doc_id", "size", F.lit("mix")))
               .withColumn("block", F.pmod("place", F.ceil(F.col("units") / BLOCK))))
    work = planned.select("source", "block", "doc_id", "size", "n_rows", "place",
                          (F.col("rate") - F.floor("rate")).alias("chance"))
    blocks = (planned.agg(F.max("block")).first()[0] or 0) + 1
    settled = []
    while True:
        done = stored(work.groupBy("source", "block").applyInArrow(
            _settle_blocks(land=blocks == 1), _UNIT), "mix-settled")
        settled.append(done.where("chance = 0 or chance = 1"))
        if blocks == 1:
            break
        # Each block left two documents at most, so this many blocks fill one.
        work = done.where("chance > 0 and chance < 1").withColumn("block", F.floor(F.col("block") / (BLOCK // 2)))
        blocks = -(-blocks // (BLOCK // 2))
    extra = settled[0]
    for part in settled[1:]:
        extra = extra.unionByName(part)
    extra = extra.select("source", "doc_id", "size", "n_rows", "chance").join(
        known, F.col("source").eqNullSafe(F.col("s"))).drop("s", "units")
    return extra.select("doc_id", "source", "size", "n_rows", "source_size", "target",
                        (F.floor(rate) + F.col("chance")).cast("long").alias("copies"))


def document_shares(docs: DataFrame, **options: float) -> DataFrame:
    """Words that the mix takes of each document of ``docs`` (``doc_id, source, text``).

    Returns a row per document: ``doc_id, size, source_size, target`` (of its
    source) and ``taken``, repeats counted. Options are those of ``mixing_plan``.
    """
    plan = mixing_plan(docs.select("doc_id", "source", word_count().alias("size")), **options)
    rows = plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, **options: float) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the plan takes it."""
    sized = docs.withColumn("__unit", F.struct("doc_id", "source", word_count().alias("size")))
    plan = mixing_plan(sized.select("__unit.*"), **options).where("copies > 0")
    plan = plan.select(F.struct("doc_id", "source", "size").alias("__unit"), F.col("copies").alias("__copies"))
    return (sized.join(plan.hint("merge"), "__unit")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns))

"""The highest inner products of query vectors with all vectors, exactly.

Vectors are whole numbers, kept in blocks; every block of queries meets every
block of candidates. A three-phase uniform threshold keeps what is exchanged
small. First each pair of blocks reports its own best scores, and the k-th best
of all reports is a safe cutoff for a query. Then a vector can only reach the
cutoff if one half of its components gives half of it, so only those entries
are collected. Last, their full scores are worked out exactly and ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096  # vectors
_BLOCK = "width long, part long, ids binary, vectors binary, cutoffs binary"


def _pack(key: tuple, block: pa.Table) -> pa.Table:
    flat = np.concatenate([x.values.to_numpy() for x in block["vector"].combine_chunks()])
    columns = (block["vec_id"].to_numpy(), np.floor(64 * flat), block["cutoff"].to_numpy())
    return pa.table([pa.array([k.as_py()]) for k in key] + [pa.array([c.tobytes()], pa.binary()) for c in columns],
                    names=["width", "part", "ids", "vectors", "cutoffs"])


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id, vector, cutoff`` packed into ``parts`` blocks for each length of vector."""
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    return vectors.select(F.size("vector").cast("long").alias("width"), part.alias("part"), "vec_id", "vector",
                          "cutoff").groupBy("width", "part").applyInArrow(_pack, _BLOCK)


def _per_pair(batches: Iterable[pa.RecordBatch], work: Callable[..., Iterator[tuple]], names: list[str],
              k: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``work`` for each pair of a query block and a candidate block."""
    for batch in batches:
        for i in range(batch.num_rows):
            read = lambda c, kind, i=i: np.frombuffer(batch.column(c)[i].as_py(), kind)
            query_ids, ids = read("ids", np.int64), read("other_ids", np.int64)
            queries, vectors = (read(c, np.float64).reshape(len(n), -1) for c, n in (
                ("vectors", query_ids), ("other_vectors", ids)))
            for columns in work(query_ids, queries, read("cutoffs", np.float64), ids, vectors, k):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _best_scores(query_ids: np.ndarray, queries: np.ndarray, cutoffs: np.ndarray, ids: np.ndarray,
                 vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` best scores of every query within the block."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    k = min(k, len(ids))
    best = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k:]
    owner, best = np.repeat(query_ids, k), best.ravel()
    real = best > -np.inf
    yield owner[real], best[real]


def _sufficient(query_ids: np.ndarray, queries: np.ndarray, cutoffs: np.ndarray, ids: np.ndarray,
                vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """Entries that reach their query's cutoff, at most the first ``k`` of each run of entries."""
    cutoff = cutoffs[:, None]
    half = queries.shape[1] // 2
    enough = queries[:, :half] @ vectors[:, :half].T >= cutoff / 2
    enough |= queries[:, half:] @ vectors[:, half:].T >= cutoff / 2
    enough &= query_ids[:, None] != ids
    q, v = np.nonzero(enough)
    for at in range(0, len(q), 1 << 17):
        part = slice(at, at + (1 << 17))
        score = np.einsum("ij,ij->i", queries[q[part]].astype(np.int64), vectors[v[part]].astype(np.int64))
        keep = score >= cutoff[q[part], 0]
        owner, other, score = q[part][keep], ids[v[part][keep]], score[keep]
        order = np.lexsort((other, -score, owner))
        owner, other, score = owner[order], other[order], score[order]
        first = np.searchsorted(owner, owner)  # entries before this query's
        keep = np.arange(len(owner)) - first < k
        yield query_ids[owner[keep]], other[keep], score[keep]


def _ranked(rows: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each query with their ``rank``; partitions drop the rest before the shuffle."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector`` (numbers). Each component x counts
    as floor(64 * x), and a score is the inner product. Rows for which
    ``is_query`` holds are the queries; all other rows are candidates of each.
    Equal scores go to the smaller id; with fewer than ``k`` candidates all are
    returned. Rows without an id, without a vector, or with a NULL or
    non-finite component take no part, and vectors are compared with those of
    their own length. Of rows that share an id, the smallest vector counts.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = stored(vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
                    .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
                    .groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    queries = usable.where(is_query).withColumn("cutoff", F.lit(float("-inf")))
    query_parts, parts = (max(1, -(-df.count() // n)) for df, n in ((queries, QUERY_BLOCK), (usable, CANDIDATE_BLOCK)))
    # Candidates are stored once; each block of the fewer queries goes to all of them.
    others = stored(_blocks(usable.withColumn("cutoff", F.lit(0.0)), parts).select(
        "width", "part", F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors")), "candidate-blocks")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    def compare(queries: DataFrame, work: Callable[..., Iterator[tuple]], names: list[str], schema: str) -> DataFrame:
        # A merge join keeps the rows of its right side that share a key in memory: one block.
        sent = _blocks(queries, query_parts).withColumn("part", everywhere)
        return sent.join(others.hint("merge"), ["width", "part"]).mapInArrow(
            partial(_per_pair, work=work, names=names, k=k), schema)

    reports = compare(queries, _best_scores, ["query_id", "score"], "query_id long, score double")
    cutoffs = _ranked(reports, k, F.desc("score")).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("safe"))
    bounded = queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("safe", "cutoff"))
    entries = compare(bounded, _sufficient, ["query_id", "vec_id", "score"], "query_id long, vec_id long, score long")
    return _ranked(entries, k, F.desc("score"), F.col("vec_id")).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

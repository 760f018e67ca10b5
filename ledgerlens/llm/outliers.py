"""Documents whose structure statistics are far from those of their language and source.

Everything here is built-in DataFrame functions. Counts of words, symbols and
repeats are taken per text, without a shuffle. Per language and source, the
minimum-covariance-determinant method estimates centre and covariance of the
transformed counts: start from medians, then repeatedly re-estimate from the
half of the documents nearest so far, so outliers don't shift the estimate as
long as they are the smaller part. The covariance is scaled up to that of all
ordinary documents. A document is rejected by its Mahalanobis distance. Where a language has few documents of a
source, they are judged by the estimate of the whole language, and those of a
rare language by that of all documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.operators.groups import broadcast_if_small, with_group_values

GRAM = 8  # words in a window that counts as repeated text
CORES = [k / 100 for k in range(51, 101)]  # shares of a group that the estimate can rest on
CORE_SPREAD = 1.92  # covariance of five normal measures over that of the half nearest the centre
STEPS = 3
LEAST_GROUP = 50  # smaller groups give no estimate of their own
CUTOFF = 35.0  # squared distance; far in the tail of a chi-squared law with five degrees
FLOORS = (0.4, 0.1, 0.1, 0.1, 0.1)  # least standard deviation of each measure, as many are constant
BROADCAST_GROUPS = 100_000
MEASURES = [f"m{k}" for k in range(len(FLOORS))]


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with its structure counts; all 0 for a NULL text.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in ``GRAM``-word windows that occur again in the text.
    """
    text = F.coalesce("text", F.lit(""))
    blank = "[\\x20\\x09-\\x0D]+"
    # Each step reads the one before at least twice, which keeps the optimizer from repeating it per element.
    df = docs.withColumn("__w", F.split(text, blank)).withColumns({
        "__h": F.transform(F.array_remove("__w", ""), lambda w: F.xxhash64(w)),
        "word_chars": F.length(F.array_join("__w", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "__lines": F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
                               lambda x: F.xxhash64(x)),
    })
    df = df.withColumns({
        "n_words": F.size("__h").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__g": F.col("__h")})
    width = 1
    while width < GRAM:  # hashes of 2, 4 and 8 words
        ahead = F.lit(width)
        df = df.withColumn("__g", F.transform("__g", lambda x, i: F.xxhash64(x, F.get("__g", i + ahead))))
        width *= 2
    df = df.withColumn("__g", F.slice("__g", F.lit(1), F.greatest(F.size("__g") - GRAM + 1, F.lit(0))))
    df = df.withColumn("__p", F.when(
        F.size(F.array_distinct("__g")) < F.size("__g"),
        F.sort_array(F.transform("__g", lambda x, i: F.struct(x.alias("g"), i.alias("i"))))))
    same = lambda p, i: F.coalesce(F.get("__p", i)["g"] == p["g"], F.lit(False))
    df = df.withColumn("__r", F.sort_array(F.transform(
        F.filter("__p", lambda p, i: same(p, i - 1) | same(p, i + 1)), lambda p: p["i"])))
    covered = F.transform("__r", lambda p, i: F.least(F.lit(GRAM), F.coalesce(F.get("__r", i + 1) - p, F.lit(GRAM))))
    df = df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))
    return df.drop("__w", "__h", "__lines", "__g", "__p", "__r")


def _measures() -> dict[str, Column]:
    """The counts as shares and logarithms, on scales where most texts lie close together."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    values = (F.log1p("n_words"), F.log1p(share("word_chars", "n_words")),
              F.log1p(10 * share("n_symbols", "word_chars")), share("n_dup_lines", "n_words") * 10,
              share("n_repeat_words", "n_words"))
    return dict(zip(MEASURES, values, strict=True))


def _factored(table: DataFrame) -> DataFrame:
    """Cholesky factors ``l*`` of the covariances ``s*``, one row for each group."""
    for j in range(len(MEASURES)):
        for k in range(j + 1):
            rest = reduce(lambda a, i: a - F.col(f"l{j}{i}") * F.col(f"l{k}{i}"), range(k), F.col(f"s{k}{j}"))
            factor = F.sqrt(F.greatest(rest, F.lit(FLOORS[j] ** 2 / 4))) if j == k else rest / F.col(f"l{k}{k}")
            table = table.withColumn(f"l{j}{k}", factor)
    return table


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``d2``, the squared distance from their group's centre ``c*`` under the factors ``l*``."""
    n = len(MEASURES)
    rows = rows.join(estimates, "__gk")
    for j in range(n):
        off = reduce(lambda a, i: a - F.col(f"l{j}{i}") * F.col(f"z{i}"), range(j), F.col(f"m{j}") - F.col(f"c{j}"))
        rows = rows.withColumn(f"z{j}", off / F.col(f"l{j}{j}"))
    return rows.withColumn("d2", reduce(lambda a, j: a + F.col(f"z{j}") ** 2, range(n), F.lit(0.0)))


def robust_distances(df: DataFrame, groups: list[str], least_group: int = LEAST_GROUP) -> DataFrame:
    """``df`` with ``d2``, the squared robust distance of ``MEASURES`` within each group.

    NULL where the group has fewer than ``least_group`` rows. Each step keeps a
    small table of estimates, from which the next one takes its distances.
    """
    pairs = [(j, k) for j in range(len(MEASURES)) for k in range(j + 1)]
    kept = lambda table, *names: broadcast_if_small(table.select("__gk", *names), BROADCAST_GROUPS)
    estimate = ["size", *(f"c{j}" for j in range(len(MEASURES))), *(f"l{j}{k}" for j, k in pairs)]
    rows = df.withColumn("__gk", F.struct(*groups))
    medians = rows.groupBy("__gk").agg(F.count("*").alias("size"), *(
        F.percentile_approx(m, F.lit(0.5), F.lit(1000)).alias(f"c{j}") for j, m in enumerate(MEASURES)))
    estimates = kept(medians.withColumns({f"l{j}{k}": F.lit(FLOORS[j] if j == k else 0.0) for j, k in pairs}), *estimate)
    # The core is half of the rows and as many more as keep its covariance defined; of very few rows, that is all.
    core = F.floor((F.col("size") + len(MEASURES) + 1) / 2)
    place = F.least(F.greatest(F.ceil(100 * core / F.col("size")) - 51, F.lit(0)), F.lit(len(CORES) - 1)).cast("int")
    for _ in range(STEPS):
        measured = _with_distance(rows, estimates).select("__gk", "size", "d2", *MEASURES)
        bounds = measured.groupBy("__gk", "size").agg(
            F.percentile_approx("d2", F.array(*map(F.lit, CORES)), F.lit(1000)).alias("bounds"))
        near = measured.join(kept(bounds.withColumn("bound", F.get("bounds", place)), "bound"), "__gk").where("d2 <= bound")
        moments = near.groupBy("__gk", "size").agg(
            *(F.avg(m).alias(f"c{j}") for j, m in enumerate(MEASURES)),
            *((CORE_SPREAD * F.coalesce(F.covar_pop(MEASURES[k], MEASURES[j]), F.lit(0.0))
               + (FLOORS[j] ** 2 if j == k else 0.0)).alias(f"s{k}{j}") for j, k in pairs))
        estimates = kept(_factored(moments), *estimate)
    return _with_distance(rows, estimates).select(
        *df.columns, F.when(F.col("size") >= least_group, F.col("d2")).alias("d2"))


def _with_estimates(rows: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """``rows`` once for each estimate they take part in, named by ``estimate``.

    Level ``k`` has an estimate per value of the first ``k`` of ``groups``. The
    finest level with ``LEAST_GROUP`` rows judges a row, else level 0, all rows;
    that copy has ``judges`` true. Estimates that judge no row are left out.
    """
    finest = len(groups)
    outer = lambda k: [F.lit(k), *(F.col("grp")[g] for g in groups[:k])]
    attach = lambda df, k, values: with_group_values(df, outer(k), values, broadcast_below=BROADCAST_GROUPS)
    table = stored(rows.groupBy("grp").agg(F.count("*").alias(f"size{finest}")), "group-sizes")
    for k in range(1, finest):
        table = attach(table, k, {f"size{k}": F.sum(f"size{finest}")})
    table = table.withColumn("level", F.coalesce(
        *(F.when(F.col(f"size{k}") >= LEAST_GROUP, F.lit(k)) for k in range(finest, 0, -1)), F.lit(0)))
    for k in range(finest + 1):
        table = attach(table, k, {f"used{k}": F.max(F.col("level") == k)})
    key = lambda k: F.struct(F.lit(k).alias("level"), *(
        (F.col("grp")[g] if i < k else F.lit(None)).cast(rows.schema["grp"].dataType[g].dataType).alias(g)
        for i, g in enumerate(groups)))
    estimates = F.array_compact(F.array(*(F.when(F.col(f"used{k}"), key(k)) for k in range(finest + 1))))
    table = table.select(F.struct("grp").alias("of"), "level", estimates.alias("estimates"))
    return (rows.withColumn("of", F.struct("grp")).join(broadcast_if_small(table, BROADCAST_GROUPS), "of")
            .select(*rows.columns, "level", F.explode("estimates").alias("estimate"))
            .withColumn("judges", F.col("estimate.level") == F.col("level")).drop("level"))


def structure_verdicts(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Which documents have an ordinary structure.

    Returns ``doc_id``, the counts of ``text_counts``, ``base_failed`` (fewer
    than 20 words, or over 30% of them in repeated windows) and ``kept``: not
    failed, and not an outlier among the documents that share ``groups`` (NULL
    is a group of its own). Where fewer than ``LEAST_GROUP`` share them all, the
    last of ``groups`` is left out, and so on up to the whole table. Failed
    documents take no part in the estimates.
    """
    counted = text_counts(docs.select("doc_id", "text", F.struct(*groups).alias("grp"))).drop("text")
    rows = stored(counted.withColumns({
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        **_measures()}), "text-counts")
    judged = robust_distances(_with_estimates(rows.where("not base_failed"), groups), ["estimate"], 1).where("judges")
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (judged.select(*shown, (F.col("d2") <= CUTOFF).alias("kept"), "d2")
            .unionByName(rows.where("base_failed").select(
                *shown, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("d2")))
            .withColumnRenamed("d2", "squared_distance"))


def with_ordinary_structure(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of ``docs`` that ``structure_verdicts`` keeps; rows are matched by id and text."""
    key = F.xxhash64("doc_id", "text")
    verdicts = structure_verdicts(docs.select(key.alias("doc_id"), "text", *groups), groups)
    rejected = verdicts.where("not kept").select(F.col("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", key).join(rejected.hint("merge"), "__key", "left_anti").select(*docs.columns)

"""Conversations as training texts of bounded length, with a mask for the loss.

A conversation longer than the budget is cut between turns. The running sum of
turn tokens gives the cuts: turns that begin in the same stretch of
``_stretch(budget)`` tokens share a window, so every turn finds its window by
itself, in a conversation of any length. Later windows begin with the system
turn and the last few turns before them. Those are repeated, so only the
window in which an assistant turn is new trains on it.

A turn reads ``### role: text</turn>`` and a line feed. Backslashes in a text, and
whatever else could be taken for a mark, get a backslash that ``read_turns``
removes again.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import asc
from ledgerlens.operators.windows import running_total

BUDGET = 2048  # tokens in a window
MARK_TOKENS = 4  # what the marks of a turn count
END = "</turn>\n"
# A backslash, and the first character of each mark; a backslash after it breaks the mark.
_TEXT_MARKS = r"(\\|<(?=/turn>)|#(?=##))"
_ROLE_MARKS = r"(\\|<(?=/turn>)|#(?=##)|:(?= ))"


def word_tokens(text: Column) -> Column:
    """The number of words, for use as a token count."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _stretch(budget: int) -> int:
    """Tokens between cuts.

    Half of the budget is kept free: a quarter for the system turn, an eighth
    for repeated turns, and an eighth for the turn that runs over the cut.
    """
    return budget // 2


def _plain(escaped: Column) -> Column:
    return F.regexp_replace(escaped, r"(?s)\\(.)", "$1")


def conversation_windows(turns: DataFrame, budget: int = BUDGET, tokens=word_tokens) -> DataFrame:
    """Every conversation as one or more texts of about ``budget`` tokens at most.

    ``turns`` has ``conv_id, turn, role, text``; ``tokens`` counts the tokens of a
    text column. Turns are ordered by ``turn`` (NULL first; equal ones in a fixed
    order), all rows count, and a NULL role or text is empty. Rows without a
    ``conv_id`` are one conversation. Returns ``conv_id``, ``window`` (rising
    within a conversation), ``text``, ``loss`` (``start, end`` of the assistant
    texts to train on, in characters of ``text``) and ``repeated``, the number of
    turns at the start of ``text`` that an earlier window has.

    A turn that alone takes more than an eighth of the budget and runs over a cut
    gets a window of its own. So a window exceeds the budget only where one turn
    is longer than the rest of the budget, or the system turn than its share.
    """
    stretch, spare = _stretch(budget), budget // 8
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", tokens(F.col("text")) + MARK_TOKENS)
    rows = running_total(rows, "tokens", [asc("turn"), asc(F.xxhash64("role", "text"))], ["conv_id"], "end")
    head = F.concat(F.lit("### "), F.regexp_replace("role", _ROLE_MARKS, r"$1\\"), F.lit(": "))
    start = F.col("end") - F.col("tokens")
    cut = F.floor(start / stretch)
    placed = rows.select(
        "conv_id", "end", head.alias("head"), F.regexp_replace("text", _TEXT_MARKS, r"$1\\").alias("body"),
        "role", cut.alias("cut"), (F.col("tokens") > spare).alias("long"),
        (F.col("end") > (cut + 1) * stretch).alias("over"), (start >= (cut + 1) * stretch - spare).alias("last"))
    # Windows 2k hold the turns that begin in stretch k, windows 2k + 1 a long turn that runs over its end.
    alone = F.col("long") & F.col("over")
    own = 2 * F.col("cut") + F.when(alone, 1).otherwise(0)
    repeats = F.when(F.col("last") & ~F.col("long"), F.array(2 * F.col("cut") + 1, 2 * F.col("cut") + 2)).otherwise(
        F.array().cast("array<bigint>"))
    piece = lambda again: F.struct("end", F.lit(again).alias("again"), "head", "body",
                                   (F.lit(not again) & (F.col("role") == "assistant")).alias("trains"))
    shown = placed.select("conv_id", own.alias("window"), piece(False).alias("piece")).unionByName(
        placed.select("conv_id", F.explode(repeats).alias("window"), piece(True).alias("piece")))
    windows = shown.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list("piece")).alias("pieces")).where(
        F.exists("pieces", lambda p: ~p["again"]))
    system = placed.where("role = 'system'").groupBy("conv_id").agg(
        F.min(F.struct("end", F.lit(True).alias("again"), "head", "body", F.lit(False).alias("trains"))).alias("system"))
    system = system.withColumnRenamed("conv_id", "of")
    joined = windows.join(system, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    earlier = F.col("system.end") < F.get("pieces", F.lit(0))["end"]
    pieces = F.when(earlier, F.concat(F.array("system"), "pieces")).otherwise(F.col("pieces"))
    return joined.withColumn("pieces", pieces).select(
        "conv_id", "window", F.array_join(F.transform("pieces", _written), "").alias("text"),
        _trained_spans(F.col("pieces")).alias("loss"),
        F.size(F.filter("pieces", lambda p: p["again"])).alias("repeated"))


def _written(piece: Column) -> Column:
    return F.concat(piece["head"], piece["body"], F.lit(END))


def _trained_spans(pieces: Column) -> Column:
    """Where the texts to train on stand once all pieces are written one after the other."""
    spans = "array<struct<start:int,end:int>>"

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"),
                        F.when(piece["trains"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), add,
                       lambda done: done["spans"])


def read_turns(text: Column, repeated: Column) -> Column:
    """The ``role, text`` of the turns in a window that no earlier window has."""
    written = F.split(text, END)
    new = F.slice(written, repeated + 1, F.size(written) - 1 - repeated)

    def parts(turn: Column) -> Column:
        colon = F.locate(": ", turn)
        return F.struct(_plain(F.substring(turn, F.lit(5), colon - 5)).alias("role"),
                        _plain(F.substring(turn, colon + 2, F.length(turn))).alias("text"))

    return F.transform(new, parts)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text of every
    turn, a line feed after each), ``loss_chars`` and ``loss_sha256`` (of all texts
    under the mask, one after the other) and ``formatted_chars``. A digest needs
    a whole conversation in one row.
    """
    turns = read_turns(F.col("text"), F.col("repeated"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(
        "loss", lambda s: _plain(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))), "")
    read = windows.select("conv_id", F.length("text").cast("long").alias("chars"), F.size(turns).alias("turns"),
                          F.struct("window", lines.alias("lines"), trained.alias("trained")).alias("part"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"),
                                        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    joined = lambda field: F.array_join(F.col("parts")[field], "")
    return whole.select("conv_id", "n_turns", F.sha2(joined("lines"), 256).alias("turns_sha256"),
                        F.length(joined("trained")).cast("long").alias("loss_chars"),
                        F.sha2(joined("trained"), 256).alias("loss_sha256"), "formatted_chars")

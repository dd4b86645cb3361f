"""Chat formatting in windows of a token budget.

Conversations are cut at turn borders into windows for training.  Prefix sums of the
turns' tokens place every turn on a line, and the line is cut at multiples of the room a
window has.  Turns inside one stretch form a window; a turn across a cut forms its own.
No turn waits for the windows before it to be packed, so a conversation of any length
spreads over the cluster.

Each window repeats the system turn and as many of the turns before it as fit into
``history`` tokens.  What is repeated has no loss, so every assistant text is learnt once.

Turns are written ``<turn>role<turn:text>text</turn>``.  Where a text or role holds such
a mark itself, a backslash after its ``<`` keeps it apart; every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runup.operators.prefix import running_before

BUDGET, HISTORY = 2048, 256
OPEN, BODY, CLOSE = "<turn>", "<turn:text>", "</turn>"


def escaped(text: Column) -> Column:
    """Adds a backslash between ``<`` and ``turn`` or ``/turn``, after those already there."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def token_count(text: Column) -> Column:
    """Words and single marks: near the number of tokens of common vocabularies."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]")).cast("long")


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Formats ``turns`` (conv_id, turn, role, text) into windows.

    Returns a row a window: ``conv_id``; ``window``, the tokens before it, by which windows
    are ordered; ``text``; ``new_from``, the characters repeated from before; ``loss``, the
    places (start, length) of assistant texts to learn; ``n_tokens``.

    Null roles and texts are empty, null conversations are one conversation, and turns of
    the same number are ordered by role and text.  A turn or system turn that is too long
    stays whole, and its window exceeds the budget.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    lead = F.concat(F.lit(OPEN), escaped(role), F.lit(BODY))
    written = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.length(lead).alias("lead"),
        F.length(escaped(text)).alias("body"),
        F.concat(lead, escaped(text), F.lit(CLOSE)).alias("piece"),
        (token_count(text) + 4).alias("tokens"),
    )
    placed = running_before(written, ["conv_id", "turn", "piece"], "tokens", "before")
    placed = placed.withColumn("before", F.coalesce("before", F.lit(0)))
    first = F.struct("before", "role", "tokens", "piece", "lead", "body")
    heads = placed.groupBy(F.col("conv_id").alias("head_id")).agg(F.min(first).alias("head"))
    system = F.when(F.col("head.role") == "system", F.col("head.tokens")).otherwise(0)
    room = F.greatest(F.lit(budget - history) - system, F.lit(budget // 4))
    a = F.col("before") - F.col("head.before")
    turn = F.struct(
        "a",
        F.lit(True).alias("new"),
        (F.col("role") == "assistant").alias("learn"),
        "lead",
        "body",
        "tokens",
        "piece",
    )
    lined = (
        placed.join(heads, F.col("conv_id").eqNullSafe(F.col("head_id")))
        .withColumn("a", a)
        .withColumn("b", F.col("a") + F.col("tokens"))
        .withColumn("cut", F.struct(F.floor(F.col("a") / room), F.floor((F.col("b") - 1) / room)))
        .select("conv_id", "cut", "a", "b", turn.alias("entry"))
    )
    windows = (
        lined.groupBy("conv_id", "cut")
        .agg(F.min("a").alias("window"), F.collect_list("entry").alias("own"))
        .drop("cut")
    )
    # A turn can be history to windows that start between its end and `history` after its start.
    blocks = F.sequence(F.floor(F.col("b") / history), F.floor(F.col("a") / history) + 1)
    earlier = lined.where(F.col("b") <= F.col("a") + history).select(
        F.col("conv_id").alias("from_id"), "a", "b", "entry", F.explode(blocks).alias("block")
    )
    starts = windows.where("window > 0").select(
        "conv_id", "window", F.floor(F.col("window") / history).alias("at")
    )
    repeated = starts.join(
        earlier,
        F.col("conv_id").eqNullSafe(F.col("from_id"))
        & (F.col("at") == F.col("block"))
        & (F.col("b") <= F.col("window"))
        & (F.col("a") >= F.col("window") - history),
    ).select("conv_id", "window", "entry")
    kept = (
        starts.join(
            heads.where(F.col("head.role") == "system"),
            F.col("conv_id").eqNullSafe(F.col("head_id")),
        )
        .withColumn("a", F.lit(0).cast("long"))
        .select(
            "conv_id",
            "window",
            F.struct(
                "a",
                F.lit(True).alias("new"),
                F.lit(False).alias("learn"),
                "head.lead",
                "head.body",
                "head.tokens",
                "head.piece",
            ).alias("entry"),
        )
    )
    past = (
        repeated.unionByName(kept)
        .groupBy(F.col("conv_id").alias("past_id"), F.col("window").alias("past_window"))
        .agg(F.collect_set(F.col("entry").withField("new", F.lit(False)).withField("learn", F.lit(False))).alias("past"))
    )
    joined = windows.join(
        past,
        F.col("conv_id").eqNullSafe(F.col("past_id")) & (F.col("window") == F.col("past_window")),
        "left",
    )
    entries = F.array_sort(F.when(F.col("past").isNull(), F.col("own")).otherwise(F.concat("past", "own")))
    return joined.withColumn("entries", entries).select(
        "conv_id",
        "window",
        F.array_join(F.transform("entries", lambda e: e["piece"]), "").alias("text"),
        _total(F.filter("entries", lambda e: ~e["new"]), lambda e: F.length(e["piece"])).alias("new_from"),
        _loss(F.col("entries")).alias("loss"),
        _total(F.col("entries"), lambda e: e["tokens"]).alias("n_tokens"),
    )


def _total(entries: Column, value) -> Column:
    return F.aggregate(entries, F.lit(0).cast("long"), lambda s, e: s + value(e))


def _loss(entries: Column) -> Column:
    """Start and length of every text to learn, counted over the joined pieces."""
    none = F.array().cast("array<struct<start: long, length: long>>")
    state = F.struct(F.lit(0).cast("long").alias("done"), none.alias("spans"))

    def step(s: Column, e: Column) -> Column:
        span = F.struct(
            (s["done"] + e["lead"]).alias("start"), e["body"].cast("long").alias("length")
        )
        return F.struct(
            (s["done"] + F.length(e["piece"])).alias("done"),
            F.when(e["learn"], F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"),
        )

    return F.aggregate(entries, state, step, lambda s: s["spans"])


def read_turns(text: Column) -> Column:
    """The turns (role, text) of formatted text."""
    parts = F.filter(F.split(text, CLOSE), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), BODY, 1)).alias("role"),
            unescaped(F.substring_index(p, BODY, -1)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back from the windows: a row of digests for each.

    Shows that the format loses nothing and that every assistant text is learnt once.  A
    digest needs a conversation's text in one place; the windows themselves don't.
    """
    new = read_turns(F.expr("substring(text, cast(new_from + 1 as int))"))
    learnt = F.transform(
        "loss",
        lambda s: unescaped(
            F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))
        ),
    )
    read = chat_windows(turns).withColumn("turns", new).select(
        "conv_id",
        F.length("text").alias("chars"),
        F.size("turns").alias("n"),
        F.struct(
            "window",
            F.array_join(
                F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
            ).alias("plain"),
            F.array_join(learnt, "").alias("learnt"),
        ).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list("part")).alias("parts"),
    )
    plain, learnt = (F.array_join(F.col(f"parts.{c}"), "") for c in ("plain", "learnt"))
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars",
    )

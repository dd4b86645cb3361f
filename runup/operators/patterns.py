"""SQL LIKE patterns held in data, matched without a nested-loop join.

A pattern uses ``%`` for any run of characters and ``_`` for exactly one;
every other character, backslash included, stands for itself, and the pattern
must cover the whole value.  Patterns are turned into anchored Java regular
expressions by column expressions, so matching runs on the JVM.

:func:`like_join` finds, for each row of patterns, the rows of a value table
that match.  It never compares every pattern with every value: each pattern
is routed to the values that can match it through an equi-join key, on top of
any extra equi-join keys the caller gives.

* A pattern without wildcards can only match an equal value: equi-join on it.
* A pattern with two adjacent literal characters can only match values
  containing that pair: values are exploded into their distinct character
  pairs (fewer than one per character of a value) and joined on the pattern's
  first literal pair.
* A pattern with a single literal character between wildcards is routed the
  same way on that character.
* A pattern of wildcards only matches by length: exactly the number of ``_``
  without ``%``, at least that many with ``%``.  It is expanded to every
  allowed length up to the longest value and joined on length.

:func:`like_join_rarest` matches patterns over several columns at once.  Each row of patterns is
routed by the one literal piece, of any of its patterns, that the fewest values hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_wildcard(p: Column) -> Column:
    return (F.locate("%", p) + F.locate("_", p)) > 0


def like_regex(p: Column) -> Column:
    """An anchored Java regular expression equivalent to LIKE pattern ``p``."""
    quoted = F.replace(p, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    quoted = F.replace(quoted, F.lit("%"), F.lit("\\E.*\\Q"))
    quoted = F.replace(quoted, F.lit("_"), F.lit("\\E.\\Q"))
    return F.concat(F.lit("(?s)^\\Q"), quoted, F.lit("\\E\\z"))


def like_match(value: Column, pattern: Column) -> Column:
    """True when ``value`` matches LIKE ``pattern`` (plain equality without wildcards)."""
    return F.when(has_wildcard(pattern), F.regexp_like(value, like_regex(pattern))).otherwise(
        value == pattern
    )


def _literal_pair(p: Column) -> Column:
    return F.regexp_extract(p, r"(?s)([^%_]{2})", 1)


def _literal_char(p: Column) -> Column:
    return F.regexp_extract(p, r"(?s)([^%_])", 1)


def _grams(v: Column, size: int) -> Column:
    """Distinct substrings of ``size`` characters of ``v``."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(v) - size + 1, F.lit(0))),
            lambda i: F.substring(v, i, size),
        )
    )


def _pieces(p: Column, name: str) -> Column:
    """What a value needs to match ``p``: to equal it, or to hold its pairs of characters, or its single ones."""
    runs = F.split(p, "[%_]")
    pairs = F.flatten(F.transform(F.filter(runs, lambda run: F.length(run) > 1), lambda run: _grams(run, 2)))
    singles = F.filter(runs, lambda run: F.length(run) == 1)
    found = F.when(~has_wildcard(p), F.array(F.concat(F.lit("="), p))).otherwise(
        F.transform(F.concat(pairs, singles), lambda piece: F.concat(F.lit("~"), piece))
    )
    return F.transform(found, lambda piece: F.concat(F.lit(name), piece))


def _held(v: Column, name: str) -> Column:
    """Every piece that a pattern matching ``v`` may need."""
    grams = F.transform(F.concat(_grams(v, 1), _grams(v, 2)), lambda piece: F.concat(F.lit(f"{name}~"), piece))
    return F.concat(F.array(F.concat(F.lit(f"{name}="), v)), grams)


def needs_piece(patterns: Sequence[str]) -> Column:
    """True if any of the pattern columns holds a literal character or is an exact value."""
    return reduce(or_, [~F.col(p).rlike(r"^[%_]+\z") for p in patterns])


def like_join_rarest(patterns: DataFrame, values: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Pairs of a pattern row and a value row where every (pattern column, value column) matches.

    Pattern rows must be distinct.  Rows with a null pattern, or for which :func:`needs_piece` is
    false, match nothing here.
    """
    names = [p for p, _ in columns]
    needed = F.concat(*[_pieces(F.col(p), str(i)) for i, p in enumerate(names)])
    held = F.concat(*[_held(F.col(v), str(i)) for i, (_, v) in enumerate(columns)])
    needed = patterns.select(*names, F.explode(needed).alias("_piece"))
    held = values.select("*", F.explode(held).alias("_piece"))
    counts = held.join(needed.select("_piece").distinct(), "_piece", "left_semi").groupBy("_piece").count()
    # A piece that no value holds counts least, and its pattern then meets no value.
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "_piece")
    rarest = needed.join(counts, "_piece", "left").groupBy(*names).agg(F.min(rarity).alias("_rarest"))
    routed = rarest.select(*names, F.col("_rarest._piece").alias("_piece")).join(held, "_piece")
    return routed.where(reduce(and_, [like_match(F.col(v), F.col(p)) for p, v in columns])).drop("_piece")


def like_join(
    patterns: DataFrame,
    pattern_col: str,
    values: DataFrame,
    value_col: str,
    keys: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Pairs of pattern rows and value rows where the value matches the pattern.

    ``keys`` are extra (pattern column, value column) pairs that must be equal.
    Returns every column of both inputs for each matching pair; the column
    names of the two inputs must not overlap.
    """
    p, v = F.col(pattern_col), F.col(value_col)

    def on(extra: Column | None = None) -> Column:
        cond = extra
        for pk, vk in keys:
            eq = F.col(pk) == F.col(vk)
            cond = eq if cond is None else cond & eq
        return cond

    exact = patterns.where(~has_wildcard(p))
    by_exact = exact.join(values, on(F.col(pattern_col) == F.col(value_col)), "inner")

    wild = patterns.where(has_wildcard(p))
    by_gram = []
    pair, single = _literal_pair(p), _literal_char(p)
    for size, anchor, chosen in (
        (2, pair, pair != ""),
        (1, single, (pair == "") & (single != "")),
    ):
        routed = wild.where(chosen).withColumn("_anchor", anchor)
        grams = values.select("*", F.explode(_grams(v, size)).alias("_gram"))
        by_gram.append(
            routed.join(grams, on(F.col("_anchor") == F.col("_gram")), "inner")
            .where(F.regexp_like(v, like_regex(p)))
            .drop("_anchor", "_gram")
        )

    bare = wild.where(single == "")
    # The longest value bounds the lengths a bare '%' pattern must be expanded to.
    longest = values.agg(F.max(F.length(v))).first()[0] or 0
    n_any = F.length(F.regexp_replace(p, "%", ""))
    lengths = F.when(
        F.locate("%", p) > 0, F.sequence(n_any, F.greatest(n_any, F.lit(longest)))
    ).otherwise(F.array(n_any))
    expanded = bare.withColumn("_len", F.explode(lengths))
    sized = values.withColumn("_vlen", F.length(v))
    by_len = expanded.join(sized, on(F.col("_len") == F.col("_vlen")), "inner").drop("_len", "_vlen")

    out = by_exact
    for part in (*by_gram, by_len):
        out = out.unionByName(part)
    return out

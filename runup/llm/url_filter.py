"""URL rules looked up in a cascade of Bloom filters: exact answers without a join.

A Bloom filter is small but says yes to a few keys too many.  If every key that will ever
be asked for is known, those errors can be listed in a second filter, the second's errors
(listed keys it would wrongly take back) in a third, and so on until none is left.  The
level at which a key is first missed then tells exactly whether it is listed.

The keys of a crawl are known: each URL can only fit rules made of the last labels of its
host and the start of its path.  :func:`filter_urls` collects these keys over all pages,
builds the cascade for the rules in Spark, broadcasts its bits, and judges each page where
it lies.  The bits take a few bytes a rule; ``MAX_FILTER_BYTES`` is checked before sending.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.llm.words import mixed
from runup.operators.lineage import materialize

MAX_FILTER_BYTES = 256 << 20
#: Share of wrong answers of every level after the first.
LATER_ERRORS = 0.05
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules of the page report: verdict, host, path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Hosts with one of these terms in a label are on the report's blocklist.
BLOCKED_TERMS = ("adult", "bets", "casino", "spam")


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits in 64-bit words, how many bits a key sets, and its own salt."""

    words: np.ndarray
    hashes: int
    salt: int

    def places(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The bits of each key, from two hashes of the key."""
        one = mixed(one, np.uint64(self.salt))
        steps = np.arange(self.hashes, dtype=np.uint64)
        return (one + steps[:, None] * (two | np.uint64(1))) % np.uint64(64 * len(self.words))

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        at = self.places(one, two)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(0)


def in_cascade(levels: Sequence[Level], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that misses it tells, or else the last one."""
    listed, open_ = np.full(len(one), len(levels) % 2 == 1), np.arange(len(one))
    for depth, level in enumerate(levels):
        held = level.holds(one[open_], two[open_])
        listed[open_[~held]] = depth % 2 == 1
        open_ = open_[held]
    return listed


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("one"), F.xxhash64(key, F.lit(1)).alias("two")]


def _uint(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).view(np.uint64)


def _filled(keys: DataFrame, errors: float, salt: int) -> Level | None:
    """A filter of all ``keys`` (columns one, two), or None if there are none."""
    count = keys.count()
    if not count:
        return None
    size = int(count * 1.45 * np.log2(1 / errors) / 64) + 1
    if size * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need more than {MAX_FILTER_BYTES} bytes; split the rules")
    level = Level(np.zeros(size, np.uint64), max(1, round(np.log2(1 / errors))), salt)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(level.places(*map(_uint, batch.columns)))
            word, bit = (at >> np.uint64(6)).view(np.int64), np.uint64(1) << (at & np.uint64(63))
            yield pa.record_batch([pa.array(word), pa.array(bit.view(np.int64))], ["word", "bit"])

    filled = keys.mapInArrow(bits, "word long, bit long").groupBy("word").agg(F.bit_or("bit"))
    table = filled.toPandas().to_numpy(np.int64).reshape(-1, 2)
    level.words[table[:, 0]] = table[:, 1].view(np.uint64)
    return level


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` are in ``listed`` (column ``key`` in both).

    Repeated keys count once.  Listed keys outside the universe are found too.  Null keys
    are left out.
    """
    tagged = listed.select("key", F.lit(True).alias("listed")).unionByName(
        universe.select("key", F.lit(False).alias("listed"))
    )
    keys = materialize(
        tagged.where("key is not null")
        .select(*_hashes(F.col("key")), "listed")
        .groupBy("one", "two")
        .agg(F.max("listed").alias("listed")),
        "url-keys",
    )
    inside, outside = keys.where("listed"), keys.where("not listed")
    # The first filter lets about as many wrong keys through as there are listed ones.
    errors = min(0.5, max(1e-6, inside.count() / max(1, outside.count())))
    levels: list[Level] = []
    while level := _filled(inside.select("one", "two"), errors, len(levels)):
        levels.append(level)
        inside, outside, errors = outside.where(_holds(level)), inside, LATER_ERRORS
    return levels


def _holds(level: Level) -> Column:
    @F.arrow_udf("boolean")
    def holds(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(level.holds(_uint(one), _uint(two)))

    return holds(F.col("one"), F.col("two"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.regexp_replace(rest, r"^[^/?#]*", ""), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url).

    ``rules`` has columns ``verdict``, ``host`` and ``path``.  A rule of verdict ``allow``
    or ``block`` fits its host and all subdomains if the URL's path starts with the
    rule's; the longest rule wins, and ``block`` wins over ``allow`` of the same rule.  Rows of verdict
    ``listed`` are a blocklist of hosts, for URLs that no rule fits.  All others are allowed.
    Null URLs and those without ``://`` have an empty host and path.
    """
    listed = rules.where("host is not null and verdict is not null").select(
        "verdict", "host", F.coalesce("path", F.lit("")).alias("path")
    )
    # Which forms rules have: number of labels and length of the path.
    labels, length = F.size(F.split("host", r"\.")), F.length("path")
    forms = sorted(listed.select("verdict", labels, length).distinct().collect())
    key = F.concat("verdict", F.lit(" "), "host", "path")
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))

    def candidate(verdict: str, n: int, size: int) -> Column:
        fits = (F.size(F.split("host", r"\.")) >= n) & (F.length("path") >= size)
        rule = F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size))
        return F.when(fits, F.struct(F.lit(verdict).alias("verdict"), rule.alias("rule")))

    tried = F.array_compact(F.array(*[candidate(*form) for form in forms]))
    if not forms:
        tried = F.array().cast("array<struct<verdict: string, rule: string>>")
    keyed = split.withColumn("tried", tried)
    asked = keyed.select(F.explode("tried").alias("t")).select(
        F.concat("t.verdict", F.lit(" "), "t.rule").alias("key")
    )
    cascade = pages.sparkSession.sparkContext.broadcast(
        build_cascade(listed.select(key.alias("key")), asked.distinct())
    )

    @F.arrow_udf("array<boolean>")
    def fit(one: pa.Array, two: pa.Array) -> pa.Array:
        found = in_cascade(cascade.value, _uint(one.flatten()), _uint(two.flatten()))
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *one.value_lengths().to_pylist()]), pa.int32()), pa.array(found)
        )

    def text(t: Column) -> Column:
        return F.concat(t["verdict"], F.lit(" "), t["rule"])

    one = F.transform("tried", lambda t: _hashes(text(t))[0])
    two = F.transform("tried", lambda t: _hashes(text(t))[1])
    judged = keyed.withColumn("fits", fit(one, two)).withColumn(
        "fitting",
        F.filter(F.arrays_zip("tried", "fits"), lambda x: x["fits"]),
    )
    ranked = F.transform(
        F.filter("fitting", lambda x: x["tried"]["verdict"] != "listed"),
        lambda x: F.struct(
            F.length(x["tried"]["rule"]).alias("length"),
            x["tried"]["rule"].alias("rule"),
            x["tried"]["verdict"].alias("verdict"),
        ),
    )
    return judged.withColumn("best", F.array_max(ranked)).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce(
            F.col("best.verdict"), F.when(F.size("fitting") > 0, "block").otherwise("allow")
        ).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges every crawled page by the report's rules, and by the blocklist where none fits.

    The blocklist holds the hosts that have one of ``BLOCKED_TERMS`` in a label.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    host, _ = host_and_path(F.col("url"))
    term = "(" + "|".join(BLOCKED_TERMS) + ")"
    # The listed part of a host starts at the label that has the term.
    blocked = (
        pages.select(F.regexp_extract(host, rf"(^|\.)([^.]*{term}.*)$", 2).alias("host"))
        .where("host <> ''")
        .distinct()
        .select(F.lit("listed").alias("verdict"), "host", F.lit("").alias("path"))
    )
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return filter_urls(pages, rules.unionByName(blocked))

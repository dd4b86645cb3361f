"""Comma-separated records from delivered files stored one line per row.

A delivered file arrives as rows ``(file_name, line_no, line)``; its text is
the lines joined by line breaks in ``line_no`` order.  Records follow RFC 4180:
fields are separated by commas, a field may be wrapped in double quotes, a
doubled quote inside a quoted field stands for one quote, and a quoted field
may hold line breaks.  Blank lines outside quotes are ignored.

A quote opens a field only where the field starts; anywhere else in an unquoted field it is
plain text.  A quoted field that is never closed runs to the end of its file.

Whether a line starts a record depends on all earlier lines of its file: a line that starts
outside quotes begins a record, a line that starts inside quotes continues the previous one.
For each line alone, though, one can tell how it ends for either start.  The scanner chains
these answers in two levels, so no file is ever handled by a single task:

1. Lines are cut into blocks of ``block_lines`` consecutive line numbers.  A
   window over each (file, block) - a bounded group, hash-partitioned across
   the cluster - tells for every line whether it starts inside quotes, and how many
   records have started, for both possible starts of the block.
2. One summary row per (file, block) is enough to chain the blocks of a file:
   a window over this small table yields each block's start and
   the number of records before it.
3. Joining the summaries back gives every line its exact start and record
   number.  Lines of single-line records become records directly; only the
   rare lines of multi-line records are grouped (by file and record) and
   joined with line breaks.

Fields are then split on the JVM, at commas or, in records that hold quotes, by one regular
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Line numbers per numbering block; bounds the size of every window group.
BLOCK_LINES = 1 << 12

# One field after its leading comma: a quoted field (doubled quotes inside,
# any text after the closing quote kept literally) or an unquoted field.
# Possessive quantifiers keep the JVM regex engine from recursing on long text.
_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED_HEAD = r'^"((?:[^"]++|"")*+)"?'
# Complete fields, then a quoted field that the line doesn't close.
_ENDS_QUOTED = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\z'


def _ends_quoted(line: Column) -> Column:
    """1 if a line that starts outside quotes ends inside them, else 0."""
    return (F.contains(line, F.lit('"')) & line.rlike(_ENDS_QUOTED)).cast("int")


def _with_starts(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Chains rows within ``group``: adds ``from_0`` and ``from_1``, the state before each row.

    ``end_0`` and ``end_1`` are a row's end states for either start; 1 is inside quotes.  ``from_0``
    holds if the group starts outside quotes, ``from_1`` if inside.  A row either has the same
    end for both starts, keeps the state, or flips it; so the state is that of the last row
    with one end, flipped as often as rows since then flip it.
    """
    here = Window.partitionBy(*group).orderBy(order)
    upto = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    flips = (F.col("end_0") > F.col("end_1")).cast("int")
    same = F.when(F.col("end_0") == F.col("end_1"), (F.col("end_0") + F.col("_flips")) % 2)
    chained = (
        df.withColumn("_flips", F.sum(flips).over(upto))
        .withColumn("_last", F.last(same, ignorenulls=True).over(before))
        .withColumn("_flips", F.col("_flips") - flips)
    )
    for start in (0, 1):
        state = (F.coalesce("_last", F.lit(start)) + F.col("_flips")) % 2
        chained = chained.withColumn(f"from_{start}", state.cast("int"))
    return chained.drop("_flips", "_last")


def _unquote(field: Column) -> Column:
    # Only a field that starts with a quote can be quoted; the others skip the
    # regular expressions entirely.
    inner = F.regexp_extract(field, _QUOTED_HEAD, 1)
    rest = F.regexp_replace(field, _QUOTED_HEAD, "")
    quoted = F.startswith(field, F.lit('"')) & field.rlike(_QUOTED_HEAD)
    return F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_fields(text: Column) -> Column:
    """The list of field values of one record's text, quotes removed.

    Most records hold no quote, and their fields lie between commas.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    return F.when(F.contains(text, F.lit('"')), F.transform(raw, _unquote)).otherwise(F.split(text, ",", -1))


def number_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every line of every file with its record number.

    Returns ``file_name, line_no, line, record_no, starts, closes`` for the lines
    that belong to a record (blank lines outside quotes are dropped):
    ``starts`` marks the first line of a record and ``closes`` a line after
    which the record is complete when it started the record.
    """
    base = lines.select(
        "file_name",
        "line_no",
        "line",
        # Never null, so the join on it adds no filter to one of its two readers only.
        F.coalesce(((F.col("line_no") - 1) / F.lit(block_lines)).cast("long"), F.lit(0)).alias("block"),
        _ends_quoted(F.col("line")).alias("end_0"),
        # Inside quotes, the line reads as if a quote stood before it.
        F.when(~F.contains("line", F.lit('"')), 1)
        .otherwise(_ends_quoted(F.concat(F.lit('"'), "line")))
        .alias("end_1"),
        (F.col("line") == "").alias("blank"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def started(start: int) -> Column:
        starts = (F.col(f"from_{start}") == 0) & ~F.col("blank")
        return F.sum(starts.cast("int")).over(running).alias(f"records_{start}")

    def end(start: int) -> Column:
        after = F.when(F.col(f"from_{start}") == 0, F.col("end_0")).otherwise(F.col("end_1"))
        return F.max_by(after, "line_no").alias(f"end_{start}")

    local = _with_starts(base, ["file_name", "block"], "line_no").select(
        "*", started(0), started(1)
    )
    blocks = local.groupBy("file_name", "block").agg(
        end(0),
        end(1),
        F.max("records_0").alias("all_0"),
        F.max("records_1").alias("all_1"),
        F.count("line").alias("lines"),
    )
    # Counting the lines keeps the same columns here as below, so that Spark reads and shuffles
    # the lines once for both.
    blocks = blocks.where(F.col("lines") >= 0)
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chained = (
        _with_starts(blocks, ["file_name"], "block")
        .withColumn("used", F.when(F.col("from_0") == 0, F.col("all_0")).otherwise(F.col("all_1")))
        .select(
            "file_name",
            "block",
            F.col("from_0").alias("start"),
            F.coalesce(F.sum("used").over(before), F.lit(0)).cast("long").alias("rec_offset"),
        )
    )

    def by_start(name: str) -> Column:
        return F.when(F.col("start") == 0, F.col(f"{name}_0")).otherwise(F.col(f"{name}_1"))

    return (
        local.join(chained, ["file_name", "block"], "inner")
        .withColumn("quoted", by_start("from") == 1)
        .where(F.col("quoted") | ~F.col("blank"))
        .select(
            "file_name",
            "line_no",
            "line",
            (F.col("rec_offset") + by_start("records")).alias("record_no"),
            (~F.col("quoted")).alias("starts"),
            (F.col("end_0") == 0).alias("closes"),
        )
    )


def assemble_records(numbered: DataFrame) -> DataFrame:
    """Join the lines of each record: ``file_name, record_no, first_line, text``."""
    single = numbered.where(F.col("starts") & F.col("closes")).select(
        "file_name", "record_no", F.col("line_no").alias("first_line"), F.col("line").alias("text")
    )
    parts = numbered.where(~(F.col("starts") & F.col("closes")))
    multi = parts.groupBy("file_name", "record_no").agg(
        F.min("line_no").alias("first_line"),
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]
            ),
            "\n",
        ).alias("text"),
    )
    return single.unionByName(multi)


def scan_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Parse delivered files into records.

    Returns ``file_name, record_no, first_line, n_fields, fields``: one row per
    record of every file, preamble included, numbered from 1 within its file.
    Field values are kept exactly; nothing is trimmed or converted.
    """
    records = assemble_records(number_lines(lines, block_lines))
    # The split runs inside a generator: Catalyst never pushes a filter on a
    # generator's output below it, so filters on the fields (validation,
    # widths) cannot inline the split into every field reference, and each
    # record is split exactly once.
    parsed = records.select(
        "file_name",
        F.col("record_no").cast("long").alias("record_no"),
        "first_line",
        F.inline(F.array(F.struct(split_fields(F.col("text")).alias("fields")))),
    )
    return parsed.select(
        "file_name",
        "record_no",
        "first_line",
        F.size("fields").cast("int").alias("n_fields"),
        "fields",
    )

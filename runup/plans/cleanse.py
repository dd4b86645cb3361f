"""From parsed records to clean model rows, and the checks that guard a load.

Data records are the records after each file's preamble.  Only records with
exactly 26 fields can be cleaned; a record of any other width fails the
``width`` check and gets no other finding.  Each projection keeps the records
that pass its own rules; a file loads only when every data record passes all
of them.  All checks are column expressions evaluated in one pass, so
validation never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.functions import cleansing as C
from runup.schema import (
    COORDINATES,
    DAMAGE_DESCRIPTIONS,
    DAMAGE_MEASURES,
    DATE_PARTS,
    EVENT_TEXTS,
    MAX_TEXT_LENGTH,
    MEASURES,
    PREAMBLE_RECORDS,
    RAW_FIELDS,
    RAW_WIDTH,
    TSUNAMI_MEASURES,
)
from runup.sources.delimited import scan_records
from runup.sources.tables import read_lines


def data_records(records: DataFrame) -> DataFrame:
    """Records after the preamble of their file."""
    return records.where(F.col("record_no") > PREAMBLE_RECORDS)


def parsed_records(records: DataFrame) -> DataFrame:
    """Data records with every field parsed exactly once.

    Besides the raw text of each field (null unless the record has 26 fields)
    it carries ``_v_<name>`` (lenient float of a date part or coordinate),
    ``_t_<name>`` (cleaned event text) and ``_m_<name>`` (the float value of a
    measure that is a plain number, else null).

    The values come out of a generator, which Catalyst keeps as a boundary: checks and
    projections above it reuse each value instead of inlining the parse into every reference.
    They pass it as one array for each kind, which keeps the generated code small enough for the JVM
    to compile.
    """
    numeric = DATE_PARTS + COORDINATES

    def values(parse: Callable[[Column], Column], names: Iterable[str]) -> Column:
        return F.array(*[parse(F.get("fields", F.lit(RAW_FIELDS.index(n)))) for n in names])

    def each(array: str, names: Iterable[str], prefix: str = "") -> list[Column]:
        return [F.get(array, F.lit(i)).alias(f"{prefix}{n}") for i, n in enumerate(names)]

    whole = F.when(F.col("n_fields") == RAW_WIDTH, F.col("fields")).alias("fields")
    key = ["file_name", "record_no", "n_fields"]
    parsed = data_records(records).select(*key, whole).select(
        *key,
        "fields",
        values(C.lenient_number, numeric).alias("numbers"),
        values(C.event_text, EVENT_TEXTS).alias("texts"),
        values(C.decimal_value, MEASURES).alias("measures"),
    )
    return parsed.select(
        *key, F.inline(F.array(F.struct("fields", "numbers", "texts", "measures")))
    ).select(
        *key,
        *each("fields", RAW_FIELDS),
        *each("numbers", numeric, "_v_"),
        *each("texts", EVENT_TEXTS, "_t_"),
        *each("measures", MEASURES, "_m_"),
    )


def wide_records(records: DataFrame) -> DataFrame:
    """Data records of exactly 26 fields, parsed (see :func:`parsed_records`)."""
    return parsed_records(records).where(F.col("n_fields") == RAW_WIDTH)


#: Checks of a record: the column each looks at, and why it fails or null.
Checks = list[tuple[str, Column]]


def _finding(column: str | None, reason: Column) -> Column:
    return F.struct(F.lit(column).cast("string").alias("column"), reason.alias("reason"))


def _finite(v: Column) -> Column:
    return ~C.is_non_finite(v)


def event_checks() -> Checks:
    """The event checks of a parsed record."""
    checks = []
    for name in DATE_PARTS:
        v = F.col(f"_v_{name}")
        reason = F.when(~_finite(v), F.lit("non_finite")).when(
            ~C.in_int_range(v), F.lit("int_range")
        )
        checks.append((name, reason))
    for name in COORDINATES:
        v = F.col(f"_v_{name}")
        checks.append((name, F.when(~_finite(v), F.lit("non_finite"))))
    for name in EVENT_TEXTS:
        too_long = F.length(F.col(f"_t_{name}")) > MAX_TEXT_LENGTH
        checks.append((name, F.when(too_long, F.lit("too_long"))))
    return checks


def _measure_reason(name: str, kind: str) -> Column:
    v, blank = F.col(f"_m_{name}"), C.measure_is_null(F.col(name))
    plain = v.isNotNull()
    bad_text = ~blank & (~plain | ~_finite(v))
    if kind == "int":
        # A number too large for a double is out of range as well.
        too_large = ~blank & plain & ~C.in_int_range(v)
        return F.when(too_large, F.lit("int_range")).when(bad_text, F.lit("measure_text"))
    return F.when(bad_text, F.lit("measure_text"))


def measure_checks(measures: dict[str, str]) -> Checks:
    return [(n, _measure_reason(n, kind)) for n, kind in measures.items()]


def _passes(checks: Checks) -> Column:
    return ~reduce(or_, [reason.isNotNull() for _, reason in checks])


def _failed(checks: Checks) -> Column:
    """The checks that fail, as an array of (column, reason), which is built for failing records only."""
    findings = F.array(*[_finding(name, reason) for name, reason in checks])
    failed = F.filter(findings, lambda f: f["reason"].isNotNull())
    none = F.array().cast("array<struct<column: string, reason: string>>")
    return F.when(_passes(checks), none).otherwise(failed)


# --------------------------------------------------------------------------
# Projections


def event_columns() -> list[Column]:
    def part(n: str) -> Column:
        v = F.col(f"_v_{n}")
        return F.when(_finite(v) & C.in_int_range(v), v.cast("int")).alias(n)

    def coordinate(n: str) -> Column:
        v = F.col(f"_v_{n}")
        return F.when(_finite(v), v).alias(n)

    return [
        part("year"),
        part("month"),
        part("day"),
        F.lit(None).cast("int").alias("hour"),
        part("minute"),
        part("second"),
        F.col("_t_cause_code").alias("cause_code"),
        coordinate("latitude"),
        coordinate("longitude"),
        F.col("_t_country").alias("country"),
        F.col("_t_location").alias("location"),
    ]


def _measure(n: str, kind: str) -> Column:
    v = F.col(f"_m_{n}")
    if kind == "int":
        return F.when(C.in_int_range(v), v.cast("int")).alias(n)
    return F.when(_finite(v), v).alias(n)


def tsunami_columns() -> list[Column]:
    order = [
        "iida_magnitud",
        "earthquake_magnitud",
        "intensity",
        "runups_num",
        "deposits_num",
        "max_weater_height",
    ]
    return [_measure(n, TSUNAMI_MEASURES[n]) for n in order]


def damage_columns() -> list[Column]:
    out = []
    for n in [
        "total_deaths",
        "total_missing",
        "total_missing_desc",
        "total_injuries",
        "total_damage",
        "total_damage_desc",
        "total_houses_destroyed",
        "total_houses_damaged",
    ]:
        if n in DAMAGE_DESCRIPTIONS:
            out.append(C.description(F.col(n)).alias(n))
        else:
            out.append(_measure(n, DAMAGE_MEASURES[n]))
    return out


def project_event(wide: DataFrame) -> DataFrame:
    """Cleaned event fields of every record that passes the event checks."""
    return wide.where(_passes(event_checks())).select(
        "file_name", "record_no", *event_columns()
    )


def project_tsunami(wide: DataFrame) -> DataFrame:
    """Cleaned wave measures of every record whose six measures are valid."""
    return wide.where(_passes(measure_checks(TSUNAMI_MEASURES))).select(
        "file_name", "record_no", *tsunami_columns()
    )


def project_damage(wide: DataFrame) -> DataFrame:
    """Cleaned impact measures and raw descriptions of every valid record."""
    return wide.where(_passes(measure_checks(DAMAGE_MEASURES))).select(
        "file_name", "record_no", *damage_columns()
    )


def project_location(wide: DataFrame) -> DataFrame:
    """The cleaned (country, location) pair of every record."""
    return wide.select(
        "file_name",
        "record_no",
        F.col("_t_country").alias("country"),
        F.col("_t_location").alias("location"),
    )


def nullable_tokens(wide: DataFrame) -> DataFrame:
    """One row per record and measure field: its stripped lower-case token or null."""
    pairs = F.array(
        *[
            F.struct(F.lit(n).alias("column"), C.nullable_token(F.col(n)).alias("token"))
            for n in MEASURES
        ]
    )
    return wide.select("file_name", "record_no", F.inline(pairs))


# --------------------------------------------------------------------------
# Validation


def all_findings() -> Column:
    """Every failed check of a parsed 26-field record."""
    return _failed(event_checks() + measure_checks(TSUNAMI_MEASURES) + measure_checks(DAMAGE_MEASURES))


def record_findings() -> Column:
    """Every failed check of a parsed data record; a record of another width
    has the single finding ``width``."""
    width = F.array(_finding(None, F.lit("width")))
    return F.when(F.col("n_fields") == RAW_WIDTH, all_findings()).otherwise(width)


def validation_findings(records: DataFrame) -> DataFrame:
    """One row per failed check of every data record: ``file_name, record_no, column, reason``.

    One pass over the parsed records; records that pass give no row.
    """
    return parsed_records(records).select("file_name", "record_no", F.inline(record_findings()))


def clean_rows(records: DataFrame) -> DataFrame:
    """All data records with their findings and every cleaned model column.

    ``findings`` lists the failed checks (a single ``width`` finding for a
    record that does not have 26 fields); ``valid`` is true when it is empty.
    Records of another width carry null model columns.
    """
    return parsed_records(records).select(
        "file_name",
        "record_no",
        record_findings().alias("findings"),
        *event_columns(),
        *tsunami_columns(),
        *damage_columns(),
    ).withColumn("valid", F.size("findings") == 0)


# --------------------------------------------------------------------------
# Jobs over a tables folder


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_records(scan_records(read_lines(spark, tables_dir)))


def project_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned event fields of every valid data record of the delivered files."""
    return project_event(_wide(spark, tables_dir))


def project_tsunami_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned wave measures of every valid data record of the delivered files."""
    return project_tsunami(_wide(spark, tables_dir))


def project_damage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned impact measures of every valid data record of the delivered files."""
    return project_damage(_wide(spark, tables_dir))


def project_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned (country, location) of every 26-field data record."""
    return project_location(_wide(spark, tables_dir))


def clean_nullable_token_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped lower-case tokens of the twelve measure fields of every record."""
    return nullable_tokens(_wide(spark, tables_dir))


def load_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the load checks: every rejected record with its reasons."""
    return validation_findings(scan_records(read_lines(spark, tables_dir)))


def reject_summary(findings: DataFrame) -> DataFrame:
    """Findings, rejected records and rejected files per reason."""
    return findings.groupBy("reason").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("file_name", "record_no").alias("records"),
        F.count_distinct("file_name").alias("files"),
    )


def rejected_files(findings: DataFrame) -> DataFrame:
    """One row per file that would be rejected, to send back to whoever delivered it.

    ``first_record_no`` is the first failing data record, ``records`` the
    number of failing records and ``reasons`` the distinct reasons, sorted.
    """
    return findings.groupBy("file_name").agg(
        F.min("record_no").alias("first_record_no"),
        F.count_distinct("record_no").alias("records"),
        F.sort_array(F.collect_set("reason")).alias("reasons"),
    )


def rejected_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of ``tables_dir`` that would be rejected, with their failing records and reasons."""
    return rejected_files(load_validation_job(spark, tables_dir))


def reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why files fail to load: findings, records and files per reason."""
    return reject_summary(load_validation_job(spark, tables_dir))

"""Integrity and quality checks of the stored model.

The wide catalogue record, broken links, exact duplicate events and missing
value profiles.  Every check is a join or an aggregation planned by Catalyst;
duplicates are found by aggregating on the full row before joining back, so a
group of copies holding a third of the table is reduced map-side and never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runup.schema import DAMAGE_SCHEMA, EVENT_SCHEMA, TSUNAMI_SCHEMA
from runup.sources.tables import Model, read_model, read_table

EVENT_ATTRS = [f.name for f in EVENT_SCHEMA.fields if f.name != "id"]
TSUNAMI_ATTRS = [f.name for f in TSUNAMI_SCHEMA.fields if f.name not in ("id", "event_id")]
DAMAGE_ATTRS = [f.name for f in DAMAGE_SCHEMA.fields if f.name not in ("id", "tsunami_id")]


def catalogue_wide(model: Model) -> DataFrame:
    """Each damage row with its tsunami row and event: the wide catalogue record."""
    d = model.damage.select(F.col("id").alias("damage_id"), "tsunami_id", *DAMAGE_ATTRS)
    t = model.tsunami.select(F.col("id").alias("_t_id"), "event_id", *TSUNAMI_ATTRS)
    e = model.event.select(F.col("id").alias("_e_id"), *EVENT_ATTRS)
    dt = d.join(t, d["tsunami_id"] == t["_t_id"], "inner")
    chain = dt.join(e, dt["event_id"] == e["_e_id"], "inner")
    return chain.select(
        "event_id", "tsunami_id", "damage_id", *EVENT_ATTRS, *TSUNAMI_ATTRS, *DAMAGE_ATTRS
    )


_WIDE_COLS = ", ".join(
    ["e.id AS event_id", "t.id AS tsunami_id", "d.id AS damage_id"]
    + [f"e.{c}" for c in EVENT_ATTRS]
    + [f"t.{c}" for c in TSUNAMI_ATTRS]
    + [f"d.{c}" for c in DAMAGE_ATTRS]
)
CATALOGUE_WIDE_SQL = f"""
SELECT {_WIDE_COLS}
FROM hazard_damage d
  JOIN hazard_tsunami t ON t.id = d.tsunami_id
  JOIN hazard_event e ON e.id = t.event_id
"""


def orphan_rows(model: Model) -> DataFrame:
    """Every row whose link is missing or broken, or that nothing links to."""
    e = model.event.select("id")
    t = model.tsunami.select("id", "event_id")
    d = model.damage.select("id", "tsunami_id")

    def finding(df: DataFrame, table: str, problem: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), "id", F.lit(problem).alias("problem"))

    no_event = t.join(e.withColumnRenamed("id", "event_id"), "event_id", "left_anti")
    no_tsunami = d.join(t.select(F.col("id").alias("tsunami_id")), "tsunami_id", "left_anti")
    lonely_event = e.join(
        t.select(F.col("event_id").alias("id")).where(F.col("id").isNotNull()), "id", "left_anti"
    )
    lonely_tsunami = t.join(
        d.select(F.col("tsunami_id").alias("id")).where(F.col("id").isNotNull()), "id", "left_anti"
    )
    return (
        finding(no_event, "tsunami", "no_event")
        .unionByName(finding(no_tsunami, "damage", "no_tsunami"))
        .unionByName(finding(lonely_event, "event", "event_without_tsunami"))
        .unionByName(finding(lonely_tsunami, "tsunami", "tsunami_without_damage"))
    )


ORPHAN_ROWS_SQL = """
SELECT 'tsunami' AS table_name, t.id, 'no_event' AS problem FROM hazard_tsunami t
  WHERE t.event_id IS NULL OR NOT EXISTS (SELECT 1 FROM hazard_event e WHERE e.id = t.event_id)
UNION ALL
SELECT 'damage', d.id, 'no_tsunami' FROM hazard_damage d
  WHERE d.tsunami_id IS NULL OR NOT EXISTS (SELECT 1 FROM hazard_tsunami t WHERE t.id = d.tsunami_id)
UNION ALL
SELECT 'event', e.id, 'event_without_tsunami' FROM hazard_event e
  WHERE NOT EXISTS (SELECT 1 FROM hazard_tsunami t WHERE t.event_id = e.id)
UNION ALL
SELECT 'tsunami', t.id, 'tsunami_without_damage' FROM hazard_tsunami t
  WHERE NOT EXISTS (SELECT 1 FROM hazard_damage d WHERE d.tsunami_id = t.id)
"""


def duplicate_events(model: Model) -> DataFrame:
    """Events equal in every column but id: ``id, first_id, copies`` for each copy.

    Nulls compare equal to nulls.  Groups are found with one aggregation on
    the full row (partial aggregation absorbs large groups), then joined back
    with null-safe equality.
    """
    ev = model.event
    groups = (
        ev.groupBy(*EVENT_ATTRS)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    cond = [ev[c].eqNullSafe(groups[c]) for c in EVENT_ATTRS]
    return ev.join(groups, cond, "inner").select(ev["id"], "first_id", "copies")


_EVENT_KEY = ", ".join(EVENT_ATTRS)
DUPLICATE_EVENTS_SQL = f"""
WITH g AS (SELECT id, min(id) OVER (PARTITION BY {_EVENT_KEY}) AS first_id,
                  count(*) OVER (PARTITION BY {_EVENT_KEY}) AS copies
           FROM hazard_event)
SELECT id, first_id, copies FROM g WHERE copies > 1
"""


def null_profile(model: Model) -> DataFrame:
    """Nulls, blanks and zeros of every column of the three linked tables.

    One aggregation pass per table computes every counter; the wide result row
    is then unpivoted to one row per column.
    """
    parts = []
    for table, df in (("event", model.event), ("tsunami", model.tsunami), ("damage", model.damage)):
        aggs = [F.count(F.lit(1)).alias("_rows")]
        specs = []
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_{f.name}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count(F.when(c == "", 1)).alias(f"b_{f.name}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"b_{f.name}"))
            if isinstance(f.dataType, T.NumericType):
                aggs.append(F.count(F.when(c == 0, 1)).alias(f"z_{f.name}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"z_{f.name}"))
            specs.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n_{f.name}").alias("nulls"),
                    F.col(f"b_{f.name}").alias("blanks"),
                    F.col(f"z_{f.name}").alias("zeros"),
                )
            )
        wide = df.agg(*aggs)
        parts.append(
            wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), F.inline(F.array(*specs)))
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "column_name", "rows", "nulls", "blanks", "zeros")


def _null_profile_sql() -> str:
    parts = []
    for table, schema in (("event", EVENT_SCHEMA), ("tsunami", TSUNAMI_SCHEMA), ("damage", DAMAGE_SCHEMA)):
        for f in schema.fields:
            blank = f"count(*) FILTER (WHERE {f.name} = '')" if isinstance(f.dataType, T.StringType) else "0"
            zero = f"count(*) FILTER (WHERE {f.name} = 0)" if isinstance(f.dataType, T.NumericType) else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, CAST({blank} AS BIGINT) AS blanks, "
                f"CAST({zero} AS BIGINT) AS zeros FROM hazard_{table}"
            )
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


# --------------------------------------------------------------------------
# Jobs over a tables folder


def catalogue_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide catalogue record of every fully linked damage row."""
    return catalogue_wide(read_model(spark, tables_dir))


def orphan_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with missing or broken links across the three model tables."""
    return orphan_rows(read_model(spark, tables_dir))


def duplicate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events that exactly repeat an earlier event."""
    return duplicate_events(read_model(spark, tables_dir))


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value profile of the three linked tables."""
    return null_profile(read_model(spark, tables_dir))


def location_quality(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """Places that differ only by case, white space or wildcard characters.

    ``stored`` is the dimension and ``typed`` the places waiting to be added.  Each place that
    looks like another is a row, with the two texts that name its group, its lowest stored id
    and the number of its rows in both tables.
    """
    both = stored.select("country", "location", "id").unionByName(
        typed.select("country", "location", F.lit(None).cast("long").alias("id"))
    )

    def key(name: str) -> Column:
        return F.regexp_replace(F.lower(name), r"[\p{IsWhite_Space}%_]", "").alias(f"{name}_key")

    places = both.groupBy("country", "location").agg(
        F.min("id").alias("location_id"), F.count("*").alias("uses")
    )
    keyed = places.select("country", "location", key("country"), key("location"), "location_id", "uses")
    alike = (
        keyed.groupBy(F.col("country_key").alias("c"), F.col("location_key").alias("l"))
        .count()
        .where("count > 1")
    )
    same = F.col("country_key").eqNullSafe(F.col("c")) & F.col("location_key").eqNullSafe(F.col("l"))
    return keyed.join(alike, same, "left_semi")


def location_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for merging among the stored and the typed places of ``tables_dir``."""
    typed = read_table(spark, tables_dir, "hazard_location_intake")
    return location_quality(read_table(spark, tables_dir, "hazard_location"), typed)

"""Jobs that change the model: the location dimension and duplicate removal.

Each job writes its result first, then changes the model by it, so what it reports is exactly what
it stored, and a rerun sees its own changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.operators.lineage import materialize, scratch_folder
from runup.operators.patterns import has_wildcard, like_join, like_join_rarest, like_match, needs_piece
from runup.operators.prefix import running_before
from runup.plans.load import open_model
from runup.plans.quality import duplicate_events
from runup.sources.store import ModelStore
from runup.sources.tables import STORED_NAMES, Model, read_model, table_path


def event_pairs(event: DataFrame) -> DataFrame:
    """Distinct (country, location) of events where both are known, with the lowest event id."""
    return (
        event.where(F.col("country").isNotNull() & F.col("location").isNotNull())
        .groupBy("country", "location")
        .agg(F.min("id").alias("first_event_id"))
    )


# --------------------------------------------------------------------------
# Location upsert


def plan_location_upsert(event: DataFrame, location: DataFrame, max_location_id: int) -> DataFrame:
    """Every event pair with its location id; pairs missing from the dimension get new ids.

    Matching is exact.  A pair stored more than once takes its lowest id.  New
    ids continue densely from ``max_location_id`` in order of each pair's lowest
    event id (a distributed running count, never a single-task window).
    """
    pairs = event_pairs(event)
    known = location.groupBy("country", "location").agg(F.min("id").alias("location_id"))
    matched = pairs.join(known, ["country", "location"], "left")
    old = matched.where(F.col("location_id").isNotNull()).select(
        "country", "location", "location_id", F.lit(False).alias("is_new")
    )
    missing = matched.where(F.col("location_id").isNull()).withColumn("_one", F.lit(1))
    numbered = running_before(missing, ["first_event_id"], "_one", "_before")
    new = numbered.select(
        "country",
        "location",
        (F.lit(max_location_id) + F.coalesce(F.col("_before"), F.lit(0)) + 1).alias("location_id"),
        F.lit(True).alias("is_new"),
    )
    return old.unionByName(new)


def location_upsert(store: ModelStore) -> DataFrame:
    """Give every event pair a location id, appending new pairs to the dimension."""
    model = store.model()
    plan = plan_location_upsert(model.event, model.location, store.max_ids()["location"])
    result = materialize(plan, "location-ids")
    new_rows = result.where("is_new").select(F.col("location_id").alias("id"), "country", "location")
    store.append("location", new_rows, "upsert")
    return result


# --------------------------------------------------------------------------
# Location lookup by LIKE pattern


def location_like_lookup(model: Model) -> DataFrame:
    """Lowest location id whose country and location match each event pair as LIKE patterns.

    Pairs without wildcards are equi-joined on both columns; pairs with an
    exact country and a wildcard location are routed by
    :func:`~runup.operators.patterns.like_join` within rows of their country.
    With a wildcard country, the rarest literal piece of either pattern routes the pair.
    Patterns of wildcards alone match by length, so they only meet the lowest id of each
    pair of lengths.  The dimension is first reduced to the lowest id of each (country, location).
    """
    pairs = event_pairs(model.event).select(
        F.col("country").alias("p_country"), F.col("location").alias("p_location")
    )
    dim = model.location.groupBy(
        F.col("country").alias("d_country"), F.col("location").alias("d_location")
    ).agg(F.min("id").alias("d_id"))
    pc, pl = F.col("p_country"), F.col("p_location")

    both_exact = pairs.where(~has_wildcard(pc) & ~has_wildcard(pl))
    hits_exact = both_exact.join(
        dim, (F.col("p_country") == F.col("d_country")) & (F.col("p_location") == F.col("d_location"))
    )
    # An exact country with a wildcard location: route the location pattern
    # within rows of the same country.
    loc_wild = pairs.where(~has_wildcard(pc) & has_wildcard(pl))
    hits_loc = like_join(loc_wild, "p_location", dim, "d_location", keys=[("p_country", "d_country")])
    country_wild = pairs.where(has_wildcard(pc))
    columns = [("p_country", "d_country"), ("p_location", "d_location")]
    hits_country = like_join_rarest(country_wild, dim, columns)
    by_length = (
        dim.where("d_country is not null and d_location is not null")
        .groupBy(F.length("d_country"), F.length("d_location"))
        .agg(F.min(F.struct("d_id", "d_country", "d_location")).alias("one"))
        .select("one.*")
    )
    bare = country_wild.where(~needs_piece(["p_country", "p_location"]))
    hits_bare = like_join(bare, "p_location", by_length, "d_location").where(
        like_match(F.col("d_country"), pc)
    )
    hits = (
        hits_exact.unionByName(hits_loc)
        .unionByName(hits_country)
        .unionByName(hits_bare)
        .groupBy("p_country", "p_location")
        .agg(F.min("d_id").alias("location_id"))
    )
    return pairs.join(hits, ["p_country", "p_location"], "left").select(
        F.col("p_country").alias("country"), F.col("p_location").alias("location"), "location_id"
    )


# --------------------------------------------------------------------------
# Duplicate removal


def dedupe_plan(model: Model) -> dict[str, DataFrame]:
    """Model tables without event copies and the rows hanging from removed copies.

    The ids to remove are written once, so no table repeats the search for copies.
    """
    found = duplicate_events(model).where(F.col("id") != F.col("first_id")).select("id")
    copies = materialize(found, "event-copies")
    events = model.event.join(copies, "id", "left_anti")
    hanging = model.tsunami.join(
        copies.withColumnRenamed("id", "event_id"), "event_id", "left_semi"
    ).select("id")
    removed_t = materialize(hanging, "tsunamis-of-copies")
    tsunami = model.tsunami.join(removed_t, "id", "left_anti")
    damage = model.damage.join(
        removed_t.withColumnRenamed("id", "tsunami_id"), "tsunami_id", "left_anti"
    )
    return {"event": events, "tsunami": tsunami, "damage": damage, "removed": copies}


def dedupe_model(store: ModelStore) -> ModelStore:
    """The model without stored event copies (the lowest id stays) and their dependent rows.

    The surviving rows are written to a new tables folder, from which the returned model starts.
    If there are no copies, the model itself is returned.
    """
    model = store.model()
    plan = dedupe_plan(model)
    if plan["removed"].isEmpty():
        return store
    root = scratch_folder(store.spark, "deduped-model")
    tables_dir = os.path.join(root, "start")
    for name, stored in STORED_NAMES.items():
        plan.get(name, model.table(name)).write.parquet(table_path(tables_dir, stored))
    return ModelStore(store.spark, root, tables_dir)


# --------------------------------------------------------------------------
# Jobs over a tables folder


def location_upsert_job(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Location ids for every event pair, in a model started from ``tables_dir``."""
    return location_upsert(open_model(spark, tables_dir, model_dir))


def location_like_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids found by treating each event pair as LIKE patterns."""
    return location_like_lookup(read_model(spark, tables_dir))


def dedupe_model_job(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Surviving events after removing copies, in a model started from ``tables_dir``."""
    return dedupe_model(open_model(spark, tables_dir, model_dir)).table("event")

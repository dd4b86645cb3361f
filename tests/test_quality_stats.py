"""Model quality checks and statistics."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from runup.plans import quality, stats
from runup.sources.tables import read_model
from tests.sql_compare import assert_matches, duck, sql_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (quality.catalogue_wide, quality.CATALOGUE_WIDE_SQL),
        (quality.orphan_rows, quality.ORPHAN_ROWS_SQL),
        (quality.duplicate_events, quality.DUPLICATE_EVENTS_SQL),
        (quality.null_profile, quality.NULL_PROFILE_SQL),
        (stats.height_magnitude_fit, stats.HEIGHT_MAGNITUDE_FIT_SQL),
    ],
    ids=["catalogue_wide", "orphan_rows", "duplicate_events", "null_profile", "fit"],
)
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_matches(job(read_model(spark, tables)), duck(tables), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, exact = sql_rows(duck(tables), stats.APPROX_DISTINCT_LOCATIONS_EXACT_SQL)
    exact = dict(exact)
    got = {r.country: r.locations for r in
           stats.approx_distinct_locations(read_model(spark, tables)).collect()}
    assert set(got) == set(exact)
    good = sum(1 for k, v in exact.items()
               if (v == 0 and got[k] == 0) or (v > 0 and abs(got[k] - v) <= 0.05 * v))
    assert good >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_height_quantiles_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    _, rows = sql_rows(duck(tables), """
        SELECT e.country, list(t.max_weater_height ORDER BY t.max_weater_height)
                          FILTER (WHERE t.max_weater_height IS NOT NULL)
        FROM hazard_tsunami t JOIN hazard_event e ON e.id = t.event_id GROUP BY e.country""")
    heights = {c: (h or []) for c, h in rows}
    got = stats.approx_height_quantiles(read_model(spark, tables)).collect()
    assert {r.country for r in got} == set(heights)
    for r in got:
        hs = heights[r.country]
        assert r.measured == len(hs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            if not hs:
                assert v is None
                continue
            target = math.ceil(q * len(hs))
            tol = math.ceil(0.01 * len(hs))
            ranks = [i + 1 for i, h in enumerate(hs) if h == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_impute_no_worse_than_mean_on_held_out_rows(spark, data_root):
    model = read_model(spark, os.path.join(data_root, "sf0.01"))
    rows = stats.height_features(model).where(F.col("max_weater_height").isNotNull())
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    fitted = stats.fit_height_model(train)
    scored = stats.predict_height(fitted, test)
    mean = train.agg(F.avg("max_weater_height")).first()[0]
    err = scored.agg(
        F.sqrt(F.avg((F.col("predicted_height") - F.col("max_weater_height")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("max_weater_height")) ** 2)).alias("mean"),
    ).first()
    # The stored heights carry almost no signal in the other measures, so the
    # model must at least match the constant baseline on unseen rows.
    assert err["model"] <= 1.01 * err["mean"]


def test_impute_covers_every_missing_height(spark, data_root):
    model = read_model(spark, os.path.join(data_root, "sf0.001"))
    out = stats.impute_missing_height(model)
    missing = model.tsunami.where(F.col("max_weater_height").isNull())
    assert out.count() == missing.count()
    assert out.where(F.col("predicted_height").isNull()).count() == 0

"""Statistics over the model: sketches, quantiles, a line fit and an imputation model.

Sketch-based answers use Spark's mergeable aggregates (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles), so each task keeps
a small summary per group and only summaries cross the shuffle.  The line fit
uses Spark's regression aggregates, computed in one pass with numerically
stable moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.plans.joins import tsunami_events
from runup.sources.tables import Model, read_model

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_locations(model: Model) -> DataFrame:
    """Estimated number of distinct non-null locations per country."""
    return model.event.groupBy("country").agg(
        F.approx_count_distinct("location", rsd=DISTINCT_RSD).alias("locations")
    )


APPROX_DISTINCT_LOCATIONS_EXACT_SQL = """
SELECT country, count(DISTINCT location) AS locations FROM hazard_event GROUP BY country
"""


def approx_height_quantiles(model: Model) -> DataFrame:
    """Per country: measured heights, and sketched median and 90th percentile."""
    joined = tsunami_events(model, event_cols=["country"], tsunami_cols=["max_weater_height"])
    h = F.col("max_weater_height")
    return joined.groupBy("country").agg(
        F.count(h).alias("measured"),
        F.percentile_approx(h, 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx(h, 0.9, QUANTILE_ACCURACY).alias("p90"),
    )


def height_magnitude_fit(model: Model) -> DataFrame:
    """Least-squares line of maximum water height on earthquake magnitude.

    One row: training rows ``n``, ``intercept``, ``slope`` and ``r2``; the last
    three are null when fewer than two distinct magnitudes exist.
    """
    y, x = F.col("max_weater_height"), F.col("earthquake_magnitud")
    train = model.tsunami.where(x.isNotNull() & y.isNotNull())
    fit = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("r2"),
        F.var_pop(x).alias("_vx"),
    )
    defined = F.col("_vx") > 0
    return fit.select(
        "n",
        F.when(defined, F.col("intercept")).alias("intercept"),
        F.when(defined, F.col("slope")).alias("slope"),
        F.when(defined, F.col("r2")).alias("r2"),
    )


HEIGHT_MAGNITUDE_FIT_SQL = """
WITH t AS (SELECT earthquake_magnitud AS x, max_weater_height AS y FROM hazard_tsunami
           WHERE earthquake_magnitud IS NOT NULL AND max_weater_height IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM t
"""

# Features for predicting a missing maximum water height.
IMPUTE_FEATURES = [
    "earthquake_magnitud",
    "iida_magnitud",
    "intensity",
    "runups_num",
    "deposits_num",
    "latitude",
    "longitude",
    "year",
]


def height_features(model: Model) -> DataFrame:
    """Tsunami rows with their event's measures, where they have one."""
    return tsunami_events(
        model,
        event_cols=["latitude", "longitude", "year"],
        tsunami_cols=[
            "id",
            "earthquake_magnitud",
            "iida_magnitud",
            "intensity",
            "runups_num",
            "deposits_num",
            "max_weater_height",
        ],
        how="left",
    ).withColumnRenamed("id", "tsunami_id")


def fit_height_model(train: DataFrame):
    """Train a ridge regression of height on the wave and event measures.

    Missing feature values are filled with the training median per feature and
    features are standardised; the fitted pipeline holds the imputer, the
    feature vector and the linear model.  Training is a few distributed
    gradient passes, and the strong ridge penalty keeps the heavy-tailed
    heights from pulling the fit towards outliers.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    filled = [f"_{c}" for c in IMPUTE_FEATURES]
    imputer = Imputer(
        inputCols=[f"_raw_{c}" for c in IMPUTE_FEATURES], outputCols=filled, strategy="median"
    )
    assembler = VectorAssembler(inputCols=filled, outputCol="_features")
    ridge = LinearRegression(
        featuresCol="_features",
        labelCol="max_weater_height",
        predictionCol="_linear",
        regParam=1.0,
        elasticNetParam=0.0,
        standardization=True,
        maxIter=50,
    )
    return Pipeline(stages=[imputer, assembler, ridge]).fit(_prepare(train))


def predict_height(fitted, rows: DataFrame) -> DataFrame:
    """Apply a fitted height model; heights are never negative."""
    scored = fitted.transform(_prepare(rows))
    return scored.withColumn("predicted_height", F.greatest(F.col("_linear"), F.lit(0.0)))


def _prepare(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"_raw_{c}") for c in IMPUTE_FEATURES])


def impute_missing_height(model: Model) -> DataFrame:
    """Predicted maximum water height for every tsunami row that lacks one.

    The model trains on the rows with a measured height.  Returns
    ``tsunami_id, event_id, predicted_height`` for the rows without one.
    """
    rows = height_features(model)
    train = rows.where(F.col("max_weater_height").isNotNull())
    fitted = fit_height_model(train)
    missing = rows.where(F.col("max_weater_height").isNull())
    return predict_height(fitted, missing).select(
        "tsunami_id", "event_id", F.col("predicted_height").cast("double").alias("predicted_height")
    )


# --------------------------------------------------------------------------
# Jobs over a tables folder


def approx_distinct_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct locations per country."""
    return approx_distinct_locations(read_model(spark, tables_dir))


def approx_height_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched median and 90th percentile of maximum water height per country."""
    return approx_height_quantiles(read_model(spark, tables_dir))


def height_magnitude_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line fit of maximum water height on earthquake magnitude."""
    return height_magnitude_fit(read_model(spark, tables_dir))


def impute_missing_height_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted heights for the tsunami rows without a measured height."""
    return impute_missing_height(read_model(spark, tables_dir))

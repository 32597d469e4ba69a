"""Models learned from the warehouse inputs with Spark ML.

Every model trains on features built by DataFrame aggregates and is fitted
by a distributed Spark ML estimator; nothing is collected to the driver but
the fitted parameters.  Train and test rows are split by a hash of the
storm or name, so one storm's fixes (or one name's rows) never straddle the
split, and the split does not change between runs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions import basin, great_circle_km, latitude_degrees, longitude_degrees, whole_number
from squall.plans.links import build_storm_name_births_around
from squall.plans.names import births_of, national_births
from squall.plans.storms import build_storm_summary, fixes_of
from squall.sources.workspace import ensure_checkpoint_dir

SEED = 7
# Share of storms or names held out for evaluation.
TEST_SHARE = 0.2


def _pinned(df: DataFrame) -> DataFrame:
    """Checkpoint a model's feature rows before fitting.

    Feature rows are one per storm or per name, far fewer than the input
    lines, and iterative estimators pass over them many times; pinning
    them once keeps each pass from re-reading and re-parsing the inputs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _split(key: Column) -> Column:
    """'test' for about ``TEST_SHARE`` of keys, chosen by hash; else 'train'."""
    bucket = F.pmod(F.xxhash64(key), F.lit(1000))
    return F.when(bucket < int(TEST_SHARE * 1000), "test").otherwise("train")


# --------------------------------------------------------------------------
# Regions of origin.
# --------------------------------------------------------------------------


def genesis_points(fixes: DataFrame) -> DataFrame:
    """Each storm's first fix with a readable position."""
    pos = fixes.select(
        "storm_id",
        "fix_time",
        latitude_degrees("latitude").alias("lat"),
        longitude_degrees("longitude").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    first = pos.groupBy("storm_id").agg(F.min_by(F.struct("fix_time", "lat", "lon"), "fix_time").alias("g"))
    return first.select(
        "storm_id",
        basin("storm_id").alias("basin"),
        F.col("g.fix_time").alias("genesis_time"),
        F.col("g.lat").alias("latitude"),
        F.col("g.lon").alias("longitude"),
    )


def build_storm_genesis_clusters(fixes: DataFrame, k: int = 6) -> DataFrame:
    """Cluster storms by where they formed.

    Positions are mapped to points on the unit sphere, so longitudes on
    either side of the date line are near each other, and grouped with
    k-means (k-means|| initialisation, fixed seed).  Each storm gets its
    cluster, the cluster centre as latitude and longitude, and its distance
    from that centre in km.
    """
    pts = _pinned(genesis_points(fixes))
    r = math.pi / 180.0
    lat, lon = F.col("latitude") * r, F.col("longitude") * r
    xyz = pts.select(
        "*",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(features)
    centres = [
        (i, math.degrees(math.atan2(c[2], math.hypot(c[0], c[1]))), math.degrees(math.atan2(c[1], c[0])))
        for i, c in enumerate(model.clusterCenters())
    ]
    centre_df = features.sparkSession.createDataFrame(
        centres, "cluster int, centre_latitude double, centre_longitude double"
    )
    assigned = model.transform(features).join(F.broadcast(centre_df), "cluster")

    return assigned.select(
        "storm_id",
        "basin",
        "genesis_time",
        "latitude",
        "longitude",
        "cluster",
        "centre_latitude",
        "centre_longitude",
        great_circle_km(
            F.col("latitude"), F.col("longitude"), F.col("centre_latitude"), F.col("centre_longitude")
        ).alias("distance_km"),
    )


# --------------------------------------------------------------------------
# Next year's births per name.
# --------------------------------------------------------------------------


def build_name_popularity_forecast(births: DataFrame, window: int = 10) -> DataFrame:
    """Forecast each name's national births for the year after the data.

    The last year of the data is read first (one value); the trend is the
    least-squares line of national births over the last ``window`` years, a
    missing year counting as zero births, so a name without recent births has
    a forecast of zero.  The line is extended one year and floored at zero.  With zeros filled in, the sums
    over the years are fixed numbers, so the fit needs only each name's sum
    of births and of births times year: one aggregate, no per-year rows.
    """
    national = national_births(births)
    last_year = births.agg(F.max("birth_year")).first()[0]
    if last_year is None:
        last_year = 0
    rows = national.withColumn("last_year", F.lit(last_year))
    # Offsets t = 0 .. window-1 from the first year of the window.
    t = F.col("birth_year") - (F.col("last_year") - window + 1)
    births_then = F.when(t >= 0, F.col("births")).otherwise(0)
    g = rows.groupBy("birth_name", "last_year").agg(
        F.sum(births_then).alias("sy"),
        F.sum(births_then * t).alias("sty"),
        F.sum(F.when(F.col("birth_year") == F.col("last_year"), F.col("births")).otherwise(0)).alias("last_births"),
    )
    n = float(window)
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    slope = (n * F.col("sty") - st * F.col("sy")) / (n * stt - st * st)
    intercept = (F.col("sy") - slope * st) / n
    forecast = F.greatest(F.lit(0.0), intercept + slope * n)
    return g.select(
        "birth_name",
        (F.col("last_year") + 1).alias("forecast_year"),
        F.col("last_births").cast("long").alias("last_births"),
        slope.alias("trend_per_year"),
        forecast.alias("forecast_births"),
    )


# --------------------------------------------------------------------------
# Category of a hurricane fix.
# --------------------------------------------------------------------------


def category_training_rows(fixes: DataFrame) -> DataFrame:
    """Hurricane fixes with a supplied category 1-5 and their features;
    a missing pressure is marked and set to 0 so the tree can split on it."""
    cat = whole_number("category")
    rows = fixes.where(
        (F.col("storm_type") == "HU") & cat.between(1, 5) & F.col("wind").isNotNull()
    ).select(
        "storm_id",
        "fix_time",
        cat.alias("category"),
        F.col("wind").cast("double").alias("wind"),
        F.coalesce(F.col("pressure").cast("double"), F.lit(0.0)).alias("pressure"),
        F.col("pressure").isNull().cast("double").alias("no_pressure"),
        F.coalesce(latitude_degrees("latitude"), F.lit(0.0)).alias("lat"),
        F.coalesce(longitude_degrees("longitude"), F.lit(0.0)).alias("lon"),
    )
    return rows.withColumn("split", _split(F.col("storm_id")))


def build_storm_category_model(fixes: DataFrame) -> DataFrame:
    """Random forest from wind, pressure and position to the supplied
    category, trained on the 'train' storms; every fix gets a prediction
    and its split, so held-out accuracy is a query away."""
    rows = _pinned(category_training_rows(fixes).withColumn("label", F.col("category").cast("double") - 1.0))
    assembler = VectorAssembler(inputCols=["wind", "pressure", "no_pressure", "lat", "lon"], outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=SEED, labelCol="label")
    model = Pipeline(stages=[assembler, forest]).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select(
        "storm_id",
        "fix_time",
        "wind",
        "category",
        (F.col("prediction").cast("int") + 1).alias("predicted_category"),
        "split",
    )


# --------------------------------------------------------------------------
# Gender from spelling.
# --------------------------------------------------------------------------


def gender_training_rows(births: DataFrame) -> DataFrame:
    """One row per name with its female share of births and the majority
    gender as label (names with only other gender values are left out)."""
    pop = F.col("popularity").cast("long")
    g = births.groupBy("birth_name").agg(
        F.sum(F.when(F.col("gender") == "F", pop).otherwise(0)).alias("f"),
        F.sum(F.when(F.col("gender") == "M", pop).otherwise(0)).alias("m"),
    ).where((F.col("f") + F.col("m")) > 0)
    share = F.col("f") / (F.col("f") + F.col("m"))
    letters = F.split(F.concat(F.lit("^"), F.col("birth_name"), F.lit("$")), "")
    return g.select(
        "birth_name",
        share.alias("female_share"),
        F.when(share >= 0.5, 1.0).otherwise(0.0).alias("label"),
        letters.alias("letters"),
        _split(F.col("birth_name")).alias("split"),
    )


def build_name_gender_model(births: DataFrame) -> DataFrame:
    """Logistic regression on hashed character 2- to 4-grams of the name
    (with start and end marks), trained on the 'train' names.  Every name
    gets the probability that it is recorded as female and a predicted
    gender."""
    rows = _pinned(gender_training_rows(births))
    grams = [NGram(n=n, inputCol="letters", outputCol=f"g{n}") for n in (2, 3, 4)]
    tfs = [HashingTF(numFeatures=1 << 12, inputCol=f"g{n}", outputCol=f"h{n}") for n in (2, 3, 4)]
    assembler = VectorAssembler(inputCols=["h2", "h3", "h4"], outputCol="features")
    lr = LogisticRegression(maxIter=20, regParam=0.01, labelCol="label")
    model = Pipeline(stages=[*grams, *tfs, assembler, lr]).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    p_female = vector_to_array("probability")[1]
    return scored.select(
        "birth_name",
        "female_share",
        F.when(F.col("label") == 1.0, "F").otherwise("M").alias("recorded_gender"),
        p_female.alias("p_female"),
        F.when(p_female >= 0.5, "F").otherwise("M").alias("predicted_gender"),
        "split",
    )


# --------------------------------------------------------------------------
# Storm strength and later births.
# --------------------------------------------------------------------------

EFFECT_TERMS = ["intercept", "max_category", "landfall", "peak_wind_10kt"]
EFFECT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType(), False),
        T.StructField("estimate", T.DoubleType(), True),
        T.StructField("std_error", T.DoubleType(), True),
        T.StructField("storms", T.LongType(), False),
    ]
)


def effect_rows(fixes: DataFrame, births: DataFrame) -> DataFrame:
    """Named storms with the log change of the name's births from the year before to the year
    after, and the storm's strength and landfall."""
    summary = build_storm_summary(fixes)
    around = build_storm_name_births_around(summary, births)
    landed = fixes.where(F.col("rec_identifier") == "L").select("storm_id").distinct().withColumn("landfall", F.lit(1.0))
    j = around.join(summary.select("storm_id", "peak_wind"), "storm_id").join(landed, "storm_id", "left")
    return j.select(
        "storm_id",
        "storm_name",
        F.coalesce(F.col("max_category"), F.lit(0)).cast("double").alias("max_category"),
        F.coalesce(F.col("landfall"), F.lit(0.0)).alias("landfall"),
        (F.coalesce(F.col("peak_wind"), F.lit(0)) / 10.0).alias("peak_wind_10kt"),
        (F.log1p(F.col("births_after")) - F.log1p(F.col("births_before"))).alias("log_change"),
    )


def build_storm_effect_on_names_model(fixes: DataFrame, births: DataFrame) -> DataFrame:
    """Least-squares estimate of how a storm's top category, landfall and
    peak wind relate to the change in its name's births from the year
    before its season to the year after (log scale), with standard errors.
    The normal equations are solved by Spark ML over the storm rows."""
    rows = _pinned(effect_rows(fixes, births))
    n = rows.count()
    spark = rows.sparkSession
    if n <= len(EFFECT_TERMS):
        return spark.createDataFrame([(t, None, None, n) for t in EFFECT_TERMS], EFFECT_SCHEMA)
    features = VectorAssembler(inputCols=EFFECT_TERMS[1:], outputCol="features").transform(rows)
    model = LinearRegression(solver="normal", labelCol="log_change", regParam=0.0).fit(features)
    try:
        errors = list(model.summary.coefficientStandardErrors)
    except Exception:
        errors = [None] * len(EFFECT_TERMS)
    estimates = list(model.coefficients) + [model.intercept]
    names = EFFECT_TERMS[1:] + ["intercept"]
    out = [(t, float(e), None if s is None or math.isnan(s) else float(s), n) for t, e, s in zip(names, estimates, errors)]
    return spark.createDataFrame(out, EFFECT_SCHEMA)


# Jobs over a folder of landed inputs.


def storm_genesis_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_genesis_clusters(fixes_of(spark, folder))


def name_popularity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_popularity_forecast(births_of(spark, folder))


def storm_category_model(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_category_model(fixes_of(spark, folder))


def name_gender_model(spark: SparkSession, folder: str) -> DataFrame:
    return build_name_gender_model(births_of(spark, folder))


def storm_effect_on_names_model(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_effect_on_names_model(fixes_of(spark, folder), births_of(spark, folder))

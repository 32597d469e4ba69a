"""Storm-track analytics.

Most jobs start from the curated track: observations with every field
stripped (empty text is NULL), reduced to the latest version of each fix
``(storm_id, storm_date, storm_time)`` (see ``build_storm_track``), and kept
when the date and time form a valid fix time.  The per-fix readings are:

* wind: a whole number of knots from 0 to 250, else NULL
* pressure: a positive whole number, so ``-999`` is ignored
* band: the wind-scale category of a hurricane ('HU') fix, read from the
  wind's integer part as in the named-storm table
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from squall.functions import (
    basin,
    blank_to_null,
    fix_time,
    micros,
    great_circle_km,
    latitude_degrees,
    longitude_degrees,
    pressure_mbar,
    season,
    whole_number,
    wind_band,
    wind_knots,
)
from squall.operators import join_small, linear_fit, wind_scale_ref
from squall.operators.bands import join_wind_band
from squall.plans import sqltext as S
from squall.plans.warehouse import NAMED_STORMS_SQL, build_named_storms
from squall.sources import read_states, read_storm_obs, read_table, table_path, work_dir, write_table

TRACK_KEY = ["storm_id", "storm_date", "storm_time"]
TRACK_COLUMNS = [
    "storm_id",
    "storm_date",
    "storm_time",
    "storm_name",
    "storm_type",
    "latitude",
    "longitude",
    "max_sustained_wind_kt",
    "minimum_pressure_mbar",
    "category",
    "storm_state_code",
    "rec_identifier",
    "received_at",
]
_MERGE_SCHEMA = "number long, folder string"
# Tie-break order among versions of one fix after received_at and wind.
_TRACK_REST = [c for c in TRACK_COLUMNS if c not in TRACK_KEY + ["received_at", "max_sustained_wind_kt"]]


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_storm_obs(spark, table_path(folder, "storm_obs"))


# --------------------------------------------------------------------------
# The curated track.
# --------------------------------------------------------------------------


def build_storm_track(obs: DataFrame, key: Sequence[str] = TRACK_KEY) -> DataFrame:
    """Latest version of each fix, or of each ``key``.

    Per fix key the row with the greatest ``received_at`` wins; among those,
    the greatest wind text (NULL lowest), then the other fields, so exact
    repeats collapse and the result does not depend on row order.  A single
    aggregate of a struct, so partial aggregation runs before the shuffle.
    """
    cleaned = obs.select(
        *[blank_to_null(c).alias(c) for c in TRACK_COLUMNS if c != "received_at"], "received_at"
    )
    latest = F.max(
        F.struct(F.col("received_at"), F.col("max_sustained_wind_kt"), *[F.col(c) for c in _TRACK_REST])
    ).alias("_v")
    g = cleaned.groupBy(*key).agg(latest)
    return g.select(*key, *[F.col(f"_v.{c}").alias(c) for c in TRACK_COLUMNS if c not in key])


def _last_merge(spark: SparkSession, path: str) -> Row | None:
    """The newest finished merge into ``path``, or None before the first."""
    try:
        merges = read_table(spark, f"{path}/merges", schema=_MERGE_SCHEMA)
        return merges.orderBy(F.col("number").desc(), "folder").first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_into_track(spark: SparkSession, updates: DataFrame, path: str) -> DataFrame:
    """Upsert observations into the track table at ``path`` and return it.

    The stored track and the new rows are reduced together by fix key, so
    re-applying rows already merged changes nothing and no key is ever
    stored twice.

    Every merge writes the whole track to a folder of its own and, once that
    is complete, adds a line to the list of merges under ``path``.  Readers
    take the newest merge listed, so one that stops half way leaves the track
    as it was.  Earlier folders stay until their owner removes them.  One
    merge runs at a time.
    """
    last = _last_merge(spark, path)
    combined = updates.select(*TRACK_COLUMNS)
    if last is not None:
        combined = read_table(spark, f"{path}/{last.folder}").select(*TRACK_COLUMNS).unionByName(combined)
    merged = build_storm_track(combined)
    number = 1 if last is None else last.number + 1
    folder = f"track-{number}-{uuid.uuid4().hex}"
    write_table(merged, f"{path}/{folder}")
    done = spark.createDataFrame([(number, folder)], _MERGE_SCHEMA)
    done.coalesce(1).write.mode("append").parquet(f"{path}/merges")
    return read_table(spark, f"{path}/{folder}", schema=merged.schema)


def track_fixes(track: DataFrame) -> DataFrame:
    """Track fixes with a valid time, plus their parsed readings."""
    t = fix_time("storm_date", "storm_time")
    return track.select(
        "*",
        t.alias("fix_time"),
        wind_knots("max_sustained_wind_kt").alias("wind"),
        pressure_mbar("minimum_pressure_mbar").alias("pressure"),
        wind_band(whole_number("max_sustained_wind_kt"), "storm_type").alias("band"),
    ).where(F.col("fix_time").isNotNull())


def fixes_of(spark: SparkSession, folder: str) -> DataFrame:
    return track_fixes(build_storm_track(_obs(spark, folder)))


# --------------------------------------------------------------------------
# Per-storm summary and the jobs built on it.
# --------------------------------------------------------------------------


def build_storm_summary(fixes: DataFrame) -> DataFrame:
    """One row per storm: name, basin, time span, fixes, peak wind, lowest
    pressure, top hurricane category and states touched.

    The name is the most frequent lower-cased name other than 'unnamed'
    (ties: the smallest).
    """
    name = F.lower("storm_name")
    stats = fixes.groupBy("storm_id").agg(
        F.mode(F.when(name != "unnamed", name), True).alias("storm_name"),
        F.min("fix_time").alias("first_fix"),
        F.max("fix_time").alias("last_fix"),
        F.count(F.lit(1)).alias("fixes"),
        F.max("wind").alias("peak_wind"),
        F.min("pressure").alias("min_pressure"),
        F.max("band").alias("max_category"),
        F.countDistinct("storm_state_code").alias("states"),
    )
    return stats.select(
        "storm_id",
        "storm_name",
        basin("storm_id").alias("basin"),
        "first_fix",
        "last_fix",
        "fixes",
        "peak_wind",
        "min_pressure",
        "max_category",
        "states",
    )


def build_storm_track_length(fixes: DataFrame) -> DataFrame:
    """Great-circle track length (sphere of 6371 km) over fixes with a
    readable position, time span and mean forward speed; storms with at
    least two such fixes."""
    pos = fixes.select(
        "storm_id",
        "fix_time",
        latitude_degrees("latitude").alias("lat"),
        longitude_degrees("longitude").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    w = Window.partitionBy("storm_id").orderBy("fix_time")
    legs = pos.select(
        "storm_id",
        "fix_time",
        great_circle_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("leg"),
    )
    g = legs.groupBy("storm_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum("leg"), F.lit(0.0)).alias("length_km"),
        ((micros(F.max("fix_time")) - micros(F.min("fix_time"))) / 3.6e9).alias("hours"),
    )
    return g.where(F.col("positions") >= 2).select(
        "storm_id",
        "positions",
        "length_km",
        "hours",
        F.when(F.col("hours") != 0, F.col("length_km") / F.col("hours")).alias("mean_speed_kmh"),
    )


def build_storm_speed_by_latitude(fixes: DataFrame, band_deg: int = 5) -> DataFrame:
    """Forward speed of storm tracks per basin and latitude band.

    Each pair of consecutive fixes of a storm with readable positions is a
    leg (a window over the storm's fixes, as in the track length); its band
    is the ``band_deg``-degree band of the mean of its two latitudes.  Per
    basin and band: legs, total km, total hours and their ratio.
    """
    pos = fixes.select(
        "storm_id",
        "fix_time",
        latitude_degrees("latitude").alias("lat"),
        longitude_degrees("longitude").alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    w = Window.partitionBy("storm_id").orderBy("fix_time")
    legs = pos.select(
        "storm_id",
        great_circle_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("km"),
        ((micros("fix_time") - micros(F.lag("fix_time").over(w))) / 3.6e9).alias("hours"),
        ((F.col("lat") + F.lag("lat").over(w)) / 2).alias("mid_lat"),
    ).where(F.col("km").isNotNull())
    band = (F.floor(F.col("mid_lat") / band_deg) * band_deg).cast("int")
    g = legs.groupBy(basin("storm_id").alias("basin"), band.alias("lat_band")).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("km").alias("total_km"),
        F.sum("hours").alias("total_hours"),
    )
    return g.select(
        "*", F.when(F.col("total_hours") > 0, F.col("total_km") / F.col("total_hours")).alias("mean_speed_kmh")
    )


def build_rapid_intensification(fixes: DataFrame, gain: int = 30, hours: int = 24) -> DataFrame:
    """Pairs of fixes of one storm exactly ``hours`` apart whose wind rises
    by at least ``gain`` knots; an equi-join on storm and end time."""
    winds = fixes.where(F.col("wind").isNotNull()).select("storm_id", "fix_time", "wind")
    start = winds.select(
        "storm_id",
        F.col("fix_time").alias("start_fix"),
        F.col("wind").alias("start_wind"),
        (F.col("fix_time") + F.expr(f"INTERVAL {hours} HOURS")).alias("_end"),
    )
    end = winds.select(
        F.col("storm_id").alias("_sid"), F.col("fix_time").alias("_end_fix"), F.col("wind").alias("end_wind")
    )
    pairs = start.join(end, (start["storm_id"] == end["_sid"]) & (start["_end"] == end["_end_fix"]))
    return pairs.select(
        "storm_id",
        "start_fix",
        "start_wind",
        "end_wind",
        (F.col("end_wind") - F.col("start_wind")).alias("gain"),
    ).where(F.col("gain") >= gain)


def build_storm_intensity_changes(fixes: DataFrame, hours: int = 24) -> DataFrame:
    """Each fix with a readable wind: the wind of the same storm's fix
    exactly ``hours`` earlier (an equi-join on storm and time), the change,
    and the hours since the storm's latest landfall fix at or before it (a
    running window over the storm's fixes, so no fix-to-landfall pairs are
    formed).  Use it to see storms weaken over land."""
    w = Window.partitionBy("storm_id").orderBy("fix_time").rowsBetween(Window.unboundedPreceding, 0)
    landfall = F.when(F.col("rec_identifier") == "L", F.col("fix_time"))
    tracked = fixes.select(
        "storm_id", "fix_time", "wind", F.last(landfall, ignorenulls=True).over(w).alias("_landfall")
    )
    winds = tracked.where(F.col("wind").isNotNull())
    earlier = fixes.where(F.col("wind").isNotNull()).select(
        F.col("storm_id").alias("_sid"),
        (F.col("fix_time") + F.expr(f"INTERVAL {hours} HOURS")).alias("_at"),
        F.col("wind").alias("wind_before"),
    )
    j = winds.join(
        earlier, (winds["storm_id"] == earlier["_sid"]) & (winds["fix_time"] == earlier["_at"]), "left"
    )
    since = (micros("fix_time") - micros("_landfall")) / 3.6e9
    return j.select(
        "storm_id",
        "fix_time",
        "wind",
        F.col("wind_before").alias("wind_24h_before"),
        (F.col("wind") - F.col("wind_before")).alias("change_24h"),
        since.alias("hours_since_landfall"),
    )


# Hours after a landfall fix at which the wind is looked up.
DECAY_HOURS = [6, 12, 24]


def build_storm_landfall_decay(fixes: DataFrame) -> DataFrame:
    """Per landfall fix, the storm's readable wind at the fixes 6, 12 and 24
    hours later (NULL when there is no such fix) and the mean decay in
    knots per hour over the first day.  Each landfall is expanded to its
    three lookup times and equi-joined on storm and time."""
    landfalls = fixes.where(F.col("rec_identifier") == "L").select(
        "storm_id", "fix_time", F.col("storm_state_code").alias("state_code"), "wind"
    )
    asks = landfalls.select(
        F.col("storm_id").alias("_sid"),
        F.col("fix_time").alias("_landfall"),
        F.explode(F.array(*[F.lit(h) for h in DECAY_HOURS])).alias("_h"),
    ).withColumn("_at", F.col("_landfall") + F.make_interval(hours=F.col("_h")))
    winds = fixes.where(F.col("wind").isNotNull()).select(
        F.col("storm_id").alias("_wsid"), F.col("fix_time").alias("_wt"), F.col("wind").alias("_w")
    )
    found = asks.join(winds, (asks["_sid"] == winds["_wsid"]) & (asks["_at"] == winds["_wt"]))
    later = found.groupBy("_sid", "_landfall").agg(
        *[F.max(F.when(F.col("_h") == h, F.col("_w"))).alias(f"wind_{h}h") for h in DECAY_HOURS]
    )
    j = landfalls.join(
        later,
        (landfalls["storm_id"] == later["_sid"]) & (landfalls["fix_time"] == later["_landfall"]),
        "left",
    )
    return j.select(
        "storm_id",
        "fix_time",
        "state_code",
        "wind",
        *[f"wind_{h}h" for h in DECAY_HOURS],
        ((F.col("wind") - F.col("wind_24h")) / 24.0).alias("decay_kt_per_hour"),
    )


def build_storm_counts_by_basin_year(summary: DataFrame, fixes: DataFrame) -> DataFrame:
    """Per basin and season: storms, named storms, hurricanes (a 'HU' fix
    with wind of 64 kt or more) and major hurricanes (category 3+)."""
    hurricanes = (
        fixes.where((F.col("storm_type") == "HU") & (F.col("wind") >= 64))
        .select("storm_id")
        .distinct()
        .select("storm_id", F.lit(True).alias("_hu"))
    )
    s = summary.join(hurricanes, "storm_id", "left")
    return s.groupBy(F.col("basin"), season("storm_id").alias("season")).agg(
        F.count(F.lit(1)).alias("storms"),
        F.count("storm_name").alias("named"),
        F.count("_hu").alias("hurricanes"),
        F.count(F.when(F.col("max_category") >= 3, 1)).alias("majors"),
    )


def build_state_storm_exposure(fixes: DataFrame, states: DataFrame) -> DataFrame:
    """Per state in the state list: storms and hurricanes over it, the top
    hurricane category and the first and last years of fixes over it."""
    ref = states.select(F.col("code").alias("state_code"), F.col("state").alias("state_name"))
    over = join_small(fixes, ref, fixes["storm_state_code"] == ref["state_code"])
    return over.groupBy("state_code", "state_name").agg(
        F.countDistinct("storm_id").alias("storms"),
        F.countDistinct(F.when(F.col("storm_type") == "HU", F.col("storm_id"))).alias("hurricanes"),
        F.max("band").alias("max_category"),
        F.year(F.min("fix_time")).alias("first_year"),
        F.year(F.max("fix_time")).alias("last_year"),
    )


def build_storm_landfalls(fixes: DataFrame, summary: DataFrame) -> DataFrame:
    """Every landfall fix ('L') with its storm's name, state and strength."""
    landfalls = fixes.where(F.col("rec_identifier") == "L").drop("storm_name")
    names = summary.select("storm_id", "storm_name")
    return landfalls.join(names, "storm_id", "left").select(
        "storm_id",
        F.col("fix_time"),
        "storm_name",
        F.col("storm_state_code").alias("state_code"),
        "wind",
        F.col("band").alias("category"),
    )


def build_storm_name_reuse(summary: DataFrame) -> DataFrame:
    """Names carried by two or more storms, with their basins and seasons."""
    named = summary.where(F.col("storm_name").isNotNull()).select(
        "storm_name", "storm_id", "basin", season("storm_id").alias("season")
    )
    g = named.groupBy("storm_name").agg(
        F.countDistinct("storm_id").alias("storms"),
        F.countDistinct("basin").alias("basins"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    return g.where(F.col("storms") >= 2)


def build_storm_name_retirement(fixes: DataFrame, summary: DataFrame, min_category: int = 3) -> DataFrame:
    """Storms with a landfall fix of at least ``min_category``, and how many
    storms of later seasons carried the same name; a name with none looks
    retired.  Later uses are a range window over the storms of one name
    ordered by season, so storms are never paired with each other."""
    landfalls = (
        fixes.where(F.col("rec_identifier") == "L")
        .groupBy("storm_id")
        .agg(F.max("band").alias("landfall_category"))
    )
    named = summary.where(F.col("storm_name").isNotNull()).select(
        "storm_id", "storm_name", season("storm_id").alias("season")
    )
    later = (
        Window.partitionBy("storm_name")
        .orderBy("season")
        .rangeBetween(1, Window.unboundedFollowing)
    )
    counted = named.select("*", F.count(F.lit(1)).over(later).alias("later_storms"))
    strong = counted.join(landfalls, "storm_id").where(F.col("landfall_category") >= min_category)
    return strong.select(
        "storm_name",
        "storm_id",
        "season",
        "landfall_category",
        "later_storms",
        (F.col("later_storms") == 0).alias("retired"),
    )


def build_storm_track_gaps(fixes: DataFrame, max_hours: float = 6.0) -> DataFrame:
    """Consecutive fixes of a storm more than ``max_hours`` apart."""
    w = Window.partitionBy("storm_id").orderBy("fix_time")
    nxt = fixes.select(
        "storm_id", F.col("fix_time").alias("gap_start"), F.lead("fix_time").over(w).alias("gap_end")
    )
    hrs = (micros("gap_end") - micros("gap_start")) / 3.6e9
    return nxt.select("storm_id", "gap_start", "gap_end", hrs.alias("gap_hours")).where(
        F.col("gap_hours") > max_hours
    )


def build_storm_lifecycle(fixes: DataFrame, summary: DataFrame) -> DataFrame:
    """Stage sequence per storm in time order, runs of one type written once.

    Only the stage changes are gathered per storm, and they are ordered by
    time inside the array, so the sequence does not depend on row order.
    """
    w = Window.partitionBy("storm_id").orderBy("fix_time")
    typed = fixes.where(F.col("storm_type").isNotNull()).select(
        "storm_id", "fix_time", "storm_type", F.lag("storm_type").over(w).alias("_prev")
    )
    changes = typed.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("storm_type")))
    seq = changes.groupBy("storm_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("fix_time", "storm_type"))), lambda s: s["storm_type"]
            ),
            ">",
        ).alias("stages")
    )
    peak = (
        fixes.join(summary.select("storm_id", "peak_wind"), "storm_id")
        .where(F.col("wind") == F.col("peak_wind"))
        .groupBy("storm_id")
        .agg(F.min("fix_time").alias("peak_stage_fix"))
    )
    ids = summary.select("storm_id")
    return ids.join(seq, "storm_id", "left").join(peak, "storm_id", "left").select(
        "storm_id", "stages", "peak_stage_fix"
    )


def build_storms_crossing_new_year(summary: DataFrame) -> DataFrame:
    """Storms whose first and last fixes fall in different calendar years."""
    return summary.where(F.year("first_fix") != F.year("last_fix")).select(
        "storm_id",
        season("storm_id").alias("season"),
        F.year("first_fix").alias("first_year"),
        F.year("last_fix").alias("last_year"),
    )


def build_wind_pressure_fit(fixes: DataFrame) -> DataFrame:
    """Least-squares line of pressure on wind per basin, over fixes with
    both readings; basins with two or more such fixes and varying wind."""
    pts = fixes.where(F.col("wind").isNotNull() & F.col("pressure").isNotNull()).select(
        basin("storm_id").alias("basin"), "wind", "pressure"
    )
    fit = linear_fit(pts, ["basin"], "wind", "pressure")
    return fit.where((F.col("n") >= 2) & F.col("slope").isNotNull()).select(
        "basin", F.col("n").alias("fixes"), "slope", "intercept"
    )


# Storm types counted in accumulated cyclone energy: tropical storm,
# hurricane, subtropical storm.
ENERGY_TYPES = ["TS", "HU", "SS"]


def build_storm_energy_by_basin_year(fixes: DataFrame, min_wind: int = 35) -> DataFrame:
    """Accumulated cyclone energy per basin and season.

    Each synoptic fix (00, 06, 12 or 18 h exactly) of a tropical or
    subtropical storm or hurricane with a readable wind of at least
    ``min_wind`` knots adds wind squared times 1e-4.  Also counts the storms
    and fixes that contributed.
    """
    counted = _energy_fixes(fixes, min_wind)
    return counted.groupBy(basin("storm_id").alias("basin"), season("storm_id").alias("season")).agg(
        F.countDistinct("storm_id").alias("storms"),
        F.count(F.lit(1)).alias("fixes"),
        (F.sum(F.col("wind").cast("long") * F.col("wind")) * 1e-4).alias("ace"),
    )


def _energy_fixes(fixes: DataFrame, min_wind: int) -> DataFrame:
    t = F.col("fix_time")
    synoptic = (F.minute(t) == 0) & (F.hour(t) % 6 == 0)
    return fixes.where(synoptic & F.col("storm_type").isin(*ENERGY_TYPES) & (F.col("wind") >= min_wind))


def build_storm_energy_by_storm(fixes: DataFrame, min_wind: int = 35) -> DataFrame:
    """Accumulated cyclone energy of each storm with any counted fix, and
    its share of its basin's season total.  The share is a window over the
    storms of one basin and season, a group of a few dozen rows."""
    per_storm = _energy_fixes(fixes, min_wind).groupBy("storm_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        (F.sum(F.col("wind").cast("long") * F.col("wind")) * 1e-4).alias("ace"),
    )
    season_of = Window.partitionBy(basin("storm_id"), season("storm_id"))
    return per_storm.select(
        "storm_id",
        basin("storm_id").alias("basin"),
        season("storm_id").alias("season"),
        "fixes",
        "ace",
        (F.col("ace") / F.sum("ace").over(season_of)).alias("season_share"),
    )


def build_storm_wind_category(named: DataFrame, scale: DataFrame) -> DataFrame:
    """Each named-storm row with its supplied category and the category its
    wind gives on the wind scale (hurricane rows only)."""
    banded = join_wind_band(named, scale)
    return banded.select(
        "storm_id",
        "storm_name",
        "storm_date",
        "storm_time",
        "storm_type",
        "max_sustained_wind_kt",
        F.col("category").alias("supplied_category"),
        "computed_category",
    )


def build_category_mismatch_report(named: DataFrame, scale: DataFrame) -> DataFrame:
    """Per basin and storm year with hurricane rows: those rows, rows whose
    supplied and computed categories differ (NULL on one side counts), and
    rows with no supplied category."""
    banded = join_wind_band(named, scale).where(F.col("storm_type") == "HU")
    differ = ~F.col("category").eqNullSafe(F.col("computed_category"))
    return banded.groupBy("basin", "storm_year").agg(
        F.count(F.lit(1)).alias("hu_rows"),
        F.count(F.when(differ, 1)).alias("mismatches"),
        F.count(F.when(F.col("category").isNull(), 1)).alias("missing_supplied"),
    )


def build_storm_record_check(obs: DataFrame) -> DataFrame:
    """Per storm: distinct fix times observed against the declared record
    count (its most frequent readable text, the smaller number on ties), and the
    id's year against the year of the earliest valid date."""
    st = obs.select(
        F.trim("storm_id", F.lit(" ")).alias("storm_id"),
        F.trim("storm_date", F.lit(" ")).alias("storm_date"),
        F.trim("storm_time", F.lit(" ")).alias("storm_time"),
        F.trim("associated_records", F.lit(" ")).alias("declared_text"),
    )
    valid_date = F.when(
        F.col("storm_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_timestamp(F.col("storm_date"), F.lit("yyyy-MM-dd")),
    )
    stats = st.groupBy("storm_id").agg(
        F.countDistinct("storm_date", "storm_time").alias("observed"),
        F.year(F.min(valid_date)).alias("first_year"),
    )
    declared = (
        st.groupBy("storm_id", "declared_text")
        .count()
        .withColumn("declared_n", whole_number("declared_text"))
        .where(F.col("declared_n").isNotNull())
        .groupBy("storm_id")
        .agg(F.min_by("declared_n", F.struct(-F.col("count"), F.col("declared_n"))).alias("declared"))
    )
    j = stats.join(declared, "storm_id", "left")
    id_year = season("storm_id")
    return j.select(
        "storm_id",
        "observed",
        "declared",
        id_year.alias("id_year"),
        "first_year",
        (F.col("declared") == F.col("observed")).alias("count_ok"),
        (id_year == F.col("first_year")).alias("year_ok"),
    )


def build_late_arrival_report(obs: DataFrame) -> DataFrame:
    """Per basin and arrival month: rows with a valid fix time, rows more
    than 24 hours late and the longest delay in hours."""
    sid = F.trim("storm_id", F.lit(" "))
    t = fix_time(F.trim("storm_date", F.lit(" ")), F.trim("storm_time", F.lit(" ")))
    df = obs.select(
        basin(sid).alias("basin"),
        F.date_trunc("month", "received_at").alias("arrival_month"),
        ((micros("received_at") - micros(t)) / 3.6e9).alias("delay"),
    ).where(F.col("delay").isNotNull())
    return df.groupBy("basin", "arrival_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > 24, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"),
    )


# --------------------------------------------------------------------------
# Jobs over a folder of landed inputs.
# --------------------------------------------------------------------------


def storm_track_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the observations into the track table in the folder ``store``
    (by default a new one) and read it back."""
    return merge_into_track(spark, _obs(spark, folder), store or work_dir(spark, "storm_track"))


def storm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_summary(fixes_of(spark, folder))


def storm_track_length(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_track_length(fixes_of(spark, folder))


def storm_speed_by_latitude(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_speed_by_latitude(fixes_of(spark, folder))


def rapid_intensification(spark: SparkSession, folder: str) -> DataFrame:
    return build_rapid_intensification(fixes_of(spark, folder))


def storm_intensity_changes(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_intensity_changes(fixes_of(spark, folder))


def storm_landfall_decay(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_landfall_decay(fixes_of(spark, folder))


def storm_counts_by_basin_year(spark: SparkSession, folder: str) -> DataFrame:
    fixes = fixes_of(spark, folder)
    return build_storm_counts_by_basin_year(build_storm_summary(fixes), fixes)


def state_storm_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return build_state_storm_exposure(
        fixes_of(spark, folder), read_states(spark, table_path(folder, "states"))
    )


def storm_landfalls(spark: SparkSession, folder: str) -> DataFrame:
    fixes = fixes_of(spark, folder)
    return build_storm_landfalls(fixes, build_storm_summary(fixes))


def storm_name_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_name_reuse(storm_summary(spark, folder))


def storm_name_retirement(spark: SparkSession, folder: str) -> DataFrame:
    fixes = fixes_of(spark, folder)
    return build_storm_name_retirement(fixes, build_storm_summary(fixes))


def storm_track_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_track_gaps(fixes_of(spark, folder))


def storm_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    fixes = fixes_of(spark, folder)
    return build_storm_lifecycle(fixes, build_storm_summary(fixes))


def storms_crossing_new_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_storms_crossing_new_year(storm_summary(spark, folder))


def wind_pressure_fit(spark: SparkSession, folder: str) -> DataFrame:
    return build_wind_pressure_fit(fixes_of(spark, folder))


def storm_energy_by_basin_year(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_energy_by_basin_year(fixes_of(spark, folder))


def storm_energy_by_storm(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_energy_by_storm(fixes_of(spark, folder))


def storm_wind_category(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_wind_category(build_named_storms(_obs(spark, folder)), wind_scale_ref(spark))


def category_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_category_mismatch_report(build_named_storms(_obs(spark, folder)), wind_scale_ref(spark))


def storm_record_check(spark: SparkSession, folder: str) -> DataFrame:
    return build_storm_record_check(_obs(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return build_late_arrival_report(_obs(spark, folder))


# --------------------------------------------------------------------------
# The same results in plain SQL.
# --------------------------------------------------------------------------

STORM_TRACK_MERGE_SQL = f"""
SELECT {', '.join(TRACK_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY storm_id, storm_date, storm_time
      ORDER BY received_at DESC, max_sustained_wind_kt DESC NULLS LAST,
               {', '.join(f'{c} DESC NULLS LAST' for c in _TRACK_REST)}) AS rn
  FROM (SELECT {', '.join(S.blank_null(c) + ' AS ' + c for c in TRACK_COLUMNS if c != 'received_at')},
               received_at FROM storm_obs) c
) t WHERE rn = 1
"""

FIXES_SQL = f"""
SELECT *, {S.fix_time('storm_date', 'storm_time')} AS fix_time,
       {S.wind_knots('max_sustained_wind_kt')} AS wind,
       {S.pressure_mbar('minimum_pressure_mbar')} AS pressure,
       {S.wind_band(S.whole_number('max_sustained_wind_kt'), 'storm_type')} AS band
FROM ({STORM_TRACK_MERGE_SQL}) m
WHERE {S.fix_time('storm_date', 'storm_time')} IS NOT NULL
"""

STORM_SUMMARY_SQL = f"""
WITH f AS ({FIXES_SQL}),
names AS (
  SELECT storm_id, arg_min(name, (-n, name)) AS storm_name FROM (
    SELECT storm_id, lower(storm_name) AS name, count(*) AS n FROM f
    WHERE storm_name IS NOT NULL AND lower(storm_name) <> 'unnamed'
    GROUP BY storm_id, lower(storm_name)) t
  GROUP BY storm_id)
SELECT s.storm_id, names.storm_name, substr(s.storm_id, 1, 2) AS basin, first_fix, last_fix, fixes,
       peak_wind, min_pressure, max_category, states
FROM (SELECT storm_id, min(fix_time) AS first_fix, max(fix_time) AS last_fix, count(*) AS fixes,
             max(wind) AS peak_wind, min(pressure) AS min_pressure, max(band) AS max_category,
             count(DISTINCT storm_state_code) AS states
      FROM f GROUP BY storm_id) s
LEFT JOIN names ON names.storm_id = s.storm_id
"""

_LAT = "CASE WHEN regexp_full_match(latitude, '[0-9]+(\\.[0-9]+)?[NS]') THEN CAST(left(latitude, -1) AS DOUBLE) * CASE WHEN right(latitude, 1) = 'S' THEN -1 ELSE 1 END END"
_LON = "CASE WHEN regexp_full_match(longitude, '[0-9]+(\\.[0-9]+)?[EW]') THEN CAST(left(longitude, -1) AS DOUBLE) * CASE WHEN right(longitude, 1) = 'W' THEN -1 ELSE 1 END END"

STORM_TRACK_LENGTH_SQL = f"""
WITH p AS (
  SELECT storm_id, fix_time, {_LAT} AS lat, {_LON} AS lon FROM ({FIXES_SQL}) f
), q AS (
  SELECT * FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL
), legs AS (
  SELECT storm_id, fix_time,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
           + cos(radians(lag(lat) OVER w)) * cos(radians(lat))
             * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2)))) AS leg
  FROM q WINDOW w AS (PARTITION BY storm_id ORDER BY fix_time)
)
SELECT storm_id, count(*) AS positions, coalesce(sum(leg), 0.0) AS length_km,
       (epoch_us(max(fix_time)) - epoch_us(min(fix_time))) / 3.6e9 AS hours,
       CASE WHEN max(fix_time) <> min(fix_time)
            THEN coalesce(sum(leg), 0.0) / ((epoch_us(max(fix_time)) - epoch_us(min(fix_time))) / 3.6e9) END
         AS mean_speed_kmh
FROM legs GROUP BY storm_id HAVING count(*) >= 2
"""

STORM_SPEED_BY_LATITUDE_SQL = f"""
WITH p AS (
  SELECT storm_id, fix_time, {_LAT} AS lat, {_LON} AS lon FROM ({FIXES_SQL}) f
), q AS (
  SELECT * FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL
), legs AS (
  SELECT storm_id,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
           + cos(radians(lag(lat) OVER w)) * cos(radians(lat))
             * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2)))) AS km,
         (epoch_us(fix_time) - epoch_us(lag(fix_time) OVER w)) / 3.6e9 AS hours,
         (lat + lag(lat) OVER w) / 2 AS mid_lat
  FROM q WINDOW w AS (PARTITION BY storm_id ORDER BY fix_time)
)
SELECT substr(storm_id, 1, 2) AS basin, CAST(floor(mid_lat / 5) * 5 AS INTEGER) AS lat_band,
       count(*) AS legs, sum(km) AS total_km, sum(hours) AS total_hours,
       CASE WHEN sum(hours) > 0 THEN sum(km) / sum(hours) END AS mean_speed_kmh
FROM legs WHERE km IS NOT NULL
GROUP BY substr(storm_id, 1, 2), CAST(floor(mid_lat / 5) * 5 AS INTEGER)
"""

RAPID_INTENSIFICATION_SQL = f"""
WITH w AS (SELECT storm_id, fix_time, wind FROM ({FIXES_SQL}) f WHERE wind IS NOT NULL)
SELECT a.storm_id, a.fix_time AS start_fix, a.wind AS start_wind, b.wind AS end_wind,
       b.wind - a.wind AS gain
FROM w a JOIN w b ON a.storm_id = b.storm_id AND b.fix_time = a.fix_time + INTERVAL 24 HOURS
WHERE b.wind - a.wind >= 30
"""

STORM_INTENSITY_CHANGES_SQL = f"""
WITH f AS ({FIXES_SQL}),
t AS (SELECT storm_id, fix_time, wind,
             last_value(CASE WHEN rec_identifier = 'L' THEN fix_time END IGNORE NULLS)
               OVER (PARTITION BY storm_id ORDER BY fix_time
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS landfall
      FROM f)
SELECT t.storm_id, t.fix_time, t.wind, b.wind AS wind_24h_before, t.wind - b.wind AS change_24h,
       (epoch_us(t.fix_time) - epoch_us(t.landfall)) / 3.6e9 AS hours_since_landfall
FROM t LEFT JOIN (SELECT storm_id, fix_time, wind FROM f WHERE wind IS NOT NULL) b
  ON b.storm_id = t.storm_id AND b.fix_time = t.fix_time - INTERVAL 24 HOURS
WHERE t.wind IS NOT NULL
"""

STORM_LANDFALL_DECAY_SQL = f"""
WITH f AS ({FIXES_SQL}),
w AS (SELECT storm_id, fix_time, wind FROM f WHERE wind IS NOT NULL)
SELECT l.storm_id, l.fix_time, l.storm_state_code AS state_code, l.wind,
       w6.wind AS wind_6h, w12.wind AS wind_12h, w24.wind AS wind_24h,
       (l.wind - w24.wind) / 24.0 AS decay_kt_per_hour
FROM f l
LEFT JOIN w w6 ON w6.storm_id = l.storm_id AND w6.fix_time = l.fix_time + INTERVAL 6 HOURS
LEFT JOIN w w12 ON w12.storm_id = l.storm_id AND w12.fix_time = l.fix_time + INTERVAL 12 HOURS
LEFT JOIN w w24 ON w24.storm_id = l.storm_id AND w24.fix_time = l.fix_time + INTERVAL 24 HOURS
WHERE l.rec_identifier = 'L'
"""

_SEASON = "TRY_CAST(substr(storm_id, 5, 4) AS INTEGER)"

STORM_COUNTS_BY_BASIN_YEAR_SQL = f"""
WITH s AS ({STORM_SUMMARY_SQL}),
hu AS (SELECT DISTINCT storm_id FROM ({FIXES_SQL}) f WHERE storm_type = 'HU' AND wind >= 64)
SELECT basin, {_SEASON.replace('storm_id', 's.storm_id')} AS season, count(*) AS storms,
       count(storm_name) AS named, count(hu.storm_id) AS hurricanes,
       count(CASE WHEN max_category >= 3 THEN 1 END) AS majors
FROM s LEFT JOIN hu ON hu.storm_id = s.storm_id
GROUP BY basin, {_SEASON.replace('storm_id', 's.storm_id')}
"""

STATE_STORM_EXPOSURE_SQL = f"""
SELECT st.code AS state_code, st.state AS state_name, count(DISTINCT f.storm_id) AS storms,
       count(DISTINCT CASE WHEN f.storm_type = 'HU' THEN f.storm_id END) AS hurricanes,
       max(band) AS max_category, CAST(year(min(fix_time)) AS INTEGER) AS first_year,
       CAST(year(max(fix_time)) AS INTEGER) AS last_year
FROM ({FIXES_SQL}) f JOIN states st ON f.storm_state_code = st.code
GROUP BY st.code, st.state
"""

STORM_LANDFALLS_SQL = f"""
SELECT f.storm_id, f.fix_time, s.storm_name, f.storm_state_code AS state_code, f.wind,
       f.band AS category
FROM ({FIXES_SQL}) f LEFT JOIN ({STORM_SUMMARY_SQL}) s ON s.storm_id = f.storm_id
WHERE f.rec_identifier = 'L'
"""

STORM_NAME_REUSE_SQL = f"""
SELECT storm_name, count(DISTINCT storm_id) AS storms, count(DISTINCT basin) AS basins,
       min({_SEASON}) AS first_season, max({_SEASON}) AS last_season
FROM ({STORM_SUMMARY_SQL}) s WHERE storm_name IS NOT NULL
GROUP BY storm_name HAVING count(DISTINCT storm_id) >= 2
"""

STORM_NAME_RETIREMENT_SQL = f"""
WITH f AS ({FIXES_SQL}), s AS ({STORM_SUMMARY_SQL}),
l AS (SELECT storm_id, max(band) AS landfall_category FROM f WHERE rec_identifier = 'L'
      GROUP BY storm_id),
n AS (SELECT storm_id, storm_name, {_SEASON} AS season FROM s WHERE storm_name IS NOT NULL)
SELECT n.storm_name, n.storm_id, n.season, l.landfall_category,
       (SELECT count(*) FROM n m WHERE m.storm_name = n.storm_name AND m.season > n.season)
         AS later_storms,
       (SELECT count(*) FROM n m WHERE m.storm_name = n.storm_name AND m.season > n.season) = 0
         AS retired
FROM n JOIN l ON l.storm_id = n.storm_id
WHERE l.landfall_category >= 3
"""

STORM_TRACK_GAPS_SQL = f"""
SELECT storm_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (SELECT storm_id, fix_time AS gap_start,
             lead(fix_time) OVER (PARTITION BY storm_id ORDER BY fix_time) AS gap_end
      FROM ({FIXES_SQL}) f) t
WHERE (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 > 6
"""

STORM_LIFECYCLE_SQL = f"""
WITH f AS ({FIXES_SQL}), s AS ({STORM_SUMMARY_SQL}),
t AS (SELECT storm_id, fix_time, storm_type,
             lag(storm_type) OVER (PARTITION BY storm_id ORDER BY fix_time) AS prev
      FROM f WHERE storm_type IS NOT NULL),
seq AS (SELECT storm_id, string_agg(storm_type, '>' ORDER BY fix_time) AS stages
        FROM t WHERE prev IS NULL OR prev <> storm_type GROUP BY storm_id),
peak AS (SELECT f.storm_id, min(f.fix_time) AS peak_stage_fix
         FROM f JOIN s ON s.storm_id = f.storm_id WHERE f.wind = s.peak_wind GROUP BY f.storm_id)
SELECT s.storm_id, seq.stages, peak.peak_stage_fix
FROM s LEFT JOIN seq ON seq.storm_id = s.storm_id LEFT JOIN peak ON peak.storm_id = s.storm_id
"""

STORMS_CROSSING_NEW_YEAR_SQL = f"""
SELECT storm_id, {_SEASON} AS season, CAST(year(first_fix) AS INTEGER) AS first_year,
       CAST(year(last_fix) AS INTEGER) AS last_year
FROM ({STORM_SUMMARY_SQL}) s WHERE year(first_fix) <> year(last_fix)
"""

WIND_PRESSURE_FIT_SQL = f"""
SELECT basin, count(*) AS fixes,
       covar_pop(wind, pressure) / var_pop(wind) AS slope,
       avg(pressure) - covar_pop(wind, pressure) / var_pop(wind) * avg(wind) AS intercept
FROM (SELECT substr(storm_id, 1, 2) AS basin, CAST(wind AS DOUBLE) AS wind,
             CAST(pressure AS DOUBLE) AS pressure
      FROM ({FIXES_SQL}) f WHERE wind IS NOT NULL AND pressure IS NOT NULL) t
GROUP BY basin HAVING count(*) >= 2 AND var_pop(wind) > 0
"""

STORM_ENERGY_BY_BASIN_YEAR_SQL = f"""
SELECT substr(storm_id, 1, 2) AS basin, {_SEASON} AS season, count(DISTINCT storm_id) AS storms,
       count(*) AS fixes, sum(CAST(wind AS BIGINT) * wind) * 1e-4 AS ace
FROM ({FIXES_SQL}) f
WHERE minute(fix_time) = 0 AND hour(fix_time) % 6 = 0 AND storm_type IN ('TS', 'HU', 'SS')
  AND wind >= 35
GROUP BY substr(storm_id, 1, 2), {_SEASON}
"""

STORM_ENERGY_BY_STORM_SQL = f"""
SELECT storm_id, substr(storm_id, 1, 2) AS basin, {_SEASON} AS season, fixes, ace,
       ace / sum(ace) OVER (PARTITION BY substr(storm_id, 1, 2), {_SEASON}) AS season_share
FROM (SELECT storm_id, count(*) AS fixes, sum(CAST(wind AS BIGINT) * wind) * 1e-4 AS ace
      FROM ({FIXES_SQL}) f
      WHERE minute(fix_time) = 0 AND hour(fix_time) % 6 = 0 AND storm_type IN ('TS', 'HU', 'SS')
        AND wind >= 35
      GROUP BY storm_id) t
"""

STORM_WIND_CATEGORY_SQL = f"""
SELECT storm_id, storm_name, storm_date, storm_time, storm_type, max_sustained_wind_kt,
       category AS supplied_category,
       {S.wind_band('max_sustained_wind_kt', 'storm_type')} AS computed_category
FROM ({NAMED_STORMS_SQL}) n
"""

CATEGORY_MISMATCH_REPORT_SQL = f"""
SELECT basin, storm_year, count(*) AS hu_rows,
       count(CASE WHEN category IS DISTINCT FROM computed THEN 1 END) AS mismatches,
       count(CASE WHEN category IS NULL THEN 1 END) AS missing_supplied
FROM (SELECT *, {S.wind_band('max_sustained_wind_kt', 'storm_type')} AS computed
      FROM ({NAMED_STORMS_SQL}) n) t
WHERE storm_type = 'HU'
GROUP BY basin, storm_year
"""

STORM_RECORD_CHECK_SQL = f"""
WITH o AS (
  SELECT {S.strip('storm_id')} AS storm_id, {S.strip('storm_date')} AS storm_date,
         {S.strip('storm_time')} AS storm_time,
         {S.strip('associated_records')} AS declared_text,
         {S.whole_number(S.strip('associated_records'))} AS declared_n
  FROM storm_obs),
st AS (
  SELECT storm_id, count(DISTINCT (storm_date, storm_time)) AS observed,
         CAST(year(min(CASE WHEN regexp_full_match(storm_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            THEN try_strptime(storm_date, '%Y-%m-%d') END)) AS INTEGER) AS first_year
  FROM o GROUP BY storm_id),
d AS (
  SELECT storm_id, arg_min(declared_n, (-n, declared_n)) AS declared FROM (
    SELECT storm_id, declared_n, count(*) AS n FROM o WHERE declared_n IS NOT NULL
    GROUP BY storm_id, declared_text, declared_n) t GROUP BY storm_id)
SELECT st.storm_id, observed, declared, {_SEASON.replace('storm_id', 'st.storm_id')} AS id_year,
       first_year, declared = observed AS count_ok,
       {_SEASON.replace('storm_id', 'st.storm_id')} = first_year AS year_ok
FROM st LEFT JOIN d ON d.storm_id = st.storm_id
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT basin, arrival_month, count(*) AS rows, count(CASE WHEN delay > 24 THEN 1 END) AS late_rows,
       max(delay) AS max_delay_hours
FROM (SELECT substr({S.strip('storm_id')}, 1, 2) AS basin,
             date_trunc('month', received_at) AS arrival_month,
             (epoch_us(received_at)
              - epoch_us({S.fix_time(S.strip('storm_date'), S.strip('storm_time'))})) / 3.6e9 AS delay
      FROM storm_obs) t
WHERE delay IS NOT NULL
GROUP BY basin, arrival_month
"""

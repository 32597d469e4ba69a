"""A warehouse that grows without being numbered anew.

``start_warehouse`` writes all tables from a first set of inputs;
``add_observations`` brings them up to date with further storm observations.
A key, once given out, stays: known rows keep theirs, and new rows are numbered on
from the greatest so far.  Reports and exports that stored a key stay valid.

What a load costs depends on the new rows.  The two dimensions are rewritten,
as a peak wind or a latest year can rise.  The large tables only get a further
folder: more observations never change or remove a row of the metadata fact or
of its pairs with birth rows.

Each load is one release (``squall.sources.releases``), and a load of rows that
were already loaded changes nothing, so a run that stopped can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import dense_key
from squall.plans.build import write_warehouse
from squall.plans.warehouse import (
    LOCATION_COLUMNS,
    LOCATION_KEY,
    METADATA_COLUMNS,
    METADATA_KEY,
    SEVERITY_COLUMNS,
    SEVERITY_KEY,
    build_named_storms,
    build_storm_baby_names_fact,
    metadata_groups,
)
from squall.sources import replace_table
from squall.sources.releases import publish, released_table, releases, rows_digest

# Tables whose number of rows is the next free key.
_NUMBERED = ["storm_location_dim", "storm_severity_dim", "storm_metadata_fact", "storm_baby_names_fact"]


def start_warehouse(
    spark: SparkSession, root: str, states: DataFrame, name_lines: DataFrame, storm_obs: DataFrame
) -> None:
    """Write all tables as the first release under ``root``, unless there is one."""
    if releases(spark, root):
        return
    folder = f"load-1-{uuid.uuid4().hex}"
    written = write_warehouse(states, name_lines, storm_obs, f"{root}/{folder}")
    folders = {name: [f"{folder}/{name}"] for name in written}
    publish(spark, root, 1, rows_digest(storm_obs), folders, {name: written[name].count() for name in _NUMBERED})


def numbered_on(new: DataFrame, id_col: str, order: list[str], first: int) -> DataFrame:
    """``new`` with keys from ``first`` on, in the stated order."""
    return dense_key(new, id_col, order, unique=True).withColumn(id_col, F.col(id_col) + F.lit(first))


def _extended(known: DataFrame, groups: DataFrame, key: list[str], value: str, id_col: str, first: int) -> DataFrame:
    """A dimension with further groups: a known key keeps its id, and its value
    is the greater of both."""
    both = known.unionByName(groups.withColumn(id_col, F.lit(None).cast("bigint")))
    merged = both.groupBy(*key).agg(F.max(value).alias(value), F.max(id_col).alias(id_col))
    new = numbered_on(merged.where(F.col(id_col).isNull()).drop(id_col), id_col, key, first)
    return merged.where(F.col(id_col).isNotNull()).unionByName(new)


def add_observations(spark: SparkSession, root: str, storm_obs: DataFrame, batch: str | None = None) -> None:
    """Add storm observations to the warehouse under ``root`` as a new release.

    ``batch`` names the delivery; by default its rows do, in any order.  A batch
    that is already loaded is left out, so repeating a load changes nothing.
    """
    earlier = releases(spark, root)
    batch = batch or rows_digest(storm_obs)
    if batch in [r.batch for r in earlier]:
        return
    last, number = earlier[-1], len(earlier) + 1
    folder = f"load-{number}-{uuid.uuid4().hex}"

    def known(name: str) -> DataFrame:
        return released_table(spark, root, name)

    def written(df: DataFrame, name: str) -> DataFrame:
        return replace_table(df, f"{root}/{folder}/{name}")

    named = written(build_named_storms(storm_obs), "named_storms")
    places = named.where(F.col("storm_state_code").isNotNull()).groupBy(*LOCATION_KEY)
    location = written(
        _extended(
            known("storm_location_dim"),
            places.agg(F.max("storm_year").alias("storm_year")),
            LOCATION_KEY,
            "storm_year",
            "location_id",
            last.sizes["storm_location_dim"],
        ).select(*LOCATION_COLUMNS),
        "storm_location_dim",
    )
    winds = named.groupBy(*SEVERITY_KEY).agg(F.max("max_sustained_wind_kt").alias("max_sustained_wind_kt"))
    severity = written(
        _extended(
            known("storm_severity_dim"),
            winds,
            SEVERITY_KEY,
            "max_sustained_wind_kt",
            "severity_id",
            last.sizes["storm_severity_dim"],
        ).select(*SEVERITY_COLUMNS),
        "storm_severity_dim",
    )

    groups = metadata_groups(named, severity, location).withColumn("_known", F.lit(0))
    before = known("storm_metadata_fact").select(*METADATA_KEY, "category", F.lit(1).alias("_known"))
    merged = before.unionByName(groups).groupBy(*METADATA_KEY)
    new = merged.agg(F.max("category").alias("category"), F.max("_known").alias("_known")).where("_known = 0")
    metadata = written(
        numbered_on(new.drop("_known"), "storm_meta_id", METADATA_KEY, last.sizes["storm_metadata_fact"]).select(
            *METADATA_COLUMNS
        ),
        "storm_metadata_fact",
    )
    pairs = build_storm_baby_names_fact(known("baby_names_fact"), metadata)
    first = F.lit(last.sizes["storm_baby_names_fact"])
    pairs = written(pairs.withColumn("storm_baby_name_id", F.col("storm_baby_name_id") + first), "storm_baby_names_fact")

    folders = dict(last.folders)
    for name in ("storm_location_dim", "storm_severity_dim"):
        folders[name] = [f"{folder}/{name}"]
    for name in ("named_storms", "storm_metadata_fact", "storm_baby_names_fact"):
        folders[name] = [*folders[name], f"{folder}/{name}"]
    sizes = {
        "storm_location_dim": location.count(),
        "storm_severity_dim": severity.count(),
        "storm_metadata_fact": last.sizes["storm_metadata_fact"] + metadata.count(),
        "storm_baby_names_fact": last.sizes["storm_baby_names_fact"] + pairs.count(),
    }
    publish(spark, root, number, batch, folders, sizes)


def metadata_with_load(spark: SparkSession, root: str) -> DataFrame:
    """The storm metadata fact with ``load``, the number of the load that made
    each row.  Keys are given out in order, so a key tells its load."""
    sizes = [F.lit(r.sizes["storm_metadata_fact"]) for r in releases(spark, root)]
    earlier = F.size(F.filter(F.array(*sizes), lambda size: size <= F.col("storm_meta_id")))
    return released_table(spark, root, "storm_metadata_fact").select(*METADATA_COLUMNS, (earlier + 1).alias("load"))

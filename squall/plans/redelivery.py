"""Birth counts kept up to date with files that are delivered again.

A file delivered again replaces all that the earlier file of its name held.  Each load
stores the counts of its own files and notes which files it brought; of the loads that
brought a file, the last one counts.  The merged counts are then corrected: what the
replaced files had added is taken off, and what the new ones hold is added.  Files that
were not delivered again are not read.

Each load is one release (``squall.sources.releases``): readers see all of its files
or none, and a run that stopped can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import join_small
from squall.operators.sizing import dealt
from squall.plans.names import BIRTH_KEY, build_file_counts
from squall.sources import replace_table
from squall.sources.releases import publish, released_table, releases, rows_digest

_SUMS = ["births", "lines", "repeats", "files"]


def _replaced_counts(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """What the stored tables hold of ``files`` so far, by file."""
    known = released_table(spark, root, "deliveries")
    current = known.join(files, "file_name", "left_semi").groupBy("file_name").agg(F.max("load").alias("load"))
    return join_small(released_table(spark, root, "file_counts"), current, ["file_name", "load"], "left_semi")


def deliver_birth_files(spark: SparkSession, root: str, births: DataFrame, files: DataFrame | None = None) -> None:
    """Add delivered files to the birth counts under ``root``, or put them in place of
    earlier files of the same name.

    ``births`` holds the valid lines of the delivery with their ``file_name``.
    ``files`` lists the names of all its files; without it, a file that has no valid
    line isn't known to be delivered.  Repeating the last delivery changes nothing.
    """
    delivered = (births if files is None else files).select("file_name").distinct()
    lines = births.select("file_name", *BIRTH_KEY, "popularity")
    earlier = releases(spark, root)
    number = len(earlier) + 1
    folder = f"load-{number}-{uuid.uuid4().hex}"
    load = F.lit(number).alias("load")
    names = replace_table(delivered.select("file_name", load), f"{root}/{folder}/deliveries")
    lines = dealt(lines, "file_name", *BIRTH_KEY)
    new = replace_table(build_file_counts(lines).select("*", load), f"{root}/{folder}/file_counts")
    # The counts tell a repeated delivery, so its lines are read and parsed just once.
    batch = f"{rows_digest(names.drop('load'))}/{rows_digest(new.drop('load'))}"
    if earlier and earlier[-1].batch == batch:
        return

    def part(counts: DataFrame, sign: int) -> DataFrame:
        sums = [(F.lit(sign) * (F.lit(1) if c == "files" else F.col(c))).cast("long").alias(c) for c in _SUMS]
        return counts.select(*BIRTH_KEY, *sums, F.lit(None).cast("long").alias("births_before"))

    parts = part(new, 1)
    if earlier:
        before = released_table(spark, root, "birth_counts")
        parts = parts.unionByName(part(_replaced_counts(spark, root, names.select("file_name")), -1)).unionByName(
            before.withColumn("births_before", F.col("births"))
        )
    merged = dealt(parts, *BIRTH_KEY).groupBy(*BIRTH_KEY).agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.max("births_before").alias("births_before")
    )
    merged = replace_table(merged, f"{root}/{folder}/merged")
    replace_table(merged.where("files > 0").drop("births_before"), f"{root}/{folder}/birth_counts")
    after = F.when(F.col("files") > 0, F.col("births"))
    change = F.when(F.col("births_before").isNull(), "added").when(after.isNull(), "withdrawn").otherwise("changed")
    changes = merged.where(~after.eqNullSafe(F.col("births_before"))).select(
        *BIRTH_KEY, change.alias("change"), "births_before", after.alias("births_after")
    )
    replace_table(changes, f"{root}/{folder}/birth_changes")

    folders = {name: [f"{folder}/{name}"] for name in ("birth_counts", "birth_changes", "deliveries", "file_counts")}
    if earlier:
        for name in ("deliveries", "file_counts"):
            folders[name] = [*earlier[-1].folders[name], *folders[name]]
    publish(spark, root, number, batch, folders, {})


def birth_counts(spark: SparkSession, root: str) -> DataFrame:
    """Births per state, gender, year and name in the current files."""
    return released_table(spark, root, "birth_counts")


def birth_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every count that the last delivery added, changed or withdrew."""
    return released_table(spark, root, "birth_changes")

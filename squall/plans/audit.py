"""Checks of a written warehouse: repeated keys, and references that lead nowhere.

Every check first counts the rows of each value, so a value that many rows share
travels as one row, and only distinct values are compared between tables.

Keys that are whole numbers travel in blocks of 64 neighbours: one row says which of
them occur and how many rows have them.  Only the rows of blocks with a fault are then
looked at one by one, so the check of a sound table shuffles a small part of it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.operators import join_small
from squall.sources import read_table

# The key of each numbered table.
KEYS = {
    "state_ref": "state_id",
    "baby_names_fact": "baby_name_id",
    "storm_location_dim": "location_id",
    "storm_severity_dim": "severity_id",
    "storm_metadata_fact": "storm_meta_id",
    "storm_baby_names_fact": "storm_baby_name_id",
}

# Table and column that refer to a column of another table.
REFERENCES = [
    ("storm_metadata_fact", "severity_id", "storm_severity_dim", "severity_id"),
    ("storm_metadata_fact", "location_id", "storm_location_dim", "location_id"),
    ("storm_metadata_fact", "storm_state_code", "state_ref", "state_code"),
    ("baby_names_fact", "birth_state_code", "state_ref", "state_code"),
    ("storm_baby_names_fact", "baby_name_id", "baby_names_fact", "baby_name_id"),
    ("storm_baby_names_fact", "storm_meta_id", "storm_metadata_fact", "storm_meta_id"),
]


def _rows_by_value(table: DataFrame, column: str) -> DataFrame:
    return table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def _verdict(counted: DataFrame, fails, table: str, column: str, rule: str) -> DataFrame:
    """One row with the rows checked and those with a failing value."""
    zero = F.lit(0).cast("long")
    totals = counted.agg(
        F.coalesce(F.sum("rows"), zero).alias("checked"),
        F.coalesce(F.sum(F.when(fails, F.col("rows"))), zero).alias("failed"),
    )
    labels = [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule")]
    return totals.select(*labels, "checked", "failed")


def _numbered(table: DataFrame, column: str) -> bool:
    return isinstance(table.schema[column].dataType, T.IntegralType)


def _bit(column: str) -> Column:
    """The bit of a key in its block."""
    place = F.col(column).cast("long").bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _blocks(table: DataFrame, column: str) -> DataFrame:
    """``block, bits, rows``: which keys of each block occur, and in how many rows."""
    block = F.shiftright(F.col(column).cast("long"), 6).alias("block")
    return table.groupBy(block).agg(F.bit_or(_bit(column)).alias("bits"), F.count(F.lit(1)).alias("rows"))


def _in_blocks(table: DataFrame, column: str, blocks: DataFrame) -> DataFrame:
    """Rows whose key is in one of ``blocks``, with the columns of these."""
    keys = table.select(column)
    return join_small(keys, blocks, F.shiftright(F.col(column).cast("long"), 6).eqNullSafe(F.col("block")))


def _block_verdict(blocks: DataFrame, failed: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    """One row with the rows of all blocks and the sum of ``rows`` in ``failed``."""
    zero = F.lit(0).cast("long")
    checked = blocks.agg(F.coalesce(F.sum("rows"), zero).alias("checked"))
    labels = [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule")]
    both = checked.crossJoin(failed.agg(F.coalesce(F.sum("rows"), zero).alias("failed")))
    return both.select(*labels, "checked", "failed")


def check_unique(table: DataFrame, name: str, column: str) -> DataFrame:
    """Rows whose key is null or stands in more than one row."""
    if _numbered(table, column):
        blocks = _blocks(table, column)
        faulty = blocks.where(F.col("block").isNull() | (F.col("rows") > F.bit_count("bits"))).select("block")
        counted = _rows_by_value(_in_blocks(table, column, faulty), column)
        return _block_verdict(blocks, counted.where("value IS NULL OR rows > 1"), name, column, "unique")
    return _verdict(_rows_by_value(table, column), F.col("value").isNull() | (F.col("rows") > 1), name, column, "unique")


def check_reference(table: DataFrame, name: str, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Rows whose value is missing from the table it refers to.  Null and empty
    values refer to nothing and aren't checked."""
    if _numbered(table, column) and _numbered(target, target_column):
        blocks = _blocks(table.where(F.col(column).isNotNull()), column)
        known = _blocks(target.where(F.col(target_column).isNotNull()), target_column).select("block", F.col("bits").alias("known"))
        lost = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long"))))
        faulty = blocks.join(known, "block", "left").select("block", lost.alias("lost")).where("lost != 0")
        failed = _in_blocks(table, column, faulty).where(F.col("lost").bitwiseAND(_bit(column)) != 0)
        return _block_verdict(blocks, failed.select(F.lit(1).alias("rows")), name, column, "reference")
    counted = _rows_by_value(table.where(F.col(column).cast("string") != ""), column)
    known = target.select(F.col(target_column).alias("value")).distinct().withColumn("known", F.lit(True))
    return _verdict(counted.join(known, "value", "left"), F.col("known").isNull(), name, column, "reference")


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check of the warehouse tables, by name, with the rows checked and
    those that fail: ``table_name, column_name, rule, checked, failed``."""
    checks = [check_unique(tables[name], name, key) for name, key in KEYS.items()]
    checks += [check_reference(tables[t], t, c, tables[target], key) for t, c, target, key in REFERENCES]
    return reduce(DataFrame.unionAll, checks)


def audit_warehouse(spark: SparkSession, root: str, *, fmt: str = "parquet") -> DataFrame:
    """``audit_tables`` of a warehouse that ``build_warehouse`` wrote to ``root``."""
    return audit_tables({name: read_table(spark, f"{root.rstrip('/')}/{name}", fmt=fmt) for name in KEYS})

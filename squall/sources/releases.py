"""Tables that are published together.

A release lists, for each table of a warehouse, the folders that hold its
rows.  A load first writes all its rows to a folder of its own and then adds one
line to the list of releases, so readers see every table of a load or none of
them.  Folders of a load that stopped half way are never listed.  Earlier folders
stay until their owner removes them.  One load runs at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from squall.sources.sinks import read_table

# ``batch`` names the rows of the load, ``folders`` are relative to the root, and
# ``sizes`` holds the number of rows of each table with a dense key.
_SCHEMA = "number bigint, batch string, folders map<string, array<string>>, sizes map<string, bigint>"


def releases(spark: SparkSession, root: str) -> list[Row]:
    """All releases under ``root``, oldest first; one short row per load."""
    try:
        return read_table(spark, f"{root}/releases", schema=_SCHEMA).orderBy("number").collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def publish(
    spark: SparkSession, root: str, number: int, batch: str, folders: dict[str, list[str]], sizes: dict[str, int]
) -> None:
    """List a load whose tables are all written."""
    row = spark.createDataFrame([(number, batch, folders, sizes)], _SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root}/releases")


def released_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the newest release."""
    newest = releases(spark, root)[-1]
    return spark.read.parquet(*[f"{root}/{folder}" for folder in newest.folders[name]])


def rows_digest(df: DataFrame) -> str:
    """A name for the rows of ``df`` that does not depend on their order."""
    each = F.xxhash64(*df.columns).cast("decimal(38,0)")
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(each), F.lit(0).cast("decimal(38,0)"))).first()
    return f"{rows}-{total}"

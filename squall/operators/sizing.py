"""Tasks that hold no more rows on a larger input.

Spark shuffles to a fixed number of tasks and packs small columns into one scan
task by the million rows, so the rows of a task, and the memory to sort or group
them, grow with the input.  Large inputs are dealt to more tasks instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000
# Up to so many rows, Spark's own numbers do.
FEW_ROWS = 4_000_000


def tasks_for(rows: int) -> int | None:
    """The number of tasks for so many rows; None leaves it to Spark."""
    if rows <= FEW_ROWS:
        return None
    return -(-rows // ROWS_PER_TASK)


def dealt(df: DataFrame, *keys: Column | str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, and tasks of bounded size if it has many rows.

    A ``groupBy`` on these keys, or on more columns, needs no further shuffle.  Rows are
    not combined before they are sent, so no key should have a large share of them."""
    tasks = tasks_for(df.count())
    if tasks is None:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, usual), *keys)

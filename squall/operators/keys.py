"""Dense, repeatable surrogate keys.

A warehouse key numbers rows 0 to n-1 in a stated total order.  The usual
idiom, ``row_number()`` over an unpartitioned window, sends every row through
one task.  ``dense_key`` keeps the work spread out:

1. Range-partition the rows on the order (Spark samples the keys to pick
   balanced boundaries) and sort each partition.  When the order is not
   unique, a per-row id is added as a last sort key, so even one value held
   by a third of all rows is split across tasks.  The id should be fixed at
   the scan (``tiebreak``); if none is given, one is taken where the input
   is, which is stable when the input is a file scan.
2. Tag each sorted row with ``monotonically_increasing_id()``, which encodes
   the partition index in its upper bits and the position within the
   partition in its lower 33 bits, and pin the result as a Parquet table in
   the shared checkpoint folder, so a lost executor cannot renumber rows.
   Parquet keeps the pinned copy columnar: counting reads one column.
3. Count rows per partition (one row per partition), turn the counts into
   running offsets, broadcast them (their size is bounded by the partition
   count) and add each row's offset to its position.

Rows equal in every order column are interchangeable, so the keys are the
same on every run over the same input, at any partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.sources.workspace import work_dir

_POS = "_squall_pos"
_TIE = "_squall_tie"
_PART = "_squall_part"
_OFFSET = "_squall_offset"
_POSITION_BITS = 33


def _order_column(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def dense_key(
    df: DataFrame,
    name: str,
    order: Sequence[Column | str],
    *,
    unique: bool = False,
    tiebreak: str | None = None,
    num_partitions: int | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Add ``name``: 0 to n-1 in ascending ``order``, NULLs first.

    Set ``unique=True`` when no two rows share all order values (for example
    after grouping on them); this skips the tie-breaking column.  Otherwise
    ``tiebreak`` names a unique per-row id fixed at the input scan (it is
    dropped from the result).  The sorted
    rows are pinned under ``stage_dir`` (by default a fresh folder under
    ``spark.checkpoint.dir``), so the result is cheap to reuse.
    """
    spark = df.sparkSession
    keys = [_order_column(c) for c in order]
    staged = df
    if not unique:
        tie = F.col(tiebreak) if tiebreak else F.monotonically_increasing_id()
        staged = staged.withColumn(_TIE, tie)
        if tiebreak:
            staged = staged.drop(tiebreak)
        keys.append(F.col(_TIE).asc())
    parts = [num_partitions] if num_partitions else []
    staged = (
        staged.repartitionByRange(*parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    if not unique:
        staged = staged.drop(_TIE)
    pinned = stage_dir or work_dir(spark, f"dense-key-{name}")
    staged.write.mode("overwrite").parquet(pinned)
    staged = spark.read.schema(staged.schema).parquet(pinned)

    part = F.shiftrightunsigned(F.col(_POS), _POSITION_BITS)
    sizes = staged.groupBy(part.alias(_PART)).count()
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET)
    )
    local = F.col(_POS).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    keyed = staged.join(F.broadcast(offsets), part == F.col(_PART), "inner")
    return keyed.withColumn(name, F.col(_OFFSET) + local).drop(_POS, _PART, _OFFSET)


def total_before(df: DataFrame, size: str, order: str, name: str, span: int = 100_000) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows with a smaller ``order``.

    ``order`` holds distinct whole numbers from 0, such as a dense key.  Rows
    are summed per range of ``span`` numbers; only those range totals, one row
    per range, are summed up in one place.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order) / span))
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(size).alias("_total"))
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(starts, "_range")
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(size).over(within), F.lit(0)))
        .drop("_range", "_start")
    )

"""Shards that all have the mixture of the whole.

Rows are shuffled by a seeded hash and ranked within their source.  The rank
as a fraction of the source's size spreads each source evenly from 0 to 1,
so sorting all rows by that fraction interleaves the sources in proportion,
and every run of the result has the mixture of the whole.  The runs are cut
so that row counts differ by one at most.

Both rankings number rows by a range sort, so a source that holds a third of
all rows is spread over tasks like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.operators.keys import dense_key
from squall.sources.workspace import ensure_checkpoint_dir


def interleave(
    rows: DataFrame, shards: int, source: Column | str, row_key: Sequence[Column | str], *, seed: int = 17
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, gapless within
    its shard) to ``rows``.

    ``row_key`` tells rows apart and decides the shuffle with ``seed``; rows
    that share it are interchangeable.  A null source is a source of its own.
    An empty table gives an empty result; with fewer rows than shards, some
    shards stay empty."""
    ensure_checkpoint_dir(rows.sparkSession)
    names = rows.columns
    source = F.col(source) if isinstance(source, str) else source
    own = F.struct("*").alias("row")
    pinned = rows.select(own, source.alias("source"), F.xxhash64(F.lit(seed), *row_key).alias("shuffled")).checkpoint()
    ranked = dense_key(pinned, "rank", ["source", "shuffled"])
    sources = ranked.groupBy("source").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    sources = sources.withColumnRenamed("source", "of_source")
    spread = ranked.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "row", "source", ((F.col("rank") - F.col("first") + 0.5) / F.col("size")).alias("fraction")
    )
    placed = dense_key(spread, "position", ["fraction", "source"])
    total = pinned.count()
    return placed.select(
        *[F.col("row")[name].alias(name) for name in names],
        F.expr(f"int(position * {shards} div {max(total, 1)})").alias("shard"),
        "position",
    ).select(
        *names,
        "shard",
        F.expr(f"position - (bigint(shard) * {total} + {shards - 1}) div {shards}").alias("slot"),
    )

"""Searches of a set of query vectors among all vectors of a table.

Vectors are dealt at random to blocks of a fixed number of rows, and so are queries.
Every block of vectors meets every block of queries in a task of its own, which sends
on the best rows for each query only.  Tasks thus have the same size at any number of
rows, and no common vector, label or query makes one larger; their number grows with
the product of both sides, as any exact search asks for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 16384
_MOST_PARTITIONS = 20_000


def whole_vectors(rows: DataFrame, vector_col: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number, so that sums
    of products are exact in any order.  Null for a vector that is null or has a
    component that is null, infinite or not a number."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as the rows of a matrix.  A shorter vector goes on with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = np.diff(vectors.offsets.to_numpy())
    made = np.zeros((len(size), int(size.max(initial=0))))
    made[np.arange(made.shape[1]) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return made


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def packed(data: np.ndarray) -> pa.Array:
    """A matrix in a single cell of a table."""
    return pa.array([np.ascontiguousarray(data, "<f8").tobytes()], pa.binary())


def unpacked(table: pa.Table, column: str, rows: int) -> np.ndarray:
    data = np.frombuffer(table.column(column)[0].as_py(), "<f8")
    return data.reshape(rows, -1) if rows else data.reshape(0, 0)


def in_blocks(rows: DataFrame, size: int, pack: Callable[[pa.Table], dict[str, pa.Array]], schema: str) -> tuple[DataFrame, int]:
    """``rows`` in blocks of about ``size``, each packed into one row with its
    number ``block``; and the number of blocks.  Equal rows are spread, too.  Rows are
    dealt by their place, so they come from a scan, which a retried task reads alike."""
    count = max(1, -(-rows.count() // size))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(count)))

    def run(table: pa.Table) -> pa.Table:
        return pa.table({"block": pa.array([table.column("block")[0].as_py()], pa.int64()), **pack(table)})

    return dealt.groupBy("block").applyInArrow(run, f"block bigint, {schema}"), count


def every_pair(
    blocks: tuple[DataFrame, int],
    queries: tuple[DataFrame, int],
    run: Callable[[pa.Table, pa.Table], list[tuple[np.ndarray, ...]]],
    schema: str,
) -> DataFrame:
    """Give ``run`` each block of vectors with each block of queries.  It returns
    rows as tuples of one array per column."""
    cells = blocks[1] * queries[1]
    partitions = min(3 * cells, _MOST_PARTITIONS)

    def met(side: DataFrame, others: int, cell: Callable[[Column], Column]):
        spread = side.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(others - 1)), cell)))
        return spread.repartition(partitions, "cell").groupBy("cell")

    left = met(blocks[0], queries[1], lambda other: F.col("block") * F.lit(queries[1]) + other)
    right = met(queries[0], blocks[1], lambda other: other * F.lit(queries[1]) + F.col("block"))
    fields = [x.split(" ") for x in schema.split(", ")]
    kinds = {"bigint": pa.int64(), "double": pa.float64()}

    def found(one: pa.Table, other: pa.Table) -> pa.Table:
        # A block that got no row by chance has nothing to meet.
        parts = run(one, other) if one.num_rows and other.num_rows else []
        columns = [np.concatenate(x) for x in zip(*parts)] or [np.zeros(0)] * len(fields)
        return pa.table({name: pa.array(x.astype(kinds[kind].to_pandas_dtype())) for (name, kind), x in zip(fields, columns)})

    return left.cogroup(right).applyInArrow(found, schema)


def first_ranks(found: DataFrame, group: list[str], score: str, id_col: str, most: int) -> DataFrame:
    """Add ``rank`` and keep the ``most`` rows of each group with the highest scores,
    equal ones in the order of their ids."""
    best = Window.partitionBy(*group).orderBy(F.col(score).desc(), id_col)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)

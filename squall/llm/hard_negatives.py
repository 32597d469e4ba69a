"""Hard negatives for contrastive training.

An anchor's positives are the rows of its own label with the highest scores (inner
products).  Its hard negatives are rows of other labels that score nearly as high as a
positive, but not higher, as those may well be unlabelled positives.

Rows are found by a threshold join over inverted lists, one list of rows for each
dimension.  With a threshold, much of the lists isn't needed: as long as the norm of a
row's first dimensions is so small that they can't reach the threshold with the longest
query, they are left out, and so are whole short rows.  A query adds up partial scores
from the last dimension on and drops a row as soon as the norms of what is left can't
lift it to the threshold.  What remains is scored exactly.  Queries of a block go
through the lists together, and a row is dropped when none of them needs it.

The threshold starts high and is lowered until each window, the scores that may go with
one positive, has as many rows as asked for or has been searched down to its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.vector_blocks import (
    QUERIES_PER_BLOCK,
    VECTORS_PER_BLOCK,
    every_pair,
    first_ranks,
    in_blocks,
    matrix,
    packed,
    same_width,
    unpacked,
    whole_vectors,
)
from squall.sources.workspace import work_dir

# Thresholds as shares of the highest score that the norms allow; -1 lets all rows in.
LEVELS = [0.6, 0.4, 0.25, 0.12, 0.0, -1.0]
_STEP = 32  # dimensions added up between two looks at the bounds
_TOGETHER = 64  # queries


class DimensionLists:
    """Inverted lists for scores of at least ``level`` times the norms' product."""

    def __init__(self, vectors: np.ndarray, before: np.ndarray, least: float) -> None:
        left_out = (before[:, 1:] < least * (1 - 1e-9)).sum(axis=1)
        self.rows = np.argsort(left_out, kind="stable")
        self.left_out = left_out[self.rows]
        # The rows in the list of a dimension are the first ones in this order.
        self.listed = np.searchsorted(self.left_out, np.arange(vectors.shape[1]), side="right")
        self.vectors = vectors[self.rows]
        self.values = np.where(np.arange(vectors.shape[1])[:, None] < self.left_out, 0, self.vectors.T)
        self.before = before[self.rows]

    def search(self, queries: np.ndarray, before: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query, row and score of all pairs that reach the query's threshold."""
        size = queries.shape[1]
        live = np.arange(self.listed[-1] if size else len(self.rows))
        partial = np.zeros((len(queries), len(live)))
        least = (thresholds - 1e-9 * (1 + np.abs(thresholds)))[:, None]
        for high in range(size, 0, -_STEP):
            low = max(0, high - _STEP)
            some = live[: np.searchsorted(live, self.listed[high - 1])]
            partial[:, : len(some)] += queries[:, low:high] @ self.values[low:high, some]
            rest = np.maximum(self.left_out[live], low)
            keep = (partial + before[:, rest] * self.before[live, rest] >= least).any(axis=0)
            live, partial = live[keep], partial[:, keep]
        score = queries @ self.vectors[live].T
        query, at = np.nonzero(score >= thresholds[:, None])
        return query, self.rows[live[at]], score[query, at]


class ThresholdJoin:
    """Searches of a block of vectors at falling thresholds."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, self.before = vectors, norms_before(vectors)
        self.longest = float(self.before[:, -1].max(initial=0))
        self.lists: dict[float, DimensionLists] = {}

    def at_level(self, level: float, queries: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, ...]:
        """The threshold of each query at a level, though none under ``lowest``, and
        what ``DimensionLists.search`` finds."""
        if level not in self.lists:
            self.lists[level] = DimensionLists(self.vectors, self.before, level * self.longest)
        before = norms_before(queries)
        thresholds = level * before[:, -1] * self.longest if level >= 0 else np.full(len(queries), -np.inf)
        # A zero vector scores 0 with all rows, also with those that a level leaves out.
        thresholds = np.where((before[:, -1] == 0) & (level > 0), np.inf, np.maximum(thresholds, lowest))
        return thresholds, *self.lists[level].search(queries, before, thresholds)


def norms_before(vectors: np.ndarray) -> np.ndarray:
    """The norm of the first 0, 1, 2, ... components of each vector."""
    return np.sqrt(np.cumsum(np.pad(np.square(vectors), ((0, 0), (1, 0))), axis=1))


def _best(group: np.ndarray, ids: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` of each group: high scores, then small ids."""
    order = np.lexsort((ids, -score, group))
    begin = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - begin < most]


def _batches(size: int) -> Iterator[np.ndarray]:
    return (np.arange(i, min(i + _TOGETHER, size)) for i in range(0, size, _TOGETHER))


def _pack(table: pa.Table) -> dict[str, pa.Array]:
    columns = {x: pa.array([table.column(x).to_numpy().astype("<i8").tobytes()], pa.binary()) for x in ("id", "label")}
    windows = {"windows": packed(matrix(table.column("windows")))} if "windows" in table.column_names else {}
    return columns | {"vectors": packed(matrix(table.column("vector")))} | windows


_PACKED = "id binary, label binary, vectors binary"


def _sides(block: pa.Table, asked: pa.Table) -> tuple[np.ndarray, ...]:
    ids, label, asking, own = (np.frombuffer(x.column(c)[0].as_py(), "<i8") for x in (block, asked) for c in ("id", "label"))
    return ids, label, asking, own, *same_width(unpacked(block, "vectors", len(ids)), unpacked(asked, "vectors", len(asking)))


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    *,
    scale: int,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of each row that the condition ``anchors`` holds for.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for each of the anchor's first ``positives`` rows of the same
    label, the first ``negatives`` rows of other labels whose score is between
    ``least_percent`` of the positive's and the positive's own.  Higher scores come
    first, equal ones in the order of ids; if there are fewer, all are returned.

    Components count as in ``whole_vectors``; rows without an id, a label or a usable
    vector take no part, and a shorter vector goes on with zeros.  A row is no partner of
    rows with its own id.  A row that stands twice can be chosen twice, and is an anchor
    once: with differing vectors or labels, the greatest one is."""
    usable = rows.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"),
        whole_vectors(rows, vector_col, scale).alias("vector"),
        anchors.alias("asks"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    blocks = in_blocks(usable.drop("asks"), VECTORS_PER_BLOCK, _pack, _PACKED)
    once = usable.where("asks").groupBy("id").agg(F.max(F.struct("vector", "label")).alias("row")).select("id", "row.*")

    def like(block: pa.Table, asked: pa.Table) -> list[tuple[np.ndarray, ...]]:
        ids, label, asking, own, vectors, queries = _sides(block, asked)
        join, found = ThresholdJoin(vectors), []
        for active in _batches(len(asking)):
            for level in LEVELS:
                thresholds, query, at, score = join.at_level(level, queries[active], np.full(len(active), -np.inf))
                partner = (label[at] == own[active[query]]) & (ids[at] != asking[active[query]])
                filled = np.bincount(query[partner], minlength=len(active)) >= positives
                done = filled | (thresholds == -np.inf)
                use = np.flatnonzero(partner & done[query])
                use = use[_best(query[use], ids[at[use]], score[use], positives)]
                found.append((asking[active[query[use]]], ids[at[use]], score[use]))
                active = active[~done]
                if not len(active):
                    break
        return found

    path = work_dir(rows.sparkSession, "positives")
    found = every_pair(blocks, in_blocks(once, QUERIES_PER_BLOCK, _pack, _PACKED), like, "anchor_id bigint, positive_id bigint, positive_score double")
    first_ranks(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").write.parquet(path)
    chosen = rows.sparkSession.read.parquet(path)

    def unlike(block: pa.Table, asked: pa.Table) -> list[tuple[np.ndarray, ...]]:
        ids, label, asking, own, vectors, queries = _sides(block, asked)
        join, found = ThresholdJoin(vectors), []
        # Windows are filled up with -1; below zero, none holds a score.
        tops = unpacked(asked, "windows", len(asking))
        missing = tops >= 0
        for active in _batches(len(asking)):
            for level in LEVELS:
                active = active[missing[active].any(axis=1)]
                if not len(active):
                    break
                ends = np.where(missing[active], least_percent * tops[active] / 100, np.inf)
                thresholds, query, at, score = join.at_level(level, queries[active], ends.min(axis=1))
                other = np.flatnonzero(label[at] != own[active[query]])
                query, at, score = query[other], at[other], score[other]
                for window in range(tops.shape[1]):
                    top = tops[active, window]
                    inside = missing[active, window][query] & (100 * score >= least_percent * top[query]) & (score <= top[query])
                    filled = np.bincount(query[inside], minlength=len(active)) >= negatives
                    done = missing[active, window] & (filled | (thresholds <= ends[:, window]))
                    use = np.flatnonzero(inside & done[query])
                    use = use[_best(query[use], ids[at[use]], score[use], negatives)]
                    found.append((asking[active[query[use]]], top[query[use]], ids[at[use]], score[use]))
                    missing[active[done], window] = False
        return found

    windows = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    padded = F.concat("scores", F.array_repeat(F.lit(-1.0), F.lit(positives) - F.size("scores")))
    asked = in_blocks(once.join(windows, "id").withColumn("windows", padded).drop("scores"), QUERIES_PER_BLOCK, _pack, f"{_PACKED}, windows binary")
    near = every_pair(blocks, asked, unlike, "anchor_id bigint, positive_score double, negative_id bigint, negative_score double")
    ranked = first_ranks(near, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return chosen.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        F.col("positive_score").cast("bigint").alias("positive_score"),
        F.col("negative_score").cast("bigint").alias("negative_score"),
    )

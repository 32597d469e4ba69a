"""Exact search for the vectors with the highest inner products, in M-trees.

Every block of vectors is a tree of balls.  A page of the tree holds its centre, a
radius that covers all below it, and the distance to the centre of the page above.
A query keeps the pages it has seen by the least distance that anything in them can
have and always opens the nearest one, until no page can hold a better vector than
those found.  By the triangle inequality, the stored distances rule out many pages and
vectors before their own distance to the query is worked out.

Inner products aren't distances.  One more component, sqrt(longest^2 - |x|^2), gives
all vectors of a tree the same length; a query has a zero there.  Then the distance
falls as the inner product rises, and the nearest vectors have the highest scores.
"""

from __future__ import annotations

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
    unpacked,
    whole_vectors,
)

PAGE = 256
FANOUT = 16
_NO_ID = np.iinfo(np.int64).max


class MetricTree:
    """Pages in one table, parents before children, and vectors in page order.

    ``pages`` has for each page: radius, distance to the centre above, its range of
    vectors and its range of child pages (empty for a leaf)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, to_centre: np.ndarray, centres: np.ndarray, pages: np.ndarray) -> None:
        self.ids, self.vectors, self.to_centre, self.centres = ids, vectors, to_centre, centres
        self.radius, self.to_parent = pages[:, 0], pages[:, 1]
        self.range, self.children = pages[:, 2:4].astype(int), pages[:, 4:6].astype(int)
        self.longest = float(np.square(vectors).sum(axis=1).max(initial=0))

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, seed: int = 7) -> MetricTree:
        rng = np.random.default_rng(seed)
        squares = np.square(vectors).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)])

        def distances(rows: np.ndarray, centre: int) -> np.ndarray:
            return np.sqrt(np.square(points[rows] - points[centre]).sum(axis=1))

        order, to_centre = np.arange(len(ids)), distances(np.arange(len(ids)), 0)
        centre, pages = [0], [[to_centre.max(initial=0), 0.0, 0, len(ids), 0, 0]]
        for page in _growing(pages):
            first, last = pages[page][2:4]
            if last - first <= PAGE:
                continue
            own = order[first:last]
            chosen = rng.choice(own, min(FANOUT, -(-len(own) // PAGE) + 1), replace=False)
            away = np.stack([distances(own, c) for c in chosen])
            part = away.argmin(axis=0)
            if (part == part[0]).all():  # equal vectors, which no centre tells apart
                part = np.arange(len(own)) % len(chosen)
            by_part = np.argsort(part, kind="stable")
            order[first:last], to_centre[first:last] = own[by_part], away[part, np.arange(len(own))][by_part]
            pages[page][4] = len(pages)
            for k, size in enumerate(np.bincount(part, minlength=len(chosen))):
                if size:
                    radius = to_centre[first : first + size].max()
                    pages.append([radius, float(distances(np.array([chosen[k]]), centre[page])[0]), first, first + size, 0, 0])
                    centre.append(int(chosen[k]))
                    first += size
            pages[page][5] = len(pages)
        return MetricTree(ids[order], vectors[order], to_centre, vectors[centre], np.array(pages, float))

    def best(self, ids: np.ndarray, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``most`` vectors for each query, leaving out
        rows with the query's own id.  Missing ones have a score of minus infinity.

        All queries search side by side; those that open the same page share the
        work on it."""
        squares = np.square(queries).sum(axis=1) + self.longest
        # Room for rounding: a page that may just reach is opened.
        slack = 1e-6 * np.sqrt(squares)
        score, found = np.full((len(ids), most), -np.inf), np.full((len(ids), most), _NO_ID)
        reach = np.full(len(ids), np.inf)
        nearest = np.full((len(ids), len(self.radius)), np.inf)
        away = np.zeros_like(nearest)

        def see(asking: np.ndarray, pages: np.ndarray, least: np.ndarray) -> None:
            at = np.ix_(asking, pages)
            away[at] = np.sqrt(np.maximum(squares[asking, None] - 2 * queries[asking] @ self.centres[pages].T, 0))
            nearest[at] = np.where(least <= reach[asking, None], np.maximum(away[at] - self.radius[pages], 0), np.inf)

        see(np.arange(len(ids)), np.array([0]), np.zeros((len(ids), 1)))
        while True:
            page = nearest.argmin(axis=1)
            least = nearest[np.arange(len(ids)), page]
            open_now = np.flatnonzero((least <= reach) & (least < np.inf))
            if not len(open_now):
                return score, found
            open_now = open_now[np.argsort(page[open_now], kind="stable")]
            for asking in np.split(open_now, np.flatnonzero(np.diff(page[open_now])) + 1):
                own = page[asking[0]]
                nearest[asking, own] = np.inf
                (first, last), (child, until) = self.range[own], self.children[own]
                if child < until:
                    gap = np.abs(away[asking, own][:, None] - self.to_parent[child:until]) - self.radius[child:until]
                    some = np.flatnonzero((gap <= reach[asking, None]).any(axis=0))
                    if len(some):
                        see(asking, child + some, gap[:, some])
                    continue
                gap = np.abs(away[asking, own][:, None] - self.to_centre[first:last])
                some = first + np.flatnonzero((gap <= reach[asking, None]).any(axis=0))
                made = queries[asking] @ self.vectors[some].T
                made[self.ids[some] == ids[asking][:, None]] = -np.inf
                better = np.flatnonzero((made >= score[asking, -1:]).any(axis=1))
                own, made = asking[better], made[better]
                both = np.hstack([score[own], made])
                names = np.hstack([found[own], np.broadcast_to(self.ids[some], made.shape)])
                first_ones = np.lexsort((names, -both), axis=-1)[:, :most]
                score[own] = np.take_along_axis(both, first_ones, axis=1)
                found[own] = np.take_along_axis(names, first_ones, axis=1)
                reach[own] = np.sqrt(np.maximum(squares[own] - 2 * score[own, -1], 0)) + slack[own]


def _growing(items: list):
    """The numbers of all items, those added on the way included."""
    at = 0
    while at < len(items):
        yield at
        at += 1


def nearest_vectors(
    rows: DataFrame, queries: Column, most: int, *, scale: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``most`` rows with the highest inner products for each row that the
    condition ``queries`` holds for: ``query_id, rank, id, score``, equal scores in the
    order of ids.

    Components count as in ``whole_vectors``; rows without a usable vector or an id take
    no part, and a shorter vector goes on with zeros.  A row never finds rows of its own
    id.  A row that stands twice is found twice, and asks once: with differing vectors,
    the greatest one does.  A query with fewer partners gets all of them."""
    usable = rows.select(F.col(id_col).cast("bigint").alias("id"), whole_vectors(rows, vector_col, scale).alias("vector"), queries.alias("asks"))
    usable = usable.where(F.col("id").isNotNull() & F.col("vector").isNotNull())

    def grow(table: pa.Table) -> dict[str, pa.Array]:
        tree = MetricTree.build(table.column("id").to_numpy(), matrix(table.column("vector")))
        pages = np.column_stack([tree.radius, tree.to_parent, tree.range, tree.children])
        return {
            "ids": pa.array([tree.ids.astype("<i8").tobytes()], pa.binary()),
            "vectors": packed(tree.vectors),
            "to_centre": packed(tree.to_centre),
            "centres": packed(tree.centres),
            "pages": packed(pages),
        }

    def ask(table: pa.Table) -> dict[str, pa.Array]:
        ids = table.column("id").to_numpy().astype("<i8").tobytes()
        return {"ids": pa.array([ids], pa.binary()), "vectors": packed(matrix(table.column("vector")))}

    def search(block: pa.Table, asked: pa.Table) -> list[tuple[np.ndarray, ...]]:
        ids, asking = (np.frombuffer(x.column("ids")[0].as_py(), "<i8") for x in (block, asked))
        vectors, wanted = unpacked(block, "vectors", len(ids)), unpacked(asked, "vectors", len(asking))
        pages = np.frombuffer(block.column("pages")[0].as_py(), "<f8").reshape(-1, 6)
        centres = unpacked(block, "centres", len(pages))
        width = max(vectors.shape[1], wanted.shape[1])
        vectors, wanted, centres = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, wanted, centres))
        tree = MetricTree(ids, vectors, unpacked(block, "to_centre", 1)[0], centres, pages)
        score, found = tree.best(asking, wanted, most)
        held = score > -np.inf
        return [(np.repeat(asking, held.sum(axis=1)), found[held], score[held])]

    trees = in_blocks(usable.drop("asks"), VECTORS_PER_BLOCK, grow, "ids binary, vectors binary, to_centre binary, centres binary, pages binary")
    once = usable.where("asks").groupBy("id").agg(F.max("vector").alias("vector"))
    asked = in_blocks(once, QUERIES_PER_BLOCK, ask, "ids binary, vectors binary")
    found = every_pair(trees, asked, search, "query_id bigint, id bigint, score double")
    ranked = first_ranks(found, ["query_id"], "score", "id", most)
    return ranked.select("query_id", "rank", "id", F.col("score").cast("bigint").alias("score"))

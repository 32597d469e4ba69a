"""Positions in outlines, compared with a plain count of crossings."""

from __future__ import annotations

import random

from squall.plans.outlines import locate

OUTLINES = "state_code string, corners array<struct<longitude: double, latitude: double>>"


def inside(x: float, y: float, corners: list[tuple[float, float]]) -> bool:
    hits = 0
    for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            hits += 1
    return hits % 2 == 1


def test_positions_in_any_shape(spark):
    rng = random.Random(5)
    star = [(rng.uniform(1, 9) * a, rng.uniform(1, 9) * b) for a, b in [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1)]]
    small = [(20.2, 0.2), (20.4, 0.2), (20.4, 0.4), (20.2, 0.4)]
    edge = [(170.0, -89.5), (180.0, -89.5), (180.0, 89.5), (170.0, 89.5)]
    parts = [("S", star), ("T", small), ("S", edge), ("N", []), ("N", None)]
    points = [(rng.uniform(-10, 10), rng.uniform(-10, 10)) for _ in range(400)]
    points += [(20.3, 0.3), (20.5, 0.3), (179.9, 0.0), (-179.9, 0.0), (175.0, 89.9), (0.0, 90.0)]
    rows = [(k, y, x) for k, (x, y) in enumerate(points)] + [(-1, None, 1.0)]
    positions = spark.createDataFrame(rows, "id int, latitude double, longitude double")
    got = {r["id"]: r.state_code for r in locate(positions, spark.createDataFrame(parts, OUTLINES)).collect()}
    expected = {k: next((s for s, part in parts if part and inside(x, y, part)), None) for k, (x, y) in enumerate(points)}
    assert got == expected | {-1: None}
    assert {"S", "T", None} == set(got.values())

"""Birth-name files delivered again, on rows made up for the test."""

from __future__ import annotations

import pytest

from squall.plans import redelivery
from squall.plans.names import BIRTH_KEY, build_birth_counts
from squall.plans.redelivery import birth_changes, birth_counts, deliver_birth_files
from tests.helpers import rows_of_spark

SCHEMA = "file_name string, birth_state_code string, gender string, birth_year int, birth_name string, popularity int"


def births(spark, *rows):
    return spark.createDataFrame([(f, s, "F", 2000, name, n) for f, s, name, n in rows], SCHEMA)


def counts(df):
    return sorted(rows_of_spark(df.select(*BIRTH_KEY, "births", "lines", "repeats", "files")))


def changes(spark, root):
    return sorted((r.birth_name, r.change, r.births_before, r.births_after) for r in birth_changes(spark, root).collect())


def test_files_replace_earlier_ones(spark, tmp_path):
    root = str(tmp_path)
    first = births(spark, ("a", "AA", "ana", 5), ("a", "AA", "ana", 5), ("a", "AA", "eve", 7), ("b", "AA", "ana", 2), ("c", "CC", "zoe", 9))
    deliver_birth_files(spark, root, first)
    assert counts(birth_counts(spark, root)) == counts(build_birth_counts(first))
    assert changes(spark, root) == [("ana", "added", None, 7), ("eve", "added", None, 7), ("zoe", "added", None, 9)]

    # File c comes without lines, and file d is new.
    second = births(spark, ("a", "AA", "ana", 6), ("d", "AA", "eve", 7), ("d", "DD", "ida", 1))
    files = spark.createDataFrame([("a",), ("c",), ("d",)], "file_name string")
    for _ in range(2):
        deliver_birth_files(spark, root, second, files)
        current = second.union(first.where("file_name = 'b'"))
        assert counts(birth_counts(spark, root)) == counts(build_birth_counts(current))
        assert changes(spark, root) == [("ana", "changed", 7, 8), ("ida", "added", None, 1), ("zoe", "withdrawn", 9, None)]

    # An earlier delivery can come back.
    deliver_birth_files(spark, root, first)
    back = first.union(second.where("file_name = 'd'"))
    assert counts(birth_counts(spark, root)) == counts(build_birth_counts(back))


def test_a_stopped_delivery_leaves_no_trace(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    first, second = births(spark, ("a", "AA", "ana", 5)), births(spark, ("a", "AA", "ana", 6))
    deliver_birth_files(spark, root, first)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(redelivery, "publish", stop)
        with pytest.raises(RuntimeError):
            deliver_birth_files(spark, root, second)
    assert counts(birth_counts(spark, root)) == counts(build_birth_counts(first))
    deliver_birth_files(spark, root, second)
    assert changes(spark, root) == [("ana", "changed", 5, 6)]

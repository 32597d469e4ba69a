"""The warehouse build: reruns, foreign keys, the pairing law and the
year layout."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from squall.plans.build import WAREHOUSE_TABLES, build_warehouse, export_by_year, read_year
from squall.plans.warehouse import build_baby_names_fact
from squall.sources import read_name_lines, read_table, table_path
from tests.conftest import sf_dir
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module")
def landed():
    return sf_dir("odd")


@pytest.fixture(scope="module")
def built(spark, landed):
    out = tempfile.mkdtemp(prefix="squall-wh-")
    paths = [table_path(landed, n) for n in ("states", "name_lines", "storm_obs")]
    first = {r.table_name: r.row_count for r in build_warehouse(spark, *paths, out).collect()}
    snapshot = {n: sorted(rows_of_spark(read_table(spark, os.path.join(out, n))), key=repr) for n in WAREHOUSE_TABLES}
    second = {r.table_name: r.row_count for r in build_warehouse(spark, *paths, out).collect()}
    return out, first, second, snapshot


def t(spark, out, name):
    return read_table(spark, os.path.join(out, name))


def test_rerun_is_identical(spark, built):
    out, first, second, snapshot = built
    assert first == second
    for n in WAREHOUSE_TABLES:
        assert sorted(rows_of_spark(t(spark, out, n)), key=repr) == snapshot[n], n


def test_keys_are_dense(spark, built):
    out, *_ = built
    for name, key in [
        ("state_ref", "state_id"),
        ("baby_names_fact", "baby_name_id"),
        ("storm_location_dim", "location_id"),
        ("storm_severity_dim", "severity_id"),
        ("storm_metadata_fact", "storm_meta_id"),
        ("storm_baby_names_fact", "storm_baby_name_id"),
    ]:
        df = t(spark, out, name)
        stats = df.agg(F.min(key), F.max(key), F.countDistinct(key), F.count(F.lit(1))).first()
        assert tuple(stats) == (0, stats[3] - 1, stats[3], stats[3]), name


def test_foreign_keys_resolve(spark, built):
    out, *_ = built
    meta = t(spark, out, "storm_metadata_fact")
    for dim, key in [("storm_severity_dim", "severity_id"), ("storm_location_dim", "location_id")]:
        orphans = meta.where(F.col(key).isNotNull()).join(t(spark, out, dim), key, "left_anti")
        assert orphans.count() == 0
    pairs = t(spark, out, "storm_baby_names_fact")
    assert pairs.join(t(spark, out, "baby_names_fact"), "baby_name_id", "left_anti").count() == 0
    assert pairs.join(meta, "storm_meta_id", "left_anti").count() == 0


def test_pair_count_law(spark, built):
    out, *_ = built
    m = t(spark, out, "storm_metadata_fact").groupBy(F.col("storm_name").alias("n")).agg(F.count(F.lit(1)).alias("m"))
    b = t(spark, out, "baby_names_fact").groupBy(F.col("birth_name").alias("n")).agg(F.count(F.lit(1)).alias("b"))
    expected = m.join(b, "n").select(F.sum(F.col("m") * F.col("b"))).first()[0]
    assert t(spark, out, "storm_baby_names_fact").count() == expected


def test_year_export_prunes(spark, landed):
    fact = build_baby_names_fact(read_name_lines(spark, table_path(landed, "name_lines")))
    path = os.path.join(tempfile.mkdtemp(prefix="squall-years-"), "by_year")
    back = export_by_year(fact, path)
    assert sorted(rows_of_spark(back), key=repr) == sorted(rows_of_spark(fact), key=repr)
    year = back.where(F.col("birth_year").isNotNull()).first().birth_year
    one = read_year(spark, path, year)
    assert one.where(F.col("birth_year") != year).count() == 0
    assert one.count() == back.where(F.col("birth_year") == year).count()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(birth_year" in plan
    assert back.where(F.col("birth_year").isNull()).count() == fact.where(F.col("birth_year").isNull()).count()

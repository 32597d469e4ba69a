"""Large inputs are dealt to more tasks.  The limits are lowered, so that a few rows
made up for the test are many."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from squall.operators import sizing
from squall.plans.build import export_by_year
from squall.plans.landing import column_report
from squall.plans.quality import build_name_file_report
from squall.plans.redelivery import birth_counts, deliver_birth_files
from squall.plans.warehouse import BABY_NAMES_COLUMNS, build_baby_names_fact
from tests.helpers import rows_of_spark


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "FEW_ROWS", 20)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)


@pytest.fixture
def dealt_to(monkeypatch):
    """The numbers of tasks that were asked for."""
    asked, tasks_for = [], sizing.tasks_for
    monkeypatch.setattr(sizing, "tasks_for", lambda rows: asked.append(tasks_for(rows)) or asked[-1])
    return asked


def name_lines(spark, files=2):
    rows = [(f"{i % files}.txt", f"AA,F,{2000 + i % 5},n{i // 2 % 60},{i % 3}", i) for i in range(240)]
    return spark.createDataFrame(rows, "file_name string, value string, line_id long").coalesce(1)


def test_equal_keys_share_a_task(spark, small_tasks):
    rows = spark.range(400).select((F.col("id") % 200).alias("k"))
    dealt = sizing.dealt(rows, "k").select("k", F.spark_partition_id().alias("task"))
    tasks = dealt.groupBy("k").agg(F.count_distinct("task").alias("tasks"), F.count("k").alias("rows"))
    assert tasks.where("tasks = 1 AND rows = 2").count() == 200
    assert dealt.select("task").distinct().count() > 30
    assert sizing.dealt(rows.limit(20), "k").count() == 20


def test_file_report_of_many_lines(spark, dealt_to, small_tasks):
    lines = name_lines(spark)
    got = {r.file_name: (r.line_count, r.repeated_lines, r.births) for r in build_name_file_report(lines).collect()}
    distinct = {f: {v for name, v, _ in lines.collect() if name == f} for f in ("0.txt", "1.txt")}
    assert {f: (n, repeated) for f, (n, repeated, _) in got.items()} == {f: (120, 120 - len(v)) for f, v in distinct.items()}
    assert sum(births for *_, births in got.values()) == 240
    assert dealt_to == [24]


def test_column_report_of_many_rows(spark, dealt_to, small_tasks):
    table = spark.createDataFrame([("all", str(i % 70) if i % 4 else None) for i in range(280)], "same string, own string")
    got = sorted(rows_of_spark(column_report(table, "t")))
    own = [str(i % 70) for i in range(280) if i % 4]
    assert got == [("t", "own", 280, 210, len(set(own)), sum(map(len, own))), ("t", "same", 280, 280, 1, 840)]
    assert dealt_to == [56]


def test_year_export_is_written_in_ranges_of_keys(spark, small_tasks, tmp_path):
    fact = build_baby_names_fact(name_lines(spark)).coalesce(1)
    read = export_by_year(fact, str(tmp_path))
    assert sorted(rows_of_spark(read)) == sorted(rows_of_spark(fact.select(*BABY_NAMES_COLUMNS)))
    largest = read.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 40


def test_a_large_delivery_is_dealt_by_size(spark, dealt_to, small_tasks, tmp_path):
    schema = "file_name string, birth_state_code string, gender string, birth_year int, birth_name string, popularity int"
    births = spark.createDataFrame([(f"{i % 2}", "AA", "F", 2000, f"n{i % 50}", 1) for i in range(200)], schema)
    deliver_birth_files(spark, str(tmp_path), births)
    assert {(r.births, r.lines, r.repeats) for r in birth_counts(spark, str(tmp_path)).collect()} == {(1, 1, 3)}
    assert dealt_to == [20, 5]

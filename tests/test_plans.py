"""Physical plan checks: no Python in the hot path, pruned scans, checked
broadcasts, and no global single-partition step over the data."""

from __future__ import annotations

import re

from squall.plans import names, storms, warehouse
from squall.plans.warehouse import build_storm_baby_names_fact
from squall.sources import replace_table
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark):
    folder = sf_dir("sf0.001")
    for df in [
        names.name_births_by_year(spark, folder),
        storms.storm_summary(spark, folder),
        warehouse.named_storms_of(spark, folder),
    ]:
        p = plan_of(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark):
    p = plan_of(storms.storm_record_check(spark, sf_dir("sf0.001")))
    needed = {"storm_id", "associated_records", "storm_date", "storm_time"}
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas
    for schema in schemas:
        cols = {f.split(":")[0] for f in schema.split(",")}
        assert cols <= needed, cols


def test_pairing_broadcasts_the_storm_side(spark):
    folder = sf_dir("sf0.001")
    pairs = build_storm_baby_names_fact(
        warehouse.baby_names_of(spark, folder), warehouse.storm_metadata_of(spark, folder)
    )
    assert "BroadcastHashJoin" in plan_of(pairs)


def test_pairing_reads_all_births_once(spark, tmp_path):
    births = spark.createDataFrame(
        [(i, 2000, 1, "AA", "F", f"n{i % 5}") for i in range(20)],
        "baby_name_id long, birth_year int, popularity int, birth_state_code string, gender string, birth_name string",
    )
    births = replace_table(births, str(tmp_path / "births"))
    storms = spark.createDataFrame(
        [(0, "AL012000", "n1", 2000, 1, None), (1, "AL022000", "n1", 2000, 2, "AA"), (2, "AL032000", "n3", 2000, 3, None)],
        "storm_meta_id long, storm_id string, storm_name string, storm_year int, category int, storm_state_code string",
    )
    pairs = build_storm_baby_names_fact(births, storms)
    # They were read to find those with a storm's name; the keys need only these.
    assert not set(births.inputFiles()) & set(pairs.inputFiles())
    got = sorted(tuple(r) for r in pairs.select("storm_baby_name_id", "baby_name_id", "storm_meta_id").collect())
    want = [(b, m) for b in range(20) for m in {1: (0, 1), 3: (2,)}.get(b % 5, ())]
    assert got == [(i, *pair) for i, pair in enumerate(want)]


def test_keys_avoid_single_partition_over_rows(spark):
    p = plan_of(warehouse.baby_names_of(spark, sf_dir("sf0.001")))
    # The only single-partition step is the per-partition offsets table.
    assert p.count("SinglePartition") <= 1


def test_name_lines_parsed_once(spark):
    p = plan_of(names.name_births_by_year(spark, sf_dir("sf0.001")))
    # The split of each line appears once: the filter reads parsed columns.
    assert p.count("split(value") == 1

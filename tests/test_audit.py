"""Checks of warehouse tables, on rows made up for the test."""

from __future__ import annotations

from squall.plans import audit
from squall.plans.audit import KEYS, audit_tables, audit_warehouse, check_reference, check_unique
from squall.plans.build import build_warehouse
from squall.sources import table_path
from tests.helpers import rows_of_spark


def test_repeated_keys_and_lost_references(spark):
    tables = {
        "state_ref": ("state_id bigint, state_code string", [(0, "AA"), (1, "BB"), (1, "CC"), (None, "DD")]),
        "baby_names_fact": ("baby_name_id bigint, birth_state_code string", [(0, "AA"), (1, "aa"), (2, ""), (3, None)]),
        "storm_location_dim": ("location_id bigint", []),
        "storm_severity_dim": ("severity_id bigint", [(0,), (0,), (0,)]),
        "storm_metadata_fact": (
            "storm_meta_id bigint, severity_id bigint, location_id bigint, storm_state_code string",
            [(0, 0, None, "AA"), (1, 7, 0, "ZZ")],
        ),
        "storm_baby_names_fact": (
            "storm_baby_name_id bigint, baby_name_id bigint, storm_meta_id bigint",
            [(0, 0, 0), (1, 9, 0), (2, 9, 1)],
        ),
    }
    got = audit_tables({name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()})
    assert sorted(rows_of_spark(got)) == [
        ("baby_names_fact", "baby_name_id", "unique", 4, 0),
        ("baby_names_fact", "birth_state_code", "reference", 2, 1),
        ("state_ref", "state_id", "unique", 4, 3),
        ("storm_baby_names_fact", "baby_name_id", "reference", 3, 2),
        ("storm_baby_names_fact", "storm_baby_name_id", "unique", 3, 0),
        ("storm_baby_names_fact", "storm_meta_id", "reference", 3, 0),
        ("storm_location_dim", "location_id", "unique", 0, 0),
        ("storm_metadata_fact", "location_id", "reference", 1, 1),
        ("storm_metadata_fact", "severity_id", "reference", 2, 1),
        ("storm_metadata_fact", "storm_meta_id", "unique", 2, 0),
        ("storm_metadata_fact", "storm_state_code", "reference", 2, 1),
        ("storm_severity_dim", "severity_id", "unique", 3, 3),
    ]


def test_only_faulty_blocks_are_compared_by_key(spark, monkeypatch):
    compared, in_blocks = [], audit._in_blocks

    def watched(*args):
        compared.append(in_blocks(*args))
        return compared[-1]

    monkeypatch.setattr(audit, "_in_blocks", watched)
    keys = spark.range(-100, 900).withColumnRenamed("id", "k")
    twice = keys.unionAll(keys.where("k IN (-65, 70, 71)"))
    assert check_unique(twice, "t", "k").first()[3:] == (1003, 6)
    assert check_reference(twice, "t", "k", keys.where("k NOT IN (-1, 70)"), "k").first()[3:] == (1003, 3)
    assert check_unique(keys, "t", "k").first()[3:] == (1000, 0)
    assert [rows.count() for rows in compared] == [36 + 1 + 64 + 2, 64 + 64 + 2, 0]


def test_a_built_warehouse_has_whole_keys(spark, sf0001, tmp_path):
    paths = [table_path(sf0001, name) for name in ("states", "name_lines", "storm_obs")]
    build_warehouse(spark, *paths, str(tmp_path))
    report = audit_warehouse(spark, str(tmp_path)).collect()
    assert len(report) == 12
    assert [r for r in report if r.failed and r.column_name in KEYS.values()] == []

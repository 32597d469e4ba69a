"""A warehouse loaded in two steps: lasting keys, repeated loads and loads that stop."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from squall.plans import warehouse
from squall.plans.build import WAREHOUSE_TABLES
from squall.plans.refresh import add_observations, metadata_with_load, start_warehouse
from squall.sources import read_name_lines, read_states, read_storm_obs, table_path
from squall.sources.releases import released_table, releases
from tests.helpers import rows_of_spark

KEYS = {
    "storm_location_dim": "location_id",
    "storm_severity_dim": "severity_id",
    "storm_metadata_fact": "storm_meta_id",
    "storm_baby_names_fact": "storm_baby_name_id",
}


@pytest.fixture(scope="module")
def inputs(spark, odd):
    obs = read_storm_obs(spark, table_path(odd, "storm_obs"))
    return read_states(spark, table_path(odd, "states")), read_name_lines(spark, table_path(odd, "name_lines")), obs


@pytest.fixture(scope="module")
def loads(inputs):
    """The observations in two deliveries that share storms; one storm only comes
    with the second."""
    _, _, obs = inputs
    first = (F.pmod(F.xxhash64("storm_date", "storm_time"), F.lit(3)) > 0) & (F.col("storm_id") != "QS651871")
    return obs.where(first), obs.where(~first)


@pytest.fixture(scope="module")
def loaded(spark, inputs, loads, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    start_warehouse(spark, root, *inputs[:2], loads[0])
    before = {name: rows_of_spark(released_table(spark, root, name)) for name in KEYS}
    broken = loads[1].withColumn("category", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(PySparkException):
        add_observations(spark, root, broken, batch="second")
    assert len(releases(spark, root)) == 1
    add_observations(spark, root, loads[1], batch="second")
    return root, before


def without_keys(df):
    """Rows without their own key and the keys of other tables."""
    return sorted(map(str, rows_of_spark(df.drop("location_id", "severity_id", "storm_meta_id", "storm_baby_name_id"))))


def test_tables_hold_all_rows(spark, odd, loaded):
    root, _ = loaded
    for name in ["named_storms", *KEYS]:
        assert without_keys(released_table(spark, root, name)) == without_keys(getattr(warehouse, name)(spark, odd)), name
    assert all(released_table(spark, root, name).count() for name in WAREHOUSE_TABLES)


def test_keys_last_and_stay_dense(spark, loaded):
    root, before = loaded
    for name, key in KEYS.items():
        table = released_table(spark, root, name)
        ids = sorted(r[0] for r in table.select(key).collect())
        assert ids == list(range(len(ids))) and len(ids) > len(before[name]) > 0
    for name in ("storm_metadata_fact", "storm_baby_names_fact"):
        assert set(before[name]) <= set(rows_of_spark(released_table(spark, root, name)))
    first = metadata_with_load(spark, root).where("load = 1").drop("load")
    assert sorted(rows_of_spark(first), key=str) == sorted(before["storm_metadata_fact"], key=str)


def test_references_lead_to_their_rows(spark, loaded):
    root, _ = loaded
    meta = released_table(spark, root, "storm_metadata_fact")
    severity = released_table(spark, root, "storm_severity_dim").select("severity_id", F.col("storm_id").alias("owner"), F.col("category").alias("band"))
    joined = meta.join(severity, "severity_id")
    assert joined.count() == meta.count()
    assert joined.where((F.col("owner") != F.col("storm_id")) | ~F.col("band").eqNullSafe(F.col("category"))).isEmpty()


def test_new_keys_follow_the_order_of_the_table(spark, loaded):
    root, _ = loaded
    new = [r for r in metadata_with_load(spark, root).where("load = 2").orderBy("storm_meta_id").collect()]
    order = [tuple((x is not None, x) for x in (r.storm_id, r.storm_name, r.storm_year, r.severity_id)) for r in new]
    assert order == sorted(order) and len(order) > 1


def test_repeated_loads_change_nothing(spark, inputs, loads, loaded):
    root, _ = loaded
    before = releases(spark, root)
    start_warehouse(spark, root, *inputs[:2], loads[0])
    add_observations(spark, root, loads[1], batch="second")
    add_observations(spark, root, loads[0].repartition(3))
    assert releases(spark, root) == before

"""Names brought to one form, on rows made up for the test."""

from __future__ import annotations

from squall.plans.name_dim import NAME_DIM_SQL, build_name_dim, name_dim
from tests.helpers import assert_same, duck, rows_of_spark


def test_spellings_become_one_name(spark):
    births = [("josé", 5), ("josé", 6), (" josé　", 7), ("jose", 8), (" ", 9), ("van  a", 1)]
    storms = [("1", "josé"), ("2", "zed"), ("3", "zed"), ("4", None)]
    got = build_name_dim(
        spark.createDataFrame(births, "birth_name string, popularity int"),
        spark.createDataFrame(storms, "storm_id string, storm_name string"),
    )
    assert sorted(rows_of_spark(got)) == [
        (0, "jose", 1, 8, 0), (1, "josé", 3, 18, 1), (2, "van  a", 1, 1, 0), (3, "zed", 1, 0, 2)
    ]


def test_name_dim_matches_sql(spark, odd):
    assert_same(name_dim(spark, odd), duck(odd), NAME_DIM_SQL)

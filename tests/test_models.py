"""Models: held-out accuracy, and closed forms checked by brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.plans import models
from squall.plans.names import births_of, national_births
from squall.plans.storms import fixes_of
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def accuracy(df, truth, guess):
    row = df.where(F.col("split") == "test").agg(
        F.avg((F.col(truth) == F.col(guess)).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n")
    ).first()
    return row.acc, row.n


def test_storm_category_model_held_out(spark, folder):
    acc, n = accuracy(models.storm_category_model(spark, folder), "category", "predicted_category")
    assert n > 0 and acc >= 0.8


def test_name_gender_model_held_out(spark, folder):
    scored = models.name_gender_model(spark, folder)
    acc, n = accuracy(scored, "recorded_gender", "predicted_gender")
    assert n > 100 and acc >= 0.75


def test_forecast_matches_polyfit(spark, folder):
    births = births_of(spark, folder)
    got = {r.birth_name: r for r in models.build_name_popularity_forecast(births, window=10).collect()}
    nat = national_births(births).collect()
    last = max(r.birth_year for r in nat)
    series = defaultdict(lambda: np.zeros(10))
    for r in nat:
        series[r.birth_name]
        if r.birth_year > last - 10:
            series[r.birth_name][r.birth_year - (last - 9)] = r.births
    assert set(got) == set(series)
    for name in list(series)[:200]:
        slope, intercept = np.polyfit(np.arange(10), series[name], 1)
        assert got[name].trend_per_year == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert got[name].forecast_births == pytest.approx(max(0.0, intercept + slope * 10), rel=1e-6, abs=1e-6)
        assert got[name].forecast_year == last + 1


def test_effect_matches_least_squares(spark, folder):
    fixes, births = fixes_of(spark, folder), births_of(spark, folder)
    rows = models.effect_rows(fixes, births).collect()
    est = {r.term: r.estimate for r in models.build_storm_effect_on_names_model(fixes, births).collect()}
    if len(rows) <= len(models.EFFECT_TERMS):
        assert all(v is None for v in est.values())
        return
    x = np.array([[1.0, r.max_category, r.landfall, r.peak_wind_10kt] for r in rows])
    y = np.array([r.log_change for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    for term, value in zip(models.EFFECT_TERMS, coef):
        assert est[term] == pytest.approx(value, rel=1e-4, abs=1e-6)


def test_genesis_clusters_cover_every_storm(spark, folder):
    clusters = models.storm_genesis_clusters(spark, folder)
    points = models.genesis_points(fixes_of(spark, folder))
    assert clusters.count() == points.count()
    assert clusters.select("storm_id").distinct().count() == clusters.count()
    assert clusters.agg(F.max("cluster")).first()[0] < 6
    assert clusters.where(F.col("distance_km") < 0).count() == 0

"""Validate models against brute-force fits and held-out data."""

import math
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, median, pmod, xxhash64

from indicator_mart import schemas
from indicator_mart.codes import VACCINE_COVERAGE
from indicator_mart.models import (
    adjusted_trend,
    correlations,
    drop_risk,
    huber,
    imputation,
    mortality,
    peer_clusters,
)
from indicator_mart.queries import estimates
from indicator_mart.queries import sql_parts as sql
from indicator_mart.sources.tables import DataFolder
from tests.building import make_countries, make_fact, make_observation, make_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

_HEADLINE_INDICATORS_SQL = f"""(
    SELECT country_code, year, max(value) FILTER (indicator_code = 'CME_MRY0T4') AS mortality,
           max(value) FILTER (indicator_code = 'IM_DTP3') AS coverage
    FROM {sql.CURRENT_TOTALS} GROUP BY ALL
)"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_first_column(rows: list[tuple]) -> dict[object, np.ndarray]:
    """Group rows by the first column and return the remaining columns as an array per key."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return {key: np.array(values, dtype=float).T for key, values in groups.items()}


def make_indicator_pair(
    country: str, rate: float, coverage: float, year: int = 2024
) -> list[dict]:
    return [
        make_observation(country, rate, year),
        make_observation(country, coverage, year, indicator=VACCINE_COVERAGE),
    ]


def assert_huber_optimum(trend, years: np.ndarray, values: np.ndarray) -> None:
    """Assert that the Huber loss has zero gradient, which implies optimality as it is convex."""
    x = years - 2024
    residuals = (
        np.log(values) - math.log(trend.fitted_2024) - math.log(trend.yearly_factor) * x
    )
    clipped = np.clip(residuals, -0.1, 0.1)
    assert trend.point_count == len(values)
    assert (clipped.mean(), (clipped * x).mean()) == pytest.approx((0, 0), abs=1e-9)


def test_robust_trend_minimizes_huber_loss(spark, folder):
    positive_values_sql = """
        SELECT country_code, year, value FROM stored_fact
        WHERE (indicator_code, sex_code) = ('CME_MRY0T4', '_T') AND isfinite(value) AND value > 0
        QUALIFY count(DISTINCT year) OVER (PARTITION BY country_code) >= 10
    """
    points = group_by_first_column(run_sql(folder, positive_values_sql))
    trends = estimates.robust_mortality_trend(spark, folder).collect()
    assert sorted(trend.country_code for trend in trends) == sorted(points)
    for trend in trends:
        assert_huber_optimum(trend, *points[trend.country_code])


def test_robust_trend_minimizes_huber_loss_for_binned_and_noisy_series(spark):
    rng = np.random.default_rng(0)
    specs = {"hot": (60_000, 0.15), "exact": (12, 0)} | {
        f"wild{n}": (12, 3) for n in range(200)
    }
    points = {}
    for code, (count, stddev) in specs.items():
        years = 2013 + np.arange(count) % 12
        points[code] = years, np.exp(
            3 - 0.03 * (years - 2024) + rng.normal(0, stddev, count)
        )
    rows = (
        make_observation(code, value, year)
        for code, series in points.items()
        for year, value in zip(*series)
    )
    trends = mortality.robust_trend(make_fact(spark, rows)).collect()
    assert len(trends) == len(points)
    for trend in trends:
        assert_huber_optimum(trend, *points[trend.country_code])


def test_forecast_covers_expected_countries_and_years(spark, folder):
    expected_sql = f"""
        WITH rates AS (SELECT * FROM {_HEADLINE_INDICATORS_SQL} WHERE mortality > 0)
        SELECT country_code, year, mortality, last_known
        FROM (
            SELECT country_code, unnest(range(2020, 2031)) AS year, last_known
            FROM (SELECT country_code, arg_max(mortality, year) AS last_known FROM rates
                  WHERE year <= 2019 GROUP BY 1 HAVING count(*) >= 10)
        ) LEFT JOIN rates USING (country_code, year)
    """
    forecasts = estimates.mortality_forecast(spark, folder).collect()
    assert_same_rows([row[:-1] for row in forecasts], run_sql(folder, expected_sql))
    assert all(0 < row.forecast < math.inf for row in forecasts)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, medium_dir):
    fact = DataFolder(spark, medium_dir).fact
    forecasts = mortality.forecast(fact)
    actual, naive, forecast = np.array(
        collect_rows(forecasts.dropna().drop("country_code", "year"))
    ).T
    assert np.median(abs(forecast / actual - 1)) <= 0.7 * np.median(
        abs(naive / actual - 1)
    )
    backtest = mortality.forecast(fact.filter("year <= 2019").repartition(3))
    assert_same_rows(
        backtest.drop("actual"), collect_rows(forecasts.drop("actual")), tolerance=0
    )


def test_income_model_matches_least_squares(spark, folder):
    training_sql = f"""
        SELECT income_group, ln(mortality), 1, coverage, year - 2024
        FROM {_HEADLINE_INDICATORS_SQL} JOIN stored_country USING (country_code)
        WHERE mortality > 0 AND coverage BETWEEN 0 AND 100
    """
    expected = []
    for group, (y, *predictors) in group_by_first_column(
        run_sql(folder, training_sql)
    ).items():
        coefficients, (rss,), *_ = np.linalg.lstsq(np.transpose(predictors), y)
        fit = [*coefficients, 1 - rss / (len(y) * y.var())]
        expected.append((group, len(y), *(fit if len(y) >= 30 else [None] * 4)))
    assert_same_rows(estimates.mortality_income_model(spark, folder), expected)


def test_income_model_returns_nulls_for_degenerate_groups(own_session):
    spark = own_session
    # Merging moments across partitions gives a constant column a tiny nonzero variance.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    cases = {"collinear": [(50 - n, 10 + 0.7 * n) for n in range(40)]}
    for constant in np.linspace(0.3, 99.7, 40):
        cases[f"mortality {constant}"] = [(constant, n * n % 97) for n in range(40)]
        cases[f"coverage {constant}"] = [(50 - n, constant) for n in range(40)]
    rows = [
        row
        for code, points in cases.items()
        for year, point in enumerate(points, start=1980)
        for row in make_indicator_pair(code, *point, year)
    ]
    countries = make_countries(spark, *cases).withColumn(
        "income_group", col("country_code")
    )
    fits = mortality.income_model(make_fact(spark, rows), countries)
    assert_same_rows(fits, [(code, 40, None, None, None, None) for code in cases])


@pytest.mark.parametrize("name", ["indicator_correlations", "coverage_adjusted_trend"])
def test_matrix_operations_aggregate_across_arrow_batches(
    own_session, awkward_dir, name
):
    own_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    result = getattr(estimates, name)(own_session, awkward_dir)
    assert_matches_sql(result, awkward_dir, getattr(estimates, f"{name.upper()}_SQL"))


def test_correlations_handle_constant_series_and_large_offsets(own_session):
    own_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    series = {
        "flat where shared": {year: 0.1 if year < 40 else year for year in range(50)},
        "offset": {year: 1e9 - year for year in range(40)},
        "rising": {year: year for year in range(40)},
        "short": {year: year for year in range(29)},
    }
    rows = [
        make_observation("A", value, year, indicator=code)
        for code, values in series.items()
        for year, value in values.items()
    ]
    expected = [
        ("flat where shared", "offset", 40, None),
        ("flat where shared", "rising", 40, None),
        ("offset", "rising", 40, -1.0),
    ]
    assert_same_rows(
        correlations.indicator_correlations(make_fact(own_session, rows)), expected
    )


def test_peer_clusters_are_compact_and_ordered_by_mortality(spark, folder):
    profiles_sql = f"""
        SELECT country_code, median(mortality) AS m, median(coverage) AS c FROM {_HEADLINE_INDICATORS_SQL}
        WHERE year BETWEEN 2015 AND 2024 GROUP BY 1 HAVING m > 0 AND c IS NOT NULL
    """
    rows = collect_rows(estimates.country_peer_clusters(spark, folder))
    assert_same_rows([row[:-1] for row in rows], run_sql(folder, profiles_sql))

    rate, coverage, cluster = np.array([row[1:] for row in rows]).T
    points = np.transpose([np.log(rate), coverage])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cluster) == {1, 2, 3, 4}
    assert (
        np.diff([rate[cluster == label].mean() for label in (1, 2, 3, 4)]) >= 0
    ).all()
    centroids = np.array(
        [points[cluster == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster.astype(int) - 1]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize(
    "rates", [[5], [5, 5], [5, 9, 9], [5, 5.001, 9, 70] + [70] * 60]
)
def test_few_distinct_profiles_get_one_cluster_each(spark, rates):
    rows = [
        row
        for n, rate in enumerate(rates)
        for row in make_indicator_pair(str(n), rate, 80)
    ]
    clusters = peer_clusters.peer_clusters(make_fact(spark, rows)).select(
        "cluster", "mortality"
    )
    assert set(collect_rows(clusters)) == set(enumerate(sorted(set(rates)), start=1))


def test_drop_risk_labels_all_recent_observations(spark, folder):
    expected_sql = f"""
        SELECT now.country_code, now.year, now.coverage, now.coverage - later.coverage >= 5
        FROM {_HEADLINE_INDICATORS_SQL} now LEFT JOIN {_HEADLINE_INDICATORS_SQL} later
            ON (later.country_code, later.year) = (now.country_code, now.year + 1)
        WHERE now.year >= 2018 AND now.coverage IS NOT NULL
    """
    predictions = estimates.coverage_drop_risk(spark, folder).collect()
    assert_same_rows([row[:-1] for row in predictions], run_sql(folder, expected_sql))
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_drop_risk_meets_holdout_auc_threshold_without_data_leakage(spark, medium_dir):
    fact = DataFolder(spark, medium_dir).fact
    risks = drop_risk.coverage_drop_risk(fact)
    by_outcome = group_by_first_column(collect_rows(risks.select("dropped", "risk")))
    area_under_roc = (np.sign(by_outcome[True].T - by_outcome[False]).mean() + 1) / 2
    assert area_under_roc >= 0.7
    backtest = drop_risk.coverage_drop_risk(fact.filter("year <= 2019").repartition(3))
    assert_same_rows(
        backtest.drop("dropped"),
        collect_rows(risks.filter("year <= 2019").drop("dropped")),
    )


def test_imputation_beats_median_baseline_on_held_out_series(spark, medium_dir):
    data = DataFolder(spark, medium_dir)
    join_keys = ["country_code", "indicator_code"]
    is_holdout = pmod(xxhash64(*join_keys), lit(8)) == 0
    levels = imputation.recent_levels(data.fact, data.indicators)
    naive = (
        levels.filter(~is_holdout)
        .groupBy("indicator_code")
        .agg(median("level").alias("naive"))
    )
    training = data.fact.filter(~is_holdout)
    imputed = imputation.impute_missing(training, data.countries, data.indicators)
    joined = imputed.join(levels, join_keys).join(naive, "indicator_code")
    level, estimate, naive = np.array(
        collect_rows(joined.select("level", "estimate", "naive"))
    ).T
    assert len(level) > 200
    assert np.median(abs(estimate - level)) < 0.9 * np.median(abs(naive - level))


def test_imputation_fills_exactly_the_missing_pairs(spark, folder):
    missing_pairs_sql = f"""
        WITH modelled AS (
            SELECT list(DISTINCT indicator_code) AS codes FROM {sql.CURRENT_TOTALS}
            JOIN stored_country USING (country_code) JOIN stored_indicator USING (indicator_code)
        )
        SELECT country_code, unnest((SELECT codes FROM modelled)) FROM stored_country
        EXCEPT SELECT country_code, indicator_code FROM stored_fact WHERE isfinite(value)
    """
    imputed = estimates.impute_missing_indicators(spark, folder).collect()
    assert_same_rows([row[:2] for row in imputed], run_sql(folder, missing_pairs_sql))
    assert all(math.isfinite(row.estimate) for row in imputed)


def test_imputation_uses_old_observations_and_supports_many_indicators(spark):
    codes = [f"I{number}" for number in range(2100)]
    indicator_rows = [
        dict(indicator_code=code, indicator_name=code, domain="All") for code in codes
    ]
    indicators = make_table(spark, schemas.DIM_INDICATOR, indicator_rows)
    values = [9] * 20 + [5, 4, 3, 2, 6]
    history = [
        make_observation("B", v, year, indicator="I0")
        for year, v in enumerate(values, 2000)
    ]
    for rows, level in ((history[-5:], 4), (history, 6)):
        assert (
            imputation.recent_levels(make_fact(spark, rows), indicators).first().level
            == level
        )

    fact = make_fact(
        spark, [*history, *(make_observation("A", 3, indicator=code) for code in codes)]
    )
    imputed = imputation.impute_missing(
        fact, make_countries(spark, "A", "B"), indicators
    )
    assert_same_rows(imputed.select("country_code", "estimate"), [("B", 3.0)] * 2099)


def test_models_raise_when_iteration_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(mortality, "_SETTLED_DOUBT", -1)
    monkeypatch.setattr(mortality, "_MAX_REFINEMENTS", 1)
    with pytest.raises(ArithmeticError, match="refinements"):
        mortality.robust_trend(
            make_fact(spark, [make_observation(year=y) for y in range(2000, 2012)])
        )

    monkeypatch.setattr(huber, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="Huber"):
        huber._fit_damped_newton(
            np.zeros(3, int), np.arange(3.0), np.array([0, 5.0, 1]), np.ones(3), 0.1
        )

    monkeypatch.setattr(peer_clusters, "_MAX_STARTS", 0)
    fact = make_fact(
        spark, [*make_indicator_pair("A", 5, 90), *make_indicator_pair("B", 50, 60)]
    )
    with pytest.raises(ArithmeticError, match="clusters"):
        peer_clusters.peer_clusters(fact)


def test_executor_functions_unpickle_without_package_installed():
    functions = [
        adjusted_trend._compute_year_overlaps,
        adjusted_trend._fit_year_levels,
        correlations._compute_moments,
        huber._fit_damped_newton,
    ]
    script = "import pickle, sys; sys.modules['indicator_mart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(functions), check=True
    )

"""Check that approximate results match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from indicator_mart.operators import sketches
from indicator_mart.queries import estimates
from indicator_mart.queries import sql_parts as sql
from indicator_mart.sources.tables import DataFolder
from tests.comparing import assert_same_rows, collect_rows, run_sql

_CODES_SQL = f"""(
    SELECT {sql.parse_code("ref_area")} AS c, {sql.parse_code("indicator")} AS i, {sql.parse_code("sex")} AS s
    FROM raw_feed
)"""


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_exact_at_low_cardinality(spark, folder):
    exact_sql = f"""
        SELECT if(grouping(i) = 1, 'all', 'indicator'), i, count(*), count(DISTINCT c),
               count(DISTINCT (c, i, s))
        FROM {_CODES_SQL} GROUP BY ROLLUP (i)
    """
    assert_same_rows(
        estimates.approx_distinct_members(spark, folder), run_sql(folder, exact_sql)
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    feed = spark.range(120_000).selectExpr(
        "string(id div 2) AS ref_area", "string(id % 2) AS indicator", "'F' AS sex"
    )
    baseline = collect_rows(sketches.estimate_distinct_counts(feed).drop("row_count"))
    for level, _, country_count, series_count in baseline:
        assert country_count == pytest.approx(60_000, rel=0.05)
        assert series_count == pytest.approx(
            120_000 if level == "all" else 60_000, rel=0.05
        )
    duplicated = feed.union(feed).repartition(3)
    assert_same_rows(
        sketches.estimate_distinct_counts(duplicated).drop("row_count"), baseline
    )


def assert_heavy_hitters(
    heavy_hitters: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    total = sum(exact_counts.values())
    estimated = {
        (country, indicator): count for country, indicator, count, _ in heavy_hitters
    }
    assert len(estimated) == len(heavy_hitters)
    assert all(row[-1] == total for row in heavy_hitters)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated.keys()
    for key, count in estimated.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(count - exact_counts[key]) <= 0.001 * total


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    counts = Counter(run_sql(folder, f"SELECT c, i FROM {_CODES_SQL}"))
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_reporters(spark, folder)), counts
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    area_expr = "CASE WHEN id % 200 = 0 THEN 'just' WHEN id % 260 = 1 THEN 'not' ELSE string(id) END"
    feed = spark.range(200_000).selectExpr(
        f"{area_expr} AS ref_area", "'X' AS indicator"
    )
    assert_heavy_hitters(
        collect_rows(sketches.find_heavy_hitters(feed)), Counter(collect_rows(feed))
    )


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact_sql = """
        SELECT indicator_code, year // 10 * 10, list(value ORDER BY value)
        FROM stored_fact WHERE sex_code = '_T' AND isfinite(value) GROUP BY ALL
    """
    groups = {
        (code, decade): values for code, decade, values in run_sql(folder, exact_sql)
    }
    estimated = collect_rows(estimates.approx_value_quantiles(spark, folder))
    assert len(estimated) == len(groups)
    for code, decade, count, *quantiles in estimated:
        values = groups[code, decade]
        assert count == len(values)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) <= (probability + 0.01) * count + 1
            assert bisect_right(values, quantile) >= (probability - 0.01) * count - 1


def test_stratified_sample_is_deterministic_with_expected_sizes_and_weights(
    spark, folder
):
    fact = DataFolder(spark, folder).fact
    stratum_sizes = dict(fact.groupBy("indicator_code").count().collect())
    sample = estimates.audit_sample(spark, folder).collect()
    sample_sizes = Counter(row.indicator_code for row in sample)
    assert sample_sizes == {code: min(50, size) for code, size in stratum_sizes.items()}
    assert len({row.id for row in sample}) == len(sample)
    assert all(row.stratum_rows == stratum_sizes[row.indicator_code] for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(stratum_sizes.values())
    )
    assert_same_rows(sketches.stratified_sample(fact.repartition(5, "year")), sample)


def test_stratified_sample_is_unbiased_within_strata(spark, medium_dir):
    medians_sql = "SELECT indicator_code, median(id) FROM stored_fact GROUP BY 1 HAVING count(*) >= 100"
    medians = dict(run_sql(medium_dir, medians_sql))
    sample = estimates.audit_sample(spark, medium_dir).collect()
    in_lower_half = [
        row_id <= medians[code] for row_id, _, code, *_ in sample if code in medians
    ]
    assert sum(in_lower_half) / len(in_lower_half) == pytest.approx(0.5, abs=0.04)

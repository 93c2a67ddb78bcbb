"""Example-based tests for the reports, including cases where similar reports must differ."""

import pytest

from indicator_mart import schemas
from indicator_mart.operators import benchmarks, comparisons, coverage, sex_gaps
from indicator_mart.sources.default_lookups import build_default_lookups
from tests.building import make_countries, make_fact, make_observation, make_table
from tests.comparing import assert_same_rows, collect_rows

ABOVE, BELOW = "Above Average", "Below Average"

# Under-five mortality per 1,000 live births in 2024.
MORTALITY_2024 = {
    "MMR": 36.93,
    "LAO": 29.35,
    "PHL": 26.46,
    "KHM": 18.41,
    "IDN": 17.69,
    "VNM": 17.27,
    "THA": 8.96,
}


@pytest.fixture
def region(own_session):
    fact_df = make_fact(
        own_session, (make_observation(*rate) for rate in MORTALITY_2024.items())
    )
    return fact_df, build_default_lookups(own_session).country_meta.selectExpr(
        "*", "country_code AS country_name"
    )


def test_averages_by_income_group(region):
    assert collect_rows(benchmarks.group_average(*region)) == [
        ("Low Income", 36.93, 1),
        ("Lower Middle Income", 22.87, 4),
        ("Upper Middle Income", 13.33, 2),
    ]


def test_period_change_skips_missing_periods_and_handles_zero_baseline(spark):
    rows = [("A", 100, 1994), ("A", 0, 2014), ("A", 5, 2024), ("A", 7, 2020)]
    rows += [("KHM", 117.98, 1994), ("KHM", 18.41, 2024)]
    fact_df = make_fact(spark, (make_observation(*row) for row in rows))
    steps_df = comparisons.period_steps(fact_df, make_countries(spark, "A", "KHM"))
    assert collect_rows(comparisons.period_change(steps_df)) == [
        ("A", 1994, 100, None, None),
        ("A", 2014, 0, 100, -100),
        ("A", 2024, 5, 0, None),
        ("KHM", 1994, 117.98, None, None),
        ("KHM", 2024, 18.41, 117.98, -84.4),
    ]


def test_gap_reports_differ_on_duplicate_keys_and_missing_sex(spark):
    rows = [("MMR", 40.49, "M"), ("MMR", 33.02, "F"), ("lone", 4, "M")]
    rows += [("twice", 10, "M"), ("twice", 12, "M"), ("twice", 7, "F")]
    fact_df = make_fact(
        spark, (make_observation(code, value, sex=sex) for code, value, sex in rows)
    )
    countries_df = make_countries(spark, "MMR", "lone", "twice")
    common_rows = [("MMR", 33.02, 40.49, 7.47), ("twice", 7, 12, 5)]
    assert collect_rows(sex_gaps.gap_row_pairs(fact_df, countries_df)) == [
        *common_rows,
        ("twice", 7, 10, 3),
    ]
    assert collect_rows(sex_gaps.gap_per_country(fact_df, countries_df)) == [
        *common_rows,
        ("lone", None, 4, None),
    ]


def test_salted_join_yields_each_pair_once(spark):
    male_values = range(100, 131)
    female_values = range(17)
    rows = [make_observation(value=value, sex="M") for value in male_values]
    rows += [make_observation(value=value, sex="F") for value in female_values]
    fact_df = make_fact(spark, rows)
    countries_df = make_countries(spark, "A")
    expected = [
        ("A", float(f), float(m), float(m - f))
        for m in male_values
        for f in female_values
    ]
    assert_same_rows(
        sex_gaps.gap_row_pairs(fact_df, countries_df, rows_per_stripe=4), expected
    )


def test_sparse_groups_threshold_is_exclusive(spark):
    rows = [make_observation("nine")] * 9 + [make_observation("ten")] * 10
    rows += [make_observation("ten", indicator="orphan")] * 20
    indicator = {
        "indicator_code": "CME_MRY0T4",
        "indicator_name": "Mortality",
        "domain": "Health",
    }
    totals_df = coverage.country_domain_totals(
        make_fact(spark, rows),
        make_countries(spark, "nine", "ten"),
        make_table(spark, schemas.DIM_INDICATOR, [indicator]),
    )
    assert collect_rows(coverage.sparse_groups(totals_df)) == [
        ("ten", None, 0),
        ("nine", "Health", 9),
    ]

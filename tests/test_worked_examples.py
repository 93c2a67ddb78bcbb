"""Boundary-case tests for each rule, with manually calculated expected results."""

import math
from datetime import datetime

import pytest

from indicator_mart import schemas
from indicator_mart.codes import BIRTHS, MORTALITY
from indicator_mart.operators import (
    benchmarks,
    consistency,
    feed_audits,
    integrity,
    revisions,
    series,
    staging,
)
from indicator_mart.sources.tables import create_inline_table
from tests.building import (
    make_countries,
    make_fact,
    make_feed,
    make_feed_row,
    make_observation,
    make_table,
)
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def indicators(spark):
    rows = [
        ("P", "Share", "%", "One"),
        ("N", "Count", "Persons", "One"),
        ("U", "Bare", "", "Two"),
    ]
    return create_inline_table(spark, rows, schemas.DIM_INDICATOR.schema)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(MORTALITY, "Health"), ("IDLE", "Other")]
    return create_inline_table(spark, rows, schemas.INDICATOR_CATALOG.schema)


def make_yearly_series(spark, **values_by_country):
    """Build a fact table from per-country {year: value} dicts or value lists starting in 2000."""
    year_value_pairs = {
        country: (
            values.items()
            if isinstance(values, dict)
            else enumerate(values, start=2000)
        )
        for country, values in values_by_country.items()
    }
    return make_fact(
        spark,
        [
            make_observation(c, v, y)
            for c, pairs in year_value_pairs.items()
            for y, v in pairs
        ],
    )


def drop_indicator_and_sex(df):
    return df.drop("indicator_code", "sex_code")


def test_interpolates_ten_year_gap_but_not_eleven_year_gap(spark):
    interpolated_df = drop_indicator_and_sex(
        series.interpolate_gaps(
            make_yearly_series(spark, A={2000: 0, 2010: 20, 2021: 5})
        )
    )
    expected_filled = [
        ("A", 2000 + offset, 2.0 * offset, 0 < offset < 10) for offset in range(11)
    ]
    assert_same_rows(interpolated_df, [*expected_filled, ("A", 2021, 5.0, False)])


def test_outlier_detection_requires_eight_years_and_nonzero_dispersion(spark):
    fact_df = make_yearly_series(
        spark, A=[*range(1, 8), 24.5], short=[*range(1, 7), 99], flat=[1] * 8 + [9]
    )
    assert_same_rows(
        drop_indicator_and_sex(series.find_outliers(fact_df)),
        [("A", 2007, 24.5, 4.5, 2.0, 6.745)],
    )


def test_changes_skip_missing_years_and_return_null_percentage_for_zero_baseline(spark):
    fact_df = make_yearly_series(spark, A={2000: 0, 2001: None, 2003: 4, 2004: 5})
    assert_same_rows(
        drop_indicator_and_sex(series.compute_changes(fact_df)),
        [
            ("A", 2000, 0.0, None, None, None, None),
            ("A", 2003, 4.0, 2000, 0.0, 4.0, None),
            ("A", 2004, 5.0, 2003, 4.0, 1.0, 25.0),
        ],
    )
    overall_change_df = series.first_to_last_change(
        make_yearly_series(spark, A=[100, 7, 25], single=[1])
    )
    assert_same_rows(
        drop_indicator_and_sex(overall_change_df),
        [("A", 2000, 2002, 100.0, 25.0, -75.0, -50.0)],
    )


def test_tied_peaks_use_earliest_year_and_plateaus_are_not_reversals(spark):
    result_df = series.find_peaks_and_reversals(
        make_yearly_series(spark, A=[1, 5, 5, 2, 5, 4], B=[2, 2, 2], C=[1, 2])
    )
    expected = [("A", 2001, 5.0, 1.0, 3, "mixed"), ("B", 2000, 2.0, 0.0, 0, "flat")]
    assert_same_rows(drop_indicator_and_sex(result_df), expected)


def test_as_of_values_look_back_at_most_nine_years(spark):
    fact_df = make_yearly_series(spark, A={1984: 1, 1995: 2}, B={2020: 3, 2025: 4})
    expected_as_of = [("A", 2004, 1995, 2.0), ("B", 2024, 2020, 3.0)]
    assert_same_rows(
        drop_indicator_and_sex(series.get_values_as_of(fact_df)), expected_as_of
    )
    expected_latest = [("A", 1995, 2.0, None, 30), ("B", 2025, 4.0, None, 0)]
    assert_same_rows(
        drop_indicator_and_sex(series.get_latest_values(fact_df)), expected_latest
    )


def test_bounds_audit_treats_bounds_as_inclusive(spark, indicators):
    cases = [
        (5, 5.0, 5.0),
        (100, None, None),
        (5, 6.0, 4.0),
        (1, 2.0, None),
        (101, None, 9.0),
    ]
    rows = [
        make_observation(
            value=value, indicator="P", lower_bound=lower, upper_bound=upper
        )
        for value, lower, upper in [*cases, (100.5, None, None)]
    ]
    result_df = consistency.bounds_audit(make_fact(spark, rows), indicators).select(
        "id", "problem"
    )
    expected_problems = [
        "bounds_reversed",
        "below_lower",
        "above_upper",
        "percent_range",
    ]
    assert_same_rows(result_df, enumerate(expected_problems, start=3))


def test_sex_totals_audit_allows_tolerance_of_one_for_counts(spark, indicators):
    totals = {("N", 2000): 31, ("N", 2001): 31.5, ("P", 2000): 20, ("P", 2001): 20.5}
    rows = [
        make_observation("A", value, year, sex, code)
        for (code, year), total in totals.items()
        for sex, value in (("F", 10), ("M", 20), ("_T", total))
    ]
    assert_same_rows(
        consistency.audit_sex_totals(make_fact(spark, rows), indicators),
        [
            ("A", "N", 2001, 10.0, 20.0, 31.5, "sum"),
            ("A", "P", 2001, 10.0, 20.0, 20.5, "between"),
        ],
    )


def test_domain_average_requires_single_known_unit(spark, indicators):
    cases = [("A", "P", 1), ("A", "P", 2), ("B", "P", 1), ("B", "N", 1), ("B", "U", 1)]
    fact_df = make_fact(
        spark, [make_observation(c, value, indicator=code) for c, code, value in cases]
    )
    assert_same_rows(
        consistency.domain_unit_check(fact_df, indicators),
        [
            ("A", "One", 1, 1, 0, True, 1.5),
            ("B", "One", 2, 2, 0, False, None),
            ("B", "Two", 1, 0, 1, False, None),
        ],
    )


def test_integrity_audits_count_row_once_per_violation(spark, indicators):
    rows = [
        make_observation("A", None, indicator="P"),
        make_observation("a", math.inf),
        make_observation(""),
    ]
    fact_df = make_fact(spark, rows)
    sexes_df = create_inline_table(spark, [("_T", "")], schemas.DIM_SEX.schema)
    assert_same_rows(integrity.null_profile(fact_df), [(3, 1, 0, 0, 0, 0)])
    orphan_counts_df = integrity.orphan_audit(
        fact_df, make_countries(spark, "A"), indicators, sexes_df
    )
    assert_same_rows(orphan_counts_df, [("country", 2), ("indicator", 2), ("sex", 0)])


def test_label_conflicts_resolve_to_last_country_label_and_first_indicator_label(
    spark, catalog
):
    relabeled_row = make_feed_row(
        ref_area="THA: Siam", indicator=f"{MORTALITY}: Deaths"
    )
    feed_df = staging.with_optional_columns(
        make_feed(spark, make_feed_row(), make_feed_row(), relabeled_row)
    )
    assert_same_rows(
        feed_audits.label_conflicts(staging.filter_loadable_rows(feed_df, catalog)),
        [
            ("country", "THA", "Thailand", 2, 1, 2, False),
            ("country", "THA", "Siam", 1, 3, 3, True),
            ("indicator", MORTALITY, "Under-five mortality", 2, 1, 2, True),
            ("indicator", MORTALITY, "Deaths", 1, 3, 3, False),
        ],
    )


def test_catalog_gaps_report_unused_and_unlisted_codes_and_flag_near_matches(
    spark, catalog
):
    feed_df = make_feed(
        spark,
        make_feed_row(),
        make_feed_row(indicator=" idle: x"),
        make_feed_row(indicator="NEW"),
    )
    assert_same_rows(
        feed_audits.catalog_gaps(feed_df, catalog),
        [
            (MORTALITY, "kept", "Health", 1, 1, False),
            ("IDLE", "no_data", "Other", 0, 0, False),
            (" idle", "unlisted", None, 1, 1, True),
            ("NEW", "unlisted", None, 1, 1, False),
        ],
    )


def test_unparsed_numbers_are_classified_by_failure_type(spark, catalog):
    raw_values = ["1e3", None, " ", " <0.5", ">9", "NaN", "1,234"]
    feed_df = make_feed(
        spark,
        *(
            make_feed_row(obs_value=v, lower_bound="0", upper_bound="1")
            for v in raw_values
        ),
    )
    result_df = feed_audits.unparsed_numbers(
        staging.filter_catalogued_rows(feed_df, catalog)
    )
    expected_failures = [
        ("blank", 2, ""),
        ("censored", 2, "<0.5"),
        ("other", 2, "1,234"),
    ]
    assert_same_rows(
        result_df, [(MORTALITY, "obs_value", *failure) for failure in expected_failures]
    )


def test_release_diff_compares_last_row_per_key(spark, catalog):
    year_value_pairs = [("2000", "9"), ("2000", "1"), ("2001", ""), ("2003", "4")]
    feed_df = make_feed(
        spark,
        *(
            make_feed_row(time_period=year, obs_value=value)
            for year, value in year_value_pairs
        ),
    )
    loadable_df = staging.filter_loadable_rows(feed_df, catalog)
    assert_same_rows(
        drop_indicator_and_sex(
            feed_audits.release_diff(
                loadable_df, make_yearly_series(spark, THA=[1, 2, 3])
            )
        ),
        [
            ("THA", 2001, "revised", 2.0, None, 1, 1),
            ("THA", 2002, "removed", 3.0, None, 1, 0),
            ("THA", 2003, "added", None, 4.0, 0, 1),
        ],
    )


def test_withdrawal_closes_version_and_highest_id_breaks_ties(spark):
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    events = [
        (january, False, 1),
        (january, False, 2),
        (february, True, None),
        (march, False, 4),
    ]
    rows = [
        make_observation("A", v, issued_at=ts, received_at=ts, withdrawn=w)
        for ts, w, v in events
    ]
    revisions_df = make_table(spark, schemas.REVISIONS, rows)
    history_df = revisions.revision_history(revisions_df).drop(*schemas.NATURAL_KEY)
    assert_same_rows(
        history_df, [(2, 2.0, january, february, False), (4, 4.0, march, None, True)]
    )
    for as_of_ts, expected_values in (
        (datetime(2024, 12, 31), [9.0]),
        (january, [2.0]),
        (february, []),
    ):
        snapshot_df = revisions.observations_as_of(
            make_yearly_series(spark, A={2024: 9}), revisions_df, as_of_ts
        )
        assert [row.value for row in snapshot_df.collect()] == expected_values


def test_ties_share_percentile_and_single_country_indicators_are_excluded(
    spark, indicators
):
    cases = [("A", "P", 1), ("B", "P", 1), ("C", "P", 3)]
    cases += [("A", "N", 9), ("B", "N", 2), ("A", "U", 1)]
    fact_df = make_fact(
        spark, [make_observation(c, value, indicator=code) for c, code, value in cases]
    )
    assert_same_rows(
        benchmarks.domain_percentile_score(fact_df, indicators),
        [
            ("A", "One", 2024, 2, 62.5),
            ("B", "One", 2024, 2, 12.5),
            ("C", "One", 2024, 1, 100.0),
        ],
    )


def test_weighted_average_uses_only_positive_birth_counts(spark):
    rates = [
        make_observation(country, rate)
        for country, rate in (("A", 10), ("B", 20), ("C", 60))
    ]
    births = [
        make_observation(c, n, indicator=BIRTHS)
        for c, n in (("A", 3), ("B", 1), ("C", 0))
    ]
    countries_df = make_countries(spark, *"ABC", income_group="Low")
    result_df = benchmarks.weighted_group_average(
        make_fact(spark, rates + births), countries_df
    )
    assert_same_rows(result_df, [("Low", 2024, 3, 30.0, False, 2, 12.5)])


@pytest.mark.parametrize(
    "benchmark", [benchmarks.against_all_rows, benchmarks.against_known_countries]
)
def test_all_values_are_below_average_when_mean_is_infinite(spark, benchmark):
    fact_df = make_fact(
        spark, [make_observation("A", math.inf), make_observation("B", 5)]
    )
    assert_same_rows(
        benchmark(fact_df, make_countries(spark, "A", "B"), MORTALITY, 2024),
        [
            ("A", math.inf, math.inf, "Below Average"),
            ("B", 5.0, math.inf, "Below Average"),
        ],
    )

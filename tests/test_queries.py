"""Check each query against its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from indicator_mart import queries
from indicator_mart.operators.groups import GROUP_LIMIT_SETTING
from indicator_mart.operators.joins import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_matches_sql

QUERIES = queries.get_queries()

# Force operators to use their code paths for large dimensions and groups.
_LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    GROUP_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SCENARIOS = {
    "realistic": ("small_dir", {}),
    "awkward": ("awkward_dir", {}),
    "vast": ("awkward_dir", _LARGE_DATA_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently to save time, each in its own Spark session."""

    def check_query(query_name: str, data_dir: str, settings: dict[str, str]) -> None:
        session = spark.newSession()
        for setting in settings.items():
            session.conf.set(*setting)
        result_df = QUERIES[query_name](session, data_dir)
        reference_sql = queries.get_reference_sql(QUERIES[query_name])
        if reference_sql:
            assert_matches_sql(result_df, data_dir, reference_sql)
        else:
            result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if _is_query_test_case(item)
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for case in selected_cases:
            fixture_name, settings = SCENARIOS[case["scenario"]]
            arguments = (case["name"], request.getfixturevalue(fixture_name), settings)
            futures[case["name"], case["scenario"]] = pool.submit(
                check_query, *arguments
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scenario", SCENARIOS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_its_sql(checks, name, scenario):
    checks[name, scenario].result()


# Sort columns for each ordered report. A leading minus means descending, with nulls last.
EXPECTED_SORT_ORDERS = {
    "benchmark_all_rows": ["-mortality_rate"],
    "benchmark_known_countries": ["-mortality_rate"],
    "benchmark_view": ["-mortality_rate"],
    "breakdown_by_sex": ["country_name", "sex_name"],
    "discovered_members": ["country_code"],
    "domain_average": ["-average_value"],
    "feed_to_benchmark_mart": ["-mortality_rate"],
    "feed_to_trend_report": ["country_name", "year"],
    "gap_per_country": ["-gender_gap"],
    "gap_row_pairs": ["-gender_gap"],
    "group_average": ["-avg_mortality_rate"],
    "indicator_at_years": ["country_name", "year"],
    "indicator_coverage": ["country_name"],
    "indicator_series": ["country_name", "year"],
    "indicator_snapshot": ["-percent_of_value"],
    "load_check_snapshot": ["-mortality_rate"],
    "loaded_domain_counts": ["-cnt"],
    "period_change": ["country_name", "year"],
    "records_per_country": ["record_count"],
    "records_per_country_domain": ["record_count"],
    "sparse_groups": ["record_count"],
    "staged_domain_counts": ["domain"],
}


@pytest.mark.parametrize("name", EXPECTED_SORT_ORDERS)
def test_report_is_ordered(own_session, medium_dir, name):
    sort_columns = [column.removeprefix("-") for column in EXPECTED_SORT_ORDERS[name]]
    rows = QUERIES[name](own_session, medium_dir).collect()
    sort_keys = [
        [(row[column] is not None, row[column]) for column in sort_columns]
        for row in rows
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(
        sort_keys, reverse=EXPECTED_SORT_ORDERS[name][0].startswith("-")
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())


def _is_query_test_case(item: pytest.Item) -> bool:
    return item.originalname == test_query_runs_and_matches_its_sql.__name__

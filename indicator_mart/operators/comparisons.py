"""Row-level comparisons of one indicator across countries and years.

Duplicate keys are not deduplicated, and countries missing from the dimension are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from indicator_mart.codes import (
    MORTALITY,
    SNAPSHOT_YEAR,
    STEP_YEARS,
    TOTAL,
    VACCINE_COVERAGE,
)
from indicator_mart.functions.measures import percent_change, round_half_up
from indicator_mart.operators.joins import with_country
from indicator_mart.operators.observations import filter_observations
from indicator_mart.operators.ordering import (
    get_id_blocks,
    sort_slice,
    with_adjacent_value,
)


def indicator_series(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = VACCINE_COVERAGE,
    years: Sequence[int] | None = None,
    sex: str = TOTAL,
    measure: str = "percent_of_value",
) -> DataFrame:
    """Return an indicator's values by country and year, optionally filtered to ``years``."""
    joined_df = with_country(
        filter_observations(fact, indicator, sex, years), countries, "country_name"
    )
    sorted_df = sort_slice(joined_df, "country_name", "year")
    return sorted_df.select("country_name", "year", col("value").alias(measure))


def indicator_snapshot(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = VACCINE_COVERAGE,
    year: int = SNAPSHOT_YEAR,
    sex: str = TOTAL,
    measure: str = "percent_of_value",
) -> DataFrame:
    """Return an indicator's values by country for one year, highest value first."""
    joined_df = with_country(
        filter_observations(fact, indicator, sex, year), countries, "country_name"
    )
    sorted_df = sort_slice(joined_df, desc("value"), "country_name")
    return sorted_df.select("country_name", "year", col("value").alias(measure))


def load_check(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = MORTALITY,
    year: int = SNAPSHOT_YEAR,
) -> DataFrame:
    """Return a snapshot rounded to one decimal place for a manual check after a load."""
    snapshot_df = indicator_snapshot(fact, countries, indicator, year, measure="value")
    return snapshot_df.select(
        "country_name", round_half_up("value", 1).alias("mortality_rate")
    )


def period_steps(
    fact: DataFrame,
    countries: DataFrame,
    indicator: str = MORTALITY,
    years: Sequence[int] = STEP_YEARS,
    sex: str = TOTAL,
    measure: str = "deaths_per_1000_live_births",
) -> DataFrame:
    """Return fact rows for the given years with the previous value and percent change.

    The previous value is a lag per country name, ordered by year and id, so a missing
    year is skipped and duplicate rows for a year are compared with each other.
    """
    joined_df = with_country(
        filter_observations(fact, indicator, sex, years), countries, "country_name"
    )
    lagged_df = with_adjacent_value(
        joined_df.select("country_name", "year", "id", "value"),
        "value",
        "previous",
        group=["country_name"],
        order=["year", "id"],
        blocks=[("year", block) for block in get_id_blocks("id")],
    )
    return lagged_df.select(
        "id",
        "country_name",
        "year",
        round_half_up("value").alias(measure),
        round_half_up("previous").alias("prev_decade_rate"),
        round_half_up(percent_change(col("value"), col("previous"))).alias(
            "pct_change"
        ),
    )


def period_change(steps: DataFrame) -> DataFrame:
    """Format the output of ``period_steps`` as a report sorted by country and year."""
    return steps.orderBy("country_name", "year", "id").drop("id")

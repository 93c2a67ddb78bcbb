"""Trend analysis for every time series in the warehouse.

Observations are first deduplicated to their current values. Each series then has one row per
year, so window partitions are bounded by the number of years rather than the input volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    nullifzero,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

from indicator_mart.codes import STEP_YEARS, TOTAL
from indicator_mart.functions.measures import percent_change, years_between
from indicator_mart.operators.joins import lookup_join
from indicator_mart.operators.observations import (
    get_current_totals,
    get_current_values,
    filter_finite_values,
    filter_observations,
)
from indicator_mart.schemas import SERIES_KEY
from indicator_mart.sources.scratch import materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MODIFIED_Z_SCALE = 0.6745
_INTERPOLATION_ZERO_TOLERANCE = 1e-9


def compute_changes(fact: DataFrame) -> DataFrame:
    """Return each value with the previous one in its series and the absolute and percent change."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    value = col("value")
    prev_value = col("prev_value")
    return (
        get_current_values(fact)
        .withColumns(
            {
                "prev_year": lag("year").over(window),
                "prev_value": lag(value).over(window),
            }
        )
        .withColumns(
            {
                "abs_change": value - prev_value,
                "pct_change": percent_change(value, prev_value),
            }
        )
    )


def first_to_last_change(fact: DataFrame) -> DataFrame:
    """Compute each series' total and compound annual change from its first year to its last."""
    first = col("first_value")
    last = col("last_value")
    year_span = years_between(col("first_year"), col("last_year"))
    annual_pct = when(
        (first > 0) & (last > 0), 100 * (F.pow(last / first, 1 / year_span) - 1)
    )
    # The highest id takes precedence within a year, so the minimum uses its bitwise complement.
    earliest = F.min(struct("year", bitwise_not("id"), "value"))
    latest = F.max(struct("year", "id", "value"))
    return (
        filter_finite_values(fact)
        .groupBy(*SERIES_KEY)
        .agg(
            earliest["year"].alias("first_year"),
            latest["year"].alias("last_year"),
            earliest["value"].alias("first_value"),
            latest["value"].alias("last_value"),
        )
        .filter("first_year < last_year")
        .withColumns(
            {"pct_change": percent_change(last, first), "annual_pct": annual_pct}
        )
    )


def find_peaks_and_reversals(fact: DataFrame, min_years: int = 3) -> DataFrame:
    """Return each series' peak, its decline since the peak and its number of trend reversals."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    value, direction = col("value"), col("step")
    changes = (
        get_current_values(fact)
        .withColumn("step", nullifzero(signum(value - lag(value).over(window))))
        .withColumns(
            {
                "reverses": direction
                != F.last(direction, ignorenulls=True).over(preceding_window),
                "is_new_high": coalesce(
                    value > F.max(value).over(preceding_window), lit(True)
                ),
            }
        )
    )
    pattern = (
        when(count(direction) == 0, "flat")
        .when(F.min(direction) > 0, "rising")
        .when(F.max(direction) < 0, "falling")
        .otherwise("mixed")
    )
    return (
        changes.groupBy(*SERIES_KEY)
        .agg(
            F.max(when(col("is_new_high"), col("year"))).alias("peak_year"),
            F.max(value).alias("peak_value"),
            (F.max(value) - max_by(value, "year")).alias("drop_from_peak"),
            count_if("reverses").alias("reversals"),
            pattern.alias("pattern"),
            count("*").alias("years"),
        )
        .filter(col("years") >= min_years)
        .drop("years")
    )


def find_outliers(
    fact: DataFrame, min_years: int = 8, max_score: float = 3.5
) -> DataFrame:
    """Return values whose absolute modified z-score within their series exceeds ``max_score``."""
    window = Window.partitionBy(*SERIES_KEY)
    deviation = col("value") - col("series_median")
    median = when(count("*").over(window) >= min_years, F.median("value").over(window))
    return (
        get_current_values(fact)
        .withColumn("series_median", median)
        .filter("series_median IS NOT NULL")
        .withColumn("series_mad", F.median(F.abs(deviation)).over(window))
        .withColumn("score", try_divide(_MODIFIED_Z_SCALE * deviation, "series_mad"))
        .filter(F.abs("score") > max_score)
    )


def get_latest_values(fact: DataFrame) -> DataFrame:
    """Return the latest total per country and indicator.

    ``years_behind`` is measured against the indicator's latest year across all countries.
    """
    totals = filter_finite_values(filter_observations(fact, sex=TOTAL))
    max_years = totals.groupBy("indicator_code").agg(F.max("year").alias("newest_year"))
    latest = _get_latest_per_group(
        totals, ["country_code", "indicator_code"], "value", "obs_status"
    )
    return lookup_join(
        latest, materialize(max_years, "newest-years"), "indicator_code"
    ).select(
        *latest.columns,
        years_between(col("year"), col("newest_year")).alias("years_behind")
    )


def get_values_as_of(
    fact: DataFrame, step_years: Sequence[int] = STEP_YEARS, max_age: int = 9
) -> DataFrame:
    """Return the latest total as of each step year, looking back at most ``max_age`` years.

    Each observation is assigned only to the earliest eligible step year, so the as-of lookup
    is an aggregation and needs no range join.
    """
    year = col("year")
    step_year = coalesce(
        *(when(year.between(step - max_age, step), step) for step in sorted(step_years))
    )
    candidates = filter_finite_values(filter_observations(fact, sex=TOTAL)).withColumn(
        "step_year", step_year
    )
    keys = ["country_code", "indicator_code", "step_year"]
    latest = _get_latest_per_group(
        candidates.filter("step_year IS NOT NULL"), keys, "value"
    )
    return latest.withColumnRenamed("year", "observed_year")


def interpolate_gaps(fact: DataFrame, max_distance: int = 10) -> DataFrame:
    """Linearly interpolate totals between observations at most ``max_distance`` years apart."""
    window = Window.partitionBy("country_code", "indicator_code").orderBy("year")
    year, value, distance, offset = map(col, ("year", "value", "distance", "ahead"))
    years_to_fill = (
        when(distance <= max_distance, distance - 1).otherwise(0).cast("int")
    )
    interpolated = value + (col("next_value") - value) * offset / distance
    filled = when(offset == 0, value).when(
        F.abs(interpolated) <= _INTERPOLATION_ZERO_TOLERANCE, 0.0
    )
    return (
        get_current_totals(fact)
        .withColumns(
            {
                "distance": years_between(year, lead(year).over(window)),
                "next_value": lead(value).over(window),
            }
        )
        .withColumn("ahead", explode(sequence(lit(0), years_to_fill)))
        .select(
            "country_code",
            "indicator_code",
            (year + offset).alias("year"),
            filled.otherwise(interpolated).alias("value"),
            (offset > 0).alias("interpolated"),
        )
    )


def _get_latest_per_group(
    df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return the year and the given columns from each group's latest row by year and id."""
    latest = df.groupBy(*keys).agg(F.max(struct("year", "id", *columns)).alias("last"))
    return latest.select(*keys, "last.*").drop("id")

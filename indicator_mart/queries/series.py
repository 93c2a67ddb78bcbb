"""Time series queries over the warehouse, using the current value for each natural key."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.operators import series
from indicator_mart.queries import sql_parts as sql
from indicator_mart.sources.tables import DataFolder

_BY_YEAR = f"(PARTITION BY {sql.SERIES_KEY} ORDER BY year)"


def change_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from the previous observation for every series and year."""
    return series.compute_changes(DataFolder(spark, data_dir).fact)


CHANGE_ALL_SERIES_SQL = f"""
    SELECT {sql.KEY}, value, lag(year) OVER {_BY_YEAR} AS prev_year,
           lag(value) OVER {_BY_YEAR} AS prev_value, value - prev_value AS abs_change,
           {sql.percent_change("value", "prev_value")} AS pct_change
    FROM {sql.CURRENT_VALUES}
"""


def first_to_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' total and annualized percent change from first to last observation."""
    return series.first_to_last_change(DataFolder(spark, data_dir).fact)


FIRST_TO_LAST_CHANGE_SQL = f"""
    SELECT *, {sql.percent_change("last_value", "first_value")} AS pct_change,
           if(least(first_value, last_value) > 0,
              100 * (pow(last_value / first_value, 1 / (last_year::BIGINT - first_year)) - 1),
              NULL) AS annual_pct
    FROM (
        SELECT {sql.SERIES_KEY}, min(year) AS first_year, max(year) AS last_year,
               arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
        FROM {sql.CURRENT_VALUES} GROUP BY ALL HAVING count(*) > 1
    )
"""


def peak_and_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' peak and reversals, to distinguish monotonic trends from mixed ones."""
    return series.find_peaks_and_reversals(DataFolder(spark, data_dir).fact)


PEAK_AND_REVERSAL_SQL = f"""
    WITH moves AS (
        SELECT {sql.SERIES_KEY}, abs_change > 0 AS up, lag(abs_change > 0) OVER {_BY_YEAR} AS was_up
        FROM ({CHANGE_ALL_SERIES_SQL}) WHERE abs_change <> 0
    ),
    shapes AS (
        SELECT {sql.SERIES_KEY}, count(*) FILTER (up <> was_up) AS turns,
               CASE WHEN bool_and(up) THEN 'rising' WHEN bool_or(up) THEN 'mixed'
                    ELSE 'falling' END AS shape
        FROM moves GROUP BY ALL
    ),
    peaks AS (
        SELECT {sql.SERIES_KEY}, first(year ORDER BY value DESC, year) AS peak_year,
               max(value) AS peak_value, max(value) - arg_max(value, year) AS drop_from_peak
        FROM {sql.CURRENT_VALUES} GROUP BY ALL HAVING count(*) >= 3
    )
    SELECT peaks.*, coalesce(turns, 0) AS reversals, coalesce(shape, 'flat') AS pattern
    FROM peaks LEFT JOIN shapes USING ({sql.SERIES_KEY})
"""


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series, such as values with a misplaced decimal point."""
    return series.find_outliers(DataFolder(spark, data_dir).fact)


SERIES_OUTLIERS_SQL = f"""
    WITH centred AS (
        SELECT {sql.KEY}, value, median(value) OVER (PARTITION BY {sql.SERIES_KEY}) AS series_median
        FROM {sql.CURRENT_VALUES} QUALIFY count(*) OVER (PARTITION BY {sql.SERIES_KEY}) >= 8
    ),
    scaled AS (
        SELECT *, median(abs(value - series_median)) OVER (PARTITION BY {sql.SERIES_KEY}) AS series_mad
        FROM centred
    )
    SELECT *, 0.6745 * (value - series_median) / series_mad AS score
    FROM scaled WHERE series_mad > 0 AND abs(score) > 3.5
"""


def latest_value_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per country and indicator, with its staleness in years."""
    return series.get_latest_values(DataFolder(spark, data_dir).fact)


LATEST_VALUE_SNAPSHOT_SQL = f"""
    SELECT country_code, indicator_code, year, value, obs_status,
           max(year::BIGINT) OVER (PARTITION BY indicator_code) - year AS years_behind
    FROM {sql.CURRENT_TOTALS} QUALIFY year = max(year) OVER (PARTITION BY {sql.SERIES_KEY})
"""


def step_years_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation as of each ten-year step, so sparse series are comparable."""
    return series.get_values_as_of(DataFolder(spark, data_dir).fact)


STEP_YEARS_AS_OF_SQL = f"""
    SELECT country_code, indicator_code, step_year, max(year) AS observed_year,
           arg_max(value, year) AS value
    FROM (SELECT *, unnest([1994, 2004, 2014, 2024]) AS step_year FROM {sql.CURRENT_TOTALS})
    WHERE year BETWEEN step_year - 9 AND step_year GROUP BY ALL
"""


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular series to annual frequency by interpolating gaps of up to ten years."""
    return series.interpolate_gaps(DataFolder(spark, data_dir).fact)


FILL_SERIES_GAPS_SQL = f"""
    WITH between_years AS (
        SELECT country_code, indicator_code, prev_year, prev_value, abs_change,
               year - prev_year AS distance, unnest(range(1, year - prev_year)) AS ahead
        FROM ({CHANGE_ALL_SERIES_SQL}) WHERE sex_code = '_T' AND year::BIGINT - prev_year <= 10
    )
    SELECT country_code, indicator_code, year, value, false AS interpolated
    FROM {sql.CURRENT_TOTALS}
    UNION ALL
    SELECT country_code, indicator_code, (prev_year + ahead)::INTEGER,
           if(abs(drawn) <= 1e-9, 0, drawn), true
    FROM (SELECT *, prev_value + abs_change * ahead / distance AS drawn FROM between_years)
"""

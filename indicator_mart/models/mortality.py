"""Log-linear models of mortality, which declines by a roughly constant percentage each year."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    log2,
    map_from_entries,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from indicator_mart.codes import MORTALITY, SNAPSHOT_YEAR, TOTAL, VACCINE_COVERAGE
from indicator_mart.functions.measures import clip_to_range
from indicator_mart.models.huber import fit_huber_line
from indicator_mart.operators.joins import lookup_join
from indicator_mart.operators.observations import (
    pivot_by_indicator,
    filter_finite_values,
    filter_observations,
)
from indicator_mart.sources.scratch import materialize

# Huber threshold: log residuals beyond this (about 10% of the value) are treated as outliers.
_STRAY_BEYOND = 0.1
# Bin resolution: the initial bins per unit of log value and, when a fit is refined, the
# additional bins per halving of the distance to the Huber threshold.
_BINS_PER_LOG_UNIT = 512
_BINS_PER_HALVING = 16
_SETTLED_DOUBT = 1e-11
_MAX_REFINEMENTS = 8

_FORECAST_HALF_LIFE_YEARS = 8
_MIN_YEAR_WEIGHT = 1e-6
# The exponential of anything in this range is a positive, finite double.
_LOG_RANGE = 700.0
# Two predictors whose squared correlation is this close to 1 have no unique fit.
_COLLINEAR = 1e-12


def robust_trend(
    fact: DataFrame,
    indicator: str = MORTALITY,
    base_year: int = SNAPSHOT_YEAR,
    min_years: int = 10,
) -> DataFrame:
    """Fit a Huber regression to each country's log values, including duplicate rows.

    A country may have too many rows for one task, so each year's values are first binned and
    averaged. This only affects the fit if a bin straddles the Huber threshold between inliers
    and outliers. The few affected countries are refitted with progressively finer bins around
    the thresholds of their previous fit, until the result matches the unbinned fit.
    """
    points = (
        filter_finite_values(filter_observations(fact, indicator, TOTAL))
        .filter("value > 0")
        .select(
            "country_code", _years_since(base_year).alias("x"), log("value").alias("y")
        )
    )
    is_converged = col("doubt") <= _SETTLED_DOUBT
    converged_fits = []
    fits = _fit_bins(points, min_years)
    while not (unconverged := fits.filter(~is_converged)).isEmpty():
        if len(converged_fits) == _MAX_REFINEMENTS:
            raise ArithmeticError(
                f"trends did not converge in {_MAX_REFINEMENTS} refinements"
            )
        converged_fits.append(fits.filter(is_converged))
        refit_points = lookup_join(
            points, materialize(unconverged, "doubtful-lines"), "country_code"
        )
        fits = _fit_bins(refit_points, min_years, *_distance_from_limit())
    return reduce(DataFrame.union, converged_fits, fits).select(
        "country_code",
        "point_count",
        exp("line.intercept").alias(f"fitted_{base_year}"),
        exp("line.slope").alias("yearly_factor"),
    )


def forecast(
    fact: DataFrame,
    indicator: str = MORTALITY,
    train_until: int = 2019,
    horizon: int = 2030,
    min_years: int = 10,
) -> DataFrame:
    """Forecast each country's values from a robust, recency-weighted trend.

    Each row also includes the actual value, where available, and the last training value
    as a naive baseline.
    """
    yearly_rates = pivot_by_indicator(fact, {"rate": indicator}).filter("rate > 0")
    is_training = col("year") <= train_until
    training_year = when(is_training, col("year"))
    observation = struct("year", "rate")

    def to_weighted_point(point: Column) -> Column:
        x = point["year"].cast("double") - col("last_year")
        weight = greatest(
            F.pow(2.0, x / _FORECAST_HALF_LIFE_YEARS), lit(_MIN_YEAR_WEIGHT)
        )
        return struct(
            x.alias("x"), log(point["rate"]).alias("y"), weight.alias("weight")
        )

    log_forecast = _predict_from_line(col("year").cast("double") - col("last_year"))
    return (
        yearly_rates.groupBy("country_code")
        .agg(
            sort_array(collect_list(when(is_training, observation))).alias("history"),
            map_from_entries(collect_list(when(~is_training, observation))).alias(
                "later"
            ),
            F.max(training_year).alias("last_year"),
            max_by("rate", training_year).alias("last_known"),
        )
        .filter(size("history") >= min_years)
        .withColumn(
            "line",
            fit_huber_line(transform("history", to_weighted_point), _STRAY_BEYOND),
        )
        .withColumn("year", explode(sequence(lit(train_until + 1), lit(horizon))))
        .select(
            "country_code",
            "year",
            try_element_at("later", col("year")).alias("actual"),
            "last_known",
            exp(clip_to_range(log_forecast, -_LOG_RANGE, _LOG_RANGE)).alias("forecast"),
        )
    )


def income_model(
    fact: DataFrame,
    countries: DataFrame,
    base_year: int = SNAPSHOT_YEAR,
    min_points: int = 30,
) -> DataFrame:
    """Fit an OLS regression of log mortality on vaccine coverage and year per income group.

    A single aggregation computes the covariances for the closed-form solution. In the code,
    y is log mortality, c is coverage, t is time, and two-letter names are covariances.
    """
    points = (
        pivot_by_indicator(fact, {"mortality": MORTALITY, "coverage": VACCINE_COVERAGE})
        .filter("mortality > 0 AND coverage BETWEEN 0 AND 100")
        .join(countries, "country_code")
        .withColumns(
            {"y": log("mortality"), "c": col("coverage"), "t": _years_since(base_year)}
        )
    )
    covariance_pairs = ("cc", "ct", "tt", "cy", "ty", "yy")
    moments = points.groupBy("income_group").agg(
        count("*").alias("point_count"),
        *(avg(name).alias(name) for name in "yct"),
        *((F.min(name) < F.max(name)).alias(f"{name}_varies") for name in "yct"),
        *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    cc, ct, tt, cy, ty, yy = map(col, covariance_pairs)
    determinant = cc * tt - ct * ct
    has_fit = (
        (col("point_count") >= min_points)
        & expr("y_varies AND c_varies AND t_varies")
        & (determinant > _COLLINEAR * cc * tt)
    )
    coverage_coef = when(has_fit, try_divide(cy * tt - ty * ct, determinant))
    year_coef = when(has_fit, try_divide(ty * cc - cy * ct, determinant))
    return moments.select(
        "income_group",
        "point_count",
        (col("y") - coverage_coef * col("c") - year_coef * col("t")).alias("intercept"),
        coverage_coef.alias("coverage_coef"),
        year_coef.alias("year_coef"),
        try_divide(coverage_coef * cy + year_coef * ty, yy).alias("r_squared"),
    )


def _years_since(base_year: int) -> Column:
    return col("year").cast("double") - base_year


def _predict_from_line(x: Column) -> Column:
    return col("line.intercept") + col("line.slope") * x


def _fit_bins(points: DataFrame, min_years: int, *extra_bin_keys: Column) -> DataFrame:
    """Fit a line to each country's bins. ``doubt`` bounds the gradient error from binning."""
    coarse_bin = floor(col("y") * _BINS_PER_LOG_UNIT)
    bins = points.groupBy("country_code", "x", coarse_bin, *extra_bin_keys).agg(
        struct("x", avg("y").alias("y"), count("*").alias("weight")).alias("point"),
        F.min("y").alias("low"),
        F.max("y").alias("high"),
    )

    def add_bin_error(acc: Column, bin_stats: Column) -> Column:
        low, high = (
            bin_stats[end] - _predict_from_line(bin_stats["point"]["x"])
            for end in ("low", "high")
        )
        threshold = lit(_STRAY_BEYOND)
        straddles = threshold.between(low, high) | (-threshold).between(low, high)
        return acc + when(
            straddles, bin_stats["point"]["weight"] * (high - low)
        ).otherwise(0)

    merged_bin = when(col("low") < col("high"), struct("point", "low", "high"))
    error_bound = aggregate("merged_bins", lit(0.0), add_bin_error) / col("point_count")
    fits = (
        bins.groupBy("country_code")
        .agg(
            F.sum("point.weight").alias("point_count"),
            sort_array(collect_list("point")).alias("points"),
            collect_list(merged_bin).alias("merged_bins"),
        )
        .filter(size(array_distinct("points.x")) >= min_years)
        .withColumn("line", fit_huber_line("points", _STRAY_BEYOND))
        .select("country_code", "point_count", "line", error_bound.alias("doubt"))
    )
    return materialize(fits, "trend-lines")


def _distance_from_limit() -> list[Column]:
    """Return bin keys that split exactly at the Huber threshold and are finest near it."""
    distance = F.abs(col("y") - _predict_from_line(col("x"))) - _STRAY_BEYOND
    return [distance > 0, floor(log2(F.abs(distance)) * _BINS_PER_HALVING)]

"""The risk that a country's vaccine coverage falls sharply in the next year."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    isnotnull,
    lag,
    lead,
    lit,
    log1p,
    percentile,
    when,
)

from indicator_mart.codes import VACCINE_COVERAGE
from indicator_mart.functions.measures import clip_to_range, years_between
from indicator_mart.operators.observations import pivot_by_indicator
from indicator_mart.sources.scratch import materialize

_FEATURES = ("level", "last_step", "above_recent", "volatility")
_RECENT_YEARS = 5
# Down-weight older examples, as coverage behaved differently while programmes were ramping up.
_HALF_LIFE_YEARS = 4
# Clip changes to this many percentage points, so a misplaced decimal point does not dominate.
_MAX_STEP = 20.0
_REG_PARAM = 0.001
# Round coefficients for reproducibility: floating-point sums over partitions vary between runs.
_COEFFICIENT_DECIMALS = 5


def coverage_drop_risk(
    fact: DataFrame,
    indicator: str = VACCINE_COVERAGE,
    train_until: int = 2017,
    min_drop: float = 5,
) -> DataFrame:
    """Return the predicted drop risk and actual outcome per country and year after training.

    A logistic regression trained on the earlier years captures that drops tend to follow high
    volatility and coverage above the recent median. Features never use future data.
    """
    examples = materialize(
        _build_labelled_features(fact, indicator, min_drop), "coverage-cases"
    )
    is_training = col("year") <= train_until
    log_odds = _fit_log_odds(examples.filter(is_training & isnotnull("dropped")))
    risk = 1 / (1 + exp(-log_odds))
    return examples.filter(~is_training).select(
        "country_code", "year", "coverage", "dropped", risk.alias("risk")
    )


def _build_labelled_features(
    fact: DataFrame, indicator: str, min_drop: float
) -> DataFrame:
    window = Window.partitionBy("country_code").orderBy("year")
    year = col("year")
    coverage = col("coverage")
    level = col("level")
    has_next_year = years_between(year, lead(year).over(window)) == 1
    rolling_median = percentile(level, 0.5).over(
        window.rowsBetween(1 - _RECENT_YEARS, 0)
    )
    return (
        pivot_by_indicator(fact, {"coverage": indicator})
        .withColumn("level", clip_to_range(coverage, 0.0, 100.0))
        .withColumns(
            {
                "dropped": when(
                    has_next_year, coverage - lead(coverage).over(window) >= min_drop
                ),
                "last_step": clip_to_range(
                    level - lag(level).over(window), -_MAX_STEP, _MAX_STEP
                ),
                "above_recent": clip_to_range(
                    level - rolling_median, -_MAX_STEP, _MAX_STEP
                ),
            }
        )
        .withColumn("volatility", log1p(avg(F.abs("last_step")).over(window)))
        .fillna(0.0, _FEATURES)
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    dropped = col("dropped")
    positives, negatives, max_year = train_df.agg(
        count_if(dropped), count_if(~dropped), F.max("year")
    ).first()
    if not (positives and negatives):
        return lit(math.log((positives + 1) / (negatives + 1)))
    examples = train_df.select(
        array_to_vector(array(*_FEATURES)).alias("features"),
        dropped.cast("double").alias("label"),
        F.pow(0.5, years_between(col("year"), lit(max_year)) / _HALF_LIFE_YEARS).alias(
            "weight"
        ),
    )
    model = LogisticRegression(regParam=_REG_PARAM, weightCol="weight").fit(examples)
    terms = (
        col(feature) * round(float(coefficient), _COEFFICIENT_DECIMALS)
        for feature, coefficient in zip(_FEATURES, model.coefficients, strict=True)
    )
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))

"""Yearly cross-country means, adjusted for changes in the set of reporting countries.

Each value is modelled as a year effect plus a country effect, and the two are estimated
alternately. Each iteration (sweep) is linear in the year effects: a year depends on the others
only through the countries they share. One pass over the data computes that overlap, and the
iterations then run on a year-by-year matrix per indicator, avoiding two shuffles per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.models.batches import (
    register_pickle_by_value,
    to_matrix,
    rebatch_by_group,
)
from indicator_mart.operators.observations import get_current_totals

_SERIES_KEY = ("indicator_code", "country_code")
_OVERLAPS_SCHEMA = """
    indicator_code string, year int, other_year int,
    overlap double, countries bigint, value_sum double, deviation_sum double
"""
_LEVELS_SCHEMA = """
    indicator_code string, year int, country_count bigint, plain_mean double, adjusted_mean double
"""


def coverage_adjusted_trend(fact: DataFrame, sweeps: int = 10) -> DataFrame:
    """Compute the raw and adjusted means per indicator and year, using ``sweeps`` iterations."""
    sum_cols = ("overlap", "countries", "value_sum", "deviation_sum")
    return (
        get_current_totals(fact)
        .repartition(*_SERIES_KEY)
        .sortWithinPartitions(*_SERIES_KEY)
        .mapInArrow(_compute_year_overlaps, _OVERLAPS_SCHEMA)
        .groupBy("indicator_code", "year", "other_year")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .groupBy("indicator_code")
        .applyInArrow(
            lambda overlaps: _fit_year_levels(overlaps, sweeps), _LEVELS_SCHEMA
        )
    )


def _compute_year_overlaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each pair of years, sum 1 / series length over the countries that report both.

    Per-year aggregates are stored on the diagonal rows, where ``year == other_year``.
    """
    for batch in rebatch_by_group(batches, _SERIES_KEY):
        for code in pc.unique(batch["indicator_code"]):
            years, values = to_matrix(
                batch.filter(pc.equal(batch["indicator_code"], code)), "year"
            )
            reported = ~np.isnan(values)
            overlap = reported.T @ (reported / reported.sum(axis=1, keepdims=True))
            deviations = values - np.nanmean(values, axis=1, keepdims=True)
            year_idx, other_idx = np.nonzero(overlap)
            is_diagonal = year_idx == other_idx
            yield pa.RecordBatch.from_pydict(
                {
                    "indicator_code": pa.repeat(code, len(year_idx)),
                    "year": years.take(year_idx),
                    "other_year": years.take(other_idx),
                    "overlap": overlap[year_idx, other_idx],
                    "countries": reported.sum(axis=0)[year_idx] * is_diagonal,
                    "value_sum": np.nansum(values, axis=0)[year_idx] * is_diagonal,
                    "deviation_sum": np.nansum(deviations, axis=0)[year_idx]
                    * is_diagonal,
                }
            )


def _fit_year_levels(overlaps: pa.Table, sweeps: int) -> pa.Table:
    diagonal = overlaps.filter(pc.equal(overlaps["year"], overlaps["other_year"]))
    years = diagonal["year"].combine_chunks()
    overlap = np.zeros((len(years), len(years)))
    cells = tuple(
        pc.index_in(overlaps[name], years).to_numpy() for name in ("year", "other_year")
    )
    overlap[cells] = overlaps["overlap"].to_numpy()
    country_counts = diagonal["countries"].to_numpy()
    # Country effects start at zero, so the first iteration gives the unadjusted mean.
    level = plain_mean = diagonal["value_sum"].to_numpy() / country_counts
    for _ in range(sweeps - 1):
        level = (
            diagonal["deviation_sum"].to_numpy() + overlap @ level
        ) / country_counts
    return pa.table(
        {
            "indicator_code": diagonal["indicator_code"],
            "year": years,
            "country_count": country_counts,
            "plain_mean": plain_mean,
            "adjusted_mean": level,
        }
    )


register_pickle_by_value(__name__)

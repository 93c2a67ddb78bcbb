"""Pearson correlations between indicators, using pairwise-complete observations.

Value pairs are never materialized. Each task pivots a batch of points into a matrix and reduces
it to centred moments per indicator pair, which Spark then merges.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from indicator_mart.models.batches import (
    register_pickle_by_value,
    to_matrix,
    rebatch_by_group,
)
from indicator_mart.operators.joins import lookup_join
from indicator_mart.operators.observations import get_current_totals
from indicator_mart.sources.scratch import materialize

_PAIR_KEY = ["indicator_a", "indicator_b"]
# A centred sum of squares below this fraction of the raw sum of squares has lost at least
# four digits to cancellation.
_CANCELLATION_THRESHOLD = 1e-4
_MOMENTS_SCHEMA = """
    indicator_a string, indicator_b string, points bigint,
    mean_a double, spread_a double, mean_b double, spread_b double, co_spread double
"""


def indicator_correlations(fact: DataFrame, min_points: int = 30) -> DataFrame:
    """Correlate the current totals of each indicator pair across countries and years."""
    return pairwise_correlations(
        get_current_totals(fact), ["country_code", "year"], min_points
    )


def pairwise_correlations(
    df: DataFrame, point: Sequence[str], min_points: int
) -> DataFrame:
    """Correlate indicator pairs, given one finite ``value`` per point and ``indicator_code``.

    The correlation is null where either indicator is constant over the shared points.
    """
    by_point = df.select(*point, "indicator_code", "value").repartition(*point)
    moments = by_point.sortWithinPartitions(*point).mapInArrow(
        partial(_compute_moments, point), _MOMENTS_SCHEMA
    )
    moments = materialize(moments, "moments")
    weight = col("points")
    pooled_means = moments.groupBy(*_PAIR_KEY).agg(
        *(
            (F.sum(weight * col(f"mean_{s}")) / F.sum(weight)).alias(f"centre_{s}")
            for s in "ab"
        )
    )
    delta_a, delta_b = (col(f"mean_{side}") - col(f"centre_{side}") for side in "ab")
    a_varies, b_varies = (
        (F.max(f"spread_{side}") > 0) | (F.min(f"mean_{side}") < F.max(f"mean_{side}"))
        for side in "ab"
    )
    correlation = try_divide(
        F.sum(col("co_spread") + weight * delta_a * delta_b),
        sqrt(F.sum(col("spread_a") + weight * delta_a * delta_a))
        * sqrt(F.sum(col("spread_b") + weight * delta_b * delta_b)),
    )
    return (
        lookup_join(moments, materialize(pooled_means, "centres"), _PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum(weight).alias("point_count"),
            when(a_varies & b_varies, correlation).alias("correlation"),
        )
        .filter(col("point_count") >= min_points)
    )


def _compute_moments(
    point: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute counts, means and centred second moments per batch and indicator pair.

    In each moment matrix, cell [a, b] describes indicator a over the points it shares with b.
    """
    for batch in rebatch_by_group(batches, point):
        codes, matrix = to_matrix(batch, "indicator_code")
        is_present = ~np.isnan(matrix)
        mask = is_present.astype(float)
        values = np.where(is_present, matrix, 0)
        counts = mask.T @ mask
        mean = values.T @ mask / np.maximum(counts, 1)
        sum_squares = (values * values).T @ mask
        m2 = sum_squares - counts * mean * mean
        co_moment = values.T @ values - counts * mean * mean.T

        # These subtractions suffer catastrophic cancellation for near-constant indicators.
        # Recompute such pairs shifted by their first shared point, which is exact for a constant.
        is_unstable = (m2 <= _CANCELLATION_THRESHOLD * sum_squares) & (counts > 1)
        for a, b in zip(
            *np.nonzero(np.triu(is_unstable | is_unstable.T, 1)), strict=True
        ):
            shared = matrix[np.ix_(is_present[:, a] & is_present[:, b], [a, b])]
            pair_means = shared[0] + (shared - shared[0]).mean(axis=0)
            deviations = shared - pair_means
            mean[a, b], mean[b, a] = pair_means
            (m2[a, b], co_moment[a, b]), (_, m2[b, a]) = deviations.T @ deviations

        a, b = np.nonzero(np.triu(counts, 1))
        yield pa.RecordBatch.from_pydict(
            {
                "indicator_a": codes.take(a),
                "indicator_b": codes.take(b),
                "points": counts[a, b].astype(np.int64),
                "mean_a": mean[a, b],
                "spread_a": m2[a, b],
                "mean_b": mean[b, a],
                "spread_b": m2[b, a],
                "co_spread": co_moment[a, b],
            }
        )


register_pickle_by_value(__name__)

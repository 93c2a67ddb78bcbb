"""Streaming jobs over the publisher's revisions, which may arrive out of order or duplicated.

Results must not depend on how late a revision is, so these jobs set no watermark and their
state grows with the number of revisions. State is kept on disk, in the RocksDB state store.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    pmod,
    to_date,
    try_divide,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from indicator_mart.codes import FEMALE, MALE, MORTALITY, TOTAL
from indicator_mart.functions.measures import percent_change
from indicator_mart.operators.joins import (
    estimated_bytes,
    lookup_join,
    with_bloom_filter_flag,
)
from indicator_mart.operators.observations import (
    TOTAL_KEY,
    get_current_values,
    filter_finite_values,
    filter_observations,
)
from indicator_mart.operators.revisions import (
    has_complete_key,
    get_latest_versions,
    winning_revisions,
)
from indicator_mart.schemas import NATURAL_KEY, SERIES_KEY
from indicator_mart.session import get_shuffle_partitions
from indicator_mart.sources.releases import Release, Target
from indicator_mart.sources.scratch import cached, materialize, scratch_scope
from indicator_mart.streaming import runner
from indicator_mart.streaming.redelivery import deduplicate_stream

# Snapshot interval in batches. Part of the on-disk layout: readers use it to locate snapshots.
SNAPSHOT_EVERY = 50

_LATEST = "latest_revisions"
_QUALITY = "daily_quality"
_ALERTS = "revision_alerts"
_PAIRS = "sex_gaps"
_AVERAGES = "group_averages"
_CELL_SUMS = "cell_sums"
_SHARD_SUMS = "shard_sums"

_BASELINE_PART_BYTES = 64 * 1024 * 1024
_MOST_BASELINE_PARTS = 65_536

# The on-disk layout and the state of running streams also depend on these values.
_SHARDS_PER_YEAR = 64
_MALE_STRIPES = 4
_FEMALE_STRIPES = 2

_SUMS = ("rows", "values", "sum")


def start_latest_revisions(
    revisions: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest revision for each natural key.

    Each batch writes only the keys it changed. Periodically a batch writes a full snapshot
    instead, so readers only need the last snapshot and the changes since.
    """
    deduplicated = _deduplicate_revisions(
        revisions, *NATURAL_KEY, "issued_at", "withdrawn", "value"
    )
    latest = winning_revisions(
        deduplicated, ["value"], F.count("*").alias("revision_count")
    ).select(
        *NATURAL_KEY, "revision_id", "issued_at", "withdrawn", "value", "revision_count"
    )

    def write_batch(changes: DataFrame, release: Release) -> None:
        if release.number > 0 and release.number % SNAPSHOT_EVERY == 0:
            previous = _read_changes_up_to(
                Target(changes.sparkSession, target), release.number - 1
            )
            changes = get_latest_versions(
                changes.union(previous), NATURAL_KEY, "revision_count"
            )
        release.write(_LATEST, changes)

    return runner.publish_batches(latest, target, "update", write_batch, every)


def read_latest_revisions(spark: SparkSession, target: str) -> DataFrame:
    folder = Target(spark, target)
    changes = _read_changes_up_to(folder, folder.current().number)
    return get_latest_versions(changes, NATURAL_KEY, "revision_count")


def start_quality_monitor(
    revisions: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    sexes: DataFrame,
    target: str,
    every: str | None = None,
    late_after_hours: int = 24,
) -> StreamingQuery:
    """Maintain daily counts of late, incomplete and orphaned revisions.

    Each batch adds its counts to the totals published by the previous batch.
    """
    dimensions = {
        "country_code": countries,
        "indicator_code": indicators,
        "sex_code": sexes,
    }
    deduplicated = _deduplicate_revisions(
        revisions, *NATURAL_KEY, "issued_at", "received_at", "withdrawn", "value"
    )

    def write_batch(batch: DataFrame, release: Release) -> None:
        with cached(batch):
            counts = _aggregate_daily_quality(batch, dimensions, late_after_hours)
            if release.number > 0:
                previous = Target(batch.sparkSession, target).numbered(
                    release.number - 1
                )
                counts = counts.union(previous.read(_QUALITY, counts.schema))
            totals = [F.sum(name).alias(name) for name in counts.columns[1:]]
            release.write(_QUALITY, counts.groupBy("issue_day").agg(*totals))

    return runner.publish_batches(deduplicated, target, "append", write_batch, every)


def read_daily_quality(spark: SparkSession, target: str) -> DataFrame:
    return Target(spark, target).current().read(_QUALITY)


def start_alerts(
    revisions: DataFrame,
    fact: DataFrame,
    target: str,
    every: str | None = None,
    change_threshold: float = 0.25,
) -> StreamingQuery:
    """Append an alert when a revision's relative change to a stored value exceeds the threshold.

    The fact table is read once at startup and materialized as a bucketed baseline of current
    values. Each batch reads only the buckets containing its keys, and shuffles only the values
    it may revise. Restart the job after a new load.
    """
    valid_revisions = filter_finite_values(
        revisions.filter(has_complete_key() & ~col("withdrawn"))
    )
    value = col("value")
    stored_value = col("stored_value")
    bucket = _baseline_bucket(fact).alias("part")
    current = get_current_values(fact).select(
        *NATURAL_KEY, value.alias("stored_value"), bucket
    )
    current = materialize(current, "baseline", partition_by="part")

    def write_batch(batch: DataFrame, release: Release) -> None:
        with cached(batch), scratch_scope(batch.sparkSession):
            # Using the batch on both sides of the join would miss the cache and recompute it.
            keys = materialize(batch.select(*NATURAL_KEY), "revised-keys")
            baseline = current.filter(
                _build_bucket_filter(batch.select(bucket), "part")
            )
            baseline = with_bloom_filter_flag(baseline, keys, NATURAL_KEY, "may_change")
            alerts = (
                lookup_join(batch, baseline.filter("may_change"), NATURAL_KEY)
                .filter(
                    F.abs(value - stored_value) > F.abs(stored_value) * change_threshold
                )
                .select("revision_id", *NATURAL_KEY, stored_value, value)
                .withColumn("pct_change", percent_change(value, stored_value))
            )
            release.write(_ALERTS, alerts)

    deduplicated = _deduplicate_revisions(valid_revisions, *NATURAL_KEY, "value")
    return runner.publish_batches(deduplicated, target, "append", write_batch, every)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    return Target(spark, target).read_appended(_ALERTS)


def start_sex_gaps(
    revisions: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append the value gap for each pair of male and female revisions issued within an hour.

    The join key includes a two-hour bucket of the issue time, so a male revision is compared with
    only two buckets, however often its observation is revised. The key also has a salt per sex:
    a revision is hashed to one salt for its own sex and replicated across all salts for the other.
    This splits a hot key's pairs eight ways, at the cost of four copies of each revision in state.
    """
    published = revisions.filter(has_complete_key() & ~col("withdrawn"))
    payload_columns = ("issued_at", "value")

    def build_join_side(prefix: str, sex: str, **extra_keys: Column) -> DataFrame:
        prefixed = (
            col(name).alias(f"{prefix}_{name}")
            for name in ("revision_id", *payload_columns)
        )
        deduplicated = _deduplicate_revisions(
            filter_observations(published, sex=sex), *TOTAL_KEY, *payload_columns
        )
        return deduplicated.withColumns(extra_keys).select(
            *TOTAL_KEY, *extra_keys, *prefixed
        )

    hour = unix_date(to_date("issued_at")) * 24 + F.hour("issued_at")
    male = build_join_side(
        "male",
        MALE,
        period=explode(array(floor((hour - 1) / 2), floor((hour + 1) / 2))),
        male_stripe=_revision_salt(_MALE_STRIPES),
        female_stripe=_explode_salts(_FEMALE_STRIPES),
    )
    female = build_join_side(
        "female",
        FEMALE,
        period=floor(hour / 2),
        male_stripe=_explode_salts(_MALE_STRIPES),
        female_stripe=_revision_salt(_FEMALE_STRIPES),
    )
    pairs = (
        male.join(female, [*TOTAL_KEY, "period", "male_stripe", "female_stripe"])
        .filter(
            F.abs(col("male_issued_at") - col("female_issued_at")) <= _hours_interval(1)
        )
        .select(
            "male_revision_id",
            "female_revision_id",
            *TOTAL_KEY,
            "male_value",
            "female_value",
        )
        .withColumn("gap", col("male_value") - col("female_value"))
    )
    return runner.append_to_table(pairs, target, _PAIRS, every)


def read_sex_gaps(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/{_PAIRS}")


def start_group_averages(
    revisions: DataFrame,
    fact: DataFrame,
    countries: DataFrame,
    target: str,
    every: str | None = None,
    indicator: str = MORTALITY,
) -> StreamingQuery:
    """Maintain the mean per income group and year as corrections and withdrawals arrive.

    The first batch aggregates the fact table into sharded sums per (country, year) cell. Later
    batches rewrite only shards whose latest revisions changed, recomputing their totals so that
    rounding errors do not accumulate. Each shard's totals record which batch stores its cells.
    """
    cell_key = ["country_code", "year"]
    bucket = pmod(xxhash64("country_code"), lit(_SHARDS_PER_YEAR))
    shard = col("year").cast("bigint") * _SHARDS_PER_YEAR + bucket
    income_groups = countries.select("country_code", "income_group")

    def aggregate_cells(df: DataFrame, is_included: Column, batch: int) -> DataFrame:
        value = when(is_included, col("value"))
        sums = df.groupBy(*cell_key).agg(
            count_if(is_included), F.count(value), F.sum(value)
        )
        enriched = sums.toDF(*cell_key, *_SUMS).join(income_groups, "country_code")
        return enriched.withColumns({"shard": shard, "batch": lit(batch)})

    def write_batch(changes: DataFrame, release: Release) -> None:
        folder = Target(changes.sparkSession, target)
        with cached(
            aggregate_cells(changes, ~col("withdrawn"), release.number)
        ) as revised_cells:
            if release.number == 0:
                existing_cells = aggregate_cells(
                    filter_observations(fact, indicator, TOTAL), lit(True), -1
                )
                unchanged_shards = None
            else:
                is_changed = _build_bucket_filter(revised_cells, "shard")
                previous_shards = folder.numbered(release.number - 1).read(_SHARD_SUMS)
                source_batches = (
                    previous_shards.filter(is_changed)
                    .select("batch")
                    .distinct()
                    .collect()
                )
                batch_ids = {release.number - 1, *(row.batch for row in source_batches)}
                existing_cells = folder.read_appended(_CELL_SUMS, batch_ids).filter(
                    is_changed
                )
                unchanged_shards = previous_shards.filter(~is_changed)
            cells = get_latest_versions(
                revised_cells.unionByName(existing_cells), cell_key, "batch"
            )
            _write_averages(
                release,
                cells.withColumn("batch", lit(release.number)),
                unchanged_shards,
            )

    latest = winning_revisions(
        filter_observations(revisions, indicator, TOTAL), ["value"]
    )
    return runner.publish_batches(latest, target, "update", write_batch, every)


def read_group_averages(spark: SparkSession, target: str) -> DataFrame:
    return Target(spark, target).current().read(_AVERAGES)


def _write_averages(
    release: Release, cells: DataFrame, unchanged_shards: DataFrame | None
) -> None:
    # Sort by shard so later batches can use file statistics to skip shards they do not need.
    release.write(_CELL_SUMS, cells.repartition("shard").sortWithinPartitions("shard"))
    totals = [F.sum(name).alias(name) for name in _SUMS]
    stored_cells = release.read(_CELL_SUMS, cells.schema)
    shards = stored_cells.groupBy("shard", "batch", "income_group", "year").agg(*totals)
    release.write(
        _SHARD_SUMS,
        shards if unchanged_shards is None else shards.unionByName(unchanged_shards),
    )
    groups = (
        release.read(_SHARD_SUMS, shards.schema)
        .groupBy("income_group", "year")
        .agg(*totals)
    )
    averages = groups.filter("rows > 0").select(
        "income_group",
        "year",
        try_divide("sum", "values").alias("avg_mortality_rate"),
        col("rows").alias("country_count"),
    )
    release.write(_AVERAGES, averages)


def _baseline_bucket(fact: DataFrame) -> Column:
    """Return the baseline bucket that stores a key's current value.

    Buckets subdivide the partitions of a shuffle by natural key, so the tasks that compute current
    values write whole buckets, one file each, without another shuffle.
    """
    num_partitions = get_shuffle_partitions(fact.sparkSession)
    target_buckets = min(
        max(1, estimated_bytes(fact) // _BASELINE_PART_BYTES), _MOST_BASELINE_PARTS
    )
    # Cast the year because equal values only hash equally if they have the same type.
    key_hash = F.hash(*SERIES_KEY, col("year").try_cast("int"))
    return pmod(
        key_hash, lit(num_partitions * math.ceil(target_buckets / num_partitions))
    )


def _build_bucket_filter(batch: DataFrame, bucket_column: str) -> Column:
    """Build a pushdown filter for the buckets in a batch. The bucket count must be bounded."""
    bucket_ids = [
        str(bucket) for (bucket,) in batch.select(bucket_column).distinct().collect()
    ]
    return (
        expr(f"{bucket_column} IN ({', '.join(bucket_ids)})")
        if bucket_ids
        else lit(False)
    )


def _deduplicate_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate revisions by ``revision_id``, keeping the ID and the given columns."""
    return deduplicate_stream(revisions.select("revision_id", *columns), "revision_id")


def _revision_salt(num_salts: int) -> Column:
    return pmod(F.hash("revision_id"), lit(num_salts))


def _explode_salts(num_salts: int) -> Column:
    return explode(lit(list(range(num_salts))))


def _read_changes_up_to(folder: Target, batch: int) -> DataFrame:
    """Read the last snapshot at or before a batch, plus later changes through that batch."""
    return folder.read_appended(
        _LATEST, range(batch - batch % SNAPSHOT_EVERY, batch + 1)
    )


def _hours_interval(count: int) -> Column:
    return make_dt_interval(hours=lit(count))


def _aggregate_daily_quality(
    revisions: DataFrame, dimensions: dict[str, DataFrame], late_after_hours: int
) -> DataFrame:
    is_orphan = lit(False)
    for key, dimension in dimensions.items():
        known_keys = dimension.select(key, lit(True).alias(f"known_{key}"))
        revisions = lookup_join(revisions, known_keys, key, "left")
        is_orphan |= isnotnull(key) & isnull(f"known_{key}")
    is_late = col("received_at") - col("issued_at") > _hours_interval(late_after_hours)
    return revisions.groupBy(to_date("issued_at").alias("issue_day")).agg(
        F.count("*").alias("revision_count"),
        count_if(is_late).alias("late_count"),
        count_if(~has_complete_key()).alias("null_key_count"),
        count_if(~col("withdrawn") & isnull("value")).alias("null_value_count"),
        count_if(is_orphan).alias("orphan_count"),
    )

"""Reader for CSV files whose headers vary from file to file.

Spark's CSV source applies one column order to all files and cannot split files in multiline
mode. This module avoids both limitations. It reads either a table of file contents or a
directory, and produces the same *records* table from both:

    file_id, file_name, bad_quote
    n_columns, missing_required, missing_optional, positions    header metadata
    record_no, record                                           record 0 is the header

Every file has a record 0, even if it is empty, so that audits cover all files. A file with an
unclosed quote, or with text after a cell's closing quote, cannot be safely split into records.
Regardless of size, it is flagged as ``bad_quote`` and otherwise treated as empty.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    lit,
    nullifzero,
    posexplode_outer,
    raise_error,
    regexp_replace,
    reverse,
    row_number,
    shiftleft,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from indicator_mart.errors import MalformedQuoteError, MissingColumnsError
from indicator_mart.functions import cells, csv_text
from indicator_mart.operators.joins import estimated_bytes, lookup_join
from indicator_mart.schemas import FEED_HEADERS, OPTIONAL_HEADERS, REQUIRED_HEADERS
from indicator_mart.sources import csv_blocks
from indicator_mart.sources.scratch import materialize
from indicator_mart.sources.tables import create_inline_table

WHOLE_FILE_BYTES = 16 * 1024 * 1024

# File extensions that Spark decompresses on read, and gzip's maximum compression ratio.
_COMPRESSED_NAME = r"\.(gz|gzip|deflate|bz2|lz4|snappy|zst|zstd)$"
_LARGEST_EXPANSION = 1032

# Three times the 2 GiB size limit of a single column value.
_NO_CELL_DOMINATES_BYTES = 6 * 1024**3
_RECORDS_PER_DEAL = 256

_FILE = ("file_id", "file_name")
_LAYOUT = (
    "bad_quote",
    "n_columns",
    "missing_required",
    "missing_optional",
    "positions",
)
# Low bits of an export's seq hold the record number; high bits hold the file index in path order.
_RECORD_BITS = 40


def extract_records(files: DataFrame) -> DataFrame:
    """Extract CSV records from a DataFrame of (file_id, file_name, content).

    Small inputs are repartitioned across the cores, since a single file can cause skew. In large
    inputs no single file can be big enough to dominate, so the shuffle is skipped.
    """
    records = _split_contents(files)
    if estimated_bytes(files) > _NO_CELL_DOMINATES_BYTES:
        return records
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    return records.repartition(
        num_partitions, "file_id", floor(col("record_no") / _RECORDS_PER_DEAL)
    )


def read_records(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read UTF-8 CSV records from a file, directory or glob.

    Files up to ``whole_file_bytes`` are read whole, and larger files in parallel blocks. Both
    methods produce the same records. The file ID is a hash of the path and content, so it is
    stable across runs until the file changes.
    """
    return reduce(DataFrame.union, _read_records_by_size(spark, path, whole_file_bytes))


def _read_records_by_size(
    spark: SparkSession, path: str, whole_file_bytes: Column | int
) -> list[DataFrame]:
    """Return small-file records, then any large-file records (already materialized to scratch)."""
    file_name = _normalise_file_name(col("_metadata.file_path"))
    file_size = col("_metadata.file_size")
    whole_files = spark.read.text(path, wholetext=True)
    small_files = whole_files.filter(file_size <= whole_file_bytes).select(
        file_name, col("value").alias("content")
    )
    # Scans skip zero-byte files, so recover them from the file listing.
    listing = create_inline_table(
        spark, zip(whole_files.inputFiles()), StructType().add("path", "string")
    )
    listing = listing.select(_normalise_file_name(col("path")))
    scanned_files = spark.read.format("binaryFile").load(path).select(file_name)
    empty_files = listing.join(scanned_files, "file_name", "left_anti")
    contents = small_files.unionByName(empty_files, allowMissingColumns=True)
    records = _split_contents(
        contents.withColumn("file_id", xxhash64("file_name", "content"))
    )

    lines = spark.read.text(path, lineSep="\n").filter(file_size > whole_file_bytes)
    if lines.isEmpty():
        return [records]
    large_files, large_file_records = csv_blocks.assemble_records(
        lines.select(
            xxhash64(file_name).alias("path_id"),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("line"),
        )
    )
    large_files = (
        large_files.join(
            listing.withColumn("path_id", xxhash64("file_name")), "path_id"
        )
        .join(large_file_records.filter("record_no = 0"), "path_id", "left")
        .withColumns({"file_id": xxhash64("file_name", "hash"), "record_no": lit(0)})
    )
    headers = materialize(
        _with_header_layout(large_files, col("record")), "csv-layouts"
    )
    layouts = headers.select("path_id", *_FILE, *_LAYOUT)
    data_records = lookup_join(
        large_file_records.filter("record_no > 0"), layouts, "path_id"
    )
    return [
        records,
        headers.select(records.columns),
        data_records.select(records.columns),
    ]


def has_required_headers() -> Column:
    return size("missing_required") == 0


def with_feed_columns(records: DataFrame) -> DataFrame:
    """Parse each record into the ten feed columns, treating missing cells as empty."""
    # The explode blocks filter and join pushdown, which would re-split the record for each one.
    with_cells = records.withColumn(
        "cells", explode(array(csv_text.split_raw_cells(col("record"))))
    )
    with_raw_columns = with_cells.withColumns(
        {
            name: get("cells", get("positions", index))
            for index, name in enumerate(FEED_HEADERS)
        }
    )
    unquoted_columns = {
        name: cells.text(csv_text.unquoted(col(name))) for name in FEED_HEADERS
    }
    return with_raw_columns.withColumns(unquoted_columns).drop(
        "cells", "record", "positions"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse data records into string columns, skipping files that lack a required header.

    Fails on a file with malformed quoting rather than silently dropping it.
    """
    quote_error = raise_error(
        concat("file_name", lit(f" {MalformedQuoteError.PROBLEM}"))
    )
    should_parse = has_required_headers() & (col("record_no") > 0)
    valid_records = records.filter(
        when(col("bad_quote"), quote_error).otherwise(should_parse)
    )
    return with_feed_columns(valid_records).select(
        "file_id", "record_no", *FEED_HEADERS
    )


def audit_headers(records: DataFrame) -> DataFrame:
    """Count each file's missing headers and records with fewer or more cells than its header."""
    cell_count_diff = array_size(csv_text.split_raw_cells(col("record"))) - col(
        "n_columns"
    )
    return (
        records.withColumn("surplus", cell_count_diff)
        .groupBy(
            "file_id",
            "n_columns",
            size("missing_required").alias("missing_required"),
            size("missing_optional").alias("missing_optional"),
        )
        .agg(
            F.max("record_no").alias("n_records"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
        )
    )


def read_export(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a single- or multi-file export as a feed, assigning ``seq`` in path and record order.

    Records are materialized to scratch once, so later file changes cannot affect the validated
    feed. Fails on malformed quoting or a missing required column. Compressed files are sized by
    their worst-case uncompressed size to avoid reading a large text as a single value.
    """
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_NAME)
    size_threshold = whole_file_bytes / when(
        is_compressed, _LARGEST_EXPANSION
    ).otherwise(1)
    small_file_df, *large_file_dfs = map(
        with_feed_columns, _read_records_by_size(spark, path, size_threshold)
    )
    parsed = reduce(
        DataFrame.union, large_file_dfs, materialize(small_file_df, "export")
    )
    headers = parsed.filter("record_no = 0")
    # The unpartitioned window has one row per file, no more than Spark's in-memory file listing.
    indexed_files = headers.withColumn(
        "place", row_number().over(Window.orderBy("file_name")) - 1
    )
    indexed_files = materialize(indexed_files.drop(*FEED_HEADERS), "export-files")
    file_to_validate = indexed_files.orderBy(has_required_headers(), "place").first()
    if file_to_validate is None:
        raise MissingColumnsError(path, list(REQUIRED_HEADERS.values()))
    if file_to_validate.bad_quote:
        raise MalformedQuoteError(file_to_validate.file_name)
    if file_to_validate.missing_required:
        raise MissingColumnsError(
            file_to_validate.file_name, file_to_validate.missing_required
        )
    seq = shiftleft(col("place").cast("bigint"), _RECORD_BITS) + col("record_no")
    data_records = lookup_join(
        parsed.filter("record_no > 0"),
        indexed_files.select("file_id", "place"),
        "file_id",
    )
    return data_records.select(seq.alias("seq"), *FEED_HEADERS)


def _normalise_file_name(path: Column) -> Column:
    # A URI with no host appears as "file:///a" in listings but as "file:/a" in scans.
    return regexp_replace(path, r"^(\w+):///", "$1:/").alias("file_name")


def _split_contents(files: DataFrame) -> DataFrame:
    text = csv_text.strip_byte_order_mark(col("content"))
    files = files.withColumn(
        "bad_quote", csv_text.has_valid_quoting(text).eqNullSafe(False)
    )
    content = when(~col("bad_quote"), text)
    records = posexplode_outer(csv_text.split_records(content)).alias(
        "record_no", "record"
    )
    return (
        _with_header_layout(files, csv_text.first_record(content))
        .select(*_FILE, *_LAYOUT, records)
        .withColumn("record_no", zeroifnull("record_no").cast("bigint"))
    )


def _with_header_layout(files: DataFrame, header_record: Column) -> DataFrame:
    """Add each file's missing headers and feed column positions, using the last of any duplicates."""
    header_names = transform(csv_text.split_raw_cells(header_record), csv_text.unquoted)
    header = col("header")

    def find_last_index(header_name: Column) -> Column:
        reverse_position = nullifzero(array_position(reverse(header), header_name))
        return (size(header) - reverse_position).cast("int")

    return files.withColumn("header", coalesce(header_names, array())).withColumns(
        {
            "n_columns": size(header),
            "missing_required": array_except(
                lit(list(REQUIRED_HEADERS.values())), header
            ),
            "missing_optional": array_except(
                lit(list(OPTIONAL_HEADERS.values())), header
            ),
            "positions": transform(lit(list(FEED_HEADERS.values())), find_last_index),
        }
    )

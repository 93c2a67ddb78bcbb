"""Deduplication of repeated runs of lines using winnowing. No Python runs on executors.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum line hash of every window as a
fingerprint. A window is the shortest run that is long enough to delete, so two copies of such a
run are guaranteed to share a fingerprint. Each occurrence of a repeated fingerprint is extended in
both directions into candidate runs, and identical runs are matches. Grouping runs by hash instead
of comparing them pairwise keeps the cost linear, even for a line that appears in every document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    btrim,
    col,
    collect_set,
    flatten,
    get,
    ifnull,
    inline,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from indicator_mart.llm.columns import document_key, with_document_key, let
from indicator_mart.operators.joins import broadcast_if_small, lookup_join
from indicator_mart.sources.scratch import materialize, materialize_job_result

_WHITESPACE = " \t\v\f\r"


@dataclass(frozen=True)
class MinRunLength:
    """Minimum length of a repeated run to delete. Reaching either threshold is enough."""

    lines: int = 3
    words: int = 50

    @property
    def extension(self) -> int:
        """Maximum lines a match is extended to. Longer matches are covered by overlapping runs."""
        return max(2, self.lines)

    def is_reached(self, line_count: Column, word_count: Column) -> Column:
        return (line_count >= self.lines) | (word_count >= self.words)


def repeated_line_report(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Return doc_id, the deduplicated text and removed_lines for each ``(doc_id, text)`` row.

    A line is removed if it is in a run of at least ``min_run`` that also starts earlier, in the
    same document or one with a smaller id, so its first occurrence is always kept. Lines are
    numbered from 0 and trimmed for comparison. Blank lines are not compared and are removed only
    inside a run. Null and empty texts are returned unchanged. Cost is linear in text length.

    Null ids sort last. Rows with the same id and text get the same result, and different texts
    with the same id are ordered by hash.
    """
    annotated = _with_removed_lines(docs.select("doc_id", "text"), min_run)
    return annotated.select(
        "row.doc_id", _remaining_text().alias("text"), "removed_lines"
    )


def delete_repeated_lines(
    docs: DataFrame, min_run: MinRunLength = MinRunLength()
) -> DataFrame:
    """Remove repeated lines, preserving all columns and dropping documents that become blank."""
    deduped = _with_removed_lines(docs, min_run).withColumn(
        "row", col("row").withField("text", _remaining_text())
    )
    is_unchanged = F.size("removed_lines") == 0
    return deduped.filter(is_unchanged | col("row.text").rlike(r"\S")).select("row.*")


def _with_removed_lines(docs: DataFrame, min_run: MinRunLength) -> DataFrame:
    def find_duplicate_lines() -> DataFrame:
        fingerprints = let(
            _hash_lines(col("text")), lambda lines: _winnow(lines, min_run)
        )
        positions = materialize(
            docs.select(document_key(), fingerprints.alias("all")), "positions"
        )
        positions = positions.select("key", inline("all"))
        repeated = positions.groupBy("fingerprint").count().filter(col("count") > 1)
        repeated = materialize(repeated.select("fingerprint"), "fingerprints")
        candidates = lookup_join(positions, repeated, "fingerprint")
        runs = materialize(_extend_runs(candidates, min_run), "runs")

        start = struct("key", "first")
        origins = runs.groupBy("run").agg(
            F.min(start).alias("origin"), F.max(start).alias("end")
        )
        origins = materialize(
            origins.filter(col("origin") < col("end")).drop("end"), "origins"
        )
        duplicate_runs = lookup_join(runs, origins, "run").filter(start > col("origin"))
        line_numbers = array_distinct(flatten(collect_set(sequence("first", "last"))))
        return duplicate_runs.groupBy("key").agg(
            sort_array(line_numbers).alias("removed_lines")
        )

    removed_lines = materialize_job_result(
        docs.sparkSession, find_duplicate_lines, "removed-lines"
    )
    annotated = with_document_key(docs).join(
        broadcast_if_small(removed_lines), "key", "left"
    )
    return annotated.withColumn("removed_lines", ifnull("removed_lines", array()))


def _hash_lines(text: Column) -> Column:
    """Return the line number, hash and word count of each non-blank line."""
    lines = transform(
        split(text, "\n"),
        lambda line, line_number: struct(
            line_number.alias("number"),
            xxhash64(btrim(line, lit(_WHITESPACE))).alias("hash"),
            regexp_count(line, lit(r"\S+")).alias("words"),
        ),
    )
    return F.filter(lines, lambda line: line["words"] > 0)


def _winnow(lines: Column, min_run: MinRunLength) -> Column:
    """Select each window's rightmost minimum hash as ``fingerprint``, with context in ``around``."""

    def make_window(size: Column, word_count: Column, min_idx: Column) -> Column:
        return struct(
            size.alias("size"), word_count.alias("words"), min_idx.alias("minimum")
        )

    def is_complete(window: Column) -> Column:
        return min_run.is_reached(window["size"], window["words"])

    def extend_window(acc: Column, idx: Column) -> Column:
        line = get(lines, idx)
        is_new_min = line["hash"] <= get(lines, acc["minimum"])["hash"]
        min_idx = when(is_new_min, idx).otherwise(acc["minimum"])
        extended = make_window(acc["size"] + 1, acc["words"] + line["words"], min_idx)
        return when(is_complete(acc) | line.isNull(), acc).otherwise(extended)

    def find_min_index(_: Column, start: Column) -> Column:
        return aggregate(
            sequence(start, start + (min_run.lines - 1)),
            make_window(lit(0), lit(0), start),
            extend_window,
            lambda window: when(is_complete(window), window["minimum"]),
        )

    def make_fingerprint(idx: Column) -> Column:
        context_indices = sequence(
            idx - (min_run.extension - 1), idx + (min_run.extension - 1)
        )
        return struct(
            get(lines, idx)["hash"].alias("fingerprint"),
            transform(context_indices, lambda i: get(lines, i)).alias("around"),
        )

    min_indices = array_distinct(array_compact(transform(lines, find_min_index)))
    return transform(min_indices, make_fingerprint)


def _extend_runs(positions: DataFrame, min_run: MinRunLength) -> DataFrame:
    """Expand positions into runs that meet ``min_run``, with their hash and first and last line."""
    extents = [
        struct(lit(min_run.extension - offset).alias("start"), lit(size).alias("size"))
        for size in range(1, min_run.extension + 1)
        for offset in range(size)
    ]
    extended = positions.select("key", "around", inline(array(extents)))
    extended = extended.select(
        "key", "size", F.slice("around", "start", "size").alias("lines")
    )
    # Out-of-bounds lines are null, so the sum is null for runs that extend past the document.
    word_count = aggregate("lines.words", lit(0), lambda acc, x: acc + x)
    return extended.filter(
        word_count.isNotNull() & min_run.is_reached(col("size"), word_count)
    ).select(
        "key",
        xxhash64("lines.hash").alias("run"),
        array_min("lines.number").alias("first"),
        array_max("lines.number").alias("last"),
    )


def _remaining_text() -> Column:
    def drop_removed_lines(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), F.size(lines) - 1), "removed_lines"
        )
        return array_join(transform(line_numbers, lambda i: get(lines, i)), "\n")

    deduped_text = let(split("row.text", "\n"), drop_removed_lines)
    return when(F.size("removed_lines") > 0, deduped_text).otherwise(col("row.text"))

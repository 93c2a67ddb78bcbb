"""Detect credentials and distinguish live ones from examples. No Python runs on executors.

Regex patterns find candidates, which are then classified by their prevalence across the corpus: a
key copied from documentation appears under many owners, while a leaked key is confined to one owner
however often it is repeated. Only hashes of candidates are shuffled, stored or reported.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_distinct,
    element_at,
    get,
    ifnull,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from indicator_mart.llm.columns import document_key, with_document_key, let
from indicator_mart.operators.joins import (
    broadcast_if_small,
    can_broadcast,
    lookup_join,
)
from indicator_mart.sources.scratch import materialize, materialize_job_result


class SecretPattern(NamedTuple):
    """A regex ending in its only capture group, the ASCII candidate, and that group's minimum length."""

    name: str
    pattern: str
    shortest: int


# Reported regardless of verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Matches any long token. This is a weak signal, so only random-looking, live matches are reported.
_OPAQUE_PATTERN = SecretPattern(
    "opaque", r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{24,})", 24
)

_SECRET_PATTERNS = (*BASE_PATTERNS, _OPAQUE_PATTERN)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|redacted|change_?me|^your|password|x{6}|123456"
_MIN_DISTINCT_CHARS = 5

# Word-like runs make up most of an identifier or path, but only a sixth of a random token.
_WORD_LIKE_PATTERN = "[A-Za-z][a-z]{3,}"

LIVE_MARKER = "<SECRET>"
EXAMPLE_MARKER = "<EXAMPLE>"


@dataclass(frozen=True)
class ProvenanceConfig:
    """Provenance column names and the prevalence thresholds for classifying a value as an example.

    By default each document is its own repository. Null counts as one owner or repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame, provenance: ProvenanceConfig = ProvenanceConfig()
) -> DataFrame:
    """Return doc_id and ``secrets`` for each row of ``docs``, with secrets sorted by start, then kind.

    Each secret has a kind, a start and an exclusive end in code points, a byte_start, the value's
    SHA-256 digest, repository and owner counts, and a verdict: ``example`` if it is widely copied,
    else ``placeholder`` if it looks like a dummy value, else ``live``. Spans of different kinds
    may overlap. Null and empty texts have no secrets, long texts are not truncated, and duplicate
    rows get the same result without inflating any count.

    ``match_start`` is the start of the full match: the name for an assignment, and otherwise
    ``start``. No secret begins between a name and its value, so both give the same sort order.
    """
    return _join_secrets(docs, _detect_secrets(docs, provenance)).select(
        "key.doc_id", "secrets"
    )


def redact_secrets(
    docs: DataFrame, provenance: ProvenanceConfig = ProvenanceConfig()
) -> DataFrame:
    """Replace each secret with a marker showing whether it was live, keeping all rows and columns.

    Overlapping secrets share the first one's marker. If the secrets are too large to broadcast,
    only documents that match a pattern are shuffled for the join.
    """
    secrets = _detect_secrets(docs, provenance)
    if can_broadcast(secrets):
        return _apply_redactions(docs, secrets)
    has_match = reduce(
        or_, (col("text").rlike(kind.pattern) for kind in _SECRET_PATTERNS)
    )
    unmatched_docs = docs.filter(isnull("text") | ~has_match)
    return unmatched_docs.union(_apply_redactions(docs.filter(has_match), secrets))


def _apply_redactions(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    text = when(size("secrets") > 0, _redacted_text()).otherwise(col("row.text"))
    redacted = col("row").withField("text", text)
    return _join_secrets(docs, secrets).select(redacted.alias("row")).select("row.*")


def _join_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    joined = with_document_key(docs).join(broadcast_if_small(secrets), "key", "left")
    return joined.withColumn("secrets", ifnull("secrets", array()))


def _detect_secrets(docs: DataFrame, provenance: ProvenanceConfig) -> DataFrame:
    """Return ``key`` and ``secrets`` for each document that contains at least one secret."""

    def compute_secrets() -> DataFrame:
        matches = materialize(_find_matches(docs, provenance), "matches")
        prevalence = (
            matches.filter("is_candidate")
            .groupBy("digest")
            .agg(
                count_distinct("owner", "repository").alias("repositories"),
                count_distinct("owner").alias("owners"),
            )
        )
        is_example = (col("owners") >= provenance.example_owners) & (
            col("repositories") >= provenance.example_repositories
        )
        verdict = when(is_example, "example").when(col("looks_live"), "live")
        classified = lookup_join(
            _locate_candidates(matches), materialize(prevalence, "spread"), "digest"
        )
        classified = classified.withColumn("verdict", verdict.otherwise("placeholder"))
        findings = classified.filter(
            (col("kind") != _OPAQUE_PATTERN.name) | (col("verdict") == "live")
        )

        fields = "kind start end byte_start match_start digest repositories owners verdict".split()
        kind_rank = array_position(
            lit([kind.name for kind in _SECRET_PATTERNS]), col("kind")
        )
        sortable_secrets = collect_list(
            struct("start", kind_rank, struct(*fields).alias("secret"))
        )
        return findings.groupBy("key").agg(
            sort_array(sortable_secrets)["secret"].alias("secrets")
        )

    return materialize_job_result(docs.sparkSession, compute_secrets, "secrets")


def _find_matches(docs: DataFrame, provenance: ProvenanceConfig) -> DataFrame:
    """Return every match of each pattern, with its end offset relative to the previous match's end."""
    matches = docs.select(
        document_key(),
        xxhash64(provenance.owner).alias("owner"),
        xxhash64(provenance.repository).alias("repository"),
        "text",
    ).select(
        "key",
        "owner",
        "repository",
        inline(concat(*map(_match_pattern, _SECRET_PATTERNS))),
    )

    value = col("value")
    is_mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    is_random = is_mixed & (
        2 * length(regexp_replace(value, _WORD_LIKE_PATTERN, "")) > length(value)
    )
    num_distinct_chars = size(array_distinct(split(value, "")))
    return matches.withColumns(
        {
            "length": length(value),
            "digest": sha2(value, 256),
            "is_candidate": col("is_long")
            & ((col("kind") != _OPAQUE_PATTERN.name) | is_random),
            "looks_live": (num_distinct_chars >= _MIN_DISTINCT_CHARS)
            & ~value.rlike(_PLACEHOLDER_PATTERN),
        }
    ).drop("value", "is_long")


def _match_pattern(kind: SecretPattern) -> Column:
    pattern = lit(kind.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, 1).alias("value"),
    )

    def build_match(segment: Column, index: Column) -> Column:
        consumed_text = concat(segment["gap"], segment["whole"])
        return struct(
            lit(kind.name).alias("kind"),
            index.alias("number"),
            length(consumed_text).alias("characters"),
            octet_length(consumed_text).alias("bytes"),
            length(segment["whole"]).alias("match_length"),
            segment["value"].alias("value"),
            (length(segment["value"]) >= kind.shortest).alias("is_long"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()), build_match
    )
    return when(rlike("text", pattern), matches).otherwise(array())


def _locate_candidates(matches: DataFrame) -> DataFrame:
    """Return candidates with absolute offsets, summed over all matches before dropping the rest."""
    window = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum("characters").over(window)
    byte_end = F.sum("bytes").over(window)
    offsets = {
        "start": end - col("length"),
        "end": end,
        "byte_start": byte_end - col("length"),
        "match_start": end - col("match_length"),
    }
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumns(offsets)
        .filter("is_candidate")
    )


def _redacted_text() -> Column:
    """Build the redacted text by slicing on byte offsets, which unlike character offsets need no scan.

    With starts and ends sorted independently, the text outside all secrets lies between each end
    and the next start.
    """

    def redact(bindings: Column) -> Column:
        data, ends = bindings["data"], bindings["ends"]

        def redact_segment(secret: Column, index: Column) -> Column:
            prev_end = get(ends, index)
            gap = substring(
                data, prev_end + 1, secret["byte_start"].cast("int") - prev_end
            )
            marker = when(secret["verdict"] == "live", LIVE_MARKER).otherwise(
                EXAMPLE_MARKER
            )
            return when(
                secret["byte_start"] >= prev_end, concat(gap.cast("string"), marker)
            )

        tail = substr(data, element_at(ends, -1) + 1).cast("string")
        return concat(array_join(transform("secrets", redact_segment), ""), tail)

    ends = transform(
        "secrets", lambda span: span["byte_start"] + span["end"] - span["start"]
    )
    ends = array_prepend(sort_array(ends), 0).cast("array<int>").alias("ends")
    return let(struct(col("row.text").cast("binary").alias("data"), ends), redact)

"""Predefined corpus queries that take a SparkSession and a data directory and return a DataFrame.

The directory contains ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality)`` and
``embeddings (vec_id, embedding)``, each as ``<name>.parquet``. Each ``<NAME>_SQL`` constant is the
DuckDB SQL equivalent of its query, which the tests use as a reference implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from indicator_mart.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
)
from indicator_mart.llm.minhash import MinHash
from indicator_mart.llm.sentence_pieces import SentencePieces
from indicator_mart.llm.token_pieces import token_pieces
from indicator_mart.llm.word_cache import CACHE_BYTES, tokenizer_file
from indicator_mart.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicate_groups(docs, MinHash(shingle_words=2))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(words) = 1 THEN words
        ELSE [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))] END) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add the documents to the digest index in ``index_dir``, or to a new index if omitted."""
    with exact_dedup.open_index(
        spark, index_dir or create_scratch_folder(spark, "digest-index")
    ) as index:
        return index.add(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, text_sha256
FROM (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
) WINDOW copies AS (PARTITION BY text_sha256)
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing runs of lines seen earlier in the corpus."""
    return line_dedup.repeated_line_report(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as counts by kind and as ``kind:start:end`` spans.

    A span covers the full match, so an assignment's span runs from its name to the end of its value.
    ``base_sha256`` hashes the spans of the three base kinds, which do not depend on other documents.
    """
    base_kinds = [pattern.name for pattern in secret_scan.BASE_PATTERNS]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_span(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["match_start"], secret["end"])

    def format_spans(secrets: Column | str) -> Column:
        return array_join(transform(secrets, format_span), ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
        format_spans(filter_secrets("verdict", "example")).alias("example_spans"),
    )


def quality_network(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.ByteNetwork:
    """Train the quality model on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~_in_fold(0, of=5)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_network(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.MIN_SCORE).cast("int")
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with verification and round-trip decoding."""
    encoded = SentencePieces(spark, tokenizer_file(PIECE_MODEL)).encode_and_check(
        "text"
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", encoded.alias("encoded")
    )
    return docs.select(
        "doc_id", size("encoded.ids").cast("long").alias("n_tokens"), "encoded.*"
    )


def token_pieces_with_checksums(
    docs: DataFrame, cache_bytes: int = CACHE_BYTES
) -> DataFrame:
    """Split documents into pieces of at most 4,096 tokens and add the CRC-32 of each piece's ids."""
    vocabulary = tokenizer_file(PACKING_TOKENIZER)
    pieces = token_pieces(docs, vocabulary, END_OF_DOCUMENT, cache_bytes=cache_bytes)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a training sequence and an offset within it."""
    return packing.pack(
        token_pieces_with_checksums(read_table(spark, data_dir, "documents")).drop(
            "ids"
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    prediction = language_id.fit_language_model(docs.filter(~held_out)).identify(
        spark, "text"
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` stable folds. Null ids match none."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

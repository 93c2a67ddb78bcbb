"""Command-line interface for the corpus operators. Jobs read Parquet and write to a new folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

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
from indicator_mart.llm.model_files import load_model, save_model
from indicator_mart.llm.reply_threads import build_reply_threads
from indicator_mart.llm.sentence_pieces import SentencePieces
from indicator_mart.llm.token_pieces import SEQUENCE_TOKENS, token_pieces
from indicator_mart.session import build_session
from indicator_mart.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        result = args.job(spark.read.parquet(args.input), args)
        if isinstance(result, DataFrame):
            result.write.parquet(args.output)
        else:
            save_model(spark, result, args.output)


def _exact_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add documents to a digest index and flag exact duplicates of previously seen text."""
    with exact_dedup.open_index(docs.sparkSession, args.index, args.buckets) as index:
        return index.add(docs)


def _near_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate documents that share 80 percent of their shingles."""
    return near_dedup.drop_near_duplicates(docs, MinHash(args.shingle_words))


def _line_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty."""
    return line_dedup.delete_repeated_lines(
        docs, line_dedup.MinRunLength(args.lines, args.words)
    )


def _embedding_dedup(embeddings: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Group near-duplicate (vec_id, embedding) rows by cosine similarity."""
    index = embedding_dedup.GraphIndex(args.least_cosine)
    return embedding_dedup.near_duplicate_vectors(embeddings, index)


def _scan_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Classify each document's credentials as live, example or placeholder, omitting the values."""
    return secret_scan.scan_secrets(
        docs, secret_scan.ProvenanceConfig(args.owner, args.repository)
    )


def _redact_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace credentials with redaction markers."""
    return secret_scan.redact_secrets(
        docs, secret_scan.ProvenanceConfig(args.owner, args.repository)
    )


def _threads(messages: DataFrame, _: argparse.Namespace) -> DataFrame:
    """Reconstruct reply threads from (conv_id, turn, role, text) rows that quote each other."""
    return build_reply_threads(messages)


def _fit_quality(docs: DataFrame, args: argparse.Namespace) -> quality.ByteNetwork:
    """Train a quality model on labelled documents."""
    return quality.fit_quality_model(docs, docs.sparkSession.read.parquet(args.labels))


def _filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter documents by their quality model score."""
    model = load_model(docs.sparkSession, quality.ByteNetwork, args.model)
    return quality.filter_by_quality(docs, model, args.least_score)


def _fit_languages(docs: DataFrame, _: argparse.Namespace) -> language_id.LanguageModel:
    """Train a language identifier on (text, lang) rows."""
    return language_id.fit_language_model(docs)


def _identify_languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add a 'language' column with each document's predicted language and score."""
    model = load_model(docs.sparkSession, language_id.LanguageModel, args.model)
    return docs.withColumn("language", model.identify(docs.sparkSession, "text"))


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode documents as (doc_id, ids, parity) rows with a SentencePiece model."""
    encoded = SentencePieces(docs.sparkSession, args.model).encode("text")
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def _decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Decode (doc_id, ids) rows into documents with a SentencePiece model."""
    text = SentencePieces(encoded.sparkSession, args.model).decode("ids")
    return encoded.select("doc_id", text.alias("text"))


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize documents and bin-pack them into training sequences."""
    pieces = token_pieces(docs, args.tokenizer, args.end_id, args.tokens)
    return packing.assemble_sequences(packing.pack(pieces, args.tokens))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m indicator_mart.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, handler, **defaults: object) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        subparser.add_argument(
            "input", help="a Parquet table; documents have doc_id and text"
        )
        subparser.add_argument("output", help="a new folder")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
        return subparser

    exact_parser = add_job("exact-dedup", _exact_dedup)
    exact_parser.add_argument(
        "--index", required=True, help="the folder of the index, new or existing"
    )
    exact_parser.add_argument(
        "--buckets", type=int, help="of a new index (default: shuffle partitions)"
    )
    add_job("near-dedup", _near_dedup, shingle_words=MinHash.shingle_words)
    add_job("line-dedup", _line_dedup, **vars(line_dedup.MinRunLength()))
    add_job(
        "embedding-dedup",
        _embedding_dedup,
        least_cosine=embedding_dedup.GraphIndex.least_cosine,
    )

    provenance = secret_scan.ProvenanceConfig()
    add_job(
        "scan-secrets",
        _scan_secrets,
        owner=provenance.owner,
        repository=provenance.repository,
    )
    add_job(
        "redact-secrets",
        _redact_secrets,
        owner=provenance.owner,
        repository=provenance.repository,
    )
    add_job("threads", _threads)

    fit_parser = add_job("fit-quality", _fit_quality)
    fit_parser.add_argument(
        "--labels", required=True, help="a table of (doc_id, quality); 1 is good"
    )
    filter_parser = add_job(
        "filter-quality", _filter_quality, least_score=quality.MIN_SCORE
    )
    filter_parser.add_argument(
        "--model", required=True, help="the output of fit-quality"
    )
    add_job("fit-languages", _fit_languages)
    identify_parser = add_job("identify-languages", _identify_languages)
    identify_parser.add_argument(
        "--model", required=True, help="the output of fit-languages"
    )

    for codec_parser in (add_job("encode", _encode), add_job("decode", _decode)):
        codec_parser.add_argument(
            "--model", required=True, help="a SentencePiece .model file"
        )
    pack_parser = add_job("pack", _pack, tokens=SEQUENCE_TOKENS)
    pack_parser.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the token that ends a document"
    )
    return parser

"""Tests for the LLM CLI. The low-quality text, chat turns and password are synthetic."""

import random
from itertools import count

import pytest

from indicator_mart.llm import queries
from indicator_mart.llm.cli import main
from indicator_mart.llm.word_cache import tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.corpus import prose, table

DOCUMENT_SCHEMA = "doc_id long, text string"


class Workspace:
    """Writes test inputs and runs each job with a new output folder."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folders = (str(root / str(number)) for number in count())

    def stored(self, rows, schema=DOCUMENT_SCHEMA):
        table(self.spark, rows, schema).coalesce(1).write.parquet(
            folder := next(self.folders)
        )
        return folder

    def run(self, job, source, *options):
        main([job, source, folder := next(self.folders), *map(str, options)])
        return folder

    def read(self, folder, *columns):
        return self.spark.read.parquet(folder).select(*columns)


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, tmp_path)


def test_digest_index_deduplicates_across_runs(work, target):
    work.run(
        "exact-dedup", work.stored([(5, "a b")]), "--index", target, "--buckets", 2
    )
    output = work.run(
        "exact-dedup", work.stored([(1, "a  b"), (2, "c")]), "--index", target
    )
    assert_same_rows(work.read(output, "doc_id", "keep_id"), [(1, 5), (2, 2)])


def test_saved_quality_model_filters_unlabelled_corpus(work):
    rng = random.Random(1)
    texts = [
        prose(rng, 60) if doc_id % 2 else "## ".join(prose(rng, 9))
        for doc_id in range(44)
    ]
    labels = work.stored(
        [(doc_id, doc_id % 2) for doc_id in range(40)], "doc_id long, quality int"
    )
    model = work.run(
        "fit-quality", work.stored(enumerate(texts[:40])), "--labels", labels
    )
    holdout = work.stored(enumerate(texts[40:]))
    filtered = work.run("filter-quality", holdout, "--model", model)
    assert_same_rows(work.read(filtered, "doc_id"), [(1,), (3,)])
    with pytest.raises(ValueError, match="holds no LanguageModel"):
        work.run("identify-languages", holdout, "--model", model)


@pytest.mark.parametrize(
    ("taught", "expected"),
    [([("kalo mita", "aa"), ("語言文字", "cc")], "cc"), ([], "und")],
)
def test_saved_language_model_identifies_languages_in_new_corpus(
    work, taught, expected
):
    model = work.run("fit-languages", work.stored(taught, "text string, lang string"))
    predictions = work.run(
        "identify-languages", work.stored([(1, "文字"), (2, None)]), "--model", model
    )
    assert_same_rows(
        work.read(predictions, "doc_id", "language.lang"), [(1, expected), (2, "und")]
    )


def test_encode_decode_round_trip(work):
    rows = [(1, "Two  words"), (2, "語 😀")]
    model = tokenizer_file(queries.PIECE_MODEL)
    encoded = work.run("encode", work.stored(rows), "--model", model)
    assert_same_rows(
        work.read(work.run("decode", encoded, "--model", model), "*"), rows
    )


def test_cleaning_pipeline_produces_packed_sequences(work):
    texts = ["a b c d e\nfooter", "e d c b a", "password=k3j9x7q2w5\nfooter"]
    docs = work.run("line-dedup", work.stored(enumerate(texts)), "--lines", 1)
    docs = work.run("near-dedup", docs, "--shingle-words", 1)
    scanned = work.run("scan-secrets", docs, "--owner", "doc_id")
    assert_same_rows(
        work.read(scanned, "doc_id", "secrets.verdict"), [(0, []), (2, ["live"])]
    )
    docs = work.run("redact-secrets", docs, "--owner", "doc_id")
    assert_same_rows(work.read(docs, "text"), [(texts[0],), ("password=<SECRET>",)])
    tokenizer = tokenizer_file(queries.PACKING_TOKENIZER)
    packed = work.run("pack", docs, "--tokenizer", tokenizer, "--end-id", 1)
    assert [sorted(row.doc_ids) for row in work.read(packed, "doc_ids").collect()] == [
        [0, 2]
    ]


def test_embedding_dedup_and_threads_jobs(work):
    vectors = work.stored(
        [(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>"
    )
    components = work.run("embedding-dedup", vectors, "--least-cosine", 0.7)
    assert_same_rows(work.read(components, "vec_id", "component_id"), [(1, 1), (2, 1)])
    turns = [(1, 0, "user", "Why?"), (1, 1, "assistant", "> Why?\nBecause.")]
    messages = work.stored(turns, "conv_id int, turn int, role string, text string")
    chats = work.run("threads", messages)
    assert_same_rows(work.read(chats, "messages.text"), [(["Why?", "Because."],)])

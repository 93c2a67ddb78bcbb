import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from indicator_mart.sources.scratch import materialize
from tests.llm.corpus import prose, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    rows = [
        (doc_id, text, "en", "site", text and len(text) or 0) for doc_id, text in texts
    ]
    return table(spark, rows, SCHEMA)


def write_corpus_folder(spark, folder, texts, labels):
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, target):
    rng = random.Random(1)
    clean = {doc_id: prose(rng, 200) for doc_id in range(30)}
    # The junk text and the password are synthetic test data.
    junk = {
        doc_id: prose(rng, 100).upper().replace(" ", "## ") for doc_id in range(30, 60)
    }
    unique_text = prose(rng, 60)
    injected = {
        60: clean[0],
        61: f"{unique_text}\n{clean[1]}",
        62: clean[2] + " more",
        63: f"{prose(rng, 80)} password=k3j9x7q2w5 end",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(5, 55)]
    write_corpus_folder(spark, target, (clean | junk | injected).items(), labels)

    docs = spark.read.parquet(f"{target}/documents.parquet")
    texts_by_stage = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, target), name)
        assert docs.dtypes == input_dtypes
        assert docs.filter(col("n_chars") != length("text")).isEmpty()
        texts_by_stage.append(dict(docs.select("doc_id", "text").collect()))
    redacted = injected[63].replace("k3j9x7q2w5", "<SECRET>")
    assert texts_by_stage == [
        clean | injected,
        clean | {61: unique_text, 62: injected[62], 63: injected[63]},
        clean | {61: unique_text, 63: injected[63]},
        clean | {61: unique_text, 63: redacted},
    ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, target).collect()
    assert sorted(row.doc_id for row in pieces) == sorted(texts_by_stage[-1])
    assert all(len(row.ids) == 4 * row.length for row in pieces)


@pytest.mark.parametrize(
    ("texts", "tokens"),
    [
        ([], {}),
        (
            [(1, None), (2, ""), (None, "a b"), (3, "c"), (3, "c"), (4, "a " * 50_000)],
            {1: 1, 2: 1, None: 3, 3: 2, 4: 50_001},
        ),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, target, texts, tokens):
    write_corpus_folder(spark, target, texts, labels=[])
    packed_df = corpus_pipeline.run(spark, target)
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == tokens


def test_resume_reruns_only_failed_stage(spark, target, monkeypatch):
    write_corpus_folder(spark, target, [(1, "a"), (2, "b"), (3, "c")], labels=[])
    calls = []

    def first_stage(_, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def flaky_stage(_, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id > 2" if len(calls) > 2 else "isnull(assert_true(doc_id < 3))"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", flaky_stage)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.resume(spark, target, f"{target}/stages")
    for _ in range(2):
        result_df = corpus_pipeline.resume(spark, target, f"{target}/stages")
        assert [row.doc_id for row in result_df.collect()] == [3]
    assert calls == ["first", "second", "second"]

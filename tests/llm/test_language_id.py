import random
import zlib

import numpy as np
import pytest

from indicator_mart.llm import queries
from indicator_mart.llm.language_id import TrainingConfig, fit_language_model, gram_set
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import table

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta"],
    "bb": ["ko", "la", "sch", "ta"],
    "cc": list("語言文字"),
}


def random_sentence(rng, lang, num_words):
    words = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, words))


def make_labelled_docs(spark, rows):
    return table(spark, rows, "text string, lang string")


def identify_languages(spark, model, texts):
    docs = make_labelled_docs(spark, [(text, None) for text in texts])
    return collect_rows(
        docs.select(model.identify(spark, "text").alias("found")).select("found.*")
    )


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(1)
    rows = [
        (random_sentence(rng, lang, 8), lang) for lang in SYLLABLES for _ in range(10)
    ]
    texts = [random_sentence(rng, lang, 4) + " unseen" for lang in SYLLABLES]

    def kernel_matrix(samples):
        left, right = (
            [set(gram_set(text)) for text in side] for side in (samples, dict(rows))
        )
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
        )

    one_hot = np.array(
        [[lang == label for label in SYLLABLES] for _, lang in rows], float
    )
    exact_scores = kernel_matrix(texts) @ np.linalg.solve(
        kernel_matrix(dict(rows)) + 0.1 * np.eye(30), one_hot
    )
    predictions = identify_languages(
        spark,
        fit_language_model(make_labelled_docs(spark, rows), TrainingConfig(ridge=0.1)),
        texts,
    )
    assert_same_rows(
        predictions, zip(SYLLABLES, exact_scores.max(axis=1).tolist()), tolerance=1e-4
    )


def test_gram_set_counts_distinct_ngrams_of_all_lengths():
    ngrams = {
        " abab "[start : start + size]
        for size in range(1, 5)
        for start in range(7 - size)
    }
    assert len(gram_set("ABab")) == len(ngrams)


@pytest.mark.parametrize("window", [1, 2, 3, 7, 50])
def test_window_boundaries_do_not_change_ngrams(window):
    text = random_sentence(random.Random(3), "bb", 30) + " 語言文字 İ"
    assert gram_set(text, window).tolist() == gram_set(text).tolist()


def test_handles_class_imbalance_and_edge_case_texts(unbroadcast):
    rng = random.Random(2)
    rows = [
        (random_sentence(rng, lang, 20), lang)
        for lang in ["aa"] * 500 + ["bb"] * 20 + ["cc"]
    ]
    rows += [*[rows[0]] * 300, (None, "xx"), ("123", "xx"), ("kalo", None)]
    model = fit_language_model(
        make_labelled_docs(unbroadcast, rows),
        TrainingConfig(documents=60, landmarks=12),
    )
    padded_text = "1 " * 200_000 + random_sentence(rng, "bb", 50)
    texts = [None, "", "12 ?!", "言語", "KAMILO MIKA", padded_text, padded_text]
    predictions = identify_languages(unbroadcast, model, texts)
    assert [lang for lang, _ in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "aa",
        "bb",
        "bb",
    ]
    assert all(0 <= score <= 1 for _, score in predictions)
    assert identify_languages(unbroadcast, model, []) == []


def test_empty_training_set_predicts_undetermined(spark):
    assert identify_languages(
        spark, fit_language_model(make_labelled_docs(spark, [])), ["kalo"]
    ) == [("und", 0.0)]


def test_query_predicts_held_out_languages(spark, medium_dir):
    docs_pdf = queries.read_table(spark, medium_dir, "documents").toPandas()
    result_pdf = (
        queries.document_languages(spark, medium_dir).toPandas().merge(docs_pdf)
    )
    assert len(result_pdf) == len(docs_pdf)
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[
        result_pdf.held_out
    ].mean() == pytest.approx(1, abs=0.02)

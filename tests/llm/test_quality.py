import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import rand

from indicator_mart.llm import quality, queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, make_docs, prose, table

FAST_TRAINING = quality.TrainingConfig(documents=60, steps=80)


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


def junk(rng, count):
    """Generate deliberately corrupted text."""
    return prose(rng, count).upper().replace(" ", "$$ ")


@pytest.fixture(scope="module")
def taught(spark):
    rng = random.Random(1)
    rows = [
        (n, (prose if n % 2 else junk)(rng, rng.randint(5, 200))) for n in range(100)
    ]
    docs = make_docs(spark, [*rows, rows[0], (100, None), (101, ""), (None, "no id")])
    labels = [(n, n % 2) for n in [*range(102), 0, 999]] + [(None, 1), (3, None)]
    return docs, make_labels(spark, labels)


@pytest.fixture(scope="module")
def network(taught):
    return quality.fit_quality_model(*taught, FAST_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [weights.shape for weights in quality.init_network(rng)]
    network = quality.ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    batch = rng.integers(257, size=(3, 2, quality.CHUNK_BYTES)), np.array(
        [0.0, 1.0, 1.0]
    )
    loss, gradients = quality.loss_and_gradients(network, *batch)
    for name, weights, gradient in zip(network._fields, network, gradients):
        delta = 1e-8 * rng.normal(size=weights.shape)
        perturbed_loss, _ = quality.loss_and_gradients(
            network._replace(**{name: weights + delta}), *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_score_uses_full_text_without_truncation(spark, network):
    rng = random.Random(2)
    clean_text = prose(rng, 2000)
    texts = [
        clean_text,
        clean_text + "$",
        clean_text + junk(rng, 100_000),
        "",
        None,
        "é",
    ]
    docs = make_docs(spark, enumerate(texts))
    scores = [score for (score,) in docs.select(network.score("text")).collect()]
    assert scores[0] > 0.9 > 0.1 > scores[2]
    assert scores[0] != scores[1]
    assert scores[3] == pytest.approx(scores[4]) and all(
        0 <= score <= 1 for score in scores
    )


def test_filter_keeps_high_quality_rows_unchanged(spark, network):
    rng = random.Random(3)
    clean_rows = [(None, prose(rng, 50)), *[(2, prose(rng, 10))] * 2]
    filtered_df = quality.filter_by_quality(
        make_docs(spark, [*clean_rows, (3, junk(rng, 50))]), network
    )
    assert_same_rows(
        filtered_df, [(*row, *COLLIDING_COLUMN_NAMES) for row in clean_rows]
    )


def test_fit_is_independent_of_row_order(taught, network):
    refitted = quality.fit_quality_model(
        *(df.orderBy(rand(1)).repartition(3) for df in taught), FAST_TRAINING
    )
    assert all(map(np.array_equal, network, refitted))


def test_score_defaults_to_one_half_without_labels(spark, taught):
    network = quality.fit_quality_model(make_docs(spark, []), make_labels(spark, []))
    assert_same_rows(taught[0].select(network.score("text")).distinct(), [(0.5,)])
    assert quality.filter_by_quality(make_docs(spark, []), network).isEmpty()


def test_query_predicts_held_out_labels(spark, medium_dir):
    scores_pdf = queries.quality_scores(spark, medium_dir).toPandas()
    assert len(scores_pdf) == queries.read_table(spark, medium_dir, "documents").count()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        queries.read_table(spark, medium_dir, "labels").toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from indicator_mart.llm import queries
from indicator_mart.llm.components import connected_components
from indicator_mart.llm.minhash import MinHash
from indicator_mart.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    make_docs,
    find_connected_components,
    nulls_last,
    prose,
    table,
    words,
)


def get_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_dedup(rows, width):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges)
    ):
        canonical_id = min((rows[member][0] for member in component), key=nulls_last)
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = prose(rng, 1)
    return edited


def test_large_sparse_cluster_and_chain_match_brute_force_with_small_tiles(unbroadcast):
    rng = random.Random(1)
    original = words(rng, 120)
    chain = [words(rng, 120)]
    shared_prefix = words(rng, 70)
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 5))
    texts = [
        *(apply_random_edits(rng, original, rng.randint(0, 10)) for _ in range(250)),
        *chain,
        *(shared_prefix + words(rng, rng.randint(5, 25)) for _ in range(60)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    docs = make_docs(unbroadcast, rows)
    result_df = near_duplicate_groups(docs, MinHash(shingle_words=2), tile_nodes=16)
    assert_same_rows(result_df, brute_force_near_dedup(rows, 2))


def test_edge_case_rows_and_threshold_boundary_match_brute_force(spark):
    long_doc = words(random.Random(2), 60_000)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "one",
            "ONE\x0b",
            "É",
            "é",
            "a b",
            "a b",
            "A\r\nb",
        ),
        *("p q r s t", "p q r s t u", "v w x y", "v w x y z"),
        *(" ".join(long_doc), " ".join(long_doc[:50_000]), " ".join(long_doc[:30_000])),
    ]
    rows = [
        *enumerate(texts),
        (None, "a b"),
        (None, "alone"),
        (5, "one"),
        (5, "p q r s t"),
    ]
    result_df = near_duplicate_groups(make_docs(spark, rows), MinHash(shingle_words=2))
    assert_same_rows(result_df, brute_force_near_dedup(rows, 2))
    assert {(13, 5, 5, False), (15, 4, 15, True)} <= set(
        map(tuple, result_df.collect())
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = prose(random.Random(3), 200)
    rows = [
        (4, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, None),
        (8, None),
        (9, "else"),
    ]
    expected = [(*row, *COLLIDING_COLUMN_NAMES) for row in rows[2:]]
    assert_same_rows(drop_near_duplicates(make_docs(spark, rows)), expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_docs(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.near_duplicate_documents(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries.NEAR_DUPLICATE_DOCUMENTS_SQL)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 80])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    rng = random.Random(shared)
    estimates = []
    for _ in range(100):
        union = [str(rng.random()) for _ in range(100)]
        pair = [
            " ".join(union[: 50 + shared // 2]),
            " ".join(union[50 - shared // 2 :]),
        ]
        packed = [signature for *_, signature in minhash.sketches(pa.array(pair))]
        assert len(packed[0]) == 32 * bits
        estimates.append(
            minhash.estimates(minhash.unpack(packed), minhash.unpack(packed))[0, 1]
        )
    assert np.mean(estimates) == pytest.approx(shared / 100, abs=0.02)
    assert shared < 80 or min(estimates) > minhash.lowest_estimate


def test_components_too_large_for_one_task_are_contracted(spark):
    nodes = random.Random(4).sample(range(900), 900)
    chain = zip(nodes[:500], nodes[1:500])
    star = ((nodes[500], leaf) for leaf in nodes[501:])
    edges = [*chain, *star]
    result_df = connected_components(
        table(spark, edges * 2, "node long, other long"), task_links=150
    )
    assert_same_rows(
        result_df, enumerate(map(min, find_connected_components(900, edges)))
    )

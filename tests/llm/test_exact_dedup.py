from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from indicator_mart.llm import queries
from indicator_mart.llm.exact_dedup import open_index, text_digest
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import make_docs, get_physical_plan

pytestmark = pytest.mark.usefixtures("without_python")


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_handles_edge_case_rows(unbroadcast, target):
    long_text = "long " * 200_000
    rows = [
        (3, "a\t\n b"),
        (2, "a b"),
        (2, "a b"),
        (4, " a b"),
        (5, None),
        (6, ""),
        (7, "\x0c"),
    ]
    rows += [
        (None, "a\x0bb"),
        (None, "A b"),
        (8, long_text + "x"),
        (9, long_text + "y"),
    ]
    with open_index(unbroadcast, target) as index:
        result_df = index.add(make_docs(unbroadcast, rows))
    assert_same_rows(
        result_df,
        [
            *(
                (doc_id, 2, 4, doc_id == 2, sha256_hex("a b"))
                for doc_id in (3, 2, 2, None)
            ),
            (4, 4, 1, True, sha256_hex(" a b")),
            (5, 5, 2, True, sha256_hex("")),
            (6, 5, 2, False, sha256_hex("")),
            (7, 7, 1, True, sha256_hex(" ")),
            (None, None, 1, True, sha256_hex("A b")),
            (8, 8, 1, True, sha256_hex(long_text + "x")),
            (9, 9, 1, True, sha256_hex(long_text + "y")),
        ],
    )


def test_index_persists_across_sessions_and_add_is_idempotent(
    spark, own_session, target
):
    with open_index(spark, target, buckets=3) as index:
        assert index.add(make_docs(spark, [])).isEmpty()
        index.add(make_docs(spark, [(10, "old")]))
    for _ in range(2):
        with open_index(own_session, target, buckets=50) as index:
            result_df = index.add(make_docs(own_session, [(1, "old"), (2, "new")]))
            assert (index.buckets, index.entries.count()) == (3, 2)
        assert_same_rows(
            result_df.drop("text_sha256"), [(1, 10, 1, False), (2, 2, 1, True)]
        )
    assert not own_session.catalog.tableExists(index.table)


def test_index_buckets_are_sorted_and_not_shuffled_on_join(spark, target):
    docs = make_docs(spark, [(doc_id, str(doc_id)) for doc_id in range(200)])
    with open_index(spark, target, buckets=4) as index:
        index.add(docs)
        plan = get_physical_plan(
            index.unseen(docs.select(text_digest("text").alias("digest")))
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    files = Path(target).rglob("*.parquet")
    buckets = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert len(buckets) == 4 and all(bucket == sorted(bucket) for bucket in buckets)


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.exact_duplicates(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries.EXACT_DUPLICATES_SQL)

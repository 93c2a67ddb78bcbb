import random

import pytest

from indicator_mart.llm import queries
from indicator_mart.llm.line_dedup import (
    MinRunLength,
    delete_repeated_lines,
    repeated_line_report,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, make_docs, nulls_last, prose

pytestmark = pytest.mark.usefixtures("without_python")


def brute_force_line_dedup(rows, min_run=MinRunLength(), longest=20):
    """Deduplicate lines by checking every run of up to `longest` lines, in doc_id order."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(nonblank_indices)):
            for end in range(start, min(len(nonblank_indices), start + longest)):
                run = tuple(lines[i].strip() for i in nonblank_indices[start : end + 1])
                if run in seen:
                    removed.update(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                elif (
                    len(run) >= min_run.lines
                    or len(" ".join(run).split()) >= min_run.words
                ):
                    seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text if removed else text,
            sorted(removed),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    "shortest", [MinRunLength(), MinRunLength(5, 12), MinRunLength(lines=1)]
)
def test_winnowing_matches_brute_force(unbroadcast, shortest):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "pad",
        " pad\r",
        *(prose(rng, n) for n in (1, 2, 3, 4, 5, 6, 25, 49, 50)),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for n in range(150)
    ]
    report_df = repeated_line_report(make_docs(unbroadcast, rows), shortest)
    assert_same_rows(report_df, brute_force_line_dedup(rows, shortest))


def test_detects_repeated_run_whose_lines_first_appear_separately(spark):
    rows = [
        (1, "a\nx\nb\ny\nc"),
        (2, "a\nb\nc"),
        (3, "top\na\n\nb\nc\nend"),
        (4, "a\nb"),
    ]
    expected = [
        (*rows[0], []),
        (*rows[1], []),
        (3, "top\nend", [1, 2, 3, 4]),
        (*rows[3], []),
    ]
    assert_same_rows(repeated_line_report(make_docs(spark, rows)), expected)


def test_edge_case_rows_and_long_texts_match_brute_force(spark):
    long_text = "\n".join(map(str, range(40_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (None, "a\nb\nc"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
    ]
    rows += [(6, "same\n" * 5000), (7, long_text), (8, f"before\n{long_text}\nafter")]
    assert_same_rows(
        repeated_line_report(make_docs(spark, rows)),
        brute_force_line_dedup(rows, longest=3),
    )


def test_delete_preserves_columns_and_drops_only_fully_duplicated_documents(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\nd"), (4, ""), (5, None)]
    expected = [
        (*row, *COLLIDING_COLUMN_NAMES) for row in (rows[0], (3, "d"), *rows[3:])
    ]
    assert_same_rows(delete_repeated_lines(make_docs(spark, rows)), expected)
    assert delete_repeated_lines(make_docs(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_rows(
        queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.repeated_lines(spark, medium_dir), brute_force_line_dedup(rows)
    )

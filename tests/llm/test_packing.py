import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from indicator_mart.llm import queries
from indicator_mart.llm.packing import pack, assemble_sequences
from indicator_mart.llm.token_pieces import token_pieces
from indicator_mart.llm.word_cache import tokenizer_file
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, make_docs, table


def make_lengths(spark, lengths):
    return table(spark, [(length,) for length in lengths], "length long")


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for row in packed_df.orderBy("offset", "length").collect():
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def expected_pieces(rows, tokenizer_name, piece_size):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), piece_size)):
            chunk = ids[start : start + piece_size]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_pieces_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    fragments = [*"  \n\t\r ́ e'sΣİ12,😀語\x00", "The", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(500)]
    texts += [None, "", "a " * 15, "a " * 16, "long text " * 20_000]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    pieces_df = token_pieces(
        make_docs(spark, rows), tokenizer_file(name), end_id=1, piece_tokens=16
    )
    assert_same_rows(pieces_df, expected_pieces(rows, name, 16))


def test_assigns_items_to_best_fit_bin(spark):
    by_length = {
        row.length: row
        for row in pack(make_lengths(spark, [12, 10, 9, 1]), 20).collect()
    }
    assert (by_length[1].sequence_id, by_length[1].offset) == (
        by_length[10].sequence_id,
        19,
    )


def test_underfilled_bins_merge_hierarchically_across_groups(unbroadcast):
    assert (
        count_sequences(
            pack(make_lengths(unbroadcast, [1] * 100), 100, group_items=8), 100
        )
        == 1
    )


def test_packing_is_near_optimal_with_many_groups(spark):
    rng = random.Random(2)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6, 1))) for _ in range(5000)]
    num_sequences = count_sequences(
        pack(make_lengths(spark, lengths), group_items=400), 4096
    )
    assert num_sequences <= 1.005 * sum(lengths) / 4096


def test_terminates_on_unmergeable_bins_and_leaves_invalid_lengths_unassigned(spark):
    packed_df = pack(
        make_lengths(spark, [6] * 50 + [0, None, -1, 11]), 10, group_items=4
    )
    assert packed_df.columns == [
        "length",
        *COLLIDING_COLUMN_NAMES,
        "sequence_id",
        "offset",
    ]
    assert count_sequences(packed_df.dropna(), 10) == 50
    assert_same_rows(
        packed_df.filter("sequence_id IS NULL").select("length"),
        [(None,), (-1,), (11,)],
    )
    assert assemble_sequences(
        pack(queries.token_pieces_with_checksums(make_docs(spark, [])))
    ).isEmpty()


def test_sequences_concatenate_token_ids_in_offset_order(spark):
    rows = [(1, "a"), (2, "a b c")]
    short_ids, long_ids = (
        ids for *_, ids in expected_pieces(rows, queries.PACKING_TOKENIZER, 4096)
    )
    sequences_df = assemble_sequences(
        pack(queries.token_pieces_with_checksums(make_docs(spark, rows)))
    )
    assert collect_rows(sequences_df.drop("sequence_id")) == [
        (6, [2, 1], [0, 4], long_ids + short_ids)
    ]


def test_query_packs_all_tokens_near_optimally(spark, medium_dir):
    rows = collect_rows(
        queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    pieces = list(expected_pieces(rows, queries.PACKING_TOKENIZER, 4096))
    plan_df = queries.packing_plan(spark, medium_dir)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    assert_same_rows(plan_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(plan_df, 4096)
        <= math.ceil(sum(piece[3] for piece in pieces) / 4096) + 1
    )

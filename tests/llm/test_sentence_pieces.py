import random
import struct
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from indicator_mart.llm import piece_model, queries
from indicator_mart.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
)
from indicator_mart.llm.sentence_pieces import Decoder, Encoder, SentencePieces
from indicator_mart.llm.word_cache import WordCache, tokenizer_file
from tests.comparing import collect_rows
from tests.llm.corpus import make_docs, table

TEXT_FRAGMENTS = [
    *"  abc\n\té▁😀語\x00́Á",
    "ab",
    "the",
    "<s>",
    "</s>",
    "<unk>",
    "[sep]",
    "<0x41>",
    " " * 17,
]


def make_edge_case_texts(count):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 20))) for _ in range(count)
    ]
    return texts + [f"a{' ' * num_spaces}b" for num_spaces in range(70)]


def field(field_number, value):
    """Encode a small integer, a float or bytes as a protobuf field."""

    def varint(n):
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])

    if isinstance(value, float):
        return varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(8 * field_number + 2) + varint(len(value)) + value
    return varint(8 * field_number) + varint(value)


def build_model_proto(
    algorithm, byte_fallback=True, adds_prefix=True, collapses_spaces=True, rules=None
):
    rng = random.Random(2)
    pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        ("</s>", CONTROL),
        ("[sep]", USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", BYTE) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, NORMAL) for text in [*"▁abcthes<>", *"ab ▁a bc ▁ab th ▁th ▁the".split()]
    ]
    pieces += [("【ｘ】", USER_DEFINED)]
    piece_protos = (
        field(1, text.encode()) + field(2, -rng.uniform(1, 9)) + field(3, piece_type)
        for text, piece_type in pieces
    )
    trainer_spec = field(3, algorithm) + field(35, byte_fallback)
    normalizer_spec = field(3, adds_prefix) + field(4, collapses_spaces)
    if rules:
        builtin_normalizer = SentencePieceNormalizer(rule_name=rules)
        normalizer_spec = (
            builtin_normalizer.serialized_normalizer_spec() + normalizer_spec
        )
    return (
        b"".join(field(1, piece) for piece in piece_protos)
        + field(2, trainer_spec)
        + field(3, normalizer_spec)
    )


def assert_parity(model_proto, texts):
    reference = SentencePieceProcessor(model_proto=model_proto)
    for by_word in {False, piece_model.parse_model(model_proto).keeps_words_apart}:
        encoded = Encoder(model_proto, 2, by_word).encode(pa.array(texts)).to_pylist()
        for text, actual in zip(texts, encoded):
            assert actual == {"ids": reference.encode(text), "parity": True}, text
    rng = random.Random(3)
    id_lists = [
        rng.choices(range(min(300, len(reference))), k=rng.randint(1, 6))
        for _ in range(3000)
    ]
    id_lists += [ids for ids in reference.encode(texts) if ids]
    decoded = (
        Decoder(model_proto)
        .decode(pa.array(id_lists, pa.list_(pa.int32())))
        .to_pylist()
    )
    for ids, text in zip(id_lists, decoded):
        assert text == reference.decode(ids), ids


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(queries.PIECE_MODEL)


def test_pretrained_model_matches_sentencepiece(model_file):
    assert_parity(model_file.read_bytes(), make_edge_case_texts(3000))


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "off", [None, "byte_fallback", "adds_prefix", "collapses_spaces"]
)
def test_synthetic_models_match_sentencepiece(algorithm, off):
    options = {off: False} if off else {}
    assert_parity(build_model_proto(algorithm, **options), make_edge_case_texts(1000))


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_normalizer_uses_longest_match_and_preserves_user_defined_symbols(
    algorithm, rules
):
    rng = random.Random(4)
    decomposed = unicodedata.normalize("NFD", "Việt 한국 ᾄδω")
    characters = [
        *map(chr, range(0x3400)),
        *map(chr, range(0xF900, 0xFFF0)),
        *decomposed * 300,
    ]
    texts = ["".join(rng.choices(characters, k=12)) for _ in range(3000)]
    texts += [decomposed, "ｶﾞ ﬁ ①", "a【ｘ】ｘ", *make_edge_case_texts(1000)]
    assert_parity(build_model_proto(algorithm, rules=rules), texts)


def test_unsupported_model_type_raises():
    with pytest.raises(ValueError, match="unigram and BPE"):
        piece_model.parse_model(build_model_proto(algorithm=4))


def test_parity_mismatch_is_flagged_per_text(monkeypatch):
    modified_tokenizer = piece_model.parse_model(build_model_proto(BPE)).tokenizer()
    modified_tokenizer.add_tokens(["c"])
    monkeypatch.setattr(
        piece_model.PieceModel, "tokenizer", lambda _: modified_tokenizer
    )
    encoded = Encoder(build_model_proto(BPE), 1, True).encode(
        pa.array(["a b", "a c b", "b"])
    )
    assert encoded.field("parity").to_pylist() == [True, False, True]


def test_full_cache_resets_without_changing_results():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.record_batch({"size": pa.array(map(len, words), pa.int64())})

    cache = WordCache(capacity_bytes=35)
    for batch in (["a", "bb", "a"], ["ccc", "bb"], ["a"]):
        assert cache.look_up(pa.array(batch), compute_lengths)[
            "size"
        ].to_pylist() == list(map(len, batch))
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_columns_round_trip_and_handle_edge_case_rows(spark, model_file):
    tokenizer = SentencePieces(spark, model_file)
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        " a  b\n語😀 ",
        "long text " * 100_000,
        "x" * 100_000,
    ]
    encoded_df = make_docs(spark, enumerate(texts)).select(
        tokenizer.encode("text").alias("it")
    )
    decoded_df = encoded_df.select(tokenizer.decode(col("it.ids")), "it.parity")
    assert collect_rows(decoded_df) == [(text or "", True) for text in texts]
    ids_df = table(
        spark, [(None,), ([None],), ([32_000],), ([-1],), ([1, 2],)], "ids array<int>"
    )
    assert collect_rows(ids_df.select(tokenizer.decode("ids"))) == [(None,)] * 4 + [
        ("",)
    ]
    assert (
        make_docs(spark, []).select(tokenizer.encode_and_check("text")).collect() == []
    )


def test_query_token_ids_match_sentencepiece(spark, medium_dir, model_file):
    reference = SentencePieceProcessor(model_file=str(model_file))
    docs = queries.read_table(spark, medium_dir, "documents")
    for row in docs.join(
        queries.encoded_documents(spark, medium_dir), "doc_id", "left"
    ).collect():
        assert row.ids == reference.encode(row.text)
        assert row.parity and row.round_trip and row.n_tokens == len(row.ids)

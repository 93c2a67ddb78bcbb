import random
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from indicator_mart.llm import queries, word_cache
from indicator_mart.llm.token_pieces import TextEncoder
from tests.llm.corpus import words


def count_encodings(cache: word_cache.WordCache) -> Counter:
    """Look up random batches, verify each result and return the cache miss count per word."""
    rng, miss_counts = random.Random(1), Counter()
    vocabulary = ["", *words(rng, 3000)]

    def encode_upper(uncached_words):
        miss_counts.update(uncached_words)
        return pa.record_batch(
            {"upper": pa.array(map(str.upper, uncached_words), pa.string())}
        )

    for batch_size in [0, *range(300, -1, -5)]:
        batch = rng.choices(vocabulary, k=batch_size)
        result = cache.look_up(pa.array(batch, pa.string()), encode_upper)
        assert result["upper"].to_pylist() == [word.upper() for word in batch]
    return miss_counts


def test_encodes_each_word_once_when_cache_has_capacity():
    assert set(count_encodings(word_cache.WordCache(100_000)).values()) == {1}


def test_small_cache_reencodes_evicted_words_with_same_result():
    assert max(count_encodings(word_cache.WordCache(5_000)).values()) > 1


def test_tokens_match_reference_when_normalisation_changes_word_length():
    tokenizer_json = word_cache.tokenizer_file(queries.PACKING_TOKENIZER).read_text(
        encoding="utf-8"
    )
    rng = random.Random(2)
    symbols = "    ae.'\n\tİß\u0301\u0323\u0344\u0958\u1100\u1161\u11a8\u2000\u00a0\ufb2c\U0001d160"
    texts = ["".join(rng.choices(symbols, k=rng.randint(0, 30))) for _ in range(3000)]
    ids, offsets = TextEncoder(tokenizer_json, 10_000).encode(pa.array(texts))
    reference = Tokenizer.from_str(tokenizer_json)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected

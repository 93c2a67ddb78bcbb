"""Bitsets of integer ids. Each word holds 64 consecutive ids, compressing dense ids up to 64x."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, shiftright


def word_index(id_col: str) -> Column:
    """Return the index of the 64-bit word that contains the id."""
    return shiftright(id_col, 6)


def bitset_agg(id_col: str) -> Column:
    """Aggregate ids that share a word index into one word with each id's bit set."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), _bit_position(id_col))
    )


def bloom_mask(key_hash: Column) -> Column:
    """Build a Bloom filter mask with up to three bits set from the top 18 bits of a 64-bit hash."""
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    ]
    bits = [call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def count_bits_up_to(bitset_col: str, id_col: str) -> Column:
    """Count the ids in a word that are less than or equal to the given id."""
    return bit_count(
        call_function("shiftleft", col(bitset_col), 63 - _bit_position(id_col))
    )


def _bit_position(id_col: str) -> Column:
    return col(id_col).bitwiseAND(63).cast("int")

"""Apply a SentencePiece model's normalization rules, such as NFKC, by longest match.

The ``tokenizers`` library applies the same rules one grapheme at a time, which produces different
output for stacked accents, decomposed Hangul and half-width kana.
"""

import re
import struct
from collections.abc import Iterable

from indicator_mart.models.batches import register_pickle_by_value

# Bit fields of a 32-bit unit in the model file's double-array trie.
_LABEL = 0x800000FF
_VALUE = 0x7FFFFFFF
_ENDS_KEY = 0x100
_IS_FAR = 0x200
_OFFSET_SHIFT = 10


class CharacterMap:
    """A trie mapping UTF-8 byte sequences to replacements. ``symbols`` are never normalized."""

    def __init__(self, charsmap: bytes, symbols: Iterable[str]):
        (trie_size,) = struct.unpack_from("<I", charsmap)
        self._units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
        self._replacements = charsmap[4 + trie_size :]

        # A two-byte prefilter rules out nearly all positions without traversing the trie.
        root_children = self._children(0)
        single_byte_keys = [
            byte
            for byte, node in root_children.items()
            if self._units[node] & _ENDS_KEY
        ]
        second_bytes = {
            byte for node in root_children.values() for byte in self._children(node)
        }
        rule_pattern = b"(?P<rule>%b|%b%b)" % (
            _byte_class_pattern(single_byte_keys),
            _byte_class_pattern(root_children),
            _byte_class_pattern(second_bytes),
        )
        symbol_patterns = (
            re.escape(symbol.encode())
            for symbol in sorted(symbols, key=len, reverse=True)
        )
        self._symbol_or_rule = re.compile(b"|".join([*symbol_patterns, rule_pattern]))

    def __call__(self, text: str) -> str:
        data, parts, pos = text.encode(), [], 0
        while match := self._symbol_or_rule.search(data, pos):
            start, end = match.span()
            parts.append(data[pos:start])
            part, pos = self._rewrite(data, start) if match["rule"] else (match[0], end)
            parts.append(part)
        return b"".join([*parts, data[pos:]]).decode()

    def _rewrite(self, data: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset for the longest match at ``start``.

        If no rule matches, pass one byte through unchanged.
        """
        node = 0
        longest_match = (data[start : start + 1], start + 1)
        for pos in range(start, len(data)):
            if (node := self._child(node, data[pos])) is None:
                break
            if self._units[node] & _ENDS_KEY:
                offset = self._units[self._base(node)] & _VALUE
                longest_match = (
                    self._replacements[offset : self._replacements.index(0, offset)],
                    pos + 1,
                )
        return longest_match

    def _children(self, node: int) -> dict[int, int]:
        children = {byte: self._child(node, byte) for byte in range(256)}
        return {byte: child for byte, child in children.items() if child is not None}

    def _child(self, node: int, byte: int) -> int | None:
        child = self._base(node) ^ byte
        return child if self._units[child] & _LABEL == byte else None

    def _base(self, node: int) -> int:
        unit = self._units[node]
        return node ^ ((unit >> _OFFSET_SHIFT) << (8 if unit & _IS_FAR else 0))


def _byte_class_pattern(values: Iterable[int]) -> bytes:
    escaped = re.escape(bytes(values))
    return b"[%b]" % escaped if escaped else b"(?!)"


register_pickle_by_value(__name__)

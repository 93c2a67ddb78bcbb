"""Parse a SentencePiece model file and convert it for the ``tokenizers`` library."""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from indicator_mart.llm.character_map import CharacterMap
from indicator_mart.models.batches import register_pickle_by_value

SPACE_MARKER = "▁"

# Enum values and field numbers of SentencePiece's public model schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _LENGTH_DELIMITED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary and encoding settings. A piece's index in ``pieces`` is its token id."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    collapses_spaces: bool

    @property
    def keeps_words_apart(self) -> bool:
        """Whether encoding word by word gives the same ids as encoding the whole text."""
        spans_words = any(
            SPACE_MARKER
            in (text if kind == USER_DEFINED else text.lstrip(SPACE_MARKER))
            for text, _, kind in self.pieces
        )
        may_insert_spaces = bool(self.character_map) and not self.collapses_spaces
        return self.adds_prefix and not spans_words and not may_insert_spaces

    def rewriter(self) -> Callable[[str], str]:
        """Return the character normalizer to apply before the tokenizer's whitespace handling."""
        return (
            CharacterMap(self.character_map, self._user_symbols())
            if self.character_map
            else str
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for text already normalized by ``rewriter``."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._pair_merger()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        if symbols := self._symbols_apart():
            escaped = ("".join(f"\\x{{{ord(c):x}}}" for c in text) for text in symbols)
            symbol_pattern = Regex("|".join(sorted(escaped, key=len, reverse=True)))
            tokenizer.pre_tokenizer = pre_tokenizers.Split(symbol_pattern, "isolated")
        return tokenizer

    def _user_symbols(self) -> set[str]:
        return {text for text, _, kind in self.pieces if kind == USER_DEFINED}

    def _symbols_apart(self) -> set[str]:
        """Return symbols that never merge: user symbols and unknown characters in byte token names."""
        byte_token_chars = {
            c for text, _, kind in self.pieces if kind == BYTE for c in text
        }
        return self._user_symbols() | byte_token_chars - {
            piece.text for piece in self.pieces
        }

    def _spellings(self) -> list[str]:
        """Return the token strings, prefixing unknown, control and unused tokens with a space.

        Normalized text contains no spaces, so the prefixed tokens can never match.
        """
        special_kinds = (UNKNOWN, CONTROL, UNUSED)
        return [
            f" {text}" if kind in special_kinds else text
            for text, _, kind in self.pieces
        ]

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.collapses_spaces:
            yield normalizers.Replace(Regex(" {2,}"), " ")
            yield normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), "")
        if self.adds_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _unigram(self) -> models.Model:
        # Score a byte token below its six-character name, so a literal "<0x41>" stays plain text.
        byte_score = 7 * min(piece.score for piece in self.pieces)
        scores = [
            byte_score if kind == BYTE else score for _, score, kind in self.pieces
        ]
        vocabulary = list(zip(self._spellings(), scores))
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _pair_merger(self) -> models.Model:
        """Build a BPE model with merges ranked by descending score of the merged piece.

        SentencePiece breaks ties by taking the leftmost pair. Ties occur between runs of one
        character, where the leftmost pair is the one with the longest left part.
        """
        tokens = self._spellings()
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {text: token_id for token_id, text in enumerate(tokens)},
            merges,
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=any(piece.kind == USER_DEFINED for piece in self.pieces),
        )

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Other types and unsupported whitespace options raise ValueError."""
    fields = list(_fields(content))
    pieces = (
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    trainer, normalizer = (
        dict(_fields(dict(fields).get(spec, b"")))
        for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
    )
    algorithm = trainer.get(_MODEL_TYPE, UNIGRAM)
    if algorithm not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
        _ESCAPE_WHITESPACES, True
    ):
        raise ValueError("only models that mark a space before each word are supported")
    return PieceModel(
        pieces=[
            Piece(
                piece[_PIECE_TEXT].decode(),
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0],
                piece.get(_PIECE_TYPE, NORMAL),
            )
            for piece in pieces
        ],
        algorithm=algorithm,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(_CHARACTER_MAP, b""),
        adds_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
        collapses_spaces=bool(normalizer.get(_REMOVE_EXTRA_WHITESPACES, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            if wire_type == _LENGTH_DELIMITED:
                size, offset = _read_varint(message, offset)
            else:
                size = _FIXED_SIZES[wire_type]
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1


register_pickle_by_value(__name__)

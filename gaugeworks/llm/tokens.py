"""Batch tokenization with a per-word cache, producing the same token ids as the underlying libraries.

A byte-level BPE tokenizer never merges across the start of a whitespace run, or between a word and trailing
punctuation. Texts are split at those boundaries, and only uncached pieces are passed to the tokenizer.
SentencePiece models are handled the same way, splitting before runs of spaces.
"""

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeworks.llm.words import binary_array, boundaries, flatten_bytes

ID_BYTES = 4

# Cache size limit per encoder. Beyond it, uncached pieces are encoded once in each batch that contains them.
_MAX_CACHE_BYTES = 8 << 20
_PIECES_PER_CALL = 128

_BLANKS = b" \n"
_PUNCTUATION = b",.!?;:"

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the n-th other byte to code point 256 + n.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def flatten_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the encoded texts and the token offsets that delimit each text."""
    buffer, byte_offsets = flatten_bytes(encoded)
    return np.frombuffer(buffer, "<u4"), byte_offsets // ID_BYTES


def _build_byte_pair_split_table() -> np.ndarray:
    """Map each byte pair to the splits allowed after it: 0 none, 1 before whitespace, 2 also before punctuation."""
    split_levels = np.ones((256, 256), np.uint8)
    split_levels[:, :0x21] = 0
    # Second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
    split_levels[[0x80, 0x81, 0x9A, 0xA0, 0xC2], 0x80:] = 0
    split_levels[:, [byte for byte in range(128) if chr(byte).isalnum()]] = 2
    split_levels[
        0xC3, [byte for byte in range(0x80, 0xC0) if chr(byte + 0x40).isalpha()]
    ] = 2
    return split_levels


def _can_be_cut(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        [pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")]
        == ["ByteLevel", False, True]
        and not config["normalizer"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"].encode()) & set(_BLANKS + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


class PiecewiseEncoder(ABC):
    """Base encoder that splits texts at guaranteed token boundaries and caches the token ids of each piece."""

    def __init__(self):
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.token_bytes).to_numpy()

    @abstractmethod
    def _cut_places(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which the text can safely be split."""

    @abstractmethod
    def _ids(self, piece: str) -> list[int]:
        """Return the token ids of one piece or several concatenated pieces."""

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        encoded = (
            self._ids(piece.decode(errors="replace"))
            for piece in pieces.to_numpy(False)
        )
        return pa.array(
            [np.array(ids, "<u4").tobytes() for ids in encoded], pa.binary()
        )

    def _encode_together(self, pieces: pa.Array) -> pa.Array:
        """Batched :meth:`_encode_each`: concatenate pieces at safe boundaries, then split the ids by byte length."""
        buffer, piece_offsets = flatten_bytes(pieces)
        data = np.frombuffer(buffer, np.uint8)
        can_merge = np.isin(piece_offsets, self._cut_places(data)) & (
            np.arange(len(piece_offsets)) % _PIECES_PER_CALL > 0
        )
        if can_merge.any():
            ids, call_offsets = flatten_token_ids(
                self._encode_each(binary_array(data, piece_offsets[~can_merge]))
            )
            byte_offsets = boundaries(self.token_sizes[ids])
            # The offsets match unless the tokenizer replaced input that it cannot represent.
            if np.array_equal(byte_offsets[call_offsets], piece_offsets[~can_merge]):
                return binary_array(ids, np.searchsorted(byte_offsets, piece_offsets))
        return self._encode_each(pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed little-endian uint32 token ids. Null text produces no tokens."""
        buffer, text_offsets = flatten_bytes(texts.fill_null(""))
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[self._cut_places(data)] = is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._known_pieces)
        # Dictionary encoding orders values by first occurrence, so cached pieces keep their indices.
        pieces = pa.concat_arrays(
            [self._known_pieces, binary_array(data, piece_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_together(pieces.dictionary[n_cached:])]
        )
        if pieces.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_pieces, self._known_ids = pieces.dictionary, ids
        ordered_ids = ids.take(pieces.indices[n_cached:])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(piece_offsets, text_offsets), ordered_ids
            ),
            b"",
        )


class TextEncoder(PiecewiseEncoder):
    """Encoder built from a tokenizer's JSON definition. Encodes whole texts if splitting them is not safe."""

    def __init__(self, tokenizer_json: str, special_as_text: bool = False):
        super().__init__()
        self._definition = tokenizer_json
        self._special_as_text = special_as_text
        self._cuts = (
            _build_byte_pair_split_table()
            if _can_be_cut(json.loads(tokenizer_json))
            else None
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token in a byte-level vocabulary. Added tokens map to their literal text."""
        char_to_byte = {char: byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        decoded = [b""] * (max(self._tokenizer.get_vocab().values()) + 1)
        for token, token_id in self._tokenizer.get_vocab().items():
            decoded[token_id] = (
                token.encode()
                if token_id in added_tokens
                else bytes(map(char_to_byte.__getitem__, token))
            )
        return pa.array(decoded, pa.binary())

    def _ids(self, piece: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([piece], add_special_tokens=False)[
            0
        ].ids

    def _cut_places(self, data: np.ndarray) -> np.ndarray:
        if self._cuts is None:
            return np.arange(0)
        required_level = np.zeros(256, np.uint8)
        required_level[list(_BLANKS)], required_level[list(_PUNCTUATION)] = 1, 2
        candidates = np.flatnonzero(required_level[data[2:]] > 0) + 2
        return candidates[
            self._cuts[data[candidates - 2], data[candidates - 1]]
            >= required_level[data[candidates]]
        ]


class SentencePieceEncoder(PiecewiseEncoder):
    """Encoder built from a serialized SentencePiece model.

    Encodes whole texts if the model normalizes its input or has tokens that span multiple words.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=model)
        self._entries = self._model.id_to_piece(list(range(len(self._model))))
        probe_text = "A  \t\ufb01 "
        only_adds_prefix_space = self._model.normalize(
            probe_text
        ) == f" {probe_text}".replace(" ", _SPACE_MARK)
        has_multiword_tokens = any(
            _SPACE_MARK in token.lstrip(_SPACE_MARK) for token in self._entries
        )
        self._can_be_cut = only_adds_prefix_space and not has_multiword_tokens

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The UTF-8 bytes of each token, with space markers decoded to spaces and ``<0xHH>`` to the raw byte."""
        decoded = [
            (
                bytes.fromhex(token[3:5])
                if self._model.is_byte(token_id)
                else token.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, token in enumerate(self._entries)
        ]
        return pa.array(decoded, pa.binary())

    def _cut_places(self, data: np.ndarray) -> np.ndarray:
        if not self._can_be_cut:
            return np.arange(0)
        space_offsets = np.flatnonzero(data[1:] == ord(" ")) + 1
        return space_offsets[
            ~np.isin(data[space_offsets - 1], [ord(" "), _SPACE_MARK.encode()[-1]])
        ]

    def _ids(self, piece: str) -> list[int]:
        # The model restores the stripped leading space, unless the rest of the piece is empty.
        return (
            [self._model.piece_to_id(_SPACE_MARK)]
            if piece == " "
            else self._model.encode(piece[1:])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text, including the prefix space added by the model. Null or empty text produces no tokens."""
        return super().encode(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )

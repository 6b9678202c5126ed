"""Batch tokenisation with a ``tiktoken`` rank file, encoding each distinct word once per batch."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from cohortkit.llm.batches import concat_binary_by_row

# GPT-2 style pre-tokenisation, applied before the BPE merges. Long whitespace runs are matched in
# blocks first, which gives the same result without overflowing the regex engine's stack.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s+"
)
# The pattern always splits before a space that is not followed by whitespace. In UTF-8, every
# whitespace character starts with one of these bytes.
_MAYBE_WHITESPACE_BYTES = np.isin(
    np.arange(256), list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3")
)
# The separator contains such a split point, so it can never occur inside a word.
_WORD_SEPARATOR = "\x00 \x01"


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file into a mapping from token bytes to token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy binary slices of ``data`` between consecutive sorted ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class RankEncoder:
    """Encodes texts as little-endian token ids of ``token_bytes`` bytes each.

    Input text is never interpreted as a special token.
    """

    def __init__(self, ranks: dict[bytes, int], token_bytes: int):
        self._id_type = f"<u{token_bytes}"
        self._gap = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_WORD_SEPARATOR: self._gap},
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        joined = _WORD_SEPARATOR.encode().join([*words, b""]).decode()
        token_ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        separator_positions = np.flatnonzero(token_ids == self._gap)
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )
        return _slice_bytes(
            np.delete(token_ids, separator_positions).astype(self._id_type), offsets
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_positions] = ~_MAYBE_WHITESPACE_BYTES[
            data[space_positions + 1]
        ]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = _slice_bytes(data, word_offsets).dictionary_encode()
        word_token_ids = self._encode_words(words.dictionary.to_pylist())
        word_counts = np.diff(np.searchsorted(word_offsets, text_offsets))
        return concat_binary_by_row(
            word_token_ids, words.indices, word_counts
        ).to_pylist()

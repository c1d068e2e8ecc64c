"""Executor-side word splitting and hashing for UTF-8 text, vectorized with NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_SPACE = 0x20
_CHUNK_BYTES = 1 << 18
_CHUNK_TEXTS = 512
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Return a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for code in separators:
        table[code] = _SPACE
    return bytes(table)


WHITESPACE_TRANSLATION = make_translation_table(b"\t\n\v\f\r")
PUNCTUATION_TRANSLATION = make_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


def iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield texts as UTF-8 bytes (empty for null), in chunks small enough to keep working arrays in CPU cache."""
    chunk, chunk_bytes = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append(value.as_py() or b"")
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= _CHUNK_BYTES or len(chunk) == _CHUNK_TEXTS:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_bounds(normalised: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in normalised text, which must begin and end with a space."""
    in_word = np.frombuffer(normalised, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[0::2], boundaries[1::2]


def word_hashes(texts: Sequence[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Normalise the texts with ``table`` and return a 64-bit hash per word and a word count per text."""
    normalised = b" ".join([b"", *texts, b" " * 8]).translate(table)
    starts, ends = word_bounds(normalised)
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    # Read each word in eight-byte blocks and hash each block together with its distance from the end of the word.
    block_counts = (ends - starts + 7) >> 3
    first_block = np.cumsum(block_counts) - block_counts
    offsets = np.repeat(starts - 8 * first_block, block_counts) + 8 * np.arange(
        block_counts.sum()
    )
    remaining = np.repeat(ends, block_counts) - offsets
    blocks = (
        np.ndarray(len(normalised) - 7, "<u8", normalised, strides=(1,))[offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    block_hashes = mix64(
        blocks + remaining.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )
    return np.add.reduceat(block_hashes, first_block), word_counts

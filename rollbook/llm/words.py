"""Word tokenization and shingling. Words are delimited by the six ASCII whitespace characters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.llm.bulk_hash import hash_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def split_words(text: Column | str) -> Column:
    """Split text into words, in order. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def generate_hash_seeds(count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit seeds that are deterministic across processes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def word_hashes(text: bytes) -> np.ndarray:
    """Return one 64-bit hash per word, after lowercasing ASCII letters."""
    return hash_words(text.lower().split())


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")


def hash_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``word_hashes`` of all texts and their ``len(texts) + 1`` offsets."""
    joined = b" ".join(texts).lower()
    is_whitespace = _whitespace_mask(b" " + joined + b" ")
    starts, stops = (
        np.flatnonzero(is_whitespace[:-1] != is_whitespace[1:]).reshape(-1, 2).T
    )
    offsets = starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
    # Digests are big-endian, so swap bytes to match word_hashes.
    return hash_slices(joined, starts, stops).byteswap(inplace=True), offsets


def word_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset at which each word starts."""
    is_whitespace = _whitespace_mask(b" " + text)
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])


def _whitespace_mask(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8)
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return one 64-bit hash per shingle of ``width`` consecutive word hashes, in order."""
    n_shingles = max(len(words) - width + 1, 0)
    combined = words[:n_shingles]
    for offset in range(1, width):
        combined = combined * _GOLDEN_GAMMA + words[offset : offset + n_shingles]
    return mix64(combined)


class Tokens(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once."""

    spellings: pa.Array
    spelling_of: np.ndarray
    text_of: np.ndarray


def tokenize_batch(texts: pa.Array) -> Tokens:
    return index_words(pc.ascii_split_whitespace(texts))


def index_words(word_lists: pa.Array) -> Tokens:
    """Dictionary-encode the non-empty strings in a list array and record each one's list index."""
    words = pc.list_flatten(word_lists)
    is_nonempty = pc.not_equal(words, "")
    encoded = words.filter(is_nonempty).dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    list_indices = np.repeat(np.arange(len(word_lists)), lengths)[
        is_nonempty.to_numpy(zero_copy_only=False)
    ]
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), list_indices)

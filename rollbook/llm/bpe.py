"""Byte-level BPE encoding and decoding with tiktoken. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.runtime import configure_session

# The GPT-2 pre-tokenization pattern. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a match always ends: before whitespace, and between a word and punctuation.
SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z0-9一-龥])(?=\p{P})"
CHUNK_CHARS = 32_768


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, replacing any existing column of that name.

    Long texts are encoded in chunks of about ``chunk_chars``, which does not change their ids.
    Null and empty texts yield an empty list, and special tokens are encoded as ordinary text. Rows
    are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    configure_session(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(ranks, chunk_chars)
        for texts in batches:
            encoded = [encoder.encode(text or "") for text in texts.to_pylist()]
            yield pa.array(encoded, pa.list_(pa.int32()))

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each use of the ids.
    return docs.withColumn("token_ids", encode.asNondeterministic()("text"))


def decode_tokens(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` to raw bytes in ``decoded``, replacing any existing column of that name.

    The bytes may not be valid UTF-8, since a slice of ids can end mid-character. The result is
    null if the list is null, contains a null, or contains an id missing from ``ranks``.
    """
    configure_session(df.sparkSession)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _build_encoding(ranks, SPLIT_PATTERN)
        for batch in batches:
            yield pa.array(
                [_decode(encoding, ids.values) for ids in batch], pa.binary()
            )

    return df.withColumn("decoded", decode("token_ids"))


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while len(text) - start > chunk_chars:
        boundary = regex.search(SAFE_BOUNDARY, text, pos=start + chunk_chars)
        if boundary is None:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _decode(encoding: tiktoken.Encoding, ids: pa.Array | None) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    try:
        return encoding.decode_bytes(ids.to_numpy().tolist())
    except (KeyError, OverflowError):
        return None


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], chunk_chars: int):
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._splitting = _build_encoding(ranks, SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return _build_encoding(self._ranks, r"(?s).+")

    def encode(self, text: str) -> np.ndarray:
        parts = []
        for chunk in split_at_safe_boundaries(text, self._chunk_chars):
            if len(chunk) <= 2 * self._chunk_chars:
                parts.append(self._splitting.encode_to_numpy(chunk))
            else:
                # A long run with no boundary can overflow the stack in tiktoken's regex engine.
                parts += map(
                    self._unsplit.encode_to_numpy, regex.findall(SPLIT_PATTERN, chunk)
                )
        return np.concatenate(parts).astype(np.int32)

"""Load the vocabularies of public tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

from rollbook.errors import RollbookError


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RollbookError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a local tiktoken rank file, which has a base64-encoded token and its rank on each line.

    The file is only needed on the driver. It must contain all 256 single-byte tokens so that any
    text can be encoded.
    """
    entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise RollbookError(
            f"{path} is not a byte-level vocabulary: it lacks a single byte"
        )
    return ranks

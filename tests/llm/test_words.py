import numpy as np

from rollbook.llm.words import hash_batch, word_hashes


def test_batch_hashes_match_per_text_word_hashes():
    # Use random bytes to cover a wide range of word lengths and all kinds of whitespace.
    rng = np.random.default_rng(0)
    texts = [
        b"",
        b" ",
        b"A",
        b" a\x0bB ",
        *(rng.bytes(size) for size in range(2_000)),
        b"",
    ]
    hashes, offsets = hash_batch(texts)
    assert offsets[0] == 0 and offsets[-1] == len(hashes)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert hashes[start:end].tolist() == word_hashes(text).tolist()

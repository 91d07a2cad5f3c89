from unittest import mock

import numpy as np

from rollbook.llm import passages
from rollbook.llm.passages import PassageConfig, remove_duplicate_passages
from tests.llm.support import mutate_words, random_words


def test_skips_remaining_sources_once_all_passages_are_matched():
    words = random_words(0, 300)
    sources = [words[:200], words[:120], *[words] * 200]
    excerpts = [
        {"source_id": source_id, "lines_up_at": 0, "text": " ".join(source)}
        for source_id, source in enumerate(sources)
    ]
    with mock.patch.object(
        passages, "word_hashes", wraps=passages.word_hashes
    ) as hash_spy:
        result = remove_duplicate_passages(
            " ".join(words).encode(), excerpts[::-1], PassageConfig()
        )
    assert result == {
        "text": b"",
        "n_words": 300,
        "passages": [(0, 200, 0), (0, 300, 2)],
    }
    assert hash_spy.call_count == 3


def test_excerpt_with_multiple_alignments_is_hashed_once():
    repetitive_text = " ".join(["ha"] * 60)
    excerpts = [
        {"source_id": 0, "lines_up_at": offset, "text": repetitive_text}
        for offset in range(1, 42)
    ]
    with mock.patch.object(
        passages, "word_hashes", wraps=passages.word_hashes
    ) as hash_spy:
        result = remove_duplicate_passages(
            b"own " + b"ha " * 100 + b"end", excerpts, PassageConfig()
        )
    assert result == {"text": b"own end", "n_words": 100, "passages": [(1, 100, 0)]}
    assert hash_spy.call_count == 1


def test_batched_dedup_matches_per_text_results():
    rng = np.random.default_rng(0)
    texts = [b"", b"too short"]
    excerpts = [None, []]
    for i in range(300):
        source = random_words(i % 3, [150, 40, 7][i % 3]) * [1, 3, 15][i % 3]
        mutated = mutate_words(
            source, np.flatnonzero(rng.random(len(source)) < 0.03).tolist(), i
        )
        texts.append(" ".join(mutated).encode())
        excerpts.append(
            [{"source_id": 0, "lines_up_at": i % 2, "text": " ".join(source)}]
        )
    expected = [
        remove_duplicate_passages(*case, PassageConfig())
        for case in zip(texts, excerpts)
    ]
    with mock.patch.object(passages, "surplus", wraps=passages.surplus) as surplus_spy:
        assert (
            passages.remove_duplicate_passages_batch(texts, excerpts, PassageConfig())
            == expected
        )
    assert 0 < surplus_spy.call_count < 10
    assert 50 < expected.count(None) < 250

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import crowded_windows, substring_dedup
from rollbook.llm.compact_windows import build_compact_windows
from rollbook.llm.queries import deduplicated_passages
from rollbook.llm.runtime import read_table
from rollbook.llm.substring_dedup import remove_repeated_passages
from rollbook.sources import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    random_words,
    with_conflicting_columns,
    make_docs_with_ids,
)


def reference_tree(values, left, right, min_width):
    if right - left < min_width:
        return []
    root = min(range(left, right), key=values.__getitem__)
    descendants = reference_tree(values, left, root, min_width) + reference_tree(
        values, root + 1, right, min_width
    )
    return [[left, root, right], *descendants]


def word_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def pad_with_random_words(words, seed):
    padding = random_words(seed, 140)
    return padding[:70] + words + padding[70:]


def run_dedup(spark, word_lists):
    return sorted(
        remove_repeated_passages(documents(spark, map(" ".join, word_lists))).collect()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(0, 60), st.integers(1, 8))
def test_windows_match_cartesian_tree_nodes_meeting_min_width(
    values, boundary, min_width
):
    boundary = min(boundary, len(values))
    end = len(values)
    hashes = np.array(values, np.int64) - 8 << 60
    actual = build_compact_windows(
        hashes, np.array([0, boundary]), np.array([boundary, end]), min_width
    )
    expected = reference_tree(values, 0, boundary, min_width) + reference_tree(
        values, boundary, end, min_width
    )
    assert sorted(actual.T.tolist()) == sorted(expected)


def test_keeps_shared_passage_only_in_first_document(spark):
    passage = random_words(-1, 50)
    contexts = [random_words(i + 2, 80) for i in range(400)]
    word_lists = [
        context[: i % 81] + passage + context[i % 81 :]
        for i, context in enumerate(contexts)
    ]
    first, *rest = run_dedup(spark, word_lists)
    assert first.n_removed_words == 0
    for row in rest:
        assert row.text == " ".join(contexts[row.doc_id])
        assert row.removed_passages == [(row.doc_id % 81, 50, 0)]


def test_removes_near_duplicates_and_keeps_short_or_dissimilar_passages(spark):
    sources = [random_words(i, 300) for i in range(5)]
    copies = [
        mutate_words(sources[0][100:200], [30, 85]),
        sources[1][100:140] + ["inserted"] + sources[1][140:180],
        [word.upper() for word in sources[2][250:]],
        sources[3][100:149],
        mutate_words(sources[4][100:200], range(0, 100, 12)),
    ]
    texts = [pad_with_random_words(passage, 10 + i) for i, passage in enumerate(copies)]
    removed_counts = [row.n_removed_words for row in run_dedup(spark, sources + texts)]
    assert removed_counts == [0] * 5 + [100, 81, 50, 0, 0]


def test_detects_duplicate_despite_earlier_fragments(spark):
    passage = random_words(0, 90)
    fragments = [pad_with_random_words(passage[i : i + 8], i + 1) for i in range(83)]
    rows = run_dedup(
        spark, [*fragments, ["first", *passage], ["second", "one", *passage]]
    )
    assert [row.n_removed_words for row in rows] == [0] * 84 + [90]


def run_dedup_with_decoys(spark, decoys, sources, copies):
    """Pad each passage with different random words and return the removed word count per copy."""
    passages = [*decoys, *sources, *copies]
    rows = run_dedup(
        spark,
        [
            pad_with_random_words(passage, 1_000 + i)
            for i, passage in enumerate(passages)
        ],
    )
    assert not any(row.n_removed_words for row in rows[: -len(copies)])
    return [row.n_removed_words for row in rows[-len(copies) :]]


def make_fragments(passages, length):
    return [
        words[start : start + length]
        for words in passages
        for start in range(0, len(words), 10)
    ]


@pytest.mark.parametrize("block", [crowded_windows.SHINGLES_PER_BLOCK, 300])
def test_detects_short_and_near_duplicates_despite_decoy_fragments(
    spark, monkeypatch, block
):
    monkeypatch.setattr(crowded_windows, "SHINGLES_PER_BLOCK", block)
    exact_sources = [random_words(i, 50 + i % 11) for i in range(33)]
    near_sources = [random_words(100 + i, 80) for i in range(20)]
    copies = exact_sources + [mutate_words(words, [40]) for words in near_sources[:10]]
    copies += [[*words[:40], "inserted", *words[40:]] for words in near_sources[10:]]
    removed_counts = run_dedup_with_decoys(
        spark,
        make_fragments(exact_sources + near_sources, 49),
        exact_sources + near_sources,
        copies,
    )
    assert removed_counts == list(map(len, copies))


def test_detects_near_duplicates_despite_less_similar_variants(spark):
    sources = [random_words(i, 80) for i in range(10)]
    variants = [
        mutate_words(words, range(i, 80, 12), i) for words in sources for i in range(12)
    ]
    assert (
        run_dedup_with_decoys(
            spark, variants, sources, [mutate_words(words, [40]) for words in sources]
        )
        == [80] * 10
    )


def test_detects_duplicate_among_many_decoys_missing_one_word(spark):
    passage = random_words(0, 50)
    assert (
        run_dedup_with_decoys(
            spark, [passage[1:], passage[:-1]] * 300, [passage], [passage] * 3
        )
        == [50] * 3
    )


@pytest.mark.parametrize("with_fragments", [False, True])
def test_long_passage_matches_when_no_min_length_window_does(spark, with_fragments):
    sources = [random_words(i, 90) for i in range(6)]
    # Changing two words gives a Jaccard similarity of 80/92; changing six gives 76/96.
    copies = [mutate_words(words, [44, 45]) for words in sources[:5]]
    copies.append(mutate_words(sources[5], range(42, 48)))
    fragments = make_fragments(sources, 49) if with_fragments else []
    assert run_dedup_with_decoys(spark, fragments, sources, copies) == [90] * 5 + [0]


def test_matches_noisy_variants_without_enumerating_all_pairs(spark, monkeypatch):
    is_edited = np.random.default_rng(0).random((200, 150)) < 0.03
    word_lists = []
    match_counts = []
    for i, edit_mask in enumerate(is_edited):
        word_lists.append(
            mutate_words(random_words(0, 150), np.flatnonzero(edit_mask).tolist(), i)
        )

    def crowded_matches_spy(*args):
        match_counts.append((matches := crowded_windows.crowded_matches(*args)).count())
        return matches

    monkeypatch.setattr(substring_dedup, "crowded_matches", crowded_matches_spy)
    for row in run_dedup(spark, word_lists):
        removed_positions = {
            pos
            for offset, length, _ in row.removed_passages
            for pos in range(offset, offset + length)
        }
        differs = is_edited[: row.doc_id] | is_edited[row.doc_id]
        windows = np.lib.stride_tricks.sliding_window_view(differs, 50, axis=1)
        is_near_duplicate = (windows.sum(axis=2) <= 1) & (
            windows.sum(axis=2) == windows[..., 5:-5].sum(axis=2)
        )
        for start in np.flatnonzero(is_near_duplicate.any(axis=0)):
            assert removed_positions.issuperset(range(start, start + 50))
    assert 0 < match_counts[0] < 15 * len(word_lists)


def test_long_duplicates_do_not_materialize_one_row_per_window(spark, monkeypatch):
    row_counts = []
    original_materialize = scratch.materialize

    def materialize_spy(df, parent=None):
        row_counts.append((materialized_df := original_materialize(df, parent)).count())
        return materialized_df

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    rows = run_dedup(spark, [random_words(i, 10_000) for i in range(3)] * 2)
    assert [row.n_removed_words for row in rows] == [0] * 3 + [10_000] * 3
    assert 0 < max(row_counts) < 500


def test_long_and_periodic_texts(spark):
    long_doc = random_words(0, 200_000)
    repetitive_doc = ["ha"] * 30_000
    periodic_doc = ["a", "b", "c"] * 1_000
    rows = run_dedup(
        spark,
        [
            long_doc,
            repetitive_doc,
            periodic_doc,
            ["own", *long_doc[-60:]],
            repetitive_doc,
            periodic_doc[1:],
        ],
    )
    assert [row.n_removed_words for row in rows[:3]] == [0, 0, 0]
    assert [row.text for row in rows[3:]] == ["own", "", ""]


def test_handles_edge_case_rows_conflicting_columns_and_whitespace(spark):
    passage = " ".join(random_words(0, 60))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, passage),
        (10, passage),
        (None, passage),
        (11, None),
    ]
    spaced_text = " Größe\t😀\n" + passage.replace(" ", "\n ") + "  stays here\n"
    docs = make_docs_with_ids(
        spark, [*unchanged_rows, (11, spaced_text), (11, spaced_text)]
    )
    docs = with_conflicting_columns(docs, "cut", "excerpts", "n_removed_words")
    rows = remove_repeated_passages(docs).collect()
    expected = [(*row, 0) for row in unchanged_rows] + [
        (11, " Größe\t😀\nstays here\n", 60)
    ] * 2
    actual = [
        (row.doc_id, row.text, row.n_removed_words) for row in rows if row.cut == "mine"
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_dedup_removes_all_exact_duplicates_and_keeps_original_text(
    spark, sample
):
    originals = dict(
        read_table(spark, str(sample), "documents").select("doc_id", "text").collect()
    )
    words_by_doc = {
        doc_id: text.encode().lower().split() for doc_id, text in originals.items()
    }
    seen_ngrams, n_duplicates = set(), 0
    for row in sorted(deduplicated_passages(spark, str(sample)).collect()):
        doc_words, removed_positions = words_by_doc[row.doc_id], set()
        for start, n_words, source_id in row.removed_passages:
            shingles = set(word_ngrams(doc_words[start : start + n_words], 5))
            assert len(
                shingles & set(word_ngrams(words_by_doc[source_id], 5))
            ) >= 0.8 * len(shingles)
            assert n_words >= 50 and source_id < row.doc_id
            removed_positions.update(range(start, start + n_words))
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(word_ngrams(doc_words, 50))
            if ngram in seen_ngrams
        ]
        assert all(
            removed_positions.issuperset(range(pos, pos + 50))
            for pos in duplicate_starts
        )
        remaining_words = [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
        assert row.text.encode().lower().split() == remaining_words
        assert removed_positions or row.text == originals[row.doc_id]
        seen_ngrams.update(word_ngrams(doc_words, 50))
        n_duplicates += len(duplicate_starts)
    assert n_duplicates

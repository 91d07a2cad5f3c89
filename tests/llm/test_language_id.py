import math

import numpy as np
import pytest

from rollbook.llm.language_id import fit_language_model, identify_language
from rollbook.llm.lattice import Lattice, build_trie
from rollbook.llm.queries import predict_languages
from rollbook.llm.runtime import read_table
from rollbook.llm.sampling import sample_per_key
from tests.llm.support import documents, with_conflicting_columns

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab"]
WORDS = [b"a", b"abab", b"aababba", b"bbb", b"abababab"]
PROBS = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T


def segmentations(word):
    prefix_ids = [n for n, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [n, *rest] for n in prefix_ids for rest in segmentations(word[len(PIECES[n]) :])
    ] or [[]]


def make_labelled_docs(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        sum(PROBS[path].prod(axis=0) for path in segmentations(word)) for word in WORDS
    ]
    actual = Lattice(build_trie(PIECES), WORDS).log_likelihoods(np.log(PROBS))
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_average_over_all_segmentations():
    probs = PROBS[:, 0]
    frequencies = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECES))
    for word, frequency in zip(WORDS, frequencies):
        total = sum(math.prod(probs[path]) for path in segmentations(word))
        for path in segmentations(word):
            np.add.at(expected, path, frequency * math.prod(probs[path]) / total)
    actual = Lattice(build_trie(PIECES), WORDS).expected_counts(
        np.log(probs), frequencies
    )
    assert actual == pytest.approx(expected)


def test_handles_edge_case_rows_long_texts_and_ties(spark, ranks):
    english = "the weather is with them"
    german = "über die schöne straße"
    rows = [("en", english), ("twin", english), ("de", german), ("ru", "привет мир")]
    rows += [(None, german), ("fr", None), ("digits", "123")]
    model = fit_language_model(
        with_conflicting_columns(make_labelled_docs(spark, rows * 2), "count", "run"),
        ranks,
    )
    assert model.languages == ["de", "en", "ru", "twin"]
    cases = {
        None: "und",
        "": "und",
        "12 ?! 😀 ́": "und",
        "THE WEATHER!!": "en",
        "мир": "ru",
        "straße" * 20_000: "de",
        "the " * 5_000 + "schöne " * 100_000: "de",
    }
    actual = identify_language(
        with_conflicting_columns(documents(spark, cases), "language"), model
    ).collect()
    assert {row.text: row.language.name for row in actual} == cases
    assert [row.language.score for row in actual] == pytest.approx(
        [0, 0, 0, 0.5, 1, 1, 1], abs=1e-3
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_model_fit_on_empty_input_predicts_undetermined(spark, ranks):
    model = fit_language_model(make_labelled_docs(spark, []), ranks)
    assert identify_language(documents(spark, ["text"]), model).first().language == (
        "und",
        0,
    )


def test_training_sample_is_capped_and_keeps_rare_languages(spark):
    docs = make_labelled_docs(
        spark, [("en", f"text {n}") for n in range(3_000)] + [("de", "selten")]
    )
    sampled = sample_per_key(docs, "lang", docs.groupBy("lang").count(), 50)
    assert dict(sampled.groupBy("lang").count().collect()) == {"en": 50, "de": 1}


def test_held_out_accuracy(spark, sample):
    ground_truth = read_table(spark, str(sample), "documents")
    rows = (
        predict_languages(spark, str(sample))
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98

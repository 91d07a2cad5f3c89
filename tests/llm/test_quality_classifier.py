import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.quality_classifier import (
    SHARPNESS,
    fit_knn_model,
    score_quality,
    compute_term_frequencies,
)
from rollbook.llm.queries import quality_scores
from rollbook.llm.runtime import read_table
from tests.llm.support import (
    documents,
    random_words,
    with_conflicting_columns,
    make_docs_with_ids,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_scores(docs, model, **options):
    return [
        row.quality_score for row in score_quality(docs, model, **options).collect()
    ]


def test_scores_match_reference_svd_and_weighted_knn(spark):
    texts = [[" ", ", ", "## "][i % 3].join(random_words(i, 20 + i)) for i in range(90)]
    train_labels = np.random.default_rng(0).integers(0, 2, 60)
    docs = documents(spark, texts)
    model = fit_knn_model(
        docs, labels(spark, enumerate(train_labels.tolist())), dimensions=10
    )

    term_freqs = compute_term_frequencies(pa.array(texts))
    tfidf = l2_normalize(
        term_freqs * (1 + np.log(61 / (1 + (term_freqs[:60] > 0).sum(axis=0))))
    )
    latent = l2_normalize(
        tfidf @ np.linalg.svd(tfidf[:60], full_matrices=False).Vh[:10].T
    )
    nearest = [
        (cosines, np.argsort(cosines)[-5:]) for cosines in latent @ latent[:60].T
    ]
    expected = [
        np.average(train_labels[top_k], weights=cosines[top_k] ** SHARPNESS)
        for cosines, top_k in nearest
    ]
    assert collect_scores(docs, model, neighbours=5) == pytest.approx(
        expected, abs=1e-6
    )


def test_model_size_is_capped(spark):
    docs = documents(spark, [f"text {i}" for i in range(200)])
    model = fit_knn_model(docs, labels(spark, [(i, i % 2) for i in range(900)]), 25, 4)
    assert model.vectors.shape == (25, 4)


def test_handles_edge_case_rows_ties_and_long_texts(spark):
    good, junk = "A plain sentence, with an end.", "$$$ $$$ ### ###"
    rows = [
        (0, good),
        (0, good),
        (1, good),
        (2, junk),
        (3, None),
        (4, junk),
        (None, junk),
    ]
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (None, 1),
        (9, 0),
    ]
    model = fit_knn_model(
        with_conflicting_columns(make_docs_with_ids(spark, rows), "label"),
        labels(spark, label_rows),
    )
    docs = with_conflicting_columns(
        documents(spark, [good, f"{junk} " * 50_000, None, ""]), "quality_score"
    )
    assert collect_scores(docs, model, neighbours=1) == pytest.approx(
        [0.75, 0, 0.625, 0.625]
    )
    assert collect_scores(documents(spark, []), model) == []


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(0, 1)], 1)])
def test_scores_are_constant_without_usable_training_examples(spark, marks, expected):
    docs = documents(spark, ["", "some text"])
    assert (
        collect_scores(docs, fit_knn_model(docs, labels(spark, marks)))
        == [expected] * 2
    )


def test_held_out_accuracy_on_both_labels(spark, sample):
    ground_truth = read_table(spark, str(sample), "labels")
    rows = (
        quality_scores(spark, str(sample))
        .filter("held_out")
        .join(ground_truth, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )

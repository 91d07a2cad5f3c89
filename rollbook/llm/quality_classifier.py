"""Document quality scoring with k-nearest neighbours (k-NN) in a latent semantic space.

Texts are converted to TF-IDF vectors with feature hashing, and a truncated SVD of the labelled
vectors defines the latent space (Deerwester et al., 1990). The labelled vectors are broadcast, and
each document is scored by a blockwise exact k-NN search and a similarity-weighted vote.
Scoring takes a single pass with no shuffle.

Each word contributes three features: its spelling, its *shape* (``Word,`` is ``Aa,``) and the
distance to its previous occurrence. The last two generalise to unseen words and languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import to_list_array, to_matrix
from rollbook.llm.runtime import configure_session, workspace
from rollbook.llm.sampling import hash_uniform
from rollbook.llm.words import tokenize_batch, encode_utf8
from rollbook.operators.groups import first_per_key

SPELLING_TERMS = 768
SHAPE_TERMS = 248
DISTANCE_TERMS = 8
N_TERMS = SPELLING_TERMS + SHAPE_TERMS + DISTANCE_TERMS
# Most texts are fairly similar, so votes are weighted by a high power of the cosine similarity.
# This lets a few close examples of a rare kind outweigh many loosely similar ones.
SHARPNESS = 32
_DOCS_PER_BLOCK = 128


class KNNModel(NamedTuple):
    """Fitted k-NN model. ``max_examples`` and ``dimensions`` bound its size (< 5 MB by default)."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_knn_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_192, dimensions: int = 64
) -> KNNModel:
    """Fit a k-NN model on at most ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1, null ids and
    ids missing from ``docs`` are ignored. For duplicate ids, the labels are averaged and the text
    that sorts first is used.
    """
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(hash_uniform("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    @F.arrow_udf("array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        return to_list_array(compute_term_frequencies(texts))

    with workspace(docs.sparkSession) as materialize:
        labelled_docs = first_per_key(labelled_docs, ["doc_id"], ["text"])
        examples = materialize(
            labelled_docs.select("doc_id", "label", vectorize("text").alias("terms"))
        )
        n_examples = examples.count()
        doc_freq = _sum_over_batches(
            examples, 1, lambda terms: (terms > 0).sum(axis=0, keepdims=True)
        )[0]
        idf = 1 + np.log((1 + n_examples) / (1 + doc_freq))
        gram = _sum_over_batches(
            examples,
            N_TERMS,
            lambda terms: (tfidf := _normalize_rows(terms * idf)).T @ tfidf,
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]

        @F.arrow_udf("array<double>")
        def embed(terms: pa.Array) -> pa.Array:
            return to_list_array(
                _normalize_rows(to_matrix(terms, N_TERMS) * idf @ basis)
            )

        embedded = (
            examples.withColumn("terms", embed("terms")).toArrow().sort_by("doc_id")
        )
    vectors = to_matrix(embedded["terms"], basis.shape[1])
    return KNNModel(idf, basis, vectors, embedded["label"].to_numpy())


def score_quality(docs: DataFrame, model: KNNModel, neighbours: int = 15) -> DataFrame:
    """Add or replace the ``quality_score`` column (0 to 1), computed from ``text`` alone.

    The score is the mean label of the nearest ``neighbours``, including ties for last place,
    weighted by cosine similarity. Texts with no similar example, such as null and empty ones, get
    the global label mean, or 0.5 if there are no labels. Texts are never truncated. Rows are
    scored independently, so duplicates are preserved and empty input gives empty output.
    """
    broadcast_model = configure_session(docs.sparkSession).sparkContext.broadcast(
        tuple(model)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        idf, basis, examples, labels = broadcast_model.value
        if not len(labels):
            return pa.repeat(0.5, len(texts))
        vectors = _normalize_rows(
            compute_term_frequencies(texts) @ (idf[:, None] * basis)
        )
        blocks = np.array_split(vectors, len(vectors) // _DOCS_PER_BLOCK + 1)
        block_scores = [
            _compute_knn_scores(block @ examples.T, labels, neighbours)
            for block in blocks
        ]
        return pa.array(np.concatenate(block_scores))

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in a downstream filter.
    return docs.withColumn("quality_score", score.asNondeterministic()("text"))


def compute_term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return square-root-scaled term counts, with one row per text and ``N_TERMS`` columns."""
    words = tokenize_batch(texts)
    shapes = words.spellings
    for pattern, replacement in [
        (r"\p{Lu}+", "A"),
        (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
        (r"\pN+", "0"),
    ]:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)

    order = np.argsort(words.spelling_of, kind="stable")
    is_repeat = (np.diff(words.spelling_of[order]) == 0) & (
        np.diff(words.text_of[order]) == 0
    )
    distances = np.zeros(len(order), np.int64)
    distances[order[1:][is_repeat]] = 1 + np.log2(np.diff(order)[is_repeat])

    lowercased = pc.utf8_lower(words.spellings)
    feature_groups = [
        (
            SPELLING_TERMS,
            _hash_to_buckets(lowercased, SPELLING_TERMS)[words.spelling_of],
        ),
        (SHAPE_TERMS, _hash_to_buckets(shapes, SHAPE_TERMS)[words.spelling_of]),
        (DISTANCE_TERMS, np.where(distances < DISTANCE_TERMS, distances, 0)),
    ]
    counts = [
        np.bincount(
            words.text_of * n_buckets + terms, minlength=len(texts) * n_buckets
        ).reshape(-1, n_buckets)
        for n_buckets, terms in feature_groups
    ]
    return np.sqrt(np.hstack(counts, dtype=np.float32))


def _hash_to_buckets(terms: pa.Array, n_buckets: int) -> np.ndarray:
    encoded = terms.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, encode_utf8(encoded.dictionary)), np.int64
    )
    return hashes[encoded.indices.to_numpy()] % n_buckets


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)


def _compute_knn_scores(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    kth = max(len(labels) - neighbours, 0)
    # The tolerance keeps identical examples tied despite rounding errors in the matrix product.
    cutoff = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-9, 1e-9)
    rows, columns = np.divmod(np.flatnonzero(similarities >= cutoff), len(labels))
    weights = similarities[rows, columns] ** SHARPNESS
    weight_sums = np.bincount(rows, weights, len(similarities))
    positive_votes = np.bincount(rows, weights * labels[columns], len(similarities))
    scores = np.divide(
        positive_votes,
        weight_sums,
        out=np.full(len(weight_sums), labels.mean()),
        where=weight_sums > 0,
    )
    return scores.round(9)


def _sum_over_batches(examples: DataFrame, n_rows: int, statistic_fn) -> np.ndarray:
    """Apply ``statistic_fn`` to each batch and sum the ``(n_rows, N_TERMS)`` matrices it returns."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_rows, N_TERMS))
        for batch in batches:
            total += statistic_fn(to_matrix(batch["terms"], N_TERMS))
        yield pa.record_batch(
            {"line": np.arange(n_rows), "values": to_list_array(total)}
        )

    partial_sums = examples.mapInArrow(sum_partition, "line long, values array<double>")
    zeros = F.array_repeat(F.lit(0.0), N_TERMS).cast("array<double>")
    total = F.aggregate(
        F.collect_list("values"), zeros, lambda acc, x: F.zip_with(acc, x, F.try_add)
    )
    summed_rows = partial_sums.groupBy("line").agg(total.alias("values")).toArrow()
    result = np.zeros((n_rows, N_TERMS))
    result[summed_rows["line"].to_numpy()] = to_matrix(summed_rows["values"], N_TERMS)
    return result

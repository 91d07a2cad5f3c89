"""Language identification with one unigram model per language over a fixed vocabulary.

A text's likelihood is summed over all segmentations into subword pieces, so it does not depend on
any particular tokenization. The piece probabilities are learned by expectation maximisation. The
vocabulary itself is never changed.

Texts are split into lower-case runs of letters, each with a leading space. No piece spans two runs,
so the likelihood factors by run and each distinct run is scored once per batch. Runs longer than
``MAX_RUN_LENGTH`` letters are split into chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import RollbookError
from rollbook.llm.lattice import Lattice, Trie, build_trie
from rollbook.llm.runtime import configure_session, workspace
from rollbook.llm.sampling import sample_per_key
from rollbook.llm.words import Tokens, index_words, tokenize_batch, encode_utf8

UNDETERMINED = "und"
MAX_RUN_LENGTH = 256
# The model has a row per piece and a column per language, and is sent to every executor.
MAX_LANGUAGES = 256
# Fraction of each language's probability mass distributed uniformly to cover unseen pieces.
SMOOTHING = 1e-3
_BYTES_PER_LATTICE = 2**20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    trie: Trie
    log_probs: np.ndarray


def fit_language_model(
    docs: DataFrame,
    pieces: Iterable[bytes],
    docs_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``docs_per_language`` rows per language.

    ``pieces`` must include all single bytes. Rows with a null text or language are ignored, and
    languages whose sampled texts contain no letters are excluded. Priors use the row counts before
    sampling.
    """
    trie = build_trie(pieces)
    labelled = docs.select("lang", "text").dropna()
    with workspace(docs.sparkSession) as materialize:
        doc_counts = materialize(labelled.groupBy("lang").count())
        if doc_counts.count() > MAX_LANGUAGES:
            raise RollbookError(f"a model holds at most {MAX_LANGUAGES} languages")
        run_counts = materialize(
            _count_runs(sample_per_key(labelled, "lang", doc_counts, docs_per_language))
        )
        language_rows = sorted(
            doc_counts.join(run_counts.select("lang").distinct(), "lang").collect()
        )
        languages = [row["lang"] for row in language_rows]
        log_probs = np.full(
            (trie.n_pieces, len(languages)), -np.log(trie.n_pieces), np.float32
        )
        for _ in range(iterations):
            counts = _compute_expected_counts(run_counts, languages, trie, log_probs)
            probs = (1 - SMOOTHING) * counts / counts.sum(
                axis=0
            ) + SMOOTHING / trie.n_pieces
            log_probs = np.log(probs).astype(np.float32)
    return LanguageModel(
        languages, np.log([row["count"] for row in language_rows]), trie, log_probs
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` struct column, predicted from ``text`` alone.

    The struct holds the most likely language's ``name`` and its posterior probability, ``score``.
    Ties resolve to the first name. Texts are never truncated. A null text, a text with no letters
    or a model with no languages yields ``und`` and 0. Rows are scored independently, so duplicates
    are preserved and empty input returns no rows.
    """
    configure_session(docs.sparkSession)

    @F.arrow_udf("name string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.languages:
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            log_joint = (
                log_likelihoods(texts.take(valid_indices), model) + model.log_priors
            )
            names[valid_indices] = np.array(model.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[valid_indices] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), scores], ["name", "score"]
        )

    # Mark the UDF as nondeterministic so the optimiser does not re-evaluate it in a later filter.
    return docs.withColumn("language", predict_language.asNondeterministic()("text"))


def log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return a log-likelihood matrix with one row per text and one column per language."""
    words = tokenize_batch(texts)
    runs = index_words(_split_letter_runs(words.spellings))
    scores = np.empty((len(model.languages), len(runs.spellings)))
    for run_indices, lattice in _build_lattices(
        runs.spellings, model.trie, len(model.languages)
    ):
        scores[:, run_indices] = lattice.log_likelihoods(model.log_probs).T
    word_scores = (
        _sum_per_text(run_scores, runs, len(words.spellings)) for run_scores in scores
    )
    return np.column_stack(
        [_sum_per_text(values, words, len(texts)) for values in word_scores]
    )


def _sum_per_text(values: np.ndarray, tokens: Tokens, n_texts: int) -> np.ndarray:
    return np.bincount(tokens.text_of, values[tokens.spelling_of], n_texts)


def _split_letter_runs(texts: pa.Array) -> pa.Array:
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")
    chunked = pc.replace_substring_regex(letters, f"[^ ]{{{MAX_RUN_LENGTH}}}", r"\0 ")
    return pc.split_pattern(chunked, " ")


def _build_lattices(
    runs: pa.Array, trie: Trie, n_models: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Split ``runs`` into chunks of bounded size and yield each chunk's indices and lattice."""
    cumulative_size = np.cumsum(
        pc.binary_length(runs).to_numpy() + 2, dtype=np.int64
    ) * max(n_models, 4)
    boundaries = np.flatnonzero(np.diff(cumulative_size // _BYTES_PER_LATTICE)) + 1
    for run_indices in np.split(np.arange(len(runs)), boundaries):
        yield run_indices, Lattice(
            trie, [b" " + run for run in encode_utf8(runs.take(run_indices))]
        )


def _count_runs(docs: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = index_words(_split_letter_runs(batch["text"]))
            columns = [
                batch["lang"].take(runs.text_of),
                runs.spellings.take(runs.spelling_of),
            ]
            pairs = pa.table(columns, ["lang", "run"])
            grouped = pairs.group_by(pairs.column_names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    partial_counts = docs.mapInArrow(
        count_per_batch, "lang string, run string, count_all long"
    )
    return partial_counts.groupBy("lang", "run").agg(F.sum("count_all").alias("count"))


def _compute_expected_counts(
    run_counts: DataFrame, languages: list[str], trie: Trie, log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step, collecting at most one count per piece and language to the driver."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs.shape)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                lang_index = languages.index(language)
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                lang_log_probs = log_probs[:, lang_index].copy()
                weights = lang_batch["count"].to_numpy()
                for run_indices, lattice in _build_lattices(lang_batch["run"], trie, 1):
                    counts[:, lang_index] += lattice.expected_counts(
                        lang_log_probs, weights[run_indices]
                    )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    n_partitions = run_counts.sparkSession.sparkContext.defaultParallelism
    partial_counts = run_counts.repartition(n_partitions).mapInArrow(
        compute_partial_counts, "cell long, count double"
    )
    flat_indices, totals = (
        partial_counts.groupBy("cell").agg(F.sum("count")).toArrow().columns
    )
    counts = np.zeros(log_probs.shape)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return counts

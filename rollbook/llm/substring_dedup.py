"""Substring deduplication: remove exact and near-duplicates of passages in earlier documents.

1. For each of several hash functions, a Cartesian tree over a document's shingles groups its
   passages into compact windows. A window is a min-hash and an interval of start positions.
2. Each window is paired with the earliest window that has the same min-hash, and with the earliest
   that also has the same context, that is, the same shingles in all its passages.
3. The pairs are joined on their intervals. Where enough hash functions agree on the same earlier
   document and offset, the passages starting there become candidates.
4. The earlier document's words are fetched, and each candidate is verified on its shingle sets.

Steps 1 to 3 are in ``window_partners``. They resolve any number of exact duplicates, as well as
min-hashes that occur in two contexts. With more contexts, the earliest may contain only a fragment,
so ``crowded_windows`` searches all of them for candidates.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.crowded_windows import crowded_matches
from rollbook.llm.expressions import let
from rollbook.llm.passages import PassageConfig, remove_duplicate_passages_batch
from rollbook.llm.runtime import workspace
from rollbook.llm.window_partners import match_windows
from rollbook.llm.words import encode_utf8, split_words
from rollbook.operators.joins import lookup_join
from rollbook.sources import scratch
from rollbook.sources.scratch import Materialize

# Align excerpts to multiples of this so that documents with the same passage share one excerpt.
EXCERPT_GRID = 32

_PASSAGE = pa.struct(
    {"first_word": pa.int32(), "n_words": pa.int32(), "source_id": pa.int64()}
)
_CUT = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "passages": pa.list_(_PASSAGE)}
)


def remove_repeated_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    keep: Materialize = scratch.materialize,
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a lower id.

    Returns every row of ``docs`` with two columns added or replaced: ``n_removed_words`` and
    ``removed_passages``. Each passage has a zero-based ``first_word``, ``n_words`` and the
    ``source_id`` of the earlier document. Passages from different sources may overlap. Matching
    ignores whitespace and ASCII case; the remaining text is preserved verbatim.

    Texts are never truncated, and a full duplicate becomes empty. Null and short texts, rows with
    a null id, and repeats within the same id are left unchanged. Empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    with workspace(docs.sparkSession) as materialize:
        window_matches, unresolved_windows = match_windows(texts, passages, materialize)
        matches = window_matches.unionByName(
            crowded_matches(unresolved_windows, texts, passages, materialize)
        )
        candidates = materialize(_build_candidate_spans(matches, passages))
        source_excerpts = keep(_fetch_source_excerpts(candidates, texts))

    @F.arrow_udf(from_arrow_type(_CUT))
    def remove_passages(candidate_texts: pa.Array, excerpts: pa.Array) -> pa.Array:
        return pa.array(
            remove_duplicate_passages_batch(
                encode_utf8(candidate_texts), excerpts.to_pylist(), passages
            ),
            _CUT,
        )

    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        source_excerpts, "doc_id", "left"
    )
    candidate_text = F.when(F.isnotnull("excerpts"), F.col("row.text"))
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("n_removed_words", F.coalesce("cut.n_words", F.lit(0)))
        .withField("removed_passages", F.coalesce("cut.passages", F.array()))
    )
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in a downstream filter.
    joined = joined.withColumn(
        "cut", remove_passages.asNondeterministic()(candidate_text, "excerpts")
    )
    return joined.select(updated_row.alias("row")).select("row.*")


def _build_candidate_spans(matches: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the range of source words to fetch for each alignment.

    The range covers all start positions to verify, padded by one passage length on each side.
    """
    first = F.greatest(
        F.min("first_start") + F.col("shift") - passages.min_words, F.lit(0)
    )
    stop = F.max("last_start") + 1 + F.col("shift") + 2 * passages.min_words
    return matches.groupBy("doc_id", "source_id", "shift").agg(
        (F.floor(first / EXCERPT_GRID) * EXCERPT_GRID).cast("int").alias("first_word"),
        (F.ceil(stop / EXCERPT_GRID) * EXCERPT_GRID).cast("int").alias("stop_word"),
    )


def _fetch_source_excerpts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate document's source excerpts and the word offsets they align with.

    Each source is tokenised once, regardless of how many documents reference it.
    """

    def extract_excerpts(words: Column) -> Column:
        def add_span_text(span: Column) -> Column:
            span_words = F.slice(
                words, span.first_word + 1, span.stop_word - span.first_word
            )
            return span.withField("text", F.array_join(span_words, " "))

        return F.transform("spans", add_span_text)

    spans_by_source = candidates.groupBy("source_id").agg(
        F.collect_set(F.struct("first_word", "stop_word")).alias("spans")
    )
    source_excerpts = (
        lookup_join(texts.toDF("source_id", "text"), spans_by_source, ["source_id"])
        .select("source_id", F.inline(let(split_words("text"), extract_excerpts)))
        .distinct()
    )
    excerpt = F.expr("struct(source_id, first_word - shift AS lines_up_at, text)")
    joined = candidates.join(source_excerpts, ["source_id", "first_word", "stop_word"])
    return joined.groupBy("doc_id").agg(F.collect_list(excerpt).alias("excerpts"))

import os
from collections import Counter
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from rollbook.sources.scratch import materialize, get_checkpoint_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_words,
    random_words,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_prose(seed, n_words):
    return [
        word
        for content_word in random_words(seed, n_words // 2)
        for word in ("the", content_word)
    ]


def document(doc_id, words, source="a"):
    return doc_id, " ".join(words), "en", source, len(" ".join(words))


def test_each_stage_handles_edge_case_rows(spark):
    base_words = make_prose(0, 200)
    unique_words = ["own", *make_prose(1, 200)]
    long_doc_words = make_prose(2, 40_000)
    rows = [
        *[document(1, base_words)] * 2,
        document(2, mutate_words(base_words, [100])),
        document(3, base_words[:60] + unique_words),
        (4, " ".join(long_doc_words), None, None, None),
        document(5, ["###"] * 40),
        document(None, make_prose(3, 20)),
        *[(10 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "n_removed_words", "document", "mix"
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])

    filtered, doc_deduped, passage_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs[1:]
    )
    assert Counter(row.doc_id for row in filtered) == {1: 2, 2: 1, 3: 1, 4: 1, None: 1}
    assert Counter(row.doc_id for row in doc_deduped) == {1: 1, 3: 1, 4: 1, None: 1}
    assert {row[:5] for row in passage_deduped} == {
        rows[0],
        document(3, unique_words),
        rows[4],
        rows[6],
    }
    assert Counter(row.doc_id for row in mixed if row.source) == {1: 3, 3: 3, None: 3}
    assert len(encoded) == len(mixed) and all(
        row.round_trips and row.n_tokens for row in encoded
    )


@pytest.mark.parametrize("rows", [[], [document(1, make_prose(0, 60))]])
def test_run_cleans_up_intermediate_checkpoints(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    entries_before = set(os.listdir(checkpoint_dir))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
    assert len(set(os.listdir(checkpoint_dir)) - entries_before) == 1

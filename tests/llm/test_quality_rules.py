from collections import Counter

from rollbook.llm.quality_rules import QualityRule, apply_rules, drop_low_quality
from rollbook.llm.queries import evaluate_quality_rules
from rollbook.llm.runtime import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_split_words,
    random_words,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import get_physical_plan

PHRASES = [f"the {word} of it{word}" for word in random_words(0, 30)]
CLEAN_TEXT = " ".join(PHRASES)


def reference_counts(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    long_text = " ".join(random_words(1, 100_000) + random_words(1, 7))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "a a a a a",
        "a a a a a a",
        "a b c d e A b c d e",
        "<#> &x|\n" * 3,
    ]
    for row in (
        apply_rules(documents(spark, texts)).select("text", "quality.*").collect()
    ):
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(row.text)
        assert not row.kept


def test_each_rule_flags_only_its_target_defect(spark):
    cases = {
        CLEAN_TEXT: [],
        "the quick fox": ["n_words"],
        " ".join(word * 3 for word in random_words(2, 12)): ["mean_word_length"],
        "### ".join(PHRASES): ["symbol_ratio"],
        " ".join(random_words(3, 50)): ["stop_word_ratio"],
        " ".join(random_words(3, 49)): [],
        " ".join(PHRASES + PHRASES[:5]): ["repeat_word_ratio"],
        " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()): ["echo_word_ratio"],
        "THIS WHOLE SENTENCE IS WRITTEN IN CAPITALS FROM START TO END": [
            "capital_ratio"
        ],
        f"{CLEAN_TEXT}\nmenu\nmenu\nmenu\nmenu": ["dup_line_ratio"],
        "\n".join(f"- {phrase}" for phrase in PHRASES): ["bullet_line_ratio"],
        "... \n".join(PHRASES): ["ellipsis_line_ratio"],
    }
    rows = apply_rules(documents(spark, cases)).collect()
    assert {row.text: row.quality.failed_rules for row in rows} == cases
    assert all(row.quality.kept == (not cases[row.text]) for row in rows)


def test_custom_rules_have_inclusive_bounds(spark):
    docs = documents(spark, ["a # c d e", "a # # d e", None])
    filtered_df = drop_low_quality(docs, [QualityRule("symbol_ratio", highest=0.2)])
    assert [row.doc_id for row in filtered_df.collect()] == [0, 2]
    assert drop_low_quality(docs, []).count() == 3


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_docs_with_ids(
            spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT)]
        ),
        "quality",
        "kept",
    )
    assert drop_low_quality(docs).collect() == docs.collect()
    assert apply_rules(docs).filter("quality.kept AND kept = 'mine'").count() == 3
    assert apply_rules(documents(spark, [])).collect() == []


def test_evaluates_sample_without_udfs_or_shuffles(spark, sample):
    results_df = evaluate_quality_rules(spark, str(sample))
    assert not any(
        node in get_physical_plan(results_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    texts = dict(
        read_table(spark, str(sample), "documents").select("doc_id", "text").collect()
    )
    for row in results_df.collect():
        assert row[1:6] == reference_counts(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
    assert not texts
    labelled_df = results_df.join(read_table(spark, str(sample), "labels"), "doc_id")
    assert labelled_df.filter("kept <> (quality = 1 AND NOT base_failed)").count() == 0

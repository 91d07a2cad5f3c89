"""Threshold-based quality rules, compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.expressions import let
from rollbook.llm.words import WORD_PATTERN, split_words

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for have in is it of on that the this to was with
    als auf das dem den der des die ein eine für ist mit nicht sich und von zu
    avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
    """.split())

# Maps each ratio to its (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "echo_word_ratio": ("n_echo_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count or ratio, applied to texts of at least ``from_words`` words."""

    measure: str
    lowest: float = 0
    highest: float = float("inf")
    from_words: int = 0


DEFAULT_RULES = (
    QualityRule("n_words", lowest=10),
    QualityRule("mean_word_length", lowest=2, highest=15),
    QualityRule("symbol_ratio", highest=0.25),
    QualityRule("stop_word_ratio", lowest=0.02, from_words=50),
    QualityRule("repeat_word_ratio", highest=0.2),
    QualityRule("echo_word_ratio", highest=0.3),
    QualityRule("capital_ratio", highest=0.5),
    QualityRule("dup_line_ratio", highest=0.5),
    QualityRule("bullet_line_ratio", highest=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", highest=0.3, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the rules and add or replace the ``quality`` struct column.

    The struct has ``failed_rules`` (metric names), ``kept`` (true if none failed) and these counts:

    - ``n_words``, ``word_chars``: words, and their total length in code points.
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>``, and upper-case letters.
    - ``n_stop_words``: words in ``stop_words``, either as listed or capitalised.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once.
    - ``n_echo_words``: words identical to the previous word.
    - ``n_lines``: lines containing a word. Of those, ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` begin with a bullet and ``n_ellipsis_lines`` end in an ellipsis.

    Null text is treated as empty, so all its counts are 0. A ratio with a zero denominator never
    fails a rule. Texts are never truncated. Rows are evaluated independently, so duplicates and
    null ids are preserved and empty input gives empty output.
    """
    return docs.withColumn("quality", _evaluate_rules(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule (see ``apply_rules``), with the schema unchanged."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def add_rule_results(counts: Column) -> Column:
        violations = F.array(
            *(F.when(_violates_rule(rule, counts), rule.measure) for rule in rules)
        )
        failed_rules = F.array_compact(violations.cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed_text = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    return let(
        let(
            parsed_text,
            lambda doc: _compute_text_counts(text, doc.words, doc.lines, stop_words),
        ),
        add_rule_results,
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = F.try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    else:
        value = counts[rule.measure]
    return (counts.n_words >= rule.from_words) & ~value.between(
        rule.lowest, rule.highest
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line, F.lit(" \t\r")).substr(-3, 3).rlike(r"(\.\.\.|…)$")


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate n-grams. Most texts have no repeated hashes and skip the sort."""

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                F.get(sorted_ngrams, i - 1).text, F.get(sorted_ngrams, i + 1).text
            )

        spans = F.transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda ngram: F.sequence(ngram.start, ngram.start + REPEAT_WINDOW - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    n_ngrams = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(
                F.sort_array(F.transform(starts, build_ngram_struct)),
                count_covered_words,
            )
        )
    )

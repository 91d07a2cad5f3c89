import numpy as np

from rollbook.llm import window_partners
from rollbook.llm.passages import PassageConfig
from rollbook.sources.scratch import scratch_space
from tests.llm.support import documents, mutate_words, random_words


def test_bucket_and_join_strategies_find_the_same_matches(spark, monkeypatch):
    variants = [
        mutate_words(random_words(i // 40, 120), [i % 25, 70 + i % 5])
        for i in range(100)
    ]
    docs = documents(spark, map(" ".join, variants)).select("doc_id", "text")

    def collect_matches(frequency_threshold):
        monkeypatch.setattr(window_partners, "FREQUENT_IN_BATCH", frequency_threshold)
        with scratch_space(spark) as materialize:
            matches_df, crowded_df = window_partners.match_windows(
                docs, PassageConfig(), materialize
            )
            windows_by_doc = {
                doc_id: sorted(np.reshape(flat_windows, (-1, 5)).tolist())
                for doc_id, flat_windows in crowded_df.collect()
            }
            return sorted(matches_df.collect()), windows_by_doc

    bucket_result = collect_matches(len(variants))
    assert all(bucket_result)
    assert collect_matches(0) == collect_matches(6) == bucket_result

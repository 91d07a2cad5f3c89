import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.errors import RollbookError
from rollbook.llm.bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    split_at_safe_boundaries,
)
from rollbook.llm.queries import compute_token_digests
from rollbook.llm.vocabulary import read_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    make_docs_with_ids,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def whole(ranks):
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=500, database=None)
@given(st.text(" \n\t\r\x1c\x85 'stlré1.,!字。😀", max_size=60), st.integers(1, 6))
def test_chunked_encoding_matches_unchunked(whole, text, chunk_size):
    chunks = list(split_at_safe_boundaries(text, chunk_size))
    assert "".join(chunks) == text
    assert [token for chunk in chunks for token in whole(chunk)] == whole(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, ranks, whole):
    long_texts = [
        "it's  a\n\n test, " * 20_000,
        "字词。" * 9_000,
        "ab" * 40_000,
        " " * 999 + "x",
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, "<|endoftext|>"]
    docs = make_docs_with_ids(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    )
    encoded = encode_texts(
        with_conflicting_columns(docs, "token_ids", "decoded"), ranks, chunk_chars=100
    )
    rows = decode_tokens(encoded, ranks).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.token_ids == whole(row.text or "")
        assert (row.decoded, row["a.b"]) == ((row.text or "").encode(), "mine")


def test_very_long_text_without_split_boundary_round_trips(spark, ranks):
    encoded = encode_texts(documents(spark, ["\n" * 2_000_000 + "x"]), ranks)
    assert decode_tokens(encoded, ranks).filter("decoded = binary(text)").count() == 1


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, ranks):
    id_lists = [[ranks[b"\xf0"]], [], None, [1, None], [-1], [len(ranks)]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    assert [r.decoded for r in decode_tokens(df, ranks).collect()] == [
        b"\xf0",
        b"",
        *[None] * 4,
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        decode_tokens(encode_texts(documents(spark, []), ranks), ranks).collect() == []
    )


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(RollbookError, match="single byte"):
        read_ranks(tmp_path / "ranks")


def test_sample_digests_match_reference_without_shuffle(spark, sample, whole):
    def build_expected_row(doc):
        ids = whole(doc["text"])
        blobs = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(blob).hexdigest() for blob in blobs),
        )

    digests = compute_token_digests(spark, str(sample))
    assert get_physical_plan(digests).count(
        "encode("
    ) == 1 and "Exchange" not in get_physical_plan(digests)
    docs = pq.read_table(sample / "documents.parquet").to_pylist()
    assert sorted(digests.collect()) == sorted(map(build_expected_row, docs))

"""Test byte-level BPE against a reference merge loop, whole-text encoding, and encode/decode round trips."""

import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import get_executed_plan, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    table_rows,
)
from tillfare.llm import bpe, queries
from tillfare.llm.pretokens import SPLIT_PATTERN, split_words

TRICKY = [
    "It's  they'LL\n\n  go \t",
    "<|endoftext|>",
    "x\x1c\x85  ٣٤ ²½ 1234567",
    "a﻿b​ 👩‍👩‍👧",
    "''s 's",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def encode_whole(vocabulary):
    return tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def reference_bpe_merge(word: str, ranks: dict) -> list[int]:
    parts = [bytes([byte]) for byte in word.encode()]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("'''stmdrevllS  \n\t\x1c\x85\u00a0\u3000é漢٣1.!🙂", max_size=40),
        min_size=1,
        max_size=30,
    )
)
def test_vectorized_split_matches_regex_split(texts):
    equivalent_pattern = f"(?:{SPLIT_PATTERN})"
    assert split_words(pa.array(texts), SPLIT_PATTERN) == split_words(
        pa.array(texts), equivalent_pattern
    )


def test_unicode_encoding_matches_tiktoken(spark, vocabulary, encode_whole):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert collect_by_id(
        bpe.encode(make_documents_df(spark, [text]), vocabulary), "token_ids"
    ) == {0: encode_whole(text)}


def test_token_ids_match_reference_merge(spark, vocabulary):
    actual = collect_by_id(
        bpe.encode(make_documents_df(spark, TRICKY), vocabulary), "token_ids"
    )
    for doc_id, text in enumerate(TRICKY):
        words = regex.findall(vocabulary.pattern, text)
        assert actual[doc_id] == [
            token
            for word in words
            for token in reference_bpe_merge(word, vocabulary.ranks)
        ]


def test_token_ids_are_unchanged_when_word_table_is_full(
    spark, vocabulary, encode_whole
):
    texts = [generate_text(i % 5, 200) for i in range(20)]
    encoded = bpe.encode(
        make_documents_df(spark, texts),
        vocabulary,
        block_bytes=2_000,
        word_table_bytes=3_000,
    )
    assert collect_by_id(encoded, "token_ids") == dict(
        enumerate(map(encode_whole, texts))
    )


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_edge_case_rows_round_trip_for_any_block_size(
    spark, vocabulary, encode_whole, block_bytes
):
    rows = [
        *enumerate(TRICKY + EDGE_CASE_TEXTS),
        (None, "no id"),
        (99, generate_text(1, 9)),
        (99, generate_text(1, 9)),
    ]
    encoded = bpe.encode(
        make_documents_df(spark, rows, clashing=True),
        vocabulary,
        block_bytes=block_bytes,
    )
    actual = [
        tuple(row.values()) for row in collect_dicts(bpe.decode(encoded, vocabulary))
    ]
    expected = [
        (doc_id, encode_whole(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(actual, key=lambda row: str(row[0])) == sorted(
        expected, key=lambda row: str(row[0])
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    df = spark.createDataFrame(
        [(0, None), (1, []), (2, [64, None]), (3, [-1]), (4, [64, 65])],
        "n int, token_ids array<int>",
    )
    assert collect_by_id(bpe.decode(df, vocabulary), "decoded", "n") == {
        0: None,
        1: b"",
        2: None,
        3: None,
        4: b"ab",
    }


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_vocabulary_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(tmp_path / "ranks"))


def test_query_hashes_full_texts_in_a_single_scan(spark, small_dir, encode_whole):
    def build_expected_row(row):
        token_ids = encode_whole(row["text"])
        return (
            row["doc_id"],
            len(token_ids),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (" ".join(map(str, token_ids)), row["text"])
            ),
        )

    result = queries.token_round_trip(spark, small_dir)
    assert collect_tuples(result) == sorted(
        map(build_expected_row, table_rows(small_dir, "documents")), key=repr
    )
    assert get_executed_plan(result).count("FileScan") == 1

"""Tests for per-word tokenization and for splitting token IDs into sequences with power-of-two lengths."""

from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from celltide.errors import ConfigError
from celltide.llm.packing import split_into_powers_of_two, pack_by_powers_of_two
from celltide.llm.tokenizing import TextEncoder, WordCache
from tests.llm.corpus import (
    create_documents_df,
    unpack_token_ids,
    reference_token_ids,
    edge_case_documents,
    get_tokenizer_path,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" " * 6,
    *"\n\t\x1c\x85  ́'.,Σéİ字7",
    "'s",
    "the",
    "ing",
    "A",
    "<|endoftext|>",
]
FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.characters(max_codepoint=0x530)
    | st.text(max_size=2)
)


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(name, special_as_text):
    encoder = TextEncoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), special_as_text
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), max_size=4))
    def assert_matches_reference(texts):
        encoded = encoder.encode(((text, text.encode()) for text in texts), end_id=1)
        assert [unpack_token_ids(ids) for _, ids in encoded] == [
            [*reference_token_ids(name, text, special_as_text), 1] for text in texts
        ]

    assert_matches_reference()


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    tokenizer = Tokenizer(models.BPE({"q": 0, "Ġ": 1, "qĠ": 2}, [("q", "Ġ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    assert [
        unpack_token_ids(ids)
        for _, ids in TextEncoder(tokenizer.to_str()).encode([(1, b"q q")], 9)
    ] == [[2, 0, 9]]


def test_word_cache_stays_within_capacity():
    cache = WordCache(int, capacity=10)
    assert [cache[b"%d" % number] for number in (10**60, *range(50))] == [
        10**60,
        *range(50),
    ]
    assert list(cache.values()) == list(range(10))
    assert [cache[b"%d" % number] for number in range(50, 100)] == list(range(50, 100))
    assert list(cache.values()) == list(range(78, 88))


def test_sequence_lengths_follow_binary_decomposition():
    assert split_into_powers_of_two(2 * 1024 + 512 + 5, 1024) == [1024, 1024, 512, 4, 1]
    assert split_into_powers_of_two(1024, 1024) == [1024]


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    rows, expected = edge_case_documents(), Counter()
    for row in rows:
        ids = [*reference_token_ids(BYTE_LEVEL_TOKENIZER, row["text"]), 0]
        start = 0
        for length in split_into_powers_of_two(len(ids), 64):
            expected[
                row["doc_id"], start, length, len(ids), *ids[start : start + length]
            ] += 1
            start += length
    packed = pack_by_powers_of_two(
        create_documents_df(spark, rows).repartition(3),
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        64,
    ).collect()
    assert Counter((*row[:4], *unpack_token_ids(row.ids)) for row in packed) == expected

    packed.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    buckets = sorted(Counter(row.length for row in packed).items(), reverse=True)
    assert [(row.length, row.bucket_slot) for row in packed] == [
        (length, slot) for length, count in buckets for slot in range(count)
    ]


def test_empty_input_produces_no_sequences_and_non_power_of_two_length_is_rejected(
    spark,
):
    assert (
        pack_by_powers_of_two(
            create_documents_df(spark, []), get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
        ).collect()
        == []
    )
    with pytest.raises(ConfigError, match="power of two"):
        pack_by_powers_of_two(
            create_documents_df(spark, []),
            get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
            1000,
        )

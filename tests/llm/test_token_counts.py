"""Tests comparing the token-counting automaton with naive greedy matching and the `tokenizers` library."""

from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from celltide.errors import ConfigError
from celltide.llm.token_counts import (
    UNKNOWN,
    LongestMatchAutomaton,
    count_word_pieces,
    vocabulary_pieces,
)
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    document_row,
    create_documents_df,
    edge_case_documents,
    get_tokenizer_path,
    split_words,
)

BYTE_LEVEL_TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")


def greedy_count(word, pieces, max_piece_length=130):
    remaining, count = b" " + word, 0
    while remaining:
        length = next(
            (
                length
                for length in range(min(max_piece_length, len(remaining)), 0, -1)
                if remaining[:length] in pieces
            ),
            0,
        )
        if not length:
            return UNKNOWN
        remaining, count = remaining[length:], count + 1
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.from_regex(rb" [abc]{0,4}|[abc]{1,4}", fullmatch=True), max_size=20),
    st.text("abc", min_size=1),
)
def test_automaton_count_matches_greedy_reference(pieces, word):
    assert LongestMatchAutomaton(pieces).count(word.encode()) == greedy_count(
        word.encode(), pieces
    )


def test_word_piece_counts_match_reference_tokenizer(spark, tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é", "##é"]
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    text = "abcdz abcdx\nabcdy abcd b ééb è"
    counts = count_word_pieces(
        create_documents_df(spark, [document_row(1, text)]),
        str(tmp_path / "pieces.json"),
    )
    assert counts.collect() == [(1, 7, len(tokenizer.encode(text).ids), 3)]


def test_edge_case_rows_are_fully_counted_without_shuffle(spark):
    pieces = set(
        vocabulary_pieces(Path(BYTE_LEVEL_TOKENIZER_PATH).read_text(encoding="utf-8"))
    )
    rows = edge_case_documents()
    assert {bytes([byte]) for byte in range(256)} | {b" the", " é".encode()} <= pieces
    expected = Counter()
    for row in rows:
        words = split_words(row["text"])
        expected[
            row["doc_id"],
            len(words),
            sum(greedy_count(word.encode(), pieces) for word in words),
            0,
        ] += 1
    counts = count_word_pieces(
        create_documents_df(spark, rows), BYTE_LEVEL_TOKENIZER_PATH
    )
    assert Counter(map(tuple, counts.collect())) == expected
    assert "Exchange" not in get_physical_plan(counts)
    assert (
        count_word_pieces(
            create_documents_df(spark, []), BYTE_LEVEL_TOKENIZER_PATH
        ).collect()
        == []
    )


def test_rejects_vocabulary_with_end_of_word_markers():
    with pytest.raises(ConfigError, match="where words begin"):
        vocabulary_pieces(
            Path(get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
        )

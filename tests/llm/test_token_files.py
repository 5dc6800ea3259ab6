"""Tests for Re-Pair grammars and compressed token files: lossless round trips for full and range reads."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from celltide.llm.grammar import Grammar
from celltide.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.builders import values
from tests.llm.corpus import (
    create_documents_df,
    unpack_token_ids,
    reference_token_ids,
    edge_case_documents,
    get_tokenizer_path,
)

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), max_size=150),
    st.integers(2, 4),
    st.data(),
)
def test_serialized_grammar_round_trips_any_range(token_ids, min_count, data):
    grammar = Grammar.restored(
        *Grammar.of(np.array(token_ids, np.uint32), min_count).stored()
    )
    start = data.draw(st.integers(0, len(token_ids)))
    stop = data.draw(st.integers(start, len(token_ids)))
    assert grammar.expand(0, len(token_ids)).tolist() == token_ids
    assert grammar.expand(start, stop).tolist() == token_ids[start:stop]


def test_most_frequent_pair_is_replaced_first_and_rules_nest():
    grammar = Grammar.of(np.array([1, 2, 3, 0, 1, 2, 3, 4, 1, 2]), 2)
    assert grammar.rules.tolist() == [[1, 2], [5, 3]]
    assert grammar.rule_lengths.tolist() == [2, 3]
    assert grammar.symbols.tolist() == [6, 0, 6, 4, 5]


def test_compresses_runs_and_repeated_passages():
    passage = np.random.default_rng(1).integers(50_000, size=500)
    token_ids = np.concatenate([np.tile(passage, 200), np.full(100_001, 7)])
    grammar = Grammar.of(token_ids, 2)
    assert len(grammar.symbols) + grammar.rules.size < 1200
    assert np.array_equal(grammar.expand(0, len(token_ids)), token_ids)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = str(tmp_path / "tokens")
    rows = edge_case_documents()
    write_token_files(
        create_documents_df(spark, rows),
        output_dir,
        get_tokenizer_path(WORD_LEVEL_TOKENIZER),
        end_id=1,
        shard_tokens=300,
    )

    token_stream, expected = [], []
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    ):
        token_ids = [*reference_token_ids(WORD_LEVEL_TOKENIZER, row["text"]), 1]
        expected.append((len(token_stream), row["doc_id"], len(token_ids), token_ids))
        token_stream += token_ids
    actual = values(
        read_token_files(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
    )
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == expected
    for start, stop in [
        (250, 3000),
        (len(token_stream) - 2, len(token_stream) + 9),
        (40, 40),
    ]:
        chunks = values(
            read_token_range(spark, output_dir, start, stop), "start", "ids"
        )
        assert [
            token for _, token_ids in chunks for token in unpack_token_ids(token_ids)
        ] == token_stream[start:stop]


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path / "tokens"),
        get_tokenizer_path(WORD_LEVEL_TOKENIZER),
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []

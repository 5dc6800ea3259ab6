"""Linear-time word-piece counting without materializing the pieces (based on Song et al., Fast WordPiece)."""

import json
from collections import deque
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.errors import ConfigError
from celltide.llm.tasks import map_partitions
from celltide.llm.tokenizing import WordCache, broadcast_vocabulary, worker_instance

_ROOT, _DEAD_END = 0, -1
UNKNOWN = 0


class LongestMatchAutomaton:
    """Counts a word's pieces under greedy longest-match-first tokenization, reading each byte once.

    States are the nodes of the vocabulary trie. When a byte has no edge, greedy matching would emit some pieces and
    restart on the remaining suffix. Each state stores the number of emitted pieces (`pops`) and the failure link for
    that suffix (`failure`), which avoids backtracking. Word-initial pieces are prefixed with a space.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        terminal_states = {self._insert(piece) for piece in pieces}
        self.failure, self.pops = [_DEAD_END] * len(self.edges), [0] * len(self.edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, state in self.edges[parent].items():
                if state in terminal_states:
                    self.failure[state], self.pops[state] = _ROOT, 1
                else:
                    self.failure[state], self.pops[state] = self._step(
                        self.failure[parent], byte, self.pops[parent]
                    )
                queue.append(state)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or `UNKNOWN` if greedy matching cannot tokenize it."""
        state, n_pieces = _ROOT, 0
        for byte in b" " + word:
            state, n_pieces = self._step(state, byte, n_pieces)
        while state > _ROOT:
            state, n_pieces = self.failure[state], n_pieces + self.pops[state]
        return n_pieces if state == _ROOT else UNKNOWN

    def _step(self, state: int, byte: int, n_pieces: int) -> tuple[int, int]:
        while state != _DEAD_END:
            if next_state := self.edges[state].get(byte):
                return next_state, n_pieces
            state, n_pieces = self.failure[state], n_pieces + self.pops[state]
        return _DEAD_END, n_pieces

    def _insert(self, piece: bytes) -> int:
        state = _ROOT
        for byte in piece:
            state = self.edges[state].setdefault(byte, len(self.edges))
            if state == len(self.edges):
                self.edges.append({})
        return state


def vocabulary_pieces(definition: str) -> list[bytes]:
    """Parse the pieces of a WordPiece or byte-level `tokenizers` file, with a space prefix on word-initial pieces."""
    tokenizer = json.loads(definition)
    model = tokenizer["model"]
    if prefix := model.get("continuing_subword_prefix"):
        return [
            (piece[len(prefix) :] if piece.startswith(prefix) else f" {piece}").encode()
            for piece in model["vocab"]
        ]
    if "ByteLevel" not in json.dumps(tokenizer["pre_tokenizer"]) or model.get(
        "end_of_word_suffix"
    ):
        raise ConfigError(
            "Word pieces need a vocabulary that marks where words begin: WordPiece or byte-level"
        )
    # Byte-level vocabularies encode printable Latin-1 bytes as themselves and the rest as code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unprintable = sorted(set(range(256)).difference(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    return [
        bytes(map(char_to_byte.get, piece))
        for piece in model["vocab"]
        if set(piece) <= char_to_byte.keys()
    ]


def count_word_pieces(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each input row, without a shuffle.

    Words are split on ASCII whitespace and matched with no normalization or length limit. A word that cannot be
    tokenized counts as one unknown token. A null or empty text has no words and no tokens.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, vocabulary_path)

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        count_cache = worker_instance(_build_piece_count_cache, vocabulary.value)
        for doc_id, text in rows:
            piece_counts = list(map(count_cache.__getitem__, (text or b"").split()))
            n_unknown = piece_counts.count(UNKNOWN)
            yield doc_id, len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_partitions(
        texts,
        count_partition,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )


def _build_piece_count_cache(definition: str) -> WordCache:
    return WordCache(LongestMatchAutomaton(vocabulary_pieces(definition)).count)

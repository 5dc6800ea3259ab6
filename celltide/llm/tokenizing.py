"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import struct
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from celltide.errors import ConfigError
from celltide.llm.tasks import iter_row_batches

ID_TYPE = np.dtype("<u4")
WORD_CACHE_CAPACITY = 680_000
MAX_CACHED_WORD_BYTES = 48

# Latin, Greek and Cyrillic letters. No two of them combine into one character.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PROBE_TEXT = (
    " It's  a test,\n\n of 1234 words \t(and, in the end, of İ, Σ and 字). So.be,it.  "
)


def vocabulary_path(file_name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's content so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class WordCache(dict):
    """Memoize a function for the first `capacity` short words, since frequent words tend to appear early.

    The cache is cleared every `8 * capacity` misses to adapt to vocabulary drift in the corpus.
    """

    def __init__(
        self, compute: Callable[[bytes], Any], capacity: int = WORD_CACHE_CAPACITY
    ):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._misses = 0

    def __missing__(self, word: bytes) -> Any:
        self._misses += 1
        if self._misses % (8 * self._capacity) == 0:
            self.clear()
        result = self._compute(word)
        if len(self) < self._capacity and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = result
        return result


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word and gives the same result as encoding the full text.

    Caching requires that tokens never cross word boundaries, as in byte-level tokenizers that split on a regex. Other
    tokenizers fall back to full-text encoding. No special tokens are added. A special token that appears in the text
    gets its special id, as in the library, unless `special_as_text` is set to encode it as ordinary text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens_of, self._known = self._tokenizer.model.tokenize, WordCache(
            self._word
        )
        config = json.loads(definition)
        self._word_by_word = (
            "ByteLevel" in json.dumps(config["pre_tokenizer"])
            and all(map(_is_intraword_token, config["added_tokens"]))
            and self._ends_tokens_with_words()
        )
        self._spelling = self._plain_spelling() if self._word_by_word else {}
        self._plain = frozenset(map(chr, self._spelling)) - {" "}

    def encode(self, rows: Iterable[tuple], end_id: int) -> Iterator[tuple]:
        """Encode each (key, UTF-8 text) row's text as `ID_TYPE` bytes ending in `end_id`. Null is treated as empty."""
        end_bytes = struct.pack("<I", end_id)
        for batch in iter_row_batches(rows):
            texts = [text or b"" for _, text in batch]
            encoded = (
                self._by_words(texts) if self._word_by_word else map(self._whole, texts)
            )
            yield from ((key, ids + end_bytes) for (key, _), ids in zip(batch, encoded))

    def _by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        words, text_bounds = _pretokenize(texts)
        dict_array = words.dictionary_encode()
        ids_per_word = list(
            map(
                self._known.__getitem__,
                dict_array.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        _, offsets, ids = (
            pa.array(ids_per_word, pa.large_binary()).take(dict_array.indices).buffers()
        )
        return [
            ids[start:stop].to_pybytes()
            for start, stop in pairwise(np.frombuffer(offsets, np.int64)[text_bounds])
        ]

    def _word(self, word: bytes) -> bytes:
        """Encode one word. Plain-letter words go directly to the tokenizer model, saving two thirds of the time."""
        text = word.decode(errors="replace")
        if not self._plain.issuperset(text.removeprefix(" ") or " "):
            return self._whole(word)
        return _as_bytes(
            [token.id for token in self._tokens_of(text.translate(self._spelling))]
        )

    def _whole(self, text: bytes) -> bytes:
        return _as_bytes(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _ends_tokens_with_words(self) -> bool:
        words = _pretokenize([_PROBE_TEXT.encode()])[0].to_pylist()
        return [
            piece for word in words for piece in self._pre_tokens(word.decode())
        ] == self._pre_tokens(_PROBE_TEXT)

    def _plain_spelling(self) -> dict[int, str]:
        """Map plain letters to their pre-tokenized form. Return an empty map unless letter sequences stay unsplit."""
        pre_tokens = {letter: self._pre_tokens(letter) for letter in _PLAIN_LETTERS}
        char_map = {
            ord(letter): pieces[0]
            for letter, pieces in pre_tokens.items()
            if len(pieces) == 1
        }
        letters = "".join(map(chr, char_map))
        char_map[ord(" ")] = "".join(self._pre_tokens(" "))
        is_valid = all(
            self._pre_tokens(text) == [text.translate(char_map)]
            for text in (letters, f" {letters[::-1]}")
        )
        return char_map if is_valid else {}


def _pretokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts before a space that follows non-whitespace, and between an ASCII letter and a period or comma.

    Return the words and the text boundaries: the index of each text's first word, followed by the total word count.
    """
    content = b"".join([b"  ", *texts])
    values = np.frombuffer(content, np.uint8)
    text_starts = np.cumsum([2, *map(len, texts)])
    delimiter_indices = np.flatnonzero(
        (values == ord(" ")) | (values == ord(".")) | (values == ord(","))
    )[2:]
    prev_bytes = values[delimiter_indices - 1]
    after_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    after_whitespace = _white_space_endings()[values[delimiter_indices - 2], prev_bytes]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[delimiter_indices] = (
        after_letter | (values[delimiter_indices] == ord(" ")) & ~after_whitespace
    )
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return words, np.searchsorted(offsets, text_starts)


def _is_intraword_token(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return not is_context_sensitive and set(" .,").isdisjoint(added_token["content"])


@cache
def _white_space_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    endings = np.zeros((256, 256), bool)
    for *leading, last in (
        space.encode() for space in map(chr, range(0x3001)) if space.isspace()
    ):
        endings[leading[-1] if leading else slice(None), last] = True
    return endings


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def worker_instance[T](
    build: Callable[..., T], definition: str, *options: Hashable
) -> T:
    """Return a vocabulary's encoder or counter. Each worker reuses one instance, and its word cache, across tasks."""
    return build(definition, *options)

"""Small test corpora and embeddings. All texts and values are synthetic."""

import os
import random
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from celltide.sources.inputs import create_small_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "offset",
    "size",
    "node",
    "count",
    "start",
    "length",
    "kept",
    "quality",
    "_slice",
    "_salt",
]


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ber",
        "on",
        "li",
        "su",
        "mé",
        "ing",
        "the",
        "ro",
        "ka",
        "ent",
        "ul",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def document_row(doc_id, text, source="a", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def edge_case_documents():
    """Return typical rows plus edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs."""
    return [
        *(
            document_row(
                doc_id, generate_text(doc_id, 20 + 7 * doc_id), "abc"[doc_id % 3]
            )
            for doc_id in range(12)
        ),
        document_row(20, None),
        document_row(21, ""),
        document_row(22, " \t\r\n\x0b\x0c"),
        document_row(23, generate_text("long", 30_000), "b"),
        document_row(24, "x" * 5_000),
        document_row(
            25,
            "  İstanbul  ΟΔΟΣ  漢字 \n 🙂 é \x00 <|endoftext|> it's\x1c over   ",
            "Z",
        ),
        document_row(26, generate_text(26, 40), None, None),
        *[document_row(27, generate_text(27, 30))] * 3,
        document_row(28, generate_text("one", 25)),
        document_row(28, generate_text("other", 35), "b"),
        document_row(None, generate_text("nameless", 15)),
        document_row(-(2**62), "one"),
        dict.fromkeys(["doc_id", "text", "lang", "source", "n_chars"]),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with an extra column for each name in `CONFLICTING_COLUMNS`."""
    extras = dict.fromkeys(CONFLICTING_COLUMNS, "mine")
    schema = ", ".join(
        [DOCUMENT_COLUMNS, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return create_small_df(spark, [row | extras for row in rows], schema)


def create_embeddings_df(spark, pairs, element_type="float"):
    rows = [
        {"vec_id": vec_id, "embedding": vector, "shard": "mine", "score": "mine"}
        for vec_id, vector in pairs
    ]
    return create_small_df(
        spark,
        rows,
        f"vec_id long, embedding array<{element_type}>, shard string, score string",
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name, special_as_text):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def reference_token_ids(name, text, special_as_text=False):
    """Return the token IDs from encoding the full text directly with the `tokenizers` library."""
    return (
        _tokenizer(name, special_as_text)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()

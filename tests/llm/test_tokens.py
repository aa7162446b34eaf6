import base64
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tillhouse.llm import tokens
from tillhouse.llm.queries import MULTILINGUAL_VOCABULARY, TRAINING_VOCABULARY
from tillhouse.llm.texts import Texts
from tillhouse.llm.tokens import SPLIT_PATTERN, Encoder, decode, encode
from tillhouse.llm.vocabulary import Vocabulary

WHITESPACE_CHARS = " \t\n\r\x0b\x1c\x85\xa0   ​　"
TOKENIZER_EDGE_CASES = [
    "it's  they'll 'S ''t x'  \n  y   z　 end  ",
    "<|endoftext|> 1234567 ١٢٣ ½",
    "a" * 20_000,
    " " * 700,
    "".join(words(1, 3000)),
    *("ab" * count for count in (64, 128, 129)),
    generate_text(2, 30_000),
]


def encoded(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(Texts.of(pa.array(texts, pa.string())))
    ]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(f"aaeths'lé日🙂12.,!   {WHITESPACE_CHARS}", max_size=60), max_size=8
    )
)
def test_token_ids_match_tiktoken(vocabulary, library, texts):
    assert encoded(Encoder(vocabulary), texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_token_ids_from_json_vocabulary_match_huggingface_tokenizers():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TRAINING_VOCABULARY))
    )
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *TOKENIZER_EDGE_CASES,
        *(
            f"a{first} {second}b {first}{second}"
            for first in WHITESPACE_CHARS
            for second in WHITESPACE_CHARS
        ),
    ]
    expected = [
        result.ids for result in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoded(Encoder(Vocabulary.read(TRAINING_VOCABULARY)), texts) == expected


def test_bpe_breaks_ties_leftmost_and_skips_merges_for_pieces_in_vocabulary():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"xyz": 258,
    }
    texts = ["aaa", "aab", "aaab", "a" * 301, "xyz", "xyzz"]
    expected = [
        [256, 97],
        [256, 98],
        [256, 257],
        [256] * 150 + [97],
        [258],
        [120, 121, 122, 122],
    ]
    assert encoded(Encoder(Vocabulary.of_ranks(ranks)), texts) == expected


def test_full_cache_does_not_change_token_ids(vocabulary, library, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    encoder = Encoder(vocabulary)
    for text in (generate_text(seed % 3, 300) for seed in range(6)):
        assert encoded(encoder, [text]) == [library.encode_ordinary(text)]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.of_tokenizer(
            json.loads(
                Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
            )
        )
    with pytest.raises(ValueError, match="each byte"):
        Vocabulary.of_ranks({b"a": 0})


def test_encode_decode_round_trip_preserves_all_rows(spark, vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "record", "token_ids", "DECODED"
    )
    actual = decode(encode(docs_df, vocabulary), vocabulary).collect()
    assert [(row.doc_id, row.text, row.record, row["a.b c"]) for row in actual] == [
        (*r, "mine", "mine") for r in rows
    ]
    for row in actual:
        expected_ids = library.encode_ordinary(row.text or "")
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.n_tokens) == (
            expected_ids,
            len(expected_ids),
        )
        assert row.decoded == (row.text or "").encode()


def test_decode_handles_empty_input_and_null_token_ids(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
    assert (
        decode(spark.createDataFrame([(None,)], "token_ids binary"), vocabulary)
        .first()
        .decoded
        == b""
    )

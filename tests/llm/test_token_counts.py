import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import queries, tokenizer
from ledgerlens.llm.tokenizer import TextEncoder
from tests.llm.samples import generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    " ",
    " ",
    "　",
    "\x85",
    "\x1f",
    "a",
    "The",
    "é",
    "語",
    "🙂",
    "12",
]
EDGE_CASE_FRAGMENTS += ["'", "'s", "'ll", ".", "<|endoftext|>", "<|end", "\x00"]

# Texts whose chunk boundaries fall inside special tokens, whitespace, and pre-tokens longer than any initial overlap.
CHUNK_BOUNDARY_TEXTS = [
    generate_text(1, 900),
    "a  <|endoftext|>\n\n" * 200,
    generate_text(2, 100) + " " + "ab" * 900 + " " + generate_text(3, 300),
    generate_text(4, 60) + " " * 1500 + generate_text(5, 60),
    "語🙂é" * 700,
    "it's've'll " * 300,
    "'s" * 1000,
    *("word " * 50 + "x" * suffix_length for suffix_length in (5, 6, 7, 69, 70, 71)),
]


@pytest.fixture(scope="module")
def encoder(spark, vocabulary):
    return TextEncoder(spark, vocabulary)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert encoder.encode(pa.array(texts)).as_lists().to_pylist() == [
        encode(text) for text in texts
    ]


def test_encoding_is_correct_after_full_word_cache_resets(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_SEGMENT_BYTES", 500)
    for text in (generate_text(1, 200), generate_text(2, 10), generate_text(1, 300)):
        assert encoder.encode(pa.array([text])).values.tolist() == encode(text)

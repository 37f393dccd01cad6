"""Test that vectorized batch splitting matches applying a regular expression to each text."""

import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stocktake.llm import words
from stocktake.llm.arrays import chunks, list_array
from stocktake.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, alphanumeric, blank_separated

EDGE_CASE_TEXT = st.text(" \n\t 'stremlvdA1é日😀.!\x00", max_size=14)
BATCHES = st.lists(st.none() | EDGE_CASE_TEXT | st.text(max_size=6), max_size=6)
PRE_TOKENIZER = PreTokenizer()


def to_string_lists(values, offsets):
    return list_array(values.cast(pa.string()), offsets).to_pylist()


@pytest.mark.parametrize(
    "rule, plain",
    [(words.non_blank, blank_separated), (words.alphanumeric, alphanumeric)],
)
@settings(deadline=None)
@given(texts=BATCHES)
@example(texts=EDGE_CASE_TEXTS)
def test_word_spans_match_reference_splitter(rule, plain, texts):
    spans = words.WordSpans(pa.array(["skipped", *texts])[1:], rule)
    assert to_string_lists(spans.values(), spans.offsets) == [
        plain(text) for text in texts
    ]


def test_word_hashes_use_every_byte_and_ignore_context():
    variants = ["x" * position + "y" + "x" * (39 - position) for position in range(40)]
    variants += ["\x00" * length for length in range(1, 20)]
    variants += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    spans = words.WordSpans(
        pa.array([" ".join(variants), "\n".join(variants)]), words.non_blank
    )
    first_hashes, second_hashes = spans.hashes().reshape(2, -1).tolist()
    assert first_hashes == second_hashes and len(set(first_hashes)) == len(variants)


@settings(deadline=None, max_examples=500)
@given(texts=BATCHES)
@example(texts=EDGE_CASE_TEXTS)
@example(texts=["a'", "s", "'r", "e ", "x"])
def test_pretokenizer_matches_regex(texts):
    actual = to_string_lists(*PRE_TOKENIZER.split(pa.array(["skipped", *texts])[1:]))
    assert actual == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


def test_pretokenizer_matches_regex_for_all_assigned_code_points():
    characters = map(chr, range(sys.maxunicode + 1))
    text = "a".join(
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    )
    assert to_string_lists(*PRE_TOKENIZER.split(pa.array([text]))) == [
        regex.findall(SPLIT_PATTERN, text)
    ]


def test_chunks_are_bounded_and_preserve_all_texts():
    texts = ["x" * 40] * 50 + [None, "y" * 5000] + [""] * 100
    text_chunks = [chunk.to_pylist() for chunk in chunks(pa.array(texts), 200)]
    assert sum(text_chunks, []) == texts
    assert all(
        sum(len(text or "") for text in chunk[:-1]) < 200 for chunk in text_chunks
    )

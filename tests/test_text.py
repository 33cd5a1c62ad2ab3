"""Tests for text decoding and tokenization. The corrupted bytes are synthetic."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.functions.text import mask_numbers, space_separated
from tallyweir.operators.records import decode_payloads
from tallyweir.operators.words import word_counts
from tests.support import as_dict, make_df, record, records

EXPECTED_WORDS = {
    "a b a": ["a", "b", "a"],
    "a  b": ["a", "", "b"],
    " a": ["", "a"],
    "a b  ": ["a", "b"],
    "a\t ": ["a\t"],
    "": [""],
    "   ": None,
    None: None,
    "a\tb\nc\u00a0d": ["a\tb\nc\u00a0d"],
    "A a a,": ["A", "a", "a,"],
}
EXPECTED_PATTERNS = {
    "": "",
    " \t ": "",
    "\ttask 7  failed:x2 ": "task <*> <*>",
    "٣ ways": "٣ ways",
    "x" * 100_000 + " " + "y" * 100_000 + "1": "x" * 100_000 + " <*>",
}
BYTE_FRAGMENTS = [
    b" ",
    b"a",
    b"\n",
    b"\x80",
    b"\xbf",
    b"\xc3",
    b"\xe0",
    b"\xed",
    b"\xa0",
    b"\xf0",
    b"\x9f",
    b"\xff",
]
PAYLOADS = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12).map(b"".join),
    min_size=40,
    max_size=80,
)


def _apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return as_dict(df.withColumn("result", column_fn("text")), "text", "result")


def test_splits_on_single_spaces_and_drops_trailing_empty_tokens(spark):
    assert _apply_to_texts(spark, space_separated, EXPECTED_WORDS) == EXPECTED_WORDS


def test_masks_tokens_containing_ascii_digits(spark):
    assert _apply_to_texts(spark, mask_numbers, EXPECTED_PATTERNS) == EXPECTED_PATTERNS


@settings(max_examples=5, deadline=None, database=None)
@given(PAYLOADS)
def test_decoding_and_word_counts_match_python_for_arbitrary_bytes(spark, payloads):
    records_df = records(
        spark, [record(offset, payload) for offset, payload in enumerate(payloads)] * 2
    )
    texts = [payload.decode(errors="replace") for payload in payloads]
    words = [
        word
        for text in texts
        if text.strip(" ") or not text
        for word in text.rstrip(" ").split(" ")
    ]
    assert as_dict(
        decode_payloads(records_df), "record_offset", "payload_text"
    ) == dict(enumerate(texts))
    assert as_dict(word_counts(records_df), "word", "word_count") == Counter(words)

"""Batch encoding of text into token ids inside a task.

A word-level BPE tokenizer encodes a word the same way in any context, and words repeat across a corpus. Each distinct
word is therefore tokenized once, and each text's ids are assembled from the cached results. This gives the same ids
as encoding whole texts at about a fifth of the cost. Other tokenizers fall back to encoding whole texts.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyweir.llm.arrays import offsets

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 500


class TextEncoder:
    """Encodes texts with the tokenizer serialized in ``tokenizer_json``, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        normalizer = self._tokenizer.normalizer
        self._is_word_level = (
            bool(suffix and normalizer) and normalizer.normalize_str("A") == "a"
        )
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if self._is_word_level:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and a flat array of all token ids. Texts must not be null."""
        if self._is_word_level:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().dictionary_encode()
            encoded = self._encode_words(dict_array.dictionary).take(dict_array.indices)
            text_offsets = offsets(pc.list_value_length(words).to_numpy())
        else:
            encoded = pa.array(self._each(texts.to_pylist()), pa.large_binary())
            text_offsets = np.arange(len(texts) + 1)
        id_offsets = offsets(pc.binary_length(encoded).to_numpy()) // ID_TYPE.itemsize
        return np.diff(id_offsets[text_offsets]), np.frombuffer(
            encoded.buffers()[2] or b"", ID_TYPE, id_offsets[-1]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Letters and trailing punctuation are looked up separately."""
        trimmed = pc.ascii_rtrim(words, string.punctuation)
        is_splittable = pc.and_(
            pc.utf8_is_alpha(trimmed),
            self._stands_apart(pc.utf8_slice_codeunits(trimmed, -1)),
        )
        letters = pc.if_else(is_splittable, pc.ascii_lower(trimmed), "")
        reversed_tail = pc.extract_regex(
            pc.utf8_reverse(words), r"^(?P<tail>[[:punct:]]*)"
        ).field("tail")
        remainders = pc.if_else(is_splittable, pc.utf8_reverse(reversed_tail), words)
        encoded_parts = self._recall(letters, self._in_a_row), self._recall(
            remainders, self._each
        )
        return pc.binary_join_element_wise(
            *encoded_parts, pa.scalar(b"", pa.large_binary())
        )

    def _stands_apart(self, letters: pa.Array) -> pa.Array:
        """Check if punctuation after each letter starts a new word. It doesn't if normalization leaves an accent."""
        dict_array = letters.dictionary_encode()
        distinct_letters = dict_array.dictionary.to_pylist()
        joined, spaced = (
            self._each([f"{letter}{sep}." for letter in distinct_letters])
            for sep in ("", " ")
        )
        return pc.equal(
            pa.array(joined, pa.binary()), pa.array(spaced, pa.binary())
        ).take(dict_array.indices)

    def _recall(self, words: pa.Array, encode_fn) -> pa.Array:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        self._known[""] = b""
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [word for word in distinct_words if word not in self._known]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch = cache_misses[start : start + WORDS_PER_CALL]
            self._known.update(zip(batch, encode_fn(batch), strict=True))
        return pa.array(
            [self._known[word] for word in distinct_words], pa.large_binary()
        ).take(dict_array.indices)

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _in_a_row(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as one text and split at word ends; encode separately if word counts differ."""
        (encoded,) = self._each([" ".join(words)])
        ends = (
            (np.flatnonzero(self._ends_word[np.frombuffer(encoded, ID_TYPE)]) + 1)
            * ID_TYPE.itemsize
        ).tolist()
        if len(ends) != len(words):
            return self._each(words)
        return [
            encoded[start:end] for start, end in zip([0, *ends], ends, strict=False)
        ]

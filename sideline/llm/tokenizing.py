"""Encode text with the tokenizers library, caching token ids per distinct word when that gives identical results."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sideline.llm.text import (
    IS_WHITESPACE,
    Kernel,
    WordCache,
    to_list_array,
    lengths_to_offsets,
    slices,
)

MAX_TOKENIZER_BYTES = 64 << 20
ENCODE_BYTES = 1 << 16
WORD_BYTES_PER_CALL = 1 << 11
# Words that start with whitespace and end in a visible character encode to the same ids when concatenated.
JOINABLE_WORD_PATTERN = r"(?s)^[ \t-\r].*[!-~\x{C0}-\x{7FF}]$"
TOKEN_LIST_TYPE = pa.list_(pa.int32())
IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_STOP = np.isin(np.arange(256), list(b".,;:!?"))


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition, checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_TOKENIZER_BYTES} bytes that a tokenizer may have"
        )
    with open(path, encoding="utf-8") as definition:
        return definition.read()


class Encoder:
    """Encodes texts to the same ids as tokenizing each in full, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._cache = (
            WordCache(_make_word_encoder(tokenizer))
            if _supports_word_splitting(tokenizer)
            else None
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return _encode(self._tokenizer, texts)
        words, text_offsets = _split_after_words(texts)
        words = words.dictionary_encode()
        ids = self._cache(words.dictionary).take(words.indices)
        return to_list_array(ids.offsets.to_numpy()[text_offsets], ids.values)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encoded_chunks = [pa.array([], TOKEN_LIST_TYPE)]
    for chunk in slices(pc.binary_length(texts).to_numpy(), ENCODE_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        encoded_chunks.append(
            pa.array([encoding.ids for encoding in encodings], TOKEN_LIST_TYPE)
        )
    return pa.concat_arrays(encoded_chunks)


def _make_word_encoder(tokenizer: Tokenizer) -> Kernel:
    """Build a kernel that encodes words as one string, which is twice as fast, then splits the ids by byte offset."""
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_joined(words: pa.Array) -> pa.ListArray:
        word_lengths = pc.binary_length(words).to_numpy()
        flat_ids = []
        for chunk in slices(word_lengths, WORD_BYTES_PER_CALL):
            joined = pc.binary_join(
                to_list_array([0, len(word_lengths[chunk])], words[chunk]), ""
            ).to_pylist()
            flat_ids += tokenizer.encode_batch_fast(joined, add_special_tokens=False)[
                0
            ].ids
        ids = np.array(flat_ids, np.int32)
        token_starts = lengths_to_offsets(token_lengths[ids])
        word_starts = lengths_to_offsets(word_lengths)
        if token_starts[-1] != word_starts[-1]:
            return _encode(tokenizer, words)
        return to_list_array(np.searchsorted(token_starts, word_starts), ids)

    def encode_words(words: pa.Array) -> pa.ListArray:
        joinable = pc.match_substring_regex(words, JOINABLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = pa.concat_arrays(
            [
                _encode(tokenizer, words.filter(~joinable)),
                encode_joined(words.filter(joinable)),
            ]
        )
        return ids.take(np.argsort(np.argsort(joinable, kind="stable")))

    return encode_words


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether every split made by :func:`_split_after_words` is a token boundary, regardless of context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or token.single_word for token in added)
        and len(
            _split_after_words(
                pa.array([token.content for token in added], pa.string())
            )[0]
        )
        == len(added)
    )


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offset into them.

    Splits fall between a visible character and whitespace, and between an ASCII letter and one of ``.,;:!?``.
    """
    joined = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(joined, np.uint8)
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    ends_visible = (data > 0x20) & (data < 0x7F)
    # These UTF-8 lead bytes start the two-byte characters U+00C0 to U+07FF, none of which is whitespace.
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ends_visible[:-1] & IS_WHITESPACE[data[1:]]
        | IS_ASCII_LETTER[data[:-1]] & IS_STOP[data[1:]]
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
    )
    return words, np.searchsorted(boundaries, text_starts)

"""Subword tokenization with a pretrained byte-pair encoding (BPE) vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from riskloom.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    binary_array,
    flatten_to_bytes,
    split_words,
)
from riskloom.llm.words import dictionary_encode_words

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ID_TYPE = np.uint16
# BPE merging is quadratic in the input length, so very long words are split into chunks.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file.

    Defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
    vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    lines = map(bytes.split, vocab_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if eos_token_id(ranks) > np.iinfo(ID_TYPE).max:
        raise ValueError(f"{vocab_path} has more pieces than 16-bit ids can number")
    return ranks


def eos_token_id(ranks: dict[bytes, int]) -> int:
    """Return the end-of-sequence (EOS) token id, one above the vocabulary's highest rank."""
    return max(ranks.values()) + 1


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary Arrow array into flat token ids and per-row offsets."""
    data, offsets = flatten_to_bytes(packed)
    return np.frombuffer(data.tobytes(), ID_TYPE), offsets // ID_TYPE().itemsize


class SubwordTokenizer:
    """Tokenizes texts word by word, lowercasing A-Z and prefixing each word with a space."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._end = eos_token_id(ranks)
        # With no special tokens, tiktoken matches the empty string at every character. Register a
        # placeholder that cannot occur in lowercased text.
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"END": self._end},
        )
        self._begins_word = np.zeros(self._end, bool)
        self._begins_word[
            [rank for token, rank in ranks.items() if token[:1] == b" "]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending the EOS token to each text.

        Each distinct word is encoded only once.
        """
        words, text_offsets = split_words(texts, WHITESPACE_SPLIT_TABLE)
        distinct_words, word_idx = dictionary_encode_words(words)
        joined_words, _ = flatten_to_bytes(
            pc.binary_join_element_wise(b"", distinct_words, b" ")
        )
        text = joined_words.tobytes().decode(errors="replace")
        tokens = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            ID_TYPE
        )
        word_starts = np.flatnonzero(self._begins_word[tokens])
        encoded_words = binary_array(tokens, np.append(word_starts, len(tokens))).take(
            word_idx
        )
        token_ids, word_offsets = unpack_ids(encoded_words)
        text_offsets = word_offsets[text_offsets]
        return np.insert(
            token_ids, text_offsets[1:], self._end
        ), text_offsets + np.arange(len(text_offsets))

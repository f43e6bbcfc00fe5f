"""Load public tokeniser vocabularies and measure how well they fit a text."""

import base64
import math
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenisation pattern that byte-level BPE applies before merging.
_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Encode long texts in chunks, split before a space where possible, since BPE merging takes
# quadratic time in the length of a word.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?= |\Z)|.{1,8192}", re.DOTALL)

# The entropy of prose grows with its length up to about this many tokens, and slowly after that.
_SETTLED_TOKENS = 256


class TokenMetrics(NamedTuple):
    """Token statistics for a text. ``entropy`` is in bits; ``variety`` normalises it for length.

    Tokens at two distinct positions are equal with probability ``2 ** -collision_entropy``.
    Collision entropy is nearly independent of text length, and drops sharply if one token, such as
    a list separator, dominates.
    """

    n_tokens: int
    chars_per_token: float | None = None
    fallback_share: float | None = None
    entropy: float | None = None
    variety: float | None = None
    collision_entropy: float | None = None


class _Encoder(NamedTuple):
    encode: Callable[[str], np.ndarray]
    is_fallback: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A ``.tiktoken`` rank file, a SentencePiece ``.model`` or a ``tokenizers`` ``.json``."""

    suffix: str
    content: bytes

    def measure(self, text: str) -> TokenMetrics:
        """Tokenise the full text and compute its metrics. Fallback tokens represent raw bytes."""
        encoded_chunks = [
            self._encoder.encode(chunk) for chunk in _CHUNK_PATTERN.findall(text)
        ]
        tokens = np.concatenate([np.empty(0, np.uint32), *encoded_chunks])
        if not len(tokens):
            return TokenMetrics(0)
        unique_tokens, counts = np.unique(tokens, return_counts=True)
        probabilities = counts / len(tokens)
        entropy = abs(float((probabilities * np.log2(probabilities)).sum()))
        return TokenMetrics(
            len(tokens),
            len(text) / len(tokens),
            float(counts[self._encoder.is_fallback[unique_tokens]].sum() / len(tokens)),
            entropy,
            entropy / math.log2(min(max(len(tokens), 2), _SETTLED_TOKENS)),
            _collision_entropy(counts),
        )

    @cached_property
    def _encoder(self) -> _Encoder:
        return _LOADERS[self.suffix](self.content)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a vocabulary, defaulting to the multilingual one in ``TOKENIZER_DIR``.

    Its content is serialised with the tasks, so executors need no copy of the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a vocabulary file, or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if file.suffix not in _LOADERS:
        raise ValueError(f"{file} is not one of {', '.join(_LOADERS)}")
    return Vocabulary(file.suffix, file.read_bytes())


def _collision_entropy(counts: np.ndarray) -> float:
    """Compute the order-2 Renyi entropy, assuming one colliding pair if all tokens are distinct."""
    colliding_pairs = int((counts * (counts - 1) // 2).sum())
    return math.log2(max(math.comb(int(counts.sum()), 2), 1) / max(colliding_pairs, 1))


def _load_tiktoken(content: bytes) -> _Encoder:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    model = tiktoken.Encoding(
        "bpe", pat_str=_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(model.n_vocab, bool)
    is_fallback[list(ranks.values())] = [
        token.decode(errors="ignore").encode() != token for token in ranks
    ]
    return _Encoder(
        lambda text: model.encode_to_numpy(text, disallowed_special=()), is_fallback
    )


def _load_sentencepiece(content: bytes) -> _Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_fallback = [
        model.is_byte(token) or model.is_unknown(token) for token in range(len(model))
    ]
    return _Encoder(
        lambda text: np.array(model.encode(text), np.uint32), np.array(is_fallback)
    )


def _load_tokenizers_json(content: bytes) -> _Encoder:
    model = tokenizers.Tokenizer.from_buffer(content)
    # The file may configure a fixed input length, which would truncate long texts.
    model.no_truncation()
    model.no_padding()
    model.encode_special_tokens = True
    decoded_tokens = (model.decode([token]) for token in range(model.get_vocab_size()))
    is_fallback = np.array(
        ["\N{REPLACEMENT CHARACTER}" in decoded for decoded in decoded_tokens]
    )

    def encode(text: str) -> np.ndarray:
        return np.array(model.encode(text, add_special_tokens=False).ids, np.uint32)

    return _Encoder(encode, is_fallback)


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
    ".json": _load_tokenizers_json,
}

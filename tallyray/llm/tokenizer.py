"""Wrappers for open-source tokenizers. The vocabulary file is read once and the model is rebuilt in each task."""

import base64
import hashlib
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyray.llm.batches import group_into_lists, flatten_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches benefit more from deduplicating words before encoding.
ENCODE_BATCH_BYTES = 8 << 20

# This separator cannot occur inside a word, because pre-tokenization would split it at the space.
_WORD_SEPARATOR = "<| |>"

# The split regex overflows the stack on a million spaces, so words with more characters than this are encoded in chunks.
_MAX_WORD_LENGTH = 1 << 18

_TOKEN_LIST_TYPE = pa.list_(pa.int32())

Encoder = Callable[[pa.Array], pa.Array]


class Tokenizer:
    """Tokenizer backed by a ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.

    A relative path that doesn't exist is resolved against ``TOKENIZER_DIR``. The file contents are serialized
    with the job, so executors don't need a local copy. Special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str = DEFAULT_VOCABULARY):
        vocab_file = (
            Path(path)
            if Path(path).exists()
            else Path(os.environ.get("TOKENIZER_DIR", "."), path)
        )
        if vocab_file.suffix not in _LOADERS:
            raise ValueError(
                f"expected a file ending in {', '.join(_LOADERS)}, not {path}"
            )
        self._kind = vocab_file.suffix
        self._content = vocab_file.read_bytes()
        self.version = (
            f"{vocab_file.name}@{hashlib.sha256(self._content).hexdigest()[:12]}"
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_loaded"}

    @cached_property
    def _loaded(self) -> tuple[Encoder, int]:
        return _LOADERS[self._kind](self._content)

    @property
    def size(self) -> int:
        """The vocabulary size. Ids at or above this value are available for special tokens."""
        return self._loaded[1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
        return self._loaded[0](texts)


def _load_tiktoken(content: bytes) -> tuple[Encoder, int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    vocab_size = max(ranks.values()) + 1
    model = tiktoken.Encoding(
        "",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_WORD_SEPARATOR: vocab_size},
    )

    def encode(texts: pa.Array) -> pa.Array:
        """Encode all distinct words in a single tiktoken call, then reassemble the token ids for each text."""
        words, word_offsets = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        joined_words = _WORD_SEPARATOR.join(
            [*dict_encoded.dictionary.to_numpy(zero_copy_only=False), ""]
        )
        ids = model.encode_to_numpy(joined_words, allowed_special="all").view(np.int32)
        tokens = group_into_lists(
            ids[ids != vocab_size],
            np.diff(np.flatnonzero(ids == vocab_size), prepend=-1) - 1,
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets), tokens.values
        )

    return encode, vocab_size


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the word array and each text's offset into it.

    Splits before each space adjacent to a visible ASCII character, since no token crosses that boundary.
    """
    data, offsets = flatten_bytes(texts)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_word_start = np.r_[(data == 0x20) & (is_visible[:-2] | is_visible[2:]), True]
    is_word_start[offsets] = True
    split_points = np.flatnonzero(is_word_start)
    for start, end in [
        split_points[i : i + 2]
        for i in np.flatnonzero(np.diff(split_points) > _MAX_WORD_LENGTH)
    ]:
        char_starts = start + np.flatnonzero(data[start:end] & 0xC0 != 0x80)
        split_points = np.union1d(split_points, char_starts[::_MAX_WORD_LENGTH])
    words = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return words, np.searchsorted(split_points, offsets)


def _load_json(content: bytes) -> tuple[Encoder, int]:
    import tokenizers

    model = tokenizers.Tokenizer.from_buffer(content)
    model.encode_special_tokens = True
    model.no_truncation()
    model.no_padding()
    return (
        _make_batch_encoder(
            lambda text: model.encode(text, add_special_tokens=False).ids
        ),
        model.get_vocab_size(),
    )


def _load_sentencepiece(content: bytes) -> tuple[Encoder, int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return _make_batch_encoder(model.encode), model.vocab_size()


def _make_batch_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    return lambda texts: pa.array(
        [np.array(encode(text), np.int32) for text in texts.to_pylist()],
        _TOKEN_LIST_TYPE,
    )


# Loaders import lazily, so a task only imports the library for the file format it uses.
_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_json,
    ".model": _load_sentencepiece,
}

"""Tokenizer files behind one interface that encodes each distinct pre-token once per worker.

A pre-token is a stretch of text that no token reaches out of, so a text's ids are those of its
pre-tokens in order. The places that are safe to cut are read from the tokenizer itself. If none
is known, a text is its own only pre-token: that is slower and just as exact.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from muster.llm.words import (
    Words,
    WordHashTable,
    byte_class,
    split_at_byte_pairs,
    sizes_to_offsets,
    from_buffers,
)

# Token ids travel as bytes of this type.
TOKEN_DTYPE = np.dtype("<u4")

_MAX_FILE_BYTES = 64 << 20
_CACHE_BYTES = 96 << 20
_PRE_TOKENS_PER_CALL = 4096

# The settings of word-level tokenizers, which drop white space and part letters from punctuation.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# The settings of byte-level tokenizers, which keep a space with the word after it.
_BYTE_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class Encoder(ABC):
    """A tokenizer with a cache of bounded size. Only the file's content is pickled."""

    def __init__(self, content: bytes) -> None:
        self._content = content
        self._cache = WordHashTable(pa.large_binary())

    def __reduce__(self) -> tuple:
        return type(self), (self._content,)

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> Words:
        """Cut texts into pre-tokens."""

    @abstractmethod
    def _ids(self, pre_tokens: list[str]) -> list[list[int]]:
        """Ask the tokenizer's own library."""

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """The ids of each of some distinct pre-tokens, as `TOKEN` bytes."""
        if self._cache.nbytes > _CACHE_BYTES:
            self._cache = WordHashTable(pa.large_binary())
        return self._cache.get(pre_tokens, otherwise=self._learn)

    def _learn(self, pre_tokens: pa.Array) -> pa.Array:
        strings = pre_tokens.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        parts = []
        for first in range(0, len(strings), _PRE_TOKENS_PER_CALL):
            ids = self._ids(strings[first : first + _PRE_TOKENS_PER_CALL].tolist())
            offsets = sizes_to_offsets(list(map(len, ids))) * TOKEN_DTYPE.itemsize
            parts.append(
                from_buffers(
                    np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), offsets
                )
            )
        encoded = pa.concat_arrays(parts)
        self._cache.add(pre_tokens, encoded)
        return encoded


class JsonEncoder(Encoder):
    """A ``.json`` file of the tokenizers library."""

    def pre_tokens(self, texts: pa.Array) -> Words:
        return split_at_byte_pairs(texts, self._cuts)

    def _ids(self, pre_tokens: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            pre_tokens, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cuts(self) -> np.ndarray:
        settings = json.loads(self._content)
        normalizer = settings["normalizer"]
        splitter = settings["pre_tokenizer"] or {}
        normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
        first, *later = splitter.get("pretokenizers") or [splitter]
        is_plain = all(step["type"] == "ByteLevel" for step in later)
        if (
            first == _WORD_SPLIT
            and is_plain
            and all(n in _WORD_NORMALIZERS for n in normalizers)
        ):
            before_space = np.outer(byte_class(rb"\S"), byte_class(rb"\s"))
        elif _BYTE_SPLIT.items() <= splitter.items() and not normalizers:
            before_space = np.outer(byte_class(rb"[!-~]"), byte_class(rb"\s"))
        else:
            return np.zeros((256, 256), bool)
        added = settings["added_tokens"]
        if any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        ):
            return np.zeros((256, 256), bool)
        before_stop = np.outer(byte_class(rb"[A-Za-z]"), byte_class(rb"[.,;:!?]"))
        return (before_space | before_stop) & ~_build_byte_adjacency(
            t["content"] for t in added
        )


class SentencePieceEncoder(Encoder):
    """A ``.model`` file of the sentencepiece library.

    Its texts are cut between any two characters that stand side by side in none of its pieces.
    """

    # Put before a pre-token, it takes up the space that the library adds in front of every input.
    _GUARD = "\n"

    def pre_tokens(self, texts: pa.Array) -> Words:
        if self._cuts.any():
            spaced = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, spaced)
        return split_at_byte_pairs(texts, self._cuts)

    def _ids(self, pre_tokens: list[str]) -> list[list[int]]:
        guard = self._GUARD if self._cuts.any() else ""
        skipped = len(self._model.encode(guard))
        guarded = [guard + pre_token for pre_token in pre_tokens]
        return [ids[skipped:] for ids in self._model.encode(guarded, num_threads=1)]

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _cuts(self) -> np.ndarray:
        model = self._model
        pieces = [
            model.id_to_piece(i) for i in range(len(model)) if not model.is_byte(i)
        ]
        probe = (
            "  " + "".join(map(chr, [*range(0xD800), *range(0xE000, 0xFFFD)])) + "  "
        )
        keeps_text = model.normalize(probe) == f" {probe}".replace(" ", "▁")
        spells_unknowns = len(pieces) < len(model)
        if not (keeps_text and spells_unknowns) or any(
            self._GUARD in piece for piece in pieces
        ):
            return np.zeros((256, 256), bool)
        # A text may write a space as such or as the mark that stands for it in the pieces.
        spellings = chain(
            pieces, (piece.replace("▁", " ") for piece in pieces), [" ▁ "]
        )
        return ~_build_byte_adjacency(spellings) & byte_class(rb"[^\x80-\xBF]")


def _build_byte_adjacency(strings: Iterable[str]) -> np.ndarray:
    """For every two bytes, whether they follow each other in the UTF-8 of any of ``strings``."""
    data = np.frombuffer(b"\xff".join(string.encode() for string in strings), np.uint8)
    adjacent = np.zeros((256, 256), bool)
    adjacent[data[:-1], data[1:]] = True
    return adjacent


def load_encoder(file: str, folder: str | None = None) -> Encoder:
    """Read a tokenizer file. A relative name is looked up in ``folder``, or in $TOKENIZER_DIR."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
    kinds = {".json": JsonEncoder, ".model": SentencePieceEncoder}
    if path.suffix not in kinds:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer file.")
    if path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor.")
    return kinds[path.suffix](path.read_bytes())

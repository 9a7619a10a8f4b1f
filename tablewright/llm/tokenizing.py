"""A common interface for running pretrained tokenizers on Arrow arrays.

A tokenizer keeps its vocabulary file's contents in memory, so only the driver needs the file.
"""

from __future__ import annotations

import base64
import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable, Sequence
from functools import cached_property
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from tablewright.llm.tasks import build_binary_array, flatten_binary_array

# Pre-tokenization pattern for byte-level BPE: contractions, then runs of letters, digits or other
# symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHED_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_BATCH = 4096


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file in which each line holds a base64-encoded token and its rank."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes where ``SPLIT_PATTERN`` splits regardless of context.

    A split point is a space or newline after a visible character, or any ASCII non-letter after an
    ASCII letter. The segments between split points can be encoded independently.
    """
    previous, current = data[:-1], data[1:]
    follows_visible = previous > ord(" ")
    # Non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
    follows_visible[1:] &= data[:-2] != 0xC2
    follows_visible[2:] &= data[:-3] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    starts = np.zeros(len(data), bool)
    starts[1:] = follows_visible & ((current == ord(" ")) | (current == ord("\n")))
    starts[1:] |= is_letter[:-1] & ~is_letter[1:] & (current < 0x80)
    return starts


class Tokenizer(ABC):
    """Base tokenizer that adds no special tokens and treats any in the input as plain text."""

    def __init__(self, path: str | Path) -> None:
        self._content = Path(path).read_bytes()
        self.version = f"{Path(path).name}@{sha256(self._content).hexdigest()[:8]}"
        self._known: dict[bytes, bytes] = {}

    @property
    @abstractmethod
    def size(self) -> int:
        """The vocabulary size, defined as the largest token id plus one."""

    @property
    def splits_words(self) -> bool:
        """Whether text can be split at ``word_starts`` without changing its token ids."""
        return True

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> Iterable[Sequence[int]]:
        """Return the token ids of each text."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into concatenated 32-bit token ids and per-text offsets.

        If the vocabulary allows it, each distinct word is encoded once and cached.
        """
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            is_boundary[:-1] = word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        packed_ids = pa.array(
            self._packed_ids(words.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        ids, id_offsets = flatten_binary_array(packed_ids.take(words.indices))
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        packed_ids = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_BATCH):
            indices = cache_misses[start : start + WORDS_PER_BATCH]
            if len(cache) + len(indices) > CACHED_WORDS:
                # Evict the newest entries, since frequent words tend to be cached first.
                for _ in range(len(cache) // 8):
                    cache.popitem()
            texts = [words[index].decode(errors="replace") for index in indices]
            for index, ids in zip(indices, self._encode_each(texts)):
                packed_ids[index] = array("I", ids).tobytes()
                if len(words[index]) <= MAX_CACHED_WORD_BYTES:
                    cache[words[index]] = packed_ids[index]
        return packed_ids


class JsonTokenizer(Tokenizer):
    """Tokenizer for a ``tokenizer.json`` file, backed by the Hugging Face tokenizers library."""

    @cached_property
    def _backend(self):
        import tokenizers

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_buffer(self._content)
        backend.encode_special_tokens = True
        backend.no_truncation()
        backend.no_padding()
        return backend

    @property
    def size(self) -> int:
        return max(self._backend.get_vocab().values()) + 1

    @cached_property
    def splits_words(self) -> bool:
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import ByteLevel

        pre_tokenizer = self._backend.pre_tokenizer
        added_tokens = self._backend.get_added_tokens_decoder()
        return (
            self._backend.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(token.special for token in added_tokens.values())
            and isinstance(model := self._backend.model, BPE)
            and not (
                model.continuing_subword_prefix
                or model.end_of_word_suffix
                or model.dropout
            )
            and None not in map(model.token_to_id, ByteLevel.alphabet())
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._backend.id_to_token(token_id) or "")
                for token_id in range(self.size)
            ]
        )

    def _library_ids(self, texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in self._backend.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _encode_each(self, texts: list[str]) -> Iterable[Sequence[int]]:
        if not self.splits_words:
            return self._library_ids(texts)
        # The backend has a fixed overhead per input, so concatenate words that it will split again.
        needs_split = [b[0] not in " \n" or a[-1].isspace() for a, b in pairwise(texts)]
        split_points = [0, *np.flatnonzero(needs_split) + 1, len(texts)]
        ids = list(
            chain(
                *self._library_ids(
                    ["".join(texts[a:b]) for a, b in pairwise(split_points)]
                )
            )
        )
        word_ends = np.cumsum([len(text.encode()) for text in texts])
        end_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), word_ends, "right"
        )
        return (ids[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()]))

    def __getstate__(self) -> dict:
        # Exclude the backend because pickling it loses the encode_special_tokens setting.
        return {name: value for name, value in vars(self).items() if name != "_backend"}


class TiktokenTokenizer(Tokenizer):
    """Tokenizer for a rank file compatible with ``SPLIT_PATTERN``, backed by tiktoken."""

    @cached_property
    def _backend(self):
        from tiktoken import Encoding

        ranks = parse_ranks(self._content)
        return Encoding(
            self.version,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @property
    def size(self) -> int:
        return self._backend.n_vocab

    def _encode_each(self, texts: list[str]) -> Iterable[Sequence[int]]:
        return map(self._backend.encode_ordinary, texts)


class SentencePieceTokenizer(Tokenizer):
    """Tokenizer for a SentencePiece model file."""

    splits_words = False

    @cached_property
    def _backend(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._content)

    @property
    def size(self) -> int:
        return self._backend.get_piece_size()

    def _encode_each(self, texts: list[str]) -> Iterable[Sequence[int]]:
        return self._backend.encode(texts, num_threads=1)


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer from a ``.json``, ``.tiktoken`` or ``.model`` file."""
    class_by_suffix = {
        ".json": JsonTokenizer,
        ".tiktoken": TiktokenTokenizer,
        ".model": SentencePieceTokenizer,
    }
    if Path(path).suffix not in class_by_suffix:
        raise ValueError(f"{path} ends in none of {', '.join(class_by_suffix)}")
    return class_by_suffix[Path(path).suffix](path)

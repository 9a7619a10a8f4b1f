"""Pre-tokenization: split text into the pieces that a byte-level tokenizer encodes separately."""

from __future__ import annotations

import sys
from itertools import accumulate, chain, pairwise

import regex

from tablewright.llm.tokenizing import SPLIT_PATTERN

# One placeholder per character class in the split pattern, plus one for characters in neither
# class. None of them occurs in a contraction.
_CLASS_PLACEHOLDERS = {r"\p{L}": "x", r"\p{N}": "0"}
_SYMBOL_PLACEHOLDER = "#"

_SURROGATES = range(0xD800, 0xE000)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)


def _stand_ins() -> dict[int, str]:
    """Map code points that ``regex`` and tiktoken classify differently to placeholders.

    Each placeholder belongs to the character class that tiktoken assigns to the code point.
    """
    from tiktoken import Encoding

    code_points = chain(
        range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
    )
    all_chars = "".join(map(chr, code_points))
    byte_ranks = {bytes([n]): n for n in range(256)}
    symbol_overrides, class_overrides = {}, {}
    for char_class, placeholder in _CLASS_PLACEHOLDERS.items():
        encoding = Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_matches = set(encoding.decode(encoding.encode_ordinary(all_chars)))
        regex_matches = set(regex.findall(char_class, all_chars))
        symbol_overrides |= dict.fromkeys(
            map(ord, regex_matches - tiktoken_matches), _SYMBOL_PLACEHOLDER
        )
        class_overrides |= dict.fromkeys(
            map(ord, tiktoken_matches - regex_matches), placeholder
        )
    return symbol_overrides | class_overrides


class PreTokenizer:
    """Splits text with ``SPLIT_PATTERN`` at the same boundaries as tiktoken.

    Which characters count as letters or digits depends on the regex engine's Unicode version. The
    character classes are compared once on the driver, and characters classified differently are
    replaced with placeholders for matching. Executors do not need tiktoken.
    """

    def __init__(self) -> None:
        self._stand_ins = _stand_ins()

    def __call__(self, text: str) -> list[str]:
        normalized = text if text.isascii() else text.translate(self._stand_ins)
        pieces = _SPLIT_REGEX.findall(normalized)
        if normalized == text:
            return pieces
        bounds = accumulate(map(len, pieces), initial=0)
        return [text[start:stop] for start, stop in pairwise(bounds)]

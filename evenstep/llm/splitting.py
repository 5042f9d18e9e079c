"""Pre-tokenize text with a tokenizer's split pattern, producing the same boundaries as tiktoken.

The ``regex`` module may support a newer Unicode version than tiktoken. A recently assigned letter would then be part of
a word in ``regex`` but unassigned in tiktoken, so the same text would get different token ids here and at serving time.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from evenstep.llm.arrays import run_starts

# Unicode guarantees that this code point will never be assigned.
_UNASSIGNED_CHAR = chr(0xFFFF)


@cache
def recent_characters() -> str:
    """Return a character class of the code points assigned in the Unicode version of ``regex`` but not of tiktoken."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    assigned = regex.sub(r"[\p{Cn}\p{Co}]+", "", characters)
    # An encoding with only single-byte tokens returns exactly the text that its pattern matches.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.unique(
        [
            *map(ord, bytes(encoding.encode_ordinary(assigned)).decode()),
            ord(_UNASSIGNED_CHAR),
        ]
    )
    runs = np.split(
        code_points, run_starts(code_points - np.arange(len(code_points)))[1:]
    )
    return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"


class RegexSplitter:
    """A callable that maps a column of UTF-8 bytes to lists of ``pattern`` matches.

    The result of ``recent_characters`` is passed in because a cached function cannot be unpickled on executors that do
    not have this package installed.
    """

    def __init__(self, pattern: str, recent_char_class: str) -> None:
        self._pattern = regex.compile(pattern)
        self._recent = recent_char_class
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def __call__(self, texts: pa.Array) -> pa.Array:
        has_recent_chars = pc.match_substring_regex(
            texts.view(pa.string()), self._recent
        ).to_pylist()
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(
            list(map(self._matches, decoded, has_recent_chars)), pa.list_(pa.string())
        )

    def _matches(self, text: str, has_recent_chars: bool) -> list[str]:
        if not has_recent_chars:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(self._recent, _UNASSIGNED_CHAR, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

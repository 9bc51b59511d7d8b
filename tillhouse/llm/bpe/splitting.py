"""Pre-tokenization: split a batch of texts into the words that byte-level BPE merges separately.

A word is a special token, an English contraction, a run of letters, digits or other symbols with an
optional leading space, or a run of whitespace. Word boundaries for the whole batch are found with
vectorized operations, and all words share a single byte buffer.
"""

import re
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.workers import to_list_array, sizes_to_offsets

UNKNOWN, LETTER, DIGIT, SIGN, BLANK = range(5)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def split_words(texts: pa.Array, special_tokens: Collection[str]) -> pa.ListArray:
    """Split each text into words, returned as UTF-8 bytes. Texts must not be null."""
    strings = texts.to_pylist()
    joined = "".join(strings)
    text_offsets = sizes_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )
    special_spans = _find_special_token_spans(strings, text_offsets, special_tokens)

    # No splitting rule crosses a hard break. Sentinel breaks past the end avoid bounds checks.
    hard_breaks = np.zeros(len(joined) + 3, bool)
    hard_breaks[text_offsets] = hard_breaks[len(joined) :] = True
    for start, end in special_spans:
        hard_breaks[start : end + 1] = True
    is_start = _find_word_starts(
        np.frombuffer(f"{joined}...".encode("utf-32-le"), np.uint32), hard_breaks
    )
    for start, end in special_spans:
        is_start[start + 1 : end] = False

    data = f"{joined}.".encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    word_offsets = np.flatnonzero(is_start[: len(joined) + 1])
    buffers = map(pa.py_buffer, (byte_offsets[word_offsets].astype(np.int32), data))
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, [None, *buffers])
    return to_list_array(words, np.searchsorted(word_offsets, text_offsets))


def _find_special_token_spans(
    strings: list[str], text_offsets: np.ndarray, special_tokens: Collection[str]
) -> list[tuple[int, int]]:
    if not special_tokens:
        return []
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    return [
        (offset + match.start(), offset + match.end())
        for text, offset in zip(strings, text_offsets.tolist())
        for match in pattern.finditer(text)
    ]


def _find_word_starts(code_points: np.ndarray, hard_breaks: np.ndarray) -> np.ndarray:
    char_classes = _lookup_char_classes(code_points)
    is_start = hard_breaks.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    is_whitespace = char_classes == BLANK
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_breaks[1:]
    is_start[:-1] |= precedes_word
    is_start[1:] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~hard_breaks[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return is_start


def _lookup_char_classes(code_points: np.ndarray) -> np.ndarray:
    table = _get_char_class_table()
    char_classes = table.take(code_points)
    if char_classes.all():
        return char_classes
    for code_point in np.unique(code_points[char_classes == UNKNOWN]).tolist():
        table[code_point] = _classify_char(chr(code_point))
    return table.take(code_points)


@cache
def _get_char_class_table() -> np.ndarray:
    """Return the lazily populated lookup table from code point to character class."""
    return np.full(0x110000, UNKNOWN, np.uint8)


def _classify_char(char: str) -> int:
    """Classify a character by probing the tokenizers library, to match its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return char_class
    return BLANK

"""Dictionary-encode the words in a batch of texts, so each distinct word is processed only once."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.workers import sizes_to_offsets


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, as flat arrays. A null text has no words.

    Word `i` is `distinct[codes[i]]` and belongs to the text at index `text[i]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        non_empty = codes != pc.index(self.distinct, "").as_py()
        self.codes = codes[non_empty]
        self.text = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
        self.counts = np.bincount(self.text, minlength=len(texts))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text's words, followed by the total word count."""
        return sizes_to_offsets(self.counts)

    def shifted(self, values: np.ndarray, lag: int, fill_value: int) -> np.ndarray:
        """Shift per-word values by `lag` positions within each text, padding with `fill_value`."""
        lagged = np.full_like(values, fill_value)
        np.copyto(
            lagged[lag:], values[:-lag], where=self.text[lag:] == self.text[:-lag]
        )
        return lagged

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-word values for each text, or zero if it has no words."""
        return np.bincount(self.text, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)

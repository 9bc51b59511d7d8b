"""Fast similarity sketches of word shingles (Dahlgaard, Knudsen and Thorup, 2017).

Each pass hashes every shingle to a bin and a value, and a bin keeps the minimum value from the
earliest pass that reached it. Large sets fill all bins in one pass. After as many passes as there
are bins, each further pass targets a single bin, which guarantees that every bin is filled.
Two sets match in a bin with probability equal to their Jaccard similarity, and the number of
matching bins satisfies Chernoff bounds.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import TokenizedTexts, hash_strings, mix64

EMPTY_BIN = np.uint64(2**64 - 1)
VALUE_BITS = 44
COLUMNS_AT_ONCE = 4096


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of `width` words. A shorter text forms one shingle."""
    words = text.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's `shingle_set`, and the set sizes."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = hashes = hash_strings(words.distinct)[words.codes]
    for lag in range(1, width):
        hashes = mix64(hashes) + words.shifted(word_hashes, lag, 0)
    hash_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        sorted_hashes = np.sort(hashes[max(start, min(start + width, end) - 1) : end])
        hash_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return np.concatenate([hashes[:0], *hash_sets]), np.fromiter(
        map(len, hash_sets), np.int64, len(hash_sets)
    )


def count_intersections(
    hashes: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Count the hashes that each set indexed by `rows` shares with every other set."""
    order = np.argsort(hashes)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    sorted_hashes = hashes[order]
    equals_previous = np.concatenate(
        [[False], sorted_hashes[1:] == sorted_hashes[:-1], [False]]
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    counts = np.zeros((len(rows), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += (incidence[rows] @ incidence.T).astype(np.int64)
    return counts


def compute_minhash_signatures(
    hashes: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a signature of `num_bins` values per set. Only empty sets keep `EMPTY_BIN` values."""
    signatures = np.full((len(sizes), num_bins), EMPTY_BIN)
    unfilled = np.flatnonzero(sizes)
    for pass_idx, salt in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(unfilled):
            break
        salted_hashes = mix64(hashes ^ salt)
        values = salted_hashes & (2**VALUE_BITS - 1) | pass_idx << VALUE_BITS
        bin_idx = ((salted_hashes >> VALUE_BITS) * num_bins >> (64 - VALUE_BITS)).view(
            np.int64
        )
        flat_idx = np.repeat(unfilled * num_bins, sizes[unfilled])
        flat_idx += bin_idx if pass_idx < num_bins else pass_idx - num_bins
        np.minimum.at(signatures.ravel(), flat_idx, values)
        has_empty_bin = signatures[unfilled].max(axis=1) == EMPTY_BIN
        hashes = hashes[np.repeat(has_empty_bin, sizes[unfilled])]
        unfilled = unfilled[has_empty_bin]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of consecutive bins in each signature."""
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(signatures), 1))
    bins_per_band = signatures.shape[1] // num_bands
    for offset in range(bins_per_band):
        keys = mix64(keys) ^ signatures[:, offset::bins_per_band]
    return keys.view(np.int64)


def pack_lowest_bits(signatures: np.ndarray) -> np.ndarray:
    """Pack the lowest bit of every bin in each signature into 64-bit integers."""
    bits = np.pad(
        (signatures & 1).astype(np.uint8), [(0, 0), (0, -signatures.shape[1] % 64)]
    )
    return np.packbits(bits, axis=1).view(np.int64)

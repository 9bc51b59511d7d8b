"""A byte-level BPE vocabulary that encodes words by exact merging and decodes ids to text."""

import heapq
import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.workers import to_list_array, sizes_to_offsets

# Words of up to this many bytes are merged as a vectorized batch, one merge per word per pass.
SHORT_WORD_LENGTH = 64

# Bytes that map to their own code point in a vocabulary. The rest map to U+0100 onwards, in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """The tokens and merges of a plain byte-level BPE in the tokenizers library's JSON."""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition)
        _require_supported_options(config)
        vocab = config["model"]["vocab"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 0x100)
        )
        tokens = {
            vocab[token]: token.translate(byte_decoder)
            for token in vocab.keys() - self.special.keys()
        }
        tokens = {
            token_id: token.encode("latin-1") for token_id, token in tokens.items()
        }
        tokens |= {token_id: token.encode() for token, token_id in self.special.items()}
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        )
        self._byte_ids = np.array(
            [vocab[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._rank_of = {
            vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._never = len(merges)
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._never])

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words to ids, merging the lowest-ranked pair first, leftmost on ties."""
        is_long = pc.binary_length(words).to_numpy() > SHORT_WORD_LENGTH
        short_idx = np.flatnonzero(~is_long)
        long_idx = np.flatnonzero(is_long)
        short_tokens = self._merge_together(words.take(short_idx))
        long_tokens = pa.array(
            map(self._merge_alone, words.take(long_idx).to_pylist()), short_tokens.type
        )
        return pa.concat_arrays([short_tokens, long_tokens]).take(
            np.argsort(np.concatenate([short_idx, long_idx]))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        byte_strings = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array(
            [data.decode(errors="replace") for data in byte_strings], pa.string()
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self._pairs.get_indexer((left << 32 | right).ravel())
        return self._ranks[pair_idx].reshape(left.shape)

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Merge words in one matrix per length. Each merge moves a word to the next shorter one."""
        data, offsets = get_bytes_and_offsets(words)
        sizes = np.diff(offsets)
        max_size = sizes.max(initial=1)
        word_idx = np.empty(0, np.int64)
        ids = np.empty((0, max_size), np.int64)
        finished = []
        for size in range(max_size, 0, -1):
            new_words = np.flatnonzero(sizes == size)
            byte_ids = self._byte_ids[data[offsets[new_words, None] + np.arange(size)]]
            word_idx = np.concatenate([word_idx, new_words])
            ids = np.concatenate([ids, byte_ids])
            ranks = np.full(ids.shape, self._never)
            ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
            best_rank = ranks.min(axis=1)
            merge_pos = ranks.argmin(axis=1)
            active = best_rank < self._never
            finished.append(
                (
                    word_idx[~active],
                    np.full((~active).sum(), size),
                    ids[~active].ravel(),
                )
            )
            word_idx = word_idx[active]
            ids = ids[active]
            merge_pos = merge_pos[active]
            ids = np.where(
                np.arange(size - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(ids)), merge_pos] = self._merged[best_rank[active]]
        word_idx, sizes, ids = map(np.concatenate, zip(*finished))
        return to_list_array(ids.astype(np.int32), sizes_to_offsets(sizes)).take(
            np.argsort(word_idx)
        )

    def _merge_alone(self, word: bytes) -> list[int]:
        """Merge one word in O(n log n) time, using a heap of candidate pairs over a linked list."""
        ids = [-1, *self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(left: int, right: int) -> int | None:
            return self._rank_of.get(ids[left] << 32 | ids[right])

        def find_candidates(*positions: int) -> list[tuple[int, int]]:
            ranked = (
                (get_pair_rank(left, right), left)
                for left, right in pairwise(positions)
            )
            return [candidate for candidate in ranked if candidate[0] is not None]

        heap = sorted(find_candidates(*range(len(ids))))
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if get_pair_rank(left, right) == rank:
                ids[left], ids[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for candidate in find_candidates(prev_pos[left], left, next_pos[left]):
                    heapq.heappush(heap, candidate)
        return [token_id for token_id in ids if token_id >= 0]


@lru_cache(maxsize=2)
def vocabulary_of(definition: bytes) -> Vocabulary:
    """Return the vocabulary for a definition, cached across tasks in each Python worker."""
    return Vocabulary(definition)


def get_bytes_and_offsets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow binary array."""
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1, 4 * words.offset)
    return np.frombuffer(data_buffer or b"", np.uint8), offsets


def _require_supported_options(config: dict) -> None:
    """Reject options that would make the token ids differ from the tokenizers library's."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or len({token["normalized"] for token in config["added_tokens"]}) > 1
    ):
        raise ValueError(
            "expected a plain byte-level BPE, without normalizer or prefix space"
        )

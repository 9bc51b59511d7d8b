"""A word-to-token-ids lexicon, stored as a minimal acyclic transducer in one flat array.

Each id is emitted on the earliest arc that determines it, which lets words share states for common
suffixes as well as common prefixes. See Mihov and Maurel, "Direct Construction of Minimal Acyclic
Subsequential Transducers" (2000).
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.bpe.vocabulary import get_bytes_and_offsets
from tillhouse.llm.workers import to_list_array, sizes_to_offsets

# Arcs are labelled with a byte, or with END_LABEL for the end of a word.
END_LABEL = 256
NUM_LABELS = 257


class Transducer:
    """A zero-copy view of an int32 array: the start state, the arc count, and four sections.

    The sections hold the arc keys (state and label, in ascending order), the target states, the
    output offsets, and the token ids that those offsets point to.
    """

    def __init__(self, cells: np.ndarray) -> None:
        self.cells = cells
        self.start, n_arcs = cells[:2].tolist()
        self.keys, self._targets, offsets, ids = np.split(
            cells[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self._outputs = to_list_array(ids, offsets)

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> Self:
        """Build the minimal transducer that maps exactly these words to their ids."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[tuple, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                subtree = list(group)
                common_ids = commonprefix([ids for _, ids in subtree])
                target = (
                    0
                    if label == END_LABEL
                    else build_state(subtree, depth + 1, len(common_ids))
                )
                arcs.append((label, target, common_ids[n_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        start = build_state(
            sorted(((*word, END_LABEL), tuple(ids)) for word, ids in lexicon.items()),
            0,
            0,
        )
        keys = [
            state * NUM_LABELS + label
            for arcs, state in states.items()
            for label, _, _ in arcs
        ]
        targets = [target for arcs in states for _, target, _ in arcs]
        outputs = [output for arcs in states for _, _, output in arcs]
        offsets = sizes_to_offsets([len(output) for output in outputs]).tolist()
        cells = chain([start, len(keys)], keys, targets, offsets, *outputs)
        return cls(np.array(list(cells), "<i4"))

    @classmethod
    def mapped(cls, path: str) -> Self:
        """Memory-map a transducer from a local file, so all processes on a host share its pages."""
        return cls(np.asarray(np.memmap(path, "<i4", mode="r")))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words in the lexicon, and their ids, by vectorized traversal."""
        data, offsets = get_bytes_and_offsets(words)
        data = np.append(data, np.int32(END_LABEL))
        in_lexicon = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self.keys) else 0)
        states = np.full(len(active), self.start, np.int32)
        transitions = [(active[:0], active[:0])]
        while len(active):
            positions = offsets[active] + len(transitions) - 1
            at_end = positions == offsets[active + 1]
            search_keys = states * NUM_LABELS + np.where(
                at_end, END_LABEL, data[positions]
            )
            arcs = np.minimum(
                np.searchsorted(self.keys, search_keys), len(self.keys) - 1
            )
            matched = self.keys[arcs] == search_keys
            transitions.append((active[matched], arcs[matched]))
            in_lexicon[active[matched & at_end]] = True
            active = active[matched & ~at_end]
            states = self._targets[arcs[matched & ~at_end]]

        word_idx, arcs = map(np.concatenate, zip(*transitions))
        word_idx, arcs = word_idx[in_lexicon[word_idx]], arcs[in_lexicon[word_idx]]
        order = np.argsort(word_idx, kind="stable")
        outputs = self._outputs.take(arcs[order])
        sizes = np.bincount(
            word_idx[order], pc.list_value_length(outputs).to_numpy(), len(words)
        )
        return in_lexicon, to_list_array(
            outputs.flatten(), sizes_to_offsets(sizes.astype(np.int64))
        )

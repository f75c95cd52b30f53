"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a memory-mappable format.

Outputs are pushed toward the root: each arc emits the remaining id prefix common to all words that traverse it.
The rest of the output often depends only on a word's suffix, and equivalent states are deduplicated, so words
share suffixes as well as prefixes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from millrace.llm.ragged import Ragged

# Labels are the 256 byte values plus an end-of-word marker.
_END = 256
_LABELS = 257
_ACCEPTING = 0


@dataclass(frozen=True)
class Transducer:
    """An FST stored as parallel arrays with one entry per arc, sorted by ``keys`` (``state * 257 + label``)."""

    root: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, tuple[int, ...]]) -> "Transducer":
        states: dict[tuple, int] = {(): _ACCEPTING}

        def build_state(entries: list, depth: int, emitted_count: int) -> int:
            """Get or create the state for ``entries`` that share their first ``depth`` labels and ``emitted_count`` ids."""
            arcs = []
            for label, group in groupby(entries, key=lambda entry: entry[0][depth]):
                child_entries = list(group)
                output_prefix = _common_prefix([ids for _, ids in child_entries])
                target = (
                    _ACCEPTING
                    if label == _END
                    else build_state(child_entries, depth + 1, len(output_prefix))
                )
                arcs.append((label, target, output_prefix[emitted_count:]))
            return states.setdefault(tuple(arcs), len(states))

        root = build_state(
            sorted(((*word, _END), ids) for word, ids in lexicon.items()), 0, 0
        )
        return cls(
            root,
            np.array(
                [
                    state * _LABELS + label
                    for arcs, state in states.items()
                    for label, _, _ in arcs
                ],
                np.int64,
            ),
            np.array([target for arcs in states for _, target, _ in arcs], np.int64),
            Ragged.of([ids for arcs in states for _, _, ids in arcs], np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize the root, the arc count and the four arrays as little-endian 64-bit integers."""
        parts = [
            [self.root, len(self.keys)],
            self.keys,
            self.targets,
            self.outputs.offsets,
            self.outputs.values,
        ]
        return np.concatenate(parts).astype("<i8").tobytes()

    @classmethod
    def memory_mapped(cls, path: str) -> "Transducer":
        """Memory-map a serialized transducer without parsing it. Workers on the same machine share its pages."""
        data = np.asarray(np.memmap(path, "<i8", "r"))
        root, arc_count = data[:2]
        keys, targets, offsets, ids = np.split(
            data[2:], [arc_count, 2 * arc_count, 3 * arc_count + 1]
        )
        return cls(root, keys, targets, Ragged(ids, offsets))

    def translate(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of the words found in the lexicon and their token ids. Traversal is vectorized across words."""
        is_known = np.zeros(len(words), bool)
        labels = np.insert(words.values.astype(np.int64), words.offsets[1:], _END)
        offsets = words.offsets + np.arange(len(words) + 1)
        path_arcs = np.full(len(labels), -1)

        active_words = np.arange(len(words) if len(self.keys) else 0)
        positions = offsets[active_words]
        states = np.full(len(active_words), self.root)
        while len(active_words):
            lookup_keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self.keys[:-1], lookup_keys)
            has_arc = self.keys[arcs] == lookup_keys
            path_arcs[positions], states = arcs, self.targets[arcs]
            is_known[active_words[has_arc & (states == _ACCEPTING)]] = True
            is_active = has_arc & (states != _ACCEPTING)
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]

        paths = Ragged(path_arcs, offsets).where(np.repeat(is_known, np.diff(offsets)))
        arc_outputs = self.outputs.take(paths.values)
        return is_known, Ragged(arc_outputs.values, arc_outputs.offsets[paths.offsets])


def _common_prefix(sequences: list[tuple]) -> tuple:
    prefix, last = min(sequences), max(sequences)
    while prefix != last[: len(prefix)]:
        prefix = prefix[:-1]
    return prefix

"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2000).

Each arc consumes one byte and emits the ids common to all words reachable through it. Pushing outputs towards
the start state in this way lets words with a common suffix share states. The final arc consumes a space, which
never occurs within a word. Arcs are serialised as an Arrow file that is memory-mapped without parsing, so all
workers on a machine share one copy.
"""

from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadspan.llm.arrays import flatten_bytes, to_list_array

LexiconEntry = tuple[bytes, tuple[int, ...]]

_END_OF_WORD = b" "
_ACCEPT_STATE = -1
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
)


def _compile_state(
    entries: list[LexiconEntry], depth: int, n_emitted: int, states: dict[tuple, int]
) -> int:
    """Return the state id reached after ``depth`` bytes of the sorted entries, merging states with identical arcs."""
    arcs = []
    for label, group in groupby(entries, lambda entry: entry[0][depth]):
        child_entries = list(group)
        common_ids = commonprefix([ids for _, ids in child_entries])
        target = (
            _ACCEPT_STATE
            if label == _END_OF_WORD[0]
            else _compile_state(child_entries, depth + 1, len(common_ids), states)
        )
        arcs.append((label, target, common_ids[n_emitted:]))
    return states.setdefault(tuple(arcs), len(states))


def compile_transducer(lexicon: Iterable[LexiconEntry]) -> bytes:
    """Compile distinct words and their token ids into a serialised transducer."""
    states: dict[tuple, int] = {}
    _compile_state(
        sorted((word + _END_OF_WORD, ids) for word, ids in lexicon), 0, 0, states
    )
    columns = {
        "key": [
            state << 8 | label for arcs, state in states.items() for label, _, _ in arcs
        ],
        "target": [target for arcs in states for _, target, _ in arcs],
        "output": [output for arcs in states for _, _, output in arcs],
    }
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(pa.record_batch(columns, _ARC_SCHEMA))
    return sink.getvalue().to_pybytes()


class Transducer:
    """A transducer memory-mapped from a local file. Arcs are sorted by key, with the start state's arcs last."""

    def __init__(self, path: str) -> None:
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self.n_states = int(self._keys[-1] >> 8) + 1 if len(arcs) else 0

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and each word's token ids (empty if rejected). Vectorised across words."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words, _END_OF_WORD, b"")
        )
        traversed_arcs = np.zeros(len(data), np.int64)
        accepted = np.zeros(len(words), bool)
        # Sort for cache locality: adjacent words traverse the same arcs.
        active_indices = (
            pc.sort_indices(words).to_numpy() if self.n_states else np.arange(0)
        )
        positions = offsets[active_indices]
        states = np.full(len(active_indices), self.n_states - 1)
        while len(active_indices):
            lookup_keys = states << 8 | data[positions]
            traversed_arcs[positions] = arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            matched = self._keys[arcs] == lookup_keys
            states = self._targets[arcs]
            accepted[active_indices[matched & (states == _ACCEPT_STATE)]] = True
            is_active = matched & (states != _ACCEPT_STATE)
            active_indices = active_indices[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]
        accepted_positions = np.flatnonzero(np.repeat(accepted, np.diff(offsets)))
        outputs = self._outputs.take(traversed_arcs[accepted_positions])
        return accepted, to_list_array(
            outputs.values,
            outputs.offsets.to_numpy()[np.searchsorted(accepted_positions, offsets)],
        )

"""Re-Pair compression (Larsson and Moffat, 1999) of one shard of token ids, with random access to any span.

Instead of replacing one pair at a time, each pass replaces every frequent pair wherever no overlapping pair is more
frequent. These are the replacements that the sequential algorithm would make first at each position.
"""

from collections.abc import Mapping
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from fleetmeter.llm.arrays import lengths_to_bounds, ragged_ranges
from fleetmeter.llm.tokens import ID_TYPE

# Storing a rule and its length costs as much as four symbols.
MIN_PAIR_COUNT = 5
# Stop once a pass shortens the sequence by no more than this fraction.
MIN_COMPRESSION_GAIN = 0.01
CHECKPOINT_INTERVAL = 256


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbol ids index `terminals` first, followed by `rules`."""

    terminals: np.ndarray  # token id of each terminal
    rules: np.ndarray  # left and right symbols of each rule
    lengths: np.ndarray  # expanded length of each rule, in tokens
    sequence: np.ndarray  # compressed symbol sequence of the shard
    marks: (
        np.ndarray
    )  # checkpoints: token offset of every CHECKPOINT_INTERVAL-th symbol in `sequence`

    @classmethod
    def of(cls, token_ids: np.ndarray) -> Self:
        sequence, terminals = pd.factorize(token_ids)
        rules = [np.zeros((0, 2), np.int64)]
        lengths = np.ones(len(terminals), np.int64)
        while len(sequence) > MIN_PAIR_COUNT:
            positions, rule_ids, pairs = _find_pair_replacements(sequence, len(lengths))
            sequence[positions] = len(lengths) + rule_ids
            sequence = np.delete(sequence, positions + 1)
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if len(positions) <= MIN_COMPRESSION_GAIN * len(sequence):
                break
        checkpoints = lengths_to_bounds(lengths[sequence])[:-1:CHECKPOINT_INTERVAL]
        return cls(
            terminals,
            np.concatenate(rules),
            lengths[len(terminals) :],
            sequence,
            checkpoints,
        )

    @classmethod
    def from_bytes(cls, serialized: Mapping[str, bytes]) -> Self:
        dtypes = _get_storage_dtypes(
            (len(serialized["terminals"]) + len(serialized["lengths"]))
            // ID_TYPE.itemsize
        )
        grammar = cls(
            *(
                np.frombuffer(serialized[name], dtype)
                for name, dtype in zip(cls._fields, dtypes)
            )
        )
        return grammar._replace(rules=grammar.rules.reshape(-1, 2))

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as little-endian integers: uint16 for symbols if they fit, otherwise uint32."""
        dtypes = _get_storage_dtypes(len(self.terminals) + len(self.lengths))
        return {
            name: values.astype(dtype).tobytes()
            for name, values, dtype in zip(self._fields, self, dtypes)
        }

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)` without expanding rules outside that span."""
        lengths = np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])
        start_block = np.searchsorted(self.marks, start, "right") - 1
        stop_block = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            start_block * CHECKPOINT_INTERVAL : stop_block * CHECKPOINT_INTERVAL
        ].astype(np.int64)
        offsets = lengths_to_bounds(lengths[symbols])[:-1] + (
            int(self.marks[start_block]) - start
        )
        left_symbols, right_symbols = self.rules.T.astype(np.int64)

        token_ids = np.empty(stop - start, ID_TYPE)
        while len(symbols):
            in_span = (offsets < len(token_ids)) & (offsets + lengths[symbols] > 0)
            is_terminal = symbols < len(self.terminals)
            leaves = np.flatnonzero(in_span & is_terminal)
            branches = np.flatnonzero(in_span & ~is_terminal)
            token_ids[offsets[leaves]] = self.terminals[symbols[leaves]]
            rule_ids = symbols[branches] - len(self.terminals)
            offsets = offsets[branches]
            symbols = np.concatenate([left_symbols[rule_ids], right_symbols[rule_ids]])
            offsets = np.concatenate(
                [offsets, offsets + lengths[symbols[: len(rule_ids)]]]
            )
        return token_ids


def _get_storage_dtypes(num_symbols: int) -> tuple[np.dtype, ...]:
    symbol_dtype = np.dtype("<u2") if num_symbols <= 2**16 else ID_TYPE
    return ID_TYPE, symbol_dtype, ID_TYPE, symbol_dtype, ID_TYPE


def _find_pair_replacements(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one pass's replacement positions, the new rule index at each position, and the new rules' pairs."""
    pairs, sort_indices = _sort_with_indices(sequence[:-1] * num_symbols + sequence[1:])
    lag = MIN_PAIR_COUNT - 1
    edges = np.flatnonzero(
        np.diff(pairs[lag:] == pairs[:-lag], prepend=False, append=False)
    )
    starts = edges[::2]
    counts = edges[1::2] - edges[::2] + lag
    # Break frequency ties pseudo-randomly; otherwise a repeated passage would shrink by only one pair per pass.
    rank_order = np.lexsort((np.arange(len(counts)) * 40503 & 0xFFFF, counts))
    starts = starts[rank_order]
    counts = counts[rank_order]
    ranks = np.zeros(len(pairs), np.int32)
    ranks[sort_indices[ragged_ranges(starts, counts).values]] = np.repeat(
        np.arange(1, len(counts) + 1, dtype=np.int32), counts
    )

    is_local_max = ranks > 0
    is_local_max[1:] &= ranks[1:] >= ranks[:-1]
    is_local_max[:-1] &= ranks[:-1] >= ranks[1:]
    positions = np.flatnonzero(is_local_max)

    # Pairs overlap within a run of identical symbols, so replace every other one.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    positions = positions[(positions - run_starts) & 1 == 0]
    pair_ids = ranks[positions] - 1
    is_frequent = np.bincount(pair_ids, minlength=len(counts)) >= MIN_PAIR_COUNT
    keep_mask = is_frequent[pair_ids]
    rule_ids = (np.cumsum(is_frequent) - 1)[pair_ids[keep_mask]]
    return (
        positions[keep_mask],
        rule_ids,
        np.stack(np.divmod(pairs[starts[is_frequent]], num_symbols), axis=1),
    )


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original indices.

    Indices are packed into the low bits when they fit, because sort is several times faster than argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max()).bit_length() + index_bits > 63:
        sort_indices = np.argsort(values)
        return values[sort_indices], sort_indices
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1

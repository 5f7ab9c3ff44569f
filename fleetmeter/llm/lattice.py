"""Segmentation lattice over all ways to split words into the pieces of a fixed subword vocabulary."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fleetmeter.llm.arrays import (
    ArrowColumn,
    lengths_to_bounds,
    ragged_ranges,
    utf8_bytes,
)
from fleetmeter.llm.tasks import iter_chunks

# Sentinel appended to each word in a lattice. It is outside the byte range, so no piece can span it.
_STOP = 256
_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class PieceModel:
    """A unigram distribution over byte strings, stored in a trie. Words are segmented with a leading space."""

    branches: (
        pd.Index
    )  # trie edges encoded as parent * 257 + byte; edge n leads to node n + 1, and the root is 0
    log_probabilities: np.ndarray  # indexed by node; -inf where no piece ends

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> Self:
        """Normalise natural-log scores. Missing single bytes get the minimum score, so any word can be segmented."""
        scores = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(scores.values())
        ) | dict(scores)
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = nodes.setdefault(node * (_STOP + 1) + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        log_scores = np.full(len(nodes) + 1, -np.inf)
        log_scores[terminal_nodes] = list(scores.values())
        return cls(pd.Index(list(nodes)), log_scores - np.logaddexp.reduce(log_scores))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load the pieces and scores from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are negated frequency ranks; they are
        detected by their integer values and converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.minimum(-scores, len(ids)))
        pieces = (
            piece.replace("▁", " ").encode() for piece in processor.id_to_piece(ids)
        )
        return cls.of(dict(zip(pieces, scores)))

    def updated(self, counts: np.ndarray, prior_count: float) -> Self:
        """Re-estimate from per-node `counts`, using the current scores as a prior of `prior_count` pseudo-counts."""
        with np.errstate(divide="ignore"):
            log_counts = np.logaddexp(
                np.log(counts), np.log(prior_count) + self.log_probabilities
            )
        return replace(
            self, log_probabilities=log_counts - np.log(counts.sum() + prior_count)
        )

    def word_logs(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural-log probability, marginalised over all its segmentations."""
        chunks = iter_chunks(
            iter([pa.record_batch({"word": words})]), "word", _LATTICE_BYTES
        )
        return np.concatenate(
            [[], *(_Lattice(self, chunk["word"]).marginals() for chunk in chunks)]
        )

    def expected_counts(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return the expected piece count per trie node, given batches of (`word`, `count`) rows."""
        counts = np.zeros(len(self.log_probabilities))
        for chunk in iter_chunks(batches, "word", _LATTICE_BYTES):
            counts += _Lattice(self, chunk["word"]).expected_counts(
                chunk["count"].to_numpy()
            )
        return counts


class _Lattice:
    """A segmentation lattice over the byte boundaries of a batch of words.

    Every segmentation passes through the positions that no piece spans, so the segments between these split
    points are independent. The forward and backward passes are vectorised across segments, regardless of word length.
    """

    def __init__(self, model: PieceModel, words: ArrowColumn):
        word_bytes = utf8_bytes(words)
        lengths = word_bytes.lengths + 1
        starts = lengths_to_bounds(lengths + 1)[:-1]
        self._logs = model.log_probabilities
        data = np.full(starts[-1] + lengths[-1] + 1, _STOP)
        data[starts] = ord(" ")
        data[ragged_ranges(starts + 1, word_bytes.lengths).values] = word_bytes.values

        # Row n holds, for each position, the trie node of the n + 1 bytes ending there, or the root if none matches.
        incoming = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        max_piece_lengths = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = (
                model.branches.get_indexer(nodes * (_STOP + 1) + data[positions]) + 1
            )
            matched = np.flatnonzero(nodes)
            positions = positions[matched] + 1
            nodes = nodes[matched]
            incoming.append(np.zeros(len(data), np.int32))
            incoming[-1][positions] = nodes
            max_piece_lengths[positions[self._logs[nodes] > -np.inf]] = len(incoming)
        self._arriving = np.stack(incoming[:-1])
        self._spans = np.arange(1, len(incoming))[:, None]

        splits = _find_split_points(max_piece_lengths)
        in_word = data[splits[:-1]] != _STOP
        starts = splits[:-1][in_word]
        self._ends = splits[1:][in_word]
        self._words = np.cumsum(~in_word)[in_word]
        self._starts = starts[np.argsort(starts - self._ends, kind="stable")]
        self._strands_reaching = np.bincount(self._ends - starts)[::-1].cumsum()[::-1]

        self._forward = np.zeros(len(data))
        for depth in range(1, len(self._strands_reaching)):
            positions, _, _, path_scores = self._edges(depth)
            max_scores = path_scores.max(axis=0)
            self._forward[positions] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )

    def marginals(self) -> np.ndarray:
        return np.bincount(self._words, self._forward[self._ends])

    def expected_counts(self, weights: np.ndarray) -> np.ndarray:
        """Run the backward pass, distributing each word's weight over incoming edges by their probability."""
        position_counts = np.zeros(len(self._forward))
        edge_counts = np.zeros(self._arriving.shape)
        position_counts[self._ends] = weights[self._words]
        for depth in range(len(self._strands_reaching) - 1, 0, -1):
            positions, origins, nodes, path_scores = self._edges(depth)
            flows = (
                np.exp(path_scores - self._forward[positions])
                * position_counts[positions]
            )
            is_interior = (nodes > 0) & (self._spans[:depth] < depth)
            position_counts[origins[is_interior]] += flows[is_interior]
            edge_counts[:depth, positions] = flows
        return np.bincount(self._arriving.ravel(), edge_counts.ravel(), len(self._logs))

    def _edges(self, depth: int) -> tuple[np.ndarray, ...]:
        """Return positions at segment offset `depth` and, by piece length, each edge's origin, node and log weight."""
        positions = self._starts[: self._strands_reaching[depth]] + depth
        origins = positions - self._spans[:depth]
        nodes = self._arriving[:depth].take(positions, axis=1)
        prefix_scores = self._forward[origins]
        # Reset at the segment start, since that position stores the previous segment's total.
        prefix_scores[depth - 1 :] = 0
        return positions, origins, nodes, prefix_scores + self._logs.take(nodes)


def _find_split_points(max_piece_lengths: np.ndarray) -> np.ndarray:
    """Return the positions that no piece spans, given the length of the longest piece ending at each position."""
    positions = np.arange(len(max_piece_lengths))
    earliest_origin = np.minimum.accumulate((positions - max_piece_lengths)[::-1])[::-1]
    return np.flatnonzero(
        np.append(earliest_origin[1:], len(max_piece_lengths)) >= positions
    )

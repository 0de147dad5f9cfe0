"""A SentencePiece vocabulary and the lattice of all segmentations of texts into its pieces."""

from __future__ import annotations

from itertools import pairwise
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tablecontext.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_offsets,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tablecontext.llm.long_chains import compute_log_path_sums, trace_path

# Chunks are vectorised together, one byte per step. The few longer ones are processed separately.
LONG_CHUNK_BYTES = 2048
# Batch size, in nodes, for the path sums of a long chunk. This bounds memory use.
NODES_AT_ONCE = 1 << 15

_SPACE_MARK = "▁"
# This byte never occurs in valid UTF-8, so no piece can span it.
_SEPARATOR = b"\xff"
# Multiplier and increment of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


class Vocabulary(NamedTuple):
    """The bytes and log weight of each token id, and a trie of the pieces.

    Trie state `s` is reached by the transition `arcs[s - 1]`, encoded as `256 * state + byte`.
    `spelled[s]` is the id of the piece that ends at that state, or -1 if there is none. `joined`
    flags the byte pairs that occur within a piece.
    """

    surfaces: pa.BinaryArray
    weights: np.ndarray
    byte_ids: np.ndarray
    arcs: np.ndarray
    spelled: np.ndarray
    joined: np.ndarray
    prefix: str

    def trie(self) -> np.ndarray:
        """Build the transition table: the target state of each arc, or 0 if there is none."""
        table = np.zeros(256 * len(self.spelled), np.min_scalar_type(len(self.spelled)))
        table[self.arcs] = np.arange(1, len(self.spelled))
        return table

    def chunks(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts at boundaries no piece can span. Return the chunks and per-text offsets."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, self.prefix)
        data, text_offsets = to_byte_buffer(
            pc.if_else(pc.equal(texts, ""), "", prefixed).fill_null("")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(boundaries, data), np.searchsorted(boundaries, text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to UTF-8 text, skipping control ids and null elements."""
        data, offsets = to_byte_buffer(self.surfaces.take(ids.flatten()).fill_null(b""))
        texts = binary_array(offsets[list_offsets(ids)], data)
        unprefixed = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        texts = pc.if_else(pc.starts_with(texts, self.prefix), unprefixed, texts)
        return pc.if_else(ids.is_valid(), texts, None)


def load_vocabulary(model_file: str, alpha: float = 1.0) -> Vocabulary:
    """Load a lossless model: one that has byte fallback and does not normalise its input.

    A piece's weight is its probability raised to the power `alpha`, so a smaller `alpha` gives
    more varied samples. BPE models store only ranks, so their probabilities come from Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    prefix, preserved_text, _ = (
        model.normalize("A  ﬁ").replace(_SPACE_MARK, " ").partition("A  ﬁ")
    )
    if not preserved_text or not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "the model must have byte fallback and must not normalise text"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.rint(scores)).all():
        ranks = np.arange(1, len(ids) + 1)
        scores = -np.log(ranks * (1 / ranks).sum())
    pieces = {
        i: (model.id_to_piece(i).replace(_SPACE_MARK, " "), alpha * score)
        for i, score in zip(ids, scores)
    }
    return build_vocabulary(pieces, byte_ids, model.vocab_size(), prefix)


def build_vocabulary(
    pieces: dict[int, tuple[str, float]], byte_ids: list[int], size: int, prefix: str
) -> Vocabulary:
    """Build a vocabulary of `size` ids from the text and log weight of each non-special piece."""
    surfaces = [b""] * size
    weights = np.full(size, min(weight for _, weight in pieces.values()))
    transitions = {}
    state_pieces = [-1]
    is_inner_pair = np.zeros(1 << 16, bool)
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    for piece_id, (text, weight) in pieces.items():
        surfaces[piece_id], weights[piece_id], state = text.encode(), weight, 0
        for byte in surfaces[piece_id]:
            state = transitions.setdefault(256 * state + byte, len(state_pieces))
            if state == len(state_pieces):
                state_pieces.append(-1)
        state_pieces[state] = piece_id
        is_inner_pair[
            [left << 8 | right for left, right in pairwise(surfaces[piece_id])]
        ] = True
    tables = (
        np.array(list(table), np.int32)
        for table in (byte_ids, transitions, state_pieces)
    )
    return Vocabulary(pa.array(surfaces), weights, *tables, is_inner_pair, prefix)


class Lattice:
    """Segmentation lattice for a batch of chunks, with a node per byte and an edge per piece match.

    The outgoing edges of node `n` are `first[n]` up to `first[n + 1]`, longest piece first. Nodes
    are ordered by distance from the end of their chunk, so those below `ends` are terminal nodes.
    `log_probs` holds each edge's log probability given its source node, marginalised over all
    continuations.
    """

    def __init__(
        self, chunks: pa.BinaryArray, vocabulary: Vocabulary, trie: np.ndarray
    ) -> None:
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(chunks, b"", _SEPARATOR)
        )
        distances = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(len(data))
        levels = sizes_to_offsets(np.bincount(distances))
        positions = np.argsort(
            distances.astype(np.min_scalar_type(len(levels))), kind="stable"
        )
        nodes = np.empty(len(data), np.int32)
        nodes[positions] = np.arange(len(data))
        self.ends = len(chunks)
        self.starts = nodes[offsets[:-1]]
        self._levels = levels
        self._chains = {
            chunk: nodes[offsets[chunk] : offsets[chunk + 1]][::-1]
            for chunk in np.flatnonzero(
                np.diff(offsets) - 1 > LONG_CHUNK_BYTES
            ).tolist()
        }
        self._find_edges(data, positions, nodes, vocabulary, trie)
        self._sum_backwards(vocabulary.weights)
        self._shares = np.exp(self.log_probs).astype(np.float32)
        self._shares[self.first[self.ends + 1 :] - 1] = np.inf

    def sample(
        self, chunks: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per given chunk. Return the concatenated edges and per-path offsets."""
        is_long = np.isin(chunks, list(self._chains))
        long_paths = {
            path_id: self._walk(self._chains[chunks[path_id]], int(seeds[path_id]))
            for path_id in np.flatnonzero(is_long)
        }
        path_ids = np.flatnonzero(~is_long)
        nodes, seeds = self.starts[chunks[path_ids]], seeds[path_ids]
        lengths = np.zeros(len(chunks), np.int64)
        steps = []
        lengths[is_long] = list(map(len, long_paths.values()))
        while len(path_ids):
            seeds = seeds * _MULTIPLIER + _INCREMENT
            edges = self._choose(nodes, (seeds >> 40).astype(np.float32) / (1 << 24))
            steps.append((path_ids, edges))
            lengths[path_ids], nodes = len(steps), self.targets[edges]
            active = np.flatnonzero(nodes >= self.ends)
            path_ids, nodes, seeds = path_ids[active], nodes[active], seeds[active]
        offsets = sizes_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int32)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        for path_id, edges in long_paths.items():
            paths[offsets[path_id] : offsets[path_id + 1]] = edges
        return paths, offsets

    def finish(self, node: int, rng: Random) -> list[int]:
        """Sample a path from `node` to the end of its chunk and return its edges."""
        if self._chains and (distance := self._distances(node)) > LONG_CHUNK_BYTES:
            chain = next(
                c for c in self._chains.values() if node in c[distance : distance + 1]
            )
            return self._walk(chain[: distance + 1], rng.getrandbits(64)).tolist()
        edges = []
        while node >= self.ends:
            edge, draw = int(self.first[node]), rng.random()
            while (draw := draw - float(self._shares[edge])) >= 0:
                edge += 1
            edges.append(edge)
            node = self.targets[edge]
        return edges

    def siblings(self, edge: int) -> range:
        """Return all edges with the same source node as `edge`."""
        node = self.first.searchsorted(edge, "right")
        return range(self.first[node - 1], self.first[node])

    def _distances(self, nodes: np.ndarray) -> np.ndarray:
        return self._levels.searchsorted(nodes, "right") - 1

    def _walk(self, chain: np.ndarray, seed: int) -> np.ndarray:
        """Sample a path through a long chunk, drawing an edge for every node, visited or not."""
        draws = np.random.default_rng(seed).random(len(chain) - 1, np.float32)
        edges = self._choose(chain[1:], draws)
        return edges[trace_path(np.append(0, self._distances(self.targets[edges]))) - 1]

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self.first[nodes]
        draws -= self._shares[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] += 1
            draws[pending] -= self._shares[edges[pending]]
            pending = pending[draws[pending] >= 0]
        return edges

    def _find_edges(
        self, data, positions, nodes, vocabulary: Vocabulary, trie: np.ndarray
    ) -> None:
        """Traverse the trie from all nodes at once, using byte fallback where no piece matches."""
        sources = np.arange(self.ends, len(data), dtype=np.int32)
        cursors = positions[self.ends :]
        states = np.zeros(len(sources), np.int64)
        matches = []
        degrees = np.zeros(len(data), np.int16)
        while len(sources):
            states = trie[256 * states + data[cursors]]
            active = np.flatnonzero(states > 0)
            sources = sources[active]
            cursors = cursors[active] + 1
            states = states[active].astype(np.int64)
            pieces = vocabulary.spelled[states]
            complete = np.flatnonzero(pieces >= 0)
            matches.append(
                (sources[complete], pieces[complete], nodes[cursors[complete]])
            )
            degrees[matches[-1][0]] += 1
        unmatched = self.ends + np.flatnonzero(degrees[self.ends :] == 0)
        matches.append(
            (
                unmatched,
                vocabulary.byte_ids[data[positions[unmatched]]],
                nodes[positions[unmatched] + 1],
            )
        )
        degrees[unmatched] = 1
        self.first = sizes_to_offsets(degrees)
        self.pieces, self.targets = np.empty((2, self.first[-1]), np.int32)
        write_offsets = self.first[1:].copy()
        for sources, pieces, targets in matches:
            write_offsets[sources] = edges = write_offsets[sources] - 1
            self.pieces[edges], self.targets[edges] = pieces, targets

    def _sum_backwards(self, weights: np.ndarray) -> None:
        self.log_probs = weights[self.pieces]
        log_beta = np.zeros(len(self.first) - 1)
        for start, stop in pairwise(self._levels[1 : LONG_CHUNK_BYTES + 2].tolist()):
            edges = slice(self.first[start], self.first[stop])
            offsets = self.first[start : stop + 1] - edges.start
            scores = self.log_probs[edges] + log_beta[self.targets[edges]]
            sources = offsets_to_row_indices(offsets)
            max_scores = np.maximum.reduceat(scores, offsets[:-1])
            log_beta[start:stop] = max_scores + np.log(
                np.bincount(sources, np.exp(scores - max_scores[sources]))
            )
            self.log_probs[edges] = scores - log_beta[start:stop][sources]
        for chain in self._chains.values():
            for start in range(LONG_CHUNK_BYTES + 1, len(chain), NODES_AT_ONCE):
                self._sum_along(chain[: start + NODES_AT_ONCE], start, log_beta)

    def _sum_along(self, chain: np.ndarray, start: int, log_beta: np.ndarray) -> None:
        """Extend a long chunk's backward sums, `log_beta`, from `chain[:start]` to all of `chain`."""
        nodes = chain[start:]
        degrees = self.first[nodes + 1] - self.first[nodes]
        edges = concat_ranges(self.first[nodes], degrees)
        sources = offsets_to_row_indices(sizes_to_offsets(degrees))
        lengths = start + sources - self._distances(self.targets[edges])
        weights = np.full((len(nodes), width := lengths.max()), -np.inf)
        weights[sources, width - lengths] = self.log_probs[edges]
        initial_sums = log_beta[chain.take(range(start - width, start), mode="clip")]
        log_beta[nodes] = compute_log_path_sums(weights, initial_sums)
        scores = self.log_probs[edges] + log_beta[self.targets[edges]]
        scores -= np.maximum.reduceat(scores, sizes_to_offsets(degrees)[:-1])[sources]
        self.log_probs[edges] = (
            scores - np.log(np.bincount(sources, np.exp(scores)))[sources]
        )

"""A unigram language model over subword pieces, marginalized over all segmentations of a word.

See Kudo, "Subword Regularization" (2018). Each word starts with a space and no piece contains a space
elsewhere, so a text's lattice factorizes into independent per-word lattices.
"""

from dataclasses import dataclass, replace

import numpy as np
from sentencepiece import SentencePieceProcessor

from patronage.llm.blocks import TextBlock, run_starts

_SPACE, _STOP = b" \n"


@dataclass(frozen=True)
class PieceModel:
    """A trie of pieces with a probability for each node, which is 0 where no piece ends.

    `edges` is a sorted array of parent * 256 + byte for each non-root node. The root represents end of text.
    """

    edges: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "PieceModel":
        """Build a model by normalising weights. End of text (b"") and single bytes default to the minimum weight."""
        vocab = {
            piece: weight for piece, weight in weights.items() if _fits_in_word(piece)
        }
        byte_pieces = [
            piece
            for piece in (bytes([byte]) for byte in range(256))
            if _fits_in_word(piece)
        ]
        vocab = (
            dict.fromkeys([b"", *byte_pieces], min(vocab.values(), default=1.0)) | vocab
        )
        prefixes = sorted(
            {piece[:end] for piece in vocab for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        node_weights = np.array([vocab.get(prefix, 0.0) for prefix in prefixes])
        edges = np.array(
            [node_by_prefix[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(edges, node_weights / node_weights.sum())

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they
        are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        ranks = len(scores) - np.searchsorted(np.sort(scores), scores)
        weights = (
            1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)
        )
        pieces = [
            piece.replace("▁", " ").encode() for piece in processor.id_to_piece(ids)
        ]
        return cls.from_weights(dict(zip(pieces, weights)))

    def adapted(self, counts: np.ndarray, prior_strength: float) -> "PieceModel":
        """Re-estimate from per-node `counts`, using this model as a prior worth `prior_strength` pseudo-counts."""
        smoothed_counts = counts + prior_strength * self.probabilities
        return replace(self, probabilities=smoothed_counts / smoothed_counts.sum())


class Lattice:
    """All segmentations of a block of words, with the forward log probability of each position."""

    def __init__(self, model: PieceModel, words: TextBlock):
        lengths = np.diff(words.bounds) + 2
        self._ends = np.cumsum(lengths) - 1
        starts = self._ends - lengths + 1
        boundaries = np.repeat(words.bounds, 2)[1:-1]
        data = np.insert(
            np.frombuffer(words.data, np.uint8),
            boundaries,
            np.tile([_SPACE, _STOP], len(words)),
        )
        sources, targets, nodes = _find_arcs(model, data)

        # Arcs starting at the same offset within their words are independent, so they share one vectorized step.
        offsets = (np.arange(len(data)) - np.repeat(starts, lengths)).astype(
            np.min_scalar_type(lengths.max())
        )[sources]
        order = np.argsort(offsets, kind="stable")
        self._steps = np.append(run_starts(offsets[order]), len(order))
        self._sources = sources[order]
        self._targets = targets[order]
        self._nodes = nodes[order]
        self._weights = np.log(model.probabilities[self._nodes])
        self._node_count = len(model.probabilities)
        self._forward = np.full(len(data), -np.inf)
        self._forward[starts] = 0
        for step in map(slice, self._steps, self._steps[1:]):
            step_targets = self._targets[step]
            log_probs = self._forward[self._sources[step]] + self._weights[step]
            self._forward[step_targets] = np.logaddexp(
                self._forward[step_targets], log_probs
            )

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward[self._ends]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each node's piece over all segmentations, weighted by `word_counts`."""
        arc_counts = np.exp(
            self._forward[self._sources] + self._weights - self._forward[self._targets]
        )
        position_counts = np.zeros(len(self._forward))
        position_counts[self._ends] = word_counts
        for step in map(slice, self._steps[-2::-1], self._steps[::-1]):
            arc_counts[step] *= position_counts[self._targets[step]]
            np.add.at(position_counts, self._sources[step], arc_counts[step])
        return np.bincount(self._nodes, arc_counts, self._node_count)


def _fits_in_word(piece: bytes) -> bool:
    body = piece.removeprefix(b" ")
    return not body or body.split() == [body]


def _find_arcs(model: PieceModel, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start, end and node of every piece in `data` by walking the trie from all positions at once."""
    arcs, depth = [], 0
    sources = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    while len(sources):
        edge_keys = nodes * 256 + data[sources + depth]
        edge_indices = np.minimum(
            np.searchsorted(model.edges, edge_keys), len(model.edges) - 1
        )
        has_edge = model.edges[edge_indices] == edge_keys
        sources = sources[has_edge]
        nodes = edge_indices[has_edge] + 1
        depth = depth + 1
        is_terminal = model.probabilities[nodes] > 0
        arcs.append(
            (sources[is_terminal], sources[is_terminal] + depth, nodes[is_terminal])
        )
    return tuple(map(np.concatenate, zip(*arcs)))

"""A hashed maximum-entropy model for any vocabulary size (based on Mikolov et al., 2011).

The model uses a hierarchical softmax: it predicts the class of the next output, then the output
within that class, and finally, if several words share the output, the word via a Huffman tree. At
each node, the logits are a fixed unigram log prior plus one weight row per history feature, looked
up by feature hashing. With all weights at zero, the model reduces to the prior.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from feedlake.llm.arrays import GOLDEN_RATIO_64, mix, lengths_to_offsets, concat_ranges

# Lookback offsets for each feature: the bigram, the trigram, and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

# Backoff features use only the output ids of preceding words, so they still help predict the
# output after an unseen word.
BACKOFF_FEATURES = ((1,), (2,))

_BATCH_TOKENS = 2048
_MAX_LOGIT = 60.0
_ALIGNMENT = 128

# At or above this fraction of duplicate rows, writing the unique rows separately is no faster.
_REPETITION_THRESHOLD = 0.55


@dataclass(frozen=True)
class MaxEntShape:
    """Model dimensions and hyperparameters.

    Attributes:
        classes: Branching factor of the softmax tree: the number of classes, of outputs per class,
            and of children per Huffman node. Must be even. The cost per token grows with it.
        hash_bits: Each feature is hashed into 2**hash_bits weight rows.
        learning_rate: Initial step size. Decays per row with the square root of its update count.
    """

    classes: int = 32
    hash_bits: int = 15
    learning_rate: float = 0.25

    def __post_init__(self):
        if self.classes < 2 or self.classes % 2:
            raise ValueError("the number of classes must be even")

    @property
    def outputs(self) -> int:
        return self.classes**2

    @property
    def rows(self) -> int:
        return len(FEATURES + BACKOFF_FEATURES) << self.hash_bits


class MaxEnt:
    """Model weights, with sparse mini-batch training and scoring.

    Texts are passed as one flat array of word ids along with the `lengths` of the texts. History
    features use the words' 64-bit `hashes` if provided, otherwise their ids.
    """

    def __init__(
        self, shape: MaxEntShape, masses: np.ndarray, outputs: np.ndarray | None = None
    ):
        """Initialise the model with a unigram prior proportional to the words' `masses`.

        `outputs` maps each word to an output id. By default, words are assigned round-robin.
        """
        self.shape = shape
        self.outputs = (
            np.arange(len(masses)) % shape.outputs if outputs is None else outputs
        )
        self.word_cells, self.node_cells, self.priors = _build_softmax_tree(
            shape, masses, self.outputs
        )
        self.weights = _aligned_zeros(shape.rows, shape.classes)
        self.uses = np.zeros(shape.rows)

    def __setstate__(self, state: dict) -> None:
        """Reallocate the arrays, because `np.add.at` is much slower on freshly unpickled ones."""
        vars(self).update(state)
        self.uses = self.uses.astype(np.float64)
        for name in ("weights", "priors"):
            setattr(self, name, _aligned_zeros(*state[name].shape))
            getattr(self, name)[:] = state[name]

    def log10_chances(
        self,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        hashes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each word given the preceding words in its text."""
        histories = self._histories(word_ids, lengths, hashes)
        log_probs = np.zeros(len(word_ids))
        for start in range(0, len(word_ids), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            softmaxes = self._softmaxes(histories[:, batch], word_ids[batch])
            for positions, _, _, exp_logits, normalizers, targets in softmaxes:
                probs = exp_logits.take(targets) / normalizers.astype(np.float64)
                np.add.at(log_probs[batch], positions, np.log10(probs))
        return log_probs

    def learn(
        self,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        hashes: np.ndarray | None = None,
    ) -> None:
        """Run one pass of gradient descent over all tokens in shuffled mini-batches."""
        order = np.random.default_rng(len(word_ids)).permutation(len(word_ids))
        histories = self._histories(word_ids, lengths, hashes).take(order, axis=1)
        word_ids = word_ids[order]
        for start in range(0, len(word_ids), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            softmaxes = self._softmaxes(
                histories[:, batch], word_ids[batch], keep_weights=True
            )
            for _, rows, weights, exp_logits, normalizers, targets in softmaxes:
                exp_logits.ravel()[targets] -= normalizers
                steps, is_duplicate = self._steps(rows)
                for feature in zip(
                    rows, weights, steps / -normalizers, is_duplicate, strict=True
                ):
                    self._add(exp_logits, *feature)

    def _add(
        self,
        gradients: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        steps: np.ndarray,
        is_duplicate: np.ndarray,
    ) -> None:
        """Add `gradients` scaled by `steps` to one feature's rows. May overwrite `weights`.

        Scatter-add works element by element, so it is reserved for rows that occur more than once
        in the batch. Unique rows are written back whole, unless there are too few to benefit.
        """
        duplicates = np.flatnonzero(is_duplicate)
        if len(duplicates) < _REPETITION_THRESHOLD * len(rows):
            weights += _scale_rows(gradients, steps * ~is_duplicate)
            row_dtype = f"V{weights.strides[0]}"
            self.weights.view(row_dtype).put(rows, weights.view(row_dtype))
            gradients, rows, steps = (
                x.take(duplicates, axis=0) for x in (gradients, rows, steps)
            )
        # View each pair of weights as one complex number to halve the number of scatter-adds.
        pairs = self.weights.view(np.complex64).ravel()
        width = self.shape.classes // 2
        pair_indices = ((rows - np.arange(len(rows))) * width).repeat(width)
        pair_indices += np.arange(len(pair_indices))
        np.add.at(
            pairs,
            pair_indices,
            _scale_rows(gradients, steps).view(np.complex64).ravel(),
        )

    def _steps(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Increment update counts and return step sizes and a mask of the batch's duplicate rows.

        Step sizes are capped so that frequently repeated rows do not overshoot.
        """
        old_counts = self.uses.take(rows)
        np.add.at(self.uses, rows.ravel(), 1.0)
        new_counts = self.uses.take(rows)
        batch_counts = new_counts - old_counts
        steps = np.minimum(
            self.shape.learning_rate / np.sqrt(new_counts), 2 / batch_counts
        )
        return steps.astype(np.float32), batch_counts > 1.5

    def _histories(
        self, word_ids: np.ndarray, lengths: np.ndarray, hashes: np.ndarray | None
    ) -> np.ndarray:
        exact = _hash_features(
            FEATURES, word_ids if hashes is None else hashes, lengths
        )
        return np.vstack(
            [exact, _hash_features(BACKOFF_FEATURES, self.outputs[word_ids], lengths)]
        )

    def _choices(self, word_ids: np.ndarray) -> Iterator[tuple]:
        """Yield token positions, target cells and a feature slice for each softmax stage.

        The stages are the class, the output, and all Huffman nodes below the outputs, if any.
        """
        n_classes = self.shape.classes
        positions = np.arange(len(word_ids))
        outputs = self.outputs.take(word_ids).astype(np.int64)
        yield positions, outputs // n_classes, slice(None)
        yield positions, outputs + n_classes, slice(None)
        cells = self.word_cells.take(word_ids)
        huffman_levels = []
        while len(active := np.flatnonzero(cells >= n_classes + self.shape.outputs)):
            positions = positions.take(active)
            cells = cells.take(active)
            huffman_levels.append((positions, cells))
            cells = self.node_cells.take(cells // n_classes)
        if huffman_levels:
            yield *np.hstack(huffman_levels), slice(len(FEATURES))

    def _softmaxes(
        self, histories: np.ndarray, word_ids: np.ndarray, keep_weights: bool = False
    ) -> Iterator[tuple]:
        """Run the forward pass for each softmax stage.

        Yields token positions, weight row indices, the gathered weights (if `keep_weights`),
        exponentiated logits, their row sums, and the flat indices of the targets.
        """
        n_classes = self.shape.classes
        hash_bits = self.shape.hash_bits
        for positions, cells, features in self._choices(word_ids):
            nodes = cells // n_classes
            hashes = (
                histories[features].take(positions, axis=1)
                + nodes.astype(np.uint64) * GOLDEN_RATIO_64
            )
            feature_offsets = np.arange(len(hashes))[:, None] << hash_bits
            rows = (hashes >> (64 - hash_bits)).view(np.int64) + feature_offsets
            logits = self.priors.take(nodes, axis=0)
            weights = []
            for feature_rows in rows:
                weights.append(self.weights.take(feature_rows, axis=0))
                logits += weights[-1] if keep_weights else weights.pop()
            exp_logits = np.exp(
                logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
            )
            targets = (np.arange(len(cells)) - nodes) * n_classes + cells
            yield positions, rows, weights, exp_logits, exp_logits @ np.ones(
                n_classes, np.float32
            ), targets


def _scale_rows(matrix: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. Faster than NumPy broadcasting for short rows."""
    scaled = factors.repeat(matrix.shape[1]).reshape(matrix.shape)
    return np.multiply(scaled, matrix, out=scaled)


def _aligned_zeros(n_rows: int, n_columns: int) -> np.ndarray:
    """Allocate a cache-aligned zero matrix, so a row read touches as few cache lines as possible."""
    buffer = np.zeros(n_rows * n_columns * 4 + _ALIGNMENT, np.uint8)
    return np.ndarray(
        (n_rows, n_columns), np.float32, buffer, -buffer.ctypes.data % _ALIGNMENT
    )


def _build_softmax_tree(
    shape: MaxEntShape, masses: np.ndarray, outputs: np.ndarray
) -> tuple:
    """Build the softmax tree and return word cells, node cells and each node's branch log priors.

    A cell is the flat index `node_id * classes + branch`. The root and class nodes come first.
    """
    n_classes, n_words = shape.classes, len(masses)
    max_nodes = 1 + n_classes + shape.outputs + n_words // (n_classes - 1)
    cells = np.zeros(n_words + max_nodes, np.int32)
    cell_masses = np.zeros(max_nodes * n_classes)
    cells[n_words + 1 : n_words + 1 + n_classes], n_nodes = (
        np.arange(n_classes),
        1 + n_classes,
    )
    ends = np.cumsum(np.bincount(outputs))
    for output, subtrees in enumerate(
        np.split(np.argsort(outputs, kind="stable"), ends[:-1])
    ):
        freqs = masses[subtrees].astype(np.float64)
        while len(subtrees) > 1:
            order = np.argsort(freqs, kind="stable")
            subtrees, freqs = subtrees[order], freqs[order]
            # Only the first Huffman node may have unused branches. Subtrees whose frequency does
            # not exceed that of the next full node are merged in a single step.
            arity = (len(subtrees) - 2) % (n_classes - 1) + 2
            n_new = 1
            if arity == n_classes:
                n_new = np.searchsorted(freqs, freqs[:arity].sum(), "right") // arity
            n_merged = n_new * arity
            child_cells = n_nodes * n_classes + np.arange(n_merged)
            cells[subtrees[:n_merged]], cell_masses[child_cells] = (
                child_cells,
                freqs[:n_merged],
            )
            subtrees = np.append(
                subtrees[n_merged:], n_words + n_nodes + np.arange(n_new)
            )
            freqs = np.append(
                freqs[n_merged:], freqs[:n_merged].reshape(n_new, arity).sum(axis=1)
            )
            n_nodes += n_new
        cells[subtrees], cell_masses[n_classes + output] = (
            n_classes + output,
            freqs.sum(),
        )
    cell_masses = np.maximum(cell_masses[: n_nodes * n_classes], 1e-20).reshape(
        n_nodes, n_classes
    )
    cell_masses[0] = cell_masses[1 : 1 + n_classes].sum(axis=1)
    log_priors = np.log(cell_masses / cell_masses.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return cells[:n_words], cells[n_words : n_words + n_nodes], log_priors


def _hash_features(
    features: tuple, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each token's history, one row per feature, without crossing text boundaries."""
    max_lookback = max(map(max, features))
    starts = lengths_to_offsets(lengths + max_lookback)
    positions = concat_ranges(starts[:-1] + max_lookback, lengths)
    padded = np.ones(starts[-1], np.uint64)
    padded[positions] = tokens.astype(np.uint64) + 2
    hashes = np.zeros((len(features), len(tokens)), np.uint64)
    for feature, offsets in enumerate(features):
        for offset in offsets:
            hashes[feature] = mix(hashes[feature] + padded[positions - offset])
    return hashes

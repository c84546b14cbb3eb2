"""A small causal self-attention language model over subword tokens, implemented in NumPy.

Single-head masked attention and a feed-forward layer, both with residual connections, encode the context
as a hidden state. A hierarchical softmax (Morin and Bengio, 2005) then predicts the next token, giving
exactly normalized probabilities at a cost logarithmic in the vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from caseloom.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges
from caseloom.llm.subwords import HuffmanTree

NO_TARGET = -1
MAX_LOGIT = 30.0
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

# Batch and block sizes chosen to keep arrays in the CPU cache. They do not affect results.
WINDOW_BATCH_SIZE = 128
STATE_BATCH_SIZE = 1 << 18
DECISION_BATCH_SIZE = 1 << 15
SAMPLED_BATCHES = 16
MATMUL_BLOCK_ROWS = 256


@dataclass(frozen=True)
class Architecture:
    """Model and training hyperparameters.

    Each window has ``context`` tokens. The first ``overlap`` are shared with the previous window and serve
    only as attention context.
    """

    width: int = 16
    hidden: int = 16
    context: int = 16
    overlap: int = 4
    batch_windows: int = 256
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context or self.width % 2:
            raise ValueError(
                "the overlap must be shorter than the context, and the width even"
            )

    def windows(
        self, token_ids: np.ndarray, lengths: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into sliding windows and return their inputs, targets and text indices.

        Each token is a target exactly once, and no window spans two texts.
        """
        stride = self.context - self.overlap
        window_counts = -(-lengths // stride)
        offsets = lengths_to_offsets(self.overlap + 1 + window_counts * stride)
        padded = np.full(offsets[-1], NO_TARGET, np.int32)
        for offset, text_tokens in zip(
            offsets + self.overlap + 1, np.split(token_ids, np.cumsum(lengths[:-1]))
        ):
            padded[offset : offset + len(text_tokens)] = text_tokens
        text_indices = get_parent_indices(window_counts)
        rows = sliding_window_view(padded, self.context + 1)[
            offsets[text_indices] + stride * concat_ranges(0, window_counts)
        ]
        return (
            np.where(rows[:, :-1] == NO_TARGET, start, rows[:, :-1]),
            rows[:, self.overlap + 1 :].copy(),
            text_indices,
        )


class Network:
    """Attention model whose parameters are row views of one ``weights`` matrix, for easy serialization and averaging."""

    def __init__(self, shape: Architecture, weights: np.ndarray, n_embeddings: int):
        self.shape, self.weights = shape, weights
        sizes = [
            shape.context,
            shape.width,
            shape.width,
            shape.hidden,
            shape.hidden,
            n_embeddings,
        ]
        self.n_dense = sum(sizes[:-1])
        views = (
            weights[start:stop]
            for start, stop in pairwise([0, *accumulate(sizes), None])
        )
        # With a single head, only the product of the query and key projections matters, so ``query`` stores it.
        (
            self.positions,
            self.query,
            self.value,
            self.expand,
            self.contract,
            self.embeddings,
            self.nodes,
        ) = views
        # The (target, position) pairs allowed by the causal mask, and an indicator matrix to sum them per target.
        self._pairs = np.flatnonzero(np.tri(shape.context)[shape.overlap :])
        self._pair_targets = self._pairs // shape.context
        self._pair_sums = np.eye(shape.context - shape.overlap, dtype=weights.dtype)[
            :, self._pair_targets
        ]

    def __reduce__(self) -> tuple:
        return Network, (self.shape, self.weights, len(self.embeddings))

    @classmethod
    def untrained(cls, shape: Architecture, vocab_size: int) -> "Network":
        """Create a randomly initialized network.

        Tree node vectors start at zero, so initial predictions depend only on the Huffman tree's weights.
        """
        n_rows = shape.context + 2 * shape.width + 2 * shape.hidden + 2 * vocab_size - 1
        weights = (
            np.random.default_rng(shape.seed).standard_normal(
                (n_rows, shape.width), np.float32
            )
            * 0.1
        )
        network = cls(shape, weights, vocab_size)
        network.nodes[:] = 0
        return network

    def forward(
        self, inputs: np.ndarray, out: np.ndarray | None = None
    ) -> tuple[np.ndarray, tuple]:
        """Return one hidden state per target in a batch of windows, plus the activations :meth:`gradient` needs."""
        embedded = self.embeddings.take(inputs, axis=0)
        embedded += self.positions
        query_inputs = (
            embedded[:, self.shape.overlap :].copy().reshape(-1, self.shape.width)
        )
        queries = (query_inputs @ self.query).reshape(
            len(embedded), -1, self.shape.width
        )
        attention = self._causal_softmax(queries @ embedded.swapaxes(1, 2))
        attended = (attention @ embedded).reshape(query_inputs.shape)
        ffn_input = _matmul(attended, self.value, plus=query_inputs)
        # Compute the transpose, since BLAS fills a few long rows faster than many short ones.
        ffn_hidden = self.expand @ ffn_input.T
        ffn_hidden.clip(0, np.inf, out=ffn_hidden)
        states = _matmul(ffn_hidden.T, self.contract, plus=ffn_input, out=out)
        return states, (
            embedded,
            query_inputs,
            queries,
            attention,
            attended,
            ffn_input,
            ffn_hidden,
        )

    def gradient(
        self,
        inputs: np.ndarray,
        nodes: np.ndarray,
        signs: np.ndarray,
        log_odds: np.ndarray,
        sample_weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the loss gradient for one tree decision per target, weighted by ``sample_weights``.

        The result has the same shape as ``weights``.
        """
        states, (
            embedded,
            query_inputs,
            queries,
            attention,
            attended,
            ffn_input,
            ffn_hidden,
        ) = self.forward(inputs)
        grads = np.zeros_like(self.weights)
        d_states = self.nodes.take(nodes, axis=0)
        margins = np.einsum("ij,ij->i", states, d_states) * signs + log_odds
        d_node_logits = _repeat_along_rows(
            -sample_weights * signs / (1 + np.exp(margins.clip(-MAX_LOGIT, MAX_LOGIT))),
            states,
        )
        d_states *= d_node_logits
        states *= d_node_logits
        _scatter_add_rows(grads[self.n_dense + len(self.embeddings) :], nodes, states)

        # Reuse arrays that are no longer needed as output buffers, since they are still in the CPU cache.
        d_contract = _sum_outer_products(ffn_hidden.T, d_states)
        relu_mask = ffn_hidden > 0
        d_ffn_hidden = np.matmul(self.contract, d_states.T, out=ffn_hidden)
        d_ffn_hidden *= relu_mask
        d_expand = _sum_outer_products(d_ffn_hidden.T, ffn_input)
        d_ffn_input = _matmul(d_ffn_hidden.T, self.expand, plus=d_states, out=ffn_input)
        d_value = _sum_outer_products(attended, d_ffn_input)
        d_attended = np.matmul(d_ffn_input, self.value.T, out=attended).reshape(
            queries.shape
        )
        d_logits = d_attended @ embedded.swapaxes(1, 2)
        d_logits -= _repeat_along_rows(_row_sums(d_logits * attention), d_logits)
        d_logits *= attention
        d_queries = np.matmul(
            d_logits, embedded, out=d_states.reshape(queries.shape)
        ).reshape(query_inputs.shape)
        d_query = _sum_outer_products(query_inputs, d_queries)
        d_query_inputs = _matmul(
            d_queries, self.query.T, plus=d_ffn_input, out=query_inputs
        )
        d_embedded = attention.swapaxes(1, 2) @ d_attended
        d_embedded += np.matmul(d_logits.swapaxes(1, 2), queries, out=embedded)
        d_embedded[:, self.shape.overlap :] += d_query_inputs.reshape(queries.shape)

        np.concatenate(
            [d_embedded.sum(axis=0), d_query, d_value, d_expand, d_contract],
            out=grads[: self.n_dense],
        )
        _scatter_add_rows(grads[self.n_dense :], inputs.ravel(), d_embedded)
        return grads

    def train(
        self,
        tree: HuffmanTree,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        seed: int,
        passes: int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train with Adam for ``passes`` epochs and return the affected row indices of ``weights`` and their deltas.

        For each target, one decision is sampled from its tree path and weighted by the path length,
        giving an unbiased estimate of the full path's gradient.
        """
        vocab_size = len(self.embeddings)
        rng = np.random.default_rng(seed)
        used_ids, id_lookup = _unique_with_lookup(token_ids, vocab_size)
        inputs, targets, _ = self.shape.windows(
            id_lookup.take(token_ids), lengths, start=id_lookup[-1]
        )
        # Copy these tokens' paths out of the tree for better memory locality.
        depths = np.diff(tree.offsets)[used_ids]
        paths = concat_ranges(tree.offsets[used_ids], depths)
        path_starts = lengths_to_offsets(depths)[:-1]
        used_nodes, node_lookup = _unique_with_lookup(tree.nodes[paths], vocab_size)
        decisions = (
            node_lookup[tree.nodes[paths]],
            tree.signs[paths].astype(np.float32),
            tree.odds[paths],
        )
        rows = np.concatenate(
            [
                np.arange(self.n_dense),
                self.n_dense + used_ids,
                self.n_dense + vocab_size + used_nodes,
            ]
        )
        local_model = Network(self.shape, self.weights[rows], len(used_ids))

        batch_size = self.shape.batch_windows
        order = np.concatenate([rng.permutation(len(inputs)) for _ in range(passes)])
        optimizer = _Adam(
            local_model.weights,
            self.shape.learning_rate,
            math.ceil(len(order) / batch_size),
        )
        _warm_up_blas_buffers()
        for block in _iter_slices(len(order), batch_size * SAMPLED_BATCHES):
            # Padding (-1) indexes the last token ID but gets a sample weight of zero.
            windows, block_targets = (
                array.take(order[block], axis=0).astype(np.intp)
                for array in (inputs, targets)
            )
            depth = depths.take(block_targets)
            sampled_indices = path_starts.take(block_targets) + (
                rng.random(block_targets.shape) * depth
            ).astype(np.intp)
            samples = [
                *(array.take(sampled_indices) for array in decisions),
                (depth * (block_targets != NO_TARGET)).astype(np.float32),
            ]
            for batch in _iter_slices(len(windows), batch_size):
                optimizer.descend(
                    local_model.gradient(
                        windows[batch], *(array[batch].ravel() for array in samples)
                    )
                )
        return rows, local_model.weights - self.weights[rows]

    def score(
        self, tree: HuffmanTree, token_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each text."""
        inputs, targets, text_indices = self.shape.windows(
            token_ids, lengths, start=len(self.embeddings) - 1
        )
        stride = targets.shape[1]
        losses = np.zeros(len(lengths))
        block_size = min(math.ceil(STATE_BATCH_SIZE / stride), len(inputs))
        states = np.empty((block_size * stride, self.shape.width), self.weights.dtype)
        _warm_up_blas_buffers()
        for block in _iter_slices(len(inputs), block_size):
            windows = inputs[block].astype(np.intp)
            for batch in _iter_slices(len(windows), WINDOW_BATCH_SIZE):
                self.forward(
                    windows[batch],
                    out=states[batch.start * stride : batch.stop * stride],
                )
            target_losses = self._losses(tree, states, targets[block].ravel())
            losses += np.bincount(
                text_indices[block],
                target_losses.reshape(-1, stride) @ np.ones(stride),
                len(lengths),
            )
        return -losses / np.log(10)

    def _causal_softmax(self, logits: np.ndarray) -> np.ndarray:
        """Convert logits to attention weights in place, skipping the exponential for masked positions."""
        flat_logits = logits.reshape(len(logits), -1).T
        probs = flat_logits[self._pairs]
        np.exp(probs.clip(-MAX_LOGIT, MAX_LOGIT, out=probs), out=probs)
        probs /= (self._pair_sums @ probs).take(self._pair_targets, axis=0)
        logits.fill(0)
        flat_logits[self._pairs] = probs
        return logits

    def _losses(
        self, tree: HuffmanTree, states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's negative log-likelihood. Identical targets share a tree path and matrix product."""
        losses = np.zeros(len(targets), self.weights.dtype)
        for positions, paths in _iter_tiles_by_target(targets, tree):
            node_vectors = self.nodes.take(tree.nodes.take(paths), axis=0)
            node_vectors *= _repeat_along_rows(
                -tree.signs.take(paths).astype(node_vectors.dtype), node_vectors
            )
            neg_margins = node_vectors @ states.take(positions, axis=0).swapaxes(1, 2)
            neg_margins -= _repeat_along_rows(tree.odds.take(paths), neg_margins)
            losses[positions.ravel()] = np.einsum(
                "tds->ts", _softplus(neg_margins)
            ).ravel()
        return losses


class _Adam:
    """In-place Adam (Kingma and Ba, 2015). The learning rate decays to zero over the second half of training."""

    def __init__(self, weights: np.ndarray, learning_rate: float, n_steps: int):
        self.weights = weights
        self.rate = learning_rate
        self.n_steps = n_steps
        self.step = 0
        self.sums = np.zeros_like(weights)
        self.squares = np.zeros_like(weights)

    def descend(self, grads: np.ndarray) -> None:
        """Apply one optimizer step, overwriting ``grads`` as scratch space."""
        lr_factor = min(1.0, 2 * (1 - self.step / self.n_steps))
        self.step += 1
        bias_correction1, bias_correction2 = (
            (1 - decay**self.step) / (1 - decay) for decay in (MEAN_DECAY, SQUARE_DECAY)
        )
        # The epsilon terms prevent division by zero and keep inactive rows from decaying into slow subnormal floats.
        grads += 1e-12
        self.sums *= MEAN_DECAY
        self.sums += grads
        self.squares *= SQUARE_DECAY
        self.squares += np.square(grads, out=grads)
        self.squares += 1e-4
        np.divide(self.sums, np.sqrt(self.squares, out=grads), out=grads)
        grads *= self.rate * lr_factor * math.sqrt(bias_correction2) / bias_correction1
        self.weights -= grads


def _iter_tiles_by_target(
    targets: np.ndarray, tree: HuffmanTree
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of tiles (rows of positions with the same target) and each tile's tree path indices.

    A token's last tile is padded by repeating a position. Rarer tokens get smaller tiles to limit padding.
    """
    keys = (targets - NO_TARGET).astype(np.min_scalar_type(len(tree.offsets)))
    order = np.argsort(keys, kind="stable")
    offsets = np.cumsum(np.bincount(keys))
    token_ids = np.flatnonzero(np.diff(offsets))
    depths = np.diff(tree.offsets)[token_ids]
    for depth in np.unique(depths):
        ids_at_depth = token_ids[depths == depth]
        counts = offsets[ids_at_depth + 1] - offsets[ids_at_depth]
        tile_size = 4 * math.isqrt(int(counts.mean()))
        n_tiles = -(-counts // tile_size)
        tile_targets = ids_at_depth.repeat(n_tiles)[:, None]
        tile_starts = (
            offsets[tile_targets] + tile_size * concat_ranges(0, n_tiles)[:, None]
        )
        last_indices = offsets[tile_targets + 1] - 1
        for batch in _iter_slices(
            len(tile_targets), math.ceil(DECISION_BATCH_SIZE / (tile_size * depth))
        ):
            positions = order.take(
                np.minimum(
                    tile_starts[batch] + np.arange(tile_size), last_indices[batch]
                )
            )
            yield positions, tree.offsets[tile_targets[batch]] + np.arange(depth)


def _softplus(values: np.ndarray) -> np.ndarray:
    """Compute log(1 + exp(values)), in place unless that could overflow."""
    if values.max() > MAX_LOGIT:
        return np.logaddexp(0, values)
    np.exp(values, out=values)
    values += 1
    return np.log(values, out=values)


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def _warm_up_blas_buffers() -> None:
    """Run one large matrix product to warm up the BLAS buffers.

    BLAS prefetches past the buffer region a small product uses, which is slow until a larger one has touched it.
    """
    matrix = np.ones((MATMUL_BLOCK_ROWS, MATMUL_BLOCK_ROWS), np.float32)
    np.matmul(matrix, matrix)


def _split_row_blocks(values: np.ndarray) -> np.ndarray:
    """Split rows into equal-sized blocks, which BLAS multiplies faster than one tall-and-skinny matrix."""
    return values.reshape(
        -1,
        math.gcd(values.size // values.shape[-1], MATMUL_BLOCK_ROWS),
        values.shape[-1],
    )


def _matmul(
    values: np.ndarray,
    matrix: np.ndarray,
    plus: np.ndarray,
    out: np.ndarray | None = None,
) -> np.ndarray:
    product = np.matmul(values, matrix, out=out)
    return np.add(product, plus, out=product)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis. Two rows of ones force a matrix-matrix product, which accumulates in order."""
    return (
        np.ones((2, values.shape[-1]), values.dtype)
        @ values.reshape(-1, values.shape[-1]).T
    )[0]


def _repeat_along_rows(values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Repeat one value per row to match the shape of ``like``. Faster than broadcasting for short rows."""
    return values.repeat(like.shape[-1]).reshape(like.shape)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of corresponding rows."""
    return (_split_row_blocks(left).swapaxes(1, 2) @ _split_row_blocks(right)).sum(
        axis=0
    )


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to ``table`` in place at ``row_indices``, which may contain duplicates.

    Viewing pairs of floats as complex numbers halves the number of indexed additions.
    """
    complex_dtype = np.result_type(table, np.complex64)
    n_pairs = table.shape[1] // 2
    flat_table = table.view(complex_dtype).reshape(-1)
    updates = values.view(complex_dtype).reshape(-1, n_pairs)
    row_offsets = row_indices * n_pairs
    for pair_index in range(n_pairs):
        np.add.at(flat_table[pair_index:], row_offsets, updates[:, pair_index])


def _unique_with_lookup(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and a lookup table from each value to its index among them."""
    is_present = np.zeros(upper_bound, bool)
    is_present[values] = True
    return np.flatnonzero(is_present), np.cumsum(is_present) - 1

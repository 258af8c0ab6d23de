"""A single-layer causal self-attention network and its training step, in NumPy. Runs on the executors.

For token ``x[i]`` in a window, attending to tokens ``x[j]`` up to and including itself::

    attention[i, j] = softmax over j <= i of (embed[x[i]] @ query @ embed[x[j]] + by_distance[i - j])
    classes[i]      = softmax(embed[x[i]] @ direct + (attention[i] @ embed[x]) @ value + bias)
    P(next token)   = classes[i] @ emissions[next token]

With a single head, the query and key projections fuse into one matrix, ``query``, and the value and output projections
into ``value``. The output is factored through latent classes: each column of ``emissions`` is a distribution over the
vocabulary. The result is exactly normalised, while the per-token cost scales only with the number of classes.

Emissions are learned by online expectation maximisation (Liang and Klein, 2009) from ``usage``, the recent expected
counts per token id and class. All other weights are learned by gradient ascent. Updates are sparse: a step touches only
the ids in its batch, regardless of vocabulary size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratecast.llm.batches import lengths_to_offsets, concat_ranges

TOKENS_PER_BATCH = 4096
# Decay rates for the moving averages of the gradient and the squared gradient.
MOMENTUM, SQUARES_MOMENTUM = 0.8, 0.98
# Up to this magnitude, exponentials and their products stay finite, so softmax can skip subtracting the row maximum.
MAX_SAFE_LOGIT = 30
# Learning rate multiplier for embeddings, which are updated only when their id occurs.
EMBEDDING_LR_SCALE = 4
# Fraction of each id's initial usage assigned to a single class, so that the classes separate the frequent ids.
HOME_SHARE = 0.3
# Fraction of each class's probability mass spread uniformly, so that no id has zero probability.
EVEN_SHARE = 1e-3


class _CausalMask(NamedTuple):
    """Causal attention mask. ``added`` is the additive logit bias, which is ``-inf`` for future tokens.

    ``exp(-inf)`` is slow, so ``floor`` clamps only the masked logits to 0 and ``factors`` zeroes them after the exp.
    """

    added: np.ndarray
    floor: np.ndarray
    factors: np.ndarray


class _ForwardPass(NamedTuple):
    """The ``probability`` of each scored token, plus the intermediate activations needed for backpropagation."""

    inputs: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    classes: np.ndarray
    joint: np.ndarray
    total: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Network architecture. Weights and optimizer state share one flat *state* array that can be summed and serialized.

    Texts are passed as ``tokens`` (ids from 0 to ``n_ids - 1``) and ``offsets``. The last id is the end-of-text token,
    which also serves as left padding. Scoring slides a ``window`` forward by ``stride`` tokens at a time.
    """

    n_ids: int
    width: int = 16
    n_classes: int = 32
    window: int = 16
    stride: int = 12

    def __post_init__(self):
        if not 0 < self.stride <= self.window or self.width % 2 or self.n_classes % 2:
            raise ValueError(
                "the stride must be from 1 to the window, and the width and the classes even"
            )

    def first_state(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize random weights and a usage table that sums to 1 and splits each id's count unevenly by class."""
        rng = np.random.default_rng(seed)
        state = np.zeros(sum(map(math.prod, self._state_shapes.values())), np.float32)
        params = self.parts(state)
        for weights in (params.embed, params.dense):
            weights[:] = (
                rng.standard_normal(weights.shape, np.float32) / self.width**0.5
            )
        params.by_distance[:] = -np.log1p(np.arange(self.window))
        class_probs = rng.random(params.usage.shape, np.float32)
        class_probs *= (1 - HOME_SHARE) / class_probs.sum(axis=1, keepdims=True)
        class_probs[
            np.argsort(-counts, kind="stable"), np.arange(self.n_ids) % self.n_classes
        ] += HOME_SHARE
        params.usage[:] = class_probs * (counts / counts.sum())[:, None]
        return state

    def parts(self, state: np.ndarray) -> SimpleNamespace:
        """Return named views into the flat state array. ``dense`` holds all weights not indexed by token id."""
        views = _split_into_views(state, self._state_shapes)
        return SimpleNamespace(
            **views, **_split_into_views(views["dense"], self._dense_shapes)
        )

    def log_probabilities(
        self, state: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token.

        Windows overlap and each scores only its last ``stride`` tokens, so every token is scored exactly once and
        only the first token of a text has no context.
        """
        params, (ids, tokens) = self.parts(state), self.renumber(tokens)
        # Accumulate in float64; in float32 the many rare ids would be lost to rounding.
        tables = build_lookup_tables(
            params, ids, params.usage.sum(axis=0, dtype=np.float64).astype(state.dtype)
        )
        windows, is_valid = self.windows(
            tokens, offsets, self.stride, start=len(ids) - 1
        )
        batches = np.array_split(
            windows, math.ceil(len(windows) / max(TOKENS_PER_BATCH // self.window, 1))
        )
        mask = self._mask(tables, self.stride)
        batch_probs = [
            self._forward(tables, batch, mask).probability for batch in batches
        ]
        return np.log(np.concatenate(batch_probs)[is_valid.ravel()])

    def gradient(
        self, tables: SimpleNamespace, windows: np.ndarray, is_valid: np.ndarray
    ) -> SimpleNamespace:
        """Compute the log-likelihood gradient and expected class counts (``usage``) over the non-padding tokens."""
        forward = self._forward(tables, windows, self._mask(tables, self.window))
        valid = is_valid.ravel()
        inputs = forward.inputs
        attention = forward.attention
        shape = forward.inputs.shape
        dense, embed, usage = map(
            np.zeros_like, (tables.dense, tables.embed, tables.emissions)
        )
        grads = SimpleNamespace(
            dense=dense,
            embed=embed,
            usage=usage,
            **_split_into_views(dense, self._dense_shapes),
        )

        x = inputs.reshape(-1, self.width)
        posterior = forward.joint
        d_logits = forward.classes
        posterior *= (valid / (forward.probability * forward.total))[:, None]
        _scatter_add_rows(usage, windows[:, 1:], posterior)
        d_logits *= (valid / -forward.total)[:, None]
        d_logits += posterior
        grads.bias[:], grads.direct[:], grads.value[:] = (
            _column_sums(d_logits),
            x.T @ d_logits,
            forward.mixed.T @ d_logits,
        )

        d_mixed = (d_logits @ tables.value.T).reshape(shape)
        d_scores = d_mixed @ inputs.mT
        d_scores -= _row_sums(d_mixed * forward.mixed.reshape(shape))[..., None]
        d_scores *= attention
        d_pair_bias = _column_sums(d_scores.reshape(len(d_scores), -1))
        grads.by_distance[:] = np.bincount(
            np.abs(self._distances(self.window)).ravel(), d_pair_bias
        )
        d_queries = (d_scores @ inputs).reshape(-1, self.width)
        grads.query[:] = x.T @ d_queries
        d_inputs = attention.mT @ d_mixed
        d_inputs += d_scores.mT @ forward.queries
        d_inputs += (d_logits @ tables.direct.T).reshape(shape)
        d_inputs += (d_queries @ tables.query.T).reshape(shape)
        _scatter_add_rows(embed, windows[:, :-1], d_inputs)
        return grads

    def renumber(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ids, always including end-of-text, and each token's index into them."""
        tokens = tokens.astype(np.intp)
        present = np.zeros(self.n_ids, bool)
        id_to_index = np.empty(self.n_ids, np.intp)
        present[tokens] = present[-1] = True
        ids = np.flatnonzero(present)
        id_to_index[ids] = np.arange(len(ids))
        return ids, id_to_index.take(tokens)

    def windows(
        self, tokens: np.ndarray, offsets: np.ndarray, stride: int, start: int
    ) -> tuple[np.ndarray, ...]:
        """Split each text into rows of ``window + 1`` tokens, padded with ``start``.

        Also returns a mask of which of the last ``stride`` tokens in each row are not padding.
        """
        lengths = np.diff(offsets)
        left_pad = self.window + 1 - stride
        n_windows = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(left_pad + n_windows * stride)
        pad_sizes = np.diff(
            padded_offsets[:-1] + left_pad - offsets[:-1],
            prepend=0,
            append=padded_offsets[-1] - offsets[-1],
        )
        padded = np.insert(tokens, np.repeat(offsets, pad_sizes), start)
        window_starts = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        windows = sliding_window_view(padded, self.window + 1)[
            np.repeat(padded_offsets[:-1], n_windows) + window_starts
        ]
        return (
            windows,
            np.arange(stride)
            < (np.repeat(lengths, n_windows) - window_starts)[:, None],
        )

    def _forward(
        self, tables: SimpleNamespace, windows: np.ndarray, mask: _CausalMask
    ) -> _ForwardPass:
        """Run the forward pass on the last tokens of each window, one token per row of the mask."""
        n_scored = len(mask.added)
        inputs = tables.embed.take(windows[:, :-1], axis=0)
        query_ids = windows[:, -n_scored - 1 : -1].copy()
        queries = tables.queries.take(query_ids, axis=0)
        attention = _masked_exp_inplace(queries @ inputs.mT, mask)
        attention *= 1 / _row_sums(attention)[..., None]
        context = (attention @ inputs).reshape(-1, self.width)

        logits = context @ tables.value
        logits += tables.logits.take(query_ids.ravel(), axis=0)
        exp_logits = _masked_exp_inplace(logits)
        total = _row_sums(exp_logits)
        joint = tables.emissions.take(windows[:, -n_scored:].ravel(), axis=0)
        joint *= exp_logits
        return _ForwardPass(
            inputs,
            queries,
            attention,
            context,
            exp_logits,
            joint,
            total,
            _row_sums(joint) / total,
        )

    def _mask(self, tables: SimpleNamespace, n_scored: int) -> _CausalMask:
        distances = self._distances(n_scored)
        dtype = tables.by_distance.dtype
        is_visible = distances >= 0
        bias = np.where(is_visible, tables.by_distance[distances], -np.inf)
        return _CausalMask(
            bias, np.where(is_visible, dtype.type(-np.inf), 0), is_visible.astype(dtype)
        )

    def _distances(self, n_scored: int) -> np.ndarray:
        """Return query minus key position for the last ``n_scored`` queries. Negative distances get masked out."""
        return np.arange(self.window - n_scored, self.window)[:, None] - np.arange(
            self.window
        )

    @property
    def _dense_shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "query": (self.width, self.width),
            "direct": (self.width, self.n_classes),
            "value": (self.width, self.n_classes),
            "bias": (self.n_classes,),
            "by_distance": (self.window,),
        }

    @property
    def _state_shapes(self) -> dict[str, tuple[int, ...]]:
        dense_shape = (sum(map(math.prod, self._dense_shapes.values())),)
        per_id_sizes = {
            "usage": self.n_classes,
            "embed": self.width,
            "embed_squares": 1,
        }
        shapes = {name: (self.n_ids, size) for name, size in per_id_sizes.items()}
        return shapes | dict.fromkeys(
            ("dense", "dense_means", "dense_squares"), dense_shape
        )


class Optimizer:
    """Updates a state in place, using Adam for the dense weights and a per-row adaptive step size for embeddings."""

    def __init__(self, network: AttentionNetwork, state: np.ndarray):
        self._network = network
        self._parts = network.parts(state)
        self._totals = _column_sums(self._parts.usage)

    def step(
        self,
        windows: np.ndarray,
        is_valid: np.ndarray,
        learning_rate: float,
        token_weight: float,
    ) -> None:
        """Run one training step on a batch of windows. Each valid token adds ``token_weight`` to the usage table."""
        params, (ids, windows) = self._parts, self._network.renumber(windows)
        tables = build_lookup_tables(params, ids, self._totals)
        grads = self._network.gradient(tables, windows, is_valid)
        _set_rows(params.usage, ids, tables.usage + token_weight * grads.usage)
        self._totals += token_weight * _column_sums(grads.usage)

        params.dense_means += (1 - MOMENTUM) * (grads.dense - params.dense_means)
        params.dense_squares[:] = _update_mean_square(
            params.dense_squares, np.square(grads.dense)
        )
        params.dense += (
            learning_rate * params.dense_means / np.sqrt(params.dense_squares)
        )
        mean_sq = _row_sums(np.square(grads.embed))[:, None] / self._network.width
        mean_sq = _update_mean_square(params.embed_squares.take(ids, axis=0), mean_sq)
        _set_rows(params.embed_squares, ids, mean_sq)
        _set_rows(
            params.embed,
            ids,
            tables.embed
            + grads.embed * (EMBEDDING_LR_SCALE * learning_rate / np.sqrt(mean_sq)),
        )


def build_lookup_tables(
    params: SimpleNamespace, ids: np.ndarray, class_totals: np.ndarray
) -> SimpleNamespace:
    """Gather the weight rows for ``ids`` and precompute their queries, logits and emissions.

    ``class_totals`` is each class's usage summed over the full vocabulary.
    """
    embed = params.embed.take(ids, axis=0)
    usage = params.usage.take(ids, axis=0)
    emissions = usage * ((1 - EVEN_SHARE) / class_totals) + EVEN_SHARE / len(
        params.usage
    )
    derived = {
        "queries": embed @ params.query,
        "logits": embed @ params.direct + params.bias,
        "emissions": emissions,
    }
    return SimpleNamespace(**vars(params) | derived | {"embed": embed, "usage": usage})


def _update_mean_square(mean_sq: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
    """Update an exponential moving average that starts at its first value and stays strictly positive."""
    return (
        np.where(mean_sq > 0, SQUARES_MOMENTUM * (mean_sq - grad_sq), 0)
        + grad_sq
        + 1e-8
    )


def _split_into_views(
    flat: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    views, start = {}, 0
    for name, shape in shapes.items():
        views[name] = flat[start : start + math.prod(shape)].reshape(shape)
        start += math.prod(shape)
    return views


def _masked_exp_inplace(
    logits: np.ndarray, mask: _CausalMask | None = None
) -> np.ndarray:
    """Exponentiate the masked ``logits`` in place, up to a per-row factor that cancels in the softmax."""
    is_safe = logits.max() <= MAX_SAFE_LOGIT and logits.min() >= -MAX_SAFE_LOGIT
    if mask is not None:
        logits += mask.added
    if not is_safe:
        logits -= _row_max(logits)[..., None]
    if mask is None:
        return np.exp(logits, out=logits)
    np.exp(np.maximum(logits, mask.floor, out=logits), out=logits)
    return np.multiply(logits, mask.factors, out=logits)


def _set_rows(table: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[row_indices] = values``, copying each row as a single element."""
    row_dtype = np.dtype((np.void, table.shape[1] * table.itemsize))
    table.view(row_dtype).put(
        row_indices, values.astype(table.dtype, copy=False).view(row_dtype)
    )


def _row_max(values: np.ndarray) -> np.ndarray:
    """Compute row maxima by pairwise reduction, because NumPy's ``max`` is slow along a short axis."""
    flat, size = values.ravel(), values.shape[-1]
    while size % 2 == 0:
        flat = np.maximum(flat[::2], flat[1::2])
        size = size // 2
    return (flat if size == 1 else flat.reshape(-1, size).max(axis=1)).reshape(
        values.shape[:-1]
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Compute row sums as a matrix-vector product, because NumPy's ``sum`` is slow along a short axis."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


def _column_sums(values: np.ndarray) -> np.ndarray:
    return np.ones(len(values), values.dtype) @ values


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Apply ``table[row_indices] += values``, accumulating over duplicate indices.

    Viewing each pair of floats as one complex number halves the work.
    """
    complex_dtype = np.result_type(table, 1j)
    n_pairs = table.shape[1] // 2
    flat_indices = (
        np.arange(table.size // 2).reshape(-1, n_pairs).take(row_indices, axis=0)
    )
    np.add.at(
        table.view(complex_dtype).ravel(),
        flat_indices.ravel(),
        values.view(complex_dtype).ravel(),
    )

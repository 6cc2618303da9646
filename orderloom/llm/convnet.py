"""A single-layer CNN classifier for token sequences, based on Kim (2014).

The input at each position is the sum of its token embeddings. Convolution filters of several
widths are followed by max-over-time pooling, ReLU, and a softmax layer that outputs class
probabilities. Token id 0 is padding and always has a zero embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.arrays import lengths_to_offsets, concat_ranges

_POSITIONS_PER_BATCH = 4096

#: Token ids (one row per position), sequence lengths, and class labels.
Minibatch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class ConvNet:
    embeddings: np.ndarray
    #: One row per filter, padded to the maximum width; ``reach`` masks out the padding.
    filters: np.ndarray
    reach: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        embeddings: np.ndarray,
        widths: Sequence[int],
        filters_per_width: int,
        n_classes: int,
        rng: np.random.Generator,
    ) -> ConvNet:
        fan_in = np.repeat(widths, filters_per_width)[:, None] * embeddings.shape[1]
        mask = np.arange(fan_in.max()) < fan_in
        filters = rng.normal(size=mask.shape) * mask / np.sqrt(fan_in)
        output = rng.normal(scale=0.1, size=(len(filters), n_classes))
        params = (
            embeddings,
            filters,
            mask,
            np.zeros(len(filters)),
            output,
            np.zeros(n_classes),
        )
        return cls(*(np.asarray(param, np.float32) for param in params))

    @property
    def width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def probabilities(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per sequence, pooling over all its positions."""
        padded, starts, ends = self._pad(token_ids, lengths)
        pooled = np.full((len(lengths), len(self.filters)), -np.inf, np.float32)
        for batch_start in range(0, ends.max(initial=0), _POSITIONS_PER_BATCH):
            batch_end = min(batch_start + _POSITIONS_PER_BATCH, ends[-1])
            feature_maps = (
                self.filters
                @ self._patches(padded[batch_start : batch_end + self.width - 1]).T
            )
            rows = slice(
                np.searchsorted(ends, batch_start, "right"),
                np.searchsorted(starts, batch_end),
            )
            bounds = np.stack((starts[rows], ends[rows]), axis=1).ravel()
            maxima = np.maximum.reduceat(
                feature_maps,
                np.maximum(bounds[bounds < batch_end] - batch_start, 0),
                axis=1,
            )
            pooled[rows] = np.maximum(pooled[rows], maxima[:, ::2].T)
        return self._classify(pooled)[1]

    def fit(
        self,
        next_batch: Callable[[], Minibatch],
        steps: int,
        rate: float,
        embedding_rate: float,
    ) -> None:
        """Minimize cross-entropy, using Adam for dense parameters and sparse SGD for embeddings."""
        params = self.filters, self.filter_bias, self.output, self.output_bias
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step in range(1, steps + 1):
            lr_decay = 1 - step / (steps + 1)
            dense_grads, active_ids, embedding_grads = self.gradients(*next_batch())
            for param, grad, (first_moment, second_moment) in zip(
                params, dense_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6
                param -= rate * lr_decay * first_moment / (1 - 0.9**step) / scale
            np.subtract.at(
                self.embeddings,
                active_ids,
                embedding_rate * lr_decay * embedding_grads[:, None],
            )
            self.embeddings[0] = 0

    def gradients(
        self, token_ids: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean loss.

        Return the dense parameter gradients, the token ids in the windows selected by max pooling,
        and the embedding gradients for those ids.
        """
        padded, starts, ends = self._pad(token_ids, lengths)
        patches = self._patches(padded)
        feature_maps = self.filters @ patches.T
        max_indices = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in zip(starts, ends)
            ]
        )
        hidden, logit_grads = self._classify(
            feature_maps[np.arange(len(self.filters)), max_indices]
        )
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = (logit_grads @ self.output.T * (hidden > 0)).astype(np.float32)
        filter_grads = (
            np.einsum("sf,sfi->fi", pooled_grads, patches[max_indices]) * self.reach
        )
        active_ids = padded[(max_indices[..., None] + np.arange(self.width)).ravel()]
        embedding_grads = (pooled_grads[..., None] * self.filters).reshape(
            len(active_ids), -1
        )
        is_nonzero = embedding_grads.any(axis=1)
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]
        return dense_grads, active_ids[is_nonzero], embedding_grads[is_nonzero]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _pad(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Pad sequences so no filter spans two of them. Empty sequences get one padding position."""
        spans = np.maximum(lengths, 1)
        offsets = lengths_to_offsets(spans + self.width - 1)
        padded = np.zeros((offsets[-1], token_ids.shape[1]), token_ids.dtype)
        padded[concat_ranges(offsets[:-1], lengths)] = token_ids
        return padded, offsets[:-1], offsets[:-1] + spans

    def _patches(self, token_ids: np.ndarray) -> np.ndarray:
        embedded = self.embeddings.take(token_ids[:, 0], axis=0)
        for column_ids in token_ids.T[1:]:
            embedded += self.embeddings.take(column_ids, axis=0)
        windows = sliding_window_view(embedded.ravel(), self.filters.shape[1])
        return np.ascontiguousarray(windows[:: embedded.shape[1]])

"""A small byte-level convolutional network for text classification.

Each text is split into overlapping fixed-length windows. Bytes are embedded, convolved with filters
of several widths, and max-pooled per window. The features are averaged over the windows and fed to
a softmax, so all parts of a text have equal weight regardless of its length. During training, each
window predicts its text's label independently.

A window can be max-pooled in several segments. The number of maxima that repeat between adjacent
segments is then an additional feature. It is high for any repetitive text, so the network can
detect repetition even when the repeated word was not in the training data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from rallylog.llm.tasks import map_columns

# This byte never occurs in UTF-8, so the network can tell where a short text ends.
_PADDING = 0xFF
_BYTES_PER_PASS = 1 << 14
_BATCH_WINDOWS = 192
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02
# Identical bytes produce identical activations, up to floating-point error.
_MAX_POOL_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ConvNetConfig:
    """Hyperparameters: ``filters`` filters for each of ``widths``, over ``window``-byte windows.

    Each training step drops a ``dropout`` fraction of the filters, so the network learns all useful
    features rather than relying on one. Pooling in several ``parts`` detects repeats up to the
    length of one segment.
    """

    widths: tuple[int, ...]
    filters: int
    window: int
    overlap: int
    embedding: int = 8
    dropout: float = 0.0
    parts: int = 1

    def cover(self, texts: Ragged, max_windows: int | None = None) -> Ragged:
        """Return evenly spaced windows spanning each text, at most ``max_windows`` per text."""
        max_starts = np.maximum(texts.lengths - self.window, 0)
        counts = (-(-max_starts // (self.window - self.overlap)) + 1).clip(
            max=max_windows
        )
        text_idx = np.repeat(np.arange(len(texts)), counts)
        starts = texts.starts[text_idx] + concat_ranges(0, counts) * max_starts[
            text_idx
        ] // (counts[text_idx] - 1).clip(1)
        padded = np.pad(texts.values, (0, self.window))
        windows = sliding_window_view(padded, self.window)[starts]
        windows[np.arange(self.window) >= texts.lengths[text_idx, None]] = _PADDING
        return Ragged(windows, lengths_to_offsets(counts))


class ByteConvNet:
    def __init__(
        self,
        shape: ConvNetConfig,
        classes: list,
        weights: dict[str, np.ndarray] | None = None,
    ):
        """Create a classifier for ``classes``. Untrained, it predicts uniform probabilities."""
        self.shape, self.classes = shape, classes
        # All filters share one matrix. Narrower filters are zero-padded beyond their width.
        fan_in = np.repeat(shape.widths, shape.filters) * shape.embedding
        self._reach = np.arange(fan_in.max())[:, None] < fan_in
        rng = np.random.default_rng(0)
        weights = weights or {
            "embedding": rng.normal(0, 0.3, (256, shape.embedding)),
            "filters": rng.normal(size=self._reach.shape)
            * self._reach
            / np.sqrt(fan_in),
            "head": np.zeros((len(fan_in) + 1, len(classes))),
            "bias": np.zeros(len(classes)),
        }
        self.weights = {
            name: np.array(values, np.float32) for name, values in weights.items()
        }

    @classmethod
    def from_json(cls, text: str) -> ByteConvNet:
        state = json.loads(text)
        return cls(ConvNetConfig(**state["shape"]), state["classes"], state["weights"])

    def to_json(self) -> str:
        weights = {name: values.tolist() for name, values in self.weights.items()}
        return json.dumps(
            {"shape": asdict(self.shape), "classes": self.classes, "weights": weights}
        )

    def fit(
        self, sample_df: DataFrame, max_rows: int, max_windows: int, steps: int
    ) -> ByteConvNet:
        """Train with Adam on ``text`` and ``label`` of the ``max_rows`` rows with lowest ``draw``.

        Executors extract at most ``max_windows`` windows per text, and only those are collected.
        """
        config = self.shape

        def extract_windows(texts: pa.Array) -> pa.Array:
            windows = config.cover(Ragged.of_bytes(texts), max_windows)
            return Ragged(
                windows.values.ravel(), windows.offsets * config.window
            ).to_binary()

        windows_col = map_columns(extract_windows, "binary", "text").alias("windows")
        rows = sample_df.select("draw", "label", windows_col).orderBy(
            "draw", "label", "windows"
        )
        rows = rows.limit(max_rows).toArrow()
        if rows.num_rows:
            data = Ragged.of_bytes(rows["windows"])
            text_windows = Ragged(
                data.values.reshape(-1, config.window), data.offsets // config.window
            )
            labels = np.array(
                [self.classes.index(label) for label in rows["label"].to_pylist()]
            )
            self._train(text_windows, labels, steps)
        return self

    def probabilities(self, text: Column | str) -> Column:
        """Return an array column with the probability of each class."""

        def classify(texts: pa.Array) -> pa.Array:
            probs = self.predict(self.shape.cover(Ragged.of_bytes(texts)))
            return pa.FixedSizeListArray.from_arrays(probs.ravel(), len(self.classes))

        return map_columns(classify, "array<double>", text)

    def predict(self, text_windows: Ragged) -> np.ndarray:
        """Return class probabilities for texts windowed by :meth:`ConvNetConfig.cover`."""
        features = np.concatenate(
            [self._pool(*batch) for batch in self._responses(text_windows.values)]
        )
        totals = np.add.reduceat(features, text_windows.starts, dtype=np.float64)
        return self._softmax(totals / text_windows.lengths[:, None])

    def gradients(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        dropout_scale: np.ndarray | float = 1.0,
    ) -> dict[str, np.ndarray]:
        """Return mean cross-entropy gradients. Only a filter's maximum per window contributes."""
        embedding, filters, head = (
            self.weights[name] for name in ("embedding", "filters", "head")
        )
        pooled = [
            (self._pool(batch, activations), activations.argmax(axis=0))
            for batch, activations in self._responses(windows)
        ]
        features, max_positions = map(np.concatenate, zip(*pooled, strict=True))
        logit_grads = (
            self._softmax(features * dropout_scale) - np.eye(len(self.classes))[labels]
        ) / len(labels)
        pool_grads = (logit_grads @ head.T * dropout_scale)[:, :-1]
        patches = sliding_window_view(windows, max(self.shape.widths), axis=1)
        max_patches = patches[np.arange(len(patches))[:, None], max_positions]
        # Sum the gradients at the maxima by byte value, filter and position within the filter.
        num_taps = max_patches[0].size
        bins = max_patches.reshape(len(max_patches), num_taps) * np.int64(
            num_taps
        ) + np.arange(num_taps)
        tap_grads = np.bincount(
            bins.ravel(), np.repeat(pool_grads, max_patches.shape[2]), 256 * num_taps
        )
        tap_grads = tap_grads.reshape(256, num_taps)
        return {
            "embedding": tap_grads @ filters.T.reshape(num_taps, -1),
            "filters": (tap_grads.T @ embedding).reshape(filters.T.shape).T
            * self._reach,
            "head": (features * dropout_scale).T @ logit_grads,
            "bias": logit_grads.sum(axis=0),
        }

    def _train(self, text_windows: Ragged, labels: np.ndarray, steps: int) -> None:
        rng = np.random.default_rng(0)
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch = rng.integers(len(text_windows), size=_BATCH_WINDOWS)
            windows = text_windows.values[
                text_windows.starts[batch] + rng.integers(text_windows.lengths[batch])
            ]
            keep_mask = (
                rng.random(self.weights["filters"].shape[1]) >= self.shape.dropout
            )
            dropout_scale = np.append(keep_mask / (1 - self.shape.dropout), 1)
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            for name, grad in self.gradients(
                windows, labels[batch], dropout_scale
            ).items():
                first_moments[name] += 0.1 * (grad - first_moments[name])
                second_moments[name] += 0.01 * (grad**2 - second_moments[name])
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
                update = first_moments[name] / (1 - 0.9**step) / denominator
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )

    def _responses(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cache-sized batches with their activations, shaped (position, window, filter)."""
        batch_size = max(_BYTES_PER_PASS // self.shape.window, 1)
        width = max(self.shape.widths)
        for start in range(0, len(windows), batch_size):
            batch = windows[start : start + batch_size]
            embedded = self.weights["embedding"].take(batch, axis=0)
            patches = sliding_window_view(embedded, width, axis=1).transpose(1, 0, 3, 2)
            # Per-position matmuls are small enough to keep BLAS single-threaded, avoiding contention.
            yield batch, patches.reshape(*patches.shape[:2], -1) @ self.weights[
                "filters"
            ]

    def _pool(self, windows: np.ndarray, activations: np.ndarray) -> np.ndarray:
        """Max-pool each filter per window and append the number of repeated maxima."""
        maxima = np.stack(
            [
                segment.max(axis=0)
                for segment in np.array_split(activations, self.shape.parts)
            ]
        )
        repeat_counts = (np.abs(np.diff(maxima, axis=0)) < _MAX_POOL_TOLERANCE).sum(
            axis=(0, 2), dtype=np.float32
        )
        # Ignore repeats in padded windows, since padding repeats regardless of the text.
        return np.column_stack(
            [maxima.max(axis=0), repeat_counts * (windows[:, -1] != _PADDING)]
        )

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights["head"] + self.weights["bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) for reproducible sampling."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)

"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. A window passes through a byte embedding, convolutions
of several widths, max pooling and a softmax over languages (following Kim, 2014). Window
predictions are combined by soft voting, weighted by letter count.

The network is trained on a bounded sample and has a few thousand parameters. Inference is a single
pass with no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from isopleth.llm.frames import spread, with_struct_fields
from isopleth.llm.kernels import arrays
from isopleth.llm.kernels.words import build_word_byte_table
from isopleth.llm.sampling import collect_balanced_sample

UNDETERMINED = "und"

_WINDOW = 96
_EMBEDDING_DIM = 12
_WINDOWS_PER_BATCH = 64
_IS_LETTER_BYTE = np.frombuffer(build_word_byte_table(rb"[a-z\x80-\xFF]"), bool)
_ANY_LETTER = r"\p{L}"


class LanguageNetwork(NamedTuple):
    """A trained network. All filters are zero-padded to the maximum width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit(
    docs: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 12 * 2**20,
    widths: tuple[int, ...] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 1_500,
    seed: int = 0,
) -> LanguageNetwork:
    """Train a ``lang`` classifier on at most ``max_rows`` rows and ``max_bytes`` of ``text``.

    Rows with a null language or no letters are ignored. If no rows remain, the network has no
    languages and always predicts ``und``.
    """
    labelled_df = docs.where(col("text").rlike(_ANY_LETTER)).selectExpr(
        "text", "lang AS label"
    )
    sample = collect_balanced_sample(labelled_df, None, max_rows, max_bytes)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(seed)
    taps = np.arange(max(widths)).repeat(_EMBEDDING_DIM)
    filter_mask = taps[:, None] < np.repeat(widths, filters_per_width)
    initial_params = (
        rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
        rng.normal(0, 0.15, filter_mask.shape) * filter_mask,
        np.zeros(filter_mask.shape[1]),
        rng.normal(0, 0.1, (filter_mask.shape[1], len(languages))),
        np.zeros(len(languages)),
    )
    network = LanguageNetwork(
        languages.tolist(), *(param.astype(np.float32) for param in initial_params)
    )
    if len(languages) > 1:
        _train(
            network, sample["text"].combine_chunks(), labels, filter_mask, steps, rng
        )
    return network


def add_language(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add each text's predicted language as ``lang_pred`` and its vote share as ``lang_score``.

    Texts that are null or have no letters get ``und`` and 0. Ties go to the label that sorts first.
    """
    languages = pa.array([*network.languages, UNDETERMINED])

    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        votes = np.zeros((len(texts), len(languages)))
        if network.languages:
            votes[:, :-1] = _compute_votes(network, texts)
        votes *= has_letter.fill_null(False).to_numpy(zero_copy_only=False)[:, None]
        totals = votes.sum(axis=1)
        return arrays.struct_column(
            lang_pred=languages.take(
                np.where(totals > 0, votes.argmax(axis=1), len(languages) - 1)
            ),
            lang_score=votes.max(axis=1) / np.where(totals > 0, totals, 1),
        )

    predict_udf = arrow_udf(
        predict, "lang_pred string, lang_score double"
    ).asNondeterministic()
    return with_struct_fields(
        spread(docs), predict_udf("text", col("text").rlike(_ANY_LETTER))
    )


def _compute_votes(network: LanguageNetwork, texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // _WINDOW)
    text_ids = arrays.lengths_to_run_ids(window_counts)
    # Shift each text's last window left so that it is also full length.
    starts = offsets[text_ids] + _WINDOW * arrays.ranges(
        np.zeros_like(window_counts), window_counts
    )
    ends = np.minimum(starts + _WINDOW, offsets[text_ids + 1])
    starts = np.maximum(ends - _WINDOW, offsets[text_ids])
    votes = np.zeros((len(texts), len(network.languages)))
    for batch_start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = _extract_windows(data, starts[batch], ends[batch])
        letter_counts = _IS_LETTER_BYTE.take(windows).sum(axis=0)
        np.add.at(
            votes,
            text_ids[batch],
            _forward(network, windows)[0] * letter_counts[:, None],
        )
    return votes


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one window per column, right-padded with spaces and with A-Z lowercased."""
    positions = starts + np.arange(_WINDOW)[:, None]
    windows = np.where(
        positions < ends, data.take(positions, mode="clip"), np.uint8(32)
    )
    return np.frombuffer(windows.tobytes().lower(), np.uint8).reshape(windows.shape)


def _forward(network: LanguageNetwork, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return per-window probabilities and the intermediate values needed for backpropagation."""
    width = len(network.filters) // _EMBEDDING_DIM
    padded = np.full((_WINDOW + width, windows.shape[1]), 32, np.uint8)
    padded[1 : _WINDOW + 1] = windows
    byte_patches = sliding_window_view(padded, width, axis=0)
    patches = network.embedding.take(byte_patches, axis=0).reshape(
        -1, len(network.filters)
    )
    feature_maps = (patches @ network.filters).reshape(*byte_patches.shape[:2], -1)
    pooled = np.maximum(feature_maps.max(axis=0) + network.filter_bias, 0)
    logits = pooled @ network.output + network.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return (
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
        pooled,
        feature_maps,
        byte_patches,
    )


def _compute_gradients(
    network: LanguageNetwork, windows: np.ndarray, labels: np.ndarray
) -> list:
    """Compute mean cross-entropy gradients per parameter. Only max-pooled positions contribute."""
    logit_grads, pooled, feature_maps, byte_patches = _forward(network, windows)
    rows = np.arange(len(labels))
    logit_grads[rows, labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = (logit_grads @ network.output.T) * (pooled > 0)
    argmax_bytes = byte_patches[feature_maps.argmax(axis=0), rows[:, None]]
    patches = network.embedding.take(argmax_bytes, axis=0).reshape(
        *pooled_grads.shape, -1
    )
    flat_indices = argmax_bytes[..., None].astype(
        np.int64
    ) * _EMBEDDING_DIM + np.arange(_EMBEDDING_DIM)
    patch_grads = (pooled_grads[:, :, None] * network.filters.T).ravel()
    return [
        np.bincount(flat_indices.ravel(), patch_grads, network.embedding.size).reshape(
            -1, _EMBEDDING_DIM
        ),
        np.einsum("wf,wfp->pf", pooled_grads, patches),
        pooled_grads.sum(axis=0),
        pooled.T @ logit_grads,
        logit_grads.sum(axis=0),
    ]


def _train(network, texts, labels, filter_mask, steps, rng, learning_rate=0.02) -> None:
    """Train in place with Adam on random windows, truncating some to simulate short texts."""
    data, offsets = arrays.flatten_bytes(texts)
    params = network[1:]
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows = rng.integers(len(labels), size=_WINDOWS_PER_BATCH)
        lengths = np.minimum(rng.integers(8, 3 * _WINDOW // 2, len(rows)), _WINDOW)
        max_starts = np.maximum(offsets[rows + 1] - lengths, offsets[rows])
        starts = rng.integers(offsets[rows], max_starts + 1)
        windows = _extract_windows(
            data, starts, np.minimum(starts + lengths, offsets[rows + 1])
        )
        grads = _compute_gradients(network, windows, labels[rows])
        grads[1] *= filter_mask
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, grads, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)

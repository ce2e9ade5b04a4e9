"""A small byte-level CNN for binary text classification, implemented in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a byte embedding, a 1D
convolution with global max pooling, and a dense layer. The dense activations are mean- and max-pooled
across the chunks, and a logistic output unit produces one probability per text.

The filters' receptive field is too small to detect repeated words, so each byte also has a fixed
*repeat flag* input: whether the 4-gram starting at that byte also occurred shortly before.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 192
OVERLAP_BYTES = 16
FILTER_BYTES = 4

_EMBEDDING_SIZE = 7
_INPUT_CHANNELS = _EMBEDDING_SIZE + 1
_REPEAT_WINDOW_BYTES = 24
_NUM_FILTERS = 32
_HIDDEN_UNITS = 16
# This byte never occurs in valid UTF-8, so it is safe for padding short texts.
_PADDING = b"\xff"
_CHUNKS_IN_CACHE = 24
_TRAIN_BATCH_SIZE = 24
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.01


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _ForwardPass(NamedTuple):
    """The intermediate values and outputs of a forward pass, in layer order."""

    symbols: np.ndarray
    chunk_counts: np.ndarray
    strongest_at: np.ndarray
    responses: np.ndarray
    units: np.ndarray
    summary: np.ndarray
    probabilities: np.ndarray


def init_network(seed: int = 0) -> Network:
    """Initialise random weights and a zero output layer, so every text starts with probability 0.5."""
    rng = np.random.default_rng(seed)
    filter_size = FILTER_BYTES * _INPUT_CHANNELS
    layers = (
        rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        rng.normal(0, filter_size**-0.5, (_NUM_FILTERS, filter_size)),
        np.full(_NUM_FILTERS, -0.5),
        rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(2 * _HIDDEN_UNITS),
        np.zeros(1),
    )
    return Network(*[layer.astype(np.float32) for layer in layers])


def probabilities(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Predict the probability of label 1 for each full text. Requires at least one text."""
    return _forward(network, texts).probabilities


def train(
    texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int = 0
) -> Network:
    """Minimise the log loss with AdamW over random mini-batches, decaying the learning rate to zero."""
    network = init_network(seed)
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network] for _ in range(2)
    )
    for step in range(1, steps + 1) if texts else ():
        batch = rng.integers(len(texts), size=_TRAIN_BATCH_SIZE)
        gradients = compute_gradients(
            network, [texts[i] for i in batch], np.array([labels[i] for i in batch])
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for layer, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            layer -= learning_rate * (update + _WEIGHT_DECAY * layer)
    return network


def compute_gradients(
    network: Network, texts: Sequence[bytes], labels: np.ndarray
) -> Network:
    """Backpropagate the mean log loss. Gradients flow only through the windows selected by max pooling."""
    forward = _forward(network, texts)
    text_idx = np.repeat(np.arange(len(texts)), forward.chunk_counts)
    d_logit = (forward.probabilities - labels) / len(texts)
    d_mean, d_max = np.hsplit(np.outer(d_logit, network.output), 2)
    is_max = forward.units == forward.summary[text_idx, _HIDDEN_UNITS:]
    tie_counts = np.add.reduceat(
        is_max, np.cumsum(forward.chunk_counts) - forward.chunk_counts, dtype=np.int64
    )
    d_hidden = (d_mean / forward.chunk_counts[:, None])[text_idx] + (
        d_max / tie_counts
    )[text_idx] * is_max
    d_hidden *= 1 - forward.units**2
    d_conv = d_hidden @ network.hidden.T * (forward.responses > 0)

    positions = forward.strongest_at[:, :, None] + np.arange(FILTER_BYTES)
    window_symbols = np.take_along_axis(
        forward.symbols, positions.reshape(len(positions), -1), axis=1
    )
    n_taps = _NUM_FILTERS * FILTER_BYTES
    embeddings = _build_embedding_table(network)
    flat_idx = (np.arange(n_taps) * len(embeddings) + window_symbols).ravel()
    d_by_symbol = np.bincount(
        flat_idx, d_conv.repeat(FILTER_BYTES), n_taps * len(embeddings)
    )
    d_by_symbol = d_by_symbol.reshape(_NUM_FILTERS, FILTER_BYTES, len(embeddings))
    d_embed = (
        d_by_symbol.transpose(0, 2, 1)
        @ network.filters.reshape(_NUM_FILTERS, -1, _INPUT_CHANNELS)
    ).sum(axis=0)
    return Network(
        embedding=d_embed.reshape(2, 256, _INPUT_CHANNELS).sum(axis=0)[
            :, :_EMBEDDING_SIZE
        ],
        filters=(d_by_symbol @ embeddings).reshape(network.filters.shape),
        filter_bias=d_conv.sum(axis=0),
        hidden=forward.responses.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=forward.summary.T @ d_logit,
        output_bias=d_logit.sum(keepdims=True),
    )


def _forward(network: Network, texts: Sequence[bytes]) -> _ForwardPass:
    chunks, counts = _chunk_texts(texts)
    symbols = _encode_symbols(chunks)
    embeddings = _build_embedding_table(network)
    batches = np.split(symbols, range(_CHUNKS_IN_CACHE, len(symbols), _CHUNKS_IN_CACHE))
    batch_outputs = [
        _conv_max_pool(network.filters, embeddings.take(batch, axis=0))
        for batch in batches
    ]
    max_values, max_positions = map(np.concatenate, zip(*batch_outputs))
    activations = np.maximum(max_values + network.filter_bias, 0)
    hidden = np.tanh(activations @ network.hidden + network.hidden_bias)
    offsets = np.cumsum(counts) - counts
    pooled = np.hstack(
        [
            np.add.reduceat(hidden, offsets) / counts[:, None],
            np.maximum.reduceat(hidden, offsets),
        ]
    )
    logits = pooled @ network.output + network.output_bias
    return _ForwardPass(
        symbols,
        counts,
        max_positions,
        activations,
        hidden,
        pooled,
        0.5 + 0.5 * np.tanh(logits / 2),
    )


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per chunk and the chunk count per text. Each text's last chunk is aligned to its end."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    lengths = np.array([len(text) for text in padded])
    stride = CHUNK_BYTES - OVERLAP_BYTES
    counts = 1 - (CHUNK_BYTES - lengths) // stride
    chunk_idx = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ends = np.cumsum(lengths)
    starts = np.minimum(
        np.repeat(ends - lengths, counts) + chunk_idx * stride,
        np.repeat(ends - CHUNK_BYTES, counts),
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        counts,
    )


def _encode_symbols(chunks: np.ndarray) -> np.ndarray:
    """Encode each byte as its value, plus 256 if it starts a 4-gram seen recently in the same chunk."""
    by_position = chunks.T.astype(np.uint32, order="C")
    ngrams = (
        by_position[:-3] << 24
        | by_position[1:-2] << 16
        | by_position[2:-1] << 8
        | by_position[3:]
    )
    is_repeat = np.zeros(by_position.shape, bool)
    for distance in range(1, _REPEAT_WINDOW_BYTES + 1):
        is_repeat[distance:-3] |= ngrams[distance:] == ngrams[:-distance]
    return chunks + np.uint16(256) * (is_repeat.T & (chunks != _PADDING[0]))


def _build_embedding_table(network: Network) -> np.ndarray:
    """Build the input vector (byte embedding and repeat flag) for each of the 512 symbols."""
    return np.column_stack([np.tile(network.embedding, (2, 1)), np.arange(512) >= 256])


def _conv_max_pool(
    filters: np.ndarray, embedded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convolve each embedded chunk and return every filter's maximum output and its position."""
    n_positions = CHUNK_BYTES - FILTER_BYTES + 1
    shifted = sliding_window_view(
        embedded.transpose(0, 2, 1).copy(), n_positions, axis=2
    )
    windows = shifted.transpose(0, 2, 1, 3).reshape(len(embedded), -1, n_positions)
    # Use one small matmul per chunk: a large one would start BLAS threads that compete with Spark for cores.
    feature_maps = filters @ windows
    max_positions = feature_maps.argmax(axis=2)
    return (
        np.take_along_axis(feature_maps, max_positions[:, :, None], axis=2)[:, :, 0],
        max_positions,
    )

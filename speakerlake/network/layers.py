"""Forward and backward passes for a JSON-defined network.

Computation runs on the device that holds the arrays. With weights and waveforms on a GPU, only the
loss is copied back to the host.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from speakerlake.functions.vectors import softmax

SAMPLE_RATE = 500

# Added to a waveform's power before RMS normalization to avoid dividing by zero.
SILENCE_EPSILON = 1e-7

_PCM_FULL_SCALE = 1 << 15

# Maps each activation name to (function, derivative).
_ACTIVATIONS = {
    "log_power": (lambda z: np.log1p(z * z), lambda z: 2 * z / (1 + z * z)),
    "tanh": (np.tanh, lambda z: 1 - np.tanh(z) ** 2),
}


def iter_waveform_batches(
    pcm: pa.Array,
    sample_rate: int,
    channels: int,
    target_rate: int = SAMPLE_RATE,
    batch_size: int = 64,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into `pcm` and their waveforms, in batches of at most `batch_size`.

    Waveforms are batched by equal length because padding would change a network's output. Audio is
    downsampled by averaging the frames that each output sample spans.
    """
    if sample_rate < target_rate:
        raise ValueError(
            f"The network needs audio of {target_rate} Hz or more, not {sample_rate} Hz."
        )
    lengths = pc.binary_length(pcm).to_numpy()
    order = np.argsort(lengths, kind="stable")
    for length_group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for indices in np.split(
            length_group, range(batch_size, len(length_group), batch_size)
        ):
            samples = np.frombuffer(b"".join(pcm.take(indices).to_pylist()), "<i2")
            frames = samples.reshape(len(indices), -1, channels).sum(axis=2)
            bounds = (
                np.arange(frames.shape[1] * target_rate // sample_rate + 1)
                * sample_rate
                // target_rate
            )
            sums = np.diff(np.pad(frames.cumsum(axis=1), [(0, 0), (1, 0)])[:, bounds])
            yield indices, sums / (np.diff(bounds) * channels * _PCM_FULL_SCALE)


@dataclass(frozen=True)
class Network:
    """A 1D convolutional network with a linear classification head.

    `arrays` holds the weights and bias of each layer in order, followed by those of the head.
    """

    kinds: list[tuple[int, str]]
    arrays: list[np.ndarray]

    @classmethod
    def from_document(cls, document: dict) -> "Network":
        layers = [*document["layers"], document["head"]]
        arrays = [
            np.array(layer[name], float)
            for layer in layers
            for name in ("weights", "bias")
        ]
        return cls(
            [(layer["stride"], layer["activation"]) for layer in layers[:-1]], arrays
        )

    def document(self) -> dict:
        params = zip(self.arrays[::2], self.arrays[1::2])
        *layers, head = ({"weights": w.tolist(), "bias": b.tolist()} for w, b in params)
        configs = (
            {"stride": stride, "activation": name} for stride, name in self.kinds
        )
        return {
            "layers": [config | layer for config, layer in zip(configs, layers)],
            "head": head,
        }

    def flat(self) -> np.ndarray:
        return np.concatenate([array.ravel() for array in self.arrays])

    def viewing(self, flat_params: np.ndarray) -> "Network":
        """Return a network of the same shape whose parameters are views into `flat_params`."""
        params = np.split(
            flat_params, np.cumsum([array.size for array in self.arrays])[:-1].tolist()
        )
        return Network(
            self.kinds, [p.reshape(a.shape) for p, a in zip(params, self.arrays)]
        )

    def embed(self, waveforms: np.ndarray) -> np.ndarray:
        """Return the input to the head: the last layer's outputs, mean-pooled over time."""
        return self._forward(waveforms)[0].mean(axis=1)

    def classify(self, waveforms: np.ndarray) -> np.ndarray:
        return softmax(self.embed(waveforms) @ self.arrays[-2].T + self.arrays[-1])

    def gradient(
        self, waveforms: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the total log loss for label indices `targets` and its gradient w.r.t. `flat()`."""
        outputs, cache = self._forward(waveforms)
        embeddings = outputs.mean(axis=1)
        rows = np.arange(len(waveforms), like=waveforms)
        # Holds the probabilities until the one-hot targets are subtracted below.
        grad_logits = softmax(embeddings @ self.arrays[-2].T + self.arrays[-1])
        loss = -float(np.log(np.maximum(grad_logits[rows, targets], 1e-300)).sum())
        grad_logits[rows, targets] -= 1
        grads = [grad_logits.T @ embeddings, grad_logits.sum(axis=0)]
        grad_hidden = (grad_logits @ self.arrays[-2])[:, None] / outputs.shape[1]
        for i, (input_shape, windows, z) in reversed(list(enumerate(cache))):
            (stride, activation), weights = self.kinds[i], self.arrays[2 * i]
            grad_z = grad_hidden * _ACTIVATIONS[activation][1](z)
            grads[:0] = [
                np.tensordot(grad_z, windows, [(0, 1), (0, 1)]),
                grad_z.sum(axis=(0, 1)),
            ]
            grad_hidden = np.zeros(input_shape, like=waveforms)
            for offset in range(weights.shape[2] if i else 0):
                grad_hidden[:, offset::stride][:, : z.shape[1]] += (
                    grad_z @ weights[:, :, offset]
                )
        return loss, np.concatenate([grad.ravel() for grad in grads])

    def _forward(self, waveforms: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Return outputs `[batch, steps, channels]` and a per-layer cache for backpropagation."""
        power = np.square(waveforms).sum(axis=1, keepdims=True) / max(
            1, waveforms.shape[1]
        )
        hidden = (waveforms / np.sqrt(power + SILENCE_EPSILON))[:, :, None]
        cache = []
        for i, (stride, activation) in enumerate(self.kinds):
            weights, bias = self.arrays[2 * i : 2 * i + 2]
            if hidden.shape[1] < weights.shape[2]:
                raise ValueError(
                    f"{waveforms.shape[1]} samples are too few for layer {i}."
                )
            windows = sliding_window_view(hidden, weights.shape[2], axis=1)[:, ::stride]
            z = np.tensordot(windows, weights, [(2, 3), (1, 2)]) + bias
            cache.append((hidden.shape, windows, z))
            hidden = _ACTIVATIONS[activation][0](z)
        return hidden, cache

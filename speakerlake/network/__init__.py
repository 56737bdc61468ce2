"""Neural speaker models: annotate with a custom network, or fine-tune one on your speakers.

A network is stored as a folder, in one or both of two formats:

- `network.json` lists the speaker `labels`. It may also define the network: convolutional `layers`
  (`stride`, `activation`, `weights` indexed by output, input and offset, and `bias`) and a linear
  `head` (`weights` indexed by label, and `bias`) applied to the last layer's output, mean-pooled
  over time. This format supports fine-tuning.
- `network.onnx` is any graph that maps float32 `[batch, samples]` waveforms to `[batch, labels]`
  probabilities. Executors with `onnxruntime` installed prefer it for inference, and use a GPU if
  their build supports one. Fine-tuning publishes both formats.

Waveforms are mono, have values in [-1, 1], and are sampled at 500 Hz unless `network.json` sets a
different `sample_rate`.
"""

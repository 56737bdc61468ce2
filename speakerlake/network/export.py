"""Export a JSON-defined network to ONNX so that other runtimes can serve it.

The graph uses only about a dozen operator types, so its few Protocol Buffers messages are encoded
directly to avoid a dependency on the `onnx` package.
"""

import numpy as np

from speakerlake.network.layers import SILENCE_EPSILON, Network

INPUT, OUTPUT = "waveform", "probabilities"

# These field numbers and the enum values below are defined by the ONNX standard.
_PROTO_FIELD_NUMBERS = {
    "Model": {"ir_version": 1, "graph": 7, "opset_import": 8},
    "OperatorSetId": {"version": 2},
    "Graph": {"node": 1, "name": 2, "initializer": 5, "input": 11, "output": 12},
    "Node": {"input": 1, "output": 2, "op_type": 4, "attribute": 5},
    "Attribute": {"name": 1, "i": 3, "ints": 8, "type": 20},
    "Tensor": {"dims": 1, "data_type": 2, "name": 8, "raw_data": 9},
    "ValueInfo": {"name": 1, "type": 2},
    "Type": {"tensor_type": 1},
    "TensorType": {"elem_type": 1, "shape": 2},
    "Shape": {"dim": 1},
    "Dimension": {"dim_param": 2},
}
_IR_VERSION, _OPSET = 7, 13
_FLOAT, _INT64 = 1, 7
_ONE_INT, _INTS = 2, 7


def to_onnx(network: Network) -> bytes:
    """Serialize the network as an ONNX model.

    The model maps float32 waveforms `[batch, samples]` to probabilities `[batch, labels]`.
    """
    graph = _GraphBuilder()
    power = graph.step("ReduceMean", graph.step("Mul", INPUT, INPUT), axes=[1])
    rms = graph.step("Sqrt", graph.step("Add", power, graph.constant(SILENCE_EPSILON)))
    hidden = graph.step(
        "Unsqueeze", graph.step("Div", INPUT, rms), graph.constant([1], _INT64)
    )
    for i, (stride, activation) in enumerate(network.kinds):
        params = map(graph.constant, network.arrays[2 * i : 2 * i + 2])
        hidden = _add_activation(
            graph, activation, graph.step("Conv", hidden, *params, strides=[stride])
        )
    pooled = graph.step("ReduceMean", hidden, axes=[2], keepdims=0)
    logits = graph.step(
        "Gemm", pooled, *map(graph.constant, network.arrays[-2:]), transB=1
    )
    graph.step("Softmax", logits, output=OUTPUT, axis=1)
    return graph.as_model(
        _encode_matrix_value_info(INPUT, "samples"),
        _encode_matrix_value_info(OUTPUT, "labels"),
    )


class _GraphBuilder:
    """Accumulates initializers and nodes, returning a name for each that later nodes can use."""

    def __init__(self):
        self._constants: list[bytes] = []
        self._steps: list[bytes] = []

    def constant(self, values: np.ndarray | list | float, kind: int = _FLOAT) -> str:
        array = np.asarray(values, "<f4" if kind == _FLOAT else "<i8")
        name = f"constant{len(self._constants)}"
        dims = list(array.shape)
        tensor = _encode_message(
            "Tensor", dims=dims, data_type=kind, name=name, raw_data=array.tobytes()
        )
        self._constants.append(tensor)
        return name

    def step(
        self, op_type: str, *inputs: str, output: str = "", **attrs: int | list
    ) -> str:
        output = output or f"step{len(self._steps)}"
        node_fields = {"input": list(inputs), "output": output, "op_type": op_type}
        encoded_attrs = [_encode_attribute(*attr) for attr in attrs.items()]
        self._steps.append(
            _encode_message("Node", **node_fields, attribute=encoded_attrs)
        )
        return output

    def as_model(self, input_info: bytes, output_info: bytes) -> bytes:
        graph_fields = {
            "node": self._steps,
            "name": "speakers",
            "initializer": self._constants,
        }
        graph = _encode_message(
            "Graph", **graph_fields, input=input_info, output=output_info
        )
        opset = _encode_message("OperatorSetId", version=_OPSET)
        return _encode_message(
            "Model", ir_version=_IR_VERSION, graph=graph, opset_import=opset
        )


def _add_activation(graph: _GraphBuilder, activation: str, z: str) -> str:
    if activation == "tanh":
        return graph.step("Tanh", z)
    if activation == "log_power":
        return graph.step(
            "Log", graph.step("Add", graph.step("Mul", z, z), graph.constant(1))
        )
    raise ValueError(f"There is no activation {activation!r}.")


def _encode_attribute(name: str, value: int | list[int]) -> bytes:
    if isinstance(value, list):
        return _encode_message("Attribute", name=name, ints=value, type=_INTS)
    return _encode_message("Attribute", name=name, i=value, type=_ONE_INT)


def _encode_matrix_value_info(name: str, column_dim: str) -> bytes:
    dims = [
        _encode_message("Dimension", dim_param=dim) for dim in ("batch", column_dim)
    ]
    tensor_type = _encode_message(
        "TensorType", elem_type=_FLOAT, shape=_encode_message("Shape", dim=dims)
    )
    return _encode_message(
        "ValueInfo", name=name, type=_encode_message("Type", tensor_type=tensor_type)
    )


def _encode_message(kind: str, **fields: int | str | bytes | list) -> bytes:
    """Encode a protobuf message. Lists become repeated fields; integers must be non-negative."""
    parts = []
    for name, values in fields.items():
        tag = _PROTO_FIELD_NUMBERS[kind][name] << 3
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                parts += _encode_varint(tag), _encode_varint(value)
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += _encode_varint(tag | 2), _encode_varint(len(payload)), payload
    return b"".join(parts)


def _encode_varint(n: int) -> bytes:
    return bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + _encode_varint(n >> 7)

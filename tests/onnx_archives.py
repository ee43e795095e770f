"""Minimal ONNX models for tests, serialized directly to protobuf so the `onnx` package is not required."""

import io
import json
import tarfile

import numpy as np
from tokenizers import AddedToken, Tokenizer, models, normalizers, pre_tokenizers

UNKNOWN_TOKEN = "[UNK]"
_FLOAT, _INT64 = 1, 7


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields):
    """Encode (field number, value) pairs as protobuf; values are integers, strings or encoded messages."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_tensor(name, values):
    return _encode_message(
        *[(1, dim) for dim in values.shape],
        (2, _FLOAT),
        (8, name),
        (9, values.astype("<f4").tobytes()),
    )


def _encode_value_info(name, elem_type, shape=()):
    dims = [
        (1, _encode_message((1 if isinstance(dim, int) else 2, dim))) for dim in shape
    ]
    tensor_type = (
        _encode_message((1, elem_type), (2, _encode_message(*dims)))
        if shape
        else _encode_message((1, elem_type))
    )
    return _encode_message((1, name), (2, _encode_message((1, tensor_type))))


def _encode_node(op_type, inputs, output, **attributes):
    """Encode a graph node with integer or string attributes."""
    encoded_attrs = [
        (
            _encode_message((1, name), (3, value), (20, 2))
            if isinstance(value, int)
            else _encode_message((1, name), (4, value), (20, 3))
        )
        for name, value in attributes.items()
    ]
    return _encode_message(
        *[(1, name) for name in inputs],
        (2, output),
        (4, op_type),
        *[(5, attr) for attr in encoded_attrs],
    )


def _encode_model(nodes, embedding, projection, inputs=(), outputs=()):
    """Encode a model that embeds `input_ids`, runs `nodes` from `embedded` to `hidden`, and projects `hidden`."""
    gather_node = _encode_node("Gather", ["embedding", "input_ids"], "embedded")
    graph = _encode_message(
        *[
            (1, node)
            for node in [
                gather_node,
                *nodes,
                _encode_node("MatMul", ["hidden", "projection"], "output"),
            ]
        ],
        (2, "model"),
        (5, _encode_tensor("embedding", np.asarray(embedding))),
        (5, _encode_tensor("projection", np.asarray(projection))),
        *[
            (11, value_info)
            for value_info in [_encode_value_info("input_ids", _INT64), *inputs]
        ],
        *[
            (12, value_info)
            for value_info in [_encode_value_info("output", _FLOAT), *outputs]
        ],
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def make_token_model(embedding, projection):
    """Build a model that outputs `embedding[token] @ projection` for each token."""
    return _encode_model(
        [_encode_node("Identity", ["embedded"], "hidden")], embedding, projection
    )


def make_context_model(embedding, projection, cached):
    """Like `make_token_model`, but first multiply each embedding by the sum of all unmasked embeddings."""
    past_names = ["past_key_values.0.key"] if cached else []
    present_name = "present.0.key"
    nodes = [
        _encode_node("Concat", [*past_names, "embedded"], present_name, axis=1),
        _encode_node("Cast", ["attention_mask"], "weights", to=_FLOAT),
        _encode_node(
            "Einsum",
            ["weights", present_name, "embedded"],
            "hidden",
            equation="bs,bsh,bth->bth",
        ),
    ]
    cache_inputs = [
        _encode_value_info(name, _FLOAT, ["batch", "past", embedding.shape[1]])
        for name in past_names
    ]
    return _encode_model(
        nodes,
        embedding,
        projection,
        [_encode_value_info("attention_mask", _INT64), *cache_inputs],
        [_encode_value_info(present_name, _FLOAT)],
    )


def make_word_tokenizer(tokens, special=()):
    """Build a lowercasing word-level tokenizer. Out-of-vocabulary words get the ID after the last token."""
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: index for index, token in enumerate([*tokens, UNKNOWN_TOKEN])},
            UNKNOWN_TOKEN,
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.add_special_tokens(
        [AddedToken(token, normalized=False) for token in [*special, UNKNOWN_TOKEN]]
    )
    return tokenizer


def make_model_files(graph, tokenizer, **config):
    return {
        "model.onnx": graph,
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps(config).encode(),
    }


def make_archive(files):
    """Return the bytes of a gzipped tar archive containing `files` under `model/`."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz", compresslevel=1) as tar:
        for name, data in files.items():
            member = tarfile.TarInfo(f"model/{name}")
            member.size = len(data)
            tar.addfile(member, io.BytesIO(data))
    return buffer.getvalue()

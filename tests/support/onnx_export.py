"""Export a token model as a minimal ONNX model so that tests can run the real ONNX backend."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from review_trust.models.token_weights import TokenWeights

_SPECIAL_TOKENS = ["[PAD]", "[UNK]"]
_FLOAT, _INT64 = 1, 7


def export(model: TokenWeights, output_dir: Path) -> None:
    """Write `tokenizer.json` and `model.onnx`."""
    vocab = {
        token: token_id
        for token_id, token in enumerate([*_SPECIAL_TOKENS, *model.vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    weights = np.vstack([np.zeros((len(_SPECIAL_TOKENS), 5)), model.weights])
    output_dir.mkdir(exist_ok=True)
    tokenizer.save(str(output_dir / "tokenizer.json"))
    (output_dir / "model.onnx").write_bytes(_summing_network(weights))


def _summing_network(weights: np.ndarray) -> bytes:
    """Encode `logits = sum(weights[input_ids], axis=1)` as ONNX manually; `onnx` is not installed."""

    def encode_tensor(name: str, dtype: int, values: np.ndarray) -> bytes:
        shape = [(1, size) for size in values.shape]
        return _encode_message(*shape, (2, dtype), (8, name), (9, values.tobytes()))

    def encode_value_info(name: str, dtype: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, dtype)))))
        )

    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "weights"), (1, "input_ids"), (2, "rows"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "rows"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "token_sum"),
        (5, encode_tensor("weights", _FLOAT, weights.astype("<f4"))),
        (5, encode_tensor("axes", _INT64, np.array([1], "<i8"))),
        (11, encode_value_info("input_ids", _INT64)),
        (12, encode_value_info("logits", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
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


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )

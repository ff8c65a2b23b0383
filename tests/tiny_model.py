"""Small synthetic ONNX classifiers and matching tokenizers for tests."""

from collections.abc import Sequence

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers, processors

FLOAT, INT32, INT64 = 1, 6, 7
UNK_TOKEN = "[UNK]"


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode ``(field number, value)`` pairs as a protobuf message."""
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


def _encode_node(
    op_type: str, inputs: Sequence[str], output: str, **attributes: int | str
) -> tuple[int, bytes]:
    def build_value_fields(value: int | str) -> list[tuple]:
        return (
            [(3, value), (20, 2)] if isinstance(value, int) else [(4, value), (20, 3)]
        )

    attribute_fields = (
        (5, _encode_message((1, name), *build_value_fields(value)))
        for name, value in attributes.items()
    )
    return 1, _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def _encode_initializer(
    name: str, element_type: int, values: np.ndarray
) -> tuple[int, bytes]:
    return 5, _encode_message(
        *((1, length) for length in values.shape),
        (2, element_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, element_type: int, *dimensions: str) -> bytes:
    shape = _encode_message(
        *((1, _encode_message((2, dimension))) for dimension in dimensions)
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, element_type), (2, shape))))),
    )


def build_embedding_sum_model(weights: Sequence[Sequence[float]]) -> bytes:
    """Return a serialized ONNX model whose logits are the sum of ``weights[id - 1]`` over unmasked tokens."""
    graph = _encode_message(
        _encode_node("Gather", ["embeddings", "input_ids"], "vectors"),
        _encode_node("Cast", ["attention_mask"], "mask", to=FLOAT),
        _encode_node("Unsqueeze", ["mask", "second_axis"], "mask_rows"),
        _encode_node("MatMul", ["mask_rows", "vectors"], "sums"),
        _encode_node("Squeeze", ["sums", "second_axis"], "logits"),
        (2, "embedding_sum"),
        _encode_initializer(
            "embeddings", FLOAT, np.array([(0, 0, 0), *weights], "<f4")
        ),
        _encode_initializer("second_axis", INT64, np.array([1], "<i8")),
        (11, _encode_value_info("input_ids", INT64, "batch", "tokens")),
        (11, _encode_value_info("attention_mask", INT64, "batch", "tokens")),
        (12, _encode_value_info("logits", FLOAT, "batch", "classes")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def build_word_tokenizer(words: Sequence[str]) -> str:
    """A ``tokenizer.json`` that numbers ``words`` from 1 and gives all other words 0."""
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate([UNK_TOKEN, *words])},
            UNK_TOKEN,
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[^\p{L}\p{N}]+"), "removed")
    return tokenizer.to_str()


class Transformer:
    """Single-layer BERT with random weights: word, position and type embeddings, self-attention, and a pooled head."""

    def __init__(self, vocab_size: int, positions: int, width: int = 8):
        row_counts = {
            "words": vocab_size,
            "places": positions,
            "types": 2,
            "query": width,
            "key": width,
            "value": width,
        }
        rng = np.random.default_rng(0)
        self.weights = {
            name: rng.normal(0, 0.5, (num_rows, width)).astype("<f4")
            for name, num_rows in row_counts.items()
        }
        self.weights["head"] = rng.normal(size=(width, 3)).astype("<f4")

    def by_hand(self, token_ids: Sequence[int]) -> list[float]:
        """Compute reference logits for a single unpadded sentence with NumPy."""
        w = self.weights
        hidden_states = (
            w["words"][token_ids] + w["places"][: len(token_ids)] + w["types"][0]
        )
        attention = np.exp(hidden_states[0] @ w["query"] @ (hidden_states @ w["key"]).T)
        return (
            np.tanh(
                hidden_states[0]
                + attention / attention.sum() @ hidden_states @ w["value"]
            )
            @ w["head"]
        ).tolist()

    def exported(self, masked: bool = True) -> bytes:
        """Serialize the model to ONNX. If ``masked`` is False, it has no attention mask input and attends to padding."""
        mask_fields = [
            _encode_node("Cast", ["attention_mask"], "mask", to=FLOAT),
            _encode_node("Log", ["mask"], "penalty"),
            _encode_node("Unsqueeze", ["penalty", "one"], "penalties"),
            _encode_node("Add", ["affinities", "penalties"], "allowed"),
            (11, _encode_value_info("attention_mask", INT32, "batch", "tokens")),
        ]
        graph = _encode_message(
            _encode_node("Gather", ["words", "input_ids"], "word_vectors"),
            _encode_node("Gather", ["types", "token_type_ids"], "type_vectors"),
            _encode_node("Shape", ["input_ids"], "length", start=1),
            _encode_node("Slice", ["places", "zero", "length"], "place_vectors"),
            _encode_node(
                "Sum", ["word_vectors", "type_vectors", "place_vectors"], "states"
            ),
            *(
                _encode_node("MatMul", ["states", name], f"{name}_vectors")
                for name in ("query", "key", "value")
            ),
            _encode_node(
                "Einsum",
                ["query_vectors", "key_vectors"],
                "affinities",
                equation="bqd,bkd->bqk",
            ),
            *(
                mask_fields
                if masked
                else [_encode_node("Identity", ["affinities"], "allowed")]
            ),
            _encode_node("Softmax", ["allowed"], "attention"),
            _encode_node("MatMul", ["attention", "value_vectors"], "context"),
            _encode_node("Add", ["states", "context"], "mixed"),
            _encode_node("Gather", ["mixed", "zero"], "first", axis=1),
            _encode_node("Tanh", ["first"], "pooled"),
            _encode_node("MatMul", ["pooled", "head"], "scores"),
            _encode_node("Squeeze", ["scores", "one"], "logits"),
            (2, "transformer"),
            *(
                _encode_initializer(name, FLOAT, values)
                for name, values in self.weights.items()
            ),
            _encode_initializer("zero", INT64, np.array([0], "<i8")),
            _encode_initializer("one", INT64, np.array([1], "<i8")),
            (11, _encode_value_info("input_ids", INT64, "batch", "tokens")),
            (11, _encode_value_info("token_type_ids", INT64, "batch", "tokens")),
            (12, _encode_value_info("logits", FLOAT, "batch", "classes")),
        )
        return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def build_subword_tokenizer(subwords: Sequence[str]) -> str:
    """A BERT ``tokenizer.json`` over ``pieces``, saved with padding and truncation of its own, as many are."""
    vocab = {subword: token_id for token_id, subword in enumerate(subwords)}
    tokenizer = Tokenizer(models.WordPiece(vocab, unk_token=UNK_TOKEN))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(
        ("[SEP]", vocab["[SEP]"]), ("[CLS]", vocab["[CLS]"])
    )
    tokenizer.enable_padding(pad_id=vocab["[PAD]"], length=128)
    tokenizer.enable_truncation(128)
    return tokenizer.to_str()

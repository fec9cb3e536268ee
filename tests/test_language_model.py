"""Tests for ONNX batch inference, using a synthetic embedding lookup table as the model."""

import numpy as np
import pytest

from ratingloom.errors import MissingInputError
from ratingloom.models.language_model import onnx_encoder

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

TOKENS = ["[UNK]", "[CLS]", "[SEP]", "sea", "sun"]


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    return b"".join(
        (
            encode_varint(tag << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag << 3 | 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def one_hot_model() -> bytes:
    """Return a serialized ONNX model that one-hot encodes each token."""
    float32, int64, vocab_size = 1, 7, len(TOKENS)
    io_specs = [
        (11, b"input_ids", int64),
        (11, b"attention_mask", int64),
        (12, b"hidden", float32),
    ]
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"table"), (1, b"input_ids"), (2, b"hidden"), (4, b"Gather")
            ),
        ),
        (2, b"one-hot"),
        (
            5,
            encode_protobuf(
                (1, vocab_size),
                (1, vocab_size),
                (2, float32),
                (8, b"table"),
                (9, np.eye(vocab_size, dtype="<f4").tobytes()),
            ),
        ),
        *[
            (
                tag,
                encode_protobuf(
                    (1, name), (2, encode_protobuf((1, encode_protobuf((1, dtype)))))
                ),
            )
            for tag, name, dtype in io_specs
        ],
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 17))))


def test_mean_pooling_truncates_to_max_tokens_and_ignores_padding(
    spark, frame, tmp_path
):
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {token: i for i, token in enumerate(TOKENS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("[SEP]", 2), ("[CLS]", 1)
    )
    tokenizer.save(str(tmp_path / "words.json"))
    (tmp_path / "one-hot.onnx").write_bytes(one_hot_model())

    encoder = onnx_encoder(
        spark,
        tmp_path / "one-hot.onnx",
        tmp_path / "words.json",
        width=5,
        max_tokens=5,
        batch_size=2,
    )
    texts_df = frame(
        "book_id bigint, description string",
        (1, "sea sea sun sun sun"),
        (2, None),
        (3, "sun fog"),
    )
    assert dict(encoder.encode(texts_df.coalesce(1)).collect()) == {
        1: [0, 0.2, 0.2, 0.4, 0.2],
        2: [0, 0.5, 0.5, 0, 0],
        3: [0.25, 0.25, 0.25, 0, 0.25],
    }


def test_missing_model_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.onnx"):
        onnx_encoder(spark, tmp_path / "absent.onnx", tmp_path / "words.json")

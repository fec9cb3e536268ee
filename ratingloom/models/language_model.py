"""Text encoding with a pretrained transformer exported to ONNX."""

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ratingloom.errors import MissingInputError
from ratingloom.operators.embeddings import MAX_TOKENS, ModelEncoder, TokenModel
from ratingloom.sources.files import SharedPath


def onnx_encoder(
    spark: SparkSession,
    model_file,
    tokenizer_file,
    width: int = 768,
    max_tokens: int = MAX_TOKENS,
    batch_size: int = 8,
) -> ModelEncoder:
    """Build an encoder from a BERT-style ONNX model and its ``tokenizers`` JSON file.

    The model takes ``input_ids`` and, optionally, ``attention_mask`` and ``token_type_ids``;
    its first output holds a vector of ``width`` values per token. Spark distributes both files to each
    executor once, keyed by base name, so two models in one session need different file names.
    The executors need the ``onnxruntime`` and ``tokenizers`` packages.
    """
    files = [SharedPath(spark, model_file), SharedPath(spark, tokenizer_file)]
    for file in files:
        if not file.is_file():
            raise MissingInputError(f"The language model file {file} does not exist.")
        spark.sparkContext.addFile(str(file))
    model_name, tokenizer_name = (file.name for file in files)
    fingerprint = hashlib.sha256(
        repr([(str(file), file.size(), file.modified()) for file in files]).encode()
    ).hexdigest()

    def load_model() -> TokenModel:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_name))
        tokenizer.enable_truncation(max_tokens)
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        providers = [
            provider
            for provider in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if provider in onnxruntime.get_available_providers()
        ]
        session = onnxruntime.InferenceSession(
            SparkFiles.get(model_name), options, providers=providers
        )

        def embed_tokens(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
            sequences = [tokenizer.encode(text).ids for text in texts]
            lengths = np.array([len(sequence) for sequence in sequences])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, dtype=np.int64)
            ids[mask] = np.concatenate(sequences)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            return (
                session.run(
                    None,
                    {spec.name: inputs[spec.name] for spec in session.get_inputs()},
                )[0],
                mask,
            )

        return embed_tokens

    return ModelEncoder(
        f"onnx-{max_tokens}-{fingerprint[:16]}", width, load_model, batch_size
    )

"""Sentence classification with a pretrained transformer. Requires ``onnxruntime`` and ``tokenizers``."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.operators.sentiment import CLASSES, MAX_TOKENS
from folkscope.operators.sizes import estimate_task_count
from folkscope.session import ship_package
from folkscope.workspace import ship_file

TEXT_BYTES_PER_TASK = 2**20
MODELS_PER_WORKER = 2
# Maps the standard input names of an exported classifier to the corresponding tokenizer encoding attributes.
MODEL_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}
INPUT_TYPES = {
    "tensor(int64)": np.int64,
    "tensor(int32)": np.int32,
    "tensor(float)": np.float32,
    "tensor(bool)": bool,
}


@dataclass(frozen=True)
class OnnxClassifier:
    """An ONNX model whose first output is three logits, with its ``tokenizer.json``.

    A sentence is cut to ``max_tokens`` of the model's own tokens, special ones included, and its score does not depend
    on the sentences that it is run with. ``with_pieces`` also gives those tokens as ``pieces``, and ``truncated``.

    Spark copies both files to every executor once for each content, and a Python worker loads them once.
    ``partitions`` sets how finely the sentences are spread, since inference costs far more per byte than the steps
    before it.
    """

    model_path: str
    tokenizer_path: str
    max_tokens: int = MAX_TOKENS
    batch_size: int = 64
    partitions: int | None = None
    providers: Sequence[str] = ("CUDAExecutionProvider", "CPUExecutionProvider")
    with_pieces: bool = False

    def logits(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run the model over Arrow batches of sentences."""
        spark = sentences.sparkSession
        ship_package(spark)
        shipped_files = [
            ship_file(spark, path) for path in (self.model_path, self.tokenizer_path)
        ]
        output_schema = (
            "tokens int, logits array<double>"
            + ", pieces array<string>, truncated boolean" * self.with_pieces
        )

        @F.arrow_udf(output_schema)
        def classify(batch: pa.Array) -> pa.Array:
            settings = self.max_tokens, tuple(self.providers), TaskContext.get().cpus()
            model = loaded_model(*map(SparkFiles.get, shipped_files), *settings)
            return model.classify(
                batch.fill_null("").to_pylist(), self.batch_size, self.with_pieces
            )

        num_partitions = self.partitions or estimate_task_count(
            sentences, TEXT_BYTES_PER_TASK
        )
        scored = sentences.repartition(num_partitions, *keys).select(
            *keys, classify("sentence").alias("scored")
        )
        return scored.select(*keys, "scored.*")


class LoadedModel:
    """A tokenizer and an inference session in a Python worker, which together use ``num_threads`` cores."""

    def __init__(
        self,
        model_file: str,
        tokenizer_file: str,
        max_tokens: int,
        providers: Sequence[str],
        num_threads: int,
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._padding = {"input_ids": (self._tokenizer.padding or {}).get("pad_id", 0)}
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._room = max_tokens - self._tokenizer.num_special_tokens_to_add(False)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = num_threads
        available_providers = [
            name for name in providers if name in onnxruntime.get_available_providers()
        ]
        self._session = onnxruntime.InferenceSession(
            model_file, options, providers=available_providers
        )
        self._inputs = {
            model_input.name: INPUT_TYPES[model_input.type]
            for model_input in self._session.get_inputs()
        }

    def classify(
        self, sentences: list[str], batch_size: int, with_pieces: bool
    ) -> pa.StructArray:
        """Classify ``sentences`` and return the fields that :meth:`OnnxClassifier.logits` adds."""
        encodings = self._tokenizer.encode_batch(sentences, add_special_tokens=False)
        truncated = [len(encoding) > self._room for encoding in encodings]
        encodings = [self._framed(encoding) for encoding in encodings]
        lengths = np.array([len(encoding) for encoding in encodings], np.int32)
        logits = np.empty((len(encodings), len(CLASSES)))
        for batch_indices in self._batches(lengths, batch_size):
            logits[batch_indices] = self._run(
                [encodings[index] for index in batch_indices]
            )
        columns = {
            "tokens": lengths,
            "logits": pa.array(logits.tolist(), pa.list_(pa.float64())),
        }
        if with_pieces:
            pieces = pa.array(
                [encoding.tokens for encoding in encodings], pa.list_(pa.string())
            )
            columns |= {"pieces": pieces, "truncated": truncated}
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _framed(self, encoding):
        encoding.truncate(self._room)
        return self._tokenizer.post_process(encoding)

    def _batches(self, lengths: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
        """Batch row indices by similar length to minimize padding, or by equal length if the model has no attention mask."""
        order = np.argsort(lengths, kind="stable")
        split_points = (
            []
            if "attention_mask" in self._inputs
            else np.flatnonzero(np.diff(lengths[order])) + 1
        )
        for bucket in np.split(order, split_points):
            yield from (
                bucket[start : start + batch_size]
                for start in range(0, len(bucket), batch_size)
            )

    def _run(self, encodings: list) -> np.ndarray:
        shape = len(encodings), max(1, *map(len, encodings))
        input_feed = {
            name: np.full(shape, self._padding.get(name, 0), dtype)
            for name, dtype in self._inputs.items()
        }
        for name, tensor in input_feed.items():
            for row, encoding in zip(tensor, encodings):
                row[: len(encoding)] = getattr(encoding, MODEL_INPUTS[name])
        return self._session.run(None, input_feed)[0].reshape(
            len(encodings), len(CLASSES)
        )


@lru_cache(MODELS_PER_WORKER)
def loaded_model(*files_and_settings) -> LoadedModel:
    """Load a model, cached per worker. Shipped files are content-addressed, so a replaced model gets a new cache key."""
    return LoadedModel(*files_and_settings)

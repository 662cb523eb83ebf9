"""Pretrained star-rating models. Their dependencies are only required on the executors."""

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from review_trust.functions.text import MAX_TOKENS
from review_trust.models.base import TruncatingPredictor, Predictor

# The public multilingual model that rates a product review from one to five stars.
MULTILINGUAL_MODEL = "nlptown/bert-base-multilingual-uncased-sentiment"


def _get_task_cores() -> int:
    """Return the number of cores allocated to this task, to avoid CPU oversubscription."""
    context = TaskContext.get()
    return context.cpus() if context else 1


def _get_task_gpu() -> int:
    """Return the index of the GPU allocated to this task, or 0 if Spark allocated none."""
    context = TaskContext.get()
    gpus = context.resources().get("gpu") if context else None
    return int(gpus.addresses[0]) if gpus else 0


@dataclass(frozen=True)
class TransformersModel:
    """A `transformers` sequence classifier, loaded by name or path. Uses a GPU if available."""

    name: str = MULTILINGUAL_MODEL
    device: str | None = None
    max_tokens: int = MAX_TOKENS

    def load(self) -> Predictor:
        import torch
        from transformers import pipeline

        torch.set_num_threads(_get_task_cores())
        device = self.device or (
            f"cuda:{_get_task_gpu()}" if torch.cuda.is_available() else "cpu"
        )
        classifier = pipeline("text-classification", model=self.name, device=device)
        labels = [
            label for _, label in sorted(classifier.model.config.id2label.items())
        ]

        def predict(texts: Sequence[str]) -> np.ndarray:
            results = classifier(
                list(texts),
                batch_size=len(texts),
                top_k=None,
                function_to_apply="none",
                truncation=True,
                max_length=self.max_tokens,
            )
            logits = [
                {entry["label"]: entry["score"] for entry in result}
                for result in results
            ]
            return np.array([[row[label] for label in labels] for row in logits])

        def fits_token_limit(text: str) -> bool:
            return len(classifier.tokenizer(text)["input_ids"]) <= self.max_tokens

        return TruncatingPredictor(predict, fits_token_limit)


@dataclass(frozen=True)
class OnnxModel:
    """An exported classifier: a folder with `model.onnx` and `tokenizer.json`.

    An absolute `folder` must exist on every executor. A relative one is looked up among the
    files that were shipped with the application. It runs on the task's GPU where there is one,
    unless `device` is "cpu".
    """

    folder: str
    device: str | None = None
    max_tokens: int = MAX_TOKENS

    @classmethod
    def distribute(cls, spark: SparkSession, folder: str) -> "OnnxModel":
        """Copy an exported model from shared storage to every executor."""
        folder = folder.rstrip("/")
        spark.sparkContext.addFile(folder, recursive=True)
        return cls(os.path.basename(folder))

    def load(self) -> Predictor:
        import onnxruntime
        from tokenizers import Tokenizer

        folder = (
            self.folder if os.path.isabs(self.folder) else SparkFiles.get(self.folder)
        )
        tokenizer = Tokenizer.from_file(os.path.join(folder, "tokenizer.json"))
        tokenizer.enable_truncation(self.max_tokens)
        if tokenizer.padding is None:
            tokenizer.enable_padding()

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = _get_task_cores()
        providers: list = ["CPUExecutionProvider"]
        has_gpu = "CUDAExecutionProvider" in onnxruntime.get_available_providers()
        if has_gpu and self.device != "cpu":
            providers.insert(
                0, ("CUDAExecutionProvider", {"device_id": _get_task_gpu()})
            )
        session = onnxruntime.InferenceSession(
            os.path.join(folder, "model.onnx"), options, providers
        )
        encoding_fields = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        input_fields = {
            node.name: encoding_fields[node.name] for node in session.get_inputs()
        }

        def predict(texts: Sequence[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch_fast(list(texts))
            inputs = {
                name: np.array(
                    [getattr(encoding, field) for encoding in encodings], np.int64
                )
                for name, field in input_fields.items()
            }
            return session.run(None, inputs)[0]

        return TruncatingPredictor(
            predict, lambda text: not tokenizer.encode(text).overflowing
        )

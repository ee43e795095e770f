"""Inference tasks and the protocols that a model must implement to support them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, concat, lit, posexplode

from tallyweir.functions.text import flatten_lines
from tallyweir.models.runtime import (
    BATCH_SIZE,
    ModelSpec,
    apply_model,
    predict_distinct_texts,
)

# The control token that prompts a scientific language model for a citation, and the default output token limit.
CITATION_MARKER = "[START_REF]"
MAX_NEW_TOKENS = 20


class Encoder(Protocol):
    def encode(self, sentences: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one embedding per sentence, and each sentence's token count."""


class Classifier(Protocol):
    def class_scores(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one score per text and class, and each text's token count."""


class Tokenizer(Protocol):
    def to_ids(self, text: str) -> list[int]:
        """Encode the text as token ids, without truncation."""

    def to_text(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, skipping special tokens."""


class LanguageModel(Protocol):
    """A text generation model. It may also define `max_tokens`, its maximum prompt length."""

    def generate(
        self, prompts: Sequence[list[int]], max_new_tokens: int
    ) -> list[list[int]]:
        """Return each prompt's token ids followed by the generated ids."""


def _encode_batches(
    encoder: Encoder, sentences: pa.Array
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for start in range(0, len(sentences), BATCH_SIZE):
        batch_slice = slice(start, start + BATCH_SIZE)
        yield batch_slice, *encoder.encode(sentences[batch_slice].to_pylist())


def _to_float_list_array(
    matrix: np.ndarray, is_null: np.ndarray | None = None
) -> pa.Array:
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float32).ravel(), mask=mask
    )


def embed_sentences(
    records: DataFrame, model: ModelSpec, column: str = "sentences"
) -> DataFrame:
    """Explode an array column to one row per sentence, with `position`, `n_tokens` and an `Encoder`'s `embedding`."""

    def predict(encoder: Encoder, sentences: pa.Array) -> list[pa.Array]:
        _, vectors, n_tokens = zip(*_encode_batches(encoder, sentences))
        return [
            pa.array(np.concatenate(n_tokens), pa.int32()),
            _to_float_list_array(np.concatenate(vectors)),
        ]

    sentences = records.select(
        "*", posexplode(array_compact(column)).alias("position", "_sentence")
    ).drop(column)
    return apply_model(
        sentences, model, "_sentence", predict, "n_tokens int, embedding array<float>"
    )


def embed_records(
    records: DataFrame, model: ModelSpec, column: str = "sentences"
) -> DataFrame:
    """Replace an array column with `n_sentences` and `embeddings`, the mean sentence embedding (null if empty).

    `Encoder` batches span adjacent records, and each record's sum is accumulated incrementally.
    """

    def predict(encoder: Encoder, sentence_lists: pa.Array) -> list[pa.Array]:
        counts = sentence_lists.value_lengths().fill_null(0).to_numpy()
        record_indices = np.repeat(np.arange(len(sentence_lists)), counts)
        sums = np.zeros((len(sentence_lists), 0))
        for batch_slice, vectors, _ in _encode_batches(
            encoder, sentence_lists.flatten()
        ):
            if batch_slice.start == 0:
                sums = np.zeros((len(sentence_lists), vectors.shape[1]))
            batch_record_indices, start_offsets = np.unique(
                record_indices[batch_slice], return_index=True
            )
            sums[batch_record_indices] += np.add.reduceat(
                vectors, start_offsets, dtype=np.float64
            )
        return [
            pa.array(counts, pa.int32()),
            _to_float_list_array(sums / np.maximum(counts, 1)[:, None], counts == 0),
        ]

    compacted_df = records.withColumn(column, array_compact(column))
    return apply_model(
        compacted_df, model, column, predict, "n_sentences int, embeddings array<float>"
    )


def embed_texts(
    requests: DataFrame, model: ModelSpec, column: str = "inputs"
) -> DataFrame:
    """Replace a text column with its `embeddings` from an `Encoder`."""
    return embed_records(
        requests.withColumn(column, array(column)), model, column
    ).drop("n_sentences")


def classify(
    requests: DataFrame, model: ModelSpec, column: str = "inputs"
) -> DataFrame:
    """Replace a text column with `n_tokens` and a `Classifier`'s top `label` and its `score`.

    Ties resolve to the lowest label. Label and score are null for a text with no in-vocabulary tokens.
    """

    def predict(classifier: Classifier, texts: pa.Array) -> list[pa.Array]:
        def classify_batch(batch: list[str]) -> list[tuple]:
            results = zip(*classifier.class_scores(batch))
            return [
                (int(n), int(row.argmax()), float(row.max())) if n else (0, None, None)
                for row, n in results
            ]

        return predict_distinct_texts(
            texts, classify_batch, [pa.int32(), pa.int32(), pa.float64()]
        )

    scored_df = apply_model(
        requests, model, column, predict, "n_tokens int, label int, score double"
    )
    return scored_df.fillna({"n_tokens": 0})


def generate(
    requests: DataFrame,
    model: ModelSpec,
    column: str = "inputs",
    max_new_tokens: int = MAX_NEW_TOKENS,
) -> DataFrame:
    """Replace a prompt column with the `generated` continuation and its `n_new_tokens`.

    The model's loader must return a `(LanguageModel, Tokenizer)` pair. Prompts are never truncated: one that
    exceeds the model's token limit gets a null continuation, with the reason in `refusal`.
    """

    def predict(
        model_and_tokenizer: tuple[LanguageModel, Tokenizer], prompts: pa.Array
    ) -> list[pa.Array]:
        language_model, tokenizer = model_and_tokenizer
        limit = getattr(language_model, "max_tokens", None) or math.inf

        def generate_batch(batch: list[str]) -> list[tuple]:
            prompt_ids = [tokenizer.to_ids(prompt) for prompt in batch]
            outputs = iter(
                language_model.generate(
                    [ids for ids in prompt_ids if len(ids) <= limit], max_new_tokens
                )
            )

            def build_result(prompt: list[int]) -> tuple:
                if len(prompt) > limit:
                    return (
                        None,
                        None,
                        f"The prompt has {len(prompt)} tokens, but the model reads at most {limit}",
                    )
                new_ids = next(outputs)[len(prompt) :]
                return tokenizer.to_text(new_ids), len(new_ids), None

            return list(map(build_result, prompt_ids))

        return predict_distinct_texts(
            prompts, generate_batch, [prompts.type, pa.int32(), prompts.type]
        )

    return apply_model(
        requests,
        model,
        column,
        predict,
        "generated string, n_new_tokens int, refusal string",
    )


def cite(requests: DataFrame, model: ModelSpec, column: str = "inputs") -> DataFrame:
    """Append the citation marker to each prompt, run `generate` and flatten the output to a one-line `citation`."""
    generated_df = generate(
        requests.withColumn(column, concat(column, lit(f" {CITATION_MARKER}"))),
        model,
        column,
    )
    citations_df = generated_df.withColumnRenamed("generated", "citation")
    return citations_df.withColumn("citation", flatten_lines(col("citation")))


TASKS: dict[str, Callable[[DataFrame, ModelSpec], DataFrame]] = {
    "feature-extraction": embed_texts,
    "text-classification": classify,
    "text-generation": generate,
    "citation": cite,
}
GENERATIVE_TASKS = ("text-generation", "citation")


def run_task(requests: DataFrame, model: ModelSpec, task: str) -> DataFrame:
    """Run the named task on the `inputs` text column."""
    if task not in TASKS:
        raise ValueError(f"Unknown task {task!r}; expected one of {', '.join(TASKS)}")
    return TASKS[task](requests, model)

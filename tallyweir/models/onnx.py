"""Pretrained transformer models exported to ONNX. Requires `onnxruntime` and `tokenizers` on the workers.

A model is a directory or tar archive containing `model.onnx`, `tokenizer.json` and optionally `config.json`
and `tokenizer_config.json`, as written by the standard exporters. A language model's key-value (KV) cache
is used if it was exported with one.
"""

from __future__ import annotations

import json
import posixpath
import tarfile
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import compress

import numpy as np
from pyarrow import fs

from tallyweir.models.runtime import BATCH_SIZE
from tallyweir.sources.storage import resolve_arrow_path

_FILES = ("model.onnx", "tokenizer.json", "config.json", "tokenizer_config.json")
# Exporters write a very large sentinel value when a tokenizer has no length limit.
_NO_LIMIT = 10**9
# Name prefixes of the graph's KV cache inputs and outputs.
_PAST, _PRESENT = "past_key_values", "present"
# Language models return a logit per position and vocabulary entry, so limit padded tokens per call to bound memory.
_TOKENS_PER_CALL = 4096


def _read_model_files(location: str) -> dict[str, bytes]:
    """Read the model files into memory. Archives are never extracted to disk, which prevents path traversal."""
    filesystem, path = resolve_arrow_path(location)
    if filesystem.get_file_info(path).type == fs.FileType.Directory:
        file_infos = [
            info
            for info in filesystem.get_file_info(fs.FileSelector(path))
            if info.base_name in _FILES
        ]
        return {
            info.base_name: filesystem.open_input_file(info.path).read()
            for info in file_infos
        }
    with filesystem.open_input_file(path) as stream, tarfile.open(
        fileobj=stream, mode="r|*"
    ) as archive:
        members = (
            (posixpath.basename(member.name), member)
            for member in archive
            if member.isfile()
        )
        return {
            name: archive.extractfile(member).read()
            for name, member in members
            if name in _FILES
        }


def _batch_by_length(lengths: Sequence[int]) -> Iterator[list[int]]:
    """Yield batches of sequence indices, grouped by similar length to minimize padding."""
    pending = sorted(range(len(lengths)), key=lengths.__getitem__)
    while pending:
        batch_size = min(
            max(_TOKENS_PER_CALL // lengths[pending[-1]], 1), BATCH_SIZE, len(pending)
        )
        yield [pending.pop() for _ in range(batch_size)]


def _pad_sequences(id_lists: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the right-padded token id matrix and its attention mask, which is 0 for padding."""
    lengths = np.array([len(ids) for ids in id_lists])
    mask = (np.arange(lengths.max()) < lengths[:, None]).astype(np.int64)
    ids = np.zeros_like(mask)
    ids[mask == 1] = np.concatenate(id_lists)
    return ids, mask


def _empty_cache(declared_shape: Sequence[int | str], n_sequences: int) -> np.ndarray:
    return np.zeros(
        [
            n_sequences,
            *[dim if isinstance(dim, int) else 0 for dim in declared_shape[1:]],
        ],
        np.float32,
    )


class OnnxModel:
    """A `Tokenizer` and, depending on the graph's first output, an `Encoder`, `Classifier` or `LanguageModel`."""

    def __init__(self, location: str):
        import onnxruntime
        import tokenizers

        files = _read_model_files(location)
        config = json.loads(files.get("config.json", "{}"))
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one worker per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            files["model.onnx"], options, ["CPUExecutionProvider"]
        )
        self._tokenizer = tokenizers.Tokenizer.from_buffer(files["tokenizer.json"])
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        tokenizer_cfg = json.loads(files.get("tokenizer_config.json", "{}"))
        limits = [
            *map(config.get, ("max_position_embeddings", "n_positions")),
            tokenizer_cfg.get("model_max_length"),
        ]
        self.max_tokens = min(
            (limit for limit in limits if limit and limit < _NO_LIMIT), default=None
        )
        self._end_ids = np.ravel(config.get("eos_token_id", [])).tolist()
        self._cache_inputs = [
            arg for arg in self._session.get_inputs() if arg.name.startswith(_PAST)
        ]

    def _run(
        self, ids: np.ndarray, mask: np.ndarray, cache: Sequence[np.ndarray] = ()
    ) -> list[np.ndarray]:
        """Return the output for `ids` followed by the updated KV cache. `mask` also covers the cached positions."""
        cache_names = [arg.name for arg in self._cache_inputs]
        feeds = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
            "position_ids": mask.cumsum(axis=1)[:, -ids.shape[1] :] - 1,
            **dict(
                zip(
                    cache_names,
                    cache
                    or [
                        _empty_cache(arg.shape, len(ids)) for arg in self._cache_inputs
                    ],
                )
            ),
        }
        output_names = [
            self._session.get_outputs()[0].name,
            *[name.replace(_PAST, _PRESENT) for name in cache_names],
        ]
        return self._session.run(
            output_names,
            {arg.name: feeds[arg.name] for arg in self._session.get_inputs()},
        )

    def _mean_outputs(self, id_lists: Sequence[list[int]]) -> np.ndarray:
        """Return one vector per sequence, mean-pooled over non-padding tokens unless the model already pools."""
        ids, mask = _pad_sequences(id_lists)
        output = self._run(ids, mask)[0]
        return (
            output
            if output.ndim == 2
            else (mask[:, None] @ output)[:, 0] / mask.sum(axis=1, keepdims=True)
        )

    def encode(self, sentences: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean-pooled output and token count. Texts that exceed the context length are
        split into windows and averaged, weighted by window length, instead of being truncated.
        """
        windows = []
        sentence_indices = []
        token_counts = []
        for index, sentence in enumerate(sentences):
            encoding = self._tokenizer.encode(sentence, add_special_tokens=False)
            token_counts.append(len(encoding))
            if self.max_tokens:
                encoding.truncate(
                    self.max_tokens - self._tokenizer.num_special_tokens_to_add(False)
                )
            for chunk in (encoding, *encoding.overflowing):
                if ids := self._tokenizer.post_process(chunk).ids:
                    windows.append(ids)
                    sentence_indices.append(index)

        sums = np.zeros((len(sentences), self._width))
        weights = np.zeros((len(sentences), 1))
        for batch in _batch_by_length([len(ids) for ids in windows]):
            for index, vector in zip(
                batch, self._mean_outputs([windows[index] for index in batch])
            ):
                sums[sentence_indices[index]] += vector * len(windows[index])
                weights[sentence_indices[index]] += len(windows[index])
        return sums / np.maximum(weights, 1), np.array(token_counts)

    @cached_property
    def _width(self) -> int:
        return self._mean_outputs([[0]]).shape[1]

    def class_scores(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax of each text's mean logits, and its token count."""
        logits, token_counts = self.encode(texts)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True), token_counts

    def to_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text).ids

    def to_text(self, ids: Sequence[int]) -> str:
        return self._tokenizer.decode(list(ids), skip_special_tokens=True)

    def generate(
        self, prompts: Sequence[list[int]], max_new_tokens: int
    ) -> list[list[int]]:
        """Decode greedily. Each step attends to the full sequence, which stops once it exceeds `max_tokens`, if set."""
        sequences = [list(prompt) for prompt in prompts]
        eligible = [
            sequence for sequence in sequences if sequence and self._fits(sequence)
        ]
        for batch in _batch_by_length(
            [len(sequence) + max_new_tokens for sequence in eligible]
        ):
            self._extend([eligible[index] for index in batch], max_new_tokens)
        return sequences

    def _fits(self, sequence: Sequence[int]) -> bool:
        return self.max_tokens is None or len(sequence) <= self.max_tokens

    def _extend(self, sequences: list[list[int]], max_new_tokens: int) -> None:
        """Append up to `max_new_tokens` tokens to each sequence in place, stopping after its EOS token."""
        cache, mask = [], None
        for _ in range(max_new_tokens):
            if cache and mask.shape[1] < (self.max_tokens or _NO_LIMIT):
                ids, step_mask = _pad_sequences(
                    [sequence[-1:] for sequence in sequences]
                )
                mask = np.hstack([mask, step_mask])
            else:
                ids, step_mask = _pad_sequences(sequences)
                cache, mask = [], step_mask
            logits, *cache = self._run(ids, mask, cache)
            next_tokens = logits[np.arange(len(ids)), step_mask.sum(axis=1) - 1].argmax(
                axis=1
            )
            for sequence, token in zip(sequences, next_tokens.tolist()):
                sequence.append(token)
            is_active = ~np.isin(next_tokens, self._end_ids) & list(
                map(self._fits, sequences)
            )
            if not is_active.any():
                return
            sequences = list(compress(sequences, is_active))
            cache, mask = [layer[is_active] for layer in cache], mask[is_active]

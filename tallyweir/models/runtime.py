"""Run inference with a user-supplied model in Spark tasks, loading it once per Python worker."""

from __future__ import annotations

import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyweir.session import ship_package

# Maximum number of texts per inference batch.
BATCH_SIZE = 32
# Capacity of each worker's LRU model cache.
_MAX_CACHED_MODELS = 2
_model_cache: OrderedDict[str, Any] = OrderedDict()


@dataclass(frozen=True)
class ModelSpec:
    """Specifies how to load a model: workers call `loader(location)` to read it from shared storage.

    Only the spec is serialized with tasks, so the model may exceed Spark's broadcast size limit.
    """

    loader: Callable[[str], Any]
    location: str
    _key: str = field(default_factory=lambda: uuid.uuid4().hex, init=False, repr=False)

    def get(self) -> Any:
        """Return this process's cached model. Spark reuses its workers across tasks and micro-batches."""
        if self._key not in _model_cache:
            while len(_model_cache) >= _MAX_CACHED_MODELS:
                _model_cache.popitem(last=False)
            _model_cache[self._key] = self.loader(self.location)
        _model_cache.move_to_end(self._key)
        return _model_cache[self._key]


def apply_model(
    df: DataFrame,
    model: ModelSpec,
    column: str,
    predict: Callable[[Any, pa.Array], Sequence[pa.Array]],
    outputs: str,
) -> DataFrame:
    """Replace `column` with the `outputs` columns (DDL); `predict(instance, values)` returns one array for each.

    Requires no shuffle and also supports streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name != column]
    schema = StructType([*df.select(*other_cols).schema, *StructType.fromDDL(outputs)])

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [
                    *batch.select(other_cols).columns,
                    *predict(model.get(), batch[column]),
                ],
                schema.names,
            )

    ship_package(df.sparkSession)
    return df.mapInArrow(predict_batches, schema)


def predict_distinct_texts(
    texts: pa.Array,
    predict: Callable[[list[str]], Sequence[tuple]],
    types: Sequence[pa.DataType],
) -> list[pa.Array]:
    """Run `predict`, which returns one tuple per text, on deduplicated texts. Null inputs produce null outputs.

    Texts are batched by similar length to minimize padding.
    """
    distinct_texts = sorted(texts.unique().drop_null().to_pylist(), key=len)
    batches = (
        distinct_texts[start : start + BATCH_SIZE]
        for start in range(0, len(distinct_texts), BATCH_SIZE)
    )
    results = [row for batch in batches for row in predict(batch)]
    indices = pc.index_in(texts, pa.array(distinct_texts, texts.type))
    return [
        pa.array([row[index] for row in results], dtype).take(indices)
        for index, dtype in enumerate(types)
    ]

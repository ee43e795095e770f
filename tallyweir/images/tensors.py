"""Tensor storage: Parquet rows with a `shape` and a `tensor` of little-endian float32 bytes.

Use `numpy.frombuffer(tensor, "<f4").reshape(shape)` to deserialize a tensor without copying.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode
from pyspark.sql.types import StructType

from tallyweir.images import pixels, steps
from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.numbering import with_index
from tallyweir.session import ship_package, get_shuffle_partition_count
from tallyweir.sources.versions import new_version

IMAGES_PER_BATCH = 32


def publish_tensors(
    tensors: DataFrame, output_dir: str, images_per_row: int = 1
) -> DataFrame:
    """Replace the tensors in `output_dir` and return a DataFrame that reads the new version.

    Parquet is tuned for small values and would buffer gigabytes of tensors, so row groups are kept small.
    """
    spark = tensors.sparkSession
    options = {
        "parquet.block.row.count.limit": max(
            1, IMAGES_PER_BATCH // 2 // images_per_row
        ),
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
        "parquet.column.statistics.enabled#tensor": False,
    }
    with new_version(spark, output_dir) as version:
        tensors.write.options(**options).parquet(version.path)
    return spark.read.schema(tensors.schema).parquet(version.path)


def compute_channel_means(tensors: DataFrame) -> DataFrame:
    """Replace each `tensor` with its per-channel means, `plane_means`, as a cheap content check."""
    passthrough_columns = [name for name in tensors.columns if name != "tensor"]
    schema = StructType(
        [
            *tensors.select(*passthrough_columns).schema,
            *StructType.fromDDL("plane_means array<double>"),
        ]
    )

    def compute_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [
                np.frombuffer(tensor.as_buffer(), "<f4")
                .reshape(shape[0], -1)
                .mean(axis=1, dtype=np.float64)
                for shape, tensor in zip(batch["shape"].to_pylist(), batch["tensor"])
            ]
            yield batch.select(passthrough_columns).append_column(
                "plane_means", pa.array(means, pa.list_(pa.float64()))
            )

    ship_package(tensors.sparkSession)
    return tensors.mapInArrow(compute_means, schema)


def batch_images(
    images: DataFrame, batch_size: int = IMAGES_PER_BATCH, size: int = pixels.IMAGE_SIZE
) -> DataFrame:
    """Resize, normalize and stack images in `image_id` order, with `batch_size` images per tensor.

    Returns `batch_id`, `image_ids`, `shape` and `tensor`. Only IDs are sorted globally, and no group
    exceeds one batch. To minimize shuffle size, pixels are shuffled as bytes: large images are
    downscaled before the shuffle and small ones are upscaled after it.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")

    def downscale(image: np.ndarray) -> np.ndarray:
        return (
            pixels.resize(image, size)
            if image.shape[0] * image.shape[1] > size * size
            else image
        )

    def build_batch(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("image_id")
        tensor = np.concatenate(
            [
                pixels.to_tensor(pixels.resize(image, size))
                for image in steps.iter_image_arrays(ordered)
            ]
        )
        return pa.table(
            {
                "batch_id": ordered["batch_id"][:1],
                "image_ids": [ordered["image_id"].to_pylist()],
                "shape": pa.array([tensor.shape], pa.list_(pa.int32())),
                "tensor": [tensor.tobytes()],
            }
        )

    indexed_ids = with_index(images.select("image_id"), ["image_id"])
    batch_ids = indexed_ids.select(
        "image_id", expr(f"index div {batch_size:d}").alias("batch_id")
    )
    downscaled = steps.transform_images(images, downscale)
    with_batch_ids = LookupTable(batch_ids, ["image_id"], stored=True).join(
        downscaled, "inner", unique_keys=True
    )
    repartitioned = with_batch_ids.repartition(
        get_shuffle_partition_count(images.sparkSession), "batch_id"
    )
    return repartitioned.groupBy("batch_id").applyInArrow(
        build_batch,
        "batch_id bigint, image_ids array<bigint>, shape array<int>, tensor binary",
    )


def build_batch_index(batches: DataFrame) -> DataFrame:
    """Return one row per image with its batch, its position in that batch and its three `channel_means`."""
    exploded = compute_channel_means(batches).select(
        "*", posexplode("image_ids").alias("position", "image_id")
    )
    return exploded.select(
        "image_id",
        "batch_id",
        "position",
        F.size("image_ids").alias("batch_size"),
        F.slice("plane_means", 3 * col("position") + 1, 3).alias("channel_means"),
    )

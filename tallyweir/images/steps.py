"""Augmentation transforms for image DataFrames. None of them triggers a shuffle.

An image is stored in the columns `height`, `width`, `channels` (1 for grayscale, 3 for RGB) and `pixels`
(one byte per channel, interleaved, in row-major order). Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyweir.images import pixels
from tallyweir.images.draws import AugmentationSampler
from tallyweir.images.pixels import IMAGE_SIZE
from tallyweir.session import ship_package

IMAGE_SCHEMA = "height int, width int, channels int, pixels binary"
IMAGE_COLUMNS = ("height", "width", "channels", "pixels")
# A tensor can be 1000x larger than its source thumbnail, so output batches are much smaller than input batches.
_IMAGES_PER_BATCH = 8


def filter_valid_images(images: DataFrame) -> DataFrame:
    """Keep rows with positive dimensions, 1 or 3 channels, and a pixel buffer of the matching length."""
    valid_dims = images.where(
        (col("height") > 0) & (col("width") > 0) & col("channels").isin(1, 3)
    )
    return valid_dims.where(
        col("height").cast("double") * col("width") * col("channels")
        == length("pixels")
    )


def iter_image_arrays(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield each image in an Arrow batch as a zero-copy NumPy view."""
    shapes = zip(*(batch[name].to_pylist() for name in IMAGE_COLUMNS[:3]))
    for shape, pixel_data in zip(shapes, batch["pixels"]):
        yield np.frombuffer(pixel_data.as_buffer(), np.uint8).reshape(shape)


def map_images(
    images: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    arg_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply `func(array, *arg_columns)` to each row, replacing the image columns with those in `output_ddl`."""
    passthrough_columns = [name for name in images.columns if name not in IMAGE_COLUMNS]
    output_fields = StructType.fromDDL(output_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]
    schema = StructType([*images.select(*passthrough_columns).schema, *output_fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _IMAGES_PER_BATCH):
                chunk = batch.slice(start, _IMAGES_PER_BATCH)
                results = map(
                    func,
                    iter_image_arrays(chunk),
                    *(chunk[name].to_pylist() for name in arg_columns),
                )
                columns = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(zip(*results), arrow_types)
                ]
                yield pa.record_batch(
                    [*chunk.select(passthrough_columns).columns, *columns], schema.names
                )

    ship_package(images.sparkSession)
    return images.mapInArrow(process_batches, schema)


def transform_images(
    images: DataFrame, func: Callable[..., np.ndarray], arg_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply an image-to-image function to each row using `map_images`."""

    def transform_row(*args: object) -> tuple:
        image = func(*args)
        return *image.shape, image.tobytes()

    return map_images(images, transform_row, IMAGE_SCHEMA, arg_columns)


def resize(images: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    return transform_images(images, lambda image: pixels.resize(image, size))


def random_crop(
    images: DataFrame, sampler: AugmentationSampler, size: int = IMAGE_SIZE
) -> DataFrame:
    """Crop each image to a random `crop_box` and resize it."""
    with_params = images.withColumn(
        "crop_box", sampler.crop_box(col("height"), col("width"))
    )
    return transform_images(
        with_params,
        lambda image, box: pixels.resize(pixels.crop(image, box), size),
        ["crop_box"],
    )


def random_flip(images: DataFrame, sampler: AugmentationSampler) -> DataFrame:
    return transform_images(
        images.withColumns(sampler.flips()), pixels.flip, ["hflip", "vflip"]
    )


def random_rotation(images: DataFrame, sampler: AugmentationSampler) -> DataFrame:
    return transform_images(
        images.withColumn("angle", sampler.angle()), pixels.rotate, ["angle"]
    )


def random_grayscale(images: DataFrame, sampler: AugmentationSampler) -> DataFrame:
    with_params = images.withColumn("gray", sampler.gray())
    return transform_images(
        with_params,
        lambda image, gray: pixels.grayscale(image) if gray else image,
        ["gray"],
    )


def normalize(images: DataFrame) -> DataFrame:
    """Replace the image columns with a standardized, channel-first `tensor` and its `shape`."""

    def to_flat_tensor(image: np.ndarray) -> tuple:
        tensor = pixels.to_tensor(image)
        return tensor.shape, tensor.ravel()

    return map_images(images, to_flat_tensor, "shape array<int>, tensor array<float>")


def augment(
    images: DataFrame,
    sampler: AugmentationSampler,
    size: int = IMAGE_SIZE,
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Resize, crop, flip, rotate, grayscale and normalize in one pass, so pixels are sent to Python only once.

    The result includes the sampled augmentation parameters, `shape`, `tensor` (little-endian float32
    bytes) and `channel_means`, which allows auditing a dataset without reading the tensors.
    """

    def augment_image(
        image: np.ndarray,
        box: list[int],
        hflip: bool,
        vflip: bool,
        angle: float,
        gray: bool,
    ) -> tuple:
        cropped = pixels.resize(
            pixels.crop(pixels.resize(prepare(image), size), box), size
        )
        rotated = pixels.rotate(pixels.flip(cropped, hflip, vflip), angle)
        tensor = pixels.to_tensor(pixels.grayscale(rotated) if gray else rotated)
        return (
            tensor.shape,
            tensor.tobytes(),
            tensor.mean(axis=(1, 2), dtype=np.float64),
        )

    box = sampler.crop_box(lit(size), lit(size))
    params = {
        "crop_box": box,
        **sampler.flips(),
        "angle": sampler.angle(),
        "gray": sampler.gray(),
    }
    output_ddl = "shape array<int>, tensor binary, channel_means array<double>"
    return map_images(
        images.withColumns(params), augment_image, output_ddl, list(params)
    )

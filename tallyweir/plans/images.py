"""Pipelines over the `image_files` and `image_pixels` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweir.images import steps, tensors
from tallyweir.images.draws import AugmentationSampler
from tallyweir.images.jobs import augment_folder, scan_folder
from tallyweir.operators.shaping import repartition_small_scan
from tallyweir.session import new_scratch_path
from tallyweir.sources.folders import unpack_files
from tallyweir.sources.storage import make_folder
from tallyweir.sources.tables import read_table


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.filter_valid_images(read_table(spark, data_dir, "image_pixels"))


def _prepare_image_folder(spark: SparkSession, data_dir: str) -> str:
    root_dir = unpack_files(
        read_table(spark, data_dir, "image_files"), new_scratch_path(spark, "files")
    )
    return make_folder(spark, f"{root_dir}/images")


def image_augment(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Run the augmentation job and return each stored tensor's sampled parameters and channel means."""
    augmented_df = augment_folder(
        spark,
        _prepare_image_folder(spark, data_dir),
        new_scratch_path(spark, "augmented"),
        seed,
    )
    return augmented_df.select(
        "file_path",
        "shape",
        "crop_box",
        "hflip",
        "vflip",
        "angle",
        "gray",
        "channel_means",
    )


def image_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decode status, size and mean colour of each image file."""
    return scan_folder(
        spark, _prepare_image_folder(spark, data_dir), new_scratch_path(spark, "scan")
    )


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image to 224x224 pixels."""
    return steps.resize(repartition_small_scan(_read_images(spark, data_dir)))


def image_random_crop(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly crop each image and resize the crop to 224x224 pixels."""
    cropped_df = steps.random_crop(
        repartition_small_scan(_read_images(spark, data_dir)),
        AugmentationSampler("image_id", seed),
    )
    column_names = ("crop_top", "crop_left", "crop_height", "crop_width")
    crop_columns = [
        col("crop_box")[index].alias(name) for index, name in enumerate(column_names)
    ]
    return cropped_df.select("image_id", "channels", *crop_columns, "pixels")


def image_random_flip(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly flip each image along each axis."""
    flipped_df = steps.random_flip(
        _read_images(spark, data_dir), AugmentationSampler("image_id", seed)
    )
    return flipped_df.select(
        "image_id", "height", "width", "channels", "hflip", "vflip", "pixels"
    )


def image_random_rotation(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Rotate each image by a random angle."""
    rotated_df = steps.random_rotation(
        repartition_small_scan(_read_images(spark, data_dir)),
        AugmentationSampler("image_id", seed),
    )
    return rotated_df.select(
        "image_id", "height", "width", "channels", "angle", "pixels"
    )


def image_random_grayscale(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Convert each image to grayscale with probability 0.1."""
    augmented_df = steps.random_grayscale(
        _read_images(spark, data_dir), AugmentationSampler("image_id", seed)
    )
    return augmented_df.select(
        "image_id", "height", "width", "channels", "gray", "pixels"
    )


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a standardized, channel-first tensor."""
    return steps.normalize(repartition_small_scan(_read_images(spark, data_dir)))


def image_tensor_batches(
    spark: SparkSession, data_dir: str, batch_size: int = tensors.IMAGES_PER_BATCH
) -> DataFrame:
    """Write the images as batched tensors and return an index of each image's location."""
    batches_df = tensors.batch_images(
        repartition_small_scan(_read_images(spark, data_dir)), batch_size
    )
    return tensors.build_batch_index(
        tensors.publish_tensors(
            batches_df, new_scratch_path(spark, "batches"), batch_size
        )
    )

"""Batch jobs that process a directory of image files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweir.images.draws import AugmentationSampler
from tallyweir.images.files import ImageFolder, to_rgb
from tallyweir.images.steps import augment
from tallyweir.images.tensors import publish_tensors
from tallyweir.sources.folders import small_file_read_settings
from tallyweir.sources.outputs import overwrite_table


def augment_folder(
    spark: SparkSession, input_dir: str, output_dir: str, seed: int = 0
) -> DataFrame:
    """Augment the images, write `tensors` and `quarantine` tables under `output_dir` and return the tensors."""
    with small_file_read_settings(spark):
        folder = ImageFolder(spark, input_dir)
        augmented_df = augment(
            folder.images(), AugmentationSampler("file_path", seed), prepare=to_rgb
        )
        tensors_df = publish_tensors(augmented_df, f"{output_dir}/tensors")
    overwrite_table(folder.rejects(tensors_df), f"{output_dir}/quarantine")
    return tensors_df


def scan_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Scan the images, write `inventory` and `quarantine` tables under `output_dir` and return the inventory."""
    with small_file_read_settings(spark):
        folder = ImageFolder(spark, input_dir)
        inventory_df = overwrite_table(folder.describe(), f"{output_dir}/inventory")
    overwrite_table(
        folder.rejects(inventory_df.filter("decoded")), f"{output_dir}/quarantine"
    )
    return inventory_df

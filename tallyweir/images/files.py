"""Decode a directory of image files with Spark's image data source."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index, when

from tallyweir.images.steps import map_images
from tallyweir.operators.lookup import LookupTable
from tallyweir.session import materialize, get_shuffle_partition_count
from tallyweir.sources import storage
from tallyweir.sources.folders import InputFiles, relative_to

# Only files with this case-sensitive suffix are read, following ImageNet's naming convention.
IMAGE_SUFFIX = "JPEG"
# JPEG markers: start of image, start of scan, end of image.
_START = b"\xff\xd8"
_SCAN = b"\xff\xda"
_END = b"\xff\xd9"


def to_rgb(decoded: np.ndarray) -> np.ndarray:
    """Convert Spark's BGR or BGRA output to RGB, leaving grayscale images unchanged."""
    return decoded if decoded.shape[2] == 1 else decoded[..., 2::-1]


def is_truncated(content: bytes) -> bool:
    """Return whether a JPEG lacks its end-of-image marker. Headers are skipped because thumbnails have their own."""
    offset = len(_START)
    while offset < len(content) and content[offset : offset + 2] != _SCAN:
        is_padding = content[offset : offset + 2] == b"\xff\xff"
        offset += (
            1
            if is_padding
            else 2 + int.from_bytes(content[offset + 2 : offset + 4], "big")
        )
    return content.find(_END, offset) < 0


def _flag_truncated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag truncated JPEGs in `cut_off`. Nearly all files end with the end marker and need only a two-byte read."""

    def is_file_truncated(uri: str, length: int) -> bool:
        filesystem, path = storage.resolve_arrow_path(uri)
        with filesystem.open_input_file(path) as file:
            if (
                length < len(_END)
                or file.read_at(len(_END), length - len(_END)) == _END
            ):
                return False
            return file.read_at(len(_START), 0) == _START and is_truncated(
                file.read_at(length, 0)
            )

    for batch in batches:
        truncated_flags = map(
            is_file_truncated, batch["path"].to_pylist(), batch["length"].to_pylist()
        )
        yield batch.append_column("cut_off", pa.array(truncated_flags, pa.bool_()))


class ImageFolder:
    """Reader for the top-level `*JPEG` files in a directory, each identified as `<directory name>/<file name>`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = storage.qualify_path(spark, folder)
        self._input = InputFiles(spark, [folder], recursive=False)
        manifest_df = self._input.manifest.filter(
            col("path").endswith(IMAGE_SUFFIX)
        ).repartition(get_shuffle_partition_count(spark))
        flagged_df = manifest_df.mapInArrow(
            _flag_truncated, "path string, length bigint, cut_off boolean"
        )
        self.files = materialize(
            flagged_df.select(
                self._file_path(), col("length").alias("n_bytes"), "cut_off"
            )
        )

    def images(self) -> DataFrame:
        """Return `file_path` and image data for each decodable file, in the channel order `to_rgb` expects.

        Java's decoder fills the missing part of a truncated file with gray instead of failing, so
        truncated files are excluded with an anti join on `file_path`.
        """
        decoded_df = (
            self._decode()
            .filter(col("image.height") > 0)
            .select(
                self._file_path(),
                "image.height",
                "image.width",
                col("image.nChannels").alias("channels"),
                col("image.data").alias("pixels"),
            )
        )
        truncated_lookup = LookupTable(
            self.files.filter("cut_off").select("file_path"), ["file_path"], stored=True
        )
        return truncated_lookup.join(decoded_df, "left_anti", unique_keys=True)

    def describe(self) -> DataFrame:
        """Return `n_bytes` and a `decoded` flag per file, plus dimensions and channel means for decoded images."""

        def compute_stats(image: np.ndarray) -> tuple:
            rgb = to_rgb(image)
            return *rgb.shape, *np.resize(rgb.mean(axis=(0, 1)), 3)

        stats_schema = "height int, width int, channels int, mean_red double, mean_green double, mean_blue double"
        stats_df = map_images(
            self.images().withColumn("decoded", lit(True)), compute_stats, stats_schema
        )
        return (
            self.files.drop("cut_off")
            .join(stats_df, "file_path", "left")
            .fillna({"decoded": False})
        )

    def rejects(self, decoded: DataFrame) -> DataFrame:
        """Return `file_path`, `n_bytes` and a rejection `reason` for each file missing from `decoded`."""
        reason = (
            when(col("n_bytes") == 0, "empty")
            .when(col("cut_off"), "cut_off")
            .otherwise("not_an_image")
        )
        rejected_df = self.files.join(
            decoded.select("file_path"), "file_path", "left_anti"
        )
        return rejected_df.select("file_path", "n_bytes", reason.alias("reason"))

    def _decode(self) -> DataFrame:
        """Read images recursively to disable partition discovery, then filter out files in subdirectories."""
        reader = self._spark.read.format("image").options(
            pathGlobFilter=f"*{IMAGE_SUFFIX}", recursiveFileLookup=True
        )
        in_subfolder = relative_to(self._spark, self._folder, col("path")).contains("/")
        return self._input.with_paths(reader.load(self._input.paths)).filter(
            ~in_subfolder
        )

    def _file_path(self) -> Column:
        file_name = substring_index("path", "/", -1)
        return concat(lit(f"{posixpath.basename(self._folder)}/"), file_name).alias(
            "file_path"
        )

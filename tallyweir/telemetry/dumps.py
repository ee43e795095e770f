"""Read and write measurements as CSV: multi-location dumps, and an export partitioned by location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, nullif, sha2, substring_index

from tallyweir.functions.numbers import parse_double
from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.shaping import rows_per_core
from tallyweir.operators.skew import cluster_by
from tallyweir.session import run_concurrently, set_utc_timezone
from tallyweir.sources.csv_files import EXACT_READ, EXACT_WRITE, read_columns
from tallyweir.sources.folders import small_file_read_settings
from tallyweir.sources.versions import get_current_version_path, new_version

DUMP_HEADER = ("sensor_id", "location_id", "temperature", "timestamp")
# Multiline CSV files are not splittable, so cap the number of rows written to each file.
ROWS_PER_FILE = 2_000_000


def write_dumps(measurements: DataFrame, folder: str) -> str:
    """Write measurements as CSV to the new `folder` and return its path."""
    df = measurements.withColumnRenamed("measured_at", "timestamp").select(*DUMP_HEADER)
    df.write.options(
        **EXACT_WRITE, maxRecordsPerFile=min(rows_per_core(df), ROWS_PER_FILE)
    ).csv(folder)
    return folder


def read_dumps(
    spark: SparkSession, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read measurements from CSV files, with each row's source `path`. Columns are matched by name; ids remain strings."""
    set_utc_timezone(spark)
    df = read_columns(spark, paths, DUMP_HEADER, multiline).withColumnRenamed(
        "timestamp", "measured_at"
    )
    return df.withColumn("temperature", parse_double(col("temperature")))


def export_locations(measurements: DataFrame, output: str) -> DataFrame:
    """Replace the export at `output`, and return each `location_id` with the `path` of its CSV folder.

    Folders are named by a hash of the id, since ids may be empty, long, or differ only in case. A large
    location is written by several tasks.
    """
    spark = measurements.sparkSession
    location_hash = sha2("location_id", 256)
    with_location = measurements.filter(col("location_id").isNotNull())
    df = with_location.select(
        "location_id", "temperature", col("measured_at").alias("timestamp")
    )
    clustered = (
        cluster_by(df, ["location_id"])
        .withColumn("location", location_hash)
        .drop("location_id")
    )
    writer = clustered.write.partitionBy("location").options(
        **EXACT_WRITE, maxRecordsPerFile=ROWS_PER_FILE
    )
    with new_version(spark, output) as version:
        path = version.path
        partition_path = concat(lit(f"{path}/csv/location="), location_hash)
        manifest = (
            with_location.select("location_id")
            .distinct()
            .withColumn("path", partition_path)
        )
        run_concurrently(
            spark,
            [
                lambda: writer.csv(f"{path}/csv"),
                lambda: manifest.write.parquet(f"{path}/locations"),
            ],
        )
    return read_exported_locations(spark, output)


def read_exported_locations(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("location_id string, path string").parquet(
        f"{get_current_version_path(spark, output)}/locations"
    )


def read_export(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows of an export as `location_id`, `temperature` and `measured_at`; empty timestamps become null."""
    reader = spark.read.schema("temperature double, timestamp string").options(
        **EXACT_READ
    )
    with small_file_read_settings(spark):
        exported = reader.csv(
            f"{get_current_version_path(spark, output)}/csv",
            multiLine=True,
            lineSep="\n",
        )
    df = exported.select(
        substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1).alias(
            "folder"
        ),
        "temperature",
        nullif("timestamp", lit("")).alias("measured_at"),
    )
    folder = substring_index("path", "/", -1).alias("folder")
    locations = LookupTable(
        read_exported_locations(spark, output).select("location_id", folder),
        ["folder"],
        stored=True,
    )
    return locations.join(df, "inner").select(
        "location_id", "temperature", "measured_at"
    )

"""Utilities for listing input files, resolving their paths and writing table contents out as files."""

from __future__ import annotations

import posixpath
import re
import shutil
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.shaping import union_all
from tallyweir.session import (
    materialize,
    new_scratch_path,
    settings,
    ship_package,
    get_shuffle_partition_count,
)
from tallyweir.sources import storage
from tallyweir.sources.outputs import staged

_SCHEME_AND_HOST = r"^[a-z][a-z0-9]*:(//[^/]*)?"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Non-data files that writers leave alongside their output: commit markers, checksums and temporary files.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_COMMITTED|_current|_temporary|_staging|_spark_metadata|\.DS_Store|\..*\.crc|.*\._COPYING_",
    re.DOTALL,
)
# Spark ignores names that start with `_` or `.`, and Hadoop cannot open names containing a colon.
_HIDDEN_PATH_PATTERN = r"/[_.]|:"
_UNSAFE_PATH_CHARS = re.compile(r"[%:]|(?<=/)[_./]")
# After listing this many entries, a task defers its remaining directories to the next iteration.
_ENTRIES_PER_TASK = 20_000
_LISTING_TYPE = pa.struct(
    {"path": pa.string(), "hidden": pa.bool_(), "length": pa.int64()}
)


def small_file_read_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for reading many small files.

    By default, Spark runs one listing task per input path and reads at most 32 files per task,
    so every 32 input files produce another small output file.
    """
    return settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_shuffle_partition_count(spark)
            ),
            "spark.sql.files.openCostInBytes": "16k",
        },
    )


class InputFiles:
    """A listing of the files under `roots` that makes them readable by Spark regardless of their names.

    Spark's readers silently skip names such as `_DSC0001.JPEG` or `_2024/`. This class lists the input on the
    executors into a `manifest` of `path` and `length`, and copies hidden files to `copies_dir` under escaped names.
    Load `paths` with any reader and pass the result to `with_paths`. Only markers such as `_SUCCESS` are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        roots: Sequence[str],
        copies_dir: str | None = None,
        recursive: bool = True,
    ):
        ship_package(spark)
        self._spark, self._recursive = spark, recursive
        self._roots = [storage.qualify_path(spark, root) for root in roots]
        self._copies = storage.make_folder(
            spark,
            storage.qualify_path(
                spark, copies_dir or new_scratch_path(spark, "copies")
            ),
        )
        self.paths = [
            storage.escape_glob(path) for path in (*self._roots, self._copies)
        ]
        self.manifest = self.refresh()

    def refresh(self) -> DataFrame:
        """List the files again, copy any new hidden files, and return the listing."""
        pending_df = self._spark.range(1, numPartitions=1).select(
            explode(lit(self._roots)).alias("path")
        )
        pending_df = pending_df.withColumn("hidden", lit(False))
        listings = []
        recursive = self._recursive
        copies_dir = self._copies
        while True:
            schema = "path string, hidden boolean, length bigint"
            entries_df = materialize(
                pending_df.mapInArrow(
                    lambda batches: _list_folders(batches, recursive), schema
                )
            )
            listings.append(entries_df.dropna(subset="length"))
            is_file = col("length").isNotNull()
            n_dirs, n_hidden = entries_df.agg(
                count_if(~is_file), count_if(is_file & col("hidden"))
            ).first()
            if n_hidden:
                hidden_df = (
                    listings[-1]
                    .filter("hidden")
                    .repartition(
                        min(n_hidden, get_shuffle_partition_count(self._spark))
                    )
                )
                hidden_df.mapInArrow(
                    lambda batches: _copy_files(batches, copies_dir), schema
                ).count()
            if not n_dirs:
                return union_all(listings).drop("hidden")
            pending_df = (
                entries_df.filter(~is_file)
                .drop("length")
                .repartition(min(n_dirs, get_shuffle_partition_count(self._spark)))
            )

    def with_paths(self, df: DataFrame) -> DataFrame:
        """Add the original file's `path` to rows read from `paths`, keeping only the copy of each hidden file."""
        scanned_path = source_path()
        is_copy = scanned_path.startswith(f"{self._copies}/")
        has_copy = scanned_path.rlike(
            rf"(?s)\A(?:{'|'.join(map(re.escape, self._roots))})(?=/).*?(?:{_HIDDEN_PATH_PATTERN})"
        )
        original_path = percent_decode(substr(scanned_path, lit(len(self._copies) + 2)))
        return df.filter(is_copy | ~has_copy).withColumn(
            "path", when(is_copy, original_path).otherwise(scanned_path)
        )

    def contents(self) -> DataFrame:
        """Return the `path`, `length` and `content` of each non-empty file. Content is only read if it is used."""
        return self.with_paths(
            self._spark.read.format("binaryFile").load(
                self.paths, recursiveFileLookup=True
            )
        )

    def arrivals(self, max_files: int) -> list[DataFrame]:
        """Return `contents` as one stream per entry in `paths`, each reading at most `max_files` per micro-batch."""
        reader = self._spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        # The default maxFileAge would skip a file that is copied in with a modification time over a week old.
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=max_files, maxFileAge="36500d"
        )
        return [self.with_paths(reader.load(path)) for path in self.paths]


def _list_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """List the files under the given paths. Rows with a null length are directories that are still to be listed."""
    pending = [
        (row["path"], row["hidden"]) for batch in batches for row in batch.to_pylist()
    ]
    files = []
    while pending and len(files) < _ENTRIES_PER_TASK:
        uri, is_hidden = pending.pop()
        filesystem, path = storage.resolve_arrow_path(uri)
        if (info := filesystem.get_file_info(path)).is_file:
            files.append((uri, is_hidden, info.size))
            continue
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            entry = f"{uri}/{info.base_name}", is_hidden or bool(
                re.search(_HIDDEN_PATH_PATTERN, f"/{info.base_name}")
            )
            if _MARKER_FILE_PATTERN.fullmatch(info.base_name):
                continue
            if info.is_file:
                files.append((*entry, info.size))
            elif recursive:
                pending.append(entry)
    rows = pa.array(files + [(*entry, None) for entry in pending], _LISTING_TYPE)
    yield pa.RecordBatch.from_struct_array(rows)


def _copy_files(
    batches: Iterator[pa.RecordBatch], target_dir: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source_uri in batch["path"].to_pylist():
            escaped_path = _UNSAFE_PATH_CHARS.sub(
                lambda match: f"%{ord(match[0]):02X}", source_uri
            )
            source_fs, source_file = storage.resolve_arrow_path(source_uri)
            target_uri = f"{target_dir}/{escaped_path}"
            target_fs, target_file = storage.resolve_arrow_path(target_uri)
            if not target_fs.get_file_info(target_file).is_file:
                with source_fs.open_input_file(
                    source_file
                ) as reader, storage.task_output(target_uri) as writer:
                    shutil.copyfileobj(reader, writer)
        yield batch


def percent_decode(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def source_path() -> Column:
    """Return each row's source file path, normalized to match `storage.qualify_path`."""
    return regexp_replace(
        percent_decode(col("_metadata.file_path")), r"\A([a-z0-9]+):///", "$1:/"
    )


def parent_folder(path: Column) -> Column:
    """Return the parent directory of `path` (everything before the last slash)."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def relative_to(spark: SparkSession, root: str, path: Column) -> Column:
    """Return `path` relative to `root`, so that results do not depend on the directory's location."""
    prefix = (
        re.sub(_SCHEME_AND_HOST, "", storage.qualify_path(spark, root)).rstrip("/")
        + "/"
    )
    return substr(regexp_replace(path, _SCHEME_AND_HOST, ""), lit(len(prefix) + 1))


def read_text_lines(
    spark: SparkSession,
    input_dir: str,
    streaming: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read each `line` under `input_dir` with its `file_path`, modification time (`written`) and split offset (`block`).

    `line_end` is the line separator and defaults to any of LF, CR and CRLF. Streaming reads treat files whose
    names start with `_` or `.` as still being written, and skip them until they are renamed.
    """
    options = {"lineSep": line_end, "recursiveFileLookup": True}
    if streaming:
        lines_df = spark.readStream.text(input_dir, **options).withColumn(
            "path", source_path()
        )
    else:
        input_files = InputFiles(spark, [input_dir])
        lines_df = input_files.with_paths(spark.read.text(input_files.paths, **options))
    return lines_df.select(
        relative_to(spark, input_dir, col("path")).alias("file_path"),
        col("_metadata.file_modification_time").alias("written"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based per-file `line_number` and a 0-based global `number` to unshuffled `read_text_lines` output.

    One scan counts the lines in each input split and a second numbers them within their partitions, so the
    lines are never shuffled. Only the counts, one row per split, are sorted.
    """
    split_keys = ["file_path", "block"]
    counts_df = lines_df.groupBy(*split_keys).count()
    first_line_number = (
        F.sum("count").over(Window.partitionBy("file_path").orderBy("block"))
        - col("count")
        + 1
    )
    global_offset = F.sum("count").over(Window.orderBy(*split_keys)) - col("count")
    offsets_df = counts_df.select(
        *split_keys,
        first_line_number.alias("line_number"),
        global_offset.alias("number"),
    )

    def add_index_within_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(count)
        for batch in batches:
            indices = [
                next(counters[key])
                for key in zip(*(batch[name].to_pylist() for name in split_keys))
            ]
            yield batch.append_column("place", pa.array(indices, pa.int64()))

    indexed_df = lookup_join(
        lines_df.mapInArrow(
            add_index_within_split, f"{lines_df.schema.toDDL()}, place bigint"
        ),
        offsets_df,
        split_keys,
        "inner",
    )
    return indexed_df.withColumns(
        {name: col(name) + col("place") for name in ("line_number", "number")}
    ).drop("block", "place")


def unpack_files(files_df: DataFrame, output_dir: str) -> str:
    """Write each row's `content` to its exact `file_path` under the new `output_dir`, and return that directory.

    Consecutive rows with the same path within a partition are concatenated into one file.
    """
    spark = files_df.sparkSession
    ship_package(spark)
    with staged(spark, output_dir) as staging_dir:
        staging_uri = storage.make_folder(spark, staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = storage.resolve_arrow_path(staging_uri)
            rows = (
                row
                for batch in batches
                for row in zip(batch["file_path"].to_pylist(), batch["content"])
            )
            for file_path, chunks in groupby(rows, itemgetter(0)):
                if {"", ".", ".."} & set(file_path.split("/")):
                    raise ValueError(f"{file_path!r} is not a plain relative path")
                filesystem.create_dir(posixpath.dirname(f"{root}/{file_path}"))
                with filesystem.open_output_stream(
                    f"{root}/{file_path}", compression=None, buffer_size=1 << 16
                ) as stream:
                    stream.writelines(content.as_buffer() for _, content in chunks)
            yield from ()

        contents_df = files_df.select("file_path", col("content").cast("binary"))
        contents_df.mapInArrow(write_partition, "file_path string").write.format(
            "noop"
        ).mode("append").save()
    return output_dir


def unpack_lines(df: DataFrame, text_col: str, order_col: str, output_dir: str) -> str:
    """Write `text_col` as one line per row using `unpack_files`, sorted by `order_col` within each file.

    Lines are streamed, so a whole file is never held in memory.
    """
    sorted_df = df.repartition("file_path").sortWithinPartitions("file_path", order_col)
    return unpack_files(
        sorted_df.select("file_path", concat(text_col, lit("\n")).alias("content")),
        output_dir,
    )

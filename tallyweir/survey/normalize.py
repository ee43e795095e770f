"""Normalize the processed table into one fact, three dimension and four bridge tables, and denormalize them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tallyweir.functions.conditions import any_null, any_of
from tallyweir.functions.text import distinct_items
from tallyweir.operators.constraints import key_violations
from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.shaping import union_all
from tallyweir.session import materialize, run_concurrently
from tallyweir.sources.publications import unfinished
from tallyweir.sources.storage import escape_glob
from tallyweir.sources.versions import get_current_version_path, new_version
from tallyweir.survey.dimensions import (
    NAME_KEY,
    distinct_names,
    merge_names,
    number_names,
    open_dimensions,
)
from tallyweir.survey.schema import (
    ANSWER_COLUMNS,
    BRIDGES,
    COUNTRY,
    DIMENSIONS,
    FACT_TABLE,
    NORMALIZED_TABLES,
    Bridge,
    Dimension,
)


def filter_complete_responses(processed: DataFrame) -> DataFrame:
    """Return the responses that have all eight answers."""
    return processed.filter(~any_null(ANSWER_COLUMNS))


def build_dimension_lookup(
    answers: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> LookupTable:
    """Build a lookup from the dimension names in `answers` to surrogate ids."""
    return LookupTable(
        number_names(distinct_names(answers, dimensions)), NAME_KEY, stored=True
    )


def build_fact_rows(answers: DataFrame, key: str, id_lookup: LookupTable) -> DataFrame:
    """Return each answer's `key` and single-valued columns, with `country_id` in place of the country name."""
    keyed = answers.withColumns({"kind": lit(COUNTRY.kind), "name": col("country")})
    joined = id_lookup.join(
        keyed.select(key, "years_code", "years_code_pro", "ed_level", *NAME_KEY)
    )
    return joined.select(
        key, "years_code", "years_code_pro", col("id").alias("country_id"), "ed_level"
    )


def explode_list_items(
    answers: DataFrame, key: str, bridges: Sequence[Bridge] = BRIDGES
) -> DataFrame:
    """Return one row per list item, including duplicates: `bridge`, the answer's `key`, `kind` and `name`."""
    list_structs = [
        struct(
            lit(bridge.folder).alias("bridge"),
            lit(bridge.dimension.kind).alias("kind"),
            col(bridge.column).alias("names"),
        )
        for bridge in bridges
    ]
    unpivoted = answers.select(key, inline(array(*list_structs)))
    return unpivoted.select("bridge", key, "kind", explode("names").alias("name"))


def build_bridge_rows(
    answers: DataFrame,
    key: str,
    id_lookup: LookupTable,
    bridges: Sequence[Bridge] = BRIDGES,
) -> DataFrame:
    """Return the rows of `explode_list_items` with each name replaced by its `item_id`, which is null for a null item."""
    return id_lookup.join(explode_list_items(answers, key, bridges)).select(
        "bridge", key, col("id").alias("item_id")
    )


def build_stable_dimension_lookup(answers: DataFrame, id_store: str) -> LookupTable:
    """Like `build_dimension_lookup`, but reuse the ids persisted in the folder `id_store` and add new names to it."""
    stored_dimensions = open_dimensions(answers.sparkSession, id_store)
    merge_names(stored_dimensions, distinct_names(answers))
    return LookupTable(stored_dimensions.read(), NAME_KEY)


def normalize(
    processed: DataFrame, id_store: str | None = None
) -> dict[str, DataFrame]:
    """Return the eight normalized tables, keyed by folder name. Identical responses are not deduplicated.

    Without an `id_store`, dimension ids are reassigned on every run, so a new name shifts the ids after it.
    """
    # Materialize the ids once. They depend on partitioning, so recomputing them per table could give different ids.
    answers = materialize(
        filter_complete_responses(processed).select(
            monotonically_increasing_id().alias("answer_id"), *ANSWER_COLUMNS
        )
    )
    id_lookup = (
        build_stable_dimension_lookup(answers, id_store)
        if id_store
        else build_dimension_lookup(answers)
    )
    tables = {
        dim.folder: id_lookup.rows.filter(col("kind") == dim.kind).select("id", "name")
        for dim in DIMENSIONS
    }
    tables[FACT_TABLE] = build_fact_rows(
        answers, "answer_id", id_lookup
    ).withColumnRenamed("answer_id", "id")
    for bridge in BRIDGES:
        bridge_rows = build_bridge_rows(answers, "answer_id", id_lookup, [bridge])
        tables[bridge.folder] = bridge_rows.select(
            "answer_id", col("item_id").alias(bridge.dimension.id_column)
        )
    return tables


def write_normalized(
    processed: DataFrame, output: str, id_store: str | None = None
) -> dict[str, DataFrame]:
    """Atomically replace the eight Parquet folders at `output` and return the written tables."""
    spark = processed.sparkSession
    tables = normalize(processed, id_store)
    with new_version(spark, output) as version:
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{version.path}/{name}")
                for name, df in tables.items()
            ],
        )
    return read_normalized(spark, output)


def read_normalized(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the current eight tables at `path`, whether they are versioned or published in place."""
    return read_table_folders(spark, get_current_version_path(spark, path))


def read_table_folders(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """Read the eight tables directly under `base_path`. Raise `RuntimeError` if they are only partially published."""
    if unfinished(spark, base_path):
        raise RuntimeError(
            f"The publication at {base_path} is not finished; wait for it, or repeat it if it was stopped"
        )
    path = escape_glob(base_path)
    return {
        folder: spark.read.schema(table.schema).parquet(f"{path}/{folder}")
        for folder, table in NORMALIZED_TABLES.items()
    }


def _collect_bridge_lists(
    facts: DataFrame,
    bridge_rows: DataFrame,
    item_column: str,
    list_columns: Sequence[str],
) -> DataFrame:
    """Add one sorted array per bridge to each fact row. Each array holds the items of a single response."""
    item_lists = bridge_rows.groupBy("answer_id").agg(
        *[
            sort_array(
                collect_list(when(col("bridge") == bridge.folder, col(item_column)))
            ).alias(name)
            for bridge, name in zip(BRIDGES, list_columns)
        ]
    )
    joined = facts.join(item_lists, "answer_id", "left")
    return joined.withColumns({name: coalesce(name, array()) for name in list_columns})


def union_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three dimensions into one table of `id`, `name` and `kind`."""
    return union_all(
        tables[dim.folder].withColumn("kind", lit(dim.kind)) for dim in DIMENSIONS
    )


def union_bridges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four bridges into one table of `answer_id`, the item's `id`, `bridge` and `kind`."""
    return union_all(
        tables[bridge.folder]
        .withColumnRenamed(bridge.dimension.id_column, "id")
        .withColumns({"bridge": lit(bridge.folder), "kind": lit(bridge.dimension.kind)})
        for bridge in BRIDGES
    )


def answers_with_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each answer with the sorted dimension ids of its four bridges, as `lah_ids` and so on."""
    facts = tables[FACT_TABLE].withColumnRenamed("id", "answer_id")
    return _collect_bridge_lists(
        facts,
        union_bridges(tables),
        "id",
        [f"{bridge.folder}_ids" for bridge in BRIDGES],
    )


def denormalize(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild the eight answers of every response from the normalized tables, with sorted lists."""
    name_lookup = LookupTable(union_dimensions(tables), ["kind", "id"])
    facts = (
        tables[FACT_TABLE]
        .withColumnRenamed("id", "answer_id")
        .withColumnRenamed(COUNTRY.id_column, "id")
    )
    facts = name_lookup.join(
        facts.withColumn("kind", lit(COUNTRY.kind))
    ).withColumnRenamed("name", "country")
    bridge_rows = name_lookup.join(union_bridges(tables))
    return _collect_bridge_lists(
        facts, bridge_rows, "name", [bridge.column for bridge in BRIDGES]
    ).select(*ANSWER_COLUMNS)


def find_natural_key_violations(answers: DataFrame, key: str) -> DataFrame:
    """Return the primary key violations that would result from using the column `key` as the answer id.

    Lists are exploded only for the few answers with an invalid id, or with a duplicate or null item.
    """
    invalid_ids = LookupTable(key_violations(answers, [key]), [key])
    has_invalid_item = [
        size(distinct_items(bridge.column)) < size(bridge.column) for bridge in BRIDGES
    ]
    candidates = invalid_ids.join(answers).filter(
        any_of([col(key).isNull(), col("n_rows") > 1, *has_invalid_item])
    )
    bridge_violations = key_violations(
        explode_list_items(candidates, key), ["bridge", key, "name"]
    )
    violations = bridge_violations.unionByName(
        invalid_ids.rows.withColumn("bridge", lit(FACT_TABLE)), allowMissingColumns=True
    )
    return violations.select(
        col("bridge").alias("table_name"),
        "violation",
        key,
        col("name").alias("item"),
        "n_rows",
    )

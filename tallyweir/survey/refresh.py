"""The yearly refresh: append a survey to the processed table and republish the normalized tables in place."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from tallyweir.operators.lookup import LookupTable
from tallyweir.session import temporary_tables
from tallyweir.sources.publications import Publication, unfinished
from tallyweir.sources.storage import escape_glob
from tallyweir.survey.cleaning import clean
from tallyweir.survey.normalize import (
    union_bridges,
    union_dimensions,
    normalize,
    read_table_folders,
)
from tallyweir.survey.schema import COUNTRY, FACT_TABLE, PROCESSED_SCHEMA


def refresh(
    survey: DataFrame, processed_path: str, output: str, load_id: str | None = None
) -> dict[str, DataFrame]:
    """Clean the raw `survey`, append it to the Parquet table at `processed_path` and publish that table under `output`.

    Idempotent: retrying after an interruption completes the refresh without appending any row twice.
    """
    append_survey(survey, processed_path, load_id)
    return publish_normalized(survey.sparkSession, processed_path, output)


def append_survey(
    survey: DataFrame, processed_path: str, load_id: str | None = None
) -> None:
    """Append the cleaned responses once per `load_id`, which defaults to their content hash.

    Response ids are kept if the survey has any. An interrupted append of another survey must be completed first.
    """
    spark = survey.sparkSession
    cleaned = clean(survey, ["response_id"] if "response_id" in survey.columns else [])
    publication = Publication(
        spark, processed_path, f"survey-{load_id or _compute_content_hash(cleaned)}"
    )
    if pending_loads := set(unfinished(spark, processed_path)) - {publication.name}:
        raise RuntimeError(
            f"{processed_path} holds only part of {', '.join(sorted(pending_loads))}; repeat that refresh first"
        )
    if not publication.is_finished():
        publication.write({"": cleaned})


def _compute_content_hash(df: DataFrame) -> str:
    """Return an order-independent hash of the rows. They are hashed as JSON to preserve nulls and array boundaries."""
    hash_sum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))
    return df.agg(sha2(concat_ws(":", count("*"), hash_sum), 256)).first()[0][:24]


def publish_normalized(
    spark: SparkSession, processed_path: str, output: str
) -> dict[str, DataFrame]:
    """Normalize `processed_path` into eight Parquet folders directly under `output` and return the written tables."""
    responses = spark.read.schema(PROCESSED_SCHEMA).parquet(
        escape_glob(processed_path), recursiveFileLookup=True
    )
    with temporary_tables(spark):
        Publication(spark, output).write(normalize(responses))
    return read_table_folders(spark, output)


def summarize_dimension_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total years of coding per dimension value, for the fact table and each bridge."""
    facts = tables[FACT_TABLE].select(
        col("id").alias("answer_id"), col(COUNTRY.id_column).alias("id"), "years_code"
    )
    countries = facts.withColumns(
        {"bridge": lit(FACT_TABLE), "kind": lit(COUNTRY.kind)}
    )
    references = (
        union_bridges(tables)
        .dropna(subset="id")
        .join(facts.drop("id"), "answer_id")
        .unionByName(countries)
    )
    totals = references.groupBy("bridge", "kind", "id").agg(
        count("*").alias("n_rows"), F.sum("years_code").alias("years")
    )
    named_totals = LookupTable(
        union_dimensions(tables), ["kind", "id"], stored=True
    ).join(totals, "inner", unique_keys=True)
    return named_totals.select(
        col("bridge").alias("table_name"),
        "id",
        "name",
        "n_rows",
        col("years").alias("years_sum"),
    )

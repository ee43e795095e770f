"""Pipeline entry points for the `survey_files`, `survey_responses` and `survey_processed` tables."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyweir.operators.shaping import union_all, repartition_small_scan
from tallyweir.session import materialize, new_scratch_path
from tallyweir.sources import catalog
from tallyweir.sources.csv_files import content_lines
from tallyweir.sources.folders import parent_folder, unpack_files
from tallyweir.sources.jdbc import Database, embedded_database
from tallyweir.sources.outputs import BatchLog, overwrite_table
from tallyweir.sources.tables import SCHEMAS, read_table, table_path
from tallyweir.streaming.uploads import ingest_uploads
from tallyweir.survey import (
    analysis,
    cleaning,
    dimensions,
    discovery,
    imputation,
    jobs,
    loading,
    normalize,
    profiling,
)
from tallyweir.survey.refresh import (
    summarize_dimension_usage,
    publish_normalized,
    refresh,
)
from tallyweir.survey.schema import (
    ANSWER_HEADERS,
    COUNTRY,
    PROCESSED_SCHEMA,
    TECHNOLOGIES,
)

DATABASE_URL_SETTING = "spark.tallyweir.database.url"


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def _read_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_processed")


def _read_complete_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.filter_complete_responses(_read_processed(spark, data_dir))


def _unpack_uploads(spark: SparkSession, data_dir: str) -> str:
    return unpack_files(
        read_table(spark, data_dir, "survey_files"), new_scratch_path(spark, "uploads")
    )


def _create_catalog_database(spark: SparkSession) -> str:
    name = f"tallyweir_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, name, new_scratch_path(spark, "catalog"))
    return name


def _open_sql_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database at `spark.tallyweir.database.url`, or a temporary embedded database if it is unset."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    return nullcontext(Database(spark, url)) if url else embedded_database(spark)


def survey_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded CSV files into one raw table, flagging malformed records."""
    lines_df = discovery.upload_lines(spark, _unpack_uploads(spark, data_dir))
    raw_df = discovery.raw_responses(
        lines_df, ["ResponseId", *ANSWER_HEADERS, "AISelect", "Remarks"]
    )
    return raw_df.drop("line").withColumnRenamed("a_i_select", "ai_select")


def survey_crawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the uploads as one catalog table and return the discovered columns."""
    uploads_dir = _unpack_uploads(spark, data_dir)
    database = _create_catalog_database(spark)
    return discovery.crawl(
        spark, uploads_dir, database, "raw", new_scratch_path(spark, "raw")
    )


def survey_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added columns, removed columns and type changes between consecutive yearly folders."""
    files_df = read_table(spark, data_dir, "survey_files").withColumnRenamed(
        "file_path", "path"
    )
    folders_df = files_df.select(parent_folder(col("path")).alias("folder")).distinct()
    return discovery.schema_drift(
        content_lines(repartition_small_scan(files_df)), folders_df
    )


def survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the uploads and return the processed table."""
    database = _create_catalog_database(spark)
    jobs.register_uploads(spark, database, "uploads", _unpack_uploads(spark, data_dir))
    return jobs.ingest(spark, database, "uploads", "processed")


def survey_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads into a processed table that includes each row's source file path."""
    output_dir = new_scratch_path(spark, "ingest")
    processed_log = BatchLog(
        spark, f"{output_dir}/processed", f"file_path string, {PROCESSED_SCHEMA}"
    )
    ingest_uploads(_unpack_uploads(spark, data_dir), processed_log, output_dir)
    return processed_log.read()


def survey_append_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw responses, append them to a copy of the processed table, and return the result."""
    database = _create_catalog_database(spark)
    table = catalog.open_appendable(
        spark, database, "processed", jobs.IDENTIFIED_SCHEMA
    )
    table.append("earlier-surveys", _read_processed(spark, data_dir))
    return jobs.append_responses(
        _read_raw(spark, data_dir), database, "processed", load="new-responses"
    )


def survey_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job and return each output answer with the ids from its bridge tables."""
    database = _create_catalog_database(spark)
    table_name = "survey_processed"
    catalog.register_folder(
        spark,
        database,
        table_name,
        table_path(data_dir, table_name),
        SCHEMAS[table_name],
    )
    return normalize.answers_with_ids(
        jobs.transform(
            spark, database, table_name, new_scratch_path(spark, "normalized")
        )
    )


def survey_yearly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a copy of the processed table, refresh it with the raw responses, and summarize dimension usage."""
    processed_dir = new_scratch_path(spark, "processed")
    output_dir = new_scratch_path(spark, "published")
    _read_processed(spark, data_dir).write.parquet(processed_dir)
    publish_normalized(spark, processed_dir, output_dir)
    return summarize_dimension_usage(
        refresh(_read_raw(spark, data_dir), processed_dir, output_dir)
    )


def survey_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the responses, load them into the database, and return reconciliation totals per table."""
    normalized_dir = new_scratch_path(spark, "normalized")
    normalize.write_normalized(_read_processed(spark, data_dir), normalized_dir)
    with _open_sql_database(spark) as target_db:
        rejected = loading.load_database(
            normalized_dir, target_db, new_scratch_path(spark, "rejected")
        )
        return materialize(loading.reconcile(target_db, rejected))


def survey_csv_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow on the uploads and return the responses denormalized from the database."""
    uploads_dir = _unpack_uploads(spark, data_dir)
    database = _create_catalog_database(spark)
    with _open_sql_database(spark) as target_db:
        jobs.run_workflow(
            uploads_dir, database, new_scratch_path(spark, "workflow"), target_db
        )
        return materialize(normalize.denormalize(loading.read_database(target_db)))


def survey_sql_preview(
    spark: SparkSession,
    data_dir: str,
    statement: str = "SELECT * FROM {table} LIMIT 10",
) -> DataFrame:
    """Run `statement` on the `raw` and `processed` views, save each result, and return a subset of columns."""
    previews = []
    for view_name, df in (
        ("raw", _read_raw(spark, data_dir)),
        ("processed", _read_processed(spark, data_dir)),
    ):
        df.createOrReplaceTempView(view_name)
        result_df = catalog.run_statement(
            spark,
            statement.format(table=view_name),
            new_scratch_path(spark, f"{view_name}-result"),
        )
        previews.append(
            result_df.select(
                lit(view_name).alias("source_table"),
                "response_id",
                "country",
                "ed_level",
            )
        )
    return union_all(previews)


def survey_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of missing value per raw column and survey year."""
    return profiling.profile_missing_values(_read_raw(spark, data_dir), ["survey_year"])


def survey_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw column."""
    return profiling.estimate_cardinalities(_read_raw(spark, data_dir))


def survey_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw response with its drop reason, or `kept` if it reaches the normalized tables."""
    return _read_raw(spark, data_dir).select(
        "response_id", "survey_year", cleaning.outcome().alias("outcome")
    )


def survey_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the responses and list items that would violate the database's primary key constraints."""
    return normalize.find_natural_key_violations(
        _read_complete_responses(spark, data_dir), "response_id"
    )


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension, assigning surrogate keys in name order."""
    return dimensions.number_names(
        dimensions.distinct_names(_read_complete_responses(spark, data_dir), [COUNTRY])
    ).drop("kind")


def technology_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language and database dimensions from used and wanted technologies, each with its own ids."""
    return dimensions.number_names(
        dimensions.distinct_names(
            _read_complete_responses(spark, data_dir), TECHNOLOGIES
        )
    )


def write_in_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension of free-text tool names, assigning surrogate keys in name order."""
    return dimensions.write_in_dimension(_read_raw(spark, data_dir), "other_tools")


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw table's names into the stored dimensions and compare their ids with a full rebuild."""
    dimension_table = dimensions.open_dimensions(
        spark, new_scratch_path(spark, "dimensions")
    )
    dimension_table.replace(
        dimensions.number_names(
            dimensions.distinct_names(_read_complete_responses(spark, data_dir))
        )
    )
    existing_df = dimension_table.read().withColumn("is_new", lit(False))
    inserted_df = dimensions.merge_names(
        dimension_table, dimensions.raw_names(_read_raw(spark, data_dir))
    )
    merged_df = existing_df.unionByName(inserted_df.withColumn("is_new", lit(True)))
    return dimensions.compare_with_rebuild(merged_df).withColumnRenamed(
        "kind", "dimension"
    )


def answers_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the answers fact table, keyed by response id."""
    answers_df = _read_complete_responses(spark, data_dir)
    return normalize.build_fact_rows(
        answers_df,
        "response_id",
        normalize.build_dimension_lookup(answers_df, [COUNTRY]),
    )


def answer_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows of all four bridge tables, keyed by response id."""
    answers_df = _read_complete_responses(spark, data_dir)
    return normalize.build_bridge_rows(
        answers_df,
        "response_id",
        normalize.build_dimension_lookup(answers_df, TECHNOLOGIES),
    )


def technology_popularity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who have used each technology and those who want to, by country."""
    return analysis.popularity_by_country(_read_processed(spark, data_dir))


def technology_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who want to keep using, stop using or adopt each technology."""
    return analysis.retention(_read_processed(spark, data_dir))


def language_database_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for languages and databases used together."""
    return analysis.language_database_pairs(_read_processed(spark, data_dir))


def experience_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate years of coding experience by country and education level."""
    return analysis.experience_by_education(_read_processed(spark, data_dir))


def language_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score languages with PageRank over edges from those respondents have used to those they want to adopt."""
    return analysis.language_flow_rank(_read_processed(spark, data_dir))


def professional_years_imputation(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Train and save a model of professional coding years, and return its held-out predictions."""
    processed_df = _read_processed(spark, data_dir)
    model = overwrite_table(
        imputation.train(processed_df, seed), new_scratch_path(spark, "model")
    )
    return imputation.predict(processed_df, model)

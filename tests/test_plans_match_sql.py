"""Check that every deterministic plan returns the same rows as its reference SQL query."""

import pytest

from tallyweir.plans import (
    measurements,
    measurements_sql,
    models,
    models_sql,
    sensors,
    sensors_sql,
    survey,
    survey_sql,
)
from tests.helpers import assert_matches_sql

CASES = [
    (sensors.sensor_ingest, sensors_sql.ACCEPTED_MEASUREMENTS),
    (sensors.sensor_ingest_stream, sensors_sql.ACCEPTED_MEASUREMENTS),
    (sensors.readings_to_minute_report, sensors_sql.READINGS_MINUTE_REPORT),
    (sensors.readings_to_minute_report_stream, sensors_sql.READINGS_MINUTE_REPORT),
    (sensors.reading_validation, sensors_sql.READING_VALIDATION_RESULTS),
    (sensors.reading_temperatures, sensors_sql.READING_TEMPERATURES),
    (sensors.reading_dedup_first, sensors_sql.FIRST_READING_PER_PAYLOAD),
    (sensors.reading_dedup_stream, sensors_sql.DEDUPLICATED_READINGS),
    (sensors.reading_outcomes, sensors_sql.READING_OUTCOMES),
    (sensors.registry_screen, sensors_sql.REGISTRY_FILTERED_READINGS),
    (sensors.register_new_sensors, sensors_sql.NEW_SENSORS),
    (sensors.registry_upsert, sensors_sql.REGISTRY_CHANGES),
    (sensors.registry_upsert_stream, sensors_sql.REGISTRY_FAILURE_TIMES),
    (sensors.sensor_failures, sensors_sql.SENSOR_FAILURES),
    (sensors.fleet_health_by_location, sensors_sql.FLEET_HEALTH),
    (measurements.message_decode, measurements_sql.DECODED_MESSAGES),
    (measurements.retention_cutoff, measurements_sql.MESSAGE_RETENTION),
    (measurements.location_batches, measurements_sql.LOCATION_BATCHES),
    (measurements.location_report_maps, measurements_sql.LOCATION_REPORT_MAPS),
    (measurements.minute_report_from_queue, measurements_sql.QUEUE_MINUTE_REPORT),
    (
        measurements.minute_report_within_retention,
        measurements_sql.RETAINED_MINUTE_REPORT,
    ),
    (measurements.minute_report_from_export, measurements_sql.QUEUE_MINUTE_REPORT),
    (measurements.minute_report_from_csv, measurements_sql.DUMP_MINUTE_REPORT),
    (measurements.minute_report_merge, measurements_sql.MERGED_MINUTE_MEANS),
    (measurements.location_csv_export, measurements_sql.EXPORTED_MEASUREMENTS),
    (measurements.location_coverage, measurements_sql.LOCATION_COVERAGE),
    (measurements.report_gaps, measurements_sql.REPORT_GAPS),
    (measurements.location_moving_average, measurements_sql.FIVE_MINUTE_MOVING_MEANS),
    (measurements.sensor_minute_means, measurements_sql.SENSOR_MINUTE_MEANS),
    (measurements.location_status_summary, measurements_sql.LOCATION_STATUS_SUMMARY),
    (measurements.queue_drain_stream, measurements_sql.DRAINED_MESSAGES),
    (measurements.critical_alert_stream, measurements_sql.CRITICAL_MESSAGE_ALERTS),
    (measurements.minute_means_stream, measurements_sql.ON_TIME_MINUTE_MEANS),
    (measurements.scheduled_minute_reports, measurements_sql.HOURLY_RUN_REPORTS),
    (survey.survey_csv_scan, survey_sql.UPLOADED_RECORDS),
    (survey.survey_crawl_catalog, survey_sql.UPLOADED_COLUMNS),
    (survey.survey_schema_drift, survey_sql.SCHEMA_DRIFT),
    (survey.survey_ingest, survey_sql.CLEANED_UPLOADS),
    (survey.survey_ingest_stream, survey_sql.CLEANED_UPLOADS_BY_FILE),
    (survey.survey_append_processed, survey_sql.PROCESSED_AFTER_APPEND),
    (survey.survey_yearly_refresh, survey_sql.REFRESHED_NAME_TOTALS),
    (survey.survey_database_load, survey_sql.LOADED_TABLE_TOTALS),
    (survey.survey_csv_to_database, survey_sql.LOADED_UPLOADS),
    (survey.survey_missing_profile, survey_sql.MISSING_PROFILE),
    (survey.survey_drop_reasons, survey_sql.DROP_REASONS),
    (survey.survey_key_violations, survey_sql.KEY_VIOLATIONS),
    (survey.country_dimension, survey_sql.COUNTRY_DIMENSION),
    (survey.technology_dimensions, survey_sql.TECHNOLOGY_DIMENSIONS),
    (survey.write_in_dimension, survey_sql.WRITE_IN_DIMENSION),
    (survey.dimension_upsert, survey_sql.MERGED_DIMENSIONS),
    (survey.answers_fact, survey_sql.ANSWER_FACTS),
    (survey.answer_bridges, survey_sql.ANSWER_BRIDGES),
    (survey.technology_popularity_by_country, survey_sql.POPULARITY_BY_COUNTRY),
    (survey.technology_retention, survey_sql.TECHNOLOGY_RETENTION),
    (survey.language_database_pairs, survey_sql.LANGUAGE_DATABASE_PAIRS),
    (survey.experience_by_education, survey_sql.EXPERIENCE_BY_EDUCATION),
    (survey.language_flow_rank, survey_sql.LANGUAGE_FLOW_SCORES),
    (models.embed_request_scan, models_sql.PARSED_REQUESTS),
    (models.embed_batch_transform, models_sql.RECORD_VECTORS),
    (models.embed_plain_files, models_sql.LINE_VECTORS),
    (models.sentence_embeddings, models_sql.SENTENCE_VECTORS),
    (models.vector_mean_pool, models_sql.LABEL_MEAN_VECTORS),
    (models.generated_text_cleanup, models_sql.CLEANED_ASSISTANT_TURNS),
    (models.citation_generation, models_sql.CITATIONS),
    (models.citation_requests_stream, models_sql.CITATIONS_WITH_TIMESTAMPS),
    (models.score_requests_stream, models_sql.PROMPT_CLASSES),
]
parametrize_cases = pytest.mark.parametrize(
    ("run", "sql"), CASES, ids=[run.__name__ for run, _ in CASES]
)


@parametrize_cases
def test_matches_sql_on_sample_data(spark, sample_dir, run, sql):
    assert_matches_sql(run(spark, sample_dir), sample_dir, sql)


@parametrize_cases
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_dir, large_table_plans, run, sql
):
    assert_matches_sql(run(spark, odd_dir), odd_dir, sql)

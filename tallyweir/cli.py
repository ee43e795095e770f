"""Command-line interface with one subcommand per job. Options are derived from each function's signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tallyweir.images.jobs import augment_folder, scan_folder
from tallyweir.models.jobs import run_inference_job, embed_folder, open_model
from tallyweir.plans import images, measurements, models, sensors, survey
from tallyweir.session import build_session
from tallyweir.sources import catalog, versions
from tallyweir.sources.folders import read_text_lines
from tallyweir.sources.jdbc import Database
from tallyweir.sources.outputs import overwrite_table, read_published
from tallyweir.sources.tables import read_with_schema, read_stream_with_schema
from tallyweir.streaming import minutes, prompts, queue, readings
from tallyweir.survey import discovery, imputation, loading, refresh
from tallyweir.survey import jobs as survey_jobs
from tallyweir.telemetry import dumps, receiver, reports
from tallyweir.telemetry.calibration import calibrate
from tallyweir.telemetry.events import parse_events
from tallyweir.telemetry.ingest import SensorIngest
from tallyweir.telemetry.messages import write_messages
from tallyweir.telemetry.minute_table import MinuteTable
from tallyweir.telemetry.registry import (
    open_registry,
    register_new,
    merge_and_overwrite,
)

COMMANDS: dict[str, Callable[..., None]] = {}
QUERY_PLANS = {
    name: function
    for module in (survey, sensors, measurements, models, images)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def command(
    function: Callable[..., None], commands: dict[str, Callable[..., None]] = COMMANDS
) -> Callable[..., None]:
    commands[function.__name__.replace("_", "-")] = function
    return function


def _load_database_config(
    spark: SparkSession, url: str, properties_file: str | None
) -> Database:
    """Build the JDBC config, reading credentials from a JSON file to keep them out of the process list."""
    return Database(
        spark,
        url,
        json.loads(Path(properties_file).read_text()) if properties_file else {},
    )


@command
def catalog_create(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database at --location if it does not already exist."""
    catalog.create_database(spark, database, location)


@command
def survey_crawl(
    spark: SparkSession,
    root: str,
    database: str,
    table: str,
    location: str,
    max_columns: int = discovery.MAX_COLUMNS,
) -> None:
    """Infer the schema of the CSV uploads under --root and register them as one table."""
    discovery.crawl(spark, root, database, table, location, max_columns).show(
        max_columns, truncate=False
    )


@command
def survey_ingest(
    spark: SparkSession,
    database: str,
    input_table: str,
    output_table: str,
    root: str | None = None,
    every: str | None = None,
) -> None:
    """Clean new uploads and append them to the processed table. --root registers the input table first."""
    if root:
        survey_jobs.register_uploads(spark, database, input_table, root)
    survey_jobs.ingest(spark, database, input_table, output_table, every)


@command
def survey_normalize(
    spark: SparkSession,
    database: str,
    input_table: str,
    output: str,
    id_store: str | None = None,
) -> None:
    """Normalize the processed table into fact, dimension and bridge tables. --id-store keeps IDs stable across runs."""
    survey_jobs.transform(spark, database, input_table, output, id_store)


@command
def survey_refresh(
    spark: SparkSession,
    source: str,
    processed: str,
    output: str,
    load: str | None = None,
) -> None:
    """Idempotently append a raw survey to --processed and republish the eight tables directly under --output."""
    refresh.refresh(
        read_with_schema(spark, source, "survey_responses"), processed, output, load
    )


@command
def survey_train(spark: SparkSession, source: str, model: str, seed: int = 0) -> None:
    """Train and save a model that predicts years of professional coding from processed responses."""
    overwrite_table(
        imputation.train(read_with_schema(spark, source, "survey_processed"), seed),
        model,
    )


@command
def survey_impute(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Predict years of paid coding for processed responses with a model from survey-train."""
    overwrite_table(
        imputation.predict(
            read_with_schema(spark, source, "survey_processed"),
            read_published(spark, model),
        ),
        output,
    )


@command
def survey_load(
    spark: SparkSession,
    source: str,
    url: str,
    quarantine: str,
    properties_file: str | None = None,
) -> None:
    """Load the normalized tables into the JDBC database at --url and show a reconciliation report."""
    target_db = _load_database_config(spark, url, properties_file)
    loading.reconcile(
        target_db, loading.load_database(source, target_db, quarantine)
    ).show(truncate=False)


@command
def survey_workflow(
    spark: SparkSession,
    root: str,
    database: str,
    workspace: str,
    url: str,
    properties_file: str | None = None,
) -> None:
    """Run the survey pipeline end to end: register, ingest, normalize and load."""
    target_db = _load_database_config(spark, url, properties_file)
    loading.reconcile(
        target_db, survey_jobs.run_workflow(root, database, workspace, target_db)
    ).show(truncate=False)


@command
def survey_fetch(
    spark: SparkSession,
    url: str,
    table: str,
    output: str,
    limit: int = 0,
    properties_file: str | None = None,
) -> None:
    """Export a JDBC table to Parquet and show its first rows. --limit 0 exports all rows."""
    overwrite_table(
        loading.fetch_table(
            _load_database_config(spark, url, properties_file), table, limit
        ),
        output,
    ).show()


@command
def sql(spark: SparkSession, statement: str, output: str) -> None:
    """Run a SQL query against the catalog, write the result and show the first rows."""
    catalog.run_statement(spark, statement, output).show()


@command
def registry_import(spark: SparkSession, source: str, registry: str) -> None:
    """Initialize a sensor registry from a Parquet table with sensor_id and working_ok columns."""
    open_registry(spark, registry, read_with_schema(spark, source, "sensor_registry"))


@command
def registry_merge(
    spark: SparkSession, source: str, registry: str, only_new: bool = False
) -> None:
    """Register new sensors found in stored readings and, unless --only-new is set, flag failed sensors."""
    sensor_registry = open_registry(spark, registry)
    readings_df = read_with_schema(spark, source, "sensor_readings")
    (
        register_new(readings_df, sensor_registry)
        if only_new
        else merge_and_overwrite(sensor_registry, readings_df)
    ).show()


@command
def sensor_ingest(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    batch: int,
    json_events: bool = False,
    calibration: str | None = None,
) -> None:
    """Process readings into measurements, messages and alerts. Reuse a --batch number only to retry that batch."""
    job = SensorIngest(
        spark,
        registry,
        output,
        calibration=read_published(spark, calibration) if calibration else None,
    )
    if json_events:
        job.process(parse_events(read_text_lines(spark, source), batch), batch)
    else:
        job.process(read_with_schema(spark, source, "sensor_readings"), batch)


@command
def sensor_report(
    spark: SparkSession, source: str, registry: str, output: str, batch: int
) -> None:
    """Run sensor-ingest, then write the per-minute report for all its measurements."""
    reports.ingest_and_report(spark, source, registry, output, batch)


@command
def sensor_calibrate(spark: SparkSession, source: str, output: str) -> None:
    """Fit thermistor coefficients per location for use with sensor-ingest --calibration."""
    overwrite_table(
        calibrate(read_with_schema(spark, source, "sensor_readings")), output
    )


@command
def encode_messages(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> None:
    """Convert CSV measurement dumps to JSON Lines messages. --output must be a new directory."""
    write_messages(dumps.read_dumps(spark, [source], multiline), output)


@command
def receive(
    spark: SparkSession, source: str, path: str, output: str, multiline: bool = False
) -> None:
    """Batch measurements by location and print the status code. --source is queue or csv."""
    print(receiver.receive(spark, source, path, output, multiline).status_code)


@command
def export_locations(
    spark: SparkSession, source: str, path: str, output: str, multiline: bool = False
) -> None:
    """Write each location's measurements as CSV. --source is queue or csv."""
    receiver.export(spark, source, path, output, multiline).show(truncate=False)


@command
def minute_report(
    spark: SparkSession,
    source: str,
    path: str,
    output: str,
    multiline: bool = False,
    retention_seconds: int = 0,
) -> None:
    """Write the gap-filled mean temperature per location and minute. --source is queue or csv."""
    reports.write_report(
        spark,
        source,
        path,
        output,
        multiline,
        timedelta(seconds=retention_seconds) or None,
    )


@command
def export_report(spark: SparkSession, export: str, output: str) -> None:
    """Write the minute report of what export-locations wrote."""
    reports.report_export(spark, export, output)


@command
def batch_report(spark: SparkSession, source: str, path: str, output: str) -> None:
    """Compute per-minute means for each batch. --source is csv, or inline for Parquet with a records column."""
    batches = spark.read.parquet(path) if source == "inline" else [path]
    overwrite_table(reports.report_batches(spark, source, batches), output)


@command
def minute_merge(spark: SparkSession, source: str, table: str) -> None:
    """Merge queue messages into the table of per-minute means, skipping previously merged messages."""
    MinuteTable(spark, table).merge(read_with_schema(spark, source, "queue_messages"))


@command
def embed(
    spark: SparkSession, model: str, source: str, output: str, logged: bool = False
) -> None:
    """Write one mean sentence embedding per record in a JSON Lines directory."""
    embed_folder(
        spark, open_model(spark, model, "feature-extraction"), source, output, logged
    )


@command
def answer(
    spark: SparkSession, model: str, task: str, source: str, output: str
) -> None:
    """Answer stored prompts. --task is citation, text-generation, text-classification or feature-extraction."""
    run_inference_job(
        read_with_schema(spark, source, "prompt_requests"),
        open_model(spark, model, task),
        task,
        output,
    )


@command
def image_augment(spark: SparkSession, source: str, output: str, seed: int = 0) -> None:
    """Augment and normalize every JPEG in a directory and write the tensors."""
    augment_folder(spark, source, output, seed)


@command
def image_scan(spark: SparkSession, source: str, output: str) -> None:
    """List the JPEG files in a directory with their sizes and mean colours, flagging corrupt files."""
    scan_folder(spark, source, output)


@command
def stream_sensors(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    json_events: bool = False,
    every: str | None = None,
) -> None:
    """Run sensor-ingest on a stream of Parquet readings or JSON events."""
    if json_events:
        query = readings.start_event_ingest(
            read_text_lines(spark, source, streaming=True), registry, output, every
        )
    else:
        query = readings.start_ingest(
            read_stream_with_schema(spark, source, "sensor_readings"),
            registry,
            output,
            every,
        )
    query.awaitTermination()


@command
def stream_deduplicate(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> None:
    """Deduplicate streaming readings by payload within a one-hour window."""
    readings.start_deduplication(
        read_stream_with_schema(spark, source, "sensor_readings"), output, every=every
    ).awaitTermination()


@command
def stream_registry(
    spark: SparkSession, source: str, registry: str, every: str | None = None
) -> None:
    """Update the sensor registry from a stream of readings."""
    readings.start_registry_updates(
        read_stream_with_schema(spark, source, "sensor_readings"), registry, every
    ).awaitTermination()


@command
def stream_report(spark: SparkSession, messages: str, output: str) -> None:
    """Catch up on the messages that stream-sensors wrote and publish the minute report."""
    minutes.start_message_totals(spark, messages, output).awaitTermination()
    minutes.publish_report(spark, output)


@command
def stream_drain(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> None:
    """Parse incoming queue messages into typed columns and write each message once."""
    queue.start_drain(
        read_stream_with_schema(spark, source, "queue_messages"), output, every
    ).awaitTermination()


@command
def stream_alerts(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> None:
    """Emit one alert per incoming critical queue message."""
    queue.start_alerts(
        read_stream_with_schema(spark, source, "queue_messages"), output, every
    ).awaitTermination()


@command
def stream_minute_means(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> None:
    """Maintain per-minute means of incoming queue messages, accepting data up to one hour late."""
    minutes.start_minute_means(
        read_stream_with_schema(spark, source, "queue_messages"), output, every=every
    ).awaitTermination()


@command
def stream_hourly_reports(spark: SparkSession, source: str, output: str) -> None:
    """Report on queue messages received since the last run, grouped by delivery hour."""
    minutes.start_hourly_reports(
        read_stream_with_schema(spark, source, "queue_messages"), output
    ).awaitTermination()


@command
def stream_endpoint(
    spark: SparkSession,
    model: str,
    task: str,
    source: str,
    output: str,
    every: str | None = None,
) -> None:
    """Run streaming inference, processing each incoming prompt once."""
    requests_df = read_stream_with_schema(spark, source, "prompt_requests")
    prompts.start_endpoint(
        requests_df, open_model(spark, model, task), task, output, every
    ).awaitTermination()


@command
def superseded(spark: SparkSession, output: str) -> None:
    """List the obsolete version directories under --output that are safe to delete."""
    for name in versions.list_obsolete_versions(spark, output):
        print(f"{output}/{name}")


@command
def run(
    spark: SparkSession, plan: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query plan on a directory of Parquet tables, show the result and optionally write it."""
    result_df = QUERY_PLANS[plan](spark, data_dir)
    (overwrite_table(result_df, output) if output else result_df).show()


def build_parser(jobs: Mapping[str, Callable[..., None]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyweir")
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in jobs.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(
            inspect.signature(function, eval_str=True).parameters.values()
        )[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    type=int if parameter.annotation is int else str,
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    choices=QUERY_PLANS if parameter.name == "plan" else None,
                    metavar=parameter.name.upper(),
                )
    if run_parser := subparsers.choices.get("run"):
        run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
        run_parser.epilog = "plans:\n" + "\n".join(
            f"  {name}\n      {plan.__doc__}" for name, plan in QUERY_PLANS.items()
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., None]] = COMMANDS,
) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("command")]
    master = args.pop("master")
    overrides = dict(setting.split("=", 1) for setting in args.pop("conf"))
    job(build_session(master, overrides), **args)

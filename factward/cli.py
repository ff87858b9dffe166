"""Command-line interface with one subcommand per job. Cluster settings come from ``spark-submit`` as usual."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factward.hospital import LABEL_PREFIXES, RECORD_TABLES, SCHEMAS
from factward.models.encoders import DIMS, Encoder, HashingEncoder, NeuralEncoder
from factward.models.generators import NeuralGenerator, QuotingGenerator
from factward.models.vocabularies import load_vocabulary
from factward.operators.answering import Assistant
from factward.operators.deliveries import parse_lines
from factward.operators.domain import THRESHOLD
from factward.operators.forecasting import predict_next_month
from factward.operators.search.cells import ClusteringConfig
from factward.operators.search.clustered import clustered_knn_join
from factward.operators.search.kernel import SearchSpec
from factward.operators.typed_questions import answer_typed_questions
from factward.plans import (
    answering,
    curation,
    deliveries,
    evaluation,
    knowledge,
    reporting,
    stages,
    training,
)
from factward.plans.current_cases import case_store, refresh_case_table
from factward.plans.layout import OutputLayout
from factward.session import start_session
from factward.sources.cell_store import read_index, build_and_write_index
from factward.sources.csv import read_csv
from factward.sources.knowledge_store import KnowledgeStore
from factward.sources.parquet import read_parquet, write_parquet
from factward.streaming import files, questions, records
from factward.streaming.runner import Schedule, read_file_stream
from factward.workspace import scratch_scope

ARGUMENTS: dict[str, dict[str, Any]] = {
    "--inbase": {"required": True, "help": "folder that holds data_csv/NAME.csv"},
    "--out": {"required": True, "help": "folder of the stored datasets"},
    "--input": {
        "required": True,
        "help": "the job's input table: Parquet, or CSV if it is named *.csv",
    },
    "--to": {"required": True, "help": "folder to write the result to"},
    "--table": {"required": True, "choices": RECORD_TABLES},
    "--stage": {
        "action": "append",
        "choices": stages.STAGE_NAMES,
        "help": "run only this stage (repeatable)",
    },
    "--force": {"action": "store_true", "help": "redo finished stages too"},
    "--strict": {"action": "store_true", "help": "fail if any CSV record is damaged"},
    "--single-files": {
        "action": "store_true",
        "help": "write each table as one file, not a folder",
    },
    "--encoder": {"help": "a sentence-transformers model (default: word hashing)"},
    "--dims": {"type": int, "default": DIMS, "help": "components per vector"},
    "--vocabulary": {
        "type": load_vocabulary,
        "help": "a SentencePiece model or a tokenizer.json",
    },
    "--max-examples": {"type": int},
    "--model": {
        "help": "a transformers language model (default: quote the retrieved context)"
    },
    "--adapter": {"help": "a LoRA adapter for the model"},
    "--threshold": {"type": float, "default": THRESHOLD},
    "-k": {"type": int, "default": 1, "help": "neighbours or facts to retrieve"},
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day taken as today, as YYYY-MM-DD",
    },
    "--prefixed-labels": {
        "action": "store_true",
        "help": "labels read billing_amount_record_7, not KIND:SUBJECT",
    },
    "--cells": {
        "type": int,
        "help": "cells per knowledge base (default: the root of its size)",
    },
    "--probes": {
        "type": int,
        "help": "cells to visit (default: 8 plus the root of their number)",
    },
    "--index": {"required": True, "help": "folder written by the index command"},
    "--factor": {
        "type": int,
        "help": "number of copies (default: enough to reach --gigabytes)",
    },
    "--gigabytes": {"type": float, "default": 10.0},
    "--inbox": {"required": True, "help": "folder in which files arrive"},
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--checkpoint": {"required": True, "help": "folder for the job's progress"},
    "--every": {
        "help": 'keep running and look for files this often, e.g. "30 seconds"'
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions of the job's state, fixed at its first start",
    },
    "--data": {"required": True, "help": "folder that holds NAME.parquet per table"},
    "name": {"help": "a function of factward.queries, e.g. reports.top_visit_reasons"},
}
_READ_PATHS = ("inbase", "input", "index", "data", "out")
_ENCODER_ARGS = ("--encoder", "--dims")
_ASSISTANT_ARGS = ("--out", *_ENCODER_ARGS, "--model", "--adapter", "--threshold", "-k")
_STREAM_ARGS = ("--inbox", "--format", "--checkpoint", "--every", "--state-partitions")

Job = Callable[[SparkSession, Namespace], "DataFrame | None"]
COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Job], Job]:
    """Register a job as a subcommand. If the job returns a DataFrame, the CLI displays it."""

    def register(job: Job) -> Job:
        COMMANDS[name] = job, arguments
        return job

    return register


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return (read_csv if args.input.endswith(".csv") else read_parquet)(
        spark, args.input
    )


def _build_encoder(args: Namespace) -> Encoder:
    return (
        NeuralEncoder(args.encoder, args.dims)
        if args.encoder
        else HashingEncoder(args.dims)
    )


def _load_assistant(spark: SparkSession, args: Namespace) -> Assistant:
    generator = (
        NeuralGenerator(args.model, args.adapter) if args.model else QuotingGenerator()
    )
    options = {"generator": generator, "threshold": args.threshold, "k": args.k}
    return answering.load_assistant(spark, args.out, _build_encoder(args), **options)


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return read_file_stream(spark, args.inbox, SCHEMAS[table_name], args.format)


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.every, args.state_partitions)


@command(
    "run",
    "--inbase",
    "--out",
    "--stage",
    "--force",
    "--strict",
    *_ENCODER_ARGS,
    "--vocabulary",
)
def run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run the batch pipeline from CSV to training set, skipping completed stages."""
    stages.run_stages(
        spark,
        args.inbase,
        args.out,
        args.stage or stages.STAGE_NAMES,
        force=args.force,
        strict=args.strict,
        encoder=_build_encoder(args),
        vocabulary=args.vocabulary,
    )
    return None if args.stage else stages.dataset_sizes(spark, args.out)


@command("curate", "--inbase", "--out", "--strict", "--single-files")
def curate(spark: SparkSession, args: Namespace) -> None:
    """Clean and deduplicate the five CSV tables, write them to Parquet and quarantine malformed records."""
    curation.curate_tables(
        spark, args.inbase, args.out, strict=args.strict, single_files=args.single_files
    )


@command("report", "--out")
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the management report and show the top-ranked result for each question."""
    return reporting.write_hospital_report(
        curation.read_curated(spark, args.out), args.out
    ).filter("rank = 1")


@command("predict", "--out", "--as-of", "--to")
def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict which patients will visit in the calendar month after --as-of."""
    appointments_df = curation.read_curated(spark, args.out)["appointments"]
    return write_parquet(
        predict_next_month(appointments_df, args.as_of).drop("next_month_visits"),
        args.to,
    )


@command("scale", "--out", "--to", "--factor", "--gigabytes")
def scale(spark: SparkSession, args: Namespace) -> None:
    """Scale up the curated tables for load testing."""
    curated_dir = OutputLayout(args.out).curated_folder
    factor = args.factor or curation.factor_for_size(
        spark, curated_dir, int(args.gigabytes * 1e9)
    )
    curation.scale_tables(
        spark, curation.read_curated(spark, args.out), factor, args.to
    )


@command("training-set", "--input", "--to", "--vocabulary", "--max-examples")
def training_set(spark: SparkSession, args: Namespace) -> None:
    """Build tokenized training examples from a stored case table."""
    training.build_training_set(
        spark, args.input, args.to, args.vocabulary, max_examples=args.max_examples
    )


@command("load", "--inbox", "--to", "--every")
def load(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files (INBOX/TABLE/NAME.csv) into the raw lines table read by validate and merge."""
    files.start_loading(spark, args.inbox, args.to, args.every).awaitTermination()


@command("validate", "--input", "--out")
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a table of delivered CSV lines, load the valid ones and quarantine the rest."""
    return deliveries.validate_exports(_read_input(spark, args), args.out)


@command("merge", "--input", "--out", "--table")
def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge delivered CSV lines into a table's current state, which is initialized from the curated table."""
    merged_df = deliveries.merge_deliveries(
        _read_input(spark, args), args.out, RECORD_TABLES[args.table]
    )
    return merged_df.groupBy("origin").count()


@command("refresh-cases", "--input", "--out")
def refresh_cases(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered CSV lines into all five tables, then refresh the case table and its summaries."""
    cases_df = refresh_case_table(_read_input(spark, args), args.out)
    reporting.write_doctor_summary(cases_df, args.out)
    reporting.write_monthly_cases(cases_df, args.out)


@command("compact", "--out")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact every table and knowledge base, and print the obsolete directories that can be deleted."""
    tables = [
        deliveries.current_table(spark, args.out, table)
        for table in RECORD_TABLES.values()
    ]
    with suppress(FileNotFoundError):
        store = KnowledgeStore.open(spark, OutputLayout(args.out).knowledge)
        tables += map(store.table, store.names())
    for table in [*tables, case_store(spark, args.out)]:
        for obsolete_dir in table.compact(above=1):
            print(obsolete_dir)


@command("rebuild-kb", "--out", "--table", *_ENCODER_ARGS)
def rebuild_kb(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one knowledge base from its table's current state, including all merged changes."""
    store = KnowledgeStore.open(spark, OutputLayout(args.out).knowledge)
    current_df = deliveries.current_rows(spark, args.out, RECORD_TABLES[args.table])
    knowledge.rebuild_knowledge_base(
        store, current_df, RECORD_TABLES[args.table], _build_encoder(args)
    )


@command("refresh-kb", "--input", "--out", "--table", *_ENCODER_ARGS)
def refresh_kb(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update one knowledge base from delivered CSV lines."""
    store = KnowledgeStore.open(spark, OutputLayout(args.out).knowledge)
    table = RECORD_TABLES[args.table]
    changes_df = deliveries.curated_changes(
        parse_lines(_read_input(spark, args), table), table
    )
    knowledge.refresh_knowledge_base(store, changes_df, table, _build_encoder(args))


@command("train", "--input", "--out", *_ENCODER_ARGS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the domain classifier on a table with text and category columns."""
    answering.train_domain_classifier(
        _read_input(spark, args), args.out, _build_encoder(args)
    )


@command("answer", "--input", "--to", *_ASSISTANT_ARGS)
def answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a table of questions."""
    with scratch_scope(spark):
        answers_df = write_parquet(
            _load_assistant(spark, args).answer(_read_input(spark, args)), args.to
        )
    return answers_df.select("question", "completion")


@command("look-up", "--input", "--as-of", "--to", "--out")
def look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer questions that reference a patient name or record id by exact record lookup."""
    questions_df = _read_input(spark, args).withColumn("as_of", lit(args.as_of))
    with scratch_scope(spark):
        answers_df = write_parquet(
            answer_typed_questions(
                questions_df, deliveries.current_tables(spark, args.out)
            ),
            args.to,
        )
    return answers_df.select("question", "fact")


@command(
    "evaluate",
    "--input",
    "--as-of",
    "--to",
    "--out",
    *_ENCODER_ARGS,
    "--threshold",
    "-k",
    "--prefixed-labels",
)
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the stored classifier and knowledge bases on a table of hand-labelled questions."""
    assistant = answering.load_assistant(
        spark, args.out, _build_encoder(args), threshold=args.threshold, k=args.k
    )
    tables = deliveries.current_tables(spark, args.out)
    prefixes = LABEL_PREFIXES if args.prefixed_labels else None
    metrics = evaluation.evaluate_assistant(
        _read_input(spark, args), assistant, tables, args.as_of, args.to, prefixes
    )
    for metrics_df in metrics.values():
        metrics_df.show(50)


@command("index", "--input", "--to", "--dims", "--cells")
def index(spark: SparkSession, args: Namespace) -> None:
    """Build a clustered vector index from a table with vector_id, kb and embedding columns."""
    build_and_write_index(
        _read_input(spark, args), args.dims, args.to, ClusteringConfig(args.cells)
    )


@command("search", "--input", "--index", "--to", "-k", "--probes")
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a k-NN search against a clustered vector index for a table with query_id, kb and embedding columns."""
    vector_index = read_index(spark, args.index)
    queries_df = _read_input(spark, args)
    search_spec = SearchSpec(args.k, vector_index.centres.dims)
    return write_parquet(
        clustered_knn_join(queries_df, vector_index, search_spec, args.probes), args.to
    )


@command("query", "name", "--data", "--to")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query and write its result."""
    module, _, function = args.name.partition(".")
    return write_parquet(
        getattr(import_module(f"factward.queries.{module}"), function)(
            spark, args.data
        ),
        args.to,
    )


@command("stream-curate", *_STREAM_ARGS, "--table", "--to")
def stream_curate(spark: SparkSession, args: Namespace) -> None:
    """Stream raw rows into a curated table in append mode."""
    raw_df = _read_input_stream(spark, args, args.table)
    records.start_curation(
        raw_df, RECORD_TABLES[args.table], args.to, _build_schedule(args)
    ).awaitTermination()


@command("stream-ingest", *_STREAM_ARGS, "--table", "--out")
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming CSV lines into a table holding the latest state of each record."""
    lines_df = _read_input_stream(spark, args, "export_lines")
    table = RECORD_TABLES[args.table]
    layout = OutputLayout(args.out)
    path = layout.dataset(f"latest/{table.name}")
    quarantine_path = layout.quarantine(f"latest_{table.name}")
    records.start_ingest(
        lines_df, table, path, quarantine_path, _build_schedule(args)
    ).awaitTermination()


@command("stream-kb", *_STREAM_ARGS, "--table", "--out", *_ENCODER_ARGS)
def stream_kb(spark: SparkSession, args: Namespace) -> None:
    """Stream raw rows into their table's knowledge base."""
    raw_df = _read_input_stream(spark, args, args.table)
    table = RECORD_TABLES[args.table]
    path = OutputLayout(args.out).knowledge
    records.start_knowledge_feed(
        raw_df, table, path, _build_schedule(args), _build_encoder(args)
    ).awaitTermination()


@command("stream-summary", *_STREAM_ARGS, "--out", "--to")
def stream_summary(spark: SparkSession, args: Namespace) -> None:
    """Update each doctor's case count and mean cost from a stream of bills."""
    billable = records.materialize_billable(deliveries.current_tables(spark, args.out))
    bills_df = _read_input_stream(spark, args, "billing")
    records.start_doctor_summary(
        bills_df, billable, args.to, _build_schedule(args)
    ).awaitTermination()


@command("stream-answers", *_STREAM_ARGS, "--to", *_ASSISTANT_ARGS)
def stream_answers(spark: SparkSession, args: Namespace) -> None:
    """Answer questions as they arrive."""
    questions_df = _read_input_stream(spark, args, "questions")
    questions.start_answering(
        questions_df, _load_assistant(spark, args), args.to, _build_schedule(args)
    ).awaitTermination()


@command("stream-routes", *_STREAM_ARGS, "--to")
def stream_routes(spark: SparkSession, args: Namespace) -> None:
    """Count incoming questions by day and knowledge base."""
    questions.start_route_counts(
        _read_input_stream(spark, args, "questions"), args.to, _build_schedule(args)
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="factward", description="Hospital records to reports and answers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("factward").setLevel(logging.INFO)
    input_paths = [path for name, path in vars(args).items() if name in _READ_PATHS]
    result_df = args.job(start_session(input_paths), args)
    if result_df is not None:
        result_df.show(truncate=100)

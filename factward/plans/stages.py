"""The resumable end-to-end batch pipeline, from raw CSV to all output datasets.

A stage is finished when each of its outputs has Spark's success marker, and none is older than its inputs.
Writing an output removes its marker first, so a partially written stage is rerun along with all downstream stages.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, greatest, lit
from pyspark.sql.types import StructType

from factward.hospital import RECORD_TABLES
from factward.models.encoders import DEFAULT_ENCODER, Encoder
from factward.models.vocabularies import Vocabulary
from factward.operators.frames import union_by_name
from factward.plans.curation import curate_tables, read_curated
from factward.plans.knowledge import build_knowledge_base
from factward.plans.layout import OutputLayout, csv_path
from factward.plans.reporting import (
    build_case_table,
    write_doctor_summary,
    write_monthly_cases,
)
from factward.plans.training import build_training_set
from factward.sources.filesystem import Location
from factward.sources.knowledge_store import MANIFEST, KnowledgeStore
from factward.sources.parquet import count_pushdown_session, read_parquet

log = logging.getLogger(__name__)

STAGE_NAMES = (
    "curate_tables",
    "build_case_table",
    "summary_by_doctor",
    "cases_by_month",
    "build_knowledge_base",
    "build_training_set",
)


@dataclass(frozen=True)
class Stage:
    """A job, the input files that invalidate it when modified, and the completion markers it writes last."""

    run: Callable[[], object]
    inputs: Sequence[str]
    markers: Sequence[str]

    def is_finished(self, spark: SparkSession) -> bool:
        markers = [Location(spark, path) for path in self.markers]
        if not all(marker.exists() for marker in markers):
            return False
        finished_at = min(marker.modified_at() for marker in markers)
        inputs = [Location(spark, path) for path in self.inputs]
        return all(
            source.modified_at() <= finished_at for source in inputs if source.exists()
        )


def _success_markers(*folders: str) -> list[str]:
    return [f"{folder}/_SUCCESS" for folder in folders]


def run_stages(
    spark: SparkSession,
    input_dir: str,
    out: str,
    only: Collection[str] = STAGE_NAMES,
    *,
    force: bool = False,
    strict: bool = False,
    encoder: Encoder = DEFAULT_ENCODER,
    vocabulary: Vocabulary | None = None,
) -> list[str]:
    """Run the stages in ``only``, skipping finished ones unless ``force`` is set. Return the names of those run."""
    if unknown := set(only) - set(STAGE_NAMES):
        raise ValueError(f"no such stages: {sorted(unknown)}")
    layout = OutputLayout(out)
    raw_paths = [csv_path(input_dir, name) for name in RECORD_TABLES]
    curated_markers = _success_markers(*map(layout.curated, RECORD_TABLES))
    case_markers = _success_markers(layout.cases)
    stages = {
        "curate_tables": Stage(
            lambda: curate_tables(spark, input_dir, out, strict=strict),
            raw_paths,
            curated_markers,
        ),
        "build_case_table": Stage(
            lambda: build_case_table(read_curated(spark, out), out),
            curated_markers,
            case_markers,
        ),
        "summary_by_doctor": Stage(
            lambda: write_doctor_summary(read_parquet(spark, layout.cases), out),
            case_markers,
            _success_markers(layout.doctor_summary),
        ),
        "cases_by_month": Stage(
            lambda: write_monthly_cases(read_parquet(spark, layout.cases), out),
            case_markers,
            _success_markers(layout.monthly_cases),
        ),
        "build_knowledge_base": Stage(
            lambda: build_knowledge_base(spark, out, encoder),
            curated_markers,
            [f"{layout.knowledge}/{MANIFEST}"],
        ),
        "build_training_set": Stage(
            lambda: build_training_set(
                spark, layout.cases, layout.training_set, vocabulary
            ),
            case_markers,
            _success_markers(layout.training_set),
        ),
    }
    executed = []
    for name in STAGE_NAMES:
        if name in only and (force or not stages[name].is_finished(spark)):
            log.info("running %s", name)
            stages[name].run()
            executed.append(name)
    return executed


def dataset_sizes(spark: SparkSession, out: str) -> DataFrame:
    """Return ``stage, dataset, n_rows`` for every dataset written by a full run.

    Counts come from Parquet footers. Only knowledge bases with upserts are scanned, to exclude superseded rows.
    """
    layout = OutputLayout(out)
    count_session = count_pushdown_session(spark)
    store = KnowledgeStore.open(count_session, layout.knowledge)
    outputs = [
        *[("curate_tables", name, layout.curated(name)) for name in RECORD_TABLES],
        ("build_case_table", "cases", layout.cases),
        ("summary_by_doctor", "summary_by_doctor", layout.doctor_summary),
        ("cases_by_month", "appts_by_month", layout.monthly_cases),
        ("build_training_set", "training_set", layout.training_set),
    ]
    datasets = [
        (stage, name, read_parquet(count_session, path, StructType()))
        for stage, name, path in outputs
    ]
    datasets += [
        ("build_knowledge_base", name, store.read([name])) for name in RECORD_TABLES
    ]
    # The pushed-down count is null for an empty dataset. Spark assumes it is non-null and would drop a coalesce.
    n_rows = greatest(count("*"), lit(0)).alias("n_rows")
    return union_by_name(
        df.select(lit(stage).alias("stage"), lit(name).alias("dataset"), n_rows)
        for stage, name, df in datasets
    )

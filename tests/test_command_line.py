"""End-to-end tests of the CLI commands, from CSV input to persisted output."""

from __future__ import annotations

import shutil

import pytest

from factward.cli import COMMANDS, main
from factward.hospital import APPOINTMENTS, RECORD_TABLES
from factward.plans.layout import csv_path
from factward.plans.stages import dataset_sizes, run_stages
from factward.queries import cases, evaluation, reports, search
from factward.queries.inputs import curated, read_raw
from factward.sources.csv import write_csv
from factward.sources.knowledge_store import KnowledgeStore
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    get_file_mtimes,
    to_sorted_rows,
    count_scanned_rows,
    compute_reference_embedding,
)


def run_cli(command, *flags, **options):
    main([command, *flags, *[f"--{name}={value}" for name, value in options.items()]])


def assert_matches_sql(df, data_dir, sql):
    with create_duckdb_connection(data_dir) as conn:
        assert_same_rows(df, conn.sql(sql).to_arrow_table())


@pytest.fixture(scope="module")
def inbase(spark, awkward, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("exports"))
    for name in RECORD_TABLES:
        write_csv(read_raw(spark, awkward, name), csv_path(base_dir, name))
    return base_dir


@pytest.fixture(scope="module")
def finished(inbase, sample, tmp_path_factory):
    out = tmp_path_factory.mktemp("finished")
    run_cli("run", inbase=inbase, out=out)
    run_cli("train", input=f"{sample}/domain_examples.parquet", out=out)
    return out


@pytest.fixture
def out(finished, tmp_path):
    return shutil.copytree(finished, tmp_path / "out")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_cli(command, "--help")
    assert f"factward {command}" in capsys.readouterr().out


def test_full_run_writes_expected_datasets(spark, awkward, out):
    run_cli("report", out=out)
    for dataset, sql in {
        "cases": cases.CASE_TABLE_SQL,
        "summary_by_doctor": cases.SUMMARY_BY_DOCTOR_SQL,
        "appts_by_month": cases.CASES_BY_MONTH_SQL,
        "hospital_report": reports.HOSPITAL_REPORT_SQL,
    }.items():
        assert_matches_sql(spark.read.parquet(str(out / dataset)), awkward, sql)


def test_rerun_skips_completed_stages(spark, inbase, finished):
    mtimes_before = get_file_mtimes(finished)
    assert run_stages(spark, inbase, str(finished)) == []
    assert get_file_mtimes(finished) == mtimes_before


def test_partially_written_stage_reruns_with_downstream_stages(
    spark, inbase, finished, tmp_path
):
    def ignore_case_files(directory, names):
        return names[1:] + ["_SUCCESS"] if directory.endswith("cases") else []

    out = str(shutil.copytree(finished, tmp_path / "stopped", ignore=ignore_case_files))
    rerun_stages = run_stages(spark, inbase, out)
    assert rerun_stages == [
        "build_case_table",
        "summary_by_doctor",
        "cases_by_month",
        "build_training_set",
    ]
    assert_same_rows(dataset_sizes(spark, out), dataset_sizes(spark, str(finished)))


def test_dataset_sizes_scans_at_most_one_row_per_file(spark, finished):
    sizes_df = dataset_sizes(spark, str(finished))
    assert (
        0
        < count_scanned_rows(spark, sizes_df.collect)
        <= len(list(finished.rglob("part-*.parquet")))
    )
    path_templates = {
        "curate_tables": "curated_parquet/{}.parquet",
        "build_knowledge_base": "kb/kb={}",
    }
    for stage, dataset, n_rows in sizes_df.collect():
        assert (
            n_rows
            == spark.read.parquet(
                str(finished / path_templates.get(stage, "{}").format(dataset))
            ).count()
        )


def test_dataset_sizes_excludes_superseded_facts(spark, out):
    sizes_before = to_sorted_rows(dataset_sizes(spark, str(out)))
    table = KnowledgeStore.open(spark, str(out / "kb")).table("appointments")
    table.upsert(table.read())
    assert to_sorted_rows(dataset_sizes(spark, str(out))) == sizes_before


def test_dataset_sizes_reports_zero_for_empty_datasets(spark, tmp_path):
    (tmp_path / "data_csv").mkdir()
    for name, table in RECORD_TABLES.items():
        (tmp_path / f"data_csv/{name}.csv").write_text(
            "" if name == "doctors" else ",".join(table.schema.names)
        )
    run_stages(spark, str(tmp_path), str(tmp_path))
    assert to_sorted_rows(dataset_sizes(spark, str(tmp_path)), "n_rows") == [(0,)] * 14


def test_runs_only_selected_stage_and_rejects_unknown_stage(spark, inbase, out):
    assert run_stages(spark, inbase, str(out), ["cases_by_month"], force=True) == [
        "cases_by_month"
    ]
    with pytest.raises(ValueError, match="typo"):
        run_stages(spark, inbase, str(out), ["typo"])


def test_curate_writes_single_files_and_scale_replicates_them(
    spark, awkward, inbase, tmp_path
):
    run_cli("curate", "--strict", "--single-files", inbase=inbase, out=tmp_path)
    patients_path = tmp_path / "curated_parquet/patients.parquet"
    assert patients_path.is_file()
    assert_same_rows(
        spark.read.parquet(str(patients_path)), curated(spark, awkward, "patients")
    )
    run_cli("scale", out=tmp_path, to=tmp_path / "grown", gigabytes=0.0001)
    copy_counts_df = (
        spark.read.parquet(str(tmp_path / "grown/curated_parquet/patients.parquet"))
        .groupBy("copy_no")
        .count()
    )
    assert copy_counts_df.count() > 1 and set(
        to_sorted_rows(copy_counts_df, "count")
    ) == {(spark.read.parquet(str(patients_path)).count(),)}


def test_malformed_records_are_quarantined_or_fail_in_strict_mode(
    spark, tmp_path, caplog
):
    # Synthetic records, one of which is intentionally malformed.
    records = {"appointments": 'A1,,,,,"line one\nline two",\nA2,,,2025-02-30,,,\n'}
    (tmp_path / "data_csv").mkdir()
    for name, table in RECORD_TABLES.items():
        (tmp_path / f"data_csv/{name}.csv").write_text(
            f"{','.join(table.schema.names)}\n{records.get(name, '')}"
        )
    with pytest.raises(ValueError, match="1 damaged records of appointments"):
        run_cli("run", "--strict", inbase=tmp_path, out=tmp_path)
    assert not (tmp_path / "curated_parquet").exists()
    run_cli("curate", inbase=tmp_path, out=tmp_path)
    assert "1 damaged records of appointments" in caplog.text
    curated_df = spark.read.parquet(
        str(tmp_path / "curated_parquet/appointments.parquet")
    )
    assert to_sorted_rows(curated_df, "appointment_id", "reason_for_visit") == [
        ("a1", "line one\nline two")
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/csv/appointments"))
    assert to_sorted_rows(quarantined_df, "record", "problem") == [
        ("A2,,,2025-02-30,,,", "bad_value")
    ]


def test_delivered_file_is_loaded_validated_merged_and_queryable(spark, out, tmp_path):
    # The billing records and the question are synthetic.
    (tmp_path / "inbox/billing").mkdir(parents=True)
    (tmp_path / "inbox/billing/new.csv").write_text(
        "header\nB000777,,,,12.5,,\nB778,short\n"
    )
    (tmp_path / "asked.csv").write_text("question\nHow much is billing record 777?\n")
    run_cli("load", inbox=tmp_path / "inbox", to=tmp_path / "lines")
    run_cli("validate", input=tmp_path / "lines", out=out)
    assert to_sorted_rows(spark.read.parquet(str(out / "validation_report"))) == [
        ("new.csv", "billing", 2, 1, 0, 1, 0)
    ]
    run_cli("merge", input=tmp_path / "lines", out=out, table="billing")
    run_cli("rebuild-kb", out=out, table="billing")
    run_cli("compact", out=out)
    run_cli(
        "look-up",
        "--as-of=2026-01-01",
        input=tmp_path / "asked.csv",
        out=out,
        to=tmp_path / "answers",
    )
    answers = to_sorted_rows(spark.read.parquet(str(tmp_path / "answers")), "fact")
    assert "amount 12.5" in answers[0][0]
    assert (
        to_sorted_rows(
            KnowledgeStore.open(spark, str(out / "kb"))
            .read()
            .filter("fact_id = 'b000777'"),
            "fact",
        )
        == answers
    )


def test_answers_questions_from_csv(spark, out, tmp_path):
    # The questions are synthetic.
    (tmp_path / "asked.csv").write_text(
        "id,question\n1,Amount due on bill B7?\n2,Hello there\n"
    )
    run_cli("answer", input=tmp_path / "asked.csv", out=out, to=tmp_path / "answers")
    bill_answer, greeting_answer = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "answers")), "id", "is_domain", "completion"
    )
    assert bill_answer[1] and not greeting_answer[1]
    facts = to_sorted_rows(
        KnowledgeStore.open(spark, str(out / "kb")).read(["billing"]), "fact_id", "fact"
    )
    _, nearest_fact = max(
        facts,
        key=lambda fact: round(
            compute_reference_embedding(fact[1])
            @ compute_reference_embedding("Amount due on bill B7?"),
            9,
        ),
    )
    assert bill_answer[2].split() == nearest_fact.split()


def test_evaluate_writes_retrieval_routing_and_classification_metrics(
    spark, awkward, out, tmp_path
):
    questions_path = f"{awkward}/eval_questions.parquet"
    run_cli(
        "evaluate",
        "-k3",
        "--as-of=2025-01-01",
        input=questions_path,
        out=out,
        to=tmp_path,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "retrieval")),
        awkward,
        evaluation.EVALUATE_RETRIEVAL_SQL,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "routing")),
        awkward,
        evaluation.ROUTING_CONFUSION_SQL,
    )
    assert spark.read.parquet(str(tmp_path / "classification")).first().n > 0


def test_search_on_persisted_index_matches_sql(spark, awkward, tmp_path):
    run_cli(
        "index",
        input=f"{awkward}/fact_vectors.parquet",
        to=tmp_path / "index",
        dims=64,
        cells=3,
    )
    queries_path = f"{awkward}/query_vectors.parquet"
    run_cli(
        "search",
        "-k3",
        input=queries_path,
        index=tmp_path / "index",
        to=tmp_path / "hits",
        probes=3,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "hits")), awkward, search.KNN_JOIN_BY_KB_SQL
    )


def test_writes_predefined_query_results(spark, awkward, tmp_path):
    run_cli("query", "reports.top_visit_reasons", data=awkward, to=tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), awkward, reports.TOP_VISIT_REASONS_SQL
    )


def test_stream_curate_normalizes_and_deduplicates_csv_records(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    header = ",".join(APPOINTMENTS.schema.names)
    (tmp_path / "inbox/first.csv").write_text(
        f"{header}\nA1,,,2025-01-01,,,Booked\n a1,,,2025-01-01,,,BOOKED\n"
    )
    path_options = {name: tmp_path / name for name in ("inbox", "checkpoint", "to")}
    run_cli("stream-curate", format="csv", table="appointments", **path_options)
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "to")), "appointment_id", "status"
    ) == [("a1", "booked")]

"""Tests for physical plan properties that only matter on large tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from factward.hospital import BILLING, RECORD_TABLES
from factward.operators import (
    cases,
    cleaning,
    instructions,
    joins,
    lookups,
    quality,
    reports,
)
from factward.operators.joins import skew_safe_join, filter_by_key_ranges
from factward.plans.training import CASE_COLUMNS
from factward.queries import evaluation
from factward.queries import facts as fact_queries
from factward.queries import lookups as lookup_queries
from factward.queries import reports as report_queries
from factward.queries.inputs import read_all_curated, read_raw
from factward.session import (
    session_settings,
    clone_session,
    estimate_shuffle_partitions,
)
from factward.sources.revisions import VersionedTable
from factward.workspace import materialize
from tests.support import (
    get_final_plan,
    capture_write_plans,
    to_sorted_rows,
    count_scanned_rows,
    collect_shuffle_stats,
)

NUM_ROWS = 60_000


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling auto-broadcast and lowering AQE size thresholds to a few kilobytes."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with session_settings(spark, conf_overrides):
        yield


def generate_df(spark, *exprs, rows=NUM_ROWS):
    return spark.range(rows, numPartitions=8).selectExpr(*exprs)


@pytest.fixture
def patients(spark):
    return generate_df(
        spark,
        "string(id) AS patient_id",
        "'a' AS patient_first_name",
        "string(id) AS patient_last_name",
    )


@pytest.fixture
def appointments(spark):
    """Return skewed appointments, with a third of the rows belonging to patient 0."""
    return generate_df(
        spark,
        "md5(string(id)) AS appointment_id",
        "string(if(id % 3 = 0, 0, id)) AS patient_id",
        "date_from_unix_date(int(id % 700)) AS appointment_date",
        "'9:00:00' AS appointment_time",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_between_aggregations_on_join_key(
    as_if_large, appointments, patients, how
):
    def get_aggregation_plan(joined_df):
        return get_final_plan(
            joined_df.groupBy("patient_id").agg(dict.fromkeys(joined_df.columns, "max"))
        )

    counts_df = (
        patients.filter("patient_id != '1'")
        .groupBy("patient_id")
        .count()
        .filter("count > 0")
    )
    assert "skew=true" not in get_aggregation_plan(
        appointments.join(counts_df, "patient_id", how)
    )
    assert "skew=true" in get_aggregation_plan(
        skew_safe_join(appointments, counts_df, "patient_id", how)
    )


def test_join_patients_splits_skewed_partition(as_if_large, appointments, patients):
    assert "skew=true" in get_final_plan(
        cases.join_patients(appointments.distinct(), patients.distinct())
    )


def test_join_key_filter_is_pushed_down_to_both_scans(
    as_if_large, appointments, patients
):
    joined_df = cases.join_patients(
        materialize(appointments, "visits"), materialize(patients, "patients")
    )
    assert (
        get_final_plan(joined_df.filter("patient_id = '7'")).count(
            "EqualTo(patient_id,7)"
        )
        == 2
    )


def test_limit_rows_preserves_upstream_join_parallelism(
    as_if_large, appointments, patients
):
    plan = get_final_plan(
        instructions.limit_rows(
            cases.join_patients(appointments, patients), ["appointment_id"], 5
        )
    )
    assert "skew=true" in plan and "Coalesce" not in plan


def test_relevance_labels_scan_each_table_once(spark, awkward, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plans.append(get_final_plan(evaluation.relevance_labels(spark, awkward)))
    scan_counts = Counter(
        re.findall(
            r"/(patients|doctors|appointments|treatments|billing)\.parquet",
            "".join(plans),
        )
    )
    assert list(scan_counts.values()) == [1] * 5


def test_small_key_set_is_pushed_down_as_range_filters(spark):
    df = materialize(generate_df(spark, "format_string('t%06d', id) AS key"), "rows")
    keys_df = generate_df(
        spark,
        "format_string('t%06d', if(id < 90, 50000 + id, id * 7)) AS key",
        rows=100,
    )
    filtered_df = filter_by_key_ranges(df, keys_df, "key", most_ranges=3)
    assert (
        set(to_sorted_rows(keys_df)) <= set(to_sorted_rows(filtered_df))
        and filtered_df.count() < 200
    )
    assert "PushedFilters: [Or(" in get_final_plan(filtered_df)
    assert filter_by_key_ranges(df, keys_df, "key", most_keys=99) is df


def test_single_lookup_of_hot_key_splits_skewed_partition(
    spark, as_if_large, appointments, patients
):
    request_df = generate_df(spark, "'A' AS first_name", "'0' AS last_name", rows=1)
    assert "skew=true" in get_final_plan(
        lookups.records_by_name(request_df, patients, appointments)
    )


def test_next_appointment_avoids_join_explosion_on_hot_key(
    spark, appointments, patients
):
    """Joining every request to all of the patient's appointments would produce 1.2 billion rows."""
    requests_df = generate_df(
        spark,
        "'a' AS first_name",
        "string(id * 0) AS last_name",
        "date_from_unix_date(int(id % 500)) AS as_of",
    )
    result_df = lookups.next_appointment(requests_df, patients, appointments)
    assert to_sorted_rows(
        result_df.selectExpr("count_if(appointment_date = as_of + 1)", "count(*)")
    ) == [(NUM_ROWS, NUM_ROWS)]


def test_treatments_per_patient_avoids_join_explosion_on_shared_appointment_id(
    spark, patients
):
    """Joining patients to treatments on the shared appointment ID would produce 3.6 billion rows."""
    appointments_df = generate_df(
        spark, "string(id) AS patient_id", "string(id * 0) AS appointment_id"
    )
    treatments_df = generate_df(
        spark, "string(id) AS treatment_id", "string(id * 0) AS appointment_id"
    )
    counts_df = reports.treatments_per_patient(patients, appointments_df, treatments_df)
    assert to_sorted_rows(counts_df.groupBy("n_treatments").count()) == [
        (NUM_ROWS, NUM_ROWS)
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward):
    plan = get_final_plan(report_queries.treatments_per_patient(spark, awkward))
    assert {
        name
        for read_schema in re.findall(r"ReadSchema: (\S+)", plan)
        for name in re.findall(r"(\w+):", read_schema)
    } == {
        "patient_id",
        "appointment_id",
        "treatment_id",
    }
    assert "EqualTo(kind,bill_amount)" in get_final_plan(
        lookup_queries.lookup_by_key(spark, awkward)
    )


def test_treatment_facts_use_one_shuffle_and_no_python_udfs(spark, awkward):
    plan = get_final_plan(fact_queries.treatment_facts(spark, awkward))
    assert plan.count("Exchange ") == 1 and "Python" not in plan


def test_cloned_session_inherits_config_and_isolates_overrides(spark, as_if_large):
    overridden_key = "spark.sql.parquet.writeLegacyFormat"
    inherited_key = "spark.sql.autoBroadcastJoinThreshold"
    cloned_session = clone_session(spark, {overridden_key: "true"})
    assert (
        cloned_session.conf.get(overridden_key),
        cloned_session.conf.get(inherited_key),
        spark.conf.get(overridden_key),
    ) == ("true", "-1", "false")


def test_shuffle_partitions_scale_with_input_size():
    assert [
        estimate_shuffle_partitions(size_bytes, cores=8)
        for size_bytes in (0, 1 << 40, 100 << 40)
    ] == [16, 8192, 200_000]


def count_shuffled_rows(column, df):
    return sum(
        n_rows for columns, n_rows, _ in collect_shuffle_stats(df) if column in columns
    )


@pytest.mark.parametrize(
    "sequence", [[], ["version"]], ids=["by revision", "by sequence"]
)
def test_rows_unaffected_by_upserts_are_read_without_shuffle(
    spark, as_if_large, tmp_path, sequence
):
    def make_version_df(version, key_step):
        key_expr = f"nullif(string(id * {key_step}), '0') AS key"
        return generate_df(
            spark,
            key_expr,
            f"{version} AS version",
            "sha2(string(id), 512) AS text",
            rows=NUM_ROWS // key_step,
        )

    versions = [
        make_version_df("int(NULL)", 1),
        make_version_df(2, 12),
        make_version_df(1, 30),
    ]
    table = VersionedTable(spark, str(tmp_path), versions[0].schema, ["key"], sequence)
    for write, df in zip((table.overwrite, table.upsert, table.upsert), versions):
        write(df)
    latest_by_key = {
        row.key: tuple(row)
        for n in ((0, 2, 1) if sequence else (0, 1, 2))
        for row in versions[n].collect()
    }
    assert Counter(map(tuple, table.read().collect())) == Counter(
        latest_by_key.values()
    )
    assert count_shuffled_rows("text", table.read()) < NUM_ROWS // 4


def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(spark):
    id_exprs = [
        f"if(id % 5000 = 7, NULL, concat(if(id < 5000, 'x', ' X'), id % 5000)) AS id{n}"
        for n in range(3)
    ]
    value_exprs = (
        "date(NULL)",
        "array(0D, -0D, double('NaN'))[int(id % 3)]",
        "string(NULL)",
        "'Open'",
    )
    billing_df = generate_df(spark, *id_exprs, *value_exprs, rows=5100).toDF(
        *BILLING.schema.names
    )
    curated_df = cleaning.curate_for_storage(billing_df, BILLING)
    assert sorted(map(repr, curated_df.collect())) == sorted(
        map(repr, cleaning.curate(billing_df, BILLING).collect())
    )
    assert 0 < count_shuffled_rows("row", curated_df) < 200


def write_bills_export(base_dir, lines):
    (base_dir / "data_csv").mkdir()
    (base_dir / "data_csv/billing.csv").write_text(
        "\n".join([",".join(BILLING.schema.names), *lines]), "utf-8"
    )
    return str(base_dir)


def test_profiling_scales_tasks_with_row_count_and_repartitions_before_aggregating(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_CELLS_PER_TASK", 1000)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    n = 500 * n_tasks
    profile_df = quality.profile_columns(
        {
            "t": generate_df(
                spark, "id", "array('a', ' A', '', NULL)[id % 4] AS x", rows=n
            )
        }
    )
    assert to_sorted_rows(profile_df) == [
        ("t", "id", n, 0, 0, n, n),
        ("t", "x", n, n // 4, n // 4, 3, 2),
    ]
    first_shuffle = get_final_plan(profile_df).rpartition("Exchange ")[2]
    assert (
        f", {n_tasks}), REPARTITION_BY_NUM" in first_shuffle
        and "Aggregate" not in first_shuffle
    )


def test_salted_join_matches_plain_join_regardless_of_key_frequency_estimates(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_SHARE", 10)
    left_df = generate_df(
        spark, "nullif(if(id % 2 = 0, 0, id % 9), 1) AS key", "id", rows=300
    )
    right_df = generate_df(spark, "nullif(id % 7, 1) AS key", "id AS version", rows=14)
    for key_sample_df in (
        left_df,
        right_df,
        generate_df(spark, "id % 2 + 3 AS key", rows=100),
    ):
        joined_df = joins.salted_join(
            left_df, right_df, "key", xxhash64("id"), key_sample_df
        )
        assert to_sorted_rows(joined_df) == to_sorted_rows(
            left_df.join(right_df, "key")
        )


def test_case_table_spreads_hot_key_across_shuffle_partitions(
    spark, as_if_large, appointments, patients, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_SHARE", 200)
    treatments_df = appointments.selectExpr(
        "appointment_id", "patient_id", "md5(appointment_id) AS treatment_id"
    )
    tables = {
        "patients": patients,
        "doctors": generate_df(spark, "id AS doctor_id", rows=1000),
        "appointments": appointments.selectExpr(
            "*", "pmod(xxhash64(appointment_id), 1000) AS doctor_id"
        ),
        "treatments": treatments_df.drop("patient_id"),
        "billing": treatments_df.drop("appointment_id"),
    }
    joined_df = cases.case_table(tables)
    partition_sizes = [
        sizes
        for columns, _, sizes in collect_shuffle_stats(joined_df)
        if "appointment_id" in columns
    ]
    assert (
        partition_sizes
        and all(max(sizes) < sum(sizes) / 4 for sizes in partition_sizes)
        and joined_df.count() == NUM_ROWS
    )


@pytest.mark.parametrize(
    "columns", [CASE_COLUMNS, ["*"]], ids=["for training", "whole"]
)
def test_case_table_scans_and_merges_billing_once(spark, as_if_large, awkward, columns):
    joined_df = cases.case_table(read_all_curated(spark, awkward)).select(columns)
    assert count_scanned_rows(spark, joined_df.collect) == sum(
        read_raw(spark, awkward, name).count() for name in RECORD_TABLES
    )

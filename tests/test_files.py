from __future__ import annotations

import math
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from factward.session import run_concurrently, session_settings
from factward.sources.checked_csv import read_validated_csv
from factward.sources.csv import read_csv, write_csv
from factward.sources.filesystem import Location
from factward.sources.parquet import read_parquet, write_parquet, write_single_parquet
from factward.workspace import (
    CHECKPOINT_SETTING,
    _local_temp_dir,
    broadcast,
    materialize,
    scratch_scope,
)
from tests.support import assert_same_rows, frame, to_sorted_rows


@pytest.mark.parametrize("line_breaks", ["", "\n\r"])
def test_csv_round_trip_is_lossless(spark, tmp_path, line_breaks):
    rng, alphabet = random.Random(7), "\",\\ \t#'aN\x00\ufeff\u2028🙂" + line_breaks

    def generate_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
        )

    numbers = [None, 0.1, 1e300, math.nan, -math.inf]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    rows = [
        (generate_text(), rng.choice(numbers), rng.choice(dates), generate_text())
        for _ in range(3000)
    ]
    df = frame(spark, "a string, b double, c date, d string", rows)
    write_csv(df, str(tmp_path / "t"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "t"), df.schema, multiline=bool(line_breaks)), df
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        assert_same_rows(
            read_validated_csv(spark, str(tmp_path / "t"), df.schema).select(
                "values.*"
            ),
            df,
        )


def test_validated_csv_parses_or_flags_every_record_without_spurious_rows(
    spark, tmp_path
):
    # Synthetic lines, some of which are intentionally malformed.
    lines = [
        "n,text",
        '1,"one',
        "2,looks like a row",
        'end"',
        '3,"stray',
        "4,after",
        '5,"stray too',
        "",
        "n/a,x",
        "6",
    ]
    (tmp_path / "t.csv").write_bytes(
        "\r\n".join([*lines, "7,a,b", '8,a"b"', "9,"]).encode()
    )
    schema = StructType.fromDDL("n int, text string")
    validated_df = read_validated_csv(spark, str(tmp_path), schema)
    valid_rows = [(1, "one\r\n2,looks like a row\r\nend"), (4, "after"), (9, None)]
    assert (
        to_sorted_rows(validated_df.filter("problem IS NULL").select("values.*"))
        == valid_rows
    )
    assert dict(
        to_sorted_rows(validated_df.dropna(subset="problem"), "record", "problem")
    ) == {
        **dict.fromkeys(['3,"stray', '5,"stray too', '8,a"b"'], "quoting"),
        **{"n/a,x": "bad_value", "6": "field_count", "7,a,b": "field_count"},
    }
    with pytest.raises(ValueError, match="header"):
        read_validated_csv(spark, str(tmp_path), StructType(schema.fields[::-1]))


@pytest.mark.parametrize("multiline", [False, True])
def test_read_csv_strips_crlf_line_endings(spark, tmp_path, multiline):
    (tmp_path / "t.csv").write_bytes(b"a,b\r\n1,x\r\n2,y\r\n")
    assert to_sorted_rows(
        read_csv(spark, str(tmp_path / "t.csv"), multiline=multiline)
    ) == [(1, "x"), (2, "y")]


def test_schema_inference_keeps_times_of_day_as_strings(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "n,cost,day,time\n1,2.5,2025-01-31,8:00:00\n2,3,2025-02-01,17:45:00\n"
    )
    inferred_df = read_csv(spark, str(tmp_path / "t.csv"))
    assert dict(inferred_df.dtypes) == {
        "n": "int",
        "cost": "double",
        "day": "date",
        "time": "string",
    }


def test_invalid_values_become_null_unless_strict_and_swapped_columns_raise(
    spark, tmp_path
):
    path = tmp_path / "t.csv"
    path.write_text("a,b\nx,n/a\n")
    assert to_sorted_rows(read_csv(spark, str(path), "a string, b int")) == [
        ("x", None)
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(path), "a string, b int", strict=True).collect()
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(path), "b string, a string").collect()


def test_partitioned_overwrite_removes_stale_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [(None, None), ("2025-02", "")]
    write_parquet(
        frame(spark, "month string, note string", [("2025-01", "old")]), path, ["month"]
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert (
            to_sorted_rows(
                write_parquet(
                    frame(spark, "month string, note string", rows), path, ["month"]
                )
            )
            == rows
        )
    assert to_sorted_rows(read_parquet(spark, f"{path}/month=2025-02")) == [("",)]


def test_single_file_export_overwrites_existing_file_and_cleans_up(spark, tmp_path):
    for n_rows in (50, 3, 0):
        path = write_single_parquet(
            spark.range(n_rows, numPartitions=4), str(tmp_path), "numbers"
        )
        assert [
            entry.name for entry in tmp_path.iterdir() if entry.suffix != ".crc"
        ] == ["numbers.parquet"]
        assert (tmp_path / "numbers.parquet").is_file()
        assert to_sorted_rows(read_parquet(spark, path)) == [
            (row_id,) for row_id in range(n_rows)
        ]


def test_failed_export_preserves_existing_file(spark, tmp_path):
    path = write_single_parquet(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="stopped"):
        write_single_parquet(
            spark.range(2).selectExpr("int(raise_error('stopped')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert read_parquet(spark, path).count() == 2
    assert not [entry for entry in tmp_path.iterdir() if entry.is_dir()]


def test_export_raises_if_target_is_directory(spark, tmp_path):
    (tmp_path / "numbers.parquet").mkdir()
    with pytest.raises(IsADirectoryError):
        write_single_parquet(spark.range(1), str(tmp_path), "numbers")


def test_write_json_overwrites_file_at_uri_with_spaces(spark, tmp_path):
    location = Location(spark, f"file:{tmp_path}/a folder/note.json")
    for value in ({"long": "é" * 50}, [1]):
        location.write_json(value)
        assert location.read_json() == value


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    (outer_file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = materialize(
            spark.range(3, numPartitions=1), "numbers"
        ).inputFiles()
        assert Location(spark, scoped_file).exists()
    assert (
        Location(spark, outer_file).exists()
        and not Location(spark, scoped_file).exists()
    )


def test_scratch_scope_destroys_broadcasts_from_concurrent_jobs(spark):
    outer_broadcast = broadcast(spark, 1)
    with scratch_scope(spark):
        (scoped_broadcast,) = run_concurrently(spark, lambda: broadcast(spark, 2))
    assert (
        outer_broadcast._jbroadcast.isValid()
        and not scoped_broadcast._jbroadcast.isValid()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_local_temp_dir_fallback_raises_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        _local_temp_dir(master)

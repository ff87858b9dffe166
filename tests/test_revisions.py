from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from factward.sources.knowledge_store import KnowledgeStore
from factward.sources.revisions import VersionedTable
from tests.support import frame, to_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, SCHEMA, list(values))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), ["key"]
    )


def test_new_table_is_empty(table):
    assert not table.exists()
    assert (table.read().columns, table.read().count()) == (["key", "value"], 0)


def test_upsert_replaces_only_earlier_rows_with_matching_keys(table, rows):
    table.overwrite(rows(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)))
    table.append(rows(("a", 5)))
    table.upsert(rows(("a", 6), ("c", 7)))
    table.upsert(rows(("c", None)))
    table.append(rows(("a", 8)))
    assert to_sorted_rows(table.read()) == [
        (None, 4),
        ("a", 6),
        ("a", 8),
        ("b", 3),
        ("b", 3),
        ("c", None),
    ]


def test_upsert_with_sequence_ignores_stale_rows_after_compaction(spark, table, rows):
    table = VersionedTable(spark, table.path, table.schema, ["key"], sequence=["value"])
    table.upsert(rows(("a", 5), ("b", 1), ("c", 3)))
    table.compact()
    table.upsert(rows(("a", 4), ("b", 2), ("c", 3)))
    assert to_sorted_rows(table.read()) == [("a", 5), ("b", 2), ("c", 3)]


def test_uncommitted_revision_is_ignored_then_overwritten(table, rows):
    table.overwrite(rows(("a", 1)))
    rows(("a", 2), ("stray", 2)).write.parquet(f"{table.path}/revision=1")
    assert to_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(rows(("a", 3)))
    assert to_sorted_rows(table.read()) == [("a", 3)]


def test_table_does_not_exist_after_incomplete_initial_load(table, rows):
    rows(("a", 1)).write.parquet(f"{table.path}/revision=0")
    assert not table.exists()


def test_compaction_preserves_rows_and_returns_obsolete_paths(table, rows):
    table.overwrite(rows(("a", 1), ("b", 1)))
    table.upsert(rows(("a", 2)), "batch-7")
    assert table.compact() == [
        f"{table.path}/revision={revision}" for revision in (0, 1)
    ]
    assert to_sorted_rows(table.read()) == [("a", 2), ("b", 1)]
    assert all("revision=2" in file for file in table.read().inputFiles())
    assert table.has_label("batch-7") and not table.has_label("batch-8")


def test_compaction_threshold_limits_live_revisions(table, rows):
    for i in range(9):
        table.upsert(rows(("ab"[i % 2], i)))
        table.compact(above=3)
        assert len(table.live_revisions()) <= 3
    assert to_sorted_rows(table.read()) == [("a", 8), ("b", 7)]


def test_overwrite_discards_previous_changes(table, rows):
    table.upsert(rows(("a", 1)))
    table.overwrite(rows())
    assert to_sorted_rows(table.read()) == []


def test_knowledge_bases_are_loaded_by_exact_name(spark, tmp_path):
    names = ["", "007", "Doctors", "a b/c=%41", "doctors", "naïve", "x*", "{y}"]
    vectors_df = frame(
        spark, "kb string, fact_id string", [(name, name) for name in names]
    )
    KnowledgeStore.write(vectors_df, str(tmp_path))
    store = KnowledgeStore.open(spark, str(tmp_path))
    assert store.names() == names
    assert to_sorted_rows(store.read()) == to_sorted_rows(vectors_df)
    assert to_sorted_rows(store.read(["doctors", "unknown"])) == [
        ("doctors", "doctors")
    ]
    assert len(store.read(["doctors"]).inputFiles()) == 1
    assert to_sorted_rows(store.read(["unknown"])) == []


def test_store_rejects_mismatched_encoder(spark, tmp_path):
    KnowledgeStore.open_or_create(spark, str(tmp_path), "first")
    with pytest.raises(ValueError, match="encoder first"):
        KnowledgeStore.open_or_create(spark, str(tmp_path), "second")

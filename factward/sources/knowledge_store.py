"""Knowledge base storage: one ``kb=NAME`` Parquet partition per knowledge base, plus a shared manifest."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from factward.hospital import (
    DELIVERY_FIELDS,
    DELIVERY_ORDER,
    PACKED_VECTOR,
    TEXT,
    schema_of,
)
from factward.operators.frames import empty_frame, union_by_name
from factward.session import run_concurrently
from factward.sources.filesystem import Location
from factward.sources.parquet import HIVE_DEFAULT_PARTITION
from factward.sources.revisions import REVISION, VersionedTable

FACT_SCHEMA = StructType(
    [
        *schema_of(fact_id=TEXT, fact=TEXT, record_id=TEXT, embedding=PACKED_VECTOR),
        *DELIVERY_FIELDS,
    ]
)
MANIFEST = "_manifest.json"

# Ids, sentences and vectors have high cardinality, so Parquet would build a dictionary only to discard it.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "zstd"}


def _overwrite_kb_partitions(rows: DataFrame, path: str) -> None:
    writer = rows.withColumn(REVISION, lit(0)).write.options(
        **_WRITE_OPTIONS, partitionOverwriteMode="static"
    )
    writer.mode("overwrite").parquet(path, partitionBy=["kb", REVISION])


@dataclass(frozen=True)
class KnowledgeStore:
    """A collection of knowledge bases that share a schema and an embedding encoder."""

    spark: SparkSession
    path: str
    columns: StructType
    encoder_name: str | None

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, encoder_name: str | None = None
    ) -> KnowledgeStore:
        """Overwrite the store with one knowledge base per ``kb`` value in ``rows``, in one pass with no shuffle."""
        _overwrite_kb_partitions(rows, path)
        store = cls(rows.sparkSession, path, rows.drop("kb").schema, encoder_name)
        for folder in store._folders().values():
            store._table_in(folder).adopt_first_revision()
        return store._publish()

    @classmethod
    def write_facts(
        cls,
        spark: SparkSession,
        facts_by_kb: Mapping[str, DataFrame],
        path: str,
        encoder_name: str,
    ) -> KnowledgeStore:
        """Overwrite the store with ``facts_by_kb``. Writing each table separately avoids sorting the vectors."""
        _overwrite_kb_partitions(
            empty_frame(spark, FACT_SCHEMA).withColumn("kb", lit("")), path
        )
        store = cls(spark, path, FACT_SCHEMA, encoder_name)
        run_concurrently(
            spark,
            *[
                partial(store.table(name).overwrite, df)
                for name, df in facts_by_kb.items()
            ],
        )
        return store._publish()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KnowledgeStore:
        """Open the store at ``path``. The manifest is written last, so an incomplete store is treated as missing."""
        manifest = Location(spark, f"{path}/{MANIFEST}").read_json()
        return cls(
            spark, path, StructType.fromJson(manifest["columns"]), manifest["encoder"]
        )

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, encoder_name: str
    ) -> KnowledgeStore:
        """Open the fact store at ``path``, creating an empty one if it does not exist."""
        try:
            return cls.open(spark, path).require_encoder(encoder_name)
        except FileNotFoundError:
            return cls(spark, path, FACT_SCHEMA, encoder_name)._publish()

    def require_encoder(self, name: str) -> KnowledgeStore:
        """Return this store, or raise on an encoder mismatch: vectors from different encoders are not comparable."""
        if self.encoder_name not in (None, name):
            raise ValueError(
                f"{self.path} holds vectors of the encoder {self.encoder_name}, not of {name}"
            )
        return self

    def names(self) -> list[str]:
        return sorted(self._folders())

    def table(self, name: str) -> VersionedTable:
        """Return one knowledge base's table, for independent overwrites, appends or upserts by ``record_id``."""
        folder = (
            self._folders().get(name)
            or f"kb={quote(name, safe='') or HIVE_DEFAULT_PARTITION}"
        )
        return self._table_in(folder)

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named knowledge bases (all by default), skipping file listing for the others."""
        folders = self._folders()
        selected_names = sorted(
            folders.keys() if names is None else folders.keys() & set(names)
        )
        dfs_by_kb = {
            name: self._table_in(folders[name]).read() for name in selected_names
        }
        dfs_by_kb = dfs_by_kb or {"": empty_frame(self.spark, self.columns)}
        combined = union_by_name(
            df.select(lit(name).alias("kb"), "*") for name, df in dfs_by_kb.items()
        )
        return combined.drop("record_id", *DELIVERY_ORDER)

    def _table_in(self, folder: str) -> VersionedTable:
        sequence = [name for name in DELIVERY_ORDER if name in self.columns.names]
        return VersionedTable(
            self.spark,
            f"{self.path}/{folder}",
            self.columns,
            ["record_id"],
            sequence,
            _WRITE_OPTIONS,
        )

    def _folders(self) -> dict[str, str]:
        values = [
            folder.removeprefix("kb=")
            for folder in Location(self.spark, self.path).glob("kb=*")
        ]
        return {
            "" if value == HIVE_DEFAULT_PARTITION else unquote(value): f"kb={value}"
            for value in values
        }

    def _publish(self) -> KnowledgeStore:
        manifest = {"columns": self.columns.jsonValue(), "encoder": self.encoder_name}
        Location(self.spark, f"{self.path}/{MANIFEST}").write_json(manifest)
        return self

"""Application scratch space under the shared directory set by ``spark.checkpoint.dir``.

Scratch data survives executor loss. Each application creates its own subdirectory, which is deleted
on exit.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary, WeakSet

from pyspark import Broadcast, SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factward.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class _Scope:
    folder: str
    broadcasts: list[Broadcast] = field(default_factory=list)


_lock = threading.RLock()
_scratch_dirs: WeakKeyDictionary[SparkContext, dict[str | None, str]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[_Scope | None] = ContextVar("scratch_scope", default=None)
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    scope = _scope.get()
    return f"{scope.folder if scope else _get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size. It is destroyed when the current :func:`scratch_scope`, if any, exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if scope := _scope.get():
        scope.broadcasts.append(broadcast_var)
    return broadcast_var


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch tables and broadcasts created in the block. Use for jobs or batches that write their output."""
    with Location(spark, _get_scratch_dir(spark)).temporary_folder("batch") as temp_dir:
        scope = _Scope(temp_dir.path)
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)
            for broadcast_var in scope.broadcasts:
                broadcast_var.destroy()


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    with _lock:
        scratch_dirs = _scratch_dirs.setdefault(sc, {})
        if checkpoint_dir not in scratch_dirs:
            parent = Location(spark, checkpoint_dir or _local_temp_dir(sc.master))
            scratch_dirs[checkpoint_dir] = parent.new_folder_until_exit("factward").path
    return scratch_dirs[checkpoint_dir]


def _local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def materialize(
    df: DataFrame, prefix: str, schema: StructType | None = None
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, optionally with a different schema.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers without installing it on the executors."""
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts:
            return
        package_path = Path(__file__).parent
        # If the path is not a directory, the package came from an archive that the launcher already distributed.
        if package_path.is_dir():
            # Spark serves added files to executors itself, so the archive can live in the SparkFiles root directory.
            zip_path = Path(
                SparkFiles.getRootDirectory(),
                "outgoing",
                f"{package_path.name}-{uuid.uuid4().hex}.zip",
            )
            zip_path.parent.mkdir(parents=True, exist_ok=True)
            with zipfile.ZipFile(zip_path, "w") as archive:
                for module in sorted(package_path.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(package_path.parent).as_posix(),
                        module.read_bytes(),
                    )
            sc.addPyFile(str(zip_path))
        _shipped_contexts.add(sc)

"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from voltreel.session import is_local
from voltreel.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltreel-"))
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, target: str | None, label: str) -> str:
    """Return ``target`` if given, otherwise a new path under the scratch root."""
    return target or new_scratch_folder(spark, label).path


def materialize(
    rows: DataFrame,
    *,
    compression: str | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back, using ``session`` if given.

    This truncates lineage and tolerates executor loss. Unlike ``checkpoint()``, it also provides
    accurate size statistics for broadcast join planning and allows downstream column pruning.
    The files are deleted by ``release_materialized`` or on application exit.
    """
    spark = session or rows.sparkSession
    folder = new_scratch_folder(spark, "step")
    rows.write.parquet(folder.path, compression=compression)
    folder.remove_on_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again.

    Other DataFrames are ignored, so a loop can safely release its input on every iteration.
    """
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block to avoid recomputation across multiple writes."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named folder under the scratch root, without creating it."""
    return Folder(spark, get_scratch_root(spark)).new_child(
        f"voltreel-{label}-{uuid.uuid4().hex}"
    )

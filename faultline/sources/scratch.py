"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from faultline.sources.storage import Storage

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss. It must be set."""
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path.

    Results are read from it lazily, so it is not cleaned up unless it is allocated inside a :func:`scratch_scope`.
    """
    parent = _scope_folder.get() or f"{get_shared_folder(spark)}/faultline"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch folders when it succeeds. Results must be written out inside the block."""
    parent = f"{get_shared_folder(spark)}/faultline"
    with Storage(spark, parent).staging_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, in a way that survives executor loss.

    Writing to Parquet gives the optimizer accurate size statistics. ``checkpoint()`` would propagate the
    original plan's estimate, which compounds across loop iterations.
    """
    folder = new_scratch_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

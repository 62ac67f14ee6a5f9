"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paywarden.session import is_local
from paywarden.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paywarden-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/paywarden/{prefix}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    path = new_scratch_path(spark, prefix)
    cleanup = files.make_temp_dir(spark, path)
    if scope := _scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to temporary Parquet files and read it back, to truncate its lineage and survive executor loss."""
    spark = df.sparkSession
    path = create_scratch_dir(spark, "step")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

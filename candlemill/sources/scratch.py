"""Intermediate results stored in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from candlemill.session import is_local
from candlemill.sources.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    return TemporaryFolder(
        Folder(spark, _get_shared_path(spark)), f"candlemill-{label}"
    )


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so it can be reused without recomputation."""
    _get_shared_path(df.sparkSession)
    return df.checkpoint()


def _get_shared_path(spark: SparkSession) -> str:
    """Return the shared checkpoint path. Only a local session may fall back to a temporary folder."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="candlemill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path

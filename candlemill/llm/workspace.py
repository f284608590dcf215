"""Materialise an operator's intermediate tables in the cluster's shared scratch folder."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.folders import TemporaryFolder
from candlemill.sources.scratch import create_scratch_folder

# Without this, shuffle files stay on the executors until a garbage collection happens to run.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """Manages temporary tables that truncate lineage and survive executor loss.

    The tables are deleted on exit from a ``with`` block. Otherwise they last until the application ends.
    """

    def __init__(self) -> None:
        self._folders: list[TemporaryFolder] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.discard()

    def store(
        self, df: DataFrame, settings: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialise ``df`` as Parquet with optional SQL ``settings``, then clean up its shuffle files."""
        spark = df.sparkSession
        folder = create_scratch_folder(spark, "table")
        self._folders.append(folder)
        with _temporary_default_settings(
            spark, {**_SHUFFLE_CLEANUP_SETTINGS, **(settings or {})}
        ):
            df.write.parquet(folder.path, mode="append", compression="zstd")
        return spark.read.schema(df.schema).parquet(folder.path)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` until the application ends. Use for tables that an operator's result depends on."""
    return Workspace().store(df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not set in the session. They do not affect results, so no lock is needed."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield

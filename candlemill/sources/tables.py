"""Versioned tables implemented as a directory layout over Spark's Parquet reader and writer.

Every row stores the ``commit_version`` that added it, so time travel is a filter. Every write goes
to its own directory, ``commit=<version>_<kind>_<time>_<tag>``, published by a single rename: readers
never see a partial write, and nothing is overwritten. A table supports one writer at a time and, like
Spark's streaming checkpoints, requires a file system with atomic renames.
"""

from __future__ import annotations

import re
import time
from collections import Counter, deque
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from candlemill import schemas
from candlemill.functions.clock import DAY, period_index
from candlemill.operators.bars import current_bars
from candlemill.session import (
    get_file_listing_defaults,
    session_defaults,
    get_shuffle_partitions,
)
from candlemill.sources.archive import create_empty_df
from candlemill.sources.folders import Folder, ManagedFolder, create_file_stream_reader

_SCHEMA_METADATA_FILE = "_schema"
_IMPORTED_COMMITS = "_commits"
_FOLLOWED_BASE_METADATA_FILE = "followed_base"
_PACKS_DIR = "_packs"

# Number of bar commits combined into one pack, and of packs combined into the next larger pack.
PACK_COMMITS = 16

_SAFE_SYMBOL_PATTERN = "[A-Z0-9]{1,64}"
_FALLBACK_PARTITION_KEY = "-other"

# For up to this many symbols, looking up their partitions is cheaper than listing all partitions.
_FEW_SYMBOLS_THRESHOLD = 8


class VersionUnavailable(LookupError):
    """The requested version was never committed or is no longer available after compaction."""


class Commit(NamedTuple):
    """A single write to a table. ``tag`` identifies the streaming batch that produced it, if any.

    ``kind`` is ``create`` for the empty version 0, ``append``, ``merge`` or ``replace`` for a new version,
    ``import`` for a bulk load of all versions up to this one, or ``compact`` for a snapshot that supersedes
    them. A ``pack`` is a copy of the rows added after the version in its ``tag``, up to its own version.
    """

    version: int
    kind: str
    epoch_ms: int
    tag: str

    @classmethod
    def from_label(cls, label: str) -> Commit:
        """Parse a commit from its directory label."""
        version, kind, epoch_ms, tag = label.split("_", 3)
        return cls(int(version), kind, int(epoch_ms), tag)

    @property
    def label(self) -> str:
        """The value of the ``commit`` partition column."""
        return f"{self.version:012d}_{self.kind}_{self.epoch_ms}_{self.tag}"

    @property
    def is_base(self) -> bool:
        """Whether this commit is a full snapshot of the table at its version."""
        return self.kind in ("replace", "compact")


class Table:
    """An unpartitioned versioned table."""

    _partition_columns: tuple[str, ...] = ("commit",)

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        """``schema`` is used when reading a missing table and is the default for :meth:`create`."""
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._declared = schema
        self._own_copies: deque[ManagedFolder] = deque()

    def log(self) -> list[Commit]:
        """Return the commit log in version order. A compaction sorts after the commit of the same version."""
        return _list_commits(self._folder)

    def latest_version(self) -> int | None:
        """Return the latest version, or None if the table does not exist."""
        return max((commit.version for commit in self.log()), default=None)

    def oldest_version(self) -> int:
        """Return the oldest version that can still be read."""
        return _get_oldest_version(self.log())

    def commits(self) -> DataFrame:
        """Return one row per version with ``commit_version``, ``committed_at`` and ``commit_kind``."""
        log = self.log()
        # Use a compaction's metadata only if the original commit's directory has been removed.
        original_commits = {commit.version: commit for commit in reversed(log)}.values()
        import_version = max(
            (commit.version for commit in log if commit.kind == "import"), default=-1
        )
        native_commits = [
            commit for commit in original_commits if commit.version > import_version
        ]
        columns = [
            pa.array([commit.version for commit in native_commits], pa.int64()),
            pa.array(
                [commit.epoch_ms for commit in native_commits],
                pa.timestamp("ms", "UTC"),
            ),
            pa.array([commit.kind for commit in native_commits], pa.string()),
        ]
        commits_df = self.spark.createDataFrame(
            pa.table(columns, names=schemas.COMMITS_SCHEMA.names),
            schemas.COMMITS_SCHEMA,
        )
        for commit in log:
            if commit.kind == "import":
                folder = self._commit_folder(commit) / _IMPORTED_COMMITS / "rows"
                commits_df = commits_df.union(
                    self.spark.read.schema(schemas.COMMITS_SCHEMA).parquet(folder.path)
                )
        return commits_df

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, by default the latest. A missing table reads as empty."""
        return self._scan(version).drop(*self._partition_columns)

    def added_by(self, version: int) -> DataFrame:
        """Return the rows added in ``version``, scanning only the directory that contains them."""
        commit = self._holder_of(version, self.log())
        rows = self._read_commits([commit], self._schema_at(commit)).drop(
            *self._partition_columns
        )
        return rows.filter(F.col("commit_version") == version)

    def stream(self, checkpoint: str) -> DataFrame:
        """Stream the table's existing rows and then new appends, in batches of whole commits.

        Replacements and compactions committed after the stream first starts are skipped, because they
        repeat rows it has already read. That starting point is stored in the consumer's ``checkpoint``.
        """
        log = self.log()
        if not log:
            raise FileNotFoundError(f"No table to follow at {self.path}")
        checkpoint_dir = Folder(self.spark, checkpoint)
        base_label = checkpoint_dir.read_note(_FOLLOWED_BASE_METADATA_FILE)
        if base_label is None:
            base_label = next(
                (commit.label for commit in reversed(log) if commit.is_base), ""
            )
            checkpoint_dir.write_note(_FOLLOWED_BASE_METADATA_FILE, base_label)

        commit_filter = F.split_part("commit", F.lit("_"), F.lit(2)).isin(
            "append", "merge", "import"
        )
        if base_label:
            is_newer = F.col("commit_version") > Commit.from_label(base_label).version
            commit_filter = (F.col("commit") == base_label) | (commit_filter & is_newer)
        reader = create_file_stream_reader(self.spark).schema(
            self._scan_schema(self._schema_at(log[-1]))
        )
        return (
            reader.parquet(self.path)
            .filter(commit_filter)
            .drop(*self._partition_columns)
        )

    def create(self, schema: StructType | None = None) -> Self:
        """Commit an empty version 0 with the schema, unless the table already exists."""
        if not self.log():
            self._publish(
                self._folder.staging(), schema or self._declared_schema(), 0, "create"
            )
        return self

    def append(self, rows: DataFrame, tag: str = "", merge_schema: bool = False) -> int:
        """Append rows as a new version and return that version. Repeating a ``tag`` is a no-op.

        New columns are rejected unless ``merge_schema`` is set; they are then null in older rows.
        """
        return self._write(rows, "append", tag, merge_schema)

    def append_parts(
        self,
        rows: DataFrame,
        part_column: str,
        tags: Sequence[str],
        commit_interval: timedelta,
    ) -> None:
        """Append one version per tag, with the rows whose ``part_column`` equals that tag's index.

        A single job writes all parts, so a small version costs little more than a rename. Versions are
        committed in order, ``commit_interval`` apart. A retry after a failure adds only the missing ones.
        """
        log = self.log()
        committed_tags = {commit.tag for commit in log}
        first_pending = next(
            (index for index, tag in enumerate(tags) if tag not in committed_tags), None
        )
        if first_pending is None:
            return
        schema = rows.drop(part_column, "commit_version").schema
        if log:
            schema = _evolve_schema(
                self._schema_at(log[-1]), schema, merge_schema=False
            )
        version_offset = (log[-1].version + 1 if log else 1) - first_pending
        pending_df = rows.filter(F.col(part_column) >= first_pending)
        versioned_df = pending_df.withColumn(
            "commit_version", F.col(part_column).cast("long") + version_offset
        )
        staging_dir = self._folder.staging()
        step = 1 if commit_interval else len(tags)
        staged_writes = [
            (staging_dir.child(f"{part_column}={index}"), tag)
            for index, tag in enumerate(tags)
        ]
        try:
            self._writer(versioned_df).partitionBy(
                part_column, *self._partition_columns[1:]
            ).parquet(staging_dir.path)
            for index in range(first_pending, len(tags), step):
                if index > first_pending:
                    time.sleep(commit_interval.total_seconds())
                self._commit(
                    staged_writes[index : index + step],
                    schema,
                    index + version_offset,
                    "append",
                )
        finally:
            staging_dir.discard()

    def replace(
        self, rows: DataFrame, tag: str = "", based_on: int | None = None
    ) -> int:
        """Replace the table's contents with ``rows`` as a new version. Earlier versions stay readable.

        If the rows were derived from version ``based_on``, it must still be the latest version.
        """
        if based_on is not None and based_on != self.latest_version():
            raise RuntimeError(
                f"Another writer has committed to {self.path} since version {based_on}"
            )
        return self._write(rows, "replace", tag)

    def append_batch(
        self, rows: DataFrame, tag: str, merge_schema: bool = False
    ) -> int:
        """Append a stateful stream's micro-batch and return the latest version. Empty batches are skipped."""
        return self._write(rows, "append", tag, merge_schema, is_stateful=True)

    def refresh(
        self, rows: DataFrame, tag: str, keep_copies: int, is_stateful: bool = False
    ) -> None:
        """Replace the table with a micro-batch, retaining only the last ``keep_copies`` snapshots.

        Only snapshots written by this instance are deleted. Their versions can then no longer be read.
        """
        self._write(rows, "replace", tag, is_stateful=is_stateful)
        while len(self._own_copies) > max(keep_copies, 1):
            self._own_copies.popleft().discard()

    def insert_missing(self, rows: DataFrame, key: Sequence[str], tag: str = "") -> int:
        """Append, as a new version, the rows whose non-null ``key`` is not already in the table."""
        if self.log():
            existing_keys = self.read().select(*key).distinct()
            rows = rows.join(existing_keys, list(key), "left_anti").select(rows.columns)
        return self.append(rows, tag)

    def import_history(
        self, rows: DataFrame, commits_df: DataFrame | None = None
    ) -> Self:
        """Initialize the table in a single write from rows that already have a ``commit_version``."""
        if self.log():
            raise FileExistsError(f"A table exists at {self.path}")
        if commits_df is None:
            commits_df = (
                rows.select("commit_version").distinct().to(schemas.COMMITS_SCHEMA)
            )
        versions_df = rows.select("commit_version").union(
            commits_df.select("commit_version")
        )
        latest_version = versions_df.agg(F.max("commit_version")).first()[0]
        staging_dir = self._folder.staging()
        self._writer(rows).parquet(staging_dir.path)
        commits_df.write.parquet((staging_dir / _IMPORTED_COMMITS / "rows").path)
        self._publish(
            staging_dir,
            rows.drop("commit_version").schema,
            max(latest_version or 0, 0),
            "import",
        )
        return self

    def compact(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as the compacted snapshot at ``version``. Older versions become unreadable."""
        rows = rows.drop("commit_version")
        self._publish(self._stage(rows, version), rows.schema, version, "compact")

    def superseded_folders(self, by: str = "compact") -> list[str]:
        """List the directories preceding the latest commit of kind ``by``, for manual archival or removal.

        The library leaves them in place, because a running query may still be reading them.
        """
        log = self.log()
        cutoff_index = max(
            (index for index, commit in enumerate(log) if commit.kind == by), default=0
        )
        return [self._commit_folder(commit).path for commit in log[:cutoff_index]]

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        tag: str,
        merge_schema: bool = False,
        is_stateful: bool = False,
    ) -> int:
        log = self.log()
        if committed_versions := [
            commit.version for commit in log if tag and commit.tag == tag
        ]:
            if is_stateful:
                # Spark commits a micro-batch's state only when its rows are consumed.
                rows.write.format("noop").mode("append").save()
            return committed_versions[0]
        rows = rows.drop("commit_version")
        schema = rows.schema
        if log and kind != "replace":
            schema = _evolve_schema(self._schema_at(log[-1]), schema, merge_schema)
        version = log[-1].version + 1 if log else 1
        staging_dir = self._stage(rows, version)
        if is_stateful and kind == "append" and self._is_empty(staging_dir, schema):
            staging_dir.discard()
            return version - 1
        return self._commit([(staging_dir, tag)], schema, version, kind)

    def _commit(
        self,
        staged_writes: Sequence[tuple[ManagedFolder, str]],
        schema: StructType,
        first_version: int,
        kind: str,
    ) -> int:
        """Publish (staging directory, tag) pairs as consecutive versions and return the last version."""
        published = [
            (
                version,
                staging_dir,
                self._publish(staging_dir, schema, version, kind, tag),
            )
            for version, (staging_dir, tag) in enumerate(staged_writes, first_version)
        ]
        # If two writers race for a version, at least the later one detects the conflict and rolls back.
        version_counts = Counter(
            commit.version for commit in self.log() if commit.kind != "compact"
        )
        if conflicts := [
            version for version, _, _ in published if version_counts[version] > 1
        ]:
            for _, staging_dir, commit_dir in reversed(
                published[conflicts[0] - first_version :]
            ):
                commit_dir.moved_to(staging_dir).discard()
            raise RuntimeError(
                f"Another writer committed version {conflicts[0]} of {self.path}"
            )
        if kind == "replace":
            self._own_copies.extend(commit_dir for _, _, commit_dir in published)
        return first_version + len(staged_writes) - 1

    def _is_empty(self, staging_dir: Folder, schema: StructType) -> bool:
        if len(self._partition_columns) > 1:
            return not staging_dir.names(f"{self._partition_columns[1]}=")
        return self.spark.read.schema(schema).parquet(staging_dir.path).isEmpty()

    def _stage(self, rows: DataFrame, version: int) -> ManagedFolder:
        staging_dir = self._folder.staging()
        versioned_df = rows.withColumn("commit_version", F.lit(version).cast("long"))
        self._writer(versioned_df).parquet(staging_dir.path)
        return staging_dir

    def _publish(
        self,
        staging_dir: ManagedFolder,
        schema: StructType,
        version: int,
        kind: str,
        tag: str = "",
    ) -> ManagedFolder:
        staging_dir.write_note(_SCHEMA_METADATA_FILE, schema.toNullable().toDDL())
        commit = Commit(version, kind, time.time_ns() // 1_000_000, tag)
        return staging_dir.moved_to(self._commit_folder(commit))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _scan(
        self, version: int | None, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version's rows with their partition columns, listing only the required directories."""
        log = self.log()
        if not log and version is None:
            return create_empty_df(
                self.spark, self._scan_schema(self._declared_schema())
            )
        if version is None:
            version = log[-1].version

        schema = self._schema_at(self._holder_of(version, log))
        visible_commits = [
            commit
            for commit in log
            if commit.version <= version or commit.kind == "import"
        ]
        base_commit = next(
            (commit for commit in reversed(visible_commits) if commit.is_base), None
        )
        incremental_commits = (
            visible_commits
            if base_commit is None
            else visible_commits[visible_commits.index(base_commit) + 1 :]
        )
        rows = self._read_commits(self._fewest(incremental_commits), schema, partitions)
        rows = rows.filter(F.col("commit_version") <= version)
        if base_commit is not None:
            incremental_df = rows.filter(F.col("commit_version") > base_commit.version)
            rows = self._read_commits([base_commit], schema, partitions).union(
                incremental_df
            )
        merge_commits = [
            commit for commit in incremental_commits if commit.kind == "merge"
        ]
        return (
            _drop_superseded_bars(
                rows, self._read_commits(merge_commits, schema, partitions)
            )
            if merge_commits
            else rows
        )

    def _fewest(self, commits: Sequence[Commit]) -> Sequence[Commit]:
        """Select the writes to scan for consecutive commits. They may include rows from adjacent commits."""
        return commits

    def _holder_of(self, version: int, log: Sequence[Commit]) -> Commit:
        """Resolve a readable version to its own commit, or to the import that includes it."""
        if not log:
            raise VersionUnavailable(
                f"Version {version} cannot be read: there is no table at {self.path}"
            )
        if not _get_oldest_version(log) <= version <= log[-1].version:
            version_range = f"{_get_oldest_version(log)} to {log[-1].version}"
            raise VersionUnavailable(
                f"Version {version} cannot be read: the table has versions {version_range}"
            )
        source_commit = next(commit for commit in log if commit.version >= version)
        if source_commit.version > version and source_commit.kind != "import":
            raise VersionUnavailable(
                f"Version {version} cannot be read: its copy has expired"
            )
        return source_commit

    def _read_commits(
        self,
        commits: Sequence[Commit],
        schema: StructType,
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the given commits, optionally pruned to the named ``partitions`` of each."""
        schema = self._scan_schema(schema)
        rows = create_empty_df(self.spark, schema)
        for parent in dict.fromkeys(map(self._parent_of, commits)):
            commits_in_dir = [
                commit for commit in commits if self._parent_of(commit) == parent
            ]
            relative_paths = dir_names = {
                f"commit={commit.label}" for commit in commits_in_dir
            }
            if partitions is not None:
                pattern = f"commit={{{','.join(f'{commit.version:012d}' for commit in commits_in_dir)}}}_*"
                dirs_by_partition = {
                    partition: parent.names_holding(pattern, partition) & dir_names
                    for partition in partitions
                }
                relative_paths = {
                    f"{name}/{partition}"
                    for partition in partitions
                    for name in dirs_by_partition[partition]
                }
            if relative_paths:
                reader = self.spark.read.schema(schema).option("basePath", parent.path)
                with session_defaults(
                    self.spark, get_file_listing_defaults(self.spark)
                ):
                    rows = reader.parquet(
                        *((parent / name).path for name in sorted(relative_paths))
                    ).union(rows)
        return rows

    def _parent_of(self, commit: Commit) -> Folder:
        return self._folder / _PACKS_DIR if commit.kind == "pack" else self._folder

    def _commit_folder(self, commit: Commit) -> Folder:
        return self._parent_of(commit) / f"commit={commit.label}"

    def _declared_schema(self) -> StructType:
        if self._declared is None:
            raise FileNotFoundError(
                f"No table at {self.path}, and no schema declared for it"
            )
        return self._declared

    def _schema_at(self, commit: Commit) -> StructType:
        return StructType.fromDDL(
            self._commit_folder(commit).read_note(_SCHEMA_METADATA_FILE)
        )

    def _scan_schema(self, schema: StructType) -> StructType:
        partition_fields = [
            StructField(name, StringType()) for name in self._partition_columns
        ]
        return StructType(
            [*schema, StructField("commit_version", LongType()), *partition_fields]
        )


class UpsertTable(Table):
    """A merge-on-read table of bars in which appends are upserts keyed by symbol and window.

    An upsert writes only the changed bars. Superseded bars are filtered out on read and permanently
    dropped by compaction.
    """

    def read(self, version: int | None = None) -> DataFrame:
        """Read one row per bar as of ``version``. Null symbols compare equal; compacted rows are not regrouped."""
        rows = super().read(version)
        compacted_version = self.oldest_version()
        recent_bars = current_bars(
            rows.filter(F.col("commit_version") > compacted_version)
        )
        if not compacted_version:
            return recent_bars
        return _drop_superseded_bars(
            rows.filter(F.col("commit_version") == compacted_version), recent_bars
        ).union(recent_bars)


class DatePartitionedTable(Table):
    """A versioned table partitioned by each row's ``trade_date``."""

    _partition_columns = ("commit", "date_key")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Rebalance by date to write few files per date while splitting skewed dates across tasks."""
        keyed_df = rows.withColumn(
            "date_key", F.coalesce(F.col("trade_date").cast("string"), F.lit("none"))
        )
        return keyed_df.hint("rebalance", "date_key").write.partitionBy("date_key")


class BarTable(Table):
    """A versioned table of bars, partitioned by symbol.

    The partition column is ``symbol_key``, and ``symbol`` stays in the data files: a directory name cannot
    represent every symbol that a feed may send, and an empty symbol would be read back as null.
    """

    _partition_columns = ("commit", "symbol_key")

    def read(
        self, version: int | None = None, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the bars as of ``version``. Passing exact ``symbols`` prunes the scan to their partitions."""
        if symbols is None:
            return super().read(version)
        partition_keys = sorted(
            {
                (
                    symbol
                    if re.fullmatch(_SAFE_SYMBOL_PATTERN, symbol)
                    else _FALLBACK_PARTITION_KEY
                )
                for symbol in symbols
            }
        )
        partitions = (
            [f"symbol_key={key}" for key in partition_keys]
            if len(partition_keys) <= _FEW_SYMBOLS_THRESHOLD
            else None
        )
        symbol_filter = F.col("symbol_key").isin(partition_keys) & F.col("symbol").isin(
            list(symbols)
        )
        return (
            self._scan(version, partitions)
            .filter(symbol_filter)
            .drop(*self._partition_columns)
        )

    def merge(self, bars: DataFrame) -> int:
        """Upsert bars as a new version, superseding earlier rows with the same symbol and window."""
        return self._write(bars, "merge", "")

    def append_batch(
        self, rows: DataFrame, tag: str, merge_schema: bool = False
    ) -> int:
        """Append a micro-batch, and pack commits every ``PACK_COMMITS`` versions."""
        version = super().append_batch(rows, tag, merge_schema)
        if version % PACK_COMMITS == 0:
            self.pack()
        return version

    def pack(self) -> None:
        """Copy each complete range of 16, 256, 4,096, ... small commits into a few large files.

        A read then opens a few dozen directories regardless of the commit count. Rows keep their versions,
        so unlike compaction this changes no query results, and it can run concurrently with the writer.
        """
        log = self.log()
        existing_packs = {
            (pack.tag, pack.version)
            for pack in _list_commits(self._folder / _PACKS_DIR)
        }
        after_version, latest_version = 0, log[-1].version if log else 0
        while latest_version - after_version >= PACK_COMMITS:
            pack_size = PACK_COMMITS
            while after_version + pack_size * PACK_COMMITS <= latest_version:
                pack_size *= PACK_COMMITS
            commits_to_pack = [
                commit
                for commit in log
                if _is_in_pack_range(commit, after_version, after_version + pack_size)
            ]
            if (
                len(commits_to_pack) > 1
                and (str(after_version), after_version + pack_size)
                not in existing_packs
            ):
                schema = self._schema_at(commits_to_pack[-1])
                rows = self._read_commits(self._fewest(commits_to_pack), schema).drop(
                    *self._partition_columns
                )
                self._writer(rows).parquet((staging_dir := self._folder.staging()).path)
                (self._folder / _PACKS_DIR).create()
                self._publish(
                    staging_dir,
                    schema,
                    after_version + pack_size,
                    "pack",
                    str(after_version),
                )
            after_version += pack_size

    def _fewest(self, commits: Sequence[Commit]) -> Sequence[Commit]:
        """Substitute packs for commits. Packs nest, so choosing the largest first avoids duplicate reads."""
        remaining, selected_packs = list(commits), []
        for pack in sorted(
            _list_commits(self._folder / _PACKS_DIR),
            key=lambda p: int(p.tag) - p.version,
        ):
            uncovered = [
                commit
                for commit in remaining
                if not _is_in_pack_range(commit, int(pack.tag), pack.version)
            ]
            if len(remaining) - len(uncovered) > 1:
                remaining, selected_packs = uncovered, [*selected_packs, pack]
        return selected_packs + remaining

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Repartition by symbol and month to limit file count without giving one task a symbol's full history."""
        month = period_index("window_start", 30 * DAY)
        keyed_df = rows.withColumn("symbol_key", _symbol_partition_key(F.col("symbol")))
        repartitioned_df = keyed_df.repartition(
            get_shuffle_partitions(self.spark), "symbol", month
        )
        sorted_df = repartitioned_df.sortWithinPartitions(
            "symbol_key", "commit_version", "window_start"
        )
        return sorted_df.write.partitionBy("symbol_key")


def _symbol_partition_key(symbol: Column) -> Column:
    """Return the symbol if it is a safe directory name on every file system, otherwise ``-other``."""
    return F.when(symbol.rlike(rf"\A{_SAFE_SYMBOL_PATTERN}\z"), symbol).otherwise(
        _FALLBACK_PARTITION_KEY
    )


def _list_commits(folder: Folder) -> list[Commit]:
    commits = (
        Commit.from_label(name.removeprefix("commit="))
        for name in folder.names("commit=")
    )
    return sorted(
        commits, key=lambda commit: (commit.version, commit.kind == "compact")
    )


def _is_in_pack_range(commit: Commit, after_version: int, last_version: int) -> bool:
    return after_version < commit.version <= last_version and commit.kind in (
        "append",
        "merge",
    )


def _drop_superseded_bars(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop bars for which ``updates`` has a later version with the same symbol and window."""
    update_keys = updates.select(F.struct(*schemas.BAR_KEY), "commit_version").toDF(
        "_key", "_version"
    )
    is_superseded = (F.struct(*schemas.BAR_KEY) == F.col("_key")) & F.expr(
        "commit_version < _version"
    )
    return bars.join(update_keys, is_superseded, "left_anti")


def _get_oldest_version(log: Sequence[Commit]) -> int:
    return max(
        (commit.version for commit in log if commit.kind == "compact"), default=0
    )


def _evolve_schema(
    stored_schema: StructType, incoming_schema: StructType, merge_schema: bool
) -> StructType:
    """Return the stored schema extended with new incoming columns. Type changes are always rejected."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    new_fields = [field for field in incoming_schema if field.name not in stored_types]
    if new_fields and not merge_schema:
        raise ValueError(
            f"New columns {[field.name for field in new_fields]} need merge_schema=True"
        )
    for field in incoming_schema:
        if (
            field.name in stored_types
            and field.dataType.simpleString() != stored_types[field.name]
        ):
            raise ValueError(
                f"Column {field.name} is stored as {stored_types[field.name]}"
            )
    return StructType([*stored_schema, *new_fields])

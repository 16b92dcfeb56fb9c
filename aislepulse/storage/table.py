"""Tables stored as plain Parquet or ORC files with Hive-style partitioning.

Any tool can read or append to these tables. `Table` adds idempotent appends and rewrites that can
run concurrently with a stream; see `swap` for the commit protocol. Only one job may rewrite a
partition at a time. A query that listed a file before it was replaced fails and can be retried.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aislepulse.folder import HadoopDirectory
from aislepulse.storage.swap import REPLACED, Batch, FileSwap, write_of

FILE_FORMATS = ("parquet", "orc")
TARGET_FILE_BYTES = 256 * 1024**2
BATCHES_PER_COMPACTION = 100

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Values of the leading partition columns: integers, dates, simple strings or nulls.
Partition = tuple


class CompactionResult(NamedTuple):
    """Input and output file counts of a compaction."""

    files_merged: int = 0
    files_written: int = 0


class Table:
    """An optionally partitioned table that reads as empty until its first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.root = HadoopDirectory(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._swap = FileSwap(self.root, self._data_pattern(()))

    def files(self, partitions: Iterable[Partition] = ((),)) -> dict[str, int]:
        """Return the file names and sizes in the given partitions, in preparation for a rewrite."""
        self._swap.finish_replacements()
        entries = (
            entry
            for partition in partitions
            for entry in self.root.glob(self._data_pattern(partition))
        )
        return {entry.name: entry.size for entry in entries}

    def partitions_in(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df`."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def replaced_folders(self) -> list[str]:
        """List the directories that archive files replaced by earlier runs. No job reads them."""
        return [
            self.root.child(entry.name) for entry in self.root.glob(f"{REPLACED}/*")
        ]

    def read(self, partitions: Iterable[Partition] = ((),)) -> DataFrame:
        """Read the given partitions, or the whole table. Other partitions are never listed."""
        partition_dirs = dict.fromkeys(
            "/".join(self._folder_names(partition)) for partition in partitions
        )
        prev_excluded, excluded = None, self._swap.surplus()
        while excluded != prev_excluded:
            # Spark lists the files here. Retry if a concurrent commit progressed during listing.
            df = self.read_files(
                [path for path in partition_dirs if self.root.exists(path)]
            )
            prev_excluded, excluded = excluded, self._swap.surplus()
        if excluded:
            return self._scan(
                [unquote(uri) for uri in df.inputFiles() if not uri.endswith(excluded)]
            )
        return df

    def read_files(self, names: Collection[str]) -> DataFrame:
        """Read the given files or directories."""
        return self._scan([self.root.child(name) for name in names])

    def stream(self, files_per_trigger: int | None = None) -> DataFrame:
        """Stream rows as files arrive, including `file_name` but no partition columns."""
        self.root.create()
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )
        rate_limit = (
            {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
        )
        reader = self.spark.readStream.schema(data_schema).options(
            recursiveFileLookup=True, ignoreMissingFiles=True, **rate_limit
        )
        return reader.load(self.root.path, self.file_format).select(
            "*", "_metadata.file_name"
        )

    def holds(self, batch: Batch | None) -> bool:
        """Return whether `batch`, which must be its writer's latest, has been committed."""
        return self._swap.has_applied(batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> list[str]:
        """Append `df` unless the batch is already committed, and return the new file names."""
        return [] if self.holds(batch) else self.replace([], df, batch)

    def replace(
        self, files: Collection[str], df: DataFrame, batch: Batch | None = None
    ) -> list[str]:
        """Replace `files` with `df`, keeping concurrent appends, and return the new file names."""
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        return self._swap.swap(writer.format(self.file_format).save, files, batch)

    def rewrite(
        self,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> list[str]:
        """Rewrite `files` by applying `transform`, unless the batch is already committed."""
        if self.holds(batch):
            return []
        return self.replace(files, transform(self.read_files(files)), batch)

    def compact(
        self, partition: Partition = (), file_bytes: int = TARGET_FILE_BYTES
    ) -> CompactionResult:
        """Compact a partition's small files into files of about `file_bytes`, preserving all rows.

        Files of at least half that size are skipped, so compacting a few late rows is cheap.
        """
        sizes = self.files([partition])
        small_files = {
            name: size for name, size in sizes.items() if size < file_bytes / 2
        }
        target_count = math.ceil(sum(small_files.values()) / file_bytes)
        if len(small_files) <= target_count:
            return CompactionResult()
        return CompactionResult(
            len(small_files),
            len(self.rewrite(small_files, lambda df: df.coalesce(target_count))),
        )

    def compact_if_due(self, batch: Batch, partition: Partition = ()) -> None:
        """Compact periodically, for streaming sinks that have no separate maintenance job."""
        if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
            self.compact(partition)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_cols)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.path)
        return reader.load(paths, self.file_format).select(*self.schema.names)

    def _folder_names(self, partition: Partition) -> list[str]:
        return [
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in zip(self.partition_by, partition)
        ]

    def _data_pattern(self, partition: Partition) -> str:
        wildcards = ("*",) * len(self.partition_by)
        return "/".join([*self._folder_names((*partition, *wildcards)), "[^_.]*"])


def group_by_partition(files: Mapping[str, int]) -> dict[str, dict[str, int]]:
    """Group files by partition directory, such as `year=2024/month=3/day=2`."""
    return _group_files(files, lambda name: name.rpartition("/")[0])


def select_files_to_compact(files: Mapping[str, int], max_writes: int) -> list[str]:
    """Select the files of the smallest writes if there are more than `max_writes` writes.

    A write is included only if the smaller ones total at least half its size. Compaction cost
    therefore scales with recently added data rather than with table size.
    """
    writes = sorted(
        _group_files(files, write_of).values(), key=lambda sizes: sum(sizes.values())
    )
    if len(writes) <= max_writes:
        return []
    selected = writes[0] | writes[1]
    for sizes in writes[2:]:
        if sum(sizes.values()) <= 2 * sum(selected.values()):
            selected |= sizes
    return list(selected)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> Table:
    """Write `df` as a plain Parquet table, overwriting any previous output at `path`."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    df = df.hint("rebalance", *partition_by) if partition_by else df
    if table.root.exists(""):
        table.replace(table.files(), df)
    else:
        df.write.parquet(path, partitionBy=list(partition_by))
    return table


def _group_files(
    files: Mapping[str, int], key: Callable[[str], str]
) -> dict[str, dict[str, int]]:
    groups = defaultdict(dict)
    for name, size in files.items():
        groups[key(name)][name] = size
    return groups

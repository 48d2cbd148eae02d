"""A directory of Parquet tables with atomic multi-table commits.

Jobs never write to a directory that is being read. They write to a new one and then commit a small numbered JSON
manifest listing the paths of every table. Readers open the latest commit, so a job's changes become visible
atomically and a failed job leaves the previous snapshot readable. A store supports one writer at a time.

This module never deletes data; :meth:`Store.superseded_folders` lists the directories an operator can clean up.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.schemas import SCHEMAS_BY_NAME, TableSchema
from closebell.sources import filesystem, scratch
from closebell.sources.literals import create_literal_df

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 20_000_000
# Maximum number of files a rewrite lists individually; above this it falls back to whole directories.
MAX_NAMED_FILES = 50_000

_FILE_COLUMN = "_file"
# Partitioned writes share one base path under this partition column, so a single scan can read them all.
_WRITE_COLUMN = "write"
_PARTITION_VALUE_PATTERN = re.compile(rf"/{_WRITE_COLUMN}=v\w+/\w+=([^/]+)")
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Table:
    """A table snapshot: its data directories and files, and the row group size it was written with."""

    name: str
    ddl: str
    paths: tuple[str, ...] = ()
    format: str = "parquet"
    group_rows: int = 0

    def plus(self, *others: Table) -> Table:
        """Return a copy of this table with the paths of ``others`` appended."""
        return replace(
            self,
            paths=(*self.paths, *(path for other in others for path in other.paths)),
        )

    @property
    def fingerprint(self) -> str:
        """A hash of the table's paths, which identifies the snapshot because written directories are immutable."""
        return hashlib.sha256("\n".join(self.paths).encode()).hexdigest()


@dataclass(frozen=True)
class Change:
    """Written tables and progress markers to commit atomically."""

    tables: Sequence[Table]
    marks: Mapping[str, object] = field(default_factory=dict)


class Store:
    """The tables under ``root`` as of its latest commit.

    A directory without commits is read as plain ``<table>.parquet`` files. With ``base``, a new store starts as a
    shallow clone of that directory's tables: it shares their files and never modifies them.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = filesystem.qualified(spark, root)
        self._committing = threading.Lock()
        self._number = 0
        self._tables: dict[str, Table] = {}
        self._marks: dict[str, object] = {}
        latest_commit_path = filesystem.get_last_glob_match(
            spark, f"{self.root}/_commits/*.json"
        )
        if latest_commit_path:
            manifest = json.loads(filesystem.read_text(spark, latest_commit_path))
            self._number = manifest["number"]
            self._marks = manifest["marks"]
            for entry in manifest["tables"]:
                self._tables[entry["name"]] = Table(
                    **{**entry, "paths": tuple(entry["paths"])}
                )
        elif base:
            self._tables = dict(Store(spark, base)._tables)
        else:
            for path in filesystem.glob_paths(
                spark, f"{self.root}/{{{','.join(SCHEMAS_BY_NAME)}}}.parquet"
            ):
                name = path.rpartition("/")[2].removesuffix(".parquet")
                self._tables[name] = Table(name, SCHEMAS_BY_NAME[name].ddl, (path,))

    @classmethod
    def working_copy(
        cls, spark: SparkSession, base: str, root: str | None = None
    ) -> Store:
        """Create a job-private shallow clone of ``base``, in the shared scratch directory by default."""
        return cls(spark, root or scratch.new_folder(spark, "store"), base)

    @property
    def tables(self) -> Mapping[str, Table]:
        return self._tables

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self._number == 0

    def table(self, table: TableSchema | str) -> Table:
        """Return the committed table. A missing table is empty if requested by schema and raises if requested by name."""
        if isinstance(table, TableSchema):
            return self._tables.get(table.name, Table(table.name, table.ddl))
        if table not in self._tables:
            raise FileNotFoundError(f"there is no table {table} in {self.root}")
        return self._tables[table]

    def location(self, name: str) -> str:
        """Return the directory of an output that is always fully overwritten, such as staged files or published documents."""
        (folder,) = self.table(name).paths
        return folder

    def mark(self, name: str):
        """Return the progress marker last committed under ``name``, or None."""
        return self._marks.get(name)

    def read(self, table: Table | TableSchema | str) -> DataFrame:
        """Read a table. Partition columns come last and are null for rows in unpartitioned files."""
        return self._scan(table if isinstance(table, Table) else self.table(table))

    def read_with_row_groups(self, table: Table) -> DataFrame:
        """Read a table with an added ``row_group`` ID column. Each unpartitioned file counts as one row group."""
        if not table.paths:
            return create_literal_df(self.spark, f"{table.ddl}, row_group bigint")
        path_col = "_metadata.file_path"
        group_index = F.when(
            extract_partition_value(path_col).isNotNull(),
            F.expr(f"_metadata.row_index div nullif({table.group_rows}, 0)"),
        )
        scans = _iter_scans(self.spark, table)
        return _union_scans(
            scan.withColumn("row_group", F.xxhash64(path_col, group_index))
            for scan in scans
        )

    def new_folder(self, name: str, partitioned: bool = False) -> str:
        """Return a unique directory path for the next write to a table."""
        return f"{self.root}/{name}/{f'{_WRITE_COLUMN}=' if partitioned else ''}v{uuid.uuid4().hex}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        group_rows: int = 0,
    ) -> Table:
        """Write ``rows`` to a new directory. Readers don't see them until the returned table is committed.

        ``group_rows`` caps the number of rows per Parquet row group, the unit of data skipping in filtered scans.
        """
        folder = self.new_folder(name, bool(partition_by))
        writer = rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        if group_rows:
            writer = writer.option("parquet.block.row.count.limit", group_rows)
        writer.partitionBy(*partition_by).parquet(folder)
        ddl = ", ".join(
            f"`{column}` {dtype}"
            for column, dtype in rows.dtypes
            if column not in partition_by
        )
        return Table(name, ddl, (folder,), group_rows=group_rows)

    def appended(self, new_data: Table) -> Table:
        """Return the committed table with ``new_data`` appended, or just ``new_data`` if the table does not exist."""
        return (
            self._tables[new_data.name].plus(new_data)
            if new_data.name in self._tables
            else new_data
        )

    def commit(self, *tables: Table, marks: Mapping[str, object] | None = None) -> None:
        """Atomically commit ``tables``, along with progress markers that let a rerun skip completed work."""
        with self._committing:
            version = self._number + 1
            merged_tables = {**self._tables, **{table.name: table for table in tables}}
            merged_marks = {**self._marks, **(marks or {})}
            manifest = {
                "number": version,
                "tables": [asdict(table) for table in merged_tables.values()],
                "marks": merged_marks,
            }
            content = json.dumps(manifest, indent=1).encode()
            filesystem.write_file_atomically(
                self.spark, f"{self.root}/_commits/{version:012d}.json", content
            )
            self._number, self._tables, self._marks = (
                version,
                merged_tables,
                merged_marks,
            )

    def split(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        max_files: int = MAX_NAMED_FILES,
    ) -> tuple[Table, Table]:
        """Split a table into the files with rows matching ``row_filter`` and the rest, so only the former are rewritten.

        Matching files come from :meth:`files_with`. If there are more than ``max_files``, the directories with the most
        matches are selected in full, so that at most ``max_files`` file paths are collected to the driver.
        """
        if not table.paths:
            return table, table
        matched_files_df = self.files_with(table, row_filter)
        if len(path_rows := matched_files_df.take(max_files + 1)) <= max_files:
            return self.split_files(table, (path for (path,) in path_rows))
        folder_col = F.regexp_replace("path", "/[^/]*$", "")
        folders, file_counts = zip(
            *matched_files_df.groupBy(folder_col.alias("folder"))
            .count()
            .orderBy("count", "folder")
            .collect()
        )
        num_listed_folders = sum(
            total <= max_files for total in accumulate(file_counts)
        )
        path_rows = matched_files_df.filter(
            folder_col.isin(list(folders[:num_listed_folders]))
        ).collect()
        return self.split_files(
            table, [*(path for (path,) in path_rows), *folders[num_listed_folders:]]
        )

    def files_with(
        self, table: Table, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the ``path`` of each file with a row matching ``row_filter``, which must preserve its input columns."""
        uris_df = (
            row_filter(self._scan(table, with_file=True))
            .select(_FILE_COLUMN)
            .distinct()
        )
        return scratch.materialize(
            uris_df.select(_decode_file_uri(_FILE_COLUMN).alias("path"))
        )

    def split_files(self, table: Table, paths: Iterable[str]) -> tuple[Table, Table]:
        """Split a table into the given files and directories, and the rest.

        Only ancestors of the given paths are expanded, so the other partitions of a write stay listed as directories.
        """
        target_paths = set(paths)
        ancestor_folders = {
            folder for path in target_paths for folder in _get_path_and_ancestors(path)
        } - target_paths

        def expand_path(path: str) -> list[str]:
            if path not in ancestor_folders:
                return [path]
            return [
                entry
                for child in filesystem.children(self.spark, path)
                for entry in expand_path(child)
            ]

        selected, remaining = [], []
        for entry in (entry for path in table.paths for entry in expand_path(path)):
            (
                remaining
                if target_paths.isdisjoint(_get_path_and_ancestors(entry))
                else selected
            ).append(entry)
        if unmatched_paths := target_paths.difference(
            *map(_get_path_and_ancestors, selected)
        ):
            raise ValueError(f"{min(unmatched_paths)} is not a part of {table.name}")
        return replace(table, paths=tuple(selected)), replace(
            table, paths=tuple(remaining)
        )

    def partitions(self, table: Table) -> dict[str | None, Table]:
        """Split a table by partition value, using only directory names. Unpartitioned files are keyed by ``None``."""
        paths_by_partition = defaultdict(list)
        for path in table.paths:
            is_write_root = path.rpartition("/")[2].startswith(f"{_WRITE_COLUMN}=")
            for entry in (
                filesystem.children(self.spark, path) if is_write_root else [path]
            ):
                value = _PARTITION_VALUE_PATTERN.search(entry)
                paths_by_partition[value and value[1]].append(entry)
        return {
            value: replace(table, paths=tuple(entries))
            for value, entries in paths_by_partition.items()
        }

    def read_grouped(
        self, table: Table, file_groups: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Read a subset of a table's files into one Spark partition per file group."""
        subset = replace(
            table, paths=tuple(path for group in file_groups for path in group)
        )
        group_id_by_path = {
            path: group_id
            for group_id, group in enumerate(file_groups)
            for path in group
        }
        listing = self._listing(subset).select("path", "_metadata.file_path").collect()
        assignments = (
            {_FILE_COLUMN: uri, "_group": group_id_by_path[path]}
            for path, uri in listing
        )
        df = self._scan(subset, with_file=True)
        assigned_df = df.join(
            create_literal_df(
                self.spark, f"{_FILE_COLUMN} string, _group int", assignments
            ),
            _FILE_COLUMN,
        )
        return assigned_df.repartitionById(len(file_groups), "_group").drop(
            _FILE_COLUMN, "_group"
        )

    def files(self, table: Table) -> DataFrame:
        """Return the ``path`` and ``length`` of each data file from the directory listing, without opening any file."""
        if not table.paths:
            return create_literal_df(self.spark, "path string, length bigint")
        return self._listing(table).select("path", "length")

    def maxima(self, table: Table, columns: Sequence[str]) -> list:
        """Return the maximum of each given integer column, using Parquet footers if all files have statistics."""
        if not table.paths:
            return [None] * len(columns)
        # Only the DataSource V2 Parquet reader supports aggregate pushdown, so enable it in a cloned session.
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        for setting, value in _AGGREGATE_PUSHDOWN_SETTINGS.items():
            session.conf.set(setting, value)
        try:
            rows = [
                scan.agg(*map(F.max, columns)).first()
                for scan in _iter_scans(session, table)
            ]
        except (Py4JJavaError, PySparkException):
            log.warning(
                "the footers of %s don't tell its highest values, so it is scanned",
                table.name,
            )
            rows = [self.read(table).agg(*map(F.max, columns)).first()]
        return [
            max((row[i] for row in rows if row[i] is not None), default=None)
            for i in range(len(columns))
        ]

    def superseded_folders(self) -> list[str]:
        """Return the written directories that the latest commit no longer references.

        They are safe to delete once no reader of an older snapshot, working copy or unfinished job needs them.
        """
        referenced_paths = {
            path
            for table in self._tables.values()
            for entry in table.paths
            for path in _get_path_and_ancestors(entry)
        }
        return [
            folder
            for folder in self._written_folders()
            if folder not in referenced_paths
        ]

    def superseded_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of this store's data files that the latest commit no longer references."""
        all_writes = Table("written", "", tuple(self._written_folders()))
        referenced_paths = (
            path
            for table in self._tables.values()
            for path in table.paths
            if path.startswith(f"{self.root}/")
        )
        return self.files(all_writes).join(
            self.files(replace(all_writes, paths=tuple(referenced_paths))),
            "path",
            "left_anti",
        )

    def _written_folders(self) -> list[str]:
        return filesystem.glob_paths(
            self.spark, f"{self.root}/*/{{{_WRITE_COLUMN}=,}}v{'[0-9a-f]' * 32}"
        )

    def _listing(self, table: Table) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(table.paths))
        )

    def _scan(self, table: Table, with_file: bool = False) -> DataFrame:
        if not table.paths:
            return create_literal_df(
                self.spark,
                f"{table.ddl}, {_FILE_COLUMN} string" if with_file else table.ddl,
            )
        return _union_scans(_iter_scans(self.spark, table, with_file))


def extract_partition_value(path: str) -> Column:
    """Extract the partition value from a path column, matching the keys of :meth:`Store.partitions`."""
    return F.nullif(
        F.regexp_extract(path, _PARTITION_VALUE_PATTERN.pattern, 1), F.lit("")
    )


def _iter_scans(
    spark: SparkSession, table: Table, with_file: bool = False
) -> Iterator[DataFrame]:
    paths_by_base = defaultdict(list)
    for path in table.paths:
        paths_by_base[path.rpartition(f"/{_WRITE_COLUMN}=")[0]].append(path)
    for base_path, paths in paths_by_base.items():
        reader = spark.read.schema(table.ddl)
        scan = (reader.option("basePath", base_path) if base_path else reader).parquet(
            *paths
        )
        scan = (
            scan.withColumn(_FILE_COLUMN, F.col("_metadata.file_path"))
            if with_file
            else scan
        )
        yield scan.drop(_WRITE_COLUMN) if base_path else scan


def _union_scans(scans: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
    )


def _decode_file_uri(uri_col: str) -> Column:
    """Decode a column of file URIs to the path format used by listings. Plus signs are not decoded as spaces."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))),
        "^([^/]+):///",
        "$1:/",
    )


def _get_path_and_ancestors(path: str) -> list[str]:
    """Return a path and all of its ancestor directories."""
    segments = path.split("/")
    return ["/".join(segments[:end]) for end in range(1, len(segments) + 1)]

"""The ORC star-schema warehouse.

Every write goes to a folder of its own under its table, and only then a small
version file names the folders that make up the table from there on.  So a
write that stops half-way changes nothing, loads that run side by side do not
touch each other's files, and what a load returns are the rows it wrote.  Rows
are aligned with the table by name, never by position.

A version file appears under its number complete or not at all, and only if no
other writer has taken the number; a writer who comes second builds on what the
first one left.  Earlier versions can be read until ``expire`` gives them up.

The facts table is partitioned by month (``month_id`` = ``date_id div 100``),
and its versions name the folders of each month, so an incremental merge
writes only the months it touches.

SQL users find the tables as views in the session catalog; ``create`` makes
them in a new session.
"""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.config import warehouse_dir
from roadwatch.schemas import WAREHOUSE_TABLES

PARTITION_COLUMN = "month_id"
PARTITIONED_TABLES = {"facts"}
#: Looking up each fact's authority in a dictionary takes longer than writing it, and compression makes up for the size.
PLAIN_TEXT = {"orc.dictionary.key.threshold": "0"}

#: Replacing a view drops it first, so loads of one session take turns at the catalog.
_CATALOG_LOCK = threading.Lock()

#: Folders that this process has written; ``expire`` deletes no others.
_WRITTEN: set[str] = set()

#: Months that one task writes side by side; the rows of any further ones are sorted.
OPEN_MONTHS = 24
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_SETTING_LOCK = threading.Lock()
#: Per session, the writes under way and the setting as it was before them.
_UNDER_WAY: dict[SparkSession, tuple[int, str | None]] = {}


@contextmanager
def _months_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Lets tasks keep a file open for each of their months.  Otherwise Spark
    sorts all rows by month before it writes them, on disk for a large table.
    The last of several writes at a time puts the session's setting back."""
    with _SETTING_LOCK:
        writes, before = _UNDER_WAY.get(spark, (0, None))
        if not writes:
            before = spark.conf.get(_OPEN_FILES, None)
            spark.conf.set(_OPEN_FILES, OPEN_MONTHS)
        _UNDER_WAY[spark] = writes + 1, before
    try:
        yield
    finally:
        with _SETTING_LOCK:
            writes, before = _UNDER_WAY.pop(spark)
            if writes > 1:
                _UNDER_WAY[spark] = writes - 1, before
            elif before is None:
                spark.conf.unset(_OPEN_FILES)
            else:
                spark.conf.set(_OPEN_FILES, before)


#: The folders of a table, by month for a partitioned one and under "" otherwise.
Version = dict[str, list[str]]


class Warehouse:
    """Handle on the warehouse database ``database`` rooted at ``root``."""

    def __init__(self, spark: SparkSession, database: str = "traffic", root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or f"{warehouse_dir(spark).rstrip('/')}/{database}.db").rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # Versions ---------------------------------------------------------

    def _files(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def _names(self, path: str) -> list[str]:
        fs, target = self._files(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(target)) if fs.exists(target) else []

    def _version_path(self, table: str, number: int, ending: str = "json") -> str:
        return f"{self.path(table)}/_versions/{number:09d}.{ending}"

    def _numbers(self, table: str, ending: str = "json") -> list[int]:
        names = self._names(f"{self.path(table)}/_versions")
        return [int(name.split(".")[0]) for name in names if name.endswith(f".{ending}")]

    def _content(self, table: str, number: int) -> Version | None:
        fs, target = self._files(self._version_path(table, number))
        stream = fs.open(target)
        try:
            content = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        # An empty file belongs to a writer that stopped; such a version never came to be.
        return json.loads(content) if content.endswith("}") else None

    def _latest(self, table: str) -> tuple[int, Version]:
        """The highest version number taken, and the content of the newest
        complete version; 0 and nothing for a table never written."""
        numbers = self._numbers(table)
        for number in reversed(numbers):
            version = self._content(table, number)
            if version is not None:
                return numbers[-1], version
        return max(numbers, default=0), {}

    def _claim(self, path: str, content: str) -> bool:
        """Puts a complete file at ``path`` in one step, unless there is one:
        then it returns False.  This rests on a rename (on local disks a link)
        that the file system refuses when the name is taken."""
        fs, target = self._files(path)
        draft = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        if fs.getScheme() == "file":
            local_draft, local_target = (self._files(p)[1].toUri().getPath() for p in (draft, path))
            os.makedirs(os.path.dirname(local_target), exist_ok=True)
            with open(local_draft, "w", encoding="utf-8") as file:
                file.write(content)
            try:
                os.link(local_draft, local_target)
            except FileExistsError:
                return False
            finally:
                os.remove(local_draft)
            return True
        draft_target = self._files(draft)[1]
        stream = fs.create(draft_target, False)
        stream.write(bytearray(content, "utf-8"))
        stream.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark._sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(target.toUri(), self.spark._jsc.hadoopConfiguration()).rename(draft_target, target, options)
        except Py4JJavaError:
            fs.delete(draft_target, False)
            if fs.exists(target):
                return False
            raise
        return True

    def _commit(self, table: str, change: Callable[[Version], Version]) -> int:
        """Writes the next version and returns its number.  If another writer
        takes the number first, the change is applied to that version instead."""
        while True:
            number, version = self._latest(table)
            if self._claim(self._version_path(table, number + 1), json.dumps(change(version))):
                return number + 1

    def versions(self, table: str) -> list[int]:
        """Numbers of the versions that can be read, the present one last."""
        expired = set(self._numbers(table, "expired"))
        return [n for n in self._numbers(table) if n not in expired and self._content(table, n) is not None]

    def changed_rows(self, table: str, old: int, new: int) -> tuple[DataFrame, DataFrame]:
        """The rows of two versions without the folders that both have, so a
        month that no write between them touched is not read."""
        before, after = self._readable(table, old), self._readable(table, new)
        folders = [{folder for part in version.values() for folder in part} for version in (before, after)]
        shared = folders[0] & folders[1]
        return tuple(
            self._rows(table, {part: [f for f in inside if f not in shared] for part, inside in version.items()})
            for version in (before, after)
        )

    def expire(self, table: str, keep: int) -> list[str]:
        """Gives up all versions but the newest ``keep`` and deletes the folders
        that only they need, as far as this process has written them.  Returns
        the other ones, which the owner of the storage can delete.

        Folders that no version names belong to writes under way and stay, and
        the numbers of expired versions stay taken.  So a write that began
        before them is committed on top of the newest version as always.  If
        the clean-up is interrupted, the next one finishes it.
        """
        if keep < 1:
            raise ValueError("at least one version has to stay")
        for number in self.versions(table)[:-keep]:
            self._claim(self._version_path(table, number, "expired"), "")
        kept = set(self.versions(table))
        folders: dict[bool, set[str]] = {True: set(), False: set()}
        for number in self._numbers(table):
            for part in (self._content(table, number) or {}).values():
                folders[number in kept].update(part)
        left = []
        for folder in sorted(folders[False] - folders[True]):
            path = f"{self.path(table)}/{folder}"
            fs, target = self._files(path)
            if not fs.exists(target):
                continue
            if path in _WRITTEN:
                fs.delete(target, True)
                _WRITTEN.discard(path)
            else:
                left.append(path)
        return left

    def _stored(self, table: str, writer) -> Version:
        """Saves a frame in a folder of its own and names its folders."""
        run = f"run-{uuid.uuid4().hex}"
        with _months_side_by_side(self.spark):
            writer.mode("error").save(f"{self.path(table)}/{run}")
        if table not in PARTITIONED_TABLES:
            stored = {"": [run]}
        else:
            months = [n for n in self._names(f"{self.path(table)}/{run}") if n.startswith(f"{PARTITION_COLUMN}=")]
            stored = {month: [f"{run}/{month}"] for month in months}
        _WRITTEN.update(f"{self.path(table)}/{folder}" for part in stored.values() for folder in part)
        return stored

    def _readable(self, table: str, number: int) -> Version:
        if number not in self.versions(table):
            raise ValueError(f"{table} has no version {number}, or it has expired")
        return self._content(table, number)

    def _rows(self, table: str, version: Version) -> DataFrame:
        folders = [f"{self.path(table)}/{folder}" for part in version.values() for folder in part]
        schema = WAREHOUSE_TABLES[table]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).orc(folders)

    # Catalog ----------------------------------------------------------

    def create(self, drop: bool = False) -> None:
        """Creates the database and a view of each table's present rows.  With
        ``drop=True`` the views are dropped first; files always stay."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        for table in WAREHOUSE_TABLES:
            if drop:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(table)}")
            self._publish(table)

    def _publish(self, table: str) -> None:
        fields = WAREHOUSE_TABLES[table].fields
        folders = [folder for part in self._latest(table)[1].values() for folder in part]
        if folders:
            columns = ", ".join(f"`{f.name}`" for f in fields)
            source = f"SELECT {columns} FROM orc.`{self.path(table)}/{{{','.join(folders)}}}`"
        else:
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            source = f"SELECT {columns} WHERE false"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        with _CATALOG_LOCK:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} AS {source}")

    # Rows -------------------------------------------------------------

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        schema = WAREHOUSE_TABLES[table]
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        if table in PARTITIONED_TABLES:
            cols.append((F.col("date_id") / 100).cast("int").alias(PARTITION_COLUMN))
        return df.select(*cols)

    def _writer(self, table: str, df: DataFrame, by_month: bool = False):
        out = self._aligned(table, df)
        if table in PARTITIONED_TABLES:
            # Rows of a month are brought together so that each task writes
            # few files; the rebalance lets adaptive execution split a large
            # month over several tasks and merge small ones.
            if not by_month:
                out = out.hint("rebalance", PARTITION_COLUMN)
            return out.write.format("orc").options(**PLAIN_TEXT).partitionBy(PARTITION_COLUMN)
        return out.write.format("orc")

    def overwrite(self, table: str, df: DataFrame, by_month: bool = False) -> DataFrame:
        """Replaces the whole table with ``df`` and returns it as stored.  Here
        and below, ``by_month`` says that the rows of a month already lie
        together, so they are not shuffled again."""
        stored = self._stored(table, self._writer(table, df, by_month))
        self._commit(table, lambda _: stored)
        self._publish(table)
        return self._rows(table, stored)

    def overwrite_partitions(self, table: str, df: DataFrame, months: Iterable[int] = (), by_month: bool = False) -> DataFrame:
        """Replaces the months present in ``df`` and those in ``months``, which
        end up empty where ``df`` has no rows of them; others keep their rows.
        Returns ``df`` as stored."""
        if table not in PARTITIONED_TABLES:
            raise ValueError(f"{table} is not partitioned")
        stored = self._stored(table, self._writer(table, df, by_month))
        emptied: Version = {f"{PARTITION_COLUMN}={month}": [] for month in months}
        self._commit(table, lambda version: version | emptied | stored)
        self._publish(table)
        return self._rows(table, stored)

    def append(self, table: str, df: DataFrame, by_month: bool = False) -> DataFrame:
        """Appends ``df``, matching the table's columns by name, and returns
        it as stored."""
        stored = self._stored(table, self._writer(table, df, by_month))
        self._commit(
            table, lambda version: {part: version.get(part, []) + stored.get(part, []) for part in [*(version | stored)]}
        )
        self._publish(table)
        return self._rows(table, stored)

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/_quarantine/{name}"

    def write_quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Stores a quarantine set (rejected rows with their reason, or a
        summary) in a folder of its own, newest last by name, and returns it."""
        now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.quarantine_path(name)}/{now}-{uuid.uuid4().hex[:8]}"
        df.write.mode("error").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The table's rows in its declared columns: the present ones, or those
        of an earlier version."""
        return self._rows(table, self._latest(table)[1] if version is None else self._readable(table, version))

"""A folder of Parquet tables published through an append-only commit log.

Parquet has no multi-table transaction, so a load writes every table into a
fresh folder of its own and then appends one commit record naming those
folders.  Readers see a table as the folders named by its latest committed
``replace`` plus every later committed ``append``.  Consequences:

* a run that fails before its commit record leaves the published tables
  exactly as they were (its folders are never read);
* a rerun or a restart writes new folders, so nothing is overwritten and
  nothing is deleted;
* several tables change together: the commit record is the single point at
  which a load becomes visible.

Old versions stay on disk; expiring them is an operational choice left to
the owner of the folder.

Now and then a commit also writes a snapshot of the log, one file that stands
for all records up to some time.  Opening a warehouse reads the latest snapshot
and the records after it, however long the log has become.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType(), False),
        T.StructField("committed_at", T.LongType(), False),
        T.StructField("seq", T.IntegerType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("token", T.StringType(), True),
    ]
)

REPLACE = "replace"
APPEND = "append"

SNAPSHOT_RECORDS = 500  # records after the last snapshot that call for a new one
# Only records this old enter a snapshot: by then, other writers' commits of that time have reached the log.
SETTLED_NS = 3600 * 10**9


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when only the setting names it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark))


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Tables under ``root``, each visible only through committed records in ``root/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_commits"
        self.snapshot_dir = f"{self.root}/_snapshots"
        self._cached = None
        self._covered = 0  # committed_at up to which the latest snapshot stands for the log

    def _read_if_there(self, reader, folder: str) -> DataFrame | None:
        try:
            return reader.load(folder)
        except Exception as exc:  # a missing folder means that nothing was written yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def _log(self) -> DataFrame | None:
        """Records after the latest snapshot; files written well before its end are not opened."""
        reader = self.spark.read.schema(COMMIT_SCHEMA).format("json")
        if self._covered:
            since = datetime.fromtimestamp((self._covered - SETTLED_NS) / 1e9, timezone.utc)
            reader = reader.option("modifiedAfter", since.strftime("%Y-%m-%dT%H:%M:%S")).option("timeZone", "UTC")
        log = self._read_if_there(reader, self.log_dir)
        return log if log is None else log.where(F.col("committed_at") > self._covered)

    def _snapshot(self) -> list:
        """The records of the latest snapshot, which says in ``covered`` how far it reaches."""
        self._covered = 0
        found = self._read_if_there(self.spark.read.schema("covered long").format("parquet"), self.snapshot_dir)
        latest = found.agg(F.max("covered")).first()[0] if found is not None else None
        if latest is None:
            return []
        self._covered = latest
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.snapshot_dir}/covered={latest}").orderBy("committed_at", "seq").collect()

    def _records(self) -> list:
        """The commit records in commit order: the log as first read, and what this object commits since.

        A running stream therefore reads the log once, not in every batch;
        another writer's commits are seen after ``refresh()``.
        """
        if self._cached is None:
            records = self._snapshot()
            log = self._log()
            self._cached = records + ([] if log is None else log.orderBy("committed_at", "seq").collect())
        return self._cached

    def write_snapshot(self, settled_ns: int = SETTLED_NS) -> None:
        """Write the log up to ``settled_ns`` ago as one file, without records that a later replacement made void.

        Records with a token stay, as they keep a retried batch from counting twice.
        """
        self.refresh()
        until = time.time_ns() - settled_ns
        old = [r for r in self._records() if r["committed_at"] <= until]
        if not old or old[-1]["committed_at"] <= self._covered:
            return
        live = {p for paths in self._paths_by_table(records=old).values() for p in paths}
        rows = [tuple(r[c] for c in COMMIT_SCHEMA.names) for r in old if r["token"] is not None or r["path"] in live]
        covered = old[-1]["committed_at"]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("ignore").parquet(f"{self.snapshot_dir}/covered={covered}")

    def refresh(self) -> None:
        self._cached = None

    def _paths_by_table(self, keep=None, records: list | None = None) -> dict:
        paths: dict = {}
        seen_tokens: set = set()
        for r in self._records() if records is None else records:
            if keep is not None and not keep(r["table_name"]):
                continue
            if r["token"] is not None:
                # A retried batch commits its token again; only the first counts.
                key = (r["table_name"], r["token"])
                if key in seen_tokens:
                    continue
                seen_tokens.add(key)
            if r["mode"] == REPLACE:
                paths[r["table_name"]] = [r["path"]]
            else:
                paths.setdefault(r["table_name"], []).append(r["path"])
        return paths

    def table_paths(self, name: str) -> list[str]:
        """Folders that make up the committed state of a table, oldest first."""
        return self._paths_by_table(lambda t: t == name).get(name, [])

    def partition_paths(self, name: str) -> dict:
        """Committed folders of each partition ``name/<partition>`` of a partitioned table."""
        prefix = f"{name}/"
        found = self._paths_by_table(lambda t: t.startswith(prefix))
        return {t[len(prefix):]: p for t, p in found.items()}

    def read_partitioned(self, name: str, schema: T.StructType | None = None, partitions=None) -> DataFrame | None:
        """The union of a partitioned table's committed partitions (only ``partitions`` if given)."""
        chosen = self.partition_paths(name)
        if partitions is not None:
            wanted = set(partitions)
            chosen = {k: v for k, v in chosen.items() if k in wanted}
        paths = [p for ps in chosen.values() for p in ps]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def tokens(self) -> set:
        """Every token committed so far (source files loaded, stream batches applied)."""
        return {r["token"] for r in self._records() if r["token"] is not None}

    def has_token(self, token: str) -> bool:
        return token in self.tokens()

    def has_table(self, name: str) -> bool:
        return bool(self.table_paths(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self.table_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def stage(self, name: str, df: DataFrame, run_id: str, partition_by=()) -> str:
        """Write ``df`` into a new folder for ``name``; invisible until committed."""
        path = f"{self.root}/{name}/run={run_id}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def commit(self, entries, run_id: str, token: str | None = None) -> None:
        """Make staged folders visible: ``entries`` is a list of (table, path, mode) in order.

        ``token`` names what the commit applies (a source file, a stream
        batch); a second commit with the same token is ignored by readers.
        """
        now = time.time_ns()
        records = [(run_id, now, i, t, p, m, token) for i, (t, p, m) in enumerate(entries)]
        (
            self.spark.createDataFrame(records, COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self.log_dir)
        )
        if self._cached is not None:
            self._cached += [dict(zip(COMMIT_SCHEMA.names, r)) for r in records]
            settled = sum(self._covered < r["committed_at"] <= now - SETTLED_NS for r in self._cached)
            if settled >= SNAPSHOT_RECORDS:
                self.write_snapshot()
                self.refresh()


def warehouse_for(spark: SparkSession, name: str) -> Warehouse:
    """A warehouse folder named ``name`` inside the shared checkpoint folder."""
    return Warehouse(spark, os.path.join(shared_work_dir(spark), "fixtura", name))

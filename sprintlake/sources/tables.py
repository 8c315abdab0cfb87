"""Scans and sinks: source tables, sheet exports, layered tables and views.

Tables are Parquet directories. Where a table must be replaced atomically or
loaded restartably, `VersionedTable` writes every version to a fresh
directory and then appends one small commit record; readers follow the latest
record, so a half-written version is never seen. This is the "write to a fresh
location, then repoint the name" pattern, with one writer per table.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class EmptyExtractError(RuntimeError):
    """An extract or export holds no rows."""


class NullKeyError(RuntimeError):
    """A NOT NULL column of a table about to be written holds NULL."""


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as `<source_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def sheet_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
               base: str | None = None) -> DataFrame:
    """Read sheet exports delivered as CSV files with a header row, every column as text.

    Quoted fields may hold doubled quotes and newlines; an empty unquoted field
    is NULL. One task reads a file whole, and many weekly files load in parallel. With a `schema` columns go by
    position; `base` is the folder from which on folder names are columns.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    if base is not None:
        reader = reader.option("basePath", base)
    return reader.csv(path)


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by the session's `spark.checkpoint.dir` (required on a cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """Lasting location of a stored table: `<checkpoint dir>/sprintlake/...`, the same for every application."""
    return "/".join([storage_root(spark), "sprintlake", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used location for an intermediate result or a table built from scratch by one run."""
    return warehouse_path(spark, "runs", *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write `df` once to a fresh folder under the checkpoint folder and return it as read back.

    Use for an intermediate result that several branches of one job read: they
    scan the written files instead of each recomputing it, and a lost executor
    recomputes from the written files, not from the sources. With `by`, every value of that column gets a folder
    of its own, and whoever asks for some values reads only theirs.
    """
    path = fresh_path(df.sparkSession, "stage", name)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    written = df.sparkSession.read.parquet(path)
    return written.select(*df.columns) if by else written


def require_rows(df: DataFrame, what: str, min_rows: int = 1) -> int:
    """Count once; raise EmptyExtractError below `min_rows`."""
    n = df.count()
    if n < min_rows:
        raise EmptyExtractError(f"{what} has {n} rows, fewer than {min_rows}")
    return n


def null_key_counts(df: DataFrame, columns: Iterable[str]) -> tuple[int, int]:
    """(rows, rows with a NULL in any of `columns`) in one pass."""
    columns = list(columns)
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(cond, 1)).alias("bad")).collect()[0]
    return r["n"], r["bad"]


def check_not_null(df: DataFrame, columns: Iterable[str], table: str) -> int:
    """Count rows with a NULL in any NOT NULL column; raise before anything is written.

    Returns the table's row count (taken in the same pass).
    """
    columns = list(columns)
    rows, bad = null_key_counts(df, columns)
    if bad:
        raise NullKeyError(f"{table}: {bad} rows hold NULL in {columns}")
    return rows


def replace_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """`replace_table` with the number of rows, which is counted while they are written."""
    table = VersionedTable(df.sparkSession, path)
    rows = table.replace(df)
    return table.read(), rows


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a stored table in full and return it as read back.

    The rows go to a fresh version, and the table switches to it once all are
    written. Until then, and after a failed write, readers see the version
    before; frames read earlier stay readable.
    """
    return replace_counted(df, path)[0]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it (a session view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table or view if it exists; a missing one is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.dropTempView(name)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Use these session settings inside a `with` block, and the ones before again after it."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def compact_write(df: DataFrame, path: str, target_file_bytes: int = 128 << 20, shuffled: bool = False) -> None:
    """Write with adaptive rebalancing so files land near `target_file_bytes`.

    The `rebalance` hint adds an adaptive shuffle whose partitions AQE sizes to
    the advisory size (size first, not parallelism first) and splits when
    skewed; each task then writes one file. Rows whose last step is `shuffled` already need no other shuffle: AQE
    sizes the partitions of that one alike.
    """
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with session_settings(df.sparkSession, settings):
        (df if shuffled else df.hint("rebalance")).write.mode("overwrite").parquet(path)


# How long frames read from a superseded version stay readable at least.
KEEP_SECONDS = 24 * 3600

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("exports", T.ArrayType(T.DateType())),
        T.StructField("batch_id", T.LongType()),
    ]
)


class VersionedTable:
    """A Parquet table replaced atomically through appended commit records.

    Layout: `<root>/data/<version>/part-*.parquet` and `<root>/_commits/*.parquet`.
    A version becomes visible only when its commit record lands, after its data
    is fully written. Commit records also remember which exports or stream
    batches a version contains, which lets a stopped load resume.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list | None = None
        self._own: set[str] = set()
        self._made: set[str] = set()
        self._retired: dict[str, float] = {}

    def commits(self) -> list:
        """All commit records, oldest first (one small row per committed write).

        Read once per object; this object is the table's only writer, so later
        commits are appended to the cached list.
        """
        if self._commits is None:
            try:
                df = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._commits = []
            else:
                self._commits = sorted((r.asDict() for r in df.collect()), key=lambda r: r["seq"])
        return self._commits

    def exists(self) -> bool:
        return bool(self.commits())

    def current_version(self) -> str | None:
        c = self.commits()
        return c[-1]["version"] if c else None

    def committed_exports(self) -> set:
        out: set = set()
        for r in self.commits():
            out = set(r["exports"]) if r["kind"] == "withdraw" else out | set(r["exports"] or [])
        return out

    def committed_batches(self) -> set:
        return {r["batch_id"] for r in self.commits() if r["batch_id"] is not None}

    def path(self, version: str, *parts: str) -> str:
        return "/".join([self.root, "data", version, *parts])

    def keep(self, version: str) -> None:
        """Never delete this version, since others refer to its files."""
        self._own.discard(version)

    def retire(self, versions: Iterable[str]) -> None:
        """Delete versions that this object wrote, once they have been superseded for KEEP_SECONDS."""
        now = time.monotonic()
        for version in set(versions) & self._own:
            self._own.remove(version)
            self._retired[version] = now
        for version in [v for v, since in self._retired.items() if now - since >= KEEP_SECONDS]:
            self._delete(version)

    def _delete(self, version: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(version))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made.discard(version)
        self._own.discard(version)
        self._retired.pop(version, None)

    def purge(self) -> list[str]:
        """Delete every version but the current one at once, so that nothing it no longer holds can be read.

        For tables whose current version is complete in itself. Only versions that this object wrote are deleted; returns the folders of the others, to be deleted by hand.
        """
        current = self.current_version()
        for version in self._made - {current}:
            self._delete(version)
        found = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/data")
        files = found.getFileSystem(self.spark._jsc.hadoopConfiguration())
        left = (f.getPath().getName() for f in files.listStatus(found)) if files.exists(found) else ()
        return sorted(self.path(name) for name in left if name != current)

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise RuntimeError(f"table at {self.root} has no committed version")
        return self.spark.read.parquet(f"{self.root}/data/{v}")

    def new_version(self) -> str:
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self._own.add(version)
        self._made.add(version)
        return version

    def write_version(self, df: DataFrame, compact_bytes: int | None = None) -> str:
        """Write data to a fresh version directory (not yet visible)."""
        version = self.new_version()
        path = f"{self.root}/data/{version}"
        if compact_bytes:
            compact_write(df, path, compact_bytes)
        else:
            df.write.mode("errorifexists").parquet(path)
        return version

    def commit(self, version: str, kind: str, exports=(), batch_id: int | None = None,
               rows: int | None = None) -> int:
        """Make `version` current by appending its commit record; returns its row count.

        `exports` lists all exports the table holds after a commit of kind `withdraw`,
        and the ones that were added otherwise.
        """
        if rows is None:
            rows = self.spark.read.parquet(f"{self.root}/data/{version}").count()
        seq = len(self.commits())
        record = dict(version=version, seq=seq, committed_at=dt.datetime.now(), rows=rows, kind=kind,
                      exports=sorted(exports), batch_id=batch_id)
        # Built from literals on the JVM side: no Python row conversion for one small record.
        rec = self.spark.range(0, 1, 1, 1).select(
            *[F.lit(record[f.name]).cast(f.dataType).alias(f.name) if f.name != "exports" else
              F.array(*[F.lit(x) for x in record["exports"]]).cast(f.dataType).alias(f.name)
              for f in COMMIT_SCHEMA.fields]
        )
        rec.write.mode("append").parquet(f"{self.root}/_commits")
        self._commits = self.commits() + [record]
        return rows

    def replace(self, df: DataFrame, kind: str = "replace", exports=(), batch_id: int | None = None,
                compact_bytes: int | None = None) -> int:
        counted = Observation()
        version = self.write_version(df.observe(counted, F.count(F.lit(1)).alias("rows")), compact_bytes)
        return self.commit(version, kind, exports, batch_id, counted.get.get("rows", 0))

"""Storage locations and current-state tables kept as Parquet versions.

Where no table format with ``MERGE`` is installed, a current-state table is
a directory of immutable versions ``<path>/v=<n>.<batch>.<attempt>/``; a version
counts once Spark's ``_SUCCESS`` marker is in one of its attempts.  Readers open the newest committed
version, so a failed write is never seen.  A batch that is replayed after a
crash is recognised by its source and number, which the version's name holds.
Every write replaces the whole table: fine for dimension-sized tables,
while very large tables belong in a table format that merges in place.

Paths are Hadoop URIs (``file:``, ``hdfs:``, ``s3a:`` ...); listing goes
through the Hadoop FileSystem of the session.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="


_HADOOP: dict[int, tuple] = {}


def _fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path for ``path``.

    The JVM class and configuration handles are looked up once per Spark
    context: each attribute step through the JVM gateway is a round trip.
    """
    sc = spark.sparkContext
    handles = _HADOOP.get(id(sc))
    if handles is None:
        handles = (sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration())
        _HADOOP.clear()
        _HADOOP[id(sc)] = handles
    path_class, conf = handles
    p = path_class(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``, in the form in which the pattern names its root.

    They cross the JVM gateway as one text, since a table's history can match thousands.
    """
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if not found:
        return []
    jvm = spark.sparkContext._jvm
    listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found))  # {a,b,...}
    root = pattern.split("*", 1)[0].rsplit("/", 1)[0]
    full_root = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(root)).toString()
    return [f"{root}/{name.rstrip(',')}" for name in listed[1:-1].split(f"{full_root}/")[1:]]


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh local folder is
    created and registered as the checkpoint directory.  On a cluster an
    unset checkpoint directory is an error: a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    root = tempfile.mkdtemp(prefix="lakeshift-")
    sc.setCheckpointDir(root)
    # setCheckpointDir nests a random folder; use the one Spark reports.
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/lakeshift/{name}-{uuid.uuid4().hex[:12]}"


def _batch_tag(batch: str | None) -> str:
    """A file-name form of a batch id; commits that belong to no batch share one."""
    return "none" if batch is None else hashlib.sha256(batch.encode()).hexdigest()[:24]


class CurrentTable:
    """A current-state table at ``path`` kept as committed Parquet versions.

    Each write goes to a new attempt folder ``v=<version>.<batch>.<id>``; the
    attempt counts once Spark's ``_SUCCESS`` marker is in it.  Nothing is
    ever deleted or overwritten: a crashed attempt stays unreadable beside
    the attempt that later commits the same version.
    """

    def __init__(self, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def _committed(self, spark: SparkSession) -> dict[int, str]:
        """Version -> folder of its committed attempt (the first by name if several).

        One glob for the ``_SUCCESS`` markers finds every committed attempt.
        """
        names = sorted(path.split("/")[-2] for path in glob_paths(spark, f"{self.path}/{VERSION_PREFIX}*/_SUCCESS"))
        out: dict[int, str] = {}
        for name in names:
            digits = name[len(VERSION_PREFIX):].split(".", 1)[0]
            if digits.isdigit() and int(digits) not in out:
                out[int(digits)] = f"{self.path}/{name}"
        return out

    def committed_versions(self, spark: SparkSession) -> list[int]:
        return sorted(self._committed(spark))

    def current_version(self, spark: SparkSession) -> int | None:
        versions = self.committed_versions(spark)
        return versions[-1] if versions else None

    def version_path(self, spark: SparkSession, version: int | None = None) -> str | None:
        """Folder holding ``version`` (default: the newest), None when not committed."""
        committed = self._committed(spark)
        if version is None:
            version = max(committed) if committed else None
        return committed.get(version) if version is not None else None

    def exists(self, spark: SparkSession) -> bool:
        return self.current_version(spark) is not None

    def has_applied(self, spark: SparkSession, batch: str) -> bool:
        """Whether a commit of the batch with this id is in the table's history."""
        fs, pattern = _fs(spark, f"{self.path}/{VERSION_PREFIX}*.{_batch_tag(batch)}.*/_SUCCESS")
        return bool(fs.globStatus(pattern))

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The newest committed version (or ``version``); empty when absent."""
        path = self.version_path(spark, version)
        if path is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(path)

    def read_batch(self, spark: SparkSession, batch: str) -> DataFrame:
        """The rows that the commit of the batch with this id wrote."""
        folder = glob_paths(spark, f"{self.path}/{VERSION_PREFIX}*.{_batch_tag(batch)}.*/_SUCCESS")[0].rsplit("/", 1)[0]
        return spark.read.schema(self.schema).parquet(folder)

    def history(self, spark: SparkSession) -> DataFrame:
        """The rows of all committed versions together, for tables whose versions are additions."""
        paths = [path for _, path in sorted(self._committed(spark).items())]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return rows.select(*self.schema.names)

    def ensure(self, spark: SparkSession) -> None:
        """Create the table empty, with its row schema, when it does not exist."""
        if not self.exists(spark):
            self.commit(spark.createDataFrame([], self.schema))

    def commit(self, df: DataFrame, batch: str | None = None) -> bool:
        """Write ``df`` as the table's next version.

        ``batch`` names the source and number of the batch that ``df`` comes
        from.  A batch that the table has already applied is a replay: it is left out and
        False is returned.  Without it the rows are always written.
        """
        spark = df.sparkSession
        if batch is not None and self.has_applied(spark, batch):
            return False
        version = self.next_version(spark)
        attempt = f"{self.path}/{VERSION_PREFIX}{version:09d}.{_batch_tag(batch)}.{uuid.uuid4().hex[:12]}"
        writer = df.select(*[c.name for c in self.schema.fields]).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(attempt)
        return True

    def next_version(self, spark: SparkSession) -> int:
        v = self.current_version(spark)
        return 0 if v is None else v + 1


def resolve_current(spark: SparkSession, location: str) -> str:
    """The folder to read for a table location: its newest committed version
    when it is a versioned table, else the location itself."""
    if not any(n.startswith(VERSION_PREFIX) for n in list_dir(spark, location)):
        return location
    path = CurrentTable(location, T.StructType([])).version_path(spark)
    return path or location


def fresh_path(parent: str, name: str) -> str:
    """A new folder name under ``parent`` that no earlier run can have used."""
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written_down(rows: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` written to a new folder of the shared root and read back.

    For results of costly expressions that a plan uses more than once.  A filter on the rows, also
    one that Spark derives from a join, then reads the result instead of repeating the expressions.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def check_location(spark: SparkSession, location: str) -> int:
    """Check that a storage location is writable and readable.

    Writes two small rows to a new folder under ``location`` and reads them
    back; returns the number of rows read (2 when the store works).
    """
    target = fresh_path(location, "write-check")
    probe = spark.createDataFrame([(1, "write check"), (2, "read back")], "id long, message string")
    probe.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).count()


def merge_statement(target: str, source: str, keys: list[str], columns: list[str]) -> str:
    """The ``MERGE`` that applies winners in ``source`` to ``target``.

    The same rule as :func:`lakeshift.operators.changes.apply_changes`: a
    ``d`` winner deletes, ``c``/``u``/``r`` updates every column or inserts,
    other operations change nothing.
    """
    on = " AND ".join(f"t.`{k}` = s.`{k}`" for k in keys)
    sets = ", ".join(f"t.`{c}` = s.`{c}`" for c in columns)
    names = ", ".join(f"`{c}`" for c in columns)
    values = ", ".join(f"s.`{c}`" for c in columns)
    return f"""
        MERGE INTO {target} AS t USING {source} AS s ON {on}
        WHEN MATCHED AND s.operation = 'd' THEN DELETE
        WHEN MATCHED AND s.operation IN ('c', 'u', 'r') THEN UPDATE SET {sets}
        WHEN NOT MATCHED AND s.operation IN ('c', 'u', 'r') THEN INSERT ({names}) VALUES ({values})
    """


def merge_into_table_format(spark: SparkSession, location: str, winners: DataFrame, keys: list[str],
                            columns: list[str], table_format: str = "delta") -> None:
    """Apply one batch's winners to a table format that merges in place.

    Only the files holding matched keys are rewritten.  Needs the table format's session
    extension on the classpath; it is not installed where this library is tested, so
    only the statement's syntax is.
    """
    view = f"lakeshift_batch_{uuid.uuid4().hex[:8]}"
    winners.createOrReplaceTempView(view)
    spark.sql(merge_statement(f"{table_format}.`{location}`", view, keys, columns))
    spark.catalog.dropTempView(view)

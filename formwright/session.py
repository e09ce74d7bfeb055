"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution with skew-join splitting (one workbook may
# hold a large share of all cells) and size-checked broadcast of small dimension tables.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "formwright",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above.  Master and shuffle partitions stay as the environment
    (``spark-submit``, say) sets them unless they are given."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session; a context that has no checkpoint folder yet is pointed
    at it.  Where none is named, a local session gets a temporary folder; a cluster raises, since
    its machines would not see each other's folders."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured and re.match(r"local(\[|$)", sc.master):
            configured = tempfile.mkdtemp(prefix="formwright-checkpoints-")
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return spark.conf.get("spark.checkpoint.dir", None) or current


def reliable_checkpoint(df: DataFrame, by: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    The step is written once as a Parquet table and read back, so later steps prune columns
    and push filters into it, and a lost executor re-reads the table instead of recomputing.

    With ``by`` the table is kept in ``buckets`` buckets by these columns.  Joins and groupings by them then
    read it without a shuffle.  ``df`` should be partitioned by them already, into as many partitions: a task
    writes a file per bucket that it has rows of."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/formwright-stage/{uuid.uuid4().hex}"
    if by:
        # Only tables of the catalog have buckets.  The name is not needed once the table is open; its files stay.
        name = f"formwright_stage_{uuid.uuid4().hex}"
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").option("path", path).bucketBy(buckets, *by).saveAsTable(name)
        _staged_paths().append(path)
        staged = spark.table(name)
        spark.sql(f"DROP TABLE {name}")
        return staged
    df.write.mode("errorifexists").parquet(path)
    _staged_paths().append(path)
    return spark.read.schema(df.schema).parquet(path)


_STAGED = threading.local()


def _staged_paths() -> list[str]:
    """Tables that the current thread staged, so that jobs and streams side by side keep their own."""
    if not hasattr(_STAGED, "paths"):
        _STAGED.paths = []
    return _STAGED.paths


def staged_mark() -> int:
    """A marker for ``release_staged``: tables staged after it belong to the caller."""
    return len(_staged_paths())


def release_staged(since: int) -> None:
    """Delete the staged tables this thread wrote after ``since`` (once their readers are done)."""
    from pyarrow import fs

    staged = _staged_paths()
    while len(staged) > since:
        path = staged.pop()
        if "://" in path:
            filesystem, local = fs.FileSystem.from_uri(path)
        else:
            filesystem, local = fs.LocalFileSystem(), path.removeprefix("file:")
        try:
            filesystem.delete_dir(local)
        except FileNotFoundError:
            pass


def stage_and_release(df: DataFrame, since: int) -> DataFrame:
    """Stage ``df``, then delete all other tables this thread staged after ``since``.

    For chains of long steps: once a step's result is written, nothing reads what led to it."""
    staged = reliable_checkpoint(df)
    own = _staged_paths().pop()
    try:
        release_staged(since)
    finally:
        _staged_paths().append(own)
    return staged


_SHIPPED: set[str] = set()


def _write_bytes(target: str, data: bytes) -> None:
    from pyarrow import fs

    if "://" in target:
        filesystem, path = fs.FileSystem.from_uri(target)
    else:
        filesystem, path = fs.LocalFileSystem(), target.removeprefix("file:")
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(data)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application (once).

    Steps that run Python on executors (workbook decoding and encoding, file saving) refer to
    functions of this package; its sources are zipped into the shared checkpoint folder and
    added to the context with ``addPyFile``."""
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, base))
    target = f"{checkpoint_dir(spark).rstrip('/')}/formwright-package/{uuid.uuid4().hex}/formwright.zip"
    _write_bytes(target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)

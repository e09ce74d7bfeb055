"""Raw workbook uploads as DataFrames: decoded once on the workers, staged, then split.

``decode_files`` runs the OOXML decoder inside ``mapInArrow`` over a binary-file listing (the
``path``/``modification_time``/``length``/``content`` columns that ``spark.read.format("binaryFile")``
produces).  Each file yields one tagged stream of sheet, cell, merge and reject records; the stream
is staged in the shared checkpoint folder so that every later table reads the decode once.
"""

from __future__ import annotations

import posixpath
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwright.session import reliable_checkpoint, ship_package

RECORD_SCHEMA = (
    "kind string, workbook_id string, file_name string, sheet_no int, sheet_name string, visible boolean, "
    "row_no int, col_no int, value string, fill string, merge_no bigint, first_row int, last_row int, "
    "first_col int, last_col int, reason string, detail string, n_sheets int, n_hidden_sheets int"
)
_ARROW_TYPES = {
    "string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(),
}
ARROW_SCHEMA = pa.schema(
    [(f.strip().split(" ")[0], _ARROW_TYPES[f.strip().split(" ")[1]]) for f in RECORD_SCHEMA.split(",")]
)

# Records per Arrow batch handed back to Spark.
BATCH_ROWS = 8192


def file_kind(path: str, length: int | None) -> str | None:
    """Classification known before decoding: editor lock files and empty files."""
    if posixpath.basename(path or "").startswith("~$"):
        return "lock_file"
    if not length:
        return "empty"
    return None


def _records_of(path: str, length, content: bytes, max_bytes: int):
    """Records of one file, streamed as they are decoded.

    A file that turns out to be unreadable part-way ends with a reject record; its earlier
    records are dropped downstream (``DecodedFiles``), so a file contributes all its cells or
    none.  The ``book`` record comes last and only for files decoded to the end."""
    from formwright.sources.ooxml import UnreadableWorkbook, iter_sheet, open_workbook

    base = posixpath.basename(path)
    kind = file_kind(path, length)
    if kind is not None:
        yield {"kind": "reject", "workbook_id": path, "file_name": base, "reason": "unreadable", "detail": kind}
        return
    try:
        book = open_workbook(content, max_bytes)
        for s in book.sheets:
            yield {"kind": "sheet", "workbook_id": path, "file_name": base, "sheet_no": s.sheet_no,
                   "sheet_name": s.name, "visible": s.visible}
            for rec in iter_sheet(book, s):
                if rec[0] == "cell":
                    yield {"kind": "cell", "workbook_id": path, "sheet_no": s.sheet_no, "row_no": rec[1],
                           "col_no": rec[2], "value": rec[3], "fill": rec[4]}
                else:
                    yield {"kind": "merge", "workbook_id": path, "sheet_no": s.sheet_no, "merge_no": rec[1],
                           "first_row": rec[2], "last_row": rec[3], "first_col": rec[4], "last_col": rec[5]}
    except UnreadableWorkbook as exc:
        yield {"kind": "reject", "workbook_id": path, "file_name": base, "reason": "unreadable",
               "detail": f"corrupt: {exc}"}
        return
    except Exception as exc:
        # Any other failure inside one file (such as a broken deflate stream) rejects that file
        # only; a bad upload never fails the job.
        yield {"kind": "reject", "workbook_id": path, "file_name": base, "reason": "unreadable",
               "detail": f"corrupt: {type(exc).__name__}: {exc}"}
        return
    yield {"kind": "book", "workbook_id": path, "file_name": base, "n_sheets": len(book.sheets),
           "n_hidden_sheets": sum(1 for s in book.sheets if not s.visible)}


def _decoder(max_bytes: int):
    def decode_batches(batches):
        buffer: list[dict] = []
        for batch in batches:
            cols = batch.to_pydict()
            for path, length, content in zip(cols["path"], cols["length"], cols["content"]):
                for rec in _records_of(path, length, content, max_bytes):
                    buffer.append(rec)
                    if len(buffer) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(buffer, schema=ARROW_SCHEMA)
                        buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema=ARROW_SCHEMA)

    return decode_batches


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List and read the files of an upload folder (recursively), without schema inference."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def decode_files(files: DataFrame, max_bytes: int | None = None, stage: bool = True) -> DataFrame:
    """Tagged decode records of every file (see ``RECORD_SCHEMA``), staged once."""
    from formwright.sources.ooxml import MAX_DECOMPRESSED_BYTES

    limit = max_bytes or MAX_DECOMPRESSED_BYTES
    spark = files.sparkSession
    ship_package(spark)
    # Decoding is CPU-bound Python; spread the files over all task slots by path (an explicit
    # count, so adaptive execution keeps it) instead of decoding whole input splits in one task.
    n = spark.sparkContext.defaultParallelism
    spread = files.select("path", "length", "content").repartition(n, "path")
    records = spread.mapInArrow(_decoder(limit), RECORD_SCHEMA)
    return reliable_checkpoint(records) if stage else records


class DecodedFiles:
    """Tables decoded from a set of uploaded files."""

    def __init__(self, files: DataFrame, stage: bool = True, max_bytes: int | None = None):
        self.files = files
        self.stage = stage
        self.records = decode_files(files, max_bytes=max_bytes, stage=stage)

    @cached_property
    def failed(self) -> DataFrame:
        """Files that failed, be it part-way.  They are few: in a table of their own, its size says so to
        the planner, which then leaves the cells where they are."""
        failed = self.records.filter(F.col("kind") == F.lit("reject")).select("workbook_id")
        return reliable_checkpoint(failed) if self.stage else failed

    def _kind(self, kind: str) -> DataFrame:
        records = self.records.filter(F.col("kind") == F.lit(kind))
        if kind in ("sheet", "cell", "merge"):
            # Records of a file that failed part-way are dropped: files count whole or not at all.
            records = records.join(self.failed, "workbook_id", "left_anti")
        return records

    @property
    def sheets(self) -> DataFrame:
        return self._kind("sheet").select("workbook_id", "file_name", "sheet_no", "sheet_name", "visible")

    @property
    def cells(self) -> DataFrame:
        return self._kind("cell").select("workbook_id", "sheet_no", "row_no", "col_no", "value", "fill")

    @property
    def merges(self) -> DataFrame:
        return self._kind("merge").select("workbook_id", "sheet_no", "merge_no", "first_row", "last_row",
                                          "first_col", "last_col")

    @property
    def rejects(self) -> DataFrame:
        """Files that cannot be decoded: ``workbook_id``, ``reason`` (unreadable), ``detail``."""
        return self._kind("reject").select("workbook_id", "reason", "detail")

    @property
    def books(self) -> DataFrame:
        """Readable workbooks with their sheet counts."""
        return self._kind("book").select("workbook_id", "file_name", "n_sheets", "n_hidden_sheets")

    def inventory(self, registry: DataFrame) -> DataFrame:
        """Every file classified: workbook, lock_file, empty or corrupt, with registration."""
        status = self.records.filter(F.col("kind").isin("book", "reject")).select(
            F.col("workbook_id").alias("path"),
            F.when(F.col("kind") == "book", F.lit("workbook"))
            .when(F.col("detail").isin("lock_file", "empty"), F.col("detail"))
            .otherwise(F.lit("corrupt")).alias("kind"),
            "n_sheets", "n_hidden_sheets",
        )
        registered = registry.select(F.col("workbook_id").alias("path")).distinct().withColumn("registered", F.lit(True))
        return (
            self.files.select("path", "length").join(status, "path", "left").join(registered, "path", "left")
            .select("path", "length", "kind", "n_sheets", "n_hidden_sheets",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered"))
        )

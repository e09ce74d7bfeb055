"""Batch jobs that write their results: order lines, checks, rejects, reports, current table.

Tables are written as Parquet partitioned by ``workbook_id`` (or by form for the current table),
so downstream readers prune to the forms they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from formwright.plans.forms import Corpus
from formwright.plans.pipeline import FormPipeline
from formwright.plans.queries import REPORT_SUFFIX, accepted_report_names, with_row_styles
from formwright.session import release_staged, reliable_checkpoint, staged_mark
from formwright.sources.reports import report_workbooks, save_files


def rejects_of(p: FormPipeline, source: str) -> DataFrame:
    return p.form_status.filter(F.col("reason").isNotNull()).select(
        "workbook_id", F.lit(source).alias("source"), "reason", F.concat(F.lit(f"{source} rejected: "), "reason").alias("detail")
    )


def write_conversion(p: FormPipeline, out_dir: str, source: str, extra_rejects: DataFrame | None = None) -> None:
    """Write ``order_lines``, ``checks`` (partitioned by workbook_id) and ``rejects`` under ``out_dir``."""
    out = out_dir.rstrip("/")
    p.order_lines.write.mode("overwrite").partitionBy("workbook_id").parquet(f"{out}/order_lines")
    p.checks.write.mode("overwrite").partitionBy("workbook_id").parquet(f"{out}/checks")
    rejects = rejects_of(p, source)
    if extra_rejects is not None:
        rejects = rejects.unionByName(extra_rejects)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")


def convert_scanned_forms(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Convert every scanned form of ``folder`` and write lines, checks and rejects."""
    mark = staged_mark()
    try:
        write_conversion(Corpus(spark, folder).scanned, out_dir, "grid")
    finally:
        release_staged(mark)


def convert_uploaded_files(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Convert every uploaded file of ``folder``; unreadable files go to the rejects table."""
    mark = staged_mark()
    c = Corpus(spark, folder)
    unreadable = c.decoded.rejects.select(
        "workbook_id", F.lit("file").alias("source"), "reason", F.concat(F.lit("file "), "detail").alias("detail")
    )
    try:
        write_conversion(c.uploaded, out_dir, "file", unreadable)
    finally:
        release_staged(mark)


def write_reports(spark: SparkSession, folder: str, out_dir: str, keep_cols: list[str] | None = None,
                  suffix: str = REPORT_SUFFIX) -> DataFrame:
    """Encode one report per accepted scanned form on the workers and save it at its report path."""
    mark = staged_mark()
    p = Corpus(spark, folder).scanned
    books = report_workbooks(with_row_styles(p.order_lines), p.checks, accepted_report_names(p, suffix), keep_cols)
    return _save_with_manifest(spark, books, out_dir, "report_path", mark)


def _save_with_manifest(spark: SparkSession, books: DataFrame, out_dir: str, path_col: str, mark: int) -> DataFrame:
    """Save the files once, record them in ``<out_dir>/_manifest``, and release staged tables."""
    manifest = f"{out_dir.rstrip('/')}/_manifest"
    try:
        save_files(books, out_dir, path_col).write.mode("overwrite").parquet(manifest)
    finally:
        release_staged(mark)
    return spark.read.parquet(manifest)


def merge_current_lines(spark: SparkSession, incoming: DataFrame, table_path: str) -> None:
    """Merge order lines of newly accepted form versions into the current-lines table.

    ``incoming`` has the order-line columns plus ``form_key`` and ``version``.  For every form
    touched, the version with the highest number among the table's and the incoming lines wins;
    the form's partition is replaced, which deletes lines of superseded versions.  Applying the
    same input again leaves the table unchanged."""
    key = F.coalesce(F.col("form_key"), F.concat(F.lit("workbook:"), F.col("workbook_id")))
    new = incoming.withColumn("current_key", key)
    try:
        # The schema keeps keys text: a partition named 0012 would be read as the number 12.
        existing = spark.read.schema(new.schema).parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        candidates = new
    else:
        touched = existing.join(new.select("current_key").distinct(), "current_key", "left_semi")
        # A workbook that arrives again replaces its own earlier lines.
        kept = touched.join(new.select("workbook_id").distinct(), "workbook_id", "left_anti")
        candidates = kept.unionByName(new.select(*touched.columns))
    winners = candidates.groupBy("current_key").agg(F.max(F.struct("version", "workbook_id")).alias("w")).select(
        F.col("w.workbook_id").alias("workbook_id")
    )
    mark = staged_mark()
    try:
        merged = reliable_checkpoint(candidates.join(winners, "workbook_id", "left_semi"))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("current_key").parquet(table_path))
    finally:
        release_staged(mark)


def scan_uploads(spark: SparkSession, files: DataFrame, out_dir: str) -> None:
    """Decode uploaded files once and write cells, sheets, merged ranges and rejects.

    ``files`` is a binary-file listing (see ``sources.files.read_upload_folder``).  Cells and
    fills go to ``cells`` (partitioned by workbook_id); unreadable files to ``rejects``."""
    from formwright.sources.files import DecodedFiles

    out = out_dir.rstrip("/")
    mark = staged_mark()
    try:
        d = DecodedFiles(files)
        d.cells.write.mode("overwrite").partitionBy("workbook_id").parquet(f"{out}/cells")
        d.sheets.write.mode("overwrite").parquet(f"{out}/sheets")
        d.merges.write.mode("overwrite").parquet(f"{out}/merges")
        d.rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    finally:
        release_staged(mark)


def convert_upload_folder(spark: SparkSession, upload_folder: str, tables_folder: str, out_dir: str) -> None:
    """List and read the files of an upload folder, decode them on the workers, and write order
    lines, checks and rejects.  Layouts come from the registry and profiles in ``tables_folder``."""
    from formwright.plans.forms import distinct_registry, layout_columns
    from formwright.sources.files import DecodedFiles, read_upload_folder
    from formwright.streaming.uploads import relative_paths
    from formwright.tables import FormTables

    t = FormTables(spark, tables_folder)
    files = relative_paths(read_upload_folder(spark, upload_folder), upload_folder)
    mark = staged_mark()
    try:
        d = DecodedFiles(files)
        forms = d.books.select("workbook_id").join(layout_columns(distinct_registry(t)), "workbook_id", "left")
        p = FormPipeline(forms, d.sheets, d.cells, d.merges, t.layout_profiles, t.batch_lookup)
        unreadable = d.rejects.select(
            "workbook_id", F.lit("file").alias("source"), "reason", F.concat(F.lit("file "), "detail").alias("detail")
        )
        write_conversion(p, out_dir, "file", unreadable)
    finally:
        release_staged(mark)


def write_table_books(spark: SparkSession, folder: str, out_dir: str, sheet_names: list[str] | None = None) -> DataFrame:
    """Write each form's lines and checks as a plain workbook ``<workbook_id>/tables.xlsx``."""
    from formwright.plans.queries import write_table_workbooks

    books = write_table_workbooks(spark, folder, sheet_names)
    # What was staged so far belongs to the folder's shared steps, which later queries read.
    return _save_with_manifest(spark, books, out_dir, "file_path", staged_mark())


def convert_with_lookup_workbook(spark: SparkSession, folder: str, lookup_path: str, out_dir: str) -> None:
    """Convert all forms, tag their lines from a lookup workbook, and write lines and rejects."""
    from formwright.plans.lookup_workbooks import read_lookup_workbook, rejected_forms, tag_lines

    mark, out = staged_mark(), out_dir.rstrip("/")
    try:
        corpus = Corpus(spark, folder)
        lines = tag_lines(corpus, read_lookup_workbook(spark, lookup_path))
        lines.write.mode("overwrite").partitionBy("workbook_id").parquet(f"{out}/order_lines")
        rejected_forms(corpus).write.mode("overwrite").parquet(f"{out}/rejects")
    finally:
        release_staged(mark)


def write_purchase_quantities(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write what to buy from each vendor, and the demand without one clear vendor with its reason."""
    from formwright.plans.purchasing import demand_by_vendor

    mark, out = staged_mark(), out_dir.rstrip("/")
    try:
        corpus = Corpus(spark, folder)
        demand = reliable_checkpoint(demand_by_vendor(corpus.demand_lines, corpus.tables.batch_lookup))
        demand.filter("reason is null").drop("reason").write.mode("overwrite").parquet(f"{out}/purchases")
        demand.filter("reason is not null").select("product", "qty", "reason").write.mode("overwrite").parquet(f"{out}/exceptions")
    finally:
        release_staged(mark)


def write_deliveries(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Save one delivery workbook per batch and country, and what can't be delivered, with its reason, as ``_exceptions``.

    Files are named after batch and country in URL encoding, so that no name leaves its folder."""
    from formwright.plans.deliveries import delivery_demand, delivery_workbooks

    mark = staged_mark()
    corpus = Corpus(spark, folder)
    demand = reliable_checkpoint(delivery_demand(corpus.demand_lines, corpus.tables.batch_lookup))
    demand.filter("reason is not null").write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_exceptions")
    safe = lambda name: F.replace(F.url_encode(F.coalesce(name, F.lit(""))), F.lit("."), F.lit("%2E"))
    books = delivery_workbooks(demand.filter("reason is null").drop("reason"))
    named = books.withColumn("file_path", F.concat(F.lit("batch="), safe(F.col("batch")), F.lit("/country="), safe(F.col("country")), F.lit(".xlsx")))
    return _save_with_manifest(spark, named, out_dir, "file_path", mark)

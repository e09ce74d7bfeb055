"""Building pipelines from the input tables of a folder.

Three views of the corpus share one pipeline definition:

* scanned forms: registered workbooks that arrived as a scanned cell grid;
* uploaded files: every file of the upload table, decoded once on the workers;
* the whole corpus: every registered workbook, read from its scanned grid when it has one and
  from its decoded file otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwright.plans.pipeline import FormPipeline, lines_of
from formwright.session import reliable_checkpoint
from formwright.sources.files import DecodedFiles
from formwright.tables import FormTables


def distinct_registry(tables: FormTables) -> DataFrame:
    """The arrival log with repeated rows folded (rows equal in workbook_id are copies)."""
    return tables.form_registry.dropDuplicates(["workbook_id"])


def layout_columns(registry: DataFrame) -> DataFrame:
    return registry.select("workbook_id", "profile", "sheet_override")


class Corpus:
    """Input tables of one folder and the pipelines over them."""

    def __init__(self, spark: SparkSession, folder: str, with_lookup: bool = True):
        self.spark = spark
        self.tables = FormTables(spark, folder)
        self.with_lookup = with_lookup

    @cached_property
    def registry(self) -> DataFrame:
        return distinct_registry(self.tables)

    @property
    def lookup(self) -> DataFrame | None:
        return self.tables.batch_lookup if self.with_lookup else None

    @cached_property
    def scanned_ids(self) -> DataFrame:
        return self.tables.form_sheets.select("workbook_id").distinct()

    @cached_property
    def scanned(self) -> FormPipeline:
        """Registered workbooks with scanned sheets."""
        t = self.tables
        forms = layout_columns(self.registry).join(self.scanned_ids, "workbook_id", "left_semi")
        return FormPipeline(forms, t.form_sheets, t.form_cells, t.form_merges, t.layout_profiles, self.lookup)

    @cached_property
    def decoded(self) -> DecodedFiles:
        return DecodedFiles(self.tables.form_files)

    @cached_property
    def uploaded(self) -> FormPipeline:
        """Every readable uploaded file; its registry row (if any) gives its layout."""
        d = self.decoded
        forms = d.books.select("workbook_id").join(layout_columns(self.registry), "workbook_id", "left")
        return FormPipeline(forms, d.sheets, d.cells, d.merges, self.tables.layout_profiles, self.lookup)

    @cached_property
    def file_only_ids(self) -> DataFrame:
        """Readable uploads that have no scanned grid."""
        return self.decoded.books.select("workbook_id").join(self.scanned_ids, "workbook_id", "left_anti")

    @cached_property
    def whole(self) -> "CombinedPipeline":
        """Every registered workbook with a grid: scanned first, else its decoded file.

        A form's results never depend on other forms, so this is the scanned pipeline joined
        with the upload pipeline's registered, file-only forms; both keep their staged steps."""
        file_forms = self.file_only_ids.join(self.registry.select("workbook_id"), "workbook_id", "left_semi")
        return CombinedPipeline(self.scanned, self.uploaded, file_forms)

    @cached_property
    def converted(self) -> "CombinedPipeline":
        """Every form of the scanned pipeline, and every readable upload that is not among them."""
        return CombinedPipeline(self.scanned, self.uploaded, self.decoded.books.select("workbook_id").join(
            self.scanned.forms.select("workbook_id"), "workbook_id", "left_anti"))

    def grids(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Sheets, cells and merged ranges of every readable workbook, scanned or else decoded."""
        t, d = self.tables, self.decoded
        return tuple(
            scanned.unionByName(decoded.select(*scanned.columns).join(self.file_only_ids, "workbook_id", "left_semi"))
            for scanned, decoded in ((t.form_sheets, d.sheets), (t.form_cells, d.cells), (t.form_merges, d.merges)))

    @cached_property
    def verdicts(self) -> DataFrame:
        """Status of every registered workbook (unreadable when it has no grid at all)."""
        v = self.whole.verdicts
        return (
            self.registry.select("workbook_id").join(v, "workbook_id", "left")
            .select(
                "workbook_id",
                F.coalesce(F.col("status"), F.lit("rejected")).alias("status"),
                F.when(F.col("status").isNull(), F.lit("unreadable")).otherwise(F.col("reason")).alias("reason"),
                "n_products", "n_mismatches",
            )
        )

    @cached_property
    def current_versions(self) -> DataFrame:
        """The current workbook of every form: its accepted version with the highest number.

        A rejected newer version never replaces an accepted older one; workbooks without a
        form key stand alone."""
        accepted = self.verdicts.filter(F.col("status") != "rejected").select("workbook_id")
        r = self.registry.join(accepted, "workbook_id", "left_semi").withColumn(
            "current_key", F.coalesce(F.col("form_key"), F.concat(F.lit("\u0000"), F.col("workbook_id")))
        )
        best = r.groupBy("current_key").agg(F.max(F.struct("version", "workbook_id")).alias("b"))
        # Staged: it takes the whole conversion to tell, and each view of the corpus asks.
        return reliable_checkpoint(best.select(F.col("b.workbook_id").alias("workbook_id")).join(
            self.registry.select("workbook_id", "form_key", "version", "submitted_at", "profile"), "workbook_id"
        ))

    @cached_property
    def demand_lines(self) -> DataFrame:
        """Detail lines of current forms, each once (lookup matches do not multiply them), with the form's ``submitted_at``."""
        # Current versions are accepted ones.
        return lines_of(self.whole.rows_of(self.current_versions.select("workbook_id", "submitted_at")), "submitted_at")


def folder_fingerprint(folder: str) -> tuple:
    """Paths, sizes and modification times of the input tables of ``folder``."""
    from pyarrow import fs

    from formwright.tables import SCHEMAS

    if "://" in folder:
        filesystem, base = fs.FileSystem.from_uri(folder)
    else:
        filesystem, base = fs.LocalFileSystem(), folder.removeprefix("file:")
    entries = []
    for name in sorted(SCHEMAS):
        path = f"{base.rstrip('/')}/{name}.parquet"
        info = filesystem.get_file_info(path)
        if info.type == fs.FileType.Directory:
            infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        else:
            infos = [info]
        entries += [(i.path, i.size, i.mtime_ns) for i in infos if i.type == fs.FileType.File]
    return tuple(entries)


_CORPORA: dict[tuple, tuple] = {}


def corpus_for(spark: SparkSession, folder: str) -> Corpus:
    """The corpus of ``folder`` for this application, reused while its input files are unchanged.

    Queries over the same snapshot then share the staged steps (prepared grid, layout, row
    facts, decoded files) instead of recomputing them; any change to the input files starts a
    new corpus."""
    key = (spark.sparkContext.applicationId, folder)
    fingerprint = folder_fingerprint(folder)
    hit = _CORPORA.get(key)
    if hit is not None and hit[0] == fingerprint:
        return hit[1]
    corpus = Corpus(spark, folder)
    _CORPORA[key] = (fingerprint, corpus)
    return corpus


class CombinedPipeline:
    """Two pipelines over disjoint sets of forms read as one: every step is the union of the
    first pipeline's rows and the second pipeline's rows for ``second_ids``."""

    def __init__(self, first: FormPipeline, second: FormPipeline, second_ids: DataFrame):
        self.first = first
        self.second = second
        self.second_ids = second_ids
        self._steps: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("first", "second", "second_ids"):
            raise AttributeError(name)
        if name not in self._steps:
            a = getattr(self.first, name)
            b = getattr(self.second, name).join(self.second_ids, "workbook_id", "left_semi")
            self._steps[name] = a.unionByName(b)
        return self._steps[name]

    def rows_of(self, forms: DataFrame) -> DataFrame:
        """The kept rows of some forms, with the other columns of ``forms`` (one row per form)."""
        return self.first.rows_of(forms).unionByName(self.second.rows_of(forms.join(self.second_ids, "workbook_id", "left_semi")))

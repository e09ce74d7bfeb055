"""Which layout profiles fit a form, so that nobody has to pick the layout by hand.

Every profile is tried on every form.  Profiles that come to the same settings are one trial, and
the cells are read, merge-filled and trimmed once for all trials of a form.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwright.operators.grid import DEAL_KEY, prepared_rows
from formwright.operators.profiles import resolve_profiles
from formwright.plans.forms import corpus_for, layout_columns
from formwright.plans.pipeline import FormPipeline
from formwright.session import reliable_checkpoint


class LayoutTrials(FormPipeline):
    """A pipeline whose forms are trials: one for each form and each set of settings.

    ``settings`` has one row per trial, named by ``workbook_id``, with the workbook in ``book``."""

    def __init__(self, settings: DataFrame, sheets: DataFrame, cells: DataFrame, merges: DataFrame):
        self.books = settings.select("workbook_id", "book")
        tried = sheets.withColumnRenamed("workbook_id", "book").join(self.books, "book").drop("book")
        super().__init__(settings.select("workbook_id"), tried, cells, merges, None)
        self.settings = settings

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Prepared rows of every sheet that some trial reads, dealt to the trials that read it."""
        trials = self.conf.select(F.col("workbook_id").alias("trial"), F.col("book").alias("workbook_id"), "sheet_no")
        wanted = trials.select("workbook_id", "sheet_no").distinct()
        cells = self.cells.join(wanted, ["workbook_id", "sheet_no"], "left_semi")
        merges = self.merges.join(wanted, ["workbook_id", "sheet_no"], "left_semi")
        rows = prepared_rows(cells, merges, self.tasks).join(trials, ["workbook_id", "sheet_no"]).drop("workbook_id")
        return self._stage(rows.withColumnRenamed("trial", "workbook_id").repartition(self.tasks, *DEAL_KEY), DEAL_KEY)


def match_profiles(forms: DataFrame, sheets: DataFrame, cells: DataFrame, merges: DataFrame, profiles: DataFrame) -> DataFrame:
    """``workbook_id, profile, accepted, fits`` for every form.

    ``fits`` lists the profiles under which the form can be converted; ``accepted`` says whether
    its registered profile (the built-in settings if that is missing or unknown) is one of those."""
    known = profiles.select(F.col("profile").alias("tried")).distinct()
    # The profiles are a small table; the row without a name stands for the built-in settings.
    names = known.unionByName(known.sparkSession.createDataFrame([(None,)], "tried string")).agg(
        F.collect_list(F.struct("tried")).alias("all"))
    tries = forms.join(F.broadcast(names)).select("workbook_id", "sheet_override", F.explode("all.tried").alias("profile"))
    resolved = resolve_profiles(tries, profiles)
    fields = [c for c in resolved.columns if c not in ("workbook_id", "profile")]
    resolved = reliable_checkpoint(resolved.withColumn(
        "trial", F.concat_ws("\u0000", "workbook_id", F.sha2(F.to_json(F.struct(*fields)), 256))))
    trials = resolved.dropDuplicates(["trial"]).select(
        F.col("trial").alias("workbook_id"), F.col("workbook_id").alias("book"), "profile", *fields)
    status = LayoutTrials(trials, sheets, cells, merges).form_status.select(
        F.col("workbook_id").alias("trial"), F.col("reason").isNull().alias("good"))
    found = resolved.select("workbook_id", F.col("profile").alias("tried"), "trial").join(status, "trial")
    registered = forms.select("workbook_id", "profile").join(known, F.col("profile") == F.col("tried"), "left").select(
        "workbook_id", "profile", F.col("tried").alias("effective"))
    return found.join(registered, "workbook_id").groupBy("workbook_id", "profile").agg(
        F.max(F.when(F.col("tried").eqNullSafe(F.col("effective")), F.col("good"))).alias("accepted"),
        F.array_sort(F.collect_list(F.when(F.col("good"), F.col("tried")))).alias("fits"))


def match_forms_to_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles that fit every readable workbook, registered or not."""
    c = corpus_for(spark, folder)
    sheets, cells, merges = c.grids()
    forms = sheets.select("workbook_id").distinct().join(layout_columns(c.registry), "workbook_id", "left")
    return match_profiles(forms, sheets, cells, merges, c.tables.layout_profiles)

"""Layout profiles: which settings each form is read with, and which sheet is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Built-in layout used for settings a profile leaves null and for forms with no or an unknown
# profile (the "Regular" layout: header on row 8, keys in A-E, products from F, one trailing column).
DEFAULTS = {
    "main_header_row": 7,
    "number_of_header_rows": 1,
    "props_header_start_col": 5,
    "props_header_tally_first": 5,
    "props_header_end_col": -1,
    "no_summary_table_rows": 3,
    "summary_table_sum_row": 1,
    "sheet_name": "",
    "country_col": "COUNTRY NAME",
    "store_col": "STORE NAME",
    "storesap_col": "",
    "main_cols": ["COUNTRY NAME"],
    "drop_rows_with": ["Total:"],
    "entity_list": ["EAX", "EBX", "ECX"],
}

INT_SETTINGS = [
    "main_header_row", "number_of_header_rows", "props_header_start_col", "props_header_tally_first",
    "props_header_end_col", "no_summary_table_rows", "summary_table_sum_row",
]
TEXT_SETTINGS = ["sheet_name", "country_col", "store_col", "storesap_col"]
LIST_SETTINGS = ["main_cols", "drop_rows_with", "entity_list"]

SETTINGS_COLUMNS = ["workbook_id", "profile", "header_row", *INT_SETTINGS, "sheet_name", "country_col",
                    "main_cols", "drop_rows_with", "entity_list"]


def _default(name):
    value = DEFAULTS[name]
    if isinstance(value, list):
        return F.array(*[F.lit(v) for v in value]).cast("array<string>")
    return F.lit(value)


def resolve_profiles(forms: DataFrame, profiles: DataFrame) -> DataFrame:
    """Settings of each form: its sheet override, then its profile's value, then the default.

    ``forms`` has one row per form with ``workbook_id``, ``profile`` and ``sheet_override``.
    The profiles table is a small dimension; the join is left to the planner's size-checked
    broadcast."""
    p = profiles.dropDuplicates(["profile"]).select(
        F.col("profile").alias("_p_name"), *[F.col(c).alias(f"_p_{c}") for c in INT_SETTINGS + TEXT_SETTINGS + LIST_SETTINGS]
    )
    joined = forms.join(p, forms["profile"] == p["_p_name"], "left")
    cols = [F.col("workbook_id"), F.col("profile")]
    for c in INT_SETTINGS:
        cols.append(F.coalesce(F.col(f"_p_{c}"), _default(c)).cast("int").alias(c))
    for c in TEXT_SETTINGS:
        base = F.coalesce(F.col(f"_p_{c}"), _default(c))
        if c == "sheet_name":
            base = F.coalesce(F.col("sheet_override"), base)
        cols.append(base.alias(c))
    for c in LIST_SETTINGS:
        cols.append(F.coalesce(F.col(f"_p_{c}"), _default(c)).alias(c))
    out = joined.select(*cols)
    return out.withColumn("header_row", (F.col("main_header_row") + F.col("number_of_header_rows")).cast("int"))


def select_sheet(settings: DataFrame, sheets: DataFrame) -> DataFrame:
    """The sheet each form is read from: the named sheet (exact name, hidden or not), or the
    first visible sheet when the name is null or empty.  Forms without one get no row."""
    s = sheets.dropDuplicates(["workbook_id", "sheet_no"])
    want = settings.select("workbook_id", F.col("sheet_name").alias("_want"))
    blank = F.col("_want").isNull() | (F.col("_want") == F.lit(""))
    candidates = s.join(want, "workbook_id").filter(
        (blank & F.col("visible")) | (~blank & (F.col("sheet_name") == F.col("_want")))
    )
    return candidates.groupBy("workbook_id").agg(F.min(F.struct("sheet_no", "sheet_name")).alias("s")).select(
        "workbook_id", F.col("s.sheet_no").alias("sheet_no"), F.col("s.sheet_name").alias("sheet_name")
    )


def tag_entity(names: DataFrame, settings: DataFrame) -> DataFrame:
    """Entity of each form: the last code of its entity list found in the file name.

    ``names`` has ``workbook_id`` and ``file_name``.  Case-sensitive substring match; the code
    listed last wins, not the one written last."""
    found = F.filter(F.col("entity_list"), lambda code: F.col("file_name").contains(code))
    return names.join(settings.select("workbook_id", "entity_list"), "workbook_id").select(
        "workbook_id", "file_name", F.try_element_at(found, F.lit(-1)).alias("entity")
    )

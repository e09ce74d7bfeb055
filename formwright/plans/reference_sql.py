"""Reference SQL (DuckDB dialect) for the scanned-form queries, used to test the Spark jobs.

It states the conversion rules once more, independently of the DataFrame code, over views named
like the input tables.  It is written for clarity on small test folders, not for scale.
"""

# Unicode White_Space characters plus the separators U+001C..U+001F (outer whitespace of cells).
WS = r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _upper(expr: str) -> str:
    # Full case mapping: the sharp s upper-cases to SS.
    return f"upper(replace({expr}, 'ß', 'SS'))"


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{NUMBER}') THEN TRY_CAST({expr} AS DECIMAL(18,6)) END)"


PIPELINE_CTES = f"""
reg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workbook_id) AS _rn FROM form_registry) WHERE _rn = 1),
forms AS (SELECT workbook_id, profile, sheet_override FROM reg WHERE workbook_id IN (SELECT workbook_id FROM form_sheets)),
settings AS (
  SELECT f.workbook_id, f.profile,
    coalesce(p.main_header_row, 7) + coalesce(p.number_of_header_rows, 1) AS header_row,
    coalesce(p.props_header_start_col, 5) AS front, coalesce(p.props_header_tally_first, 5) AS tally,
    coalesce(p.props_header_end_col, -1) AS end_c, coalesce(p.no_summary_table_rows, 3) AS nsum,
    coalesce(p.summary_table_sum_row, 1) AS sumrow, coalesce(f.sheet_override, p.sheet_name, '') AS want_sheet,
    coalesce(p.country_col, 'COUNTRY NAME') AS country_col, coalesce(p.store_col, 'STORE NAME') AS store_col,
    coalesce(p.main_cols, ['COUNTRY NAME']) AS main_cols, coalesce(p.drop_rows_with, ['Total:']) AS markers
  FROM forms f LEFT JOIN layout_profiles p ON f.profile = p.profile),
sheets AS (SELECT DISTINCT workbook_id, sheet_no, sheet_name, visible FROM form_sheets),
chosen AS (
  SELECT s.workbook_id, min(s.sheet_no) AS sheet_no FROM sheets s JOIN settings t USING (workbook_id)
  WHERE (t.want_sheet = '' AND s.visible) OR (t.want_sheet <> '' AND s.sheet_name = t.want_sheet)
  GROUP BY s.workbook_id),
cells AS (
  SELECT DISTINCT c.workbook_id, c.row_no, c.col_no, c.value, c.fill
  FROM form_cells c JOIN chosen USING (workbook_id, sheet_no)),
merges AS (SELECT DISTINCT m.workbook_id, m.merge_no, m.first_row, m.last_row, m.first_col, m.last_col
  FROM form_merges m JOIN chosen USING (workbook_id, sheet_no)),
mrows AS (SELECT m.*, unnest(generate_series(m.first_row, m.last_row)) AS row_no FROM merges m),
mpos AS (SELECT r.*, unnest(generate_series(r.first_col, r.last_col)) AS col_no FROM mrows r),
mwin AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY workbook_id, row_no, col_no ORDER BY merge_no) AS rn
  FROM mpos p) WHERE rn = 1),
minner AS (SELECT DISTINCT workbook_id, row_no, col_no FROM mpos WHERE NOT (row_no = first_row AND col_no = first_col)),
grid0 AS (
  SELECT coalesce(c.workbook_id, w.workbook_id) AS workbook_id, coalesce(c.row_no, w.row_no) AS row_no,
    coalesce(c.col_no, w.col_no) AS col_no, c.value AS own, c.fill AS fill, c.workbook_id IS NOT NULL AS stored,
    a.value AS anchor_value, w.first_row AS anchor_row, w.first_col AS anchor_col
  FROM cells c FULL OUTER JOIN mwin w ON c.workbook_id = w.workbook_id AND c.row_no = w.row_no AND c.col_no = w.col_no
  LEFT JOIN cells a ON a.workbook_id = w.workbook_id AND a.row_no = w.first_row AND a.col_no = w.first_col),
grid1 AS (
  SELECT g.workbook_id, g.row_no, g.col_no, coalesce(g.own, g.anchor_value) AS raw,
    (g.own IS NULL AND g.anchor_value IS NOT NULL) AS from_merge, g.anchor_row, g.anchor_col,
    CASE WHEN i.workbook_id IS NOT NULL OR NOT g.stored OR g.fill IS NULL OR g.fill = '0' THEN '00000000'
         ELSE g.fill END AS colour
  FROM grid0 g LEFT JOIN minner i USING (workbook_id, row_no, col_no)),
grid2 AS (SELECT *, {_strip('raw')} AS trimmed FROM grid1),
g AS (
  SELECT x.workbook_id, x.row_no, x.col_no, x.from_merge, x.anchor_row, x.anchor_col, x.colour,
    CASE WHEN x.trimmed IN ('NA', 'NONE', 'NAN', 'NULL', '') THEN NULL ELSE x.trimmed END AS value, t.*
  EXCLUDE (workbook_id)
  FROM grid2 x JOIN settings t USING (workbook_id) WHERE x.raw IS NOT NULL),
extent AS (SELECT workbook_id, max(col_no) AS max_col, max(row_no) AS last_row FROM g WHERE value IS NOT NULL GROUP BY 1),
allcols AS (SELECT workbook_id, unnest(generate_series(1, max_col)) AS col_no FROM extent),
columns_ AS (
  SELECT a.workbook_id, a.col_no, h.value AS raw_name FROM allcols a
  LEFT JOIN g h ON h.workbook_id = a.workbook_id AND h.col_no = a.col_no AND h.row_no = h.header_row AND h.value IS NOT NULL),
lastcol AS (SELECT workbook_id, max(col_no) AS last_col FROM columns_ WHERE raw_name IS NOT NULL GROUP BY 1),
kept0 AS (
  SELECT c.*, l.last_col, coalesce({_upper('c.raw_name')}, 'NAN') AS norm_name
  FROM columns_ c JOIN lastcol l USING (workbook_id) WHERE c.col_no <= l.last_col),
kept AS (
  SELECT *, CASE WHEN k > 0 THEN norm_name || '_' || k ELSE norm_name END AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY workbook_id, norm_name ORDER BY col_no) - 1 AS k FROM kept0)),
mainu AS (SELECT workbook_id, generate_subscripts(main_cols, 1) AS k, {_upper('unnest(main_cols)')} AS entry FROM settings),
keycols AS (SELECT m.workbook_id, m.k, m.entry, (SELECT min(col_no) FROM kept0 c WHERE c.workbook_id = m.workbook_id
  AND c.norm_name = m.entry) AS col_no FROM mainu m),
layout AS (
  SELECT t.*, e.max_col, e.last_row, l.last_col,
    t.front + 1 AS prod_first, least(l.last_col + least(t.end_c, 0), l.last_col) AS prod_last,
    (SELECT min(col_no) FROM kept0 c WHERE c.workbook_id = t.workbook_id AND c.norm_name = {_upper('t.country_col')}) AS country_c,
    (SELECT min(col_no) FROM kept0 c WHERE c.workbook_id = t.workbook_id AND c.norm_name = {_upper('t.store_col')}) AS store_c,
    (SELECT count(raw_name) FROM columns_ c WHERE c.workbook_id = t.workbook_id
       AND c.col_no BETWEEN t.front + 1 AND t.front + t.tally) AS n_tally_named,
    EXISTS (SELECT 1 FROM keycols k WHERE k.workbook_id = t.workbook_id AND k.col_no IS NULL)
      OR (SELECT min(col_no) FROM kept0 c WHERE c.workbook_id = t.workbook_id
          AND c.norm_name = {_upper('t.country_col')}) IS NULL AS missing_column
  FROM settings t JOIN extent e USING (workbook_id) LEFT JOIN lastcol l USING (workbook_id)),
tcols AS (
  SELECT l.workbook_id, c.col_no, c.raw_name FROM layout l JOIN columns_ c ON c.workbook_id = l.workbook_id
  AND c.col_no BETWEEN l.front + 1 AND l.front + l.tally),
rows_below AS (SELECT DISTINCT workbook_id, row_no FROM g WHERE row_no > header_row),
bnd AS (
  SELECT r.workbook_id, r.row_no FROM rows_below r JOIN layout l USING (workbook_id)
  WHERE l.n_tally_named > 0 AND NOT EXISTS (
    SELECT 1 FROM tcols t LEFT JOIN g c ON c.workbook_id = t.workbook_id AND c.col_no = t.col_no AND c.row_no = r.row_no
    WHERE t.workbook_id = r.workbook_id AND c.value IS DISTINCT FROM t.raw_name)
    AND NOT EXISTS (SELECT 1 FROM g c JOIN layout l2 USING (workbook_id) WHERE c.workbook_id = r.workbook_id
      AND c.row_no = r.row_no AND c.value IS NOT NULL AND c.col_no BETWEEN l2.front + 1 AND l2.front + l2.tally
      AND c.col_no > l2.max_col)),
b1 AS (SELECT workbook_id, min(row_no) AS b1 FROM bnd GROUP BY 1),
bounds AS (SELECT b.workbook_id, b.b1, (SELECT min(row_no) FROM bnd x WHERE x.workbook_id = b.workbook_id
  AND x.row_no > b.b1) AS b2 FROM b1 b),
iskey AS (
  SELECT c.workbook_id, c.col_no FROM columns_ c JOIN settings t USING (workbook_id)
  WHERE c.raw_name IS NOT NULL AND list_contains(list_transform(t.main_cols, lambda x: {_upper('x')}), {_upper('c.raw_name')})),
keyed AS (SELECT DISTINCT g.workbook_id, g.row_no FROM g JOIN iskey USING (workbook_id, col_no) WHERE g.value IS NOT NULL),
body AS (
  SELECT l.workbook_id, min(s.row_no) AS body_start, max(b.b1) - 1 AS body_end
  FROM layout l JOIN bounds b USING (workbook_id),
  LATERAL (SELECT unnest(generate_series(l.header_row + 1, b.b1 - 1)) AS row_no) s
  WHERE NOT l.missing_column AND NOT EXISTS (SELECT 1 FROM keyed k WHERE k.workbook_id = l.workbook_id AND k.row_no = s.row_no)
  GROUP BY l.workbook_id),
body_rows AS (
  SELECT DISTINCT g.workbook_id, g.row_no FROM g JOIN body b USING (workbook_id)
  WHERE g.row_no BETWEEN b.body_start AND b.body_end AND g.value IS NOT NULL),
kept_rows0 AS (
  SELECT r.workbook_id, r.row_no FROM body_rows r JOIN layout l USING (workbook_id)
  WHERE NOT EXISTS (SELECT 1 FROM g c WHERE c.workbook_id = r.workbook_id AND c.row_no = r.row_no
    AND c.col_no <= l.last_col AND c.value IS NOT NULL AND list_contains(l.markers, c.value))),
country AS (
  SELECT r.workbook_id, r.row_no, coalesce(
    (SELECT value FROM g c WHERE c.workbook_id = r.workbook_id AND c.row_no = r.row_no AND c.col_no = l.country_c + 1
       AND l.country_c + 1 <= l.last_col),
    (SELECT value FROM g c WHERE c.workbook_id = r.workbook_id AND c.row_no = r.row_no AND c.col_no = l.country_c))
    AS country
  FROM kept_rows0 r JOIN layout l USING (workbook_id)),
filled AS (
  SELECT *, last_value(country IGNORE NULLS) OVER (PARTITION BY workbook_id ORDER BY row_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS country_filled FROM country),
keyvals AS (
  SELECT f.workbook_id, f.row_no, k.k,
    CASE WHEN k.entry = {_upper('l.country_col')} THEN f.country_filled
      ELSE (SELECT value FROM g c WHERE c.workbook_id = f.workbook_id AND c.row_no = f.row_no AND c.col_no = k.col_no) END AS v
  FROM filled f JOIN layout l USING (workbook_id) JOIN keycols k ON k.workbook_id = f.workbook_id),
kept_rows AS (
  SELECT f.workbook_id, f.row_no, f.country, f.country_filled,
    (SELECT coalesce(v, '0') FROM keyvals x WHERE x.workbook_id = f.workbook_id AND x.row_no = f.row_no AND x.k = 1) AS key_1,
    (SELECT coalesce(v, '0') FROM keyvals x WHERE x.workbook_id = f.workbook_id AND x.row_no = f.row_no AND x.k = 2) AS key_2,
    (SELECT coalesce(v, '0') FROM keyvals x WHERE x.workbook_id = f.workbook_id AND x.row_no = f.row_no AND x.k = 3) AS key_3
  FROM filled f),
products AS (
  SELECT k.workbook_id, k.col_no AS product_col, k.name AS product, k.raw_name, k.norm_name
  FROM kept k JOIN layout l USING (workbook_id) WHERE k.col_no BETWEEN l.prod_first AND l.prod_last),
product_cells AS (
  SELECT c.workbook_id, c.row_no, c.col_no AS product_col, p.product, c.value AS raw,
    coalesce({_num('c.value')}, 0)::DECIMAL(18,6) AS qty, c.from_merge, c.anchor_row, c.anchor_col, c.colour,
    r.key_1, r.key_2, r.key_3
  FROM g c JOIN products p ON p.workbook_id = c.workbook_id AND p.product_col = c.col_no
  JOIN kept_rows r ON r.workbook_id = c.workbook_id AND r.row_no = c.row_no WHERE c.value IS NOT NULL),
totals AS (
  SELECT p.workbook_id, p.product_col, p.product,
    coalesce((SELECT sum(qty) FROM product_cells c WHERE c.workbook_id = p.workbook_id AND c.product_col = p.product_col), 0)
      ::DECIMAL(18,6) AS total_qty
  FROM products p WHERE p.workbook_id IN (SELECT workbook_id FROM body)),
status AS (
  SELECT f.workbook_id, CASE
    WHEN f.workbook_id NOT IN (SELECT workbook_id FROM chosen) THEN 'no_sheet'
    WHEN f.workbook_id NOT IN (SELECT workbook_id FROM bounds) THEN 'no_summary'
    WHEN coalesce((SELECT missing_column FROM layout l WHERE l.workbook_id = f.workbook_id), true) THEN 'missing_column'
    WHEN f.workbook_id NOT IN (SELECT workbook_id FROM body) OR f.workbook_id NOT IN (SELECT workbook_id FROM kept_rows)
      THEN 'no_body' END AS reason
  FROM forms f),
accepted AS (SELECT workbook_id FROM status WHERE reason IS NULL),
nkeys AS (SELECT workbook_id, len(main_cols) AS n_keys FROM settings),
lines AS (
  SELECT workbook_id, key_1, key_2, key_3, product, product_col, qty, row_no AS src_row, colour AS cell_colour,
    false AS is_total FROM product_cells WHERE qty > 0
  UNION ALL
  SELECT t.workbook_id, CASE WHEN n.n_keys >= 1 THEN 'TOTAL' END, CASE WHEN n.n_keys >= 2 THEN 'TOTAL' END,
    CASE WHEN n.n_keys >= 3 THEN 'TOTAL' END, t.product, t.product_col, t.total_qty, NULL, NULL, true
  FROM totals t JOIN nkeys n USING (workbook_id) WHERE t.total_qty > 0),
lookup AS (
  SELECT lookup_row, nullif({_upper(_strip('product_name'))}, '') AS product_name, nullif({_upper(_strip('batch'))}, '') AS batch,
    nullif({_upper(_strip('vendor_code'))}, '') AS vendor_code, nullif({_upper(_strip('lead_time_days'))}, '') AS lead_time_days
  FROM batch_lookup),
enriched AS (
  SELECT l.*, k.lookup_row, k.batch, k.vendor_code, k.lead_time_days
  FROM lines l LEFT JOIN lookup k ON k.product_name = l.product WHERE l.workbook_id IN (SELECT workbook_id FROM accepted)),
order_lines AS (
  SELECT workbook_id, (row_number() OVER (PARTITION BY workbook_id ORDER BY product_col, is_total, src_row,
    lookup_row NULLS FIRST) - 1)::INTEGER AS line_no, key_1, key_2, key_3, product, product_col, qty, src_row,
    CASE WHEN src_row IS NOT NULL THEN
      (CASE WHEN product_col > 702 THEN chr((65 + ((product_col - 703) // 676) % 26)::INTEGER) ELSE '' END) ||
      (CASE WHEN product_col > 26 THEN chr((65 + ((product_col - 27) // 26) % 26)::INTEGER) ELSE '' END) ||
      chr((65 + (product_col - 1) % 26)::INTEGER) END AS src_col,
    cell_colour, is_total, lookup_row, batch, vendor_code, lead_time_days
  FROM enriched),
checks AS (
  SELECT t.workbook_id, t.product_col, t.product, t.total_qty AS main_qty,
    CASE WHEN NOT (l.sumrow >= 0 AND l.sumrow < l.nsum AND b.b1 + l.sumrow <= coalesce(b.b2 - 1, l.last_row))
      THEN 0::DECIMAL(18,6)
      ELSE coalesce((SELECT {_num('c.value')} FROM g c WHERE c.workbook_id = t.workbook_id AND c.row_no = b.b1 + l.sumrow
        AND c.col_no = t.product_col AND c.value IS NOT NULL),
        CASE WHEN EXISTS (SELECT 1 FROM g c WHERE c.workbook_id = t.workbook_id AND c.row_no = b.b1 + l.sumrow
          AND c.col_no = t.product_col AND c.value IS NOT NULL) THEN NULL ELSE 0::DECIMAL(18,6) END) END AS summary_qty
  FROM totals t JOIN layout l USING (workbook_id) JOIN bounds b USING (workbook_id))
"""

ORDER_LINES_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, line_no, key_1, key_2, key_3, product, product_col, qty, src_row, src_col,
  src_col || src_row AS src_cell, cell_colour, is_total, lookup_row, batch, vendor_code, lead_time_days
FROM order_lines"""

CROSS_CHECK_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, product_col, product, main_qty, summary_qty,
  coalesce(summary_qty = main_qty, false) AS matches
FROM checks WHERE workbook_id IN (SELECT workbook_id FROM accepted)"""

BODY_RANGE_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, body_start, body_end FROM body"

FORWARD_FILLED_COUNTRY_SQL = "WITH " + PIPELINE_CTES + \
    "SELECT workbook_id, row_no, country_filled AS country FROM kept_rows"

OUTPUT_KEYS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, row_no, key_1, key_2, key_3 FROM kept_rows"

PRODUCT_TOTALS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, product_col, product, total_qty FROM totals"

DEDUPED_HEADERS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, col_no, name FROM kept"

QUANTITY_CELLS_SQL = "WITH " + PIPELINE_CTES + \
    "SELECT workbook_id, row_no, product_col, raw, qty FROM product_cells"

REPEATED_HEADER_ROWS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, row_no FROM bnd"

TRIMMED_CELLS_SQL = f"""
SELECT DISTINCT workbook_id, sheet_no, row_no, col_no, {_strip('value')} AS value
FROM form_cells WHERE value IS NOT NULL"""

NORMALIZED_LOOKUP_SQL = f"""
SELECT lookup_row, nullif({_upper(_strip('product_name'))}, '') AS product_name,
  nullif({_upper(_strip('batch'))}, '') AS batch, nullif({_upper(_strip('vendor_code'))}, '') AS vendor_code,
  nullif({_upper(_strip('lead_time_days'))}, '') AS lead_time_days
FROM batch_lookup"""

LATE_ARRIVALS_SQL = """
SELECT workbook_id, form_key, submitted_by, submitted_at, received_at,
  (epoch(received_at) - epoch(submitted_at)) / 3600.0 AS delay_hours
FROM (SELECT DISTINCT * FROM form_registry)
WHERE (epoch(received_at) - epoch(submitted_at)) / 3600.0 > 48"""

ORPHAN_ENTRIES_SQL = """
WITH present AS (
  SELECT workbook_id FROM form_sheets UNION SELECT workbook_id FROM form_cells UNION SELECT path FROM form_files),
logged AS (SELECT DISTINCT workbook_id FROM form_registry)
SELECT workbook_id, 'missing_workbook' AS issue FROM logged WHERE workbook_id NOT IN (SELECT workbook_id FROM present)
UNION ALL
SELECT workbook_id, 'unregistered' FROM present WHERE workbook_id NOT IN (SELECT workbook_id FROM logged)"""

DUPLICATE_DELIVERIES_SQL = """
WITH c AS (SELECT workbook_id, count(*) AS n_cell_rows,
    count(DISTINCT (sheet_no, row_no, col_no)) AS n_distinct_cells FROM form_cells GROUP BY 1),
r AS (SELECT workbook_id, count(*) AS n_registry_rows FROM form_registry GROUP BY 1),
j AS (SELECT coalesce(c.workbook_id, r.workbook_id) AS workbook_id, coalesce(n_cell_rows, 0) AS n_cell_rows,
    coalesce(n_distinct_cells, 0) AS n_distinct_cells, coalesce(n_registry_rows, 0) AS n_registry_rows
  FROM c FULL OUTER JOIN r ON c.workbook_id = r.workbook_id)
SELECT * FROM j WHERE n_cell_rows > n_distinct_cells OR n_registry_rows > 1"""

LATEST_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM form_registry WHERE form_key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY form_key ORDER BY version DESC, submitted_at DESC,
  workbook_id DESC) AS rn FROM r)
SELECT form_key, max(CASE WHEN rn = 1 THEN workbook_id END) AS latest_workbook_id,
  max(CASE WHEN rn = 1 THEN version END) AS latest_version, count(DISTINCT workbook_id) AS n_versions,
  min(submitted_at) AS first_submitted_at, max(CASE WHEN rn = 1 THEN submitted_at END) AS latest_submitted_at
FROM ranked GROUP BY form_key"""


RAW_HEADERS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, col_no, raw_name FROM columns_"

KEPT_HEADERS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, col_no, raw_name FROM kept"

NORMALIZED_HEADERS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, col_no, norm_name AS name FROM kept"

NONBLANK_BODY_ROWS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, row_no FROM body_rows"

KEPT_BODY_ROWS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, row_no FROM kept_rows"

COALESCED_COUNTRY_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, row_no, country FROM kept_rows"

PRODUCT_COLUMNS_SQL = "WITH " + PIPELINE_CTES + "SELECT workbook_id, product_col, product FROM products"

SECTIONS_SQL = "WITH " + PIPELINE_CTES + """
SELECT l.workbook_id, s.row_no, CASE WHEN s.row_no < b.b1 THEN 0 ELSE 1 END AS section_no
FROM layout l JOIN bounds b USING (workbook_id),
LATERAL (SELECT unnest(generate_series(l.header_row + 1, coalesce(b.b2 - 1, l.last_row))) AS row_no) s"""

SUMMARY_ROWS_SQL = "WITH " + PIPELINE_CTES + """
SELECT l.workbook_id, s.row_no, s.row_no - b.b1 AS "offset"
FROM layout l JOIN bounds b USING (workbook_id),
LATERAL (SELECT unnest(generate_series(b.b1, least(coalesce(b.b2 - 1, l.last_row), b.b1 + l.nsum - 1))) AS row_no) s"""

UNPIVOTED_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, row_no AS src_row, product_col, product, key_1, key_2, key_3, qty FROM product_cells"""

APPENDED_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, row_no, product_col, qty, false AS is_total FROM product_cells
UNION ALL SELECT workbook_id, NULL, product_col, total_qty, true FROM totals"""

POSITIVE_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, row_no AS src_row, product_col, qty, false AS is_total FROM product_cells WHERE qty > 0
UNION ALL SELECT workbook_id, NULL, product_col, total_qty, true FROM totals WHERE total_qty > 0"""

TOTAL_LINES_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, product_col, product, key_1, key_2, key_3, qty, src_row, NULL::VARCHAR AS src_col,
  NULL::VARCHAR AS src_cell, cell_colour, is_total FROM lines WHERE is_total"""

LINEAGE_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, product_col, src_row, src_col, src_col || src_row AS src_cell
FROM (SELECT workbook_id, product_col, row_no AS src_row,
  (CASE WHEN product_col > 702 THEN chr((65 + ((product_col - 703) // 676) % 26)::INTEGER) ELSE '' END) ||
  (CASE WHEN product_col > 26 THEN chr((65 + ((product_col - 27) // 26) % 26)::INTEGER) ELSE '' END) ||
  chr((65 + (product_col - 1) % 26)::INTEGER) AS src_col FROM product_cells WHERE qty > 0)"""

CELL_COLOUR_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, product_col, row_no AS src_row, colour AS cell_colour FROM product_cells WHERE qty > 0"""

ENRICHED_SQL = "WITH " + PIPELINE_CTES + """
SELECT l.workbook_id, l.product_col, l.src_row, l.is_total, k.lookup_row, k.batch, k.vendor_code, k.lead_time_days
FROM lines l LEFT JOIN lookup k ON k.product_name = l.product"""

SEQUENCED_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, line_no, product_col, src_row, is_total, lookup_row FROM order_lines"""

RECONCILED_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, product_col, product, main_qty, summary_qty, coalesce(summary_qty = main_qty, false) AS matches
FROM checks"""

ROW_STYLES_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, line_no,
  CASE WHEN is_total THEN '#e5e5e5'
       WHEN regexp_full_match(cell_colour, '[0-9A-Fa-f]{8}') AND cell_colour <> '00000000'
       THEN '#' || substr(cell_colour, 3, 6) END AS bg_colour,
  is_total AS bold, CASE WHEN is_total THEN 3 END AS border
FROM order_lines"""

CHOSEN_SHEET_SQL = "WITH " + PIPELINE_CTES + """
SELECT c.workbook_id, c.sheet_no, s.sheet_name FROM chosen c JOIN sheets s USING (workbook_id, sheet_no)"""

REPORT_NAMES_SQL = "WITH " + PIPELINE_CTES + """
SELECT c.workbook_id, concat_ws(' ', s.sheet_name, 'Analysis Report.xlsx') AS report_name,
  c.workbook_id || '/' || concat_ws(' ', s.sheet_name, 'Analysis Report.xlsx') AS report_path
FROM chosen c JOIN sheets s USING (workbook_id, sheet_no)"""

MERGE_FILLED_SQL = """
WITH cells AS (SELECT DISTINCT workbook_id, sheet_no, row_no, col_no, value FROM form_cells),
merges AS (SELECT DISTINCT workbook_id, sheet_no, merge_no, first_row, last_row, first_col, last_col FROM form_merges),
mrows AS (SELECT m.*, unnest(generate_series(m.first_row, m.last_row)) AS row_no FROM merges m),
mpos AS (SELECT r.*, unnest(generate_series(r.first_col, r.last_col)) AS col_no FROM mrows r),
mwin AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY workbook_id, sheet_no, row_no, col_no
  ORDER BY merge_no) AS rn FROM mpos p) WHERE rn = 1),
both_ AS (
  SELECT coalesce(c.workbook_id, w.workbook_id) AS workbook_id, coalesce(c.sheet_no, w.sheet_no) AS sheet_no,
    coalesce(c.row_no, w.row_no) AS row_no, coalesce(c.col_no, w.col_no) AS col_no, c.value AS own, a.value AS anchor
  FROM cells c FULL OUTER JOIN mwin w ON c.workbook_id = w.workbook_id AND c.sheet_no = w.sheet_no
    AND c.row_no = w.row_no AND c.col_no = w.col_no
  LEFT JOIN cells a ON a.workbook_id = w.workbook_id AND a.sheet_no = w.sheet_no AND a.row_no = w.first_row
    AND a.col_no = w.first_col)
SELECT workbook_id, sheet_no, row_no, col_no, coalesce(own, anchor) AS value, own IS NULL AS from_merge
FROM both_ WHERE coalesce(own, anchor) IS NOT NULL"""

PREPARED_CELLS_SQL = f"""
SELECT workbook_id, sheet_no, row_no, col_no,
  CASE WHEN {_strip('value')} IN ('NA', 'NONE', 'NAN', 'NULL', '') THEN NULL ELSE {_strip('value')} END AS value
FROM ({MERGE_FILLED_SQL})"""

CELL_COLOURS_SQL = """
SELECT DISTINCT workbook_id, sheet_no, row_no, col_no,
  CASE WHEN fill IS NULL OR fill = '0' THEN '00000000' ELSE fill END AS colour FROM form_cells"""

AMBIGUOUS_LOOKUP_SQL = f"""
WITH n AS ({NORMALIZED_LOOKUP_SQL})
SELECT product_name, count(*) AS n_rows, list_sort(list_distinct(list(batch) FILTER (WHERE batch IS NOT NULL)))
  AS batches
FROM n WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(*) >= 2"""

# Scanned forms only: SQL cannot decode the uploads that the query reads as well.
UNORDERED_COLUMNS_SQL = "WITH " + PIPELINE_CTES + """
SELECT t.workbook_id, t.product_col, t.product, t.total_qty FROM totals t
WHERE t.workbook_id IN (SELECT workbook_id FROM accepted) AND NOT EXISTS (
  SELECT 1 FROM product_cells c WHERE c.workbook_id = t.workbook_id AND c.product_col = t.product_col AND c.qty > 0)"""

SORT_RANK_SQL = "WITH " + PIPELINE_CTES + """
SELECT workbook_id, line_no, row_number() OVER (ORDER BY key_1 ASC NULLS FIRST, qty DESC NULLS LAST,
  workbook_id ASC, line_no ASC) AS sort_rank
FROM order_lines"""

SETTINGS_SQL = """
WITH reg AS (SELECT DISTINCT workbook_id, profile, sheet_override FROM form_registry)
SELECT f.workbook_id, f.profile,
  coalesce(p.main_header_row, 7) + coalesce(p.number_of_header_rows, 1) AS header_row,
  coalesce(p.main_header_row, 7) AS main_header_row, coalesce(p.number_of_header_rows, 1) AS number_of_header_rows,
  coalesce(p.props_header_start_col, 5) AS props_header_start_col,
  coalesce(p.props_header_tally_first, 5) AS props_header_tally_first,
  coalesce(p.props_header_end_col, -1) AS props_header_end_col,
  coalesce(p.no_summary_table_rows, 3) AS no_summary_table_rows,
  coalesce(p.summary_table_sum_row, 1) AS summary_table_sum_row,
  coalesce(f.sheet_override, p.sheet_name, '') AS sheet_name, coalesce(p.country_col, 'COUNTRY NAME') AS country_col,
  coalesce(p.main_cols, ['COUNTRY NAME']) AS main_cols, coalesce(p.drop_rows_with, ['Total:']) AS drop_rows_with,
  coalesce(p.entity_list, ['EAX', 'EBX', 'ECX']) AS entity_list
FROM reg f LEFT JOIN layout_profiles p ON f.profile = p.profile"""

ENTITY_SQL = f"""
WITH s AS ({SETTINGS_SQL}),
names AS (
  SELECT r.workbook_id, coalesce(
    (SELECT min(file_name) FROM form_sheets x WHERE x.workbook_id = r.workbook_id),
    (SELECT regexp_extract(path, '[^/]*$') FROM form_files y WHERE y.path = r.workbook_id)) AS file_name
  FROM (SELECT DISTINCT workbook_id FROM form_registry) r)
SELECT n.workbook_id, n.file_name,
  list_filter(s.entity_list, lambda e: contains(n.file_name, e))[-1] AS entity
FROM names n JOIN s USING (workbook_id) WHERE n.file_name IS NOT NULL"""

HEADED_SHEETS_SQL = f"""
WITH c AS (SELECT DISTINCT workbook_id, sheet_no, row_no, col_no, value FROM form_cells),
names AS (SELECT workbook_id, sheet_no, col_no, {_strip('value')} AS column_name FROM c
  WHERE row_no = 1 AND value IS NOT NULL),
body AS (SELECT workbook_id, sheet_no, row_no, col_no, {_strip('value')} AS value FROM c WHERE row_no > 1)
SELECT b.workbook_id, b.sheet_no, s.sheet_name, b.row_no, b.col_no, n.column_name, b.value
FROM body b JOIN names n USING (workbook_id, sheet_no, col_no)
JOIN (SELECT DISTINCT workbook_id, sheet_no, sheet_name FROM form_sheets) s USING (workbook_id, sheet_no)
WHERE b.value IS NOT NULL AND b.value <> ''"""

LOOKUP_SHEET_SQL = "WITH " + PIPELINE_CTES + f""",
headed AS ({HEADED_SHEETS_SQL})
SELECT h.workbook_id, h.row_no AS lookup_row, h.col_no, h.column_name, h.value
FROM headed h JOIN chosen c ON c.workbook_id = h.workbook_id AND c.sheet_no = h.sheet_no"""

# Reference SQL by query name.
REFERENCE_SQL = {
    "sales_order_lines": ORDER_LINES_SQL,
    "cross_check_report": CROSS_CHECK_SQL,
    "find_body_start": BODY_RANGE_SQL,
    "forward_fill_country": FORWARD_FILLED_COUNTRY_SQL,
    "fill_blanks": OUTPUT_KEYS_SQL,
    "product_totals": PRODUCT_TOTALS_SQL,
    "dedupe_headers": DEDUPED_HEADERS_SQL,
    "coerce_quantities": QUANTITY_CELLS_SQL,
    "detect_repeated_headers": REPEATED_HEADER_ROWS_SQL,
    "trim_cells": TRIMMED_CELLS_SQL,
    "normalize_lookup": NORMALIZED_LOOKUP_SQL,
    "late_arrivals_report": LATE_ARRIVALS_SQL,
    "orphan_registry_entries": ORPHAN_ENTRIES_SQL,
    "duplicate_delivery_audit": DUPLICATE_DELIVERIES_SQL,
    "latest_form_versions": LATEST_VERSIONS_SQL,
    "promote_header": RAW_HEADERS_SQL,
    "trim_trailing_columns": KEPT_HEADERS_SQL,
    "normalize_headers": NORMALIZED_HEADERS_SQL,
    "drop_blank_rows": NONBLANK_BODY_ROWS_SQL,
    "drop_marker_rows": KEPT_BODY_ROWS_SQL,
    "coalesce_country": COALESCED_COUNTRY_SQL,
    "select_product_columns": PRODUCT_COLUMNS_SQL,
    "split_sections": SECTIONS_SQL,
    "limit_summary_rows": SUMMARY_ROWS_SQL,
    "unpivot_order_lines": UNPIVOTED_SQL,
    "append_total_lines": APPENDED_SQL,
    "keep_positive_lines": POSITIVE_SQL,
    "label_total_lines": TOTAL_LINES_SQL,
    "cell_lineage": LINEAGE_SQL,
    "attach_cell_colour": CELL_COLOUR_SQL,
    "enrich_with_batch": ENRICHED_SQL,
    "sequence_order_lines": SEQUENCED_SQL,
    "reconcile_totals": RECONCILED_SQL,
    "report_row_styles": ROW_STYLES_SQL,
    "select_sheet": CHOSEN_SHEET_SQL,
    "report_file_names": REPORT_NAMES_SQL,
    "fill_merged_cells": MERGE_FILLED_SQL,
    "null_tokens": PREPARED_CELLS_SQL,
    "normalize_colours": CELL_COLOURS_SQL,
    "ambiguous_lookup_keys": AMBIGUOUS_LOOKUP_SQL,
    "sort_results": SORT_RANK_SQL,
    "resolve_profiles": SETTINGS_SQL,
    "tag_entity": ENTITY_SQL,
    "scan_all_sheets": HEADED_SHEETS_SQL,
    "scan_lookup_table": LOOKUP_SHEET_SQL,
}

"""Reference SQL (DuckDB dialect) for the one-service jobs, built per profile.

Each statement runs over views named like the stored tables and states what
the matching job returns, as an independent check of the Spark plans.
DuckDB sums integers to HUGEINT and skips nulls in ``min_by``, hence the
casts and the ``row_number`` deduplication.
"""

from __future__ import annotations

from dxtally.profiles import EMERGENCY, REPORT_HEADERS, ServiceProfile


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _lit(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def valid_sql(p: ServiceProfile) -> str:
    """Valid rows of one service as ``flag, code, label``."""
    return (
        f"SELECT {_q(p.flag_column)} AS flag, {_q(p.code_column)} AS code, {_q(p.label_column)} AS label "
        f"FROM {p.table} WHERE {_q(p.flag_column)} = {_lit(p.keep_value)}"
    )


def frequency_ctes(p: ServiceProfile, category_column: str = "categoria") -> str:
    """CTEs ``kept``, ``counts``, ``pairs``, ``freq``, ``firsts`` and ``cat`` for one service."""
    return f"""
WITH kept AS (
  SELECT code, label FROM ({valid_sql(p)}) WHERE code IS NOT NULL
), counts AS (
  SELECT code, count(label) AS n FROM kept GROUP BY code
), pairs AS (
  SELECT DISTINCT code, label FROM kept
), freq AS (
  SELECT code, n, label FROM counts JOIN pairs USING (code)
), firsts AS (
  SELECT cod_4 AS code, source_row, {_q(category_column)} AS category, subcategoria AS subcategory
  FROM diagnosis_catalogue
  QUALIFY row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) = 1
), cat AS (
  SELECT freq.code, n, label, category, subcategory FROM freq LEFT JOIN firsts ON freq.code = firsts.code
)"""


REPORT_POS = (
    "sum_count DESC NULLS LAST, category ASC NULLS LAST, n DESC, code ASC, label ASC NULLS LAST"
)
MATCHED_POS = "sum_count DESC NULLS LAST, n DESC, code ASC, label ASC NULLS LAST"


def category_report_sql(p: ServiceProfile, matched_only: bool = False, category_column: str = "categoria") -> str:
    """The category report of one service (full or matched-only)."""
    where = "WHERE category IS NOT NULL" if matched_only else ""
    order = MATCHED_POS if matched_only else REPORT_POS
    return frequency_ctes(p, category_column) + f""", totals AS (
  SELECT code, n, label, category, subcategory,
         CASE WHEN category IS NOT NULL
              THEN CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) END AS sum_count,
         CAST(sum(n) OVER () AS BIGINT) AS total_count
  FROM cat {where}
)
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS pos,
       code, n, label, category, subcategory, sum_count,
       (CAST(n AS DOUBLE) / nullif(sum_count, 0)) * 100 AS percentage_group, total_count,
       (CAST(sum_count AS DOUBLE) / nullif(total_count, 0)) * 100 AS group_percentage
FROM totals
"""


def code_frequency_sql(p: ServiceProfile) -> str:
    """The ranked frequency table of one service."""
    return frequency_ctes(p) + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, code ASC, label ASC NULLS LAST) AS INTEGER) AS pos,
       code, n, label
FROM freq
"""


def window_sum_sql(p: ServiceProfile) -> str:
    """Categorised frequency rows with their category total."""
    return frequency_ctes(p) + """
SELECT code, n, label, category, subcategory,
       CASE WHEN category IS NOT NULL
            THEN CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) END AS sum_count
FROM cat
"""


# The default service of the one-service jobs is the emergency extract.
VALID_ROWS_SQL = valid_sql(EMERGENCY)
NAMED_SCAN_SQL = (
    "SELECT nro_atencion, CAST(fecha_atencion AS TIMESTAMP) AS fecha_atencion, historia_clinica, "
    "clase_de_consulta, triage, cod_diag_princl, diag_princ, destino FROM emergency_extract"
)
KEEP_COLUMNS_SQL = "SELECT clase_de_consulta, cod_diag_princl, diag_princ FROM emergency_extract"
COUNT_BY_CODE_SQL = frequency_ctes(EMERGENCY) + "\nSELECT code, n FROM counts\n"
DISTINCT_CODE_LABELS_SQL = frequency_ctes(EMERGENCY) + "\nSELECT code, label FROM pairs\n"
ATTACH_LABELS_SQL = frequency_ctes(EMERGENCY) + "\nSELECT code, n, label FROM freq\n"
CATALOGUE_LOOKUP_SQL = frequency_ctes(EMERGENCY) + "\nSELECT code, n, label, category, subcategory FROM cat\n"
CATEGORY_WINDOW_SUM_SQL = window_sum_sql(EMERGENCY)
CATEGORY_TOTALS_SQL = frequency_ctes(EMERGENCY) + """
SELECT category, CAST(sum(n) AS BIGINT) AS sum_count FROM cat WHERE category IS NOT NULL GROUP BY category
"""
JOIN_CATEGORY_TOTALS_SQL = frequency_ctes(EMERGENCY) + """
SELECT code, n, label, category, subcategory,
       CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) AS sum_count
FROM cat WHERE category IS NOT NULL
"""
GRAND_TOTAL_SQL = frequency_ctes(EMERGENCY) + """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_count,
       CAST(coalesce(sum(n) FILTER (WHERE category IS NOT NULL), 0) AS BIGINT) AS matched_total_count
FROM cat
"""
ATTACH_TOTAL_SQL = frequency_ctes(EMERGENCY) + """
SELECT code, n, label, category, subcategory,
       CASE WHEN category IS NOT NULL
            THEN CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) END AS sum_count,
       CAST(sum(n) OVER () AS BIGINT) AS total_count
FROM cat
"""
SHARE_WITHIN_CATEGORY_SQL = frequency_ctes(EMERGENCY) + """, s AS (
  SELECT code, label, category, n,
         CASE WHEN category IS NOT NULL
              THEN CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) END AS sum_count
  FROM cat
)
SELECT code, label, category, n, sum_count,
       (CAST(n AS DOUBLE) / nullif(sum_count, 0)) * 100 AS percentage_group
FROM s
"""
CATEGORY_SHARE_OF_TOTAL_SQL = frequency_ctes(EMERGENCY) + """, t AS (
  SELECT CAST(sum(n) AS BIGINT) AS total_count FROM cat
), c AS (
  SELECT category, CAST(sum(n) AS BIGINT) AS sum_count FROM cat WHERE category IS NOT NULL GROUP BY category
)
SELECT category, sum_count, total_count,
       (CAST(sum_count AS DOUBLE) / nullif(total_count, 0)) * 100 AS group_percentage
FROM c, t
"""
ORDER_BY_COUNT_SQL = code_frequency_sql(EMERGENCY)
CODE_FREQUENCY_SQL = code_frequency_sql(EMERGENCY)
TOP_CODES_SQL = "SELECT * FROM (" + code_frequency_sql(EMERGENCY) + ") WHERE pos <= 5"
ORDER_BY_CATEGORY_SQL = frequency_ctes(EMERGENCY) + """, s AS (
  SELECT code, n, label, category, subcategory,
         CASE WHEN category IS NOT NULL
              THEN CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) END AS sum_count
  FROM cat
)
SELECT CAST(row_number() OVER (ORDER BY """ + REPORT_POS + """) AS INTEGER) AS pos,
       code, n, label, category, subcategory, sum_count
FROM s
"""
ORDER_CATEGORY_TOTALS_SQL = frequency_ctes(EMERGENCY) + """, c AS (
  SELECT category, CAST(sum(n) AS BIGINT) AS sum_count FROM cat WHERE category IS NOT NULL GROUP BY category
)
SELECT CAST(row_number() OVER (ORDER BY sum_count DESC, category ASC) AS INTEGER) AS pos, category, sum_count
FROM c
"""
ORDER_BY_TOTAL_AND_COUNT_SQL = frequency_ctes(EMERGENCY) + """, s AS (
  SELECT code, n, label, category, subcategory,
         CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) AS sum_count
  FROM cat WHERE category IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY """ + MATCHED_POS + """) AS INTEGER) AS pos,
       code, n, label, category, subcategory, sum_count
FROM s
"""
CATEGORY_REPORT_SQL = category_report_sql(EMERGENCY)
CATEGORY_REPORT_MATCHED_SQL = category_report_sql(EMERGENCY, matched_only=True)
REGROUPED_CATEGORY_REPORT_SQL = category_report_sql(EMERGENCY, category_column="agrupacion_sugerida")
REGROUPED_REPORT_MATCHED_SQL = category_report_sql(
    EMERGENCY, matched_only=True, category_column="agrupacion_sugerida"
)
MERGED_LAYOUT_REPORT_SQL = "WITH r AS (" + CATEGORY_REPORT_SQL + """), m AS (
  SELECT r.*, lag(category) OVER (ORDER BY pos) AS prev_category FROM r
)
SELECT pos, code, n, label,
       CASE WHEN category IS NOT NULL AND category = prev_category THEN NULL ELSE category END AS category,
       subcategory,
       CASE WHEN category IS NOT NULL AND category = prev_category THEN NULL ELSE sum_count END AS sum_count,
       percentage_group,
       CASE WHEN pos = 1 THEN total_count END AS total_count,
       CASE WHEN category IS NOT NULL AND category = prev_category THEN NULL ELSE group_percentage END
         AS group_percentage
FROM m
"""
BLANK_REPEATS_SQL = MERGED_LAYOUT_REPORT_SQL.replace(CATEGORY_REPORT_SQL, CATEGORY_REPORT_MATCHED_SQL)
RUN_SPANS_SQL = "WITH r AS (" + CATEGORY_REPORT_SQL + """), g AS (
  SELECT pos, category, pos - row_number() OVER (PARTITION BY category ORDER BY pos) AS island
  FROM r WHERE category IS NOT NULL
), runs AS (
  SELECT 'category' AS kind, category, CAST(min(pos) AS INTEGER) AS first_pos, CAST(max(pos) AS INTEGER) AS last_pos
  FROM g GROUP BY category, island HAVING max(pos) > min(pos)
)
SELECT * FROM runs
UNION ALL
SELECT 'total', NULL, 1, CAST(count(*) AS INTEGER) FROM r HAVING count(*) > 0
"""

# The full report under the workbook report headers.
REPORT_WITH_WORKBOOK_HEADERS_SQL = (
    "SELECT pos, "
    + ", ".join(f"{engine} AS {_q(header)}" for engine, header in REPORT_HEADERS.items())
    + " FROM (" + CATEGORY_REPORT_SQL + ")"
)

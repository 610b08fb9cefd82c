"""Reference SQL (DuckDB dialect) for the all-services jobs and audits.

The four extracts are unioned under shared names with a ``service`` column
and a table of keep values; each statement states what the matching job
returns, over views named like the stored tables.
"""

from __future__ import annotations

from dxtally.profiles import EMERGENCY, SERVICES


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _lit(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


ENCOUNTERS_CTE = (
    "WITH enc AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT {_lit(p.name)} AS service, CAST({_q(p.record_column)} AS BIGINT) AS record_id, "
        f"{_q(p.flag_column)} AS flag, {_q(p.code_column)} AS code, {_q(p.label_column)} AS label FROM {p.table}"
        for p in SERVICES
    )
    + "\n), keep AS (\n  SELECT * FROM (VALUES "
    + ", ".join(f"({_lit(p.name)}, {_lit(p.keep_value)})" for p in SERVICES)
    + ") t(service, keep_value)\n), valid AS (\n"
    + "  SELECT service, flag, code, label FROM enc JOIN keep USING (service) WHERE flag = keep_value\n)"
)

FREQ_CTES = ENCOUNTERS_CTE + """, kept AS (
  SELECT service, code, label FROM valid WHERE code IS NOT NULL
), counts AS (
  SELECT service, code, count(label) AS n FROM kept GROUP BY service, code
), pairs AS (
  SELECT DISTINCT service, code, label FROM kept
), freq AS (
  SELECT service, code, n, label FROM counts JOIN pairs USING (service, code)
), firsts AS (
  SELECT cod_4 AS code, categoria AS category, subcategoria AS subcategory FROM diagnosis_catalogue
  QUALIFY row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) = 1
), cat AS (
  SELECT service, freq.code, n, label, category, subcategory FROM freq LEFT JOIN firsts ON freq.code = firsts.code
)"""

_REPORT_ORDER = "sum_count DESC NULLS LAST, category ASC NULLS LAST, n DESC, code ASC, label ASC NULLS LAST"
_MATCHED_ORDER = "sum_count DESC NULLS LAST, n DESC, code ASC, label ASC NULLS LAST"


def _report(matched: bool, pooled: bool = False, position: bool = True) -> str:
    grp = "" if pooled else "service"
    part = f"PARTITION BY {grp}" if grp else ""
    cat_part = f"PARTITION BY {grp + ', ' if grp else ''}category"
    where = "WHERE category IS NOT NULL" if matched else ""
    order = _MATCHED_ORDER if matched else _REPORT_ORDER
    head = "" if pooled else "service, "
    pos = f"CAST(row_number() OVER ({part} ORDER BY {order}) AS INTEGER) AS pos, " if position else ""
    source = "cat"
    prefix = FREQ_CTES
    if pooled:
        prefix = FREQ_CTES.replace(
            "), cat AS (",
            "), pooled_kept AS (SELECT code, label FROM kept\n"
            "), pooled_counts AS (SELECT code, count(label) AS n FROM pooled_kept GROUP BY code\n"
            "), pooled_freq AS (SELECT code, n, label FROM pooled_counts JOIN (SELECT DISTINCT code, label FROM pooled_kept) USING (code)\n"
            "), pooled_cat AS (SELECT pooled_freq.code, n, label, category, subcategory FROM pooled_freq LEFT JOIN firsts ON pooled_freq.code = firsts.code\n"
            "), cat AS (",
        )
        source = "pooled_cat"
    return prefix + f""", totals AS (
  SELECT {head}code, n, label, category, subcategory,
         CASE WHEN category IS NOT NULL THEN CAST(sum(n) OVER ({cat_part}) AS BIGINT) END AS sum_count,
         CAST(sum(n) OVER ({part}) AS BIGINT) AS total_count
  FROM {source} {where}
)
SELECT {head}{pos}code, n, label, category, subcategory, sum_count,
       (CAST(n AS DOUBLE) / nullif(sum_count, 0)) * 100 AS percentage_group, total_count,
       (CAST(sum_count AS DOUBLE) / nullif(total_count, 0)) * 100 AS group_percentage
FROM totals
"""


ALL_SERVICES_REPORT_SQL = _report(False)
ALL_SERVICES_REPORT_MATCHED_SQL = _report(True)
HOSPITAL_WIDE_REPORT_SQL = _report(False, pooled=True)
HOSPITAL_WIDE_REPORT_MATCHED_SQL = _report(True, pooled=True)
STREAMING_CATEGORY_REPORT_SQL = _report(False, position=False)

ALL_SERVICES_CODE_FREQUENCY_SQL = FREQ_CTES + """
SELECT service, CAST(row_number() OVER (PARTITION BY service ORDER BY n DESC, code ASC, label ASC NULLS LAST) AS INTEGER) AS pos,
       code, n, label
FROM freq
"""
STREAMING_CODE_FREQUENCY_SQL = FREQ_CTES + "\nSELECT service, code, label, n FROM freq\n"
TOP_CODES_PER_SERVICE_SQL = "SELECT * FROM (" + ALL_SERVICES_CODE_FREQUENCY_SQL + ") WHERE pos <= 5"

CATEGORY_SUMMARY_ALL_SERVICES_SQL = FREQ_CTES + """, t AS (
  SELECT service, CAST(sum(n) AS BIGINT) AS total_count FROM cat GROUP BY service
), c AS (
  SELECT service, category, CAST(sum(n) AS BIGINT) AS sum_count, count(DISTINCT code) AS codes
  FROM cat WHERE category IS NOT NULL GROUP BY service, category
)
SELECT service, category, sum_count,
       (CAST(sum_count AS DOUBLE) / nullif(total_count, 0)) * 100 AS group_percentage, codes,
       CAST(row_number() OVER (PARTITION BY service ORDER BY sum_count DESC, category ASC) AS INTEGER) AS category_rank
FROM c JOIN t USING (service)
"""

ALL_SERVICES_RUN_SPANS_SQL = "WITH r AS (" + ALL_SERVICES_REPORT_SQL + """), g AS (
  SELECT service, pos, category, pos - row_number() OVER (PARTITION BY service, category ORDER BY pos) AS island
  FROM r WHERE category IS NOT NULL
)
SELECT service, 'category' AS kind, category, CAST(min(pos) AS INTEGER) AS first_pos, CAST(max(pos) AS INTEGER) AS last_pos
FROM g GROUP BY service, category, island HAVING max(pos) > min(pos)
UNION ALL
SELECT service, 'total', NULL, 1, CAST(count(*) AS INTEGER) FROM r GROUP BY service
"""

NORMALIZED_EXTRACT_SQL = (
    f"SELECT {_lit(EMERGENCY.name)} AS service, {_q(EMERGENCY.flag_column)} AS flag, "
    f"{_q(EMERGENCY.code_column)} AS code, {_q(EMERGENCY.label_column)} AS label FROM {EMERGENCY.table}"
)

UNMATCHED_CODES_SQL = ENCOUNTERS_CTE + """
SELECT service, code, count(*) AS valid_rows, count(label) AS n
FROM valid
WHERE code IS NOT NULL AND code NOT IN (SELECT cod_4 FROM diagnosis_catalogue WHERE cod_4 IS NOT NULL)
GROUP BY service, code
"""

CATALOGUE_COVERAGE_SQL = ENCOUNTERS_CTE + """, firsts AS (
  SELECT cod_4 AS code, categoria AS category FROM diagnosis_catalogue
  QUALIFY row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) = 1
), per AS (
  SELECT service, count(*) AS valid_rows, count(valid.code) AS coded_rows,
         count(firsts.code) AS matched_rows, count(firsts.category) AS categorised_rows
  FROM valid LEFT JOIN firsts ON valid.code = firsts.code
  GROUP BY service
)
SELECT keep.service, coalesce(valid_rows, 0) AS valid_rows, coalesce(coded_rows, 0) AS coded_rows,
       coalesce(matched_rows, 0) AS matched_rows, coalesce(categorised_rows, 0) AS categorised_rows,
       (CAST(matched_rows AS DOUBLE) / nullif(coded_rows, 0)) * 100 AS matched_percentage
FROM keep LEFT JOIN per USING (service)
"""

_PER_CODE = ENCOUNTERS_CTE + """, per_code AS (
  SELECT service, code, count(DISTINCT label) + CAST(bool_or(label IS NULL) AS BIGINT) AS labels,
         count(label) AS n
  FROM valid WHERE code IS NOT NULL GROUP BY service, code
)"""

LABEL_VARIANTS_SQL = _PER_CODE + """
SELECT service, code, labels, n, CAST((labels - 1) * n AS BIGINT) AS extra_count
FROM per_code WHERE labels >= 2
"""

DOUBLE_COUNT_AUDIT_SQL = _PER_CODE + """, s AS (
  SELECT service, CAST(sum(n) AS BIGINT) AS counted_labels, CAST(sum(n * labels) AS BIGINT) AS report_total,
         count(*) FILTER (WHERE labels >= 2) AS codes_with_variants
  FROM per_code GROUP BY service
)
SELECT keep.service, coalesce(counted_labels, 0) AS counted_labels, coalesce(report_total, 0) AS report_total,
       coalesce(report_total, 0) - coalesce(counted_labels, 0) AS excess,
       coalesce(codes_with_variants, 0) AS codes_with_variants
FROM keep LEFT JOIN s USING (service)
"""

FLAG_VALUE_PROFILE_SQL = ENCOUNTERS_CTE + """
SELECT service, flag, count(*) AS rows, coalesce(flag = any_value(keep_value), false) AS kept
FROM enc JOIN keep USING (service)
GROUP BY service, flag
"""

REJECTED_ROWS_SQL = ENCOUNTERS_CTE + """
SELECT service, record_id, flag, code, label,
       CASE WHEN flag IS NULL THEN 'null_flag'
            WHEN flag <> keep_value THEN 'flag_mismatch'
            ELSE 'null_code' END AS reason
FROM enc JOIN keep USING (service)
WHERE flag IS NULL OR flag <> keep_value OR code IS NULL
"""

REPEATED_EXPORT_AUDIT_SQL = ENCOUNTERS_CTE + """, per_record AS (
  SELECT service, record_id, count(*) AS copies,
         count(*) FILTER (WHERE flag = keep_value AND code IS NOT NULL AND label IS NOT NULL) AS counted_copies
  FROM enc JOIN keep USING (service)
  GROUP BY service, record_id
)
SELECT service, count(*) AS records, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_records,
       CAST(sum(copies - 1) AS BIGINT) AS extra_rows,
       CAST(sum(greatest(counted_copies - 1, 0)) AS BIGINT) AS extra_counted
FROM per_record GROUP BY service
"""

CODE_SPELLING_VARIANTS_SQL = ENCOUNTERS_CTE + """, per_spelling AS (
  SELECT service, code, count(*) AS valid_rows, count(label) AS n
  FROM valid WHERE code IS NOT NULL GROUP BY service, code
)
SELECT service, upper(trim(replace(code, '.', ''), ' ')) AS normalised_code, count(*) AS spellings,
       CAST(sum(valid_rows) AS BIGINT) AS valid_rows, CAST(sum(n) AS BIGINT) AS n
FROM per_spelling
GROUP BY service, upper(trim(replace(code, '.', ''), ' '))
HAVING count(*) >= 2
"""

CATEGORY_TREND_BY_MONTH_SQL = "WITH dated AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT {_lit(p.name)} AS service, CAST(date_trunc('month', timezone('UTC', {_q(p.date_column)})) AS DATE) AS month, "
    f"{_q(p.code_column)} AS code, {_q(p.label_column)} AS label FROM {p.table} "
    f"WHERE {_q(p.flag_column)} = {_lit(p.keep_value)} AND {_q(p.code_column)} IS NOT NULL"
    for p in SERVICES
) + """
), firsts AS (
  SELECT cod_4 AS code, categoria AS category FROM diagnosis_catalogue
  QUALIFY row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) = 1
)
SELECT service, month, category, CAST(count(label) AS BIGINT) AS counted
FROM dated LEFT JOIN firsts USING (code)
GROUP BY service, month, category
"""

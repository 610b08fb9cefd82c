"""DuckDB reference SQL for ``encounter_jobs``, over the stored tables as views."""

ENCOUNTER_BASED_REPORT_SQL = """
WITH rows AS (
  SELECT DISTINCT 'Cirugia' AS service, nro_cirugia AS record, codigo_dx_principal AS code, diagnostico_principal AS label
  FROM surgery_extract WHERE validar_repetidos = 'NO REPETIDO'
  UNION ALL
  SELECT DISTINCT 'Consulta externa', nro_atencion, cod_diag_princl, diag_princ
  FROM outpatient_extract
  WHERE validacion_junta_directiva_y_produccion_ambulatorio = 'TENER EN CUENTA J. DIRECTIVA'
  UNION ALL
  SELECT DISTINCT 'Internacion', nro_ingreso, codigo_diagnostico_alta, texto_diagnostico_alta
  FROM inpatient_extract WHERE validacion_internacion = 'INTERNACION'
  UNION ALL
  SELECT DISTINCT 'Urgencias', nro_atencion, cod_diag_princl, diag_princ
  FROM emergency_extract WHERE clase_de_consulta = 'Urgencias'
),
clean AS (
  SELECT service, upper(replace(replace(code, ' ', ''), '.', '')) AS code, label FROM rows
),
labels AS (
  SELECT service, code, label, count(*) AS n FROM clean WHERE code <> '' GROUP BY ALL
),
codes AS (
  SELECT service, code, sum(n)::BIGINT AS encounters FROM labels GROUP BY ALL
),
usual AS (
  SELECT service, code, label FROM labels WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY service, code ORDER BY n DESC, label) = 1
),
firsts AS (
  SELECT upper(replace(replace(cod_4, ' ', ''), '.', '')) AS code, categoria AS category
  FROM diagnosis_catalogue
  QUALIFY row_number() OVER (PARTITION BY upper(replace(replace(cod_4, ' ', ''), '.', '')) ORDER BY source_row) = 1
),
totals AS (
  SELECT c.service, c.code, u.label, f.category, c.encounters,
         CASE WHEN f.category IS NOT NULL
              THEN sum(c.encounters) OVER (PARTITION BY c.service, f.category)::BIGINT END AS category_encounters,
         sum(c.encounters) OVER (PARTITION BY c.service)::BIGINT AS service_encounters
  FROM codes c LEFT JOIN usual u USING (service, code) LEFT JOIN firsts f USING (code)
)
SELECT *, 100.0::DOUBLE * encounters / category_encounters AS code_share,
       100.0::DOUBLE * category_encounters / service_encounters AS category_share
FROM totals
"""

READMISSIONS_BY_CATEGORY_SQL = """
WITH stays AS (
  SELECT DISTINCT nro_ingreso, historia_clinica, fecha_ingreso, fecha_alta, codigo_diagnostico_alta AS code
  FROM inpatient_extract
  WHERE validacion_internacion = 'INTERNACION' AND historia_clinica IS NOT NULL
),
firsts AS (
  SELECT cod_4 AS code, categoria AS category FROM diagnosis_catalogue
  QUALIFY row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) = 1
),
outcomes AS (
  SELECT d.code, EXISTS (
    SELECT 1 FROM stays s
    WHERE s.historia_clinica = d.historia_clinica AND s.nro_ingreso <> d.nro_ingreso
      AND s.fecha_ingreso >= d.fecha_alta AND s.fecha_ingreso <= d.fecha_alta + INTERVAL 720 HOUR
  ) AS readmitted
  FROM stays d WHERE d.fecha_alta IS NOT NULL
)
SELECT category, count(*) AS discharges, count(*) FILTER (readmitted) AS readmitted,
       100.0::DOUBLE * count(*) FILTER (readmitted) / count(*) AS readmission_rate
FROM outcomes LEFT JOIN firsts USING (code)
GROUP BY category
"""

EMERGENCY_TO_INPATIENT_CATEGORIES_SQL = """
WITH visits AS (
  SELECT DISTINCT nro_atencion, historia_clinica, fecha_atencion, cod_diag_princl AS code
  FROM emergency_extract WHERE clase_de_consulta = 'Urgencias'
),
stays AS (
  SELECT DISTINCT nro_ingreso, historia_clinica, fecha_ingreso, codigo_diagnostico_alta AS code
  FROM inpatient_extract WHERE validacion_internacion = 'INTERNACION'
),
firsts AS (
  SELECT cod_4 AS code, categoria AS category FROM diagnosis_catalogue
  QUALIFY row_number() OVER (PARTITION BY cod_4 ORDER BY source_row) = 1
),
pairs AS (
  SELECT v.code AS visit_code, s.code AS stay_code
  FROM stays s JOIN visits v ON v.historia_clinica = s.historia_clinica
   AND v.fecha_atencion <= s.fecha_ingreso AND v.fecha_atencion >= s.fecha_ingreso - INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY s.nro_ingreso ORDER BY v.fecha_atencion DESC, v.nro_atencion DESC) = 1
),
counts AS (
  SELECT e.category AS emergency_category, i.category AS inpatient_category, count(*) AS admissions
  FROM pairs LEFT JOIN firsts e ON e.code = visit_code LEFT JOIN firsts i ON i.code = stay_code
  GROUP BY ALL
)
SELECT *, 100.0::DOUBLE * admissions / sum(admissions) OVER (PARTITION BY emergency_category) AS share
FROM counts
"""

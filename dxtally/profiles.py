"""Service profiles: where each clinical service keeps its flag, code and label.

Every extract arrives in its own layout. A profile names the columns of one
service's stored extract (plain lower-case names) and the exact header text of
the same columns in the exported workbooks, plus the flag value that marks a
row the service counts. Everything downstream works on the shared names
``service, flag, code, label``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ServiceProfile:
    """Column layout and keep rule of one service's extract."""

    name: str
    table: str
    record_column: str
    flag_column: str
    code_column: str
    label_column: str
    keep_value: str
    flag_header: str
    code_header: str
    label_header: str
    date_column: str = ""

    @property
    def columns(self) -> tuple[str, str, str]:
        """Stored names of the flag, code and label columns, in that order."""
        return (self.flag_column, self.code_column, self.label_column)

    @property
    def headers(self) -> tuple[str, str, str]:
        """Workbook header text of the flag, code and label columns."""
        return (self.flag_header, self.code_header, self.label_header)


# The four services: name, stored table, record number column, flag, code and
# label columns, keep value, the exported workbook headers of flag, code and
# label, and the encounter date column. Strings are exact, accents, dots and
# case included.
SURGERY = ServiceProfile(
    "Cirugia", "surgery_extract", "nro_cirugia",
    "validar_repetidos", "codigo_dx_principal", "diagnostico_principal",
    "NO REPETIDO",
    "VALIDAR REPETIDOS", "Codigo DX Principal", "Diagnostico Principal",
    "fecha_cirugia",
)
OUTPATIENT = ServiceProfile(
    "Consulta externa", "outpatient_extract", "nro_atencion",
    "validacion_junta_directiva_y_produccion_ambulatorio", "cod_diag_princl", "diag_princ",
    "TENER EN CUENTA J. DIRECTIVA",
    "VALIDACIÓN JUNTA DIRECTIVA Y PRODUCCIÓN AMBULATORIO", "Cod Diag Princl", "Diag.Princ",
    "fecha_atencion",
)
INPATIENT = ServiceProfile(
    "Internacion", "inpatient_extract", "nro_ingreso",
    "validacion_internacion", "codigo_diagnostico_alta", "texto_diagnostico_alta",
    "INTERNACION",
    "VALIDACION INTERNACION", "Código diagnóstico alta", "Texto diagnóstico alta",
    "fecha_ingreso",
)
EMERGENCY = ServiceProfile(
    "Urgencias", "emergency_extract", "nro_atencion",
    "clase_de_consulta", "cod_diag_princl", "diag_princ",
    "Urgencias",
    "Clase de consulta", "Cod Diag Princl", "Diag.Princ",
    "fecha_atencion",
)

SERVICES: tuple[ServiceProfile, ...] = (SURGERY, OUTPATIENT, INPATIENT, EMERGENCY)
SERVICE_NAMES: tuple[str, ...] = tuple(p.name for p in SERVICES)


def service_profile(name: str) -> ServiceProfile:
    """Return the profile of a service by name; unknown names raise ``ValueError``."""
    for p in SERVICES:
        if p.name == name:
            return p
    raise ValueError(f"unknown service {name!r}; expected one of {', '.join(SERVICE_NAMES)}")


def profile_for_table(table: str) -> ServiceProfile:
    """Return the profile whose stored extract is ``table``."""
    for p in SERVICES:
        if p.table == table:
            return p
    raise ValueError(f"no service reads table {table!r}")


@dataclass(frozen=True)
class CatalogueLayout:
    """Column names of the raw grouped diagnosis catalogue."""

    table: str = "diagnosis_catalogue"
    order: str = "source_row"
    code: str = "cod_4"
    category: str = "categoria"
    subcategory: str = "subcategoria"
    grouping: str = "agrupacion_sugerida"


CATALOGUE = CatalogueLayout()

# Raw catalogue columns the clean catalogue is built from.
CLEAN_SOURCE_COLUMNS = (CATALOGUE.order, CATALOGUE.code, CATALOGUE.category, CATALOGUE.subcategory)

# Headers of the raw catalogue's code, category and subcategory when it arrives as a workbook.
CATALOGUE_HEADERS = ("COD_4", "CATEGORÍA", "SUBCATEGORÍA")

# Engine column of each report column, and its header in the workbook
# report layout, in report order.
REPORT_HEADERS: dict[str, str] = {
    "code": "Codigo_Diagnostico",
    "n": "Count",
    "label": "Diagnostico",
    "category": "CATEGORÍA",
    "subcategory": "SUBCATEGORÍA",
    "sum_count": "SUM_COUNT",
    "percentage_group": "PERCENTAGE_GROUP",
    "total_count": "TOTAL_COUNT",
    "group_percentage": "GROUP_PERCENTAGE",
}

REPORT_COLUMNS: tuple[str, ...] = tuple(REPORT_HEADERS)

"""Column layout of the company register: raw snapshot fields, business records and history rows.

Everything that names a column lives here, so the operators stay generic and a different feed
only needs a different layout module.
"""

from __future__ import annotations

import datetime as _dt

# The 22 fields of a published snapshot line, in file order.
RAW_FIELDS = [
    "cuit",
    "razon_social",
    "fecha_contrato_social",
    "tipo_societario",
    "fecha_actualizacion",
    "numero_inscripcion",
    "dom_fiscal_provincia",
    "dom_fiscal_localidad",
    "dom_fiscal_calle",
    "dom_fiscal_numero",
    "dom_fiscal_piso",
    "dom_fiscal_departamento",
    "dom_fiscal_cp",
    "dom_fiscal_estado_domicilio",
    "dom_legal_provincia",
    "dom_legal_localidad",
    "dom_legal_calle",
    "dom_legal_numero",
    "dom_legal_piso",
    "dom_legal_departamento",
    "dom_legal_cp",
    "dom_legal_estado_domicilio",
]

# Text past the 22nd delimiter of a line; filled only on malformed lines.
EXTRA_FIELD = "extra_field"

ADDRESSES = ["fiscal", "legal"]

# Free-text fields that are lower-cased and whitespace-normalised.
TEXT_FIELDS = ["razon_social", "tipo_societario"] + [
    f"dom_{a}_{part}"
    for a in ADDRESSES
    for part in ["provincia", "localidad", "calle", "piso", "departamento", "estado_domicilio"]
]

# Floor and flat fields, nulled when longer than OVERLONG_LIMIT characters.
SHORT_FIELDS = [f"dom_{a}_{part}" for a in ADDRESSES for part in ["piso", "departamento"]]
OVERLONG_LIMIT = 20

# Street numbers and postcodes parsed as integers.
NUMBER_FIELDS = [f"dom_{a}_{part}" for a in ADDRESSES for part in ["numero", "cp"]]

# Raw date fields and the names they take once parsed.
DATE_FIELDS = {"fecha_contrato_social": "fh_contrato_social", "fecha_actualizacion": "fh_actualizacion"}

# Tokens read as null in a raw field, compared without trimming (the pandas default NA list).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Columns of a cleaned snapshot row, in output order.
CLEAN_COLUMNS = [
    "period", "source_file", "line_no", "cuit", "cuit_valido", "razon_social", "fh_contrato_social",
    "tipo_societario", "fh_actualizacion",
] + [
    f"dom_{a}_{part}"
    for a in ADDRESSES
    for part in ["provincia", "localidad", "calle", "numero", "piso", "departamento", "cp", "estado_domicilio"]
]

# Cleaned columns whose null share is profiled per period.
PROFILED_COLUMNS = CLEAN_COLUMNS[3:4] + CLEAN_COLUMNS[5:]

# Lookup tables: name -> (table, code column, label column).
LOOKUP_TABLES = {
    "provincia": ("look_provincia", "cd_provincia", "nb_provincia"),
    "tipo_societario": ("look_tipo_societario", "cd_tipo_societario", "nb_tipo_societario"),
    "estado_domicilio": ("look_estado_domicilio", "cd_estado_domicilio", "nb_estado_domicilio"),
}

# Encoded columns: cleaned label column -> (lookup name, code column in the history).
ENCODED_COLUMNS = {
    "tipo_societario": ("tipo_societario", "cd_tipo_societario"),
    "dom_fiscal_provincia": ("provincia", "cd_provincia_dom_fiscal"),
    "dom_legal_provincia": ("provincia", "cd_provincia_dom_legal"),
    "dom_fiscal_estado_domicilio": ("estado_domicilio", "cd_estado_dom_fiscal"),
    "dom_legal_estado_domicilio": ("estado_domicilio", "cd_estado_dom_legal"),
}
UNKNOWN_CODE = -1

KEY = "nu_cuit"

# The 20 tracked attributes of a business record, in history column order.
ATTRIBUTES = [
    "nb_razon_social", "cd_tipo_societario", "fh_contrato_social", "fh_actualizacion",
] + [
    f"{prefix}_dom_{a}"
    for a in ADDRESSES
    for prefix in ["cd_provincia", "nb_localidad", "cd_postal", "nb_calle", "nu_calle", "tx_piso", "tx_depto", "cd_estado"]
]
BUSINESS_COLUMNS = [KEY] + ATTRIBUTES

# Business column -> cleaned column it is taken from (codes come from the lookups).
BUSINESS_SOURCE = {
    "nu_cuit": "cuit",
    "nb_razon_social": "razon_social",
    "fh_contrato_social": "fh_contrato_social",
    "fh_actualizacion": "fh_actualizacion",
}
for _a in ADDRESSES:
    BUSINESS_SOURCE.update({
        f"nb_localidad_dom_{_a}": f"dom_{_a}_localidad",
        f"cd_postal_dom_{_a}": f"dom_{_a}_cp",
        f"nb_calle_dom_{_a}": f"dom_{_a}_calle",
        f"nu_calle_dom_{_a}": f"dom_{_a}_numero",
        f"tx_piso_dom_{_a}": f"dom_{_a}_piso",
        f"tx_depto_dom_{_a}": f"dom_{_a}_departamento",
    })

START = "fh_inicio_registro"
END = "fh_fin_registro"
RUN = "cd_log_proceso"
PERIOD = "cd_periodo_proceso"
HISTORY_COLUMNS = BUSINESS_COLUMNS + [START, END, RUN, PERIOD]

# Sentinel dates: a key's first version starts on FIRST_START, the open version ends on OPEN_END.
FIRST_START = _dt.date(1900, 1, 1)
OPEN_END = _dt.date(2100, 12, 31)

# Earliest date a snapshot date may hold; earlier ones are read as null.
EARLIEST_DATE = _dt.date(1677, 9, 22)

MAIN_FEED = "padron_sociedades"

HISTORY_DDL = (
    "nu_cuit BIGINT, nb_razon_social STRING, cd_tipo_societario INT, fh_contrato_social DATE, "
    "fh_actualizacion DATE, cd_provincia_dom_fiscal INT, nb_localidad_dom_fiscal STRING, "
    "cd_postal_dom_fiscal BIGINT, nb_calle_dom_fiscal STRING, nu_calle_dom_fiscal BIGINT, "
    "tx_piso_dom_fiscal STRING, tx_depto_dom_fiscal STRING, cd_estado_dom_fiscal INT, "
    "cd_provincia_dom_legal INT, nb_localidad_dom_legal STRING, cd_postal_dom_legal BIGINT, "
    "nb_calle_dom_legal STRING, nu_calle_dom_legal BIGINT, tx_piso_dom_legal STRING, "
    "tx_depto_dom_legal STRING, cd_estado_dom_legal INT, fh_inicio_registro DATE, "
    "fh_fin_registro DATE, cd_log_proceso BIGINT, cd_periodo_proceso INT"
)

# Landed snapshot lines, as every source hands them to the load.
LANDED_DDL = "source_file STRING, landed_at TIMESTAMP, line_no BIGINT, " + ", ".join(f"{c} STRING" for c in [*RAW_FIELDS, EXTRA_FIELD])

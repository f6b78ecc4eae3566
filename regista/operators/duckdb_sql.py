"""Cleaning, encoding, record, quality, version and report jobs stated in DuckDB SQL.

Each constant is one SELECT over the stored tables registered as views under their names;
they state what the Spark jobs return, written independently, and serve as checks.
"""

from regista.layout import ATTRIBUTES, BUSINESS_COLUMNS, HISTORY_COLUMNS, PROFILED_COLUMNS
from regista.sources.duckdb_sql import FILES_CTE, SCANNED_CTE, WS

DEFAULT_PERIOD = 201909
RUN_ID = 900001


def _norm(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '{WS}+', ' ', 'g'))"


def _short(expr: str) -> str:
    return f"CASE WHEN length({expr}) <= 20 THEN {expr} END"


NUMBER_RE = "^" + WS + r"*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?" + WS + "*$"


def _num(c: str) -> str:
    stripped = f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({c}, '{NUMBER_RE}') "
        f"THEN TRY_CAST(round(TRY_CAST({stripped} AS DECIMAL(38,18))) AS BIGINT) END"
    )


def _parsed(c: str) -> str:
    prefix = f"substr({c}, 1, 10)"
    return (
        f"CASE WHEN regexp_matches({prefix}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
        f"AND CAST(try_strptime({prefix}, '%Y-%m-%d') AS DATE) >= DATE '1677-09-22' "
        f"THEN CAST(try_strptime({prefix}, '%Y-%m-%d') AS DATE) END"
    )


def _date(c: str) -> str:
    d = _parsed(c)
    return f"CASE WHEN {d} < last_day(make_date(period // 100, period % 100, 1)) THEN {d} END"


def _address(a: str) -> str:
    return ",\n    ".join([
        f"{_norm(f'dom_{a}_provincia')} AS dom_{a}_provincia",
        f"{_norm(f'dom_{a}_localidad')} AS dom_{a}_localidad",
        f"{_norm(f'dom_{a}_calle')} AS dom_{a}_calle",
        f"{_num(f'dom_{a}_numero')} AS dom_{a}_numero",
        f"{_short(_norm(f'dom_{a}_piso'))} AS dom_{a}_piso",
        f"{_short(_norm(f'dom_{a}_departamento'))} AS dom_{a}_departamento",
        f"{_num(f'dom_{a}_cp')} AS dom_{a}_cp",
        f"{_norm(f'dom_{a}_estado_domicilio')} AS dom_{a}_estado_domicilio",
    ])


CLEANED_CTE = f"""
cleaned AS (
  SELECT period, source_file, line_no,
    {_num('cuit')} AS cuit,
    regexp_matches(cuit, '^3[034][0-9]{{9}}') AS cuit_valido,
    {_norm('razon_social')} AS razon_social,
    {_date('fecha_contrato_social')} AS fh_contrato_social,
    {_norm('tipo_societario')} AS tipo_societario,
    {_date('fecha_actualizacion')} AS fh_actualizacion,
    {_address('fiscal')},
    {_address('legal')},
    cuit AS raw_cuit,
    {_parsed('fecha_contrato_social')} AS parsed_contrato
  FROM scanned
)"""

CLEAN_OUT = (
    "period, source_file, line_no, cuit, cuit_valido, razon_social, fh_contrato_social, tipo_societario, "
    "fh_actualizacion, " + ", ".join(
        f"dom_{a}_{p}" for a in ("fiscal", "legal")
        for p in ("provincia", "localidad", "calle", "numero", "piso", "departamento", "cp", "estado_domicilio")
    )
)

VALID_CTE = """
valid AS (
  SELECT * FROM cleaned
  WHERE cuit IS NOT NULL AND razon_social IS NOT NULL AND fh_contrato_social IS NOT NULL AND cuit_valido
)"""

LOOKUPS_CTE = """
lookups AS (
  SELECT lookup, label, max(code) AS code FROM (
    SELECT 'provincia' AS lookup, nb_provincia AS label, cd_provincia AS code FROM look_provincia
    UNION ALL SELECT 'tipo_societario', nb_tipo_societario, cd_tipo_societario FROM look_tipo_societario
    UNION ALL SELECT 'estado_domicilio', nb_estado_domicilio, cd_estado_domicilio FROM look_estado_domicilio
  ) GROUP BY lookup, label
)"""

_ENC = [
    ("cd_tipo_societario", "tipo_societario", "tipo_societario"),
    ("cd_provincia_dom_fiscal", "dom_fiscal_provincia", "provincia"),
    ("cd_provincia_dom_legal", "dom_legal_provincia", "provincia"),
    ("cd_estado_dom_fiscal", "dom_fiscal_estado_domicilio", "estado_domicilio"),
    ("cd_estado_dom_legal", "dom_legal_estado_domicilio", "estado_domicilio"),
]

ENCODED_CTE = """
encoded AS (
  SELECT v.*, """ + ", ".join(
    f"coalesce((SELECT l.code FROM lookups l WHERE l.lookup = '{lk}' AND l.label = v.{col}), -1) AS {code}"
    for code, col, lk in _ENC
) + """
  FROM valid v
)"""

_SOURCE = {
    "nu_cuit": "cuit", "nb_razon_social": "razon_social", "fh_contrato_social": "fh_contrato_social",
    "fh_actualizacion": "fh_actualizacion",
}
for _a in ("fiscal", "legal"):
    _SOURCE.update({
        f"nb_localidad_dom_{_a}": f"dom_{_a}_localidad", f"cd_postal_dom_{_a}": f"dom_{_a}_cp",
        f"nb_calle_dom_{_a}": f"dom_{_a}_calle", f"nu_calle_dom_{_a}": f"dom_{_a}_numero",
        f"tx_piso_dom_{_a}": f"dom_{_a}_piso", f"tx_depto_dom_{_a}": f"dom_{_a}_departamento",
    })

RECORDS_CTE = """
records AS (
  SELECT period, source_file, line_no, """ + ", ".join(f"{_SOURCE.get(c, c)} AS {c}" for c in BUSINESS_COLUMNS) + """
  FROM encoded
)"""

_ATTR_ORDER = ", ".join(f"{a} ASC NULLS FIRST" for a in ATTRIBUTES)

DEDUPED_CTE = f"""
deduped AS (
  SELECT period, {', '.join(BUSINESS_COLUMNS)} FROM records
  QUALIFY row_number() OVER (PARTITION BY period, nu_cuit ORDER BY fh_actualizacion DESC NULLS LAST, {_ATTR_ORDER}) = 1
)"""

CHAIN = "WITH" + FILES_CTE + "," + SCANNED_CTE + "," + CLEANED_CTE
RECORD_CHAIN = CHAIN + "," + VALID_CTE + "," + LOOKUPS_CTE + "," + ENCODED_CTE + "," + RECORDS_CTE + "," + DEDUPED_CTE

TEXT_OUT = ", ".join(
    ["razon_social", "tipo_societario"]
    + [f"dom_{a}_{p}" for a in ("fiscal", "legal") for p in ("provincia", "localidad", "calle", "piso", "departamento", "estado_domicilio")]
)

NORMALIZE_TEXT_SQL = CHAIN + "\nSELECT source_file, line_no, " + ", ".join(
    f"{_norm(c)} AS {c}" for c in TEXT_OUT.split(", ")
) + " FROM scanned"

PARSE_DATE_PREFIX_SQL = CHAIN + f"""
SELECT source_file, line_no, {_parsed('fecha_contrato_social')} AS fh_contrato_social,
       {_parsed('fecha_actualizacion')} AS fh_actualizacion FROM scanned"""

NULL_FUTURE_DATES_SQL = CHAIN + """
SELECT source_file, line_no, period, fh_contrato_social, fh_actualizacion FROM cleaned"""

COERCE_NUMBER_SQL = CHAIN + """
SELECT source_file, line_no, cuit, dom_fiscal_numero, dom_fiscal_cp, dom_legal_numero, dom_legal_cp FROM cleaned"""

VALIDATE_KEY_SQL = CHAIN + """
SELECT source_file, line_no, raw_cuit AS cuit, cuit_valido FROM cleaned"""

NULL_OVERLONG_SQL = CHAIN + """
SELECT source_file, line_no, dom_fiscal_piso, dom_fiscal_departamento, dom_legal_piso, dom_legal_departamento FROM cleaned"""

CLEAN_SNAPSHOT_SQL = CHAIN + f"\nSELECT {CLEAN_OUT} FROM cleaned"

REQUIRE_FIELDS_SQL = CHAIN + f"""
SELECT {CLEAN_OUT} FROM cleaned WHERE cuit IS NOT NULL AND razon_social IS NOT NULL AND fh_contrato_social IS NOT NULL"""

VALID_KEY_FILTER_SQL = CHAIN + "," + VALID_CTE + f"\nSELECT {CLEAN_OUT} FROM valid"

REJECTED_ROWS_QUARANTINE_SQL = CHAIN + """
SELECT period, source_file, line_no, raw_cuit,
       CASE WHEN cuit IS NULL THEN 'null_key' WHEN razon_social IS NULL THEN 'null_name'
            WHEN fh_contrato_social IS NULL THEN 'null_incorporation_date' ELSE 'invalid_key' END AS reason
FROM cleaned
WHERE NOT (cuit IS NOT NULL AND razon_social IS NOT NULL AND fh_contrato_social IS NOT NULL AND coalesce(cuit_valido, false))"""

LOOKUP_ENCODE_SQL = RECORD_CHAIN + """
SELECT period, source_file, line_no, cd_tipo_societario, cd_provincia_dom_fiscal, cd_provincia_dom_legal,
       cd_estado_dom_fiscal, cd_estado_dom_legal FROM encoded"""

CONFORM_SCHEMA_SQL = RECORD_CHAIN + "\nSELECT * FROM records"

SNAPSHOT_DEDUPE_SQL = RECORD_CHAIN + "\nSELECT * FROM deduped"

DUPLICATE_KEYS_REPORT_SQL = RECORD_CHAIN + f"""
SELECT period, nu_cuit, count(*) AS n_rows, count(DISTINCT row({', '.join(ATTRIBUTES)})) AS n_distinct
FROM records GROUP BY period, nu_cuit HAVING count(*) > 1"""

_UNMAPPED = " UNION ALL ".join(
    f"SELECT period, '{col}' AS column_name, {col} AS label FROM encoded WHERE {col} IS NOT NULL AND {code} = -1"
    for code, col, _ in _ENC
)

UNMAPPED_VALUES_SQL = RECORD_CHAIN + f"\nSELECT DISTINCT * FROM ({_UNMAPPED})"

UNMAPPED_LABEL_TREND_SQL = RECORD_CHAIN + f"""
SELECT column_name, label, min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT period) AS n_periods, count(*) AS n_rows
FROM ({_UNMAPPED}) GROUP BY column_name, label"""

NULL_PROFILE_SQL = CHAIN + """,
shares AS (SELECT period, """ + ", ".join(
    f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS {c}" for c in PROFILED_COLUMNS
) + """ FROM cleaned GROUP BY period)
SELECT period, column_name, null_share FROM (UNPIVOT shares ON """ + ", ".join(PROFILED_COLUMNS) + """
  INTO NAME column_name VALUE null_share)"""

INVALID_KEY_RATE_SQL = CHAIN + """
SELECT period, count(cuit_valido) AS n_checked, count(*) FILTER (WHERE NOT cuit_valido) AS n_invalid,
       CASE WHEN count(cuit_valido) > 0
            THEN (count(*) FILTER (WHERE NOT cuit_valido))::DOUBLE / count(cuit_valido) END AS invalid_key_rate
FROM cleaned GROUP BY period"""

KEY_VALIDITY_COUNTS_SQL = CHAIN + """
SELECT period, n_rows, n_valid, n_invalid, n_null, CASE WHEN n_valid = n_rows THEN 'OK' ELSE 'WARNING' END AS status
FROM (SELECT period, count(*) AS n_rows, count(*) FILTER (WHERE cuit_valido) AS n_valid,
             count(*) FILTER (WHERE NOT cuit_valido) AS n_invalid, count(*) FILTER (WHERE cuit_valido IS NULL) AS n_null
      FROM cleaned GROUP BY period)"""

REJECTED_ROW_STATS_SQL = CHAIN + """
SELECT period, n_rows, n_rejected, 100.0 * n_rejected / n_rows AS pct_rejected
FROM (SELECT period, count(*) AS n_rows,
             count(*) FILTER (WHERE cuit IS NULL OR razon_social IS NULL OR fh_contrato_social IS NULL) AS n_rejected
      FROM cleaned GROUP BY period)"""

INVALID_KEY_KINDS_SQL = CHAIN + f"""
SELECT period, kind, count(*) AS n_rows FROM (
  SELECT period,
         CASE WHEN raw_cuit IS NULL THEN 'null'
              WHEN regexp_matches(raw_cuit, '^{WS}|{WS}$') THEN 'blank_padded'
              WHEN regexp_matches(raw_cuit, '[-./]') THEN 'separators'
              WHEN regexp_matches(raw_cuit, '[^0-9]') THEN 'non_digit'
              WHEN length(raw_cuit) <> 11 THEN 'length'
              ELSE 'prefix' END AS kind
  FROM cleaned WHERE NOT coalesce(cuit_valido, false)
) GROUP BY period, kind"""

HOT_KEY_REPORT_SQL = CHAIN + """
SELECT k.period, CAST(k.rnk AS INTEGER) AS rank, k.cuit, k.n_rows, k.n_rows / t.total AS share
FROM (SELECT period, cuit, n_rows, row_number() OVER (PARTITION BY period ORDER BY n_rows DESC, cuit) AS rnk
      FROM (SELECT period, cuit, count(*) AS n_rows FROM scanned WHERE cuit IS NOT NULL GROUP BY period, cuit)) k
JOIN (SELECT period, count(*)::DOUBLE AS total FROM scanned GROUP BY period) t ON t.period = k.period
WHERE k.rnk <= 5"""

CUTOFF_REJECTIONS_SQL = CHAIN + """,
landed AS (SELECT period, lead(period) OVER (ORDER BY period) AS next_period
           FROM (SELECT DISTINCT period FROM files WHERE period IS NOT NULL)),
rejected AS (
  SELECT DISTINCT c.period, c.cuit FROM cleaned c
  WHERE c.parsed_contrato IS NOT NULL AND c.fh_contrato_social IS NULL AND c.cuit IS NOT NULL
    AND c.razon_social IS NOT NULL AND coalesce(c.cuit_valido, false)
),
accepted AS (
  SELECT DISTINCT period, cuit FROM cleaned
  WHERE cuit IS NOT NULL AND razon_social IS NOT NULL AND fh_contrato_social IS NOT NULL AND cuit_valido
)
SELECT r.period,
       (SELECT count(*) FROM cleaned c WHERE c.period = r.period AND c.parsed_contrato IS NOT NULL
          AND c.fh_contrato_social IS NULL AND c.cuit IS NOT NULL AND c.razon_social IS NOT NULL
          AND coalesce(c.cuit_valido, false)) AS n_rows,
       count(*) AS n_keys,
       CASE WHEN max(l.next_period) IS NOT NULL
            THEN count(*) FILTER (WHERE EXISTS (SELECT 1 FROM accepted a WHERE a.period = l.next_period AND a.cuit = r.cuit)) END
         AS n_accepted_next
FROM rejected r JOIN landed l ON l.period = r.period
GROUP BY r.period"""

# --- one period against the stored history ---------------------------------------------------

_ATTRS = ", ".join(ATTRIBUTES)
_BUS = ", ".join(BUSINESS_COLUMNS)
_OPEN = "fh_fin_registro = DATE '2100-12-31'"


def _period_chain(period: int) -> str:
    return RECORD_CHAIN + f""",
incoming AS (SELECT * FROM deduped WHERE period = {period}),
open_rows AS (SELECT * FROM registry_history WHERE {_OPEN}),
pairs AS (
  SELECT i.nu_cuit, o.fh_inicio_registro AS open_start,
         row({', '.join('i.' + a for a in ATTRIBUTES)}) IS NOT DISTINCT FROM row({', '.join('o.' + a for a in ATTRIBUTES)}) AS is_equal
  FROM incoming i JOIN open_rows o ON o.nu_cuit = i.nu_cuit
),
changed AS (SELECT * FROM incoming WHERE nu_cuit IN (SELECT nu_cuit FROM pairs WHERE NOT is_equal)),
new AS (SELECT * FROM incoming WHERE nu_cuit NOT IN (SELECT nu_cuit FROM open_rows)),
closed AS (
  SELECT {_BUS}, fh_inicio_registro,
         CASE WHEN {_OPEN} AND nu_cuit IN (SELECT nu_cuit FROM changed)
              THEN make_date({period} // 100, {period} % 100, 1) - 1 ELSE fh_fin_registro END AS fh_fin_registro,
         cd_log_proceso, cd_periodo_proceso
  FROM registry_history
),
stamped AS (
  SELECT {_BUS}, DATE '1900-01-01' AS fh_inicio_registro, DATE '2100-12-31' AS fh_fin_registro,
         CAST({RUN_ID} AS BIGINT) AS cd_log_proceso, CAST({period} AS INTEGER) AS cd_periodo_proceso, 'new' AS kind FROM new
  UNION ALL
  SELECT {_BUS}, make_date({period} // 100, {period} % 100, 1), DATE '2100-12-31',
         CAST({RUN_ID} AS BIGINT), CAST({period} AS INTEGER), 'changed' FROM changed
)"""


PERIOD_CHAIN = _period_chain(DEFAULT_PERIOD)

CURRENT_VERSIONS_SQL = f"SELECT {_BUS}, fh_inicio_registro, fh_fin_registro FROM registry_history WHERE {_OPEN}"

NEW_KEYS_SQL = PERIOD_CHAIN + "\nSELECT * FROM new"

MATCHED_KEYS_SQL = PERIOD_CHAIN + "\nSELECT * FROM pairs"

CHANGED_ROWS_SQL = PERIOD_CHAIN + "\nSELECT * FROM changed"

ABSENT_KEYS_SQL = PERIOD_CHAIN + """
SELECT nu_cuit, count(*) AS n_open FROM open_rows WHERE nu_cuit NOT IN (SELECT nu_cuit FROM incoming) GROUP BY nu_cuit"""

CLOSE_VERSIONS_SQL = PERIOD_CHAIN + "\nSELECT * FROM closed"

STAMP_VERSIONS_SQL = PERIOD_CHAIN + "\nSELECT * FROM stamped"

APPEND_VERSIONS_SQL = PERIOD_CHAIN + f"""
SELECT * FROM closed UNION ALL SELECT {', '.join(HISTORY_COLUMNS)} FROM stamped"""

# --- reports over the stored history -------------------------------------------------------------

HISTORY_AS_OF_SQL = f"""
SELECT {_BUS}, fh_inicio_registro FROM registry_history
WHERE fh_inicio_registro <= DATE '2019-06-15' AND DATE '2019-06-15' <= fh_fin_registro"""

VERSION_COUNT_DISTRIBUTION_SQL = """
SELECT n_versions, count(*) AS n_companies
FROM (SELECT nu_cuit, count(*) AS n_versions FROM (SELECT DISTINCT * FROM registry_history) GROUP BY nu_cuit)
GROUP BY n_versions"""

HISTORY_INTEGRITY_CHECK_SQL = """
WITH d AS (SELECT *, count(*) AS n_copies FROM registry_history GROUP BY ALL),
per_key AS (
  SELECT nu_cuit, sum(n_copies) AS n_rows,
         sum(CASE WHEN fh_fin_registro = DATE '2100-12-31' THEN n_copies ELSE 0 END) AS n_open,
         bool_or(n_copies > 1) AS repeated,
         bool_or(fh_inicio_registro > fh_fin_registro) AS bad_interval
  FROM d GROUP BY nu_cuit
),
overlapping AS (
  SELECT DISTINCT a.nu_cuit FROM d a JOIN d b ON a.nu_cuit = b.nu_cuit
  WHERE row(""" + ", ".join("a." + c for c in HISTORY_COLUMNS) + """) IS DISTINCT FROM row(""" + ", ".join("b." + c for c in HISTORY_COLUMNS) + """)
    AND a.fh_inicio_registro <= b.fh_fin_registro
    AND b.fh_inicio_registro <= a.fh_fin_registro
),
ordered AS (
  SELECT nu_cuit, fh_inicio_registro,
         lag(fh_fin_registro) OVER (PARTITION BY nu_cuit ORDER BY fh_inicio_registro, fh_fin_registro) AS prev_end
  FROM d
),
gaps AS (SELECT DISTINCT nu_cuit FROM ordered WHERE prev_end IS NOT NULL AND fh_inicio_registro <> prev_end + 1)
SELECT p.nu_cuit, CAST(p.n_rows AS BIGINT) AS n_rows, CAST(p.n_open AS BIGINT) AS n_open, p.repeated,
       p.n_open = 0 AS no_open, p.n_open > 1 AS multi_open, p.bad_interval,
       p.nu_cuit IN (SELECT nu_cuit FROM overlapping) AS overlap, p.nu_cuit IN (SELECT nu_cuit FROM gaps) AS gap
FROM per_key p
WHERE p.repeated OR p.n_open = 0 OR p.n_open > 1 OR p.bad_interval
   OR p.nu_cuit IN (SELECT nu_cuit FROM overlapping) OR p.nu_cuit IN (SELECT nu_cuit FROM gaps)"""

COMPANY_LIFECYCLE_SQL = RECORD_CHAIN + """,
landed AS (SELECT DISTINCT period FROM files WHERE period IS NOT NULL),
per_key AS (SELECT nu_cuit, min(period) AS first_period, max(period) AS last_period, count(DISTINCT period) AS n_present
            FROM deduped GROUP BY nu_cuit)
SELECT nu_cuit, first_period, last_period, n_present,
       (SELECT count(*) FROM landed l WHERE l.period > k.first_period AND l.period < k.last_period
          AND NOT EXISTS (SELECT 1 FROM deduped d WHERE d.nu_cuit = k.nu_cuit AND d.period = l.period)) AS n_missed
FROM per_key k"""

SNAPSHOT_DIFF_SQL = RECORD_CHAIN + f""",
a AS (SELECT * FROM deduped WHERE period = 201909),
b AS (SELECT * FROM deduped WHERE period = 201910),
j AS (
  SELECT coalesce(a.nu_cuit, b.nu_cuit) AS nu_cuit, a.nu_cuit IS NULL AS only_b, b.nu_cuit IS NULL AS only_a,
         list_filter([{', '.join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in ATTRIBUTES)}], lambda x: x IS NOT NULL) AS diffs
  FROM a FULL OUTER JOIN b ON a.nu_cuit = b.nu_cuit
)
SELECT nu_cuit,
       CASE WHEN only_b THEN 'added' WHEN only_a THEN 'removed' WHEN len(diffs) > 0 THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN NOT only_a AND NOT only_b AND len(diffs) > 0 THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j"""

"""The source-level jobs stated in DuckDB SQL over the stored tables, as independent checks.

Each constant is one SELECT over the tables registered as views under their names. The shared
pieces are CTE bodies: per-file facts, scanned snapshot rows and the run log's newest runs.
"""

from regista.layout import NA_TOKENS, RAW_FIELDS

# Unicode white space plus U+001C to U+001F, as one RE2 character class.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

PERIOD_OF_FILE = r"TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]{{6}})\.csv$', 1), '') AS INTEGER)"

NA_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"

FILES_CTE = r"""
files AS (
  SELECT g.source_file, g.period, g.landed_at, g.first_line, g.n_lines, g.n_overflow, g.first_field,
         CASE WHEN g.first_field = 'cuit' THEN 'header'
              WHEN regexp_matches(g.first_field, '^3[034]') THEN 'headerless'
              ELSE 'invalid' END AS header_kind
  FROM (
    SELECT a.*,
           CASE WHEN length(b.s) >= 2 AND starts_with(b.s, '"') AND ends_with(b.s, '"')
                THEN substr(b.s, 2, length(b.s) - 2) ELSE b.s END AS first_field
    FROM (
      SELECT source_file, """ + PERIOD_OF_FILE.format(c="source_file") + r""" AS period,
             min(landed_at) AS landed_at, min(line_no) AS first_line, count(*) AS n_lines,
             count(*) FILTER (WHERE extra_field IS NOT NULL AND extra_field <> '') AS n_overflow
      FROM registry_rows GROUP BY source_file
    ) a
    LEFT JOIN (
      SELECT DISTINCT source_file, line_no,
             CASE WHEN starts_with(cuit, chr(65279)) THEN substr(cuit, 2) ELSE cuit END AS s
      FROM registry_rows
    ) b ON b.source_file = a.source_file AND b.line_no = a.first_line
  ) g
)"""

SCANNED_CTE = r"""
scanned AS (
  SELECT """ + PERIOD_OF_FILE.format(c="r.source_file") + r""" AS period, r.source_file, r.line_no,
         """ + ",\n         ".join(f"CASE WHEN r.{c} IN {NA_LIST} THEN NULL ELSE r.{c} END AS {c}" for c in RAW_FIELDS) + r""",
         r.extra_field
  FROM registry_rows r
  WHERE """ + PERIOD_OF_FILE.format(c="r.source_file") + r""" IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM files f
                    WHERE f.header_kind = 'header' AND f.source_file = r.source_file AND f.first_line = r.line_no)
)"""

LAST_RUN_CTE = r"""
lastrun AS (
  SELECT feed, run_id, run_ts, download_status,
         CASE WHEN download_status = 'ERROR' THEN start_period ELSE end_period END AS last_period
  FROM (SELECT DISTINCT run_id, feed, run_ts, download_status, start_period, end_period FROM load_runs)
  QUALIFY row_number() OVER (PARTITION BY feed ORDER BY run_ts DESC, run_id DESC) = 1
)"""

PENDING_CTE = r"""
pending AS (
  SELECT source_file, period, landed_at FROM files
  WHERE period IS NOT NULL
    AND ((SELECT max(last_period) FROM lastrun WHERE feed = 'padron_sociedades') IS NULL
         OR period > (SELECT max(last_period) FROM lastrun WHERE feed = 'padron_sociedades'))
)"""

SNAPSHOT_SCAN_SQL = "WITH" + FILES_CTE + "," + SCANNED_CTE + "\nSELECT * FROM scanned"

HEADER_DETECT_SQL = "WITH" + FILES_CTE + "\nSELECT source_file, period, first_field, header_kind FROM files"

FILE_VALIDATION_SQL = "WITH" + FILES_CTE + r"""
SELECT source_file, period, header_kind, n_lines, n_overflow, status,
       CASE WHEN period IS NOT NULL THEN bool_and(status = 'ok') OVER (PARTITION BY period) END AS period_ok
FROM (SELECT *, CASE WHEN period IS NULL THEN 'no_period' WHEN header_kind = 'invalid' THEN 'invalid_header'
                     WHEN n_overflow > 0 THEN 'extra_fields' ELSE 'ok' END AS status FROM files)
"""

PERIOD_FROM_NAME_SQL = "WITH" + FILES_CTE + "\nSELECT source_file, period FROM files"

PERIOD_SHIFT_SQL = "WITH" + FILES_CTE + r"""
SELECT period,
       CASE WHEN period % 100 = 1 THEN (period // 100 - 1) * 100 + 12 ELSE period - 1 END AS prev_period,
       CASE WHEN period % 100 = 12 THEN (period // 100 + 1) * 100 + 1 ELSE period + 1 END AS next_period
FROM (SELECT DISTINCT period FROM files WHERE period IS NOT NULL)
"""

PERIOD_BOUNDS_SQL = "WITH" + FILES_CTE + r"""
SELECT period, ms AS month_start, last_day(ms) AS month_end,
       CAST(ms + INTERVAL 1 MONTH AS DATE) AS next_month_start, ms - 1 AS day_before_start
FROM (SELECT period, make_date(period // 100, period % 100, 1) AS ms
      FROM (SELECT DISTINCT period FROM files WHERE period IS NOT NULL))
"""

LAST_LOADED_PERIOD_SQL = "WITH" + LAST_RUN_CTE + "\nSELECT feed, run_id, run_ts, download_status, last_period FROM lastrun"

PENDING_SNAPSHOTS_SQL = "WITH" + FILES_CTE + "," + LAST_RUN_CTE + "," + PENDING_CTE + "\nSELECT * FROM pending"

SNAPSHOT_ORDER_SQL = "WITH" + FILES_CTE + "," + LAST_RUN_CTE + "," + PENDING_CTE + r"""
SELECT source_file, period, landed_at, CAST(dense_rank() OVER (ORDER BY period) AS INTEGER) AS load_order FROM pending
"""

LATE_FILE_REPORT_SQL = "WITH" + FILES_CTE + r"""
SELECT f.source_file, f.period, f.landed_at, max(g.period) AS overtaken_by
FROM files f JOIN files g ON g.period > f.period AND g.landed_at < f.landed_at
WHERE f.period IS NOT NULL
GROUP BY f.source_file, f.period, f.landed_at
"""

PERIOD_GAP_REPORT_SQL = "WITH" + FILES_CTE + r""",
landed AS (SELECT DISTINCT period FROM files WHERE period IS NOT NULL),
months AS (
  SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS period
  FROM (SELECT unnest(generate_series(
          (SELECT make_date(min(period) // 100, min(period) % 100, 1) FROM landed),
          (SELECT make_date(max(period) // 100, max(period) % 100, 1) FROM landed),
          INTERVAL 1 MONTH)) AS d)
)
SELECT m.period,
       (SELECT max(l.period) FROM landed l WHERE l.period < m.period) AS prev_landed,
       (SELECT min(l.period) FROM landed l WHERE l.period > m.period) AS next_landed
FROM months m
WHERE m.period NOT IN (SELECT period FROM landed)
"""

LOOKUP_SCAN_SQL = r"""
SELECT lookup, label, max(code) AS code FROM (
  SELECT 'provincia' AS lookup, nb_provincia AS label, cd_provincia AS code FROM look_provincia
  UNION ALL SELECT 'tipo_societario', nb_tipo_societario, cd_tipo_societario FROM look_tipo_societario
  UNION ALL SELECT 'estado_domicilio', nb_estado_domicilio, cd_estado_domicilio FROM look_estado_domicilio
) GROUP BY lookup, label
"""

RUN_OUTCOME_SUMMARY_SQL = r"""
SELECT feed, download_status, count(*) AS n_runs, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
       count(*) FILTER (WHERE error_step IS NOT NULL) AS n_with_error
FROM (SELECT DISTINCT * FROM load_runs)
GROUP BY feed, download_status
"""

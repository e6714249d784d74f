"""DuckDB SQL fragments for the reference queries that test the Spark jobs.

The reference queries restate each job's rules in plain SQL over the source
tables (registered as views under their own names) for an independent engine.
Parameters are the library defaults, written in as literals.
"""

from __future__ import annotations

from specimatch.config import DEFAULT_CONFIG, StudyConfig
from specimatch.functions.richtext import (
    CP1252_HIGH,
    P_BACKSLASH,
    P_CLOSE,
    P_HEX,
    P_OPEN,
    P_WORD_END,
    P_WORD_START,
)
from specimatch.functions.timewindow import as_text, parse_local


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def codes(values) -> str:
    return ", ".join(str(int(v)) for v in values)


def to_local(ts: str, zone: str = DEFAULT_CONFIG.zone) -> str:
    return f"(({ts}) AT TIME ZONE 'UTC') AT TIME ZONE '{zone}'"


def to_utc(ts: str, zone: str = DEFAULT_CONFIG.zone) -> str:
    return f"(({ts}) AT TIME ZONE '{zone}') AT TIME ZONE 'UTC'"


def local_ts(value) -> str:
    return f"TIMESTAMP '{as_text(parse_local(value))}'"


def utc_bound(value, zone: str = DEFAULT_CONFIG.zone) -> str:
    return to_utc(local_ts(value), zone)


def fmt_decimal(value: str, decimals: str) -> str:
    branches = " ".join(
        f"WHEN {d} THEN CAST(CAST(round({value}, {d}) AS DECIMAL(38,{d})) AS VARCHAR)"
        for d in range(7)
    )
    return f"(CASE {decimals} {branches} END)"


def fmt_accession(raw: str) -> str:
    t = f"trim({raw}, ' ')"
    grouped = (f"substr({t}, 1, 5) || '-' || substr({t}, 6, 4) || '-' || substr({t}, 10, 3)"
               f" || '-' || substr({t}, 13, 6)")
    return (f"nullif(CASE WHEN regexp_full_match({t}, '[0-9]{{18}}') THEN {grouped} "
            f"ELSE {t} END, '')")


def _hexval(ch: str) -> str:
    return f"(instr('0123456789abcdef', lower({ch})) - 1)"


def plain_text(text: str) -> str:
    s = f"regexp_replace({text}, '\\\\\\\\', {lit(P_BACKSLASH)}, 'g')"
    s = f"regexp_replace({s}, '\\\\\\{{', {lit(P_OPEN)}, 'g')"
    s = f"regexp_replace({s}, '\\\\\\}}', {lit(P_CLOSE)}, 'g')"
    s = (f"regexp_replace({s}, '\\\\([a-zA-Z]+)(-?[0-9]+)? ?', "
         f"{lit(P_WORD_START + chr(92) + '1' + P_WORD_END)}, 'g')")
    s = f"regexp_replace({s}, {lit(P_WORD_START + '(par|line)' + P_WORD_END)}, chr(10), 'g')"
    s = f"regexp_replace({s}, {lit(P_WORD_START + '[a-zA-Z]+' + P_WORD_END)}, '', 'g')"
    s = f"regexp_replace({s}, '\\\\''([0-9a-fA-F]{{2}})', {lit(P_HEX + chr(92) + '1')}, 'g')"
    s = f"regexp_replace({s}, '(?s)\\\\.?', '', 'g')"
    s = f"regexp_replace({s}, '[{{}}]', '', 'g')"
    code = f"({_hexval('substr(x, 1, 1)')} * 16 + {_hexval('substr(x, 2, 1)')})"
    high = "[" + ", ".join(lit(c) for c in CP1252_HIGH) + "]"
    decode = (f"CASE WHEN i = 1 THEN x ELSE (CASE WHEN {code} BETWEEN 128 AND 159 "
              f"THEN {high}[{code} - 127] ELSE chr(CAST({code} AS INTEGER)) END) || substr(x, 3) END")
    s = f"array_to_string(list_transform(string_split({s}, {lit(P_HEX)}), lambda x, i: {decode}), '')"
    s = f"translate({s}, {lit(P_BACKSLASH + P_OPEN + P_CLOSE)}, {lit(chr(92) + '{}')})"
    s = f"regexp_replace({s}, '^[ \\n]+|[ \\n]+$', '', 'g')"
    return (f"nullif(CASE WHEN regexp_matches({text}, '^\\s*\\{{\\\\rtf') THEN {s} "
            f"ELSE {text} END, '')")


def render(tag: str, alpha: str, numeric_text: str, long_text_id: str, plain: str,
           value_utc: str, ascii_text: str, coded: str, zone: str = DEFAULT_CONFIG.zone) -> str:
    a = f"nullif({alpha}, '')"
    has_text = f"coalesce({long_text_id} > 0, false)"
    visible = f"coalesce(length(trim({a}, ' ')) > 0, false)"
    tag4 = (f"CASE WHEN {has_text} AND {visible} THEN {a} || ' - ' || coalesce({plain}, '') "
            f"WHEN {has_text} THEN {plain} ELSE {a} END")
    loc = to_local(value_utc, zone)
    return (
        f"nullif(CASE {tag} WHEN '1' THEN {plain} WHEN '2' THEN {a} "
        f"WHEN '3' THEN trim({numeric_text}, ' ') WHEN '8' THEN trim({numeric_text}, ' ') "
        f"WHEN '4' THEN {tag4} WHEN '6' THEN strftime({loc}, '%Y-%m-%d') "
        f"WHEN '7' THEN {ascii_text} WHEN '9' THEN {coded} "
        f"WHEN '11' THEN strftime({loc}, '%Y-%m-%d %H:%M:%S') END, '')"
    )


def mrn_cte(at_utc: str, name: str = "mrn") -> str:
    return f"""{name} AS (
  SELECT person_id, alias AS mrn FROM (
    SELECT person_id, alias, row_number() OVER (
      PARTITION BY person_id ORDER BY beg_effective_dt_tm DESC, alias DESC) AS rn
    FROM person_alias
    WHERE alias_type = 'MRN' AND alias IS NOT NULL AND beg_effective_dt_tm <= {at_utc}
      AND (end_effective_dt_tm IS NULL OR end_effective_dt_tm > {at_utc})) WHERE rn = 1)"""


def single_run_cte(start, end, as_of, zone: str = DEFAULT_CONFIG.zone) -> str:
    return (f"runs AS (SELECT 'run' AS run_kind, {local_ts(as_of)} AS run_as_of, "
            f"{utc_bound(start, zone)} AS start_utc,"
            f" {utc_bound(end, zone)} AS end_utc, {utc_bound(as_of, zone)} AS run_at_utc)")


def daily_runs_cte(slots, first_day: str = "2024-01-01", last_day: str = "2024-03-31",
                   zone: str = DEFAULT_CONFIG.zone) -> str:
    """Runs at (kind, window start, run time) local clock triples on every day of the span."""
    parts = " UNION ALL ".join(
        f"SELECT '{kind}' AS run_kind, d + TIME '{end}' AS run_as_of, "
        f"d + TIME '{start}' AS start_local FROM days"
        for kind, start, end in slots
    )
    return (f"days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '{first_day}', "
            f"DATE '{last_day}' + INTERVAL 1 DAY, INTERVAL 1 DAY)),\n"
            f"run_times AS ({parts}),\n"
            f"runs AS (SELECT run_kind, run_as_of, {to_utc('start_local', zone)} AS start_utc, "
            f"{to_utc('run_as_of', zone)} AS end_utc, {to_utc('run_as_of', zone)} AS run_at_utc "
            f"FROM run_times)")


def extract_ctes(start=None, end=None, as_of=None, config: StudyConfig = DEFAULT_CONFIG,
                 runs_cte: str | None = None) -> str:
    """CTEs ``cbc``, ``micro`` and ``report`` for one run or a table of runs.

    Every CTE carries ``run_as_of``; raw accessions and person ids are kept.
    """
    z = config.zone
    runs = runs_cte or single_run_cte(start, end, as_of, z)
    meanings = ", ".join(lit(m) for m in config.accepted_meanings)
    return f"""WITH
{runs},
fmt AS (SELECT service_resource_cd, task_assay_cd, max(decimals) AS decimals
        FROM result_format GROUP BY service_resource_cd, task_assay_cd),
plain AS (SELECT long_text_id, {plain_text('long_text')} AS plain_text FROM long_text),
base AS (
  SELECT e.*, enc.loc_nurse_unit_cd, p.person_id, p.name_full_formatted AS patient_name,
         {to_local('e.in_lab_dt_tm', z)} AS in_lab_local, r.run_kind, r.run_as_of, r.run_at_utc
  FROM um_charge_event_st e
  JOIN runs r ON e.in_lab_dt_tm BETWEEN r.start_utc AND r.end_utc
  JOIN encounter enc ON e.encntr_id = enc.encntr_id
  JOIN person p ON e.patient_id = p.person_id
  WHERE enc.loc_nurse_unit_cd IN ({codes(config.units)})
    AND (e.patient_fac_cd IS NULL OR e.patient_fac_cd IN ({codes(config.facilities)}))),
mrn AS (
  SELECT person_id, run_at_utc, alias AS mrn FROM (
    SELECT k.person_id, k.run_at_utc, a.alias, row_number() OVER (
      PARTITION BY k.person_id, k.run_at_utc
      ORDER BY a.beg_effective_dt_tm DESC, a.alias DESC) AS rn
    FROM (SELECT DISTINCT person_id, run_at_utc FROM base) k
    JOIN person_alias a ON a.person_id = k.person_id
    WHERE a.alias_type = 'MRN' AND a.alias IS NOT NULL
      AND a.beg_effective_dt_tm <= k.run_at_utc
      AND (a.end_effective_dt_tm IS NULL OR a.end_effective_dt_tm > k.run_at_utc))
  WHERE rn = 1),
cbc_perf AS (
  SELECT b.run_kind, b.run_as_of, b.run_at_utc, b.person_id, b.patient_name, b.accession_nbr,
    b.in_lab_local, b.catalog_cd, b.loc_nurse_unit_cd, b.activity_type_cd, ad.display AS assay,
    pr.perform_result_id, pr.updt_dt_tm AS perform_updt_dt_tm, b.updt_dt_tm AS event_updt_dt_tm,
    {render('tt.cdf_meaning', 'pr.result_value_alpha',
            fmt_decimal('pr.result_value_numeric', 'coalesce(f1.decimals, 2)'),
            'pr.long_text_id', 'lt.plain_text', 'pr.result_value_dt_tm', 'pr.ascii_text',
            'cs.display', z)} AS cbc_result,
    CASE WHEN rrf.normal_ind IN (1, 3) THEN
      {fmt_decimal('rrf.normal_low', 'coalesce(f2.decimals, 2)')} END AS reference_low,
    CASE WHEN rrf.normal_ind IN (2, 3) THEN
      {fmt_decimal('rrf.normal_high', 'coalesce(f2.decimals, 2)')} END AS reference_high
  FROM base b
  JOIN lab_result r ON b.result_id = r.result_id
  JOIN perform_result pr ON pr.result_id = r.result_id
  JOIN reference_range_factor rrf ON pr.reference_range_factor_id = rrf.reference_range_factor_id
  LEFT JOIN code_value tt ON tt.code_value = pr.result_type_cd
  LEFT JOIN fmt f1 ON f1.service_resource_cd = pr.service_resource_cd
                  AND f1.task_assay_cd = r.task_assay_cd
  LEFT JOIN fmt f2 ON f2.service_resource_cd = rrf.service_resource_cd
                  AND f2.task_assay_cd = rrf.task_assay_cd
  LEFT JOIN plain lt ON lt.long_text_id = pr.long_text_id AND pr.long_text_id > 0
  LEFT JOIN code_value cs ON cs.code_value = pr.result_code_set_cd
  LEFT JOIN code_value ad ON ad.code_value = r.task_assay_cd
  WHERE b.catalog_cd IN ({codes(config.cbc_orders)})
    AND (r.task_assay_cd IS NULL OR r.task_assay_cd IN ({codes(config.assays)}))
    AND pr.result_status_cd IN (SELECT code_value FROM code_value
        WHERE code_set = {config.status_code_set} AND cdf_meaning IN ({meanings}))),
cbc_rows AS (
  SELECT run_kind, run_as_of, run_at_utc, person_id, patient_name, accession_nbr, in_lab_local,
    catalog_cd, loc_nurse_unit_cd, activity_type_cd, assay, cbc_result, reference_low,
    reference_high, min(greatest(event_updt_dt_tm, perform_updt_dt_tm)) AS known_at FROM cbc_perf GROUP BY ALL),
cbc AS (
  SELECT k.run_kind, k.run_as_of, k.patient_name, {fmt_accession('k.accession_nbr')} AS cbc_accession_nbr,
    m.mrn, k.in_lab_local AS cbc_date_time_in_lab, c1.display AS cbc_order_procedure,
    c2.display AS pt_location, c3.display AS cbc_activity_type, k.assay, k.cbc_result,
    k.reference_low, k.reference_high, k.accession_nbr AS cbc_raw_accession,
    k.person_id AS cbc_person_id, k.run_at_utc, k.known_at AS cbc_known_at
  FROM cbc_rows k
  LEFT JOIN mrn m ON m.person_id = k.person_id AND m.run_at_utc = k.run_at_utc
  LEFT JOIN code_value c1 ON c1.code_value = k.catalog_cd
  LEFT JOIN code_value c2 ON c2.code_value = k.loc_nurse_unit_cd
  LEFT JOIN code_value c3 ON c3.code_value = k.activity_type_cd),
micro_rows AS (
  SELECT run_kind, run_as_of, run_at_utc, person_id, patient_name, accession_nbr, in_lab_local,
    catalog_cd, loc_nurse_unit_cd, activity_type_cd, min(updt_dt_tm) AS known_at
  FROM base WHERE catalog_cd IN ({codes(config.micro_orders)}) GROUP BY ALL),
micro AS (
  SELECT k.run_kind, k.run_as_of, k.patient_name, {fmt_accession('k.accession_nbr')} AS micro_accession_nbr,
    m.mrn, k.in_lab_local AS micro_date_time_in_lab, c1.display AS micro_order_procedure,
    c2.display AS pt_location, c3.display AS micro_activity_type,
    k.accession_nbr AS micro_raw_accession, k.person_id AS micro_person_id, k.known_at AS micro_known_at
  FROM micro_rows k
  LEFT JOIN mrn m ON m.person_id = k.person_id AND m.run_at_utc = k.run_at_utc
  LEFT JOIN code_value c1 ON c1.code_value = k.catalog_cd
  LEFT JOIN code_value c2 ON c2.code_value = k.loc_nurse_unit_cd
  LEFT JOIN code_value c3 ON c3.code_value = k.activity_type_cd),
report AS (
  SELECT c.*, m.micro_accession_nbr, m.micro_date_time_in_lab, m.micro_order_procedure,
    m.micro_activity_type, m.micro_raw_accession, m.micro_person_id,
    greatest(c.cbc_known_at, m.micro_known_at) AS known_at
  FROM cbc c JOIN micro m
    ON c.run_kind = m.run_kind AND c.run_as_of = m.run_as_of
   AND c.patient_name IS NOT DISTINCT FROM m.patient_name
   AND c.mrn IS NOT DISTINCT FROM m.mrn
   AND c.pt_location IS NOT DISTINCT FROM m.pt_location)
"""


CBC_COLS = ("patient_name, cbc_accession_nbr, mrn, cbc_date_time_in_lab, cbc_order_procedure, "
            "pt_location, cbc_activity_type, assay, cbc_result, reference_low, reference_high")
MICRO_COLS = ("patient_name, micro_accession_nbr, mrn, micro_date_time_in_lab, "
              "micro_order_procedure, pt_location, micro_activity_type")
REPORT_COLS = (CBC_COLS + ", micro_accession_nbr, micro_date_time_in_lab, "
               "micro_order_procedure, micro_activity_type")

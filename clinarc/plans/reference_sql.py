"""Reference SQL for the model jobs, written for DuckDB.

Each constant states, in plain SQL over the raw tables (registered as views
under their own names), what one job returns.  The tests run it next to
the Spark job and compare the rows.  The SQL is deliberately naive where
the Spark plan is not: the encounter gap is the self-join that the Spark
job avoids, so the two check each other.
"""

from __future__ import annotations

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](Z|[+-][0-9]{2}:[0-9]{2})?)?"


def _num(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN try_cast({c} AS DECIMAL(38,9)) END AS {alias or c}"


def _date(c: str, prefix: str) -> str:
    return (f"{c} AS {prefix}_date_string, "
            f"CASE WHEN regexp_full_match({c}, '{_DATE}') THEN try_cast({c} AS DATE) END AS {prefix}_date")


def _instant(c: str) -> str:
    q = f'"{c}"'
    # Text without an offset is UTC whatever the session's time zone.
    parsed = (f"CASE WHEN regexp_matches({q}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN try_cast({q} AS TIMESTAMPTZ) "
              f"ELSE timezone('UTC', try_cast({q} AS TIMESTAMP)) END")
    at = f"CASE WHEN regexp_full_match({q}, '{_INSTANT}') THEN {parsed} END"
    return f"{q} AS {c}_at_string, {at} AS {c}_at, CAST(timezone('UTC', {at}) AS DATE) AS {c}_date"


_RAW_COLUMNS = {
    "patients": ["id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "last", "suffix",
                 "maiden", "marital", "race", "ethnicity", "gender", "birthplace", "address", "city", "state",
                 "county", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage"],
    "organizations": ["id", "name", "address", "city", "state", "zip", "lat", "lon", "phone", "revenue",
                      "utilization"],
    "providers": ["id", "organization", "name", "gender", "speciality", "address", "city", "state", "zip", "lat",
                  "lon"],
    "encounters": ["id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass", "code",
                   "description", "base_encounter_cost", "total_claim_cost", "payer_coverage", "reasoncode",
                   "reasondescription"],
    "conditions": ["start", "stop", "patient", "encounter", "code", "description"],
    "medications": ["start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost",
                    "payer_coverage", "dispenses", "totalcost", "reasoncode", "reasondescription"],
}


def _fp(entity: str) -> str:
    """The row fingerprint: MD5 of the delivered texts, which breaks ties between versions of one batch."""
    parts = ", ".join(f'coalesce("{c}", chr(30))' for c in _RAW_COLUMNS[entity])
    return f"md5(concat_ws(chr(31), {parts})) AS _fp"


_PATIENTS_VERSIONS = f"""
SELECT id AS patient_id, {_date('birthdate', 'birth')}, {_date('deathdate', 'death')},
  ssn AS social_security_number, drivers AS drivers_license, passport AS passport_number, prefix,
  "first" AS first_name, "last" AS last_name, suffix, maiden AS maiden_name, marital AS marital_status,
  race, ethnicity, gender, birthplace, address, city, state, county, zip AS zip_code,
  {_num('lat')}, {_num('lon')}, {_num('healthcare_expenses')}, {_num('healthcare_coverage')}, ingested_at, {_fp('patients')}
FROM raw_patients
"""
STAGED_PATIENTS = f"SELECT * EXCLUDE (_fp) FROM ({_PATIENTS_VERSIONS})"

_ORGANIZATIONS_VERSIONS = f"""
SELECT id AS organization_id, name, address, city, state, zip AS zip_code, {_num('lat')}, {_num('lon')},
  phone, {_num('revenue')}, {_num('utilization')}, ingested_at, {_fp('organizations')}
FROM raw_organizations
"""
STAGED_ORGANIZATIONS = f"SELECT * EXCLUDE (_fp) FROM ({_ORGANIZATIONS_VERSIONS})"

_PROVIDERS_VERSIONS = f"""
SELECT id AS provider_id, organization AS organization_id, name, gender, speciality, address, city, state,
  zip AS zip_code, {_num('lat')}, {_num('lon')}, ingested_at, {_fp('providers')}
FROM raw_providers
"""
STAGED_PROVIDERS = f"SELECT * EXCLUDE (_fp) FROM ({_PROVIDERS_VERSIONS})"

_ENCOUNTERS_VERSIONS = f"""
SELECT id AS encounter_id, {_instant('start')}, {_instant('stop')}, patient AS patient_id,
  organization AS organization_id, provider AS provider_id, payer AS payer_id,
  encounterclass AS encounter_class, code AS encounter_code, description AS encounter_description,
  {_num('base_encounter_cost')}, {_num('total_claim_cost')}, {_num('payer_coverage')},
  reasoncode AS reason_code, reasondescription AS reason_description, ingested_at, {_fp('encounters')}
FROM raw_encounters
"""
STAGED_ENCOUNTERS = f"SELECT * EXCLUDE (_fp) FROM ({_ENCOUNTERS_VERSIONS})"

_CONDITIONS_VERSIONS = f"""
SELECT patient AS patient_id, encounter AS encounter_id, code AS condition_code,
  description AS condition_description, {_date('"start"', 'start')}, {_date('"stop"', 'stop')}, ingested_at, {_fp('conditions')}
FROM raw_conditions
"""
STAGED_CONDITIONS = f"SELECT * EXCLUDE (_fp) FROM ({_CONDITIONS_VERSIONS})"

_STAGED_MEDICATIONS_TYPED = f"""
SELECT patient AS patient_id, payer AS payer_id, encounter AS encounter_id, code AS medication_code,
  description AS medication_description, {_num('base_cost')}, {_num('payer_coverage')}, {_num('dispenses')},
  {_num('totalcost', 'total_cost')}, {_instant('start')}, {_instant('stop')},
  reasoncode AS reason_code, reasondescription AS reason_description, ingested_at, {_fp('medications')}
FROM raw_medications
"""

# The surrogate key's hex value is an implementation choice, so the
# reference identifies a medication record by its six typed fields instead.
_MEDICATIONS_VERSIONS = _STAGED_MEDICATIONS_TYPED
STAGED_MEDICATIONS = f"SELECT * EXCLUDE (_fp) FROM ({_STAGED_MEDICATIONS_TYPED})"

_AGE = "((year({at}) - year({birth})) * 12 + (month({at}) - month({birth}))) / 12.0"


def _age(birth: str, at: str) -> str:
    return _AGE.format(birth=birth, at=f"timezone('UTC', {at})" if at.endswith("_at") else at)


_BANDS = """
(VALUES (1, 'infant', -0.001, 1.0, '0-1 (Infant)'), (2, 'toddler', 1.0, 5.0, '1-4 (Toddler)'),
        (3, 'child', 5.0, 13.0, '5-12 (Child)'), (4, 'adolescent', 13.0, 18.0, '13-17 (Adolescent)'),
        (5, 'young_adult', 18.0, 26.0, '18-25 (Young Adult)'), (6, 'adult', 26.0, 45.0, '26-44 (Adult)'),
        (7, 'middle_age', 45.0, 65.0, '45-64 (Middle Age)'), (8, 'senior', 65.0, 120.0, '65+ (Senior)'),
        (9, 'invalid', -999.0, -0.001, 'Invalid Age'))
  AS bands(age_group_id, age_group_name, min_age, max_age, description)
"""


def _latest(staged: str, keys: str, columns: str) -> str:
    """Newest row per key; ties broken by the row fingerprint."""
    return f"""
SELECT * EXCLUDE (rn, _fp) FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ingested_at DESC, _fp) AS rn FROM ({staged})
) WHERE rn = 1
"""


_PATIENT_REST = (
    "birth_date_string, birth_date, death_date_string, death_date, social_security_number, drivers_license, "
    "passport_number, prefix, first_name, last_name, suffix, maiden_name, marital_status, race, ethnicity, "
    "gender, birthplace, address, city, state, county, zip_code, lat, lon, healthcare_expenses, healthcare_coverage"
)

CURRENT_PATIENTS = _latest(_PATIENTS_VERSIONS, "patient_id", _PATIENT_REST)

CURRENT_ORGANIZATIONS = "SELECT * EXCLUDE (utilization) FROM (" + _latest(
    _ORGANIZATIONS_VERSIONS, "organization_id",
    "name, address, city, state, zip_code, lat, lon, phone, revenue",
) + ")"

CURRENT_PROVIDERS = _latest(
    _PROVIDERS_VERSIONS, "provider_id",
    "organization_id, name, gender, speciality, address, city, state, zip_code, lat, lon",
)

_LATEST_ENCOUNTERS = _latest(
    _ENCOUNTERS_VERSIONS, "encounter_id",
    "start_at_string, start_at, start_date, stop_at_string, stop_at, stop_date, patient_id, organization_id, "
    "provider_id, payer_id, encounter_class, encounter_code, encounter_description, base_encounter_cost, "
    "total_claim_cost, payer_coverage, reason_code, reason_description",
)

# Title case: DuckDB has no initcap, so each word start (after white space
# or punctuation) is upper-cased letter by letter through a list lambda.
_TITLE_CASE = """
array_to_string(list_transform(range(1, length({c}) + 1), lambda i:
  CASE WHEN i = 1 OR regexp_matches(substring({c}, i - 1, 1), '[[:space:][:punct:]]')
       THEN upper(substring({c}, i, 1)) ELSE lower(substring({c}, i, 1)) END), '')
"""

CURRENT_ENCOUNTERS = f"""
SELECT e.encounter_id, e.start_at, e.start_date, e.stop_at, e.stop_date,
  {_age('p.birth_date', 'e.start_at')} AS patient_age_at_encounter_start_years,
  {_age('p.birth_date', 'e.stop_at')} AS patient_age_at_encounter_stop_years,
  (epoch(e.stop_at) - epoch(e.start_at)) / 60 / 60 AS encounter_duration_hours,
  (epoch(e.stop_at) - epoch(e.start_at)) / 60 / 60 / 24 AS encounter_duration_days,
  e.patient_id, e.organization_id, e.provider_id, e.payer_id,
  {_TITLE_CASE.format(c='e.encounter_class')} AS encounter_class,
  e.encounter_code, e.encounter_description, e.base_encounter_cost, e.total_claim_cost, e.payer_coverage,
  e.reason_code, e.reason_description, e.ingested_at,
  b.age_group_id, b.age_group_name, b.description AS age_group_description
FROM ({_LATEST_ENCOUNTERS}) e
LEFT JOIN ({CURRENT_PATIENTS}) p ON e.patient_id = p.patient_id
JOIN {_BANDS} ON b.min_age < {_age('p.birth_date', 'e.start_at')} AND {_age('p.birth_date', 'e.start_at')} <= b.max_age
""".replace("AS bands(", "AS b(")

_LATEST_CONDITIONS = _latest(
    _CONDITIONS_VERSIONS, "encounter_id, condition_code",
    "patient_id, condition_description, start_date_string, start_date, stop_date_string, stop_date",
)

_DESC = "c.condition_description"
CURRENT_CONDITIONS = f"""
SELECT c.patient_id, c.encounter_id, c.condition_code,
  CASE WHEN {_DESC} LIKE '%(%)' THEN nullif(regexp_extract({_DESC}, '\\(([^)]+)\\)', 1), '') ELSE '' END
    AS condition_description_type,
  CASE WHEN {_DESC} LIKE '%(%)'
       THEN regexp_replace(regexp_replace({_DESC}, '\\s*\\([^)]*\\)', '', 'g'), '^\\s+|\\s+$', '', 'g')
       ELSE {_DESC} END AS condition_description,
  c.start_date, c.stop_date, c.ingested_at,
  {_age('p.birth_date', 'c.start_date')} AS patient_age_at_condition_start_years,
  {_age('p.birth_date', 'c.stop_date')} AS patient_age_at_condition_stop_years,
  date_diff('day', c.start_date, c.stop_date) * 24.0 AS condition_duration_hours,
  b.age_group_id, b.age_group_name, b.description AS age_group_description
FROM ({_LATEST_CONDITIONS}) c
LEFT JOIN ({CURRENT_PATIENTS}) p ON c.patient_id = p.patient_id
JOIN {_BANDS} ON b.min_age < {_age('p.birth_date', 'c.start_date')}
  AND {_age('p.birth_date', 'c.start_date')} <= b.max_age
""".replace("AS bands(", "AS b(")

_LATEST_MEDICATIONS = _latest(
    _MEDICATIONS_VERSIONS, "encounter_id, medication_code, start_at, stop_at, base_cost, dispenses",
    "patient_id, payer_id, medication_description, payer_coverage, total_cost, start_at_string, start_date, "
    "stop_at_string, stop_date, reason_code, reason_description",
)

CURRENT_MEDICATIONS = f"""
SELECT m.*,
  {_age('p.birth_date', 'm.start_at')} AS patient_age_at_medication_start_years,
  {_age('p.birth_date', 'm.stop_at')} AS patient_age_at_medication_stop_years,
  (epoch(m.stop_at) - epoch(m.start_at)) / 60 / 60 AS medication_duration_hours,
  b.age_group_id, b.age_group_name, b.description AS age_group_description
FROM ({_LATEST_MEDICATIONS}) m
LEFT JOIN ({CURRENT_PATIENTS}) p ON m.patient_id = p.patient_id
JOIN {_BANDS} ON b.min_age < {_age('p.birth_date', 'm.start_at')} AND {_age('p.birth_date', 'm.start_at')} <= b.max_age
""".replace("AS bands(", "AS b(")

# The encounter gap as the self-join it is defined by.
_FACT_ENCOUNTERS_ALL = f"""
WITH e AS ({CURRENT_ENCOUNTERS}),
firsts AS (
  SELECT cur.encounter_id, min(past.start_at) AS first_start
  FROM e cur JOIN e past
    ON cur.patient_id = past.patient_id AND cur.organization_id = past.organization_id
   AND cur.encounter_class = past.encounter_class AND cur.start_at > past.start_at
  GROUP BY cur.encounter_id
)
SELECT e.*, (epoch(e.start_at) - epoch(f.first_start)) / 86400.0 AS days_between_encounters,
  CAST(1 AS BIGINT) AS past_encounter_number
FROM e LEFT JOIN firsts f USING (encounter_id)
"""

# Columns listed first in the encounter fact, then the other current-encounter columns.
_FACT_ENCOUNTER_ORDER = (
    "encounter_id, patient_id, organization_id, encounter_class, start_at, start_date, total_claim_cost, "
    "age_group_id, ingested_at, days_between_encounters, past_encounter_number, stop_at, stop_date, "
    "patient_age_at_encounter_start_years, patient_age_at_encounter_stop_years, encounter_duration_hours, "
    "encounter_duration_days, provider_id, payer_id, encounter_code, encounter_description, base_encounter_cost, "
    "payer_coverage, reason_code, reason_description, age_group_name, age_group_description"
)
FACT_ENCOUNTERS = f"SELECT {_FACT_ENCOUNTER_ORDER} FROM ({_FACT_ENCOUNTERS_ALL})"

FACT_ENCOUNTERS_PREVIOUS_ANCHOR = f"""
WITH e AS ({CURRENT_ENCOUNTERS}),
prevs AS (
  SELECT cur.encounter_id, max(past.start_at) AS prev_start
  FROM e cur JOIN e past
    ON cur.patient_id = past.patient_id AND cur.organization_id = past.organization_id
   AND cur.encounter_class = past.encounter_class AND cur.start_at > past.start_at
  GROUP BY cur.encounter_id
)
SELECT e.encounter_id, e.patient_id, e.organization_id, e.encounter_class, e.start_at, e.start_date,
  (epoch(e.start_at) - epoch(p.prev_start)) / 86400.0 AS days_between_encounters,
  CAST(1 AS BIGINT) AS past_encounter_number
FROM e LEFT JOIN prevs p USING (encounter_id)
"""

_DAILY = """
SELECT encounter_class, start_date,
  CAST(sum(CASE WHEN days_between_encounters <= 7 THEN 1 ELSE 0 END) AS BIGINT) AS readmission_encounter_count,
  CAST(count(*) AS BIGINT) AS encounter_count
FROM ({facts}) GROUP BY encounter_class, start_date
"""

READMISSIONS_DAILY = _DAILY.format(facts=_FACT_ENCOUNTERS_ALL)
READMISSIONS_DAILY_PREVIOUS_ANCHOR = _DAILY.format(facts=FACT_ENCOUNTERS_PREVIOUS_ANCHOR)

READMISSIONS_BY_CLASS = f"""
SELECT encounter_class, CAST(sum(readmission_encounter_count) AS BIGINT) AS readmission_encounter_count,
  CAST(sum(encounter_count) AS BIGINT) AS encounter_count
FROM ({READMISSIONS_DAILY}) GROUP BY encounter_class
"""

ENCOUNTERS_BY_MONTH = f"""
SELECT encounter_class, CAST(date_trunc('month', start_date) AS TIMESTAMP) AS encounter_month_timestamp,
  CAST(count(*) AS BIGINT) AS encounter_count, CAST(sum(total_claim_cost) AS DECIMAL(38,9)) AS total_claim_cost,
  CAST(year(date_trunc('month', start_date)) AS BIGINT) AS encounter_year_number,
  CAST(month(date_trunc('month', start_date)) AS BIGINT) AS encounter_month_number,
  strftime(date_trunc('month', start_date), '%b') AS encounter_month_short_name,
  strftime(date_trunc('month', start_date), '%B') AS encounter_month_full_name
FROM ({CURRENT_ENCOUNTERS}) GROUP BY 1, 2, 5, 6, 7, 8
"""

MEDICATIONS_BY_AGE_GROUP = f"""
SELECT medication_code, medication_description, age_group_id, age_group_name, age_group_description, start_date,
  CAST(sum(dispenses) AS DECIMAL(38,9)) AS total_dispenses
FROM ({CURRENT_MEDICATIONS}) GROUP BY 1, 2, 3, 4, 5, 6
"""

DIM_CONDITIONS = f"""
SELECT DISTINCT condition_code, condition_description, condition_description_type FROM ({CURRENT_CONDITIONS})
"""

DIM_MEDICATIONS = f"""
SELECT DISTINCT medication_code, medication_description FROM ({CURRENT_MEDICATIONS})
"""

FACT_CONDITIONS = f"""
SELECT c.encounter_id, c.condition_code, c.patient_id, c.condition_description, c.condition_description_type,
  c.start_date, c.age_group_id, e.encounter_class, c.stop_date, c.ingested_at,
  c.patient_age_at_condition_start_years, c.patient_age_at_condition_stop_years, c.condition_duration_hours,
  c.age_group_name, c.age_group_description
FROM ({CURRENT_CONDITIONS}) c JOIN ({CURRENT_ENCOUNTERS}) e ON c.encounter_id = e.encounter_id
"""

ORPHAN_CONDITIONS = f"""
SELECT c.encounter_id, c.condition_code, c.patient_id,
  c.encounter_id IN (SELECT id FROM raw_encounters WHERE id IS NOT NULL) AS encounter_known
FROM ({CURRENT_CONDITIONS}) c
WHERE c.encounter_id NOT IN (SELECT encounter_id FROM ({CURRENT_ENCOUNTERS}) WHERE encounter_id IS NOT NULL)
   OR c.encounter_id IS NULL
"""

ENCOUNTER_DATE_RANGE = f"""
SELECT min(start_date) AS min_start_date, max(start_date) AS max_start_date FROM ({CURRENT_ENCOUNTERS})
"""

ORGANIZATION_CITIES = f"SELECT DISTINCT city FROM ({CURRENT_ORGANIZATIONS})"

RAW_PATIENT_COUNT = "SELECT CAST(count(*) AS BIGINT) AS patient_rows FROM raw_patients"

_RAW_KEYS = {
    "patients": "id", "organizations": "id", "providers": "id", "encounters": "id",
    "conditions": "encounter, code",
    "medications": "encounter, code, \"start\", \"stop\", base_cost, dispenses",
}

RAW_BATCH_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, ingested_at, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(DISTINCT ({k})) AS BIGINT) AS distinct_keys FROM raw_{e} GROUP BY ingested_at"
    for e, k in _RAW_KEYS.items()
)

BAND_DROPPED_FACTS = "\nUNION ALL\n".join(
    f"""
SELECT '{entity}' AS entity, reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN p.patient_id IS NULL THEN 'unknown_patient'
              WHEN {_age('p.birth_date', 'f.' + start)} IS NULL THEN 'no_age'
              ELSE 'out_of_range' END AS reason
  FROM ({latest}) f LEFT JOIN ({CURRENT_PATIENTS}) p ON f.patient_id = p.patient_id
  WHERE NOT EXISTS (SELECT 1 FROM {_BANDS} WHERE bands.min_age < {_age('p.birth_date', 'f.' + start)}
                    AND {_age('p.birth_date', 'f.' + start)} <= bands.max_age)
) GROUP BY reason
"""
    for entity, latest, start in [
        ("encounters", _LATEST_ENCOUNTERS, "start_at"),
        ("conditions", _LATEST_CONDITIONS, "start_date"),
        ("medications", _LATEST_MEDICATIONS, "start_at"),
    ]
)

_NOT_NULL = {
    "patients": (STAGED_PATIENTS, ["patient_id", "birth_date", "social_security_number", "first_name", "last_name"]),
    "organizations": (STAGED_ORGANIZATIONS, ["organization_id", "name"]),
    "providers": (STAGED_PROVIDERS, ["provider_id", "name"]),
    "encounters": (STAGED_ENCOUNTERS, ["encounter_id"]),
    "conditions": (STAGED_CONDITIONS, ["patient_id", "encounter_id", "condition_code", "start_date"]),
    "medications": (STAGED_MEDICATIONS, ["patient_id", "encounter_id", "medication_code", "start_date"]),
}

CHECK_STAGED_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM ({sql})"
    for t, (sql, cols) in _NOT_NULL.items() for c in cols
)

_VERSION_KEYS = {
    "patients": (STAGED_PATIENTS, "patient_id"),
    "organizations": (STAGED_ORGANIZATIONS, "organization_id"),
    "providers": (STAGED_PROVIDERS, "provider_id"),
    "encounters": (STAGED_ENCOUNTERS, "encounter_id"),
    "conditions": (STAGED_CONDITIONS, "encounter_id, condition_code"),
    "medications": (STAGED_MEDICATIONS, "encounter_id, medication_code, start_at, stop_at, base_cost, dispenses"),
}

CHECK_VERSION_UNIQUENESS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS violating_groups, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) AS violating_rows, count(*) = 0 AS passed FROM ("
    f"SELECT count(*) AS n FROM ({sql}) GROUP BY {keys}, ingested_at HAVING count(*) > 1)"
    for t, (sql, keys) in _VERSION_KEYS.items()
)

_CHECK_DATE = r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
_CHECK_INSTANT = _CHECK_DATE + r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?"

CHECK_DATE_FORMATS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failures, "
    f"count(*) FILTER (WHERE {cond}) = 0 AS passed FROM ({sql})"
    for t, sql, c, shape, exempt in [
        ("patients", STAGED_PATIENTS, "birth_date_string", _CHECK_DATE, False),
        ("patients", STAGED_PATIENTS, "death_date_string", _CHECK_DATE, True),
        ("encounters", STAGED_ENCOUNTERS, "start_at_string", _CHECK_INSTANT, False),
        ("encounters", STAGED_ENCOUNTERS, "stop_at_string", _CHECK_INSTANT, True),
        ("conditions", STAGED_CONDITIONS, "start_date_string", _CHECK_DATE, False),
        ("conditions", STAGED_CONDITIONS, "stop_date_string", _CHECK_DATE, True),
        ("medications", STAGED_MEDICATIONS, "start_at_string", _CHECK_INSTANT, False),
        ("medications", STAGED_MEDICATIONS, "stop_at_string", _CHECK_INSTANT, True),
    ]
    for cond in [f"{c} IS NOT NULL AND NOT regexp_full_match({c}, '{shape}')" + (f" AND {c} <> ''" if exempt else "")]
)

ENCOUNTER_PAIRS = f"""
WITH e AS ({CURRENT_ENCOUNTERS}),
firsts AS (
  SELECT cur.encounter_id, arg_min(past.encounter_id, (past.start_at, past.encounter_id)) AS past_encounter_id
  FROM e cur JOIN e past
    ON cur.patient_id = past.patient_id AND cur.organization_id = past.organization_id
   AND cur.encounter_class = past.encounter_class AND cur.start_at > past.start_at
  GROUP BY cur.encounter_id
)
SELECT e.encounter_id, e.patient_id, e.start_at, e.stop_at, f.past_encounter_id,
  p.start_at AS past_start_at, p.stop_at AS past_stop_at
FROM e LEFT JOIN firsts f USING (encounter_id) LEFT JOIN e p ON p.encounter_id = f.past_encounter_id
ORDER BY e.patient_id DESC NULLS LAST, e.start_at ASC NULLS LAST, e.encounter_id
LIMIT 200
"""

TOP_MEDICATIONS = f"""
SELECT medication_description, CAST(sum(total_dispenses) AS DECIMAL(38,9)) AS total_dispenses
FROM ({MEDICATIONS_BY_AGE_GROUP}) GROUP BY medication_description
ORDER BY total_dispenses DESC NULLS LAST, medication_description
LIMIT 200
"""

DUPLICATE_MEDICATIONS = f"""
SELECT encounter_id, medication_code, start_at, stop_at, ingested_at, count(*) AS row_count
FROM ({STAGED_MEDICATIONS}) GROUP BY ALL HAVING count(*) > 1
"""

ENCOUNTER_MEDICATIONS = f"""
SELECT encounter_id, patient_id, medication_code, medication_description, start_at, stop_at, dispenses, ingested_at
FROM ({STAGED_MEDICATIONS}) WHERE encounter_id = (SELECT min(encounter) FROM raw_medications)
"""

PATIENT_PREVIEW = f"""
SELECT patient_id, first_name, last_name, birth_date, city, ingested_at FROM ({STAGED_PATIENTS})
ORDER BY patient_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, birth_date NULLS LAST,
  city NULLS LAST, ingested_at NULLS LAST
LIMIT 8
"""


def _as_of(sql: str, tables: dict[str, str]) -> str:
    """sql with each named raw table replaced by the given filtered relation."""
    for table, where in tables.items():
        sql = sql.replace(f"FROM {table}\n", f"FROM (SELECT * FROM {table} WHERE {where}) {table}\n")
    return sql


# Incremental refresh from the state at a mark: the facts built from batches
# up to the mark, then the newest later version of each key, enriched with
# patients as they are after all batches, replaces the stored row when it
# has an age band.
REFRESH_MARK = "2026-03-12T02:00:00Z"
_UP_TO_MARK = f"ingested_at <= TIMESTAMPTZ '{REFRESH_MARK}'"


def _refreshed(current_sql: str, fact_table: str, keys: list[str]) -> str:
    history = _as_of(current_sql, {fact_table: _UP_TO_MARK, "raw_patients": _UP_TO_MARK})
    after = "ingested_at > (SELECT coalesce(max(ingested_at), TIMESTAMPTZ '1800-01-01') FROM history)"
    fresh = _as_of(current_sql, {fact_table: after})
    same_key = " AND ".join(f"f.{k} = h.{k}" for k in keys)
    return f"""
WITH history AS ({history}),
fresh AS ({fresh})
SELECT * FROM history h WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE {same_key})
UNION ALL
SELECT * FROM fresh
"""


# Refreshed tables list the columns a reader looks at first, then the others.
_REFRESH_ENCOUNTER_ORDER = (
    "encounter_id, patient_id, start_at, encounter_class, total_claim_cost, "
    "patient_age_at_encounter_start_years, age_group_id, ingested_at, start_date, stop_at, stop_date, "
    "patient_age_at_encounter_stop_years, encounter_duration_hours, encounter_duration_days, organization_id, "
    "provider_id, payer_id, encounter_code, encounter_description, base_encounter_cost, payer_coverage, "
    "reason_code, reason_description, age_group_name, age_group_description"
)
_REFRESH_CONDITION_ORDER = (
    "encounter_id, condition_code, patient_id, condition_description, condition_description_type, start_date, "
    "age_group_id, ingested_at, stop_date, patient_age_at_condition_start_years, "
    "patient_age_at_condition_stop_years, condition_duration_hours, age_group_name, age_group_description"
)
REFRESH_CURRENT_ENCOUNTERS = (
    f"SELECT {_REFRESH_ENCOUNTER_ORDER} FROM ("
    + _refreshed(CURRENT_ENCOUNTERS, "raw_encounters", ["encounter_id"]) + ")"
)
REFRESH_CURRENT_CONDITIONS = (
    f"SELECT {_REFRESH_CONDITION_ORDER} FROM ("
    + _refreshed(CURRENT_CONDITIONS, "raw_conditions", ["encounter_id", "condition_code"]) + ")"
)

ENCOUNTERS_BY_FACILITY_MONTH = f"""
SELECT e.organization_id, o.name AS organization_name, p.speciality, e.encounter_class,
  CAST(date_trunc('month', e.start_date) AS TIMESTAMP) AS encounter_month_timestamp,
  CAST(count(*) AS BIGINT) AS encounter_count, CAST(sum(e.total_claim_cost) AS DECIMAL(38,9)) AS total_claim_cost
FROM ({CURRENT_ENCOUNTERS}) e
LEFT JOIN ({CURRENT_ORGANIZATIONS}) o ON e.organization_id = o.organization_id
LEFT JOIN ({CURRENT_PROVIDERS}) p ON e.provider_id = p.provider_id
GROUP BY 1, 2, 3, 4, 5
"""

DIAGNOSIS_TRENDS = f"""
WITH seen AS (SELECT DISTINCT condition_code, patient_id, CAST(date_trunc('month', start_date) AS DATE) AS month_start FROM ({CURRENT_CONDITIONS})),
monthly AS (
  SELECT condition_code, month_start, count(*) AS patients,
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM seen e WHERE e.condition_code IS NOT DISTINCT FROM s.condition_code
                                 AND e.patient_id = s.patient_id AND e.month_start < s.month_start)) AS new_patients
  FROM seen s GROUP BY ALL)
SELECT m.*, coalesce(b.patients, 0) AS patients_year_before
FROM monthly m LEFT JOIN monthly b
  ON b.condition_code IS NOT DISTINCT FROM m.condition_code AND b.month_start = m.month_start - INTERVAL 12 MONTH
"""

CONDITION_PREVALENCE = f"""
WITH living AS (SELECT patient_id, state, city FROM ({CURRENT_PATIENTS}) WHERE death_date IS NULL),
areas AS (
  SELECT patient_id, 'country' AS level, NULL AS state, NULL AS city FROM living
  UNION ALL SELECT patient_id, 'state', state, NULL FROM living
  UNION ALL SELECT patient_id, 'community', state, city FROM living),
sizes AS (SELECT level, state, city, count(*) AS population FROM areas GROUP BY ALL),
ill AS (
  SELECT level, state, city, condition_code, count(DISTINCT patient_id) AS patients
  FROM areas JOIN ({CURRENT_CONDITIONS}) USING (patient_id) WHERE stop_date IS NULL GROUP BY ALL)
SELECT ill.*, population, patients / population AS prevalence
FROM ill JOIN sizes ON ill.level = sizes.level AND ill.state IS NOT DISTINCT FROM sizes.state AND ill.city IS NOT DISTINCT FROM sizes.city
"""

"""DuckDB spellings of the parsing rules, for reference SQL used in tests.

Each function returns SQL text for one expression; the clean-table CTEs at the
bottom restate the three clean datasets so reference queries can build on them.
"""

from __future__ import annotations


def p_int(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def p_amount(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


def p_money(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(38,6)) END)"


def p_date(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def initcap(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1:1]) || w[2:]), ' ') END)"
    )


def money_sum(x: str) -> str:
    """Exact sum of a DOUBLE amount, as DOUBLE."""
    return f"CAST(sum(CAST({x} AS DECIMAL(18,6))) AS DOUBLE)"


AS_OF = "DATE '2025-07-01'"

PATIENTS_CLEAN = f"""
SELECT patient_id, {initcap("trim(first_name, ' ')")} AS first_name, {initcap("trim(last_name, ' ')")} AS last_name,
       {p_int('age')} AS age, gender, city, state, received_at, source_file,
       100.0::DOUBLE AS data_quality_score, {AS_OF} AS processed_date
FROM patients p
WHERE patient_id IS NOT NULL AND length(patient_id) > 0
  AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND {p_int('age')} BETWEEN 0 AND 120
  AND NOT EXISTS (SELECT 1 FROM exclusions e WHERE e.patient_id = p.patient_id)
"""

CLAIMS_CLEAN = f"""
SELECT claim_id, patient_id, {p_amount('claim_amount')} AS claim_amount, {p_date('claim_date')} AS claim_date,
       upper(trim(claim_status, ' ')) AS claim_status, received_at, source_file,
       CAST({AS_OF} - {p_date('claim_date')} AS INTEGER) AS days_since_claim
FROM claims
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL
  AND {p_amount('claim_amount')} > 0 AND {p_amount('claim_amount')} < 1000000
"""

PROCEDURES_CLEAN = f"""
SELECT procedure_id, patient_id, procedure_code, {initcap("trim(procedure_name, ' ')")} AS procedure_name,
       {p_date('procedure_date')} AS procedure_date, received_at, source_file
FROM procedures
WHERE procedure_id IS NOT NULL AND patient_id IS NOT NULL AND procedure_code IS NOT NULL
"""

CLAIMS_ENRICHED = """
SELECT c.*, p.age, p.gender, p.city, p.state,
       coalesce(d.n, 0)::BIGINT AS related_procedures,
       CASE WHEN p.age < 18 THEN 'PEDIATRIC' WHEN p.age < 65 THEN 'ADULT' ELSE 'SENIOR' END AS age_group,
       c.claim_amount / 1000 + coalesce(d.n, 0) AS claim_complexity
FROM cc c
JOIN pc p ON c.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, procedure_date, count(*) AS n FROM rc GROUP BY ALL) d
  ON d.patient_id = c.patient_id AND d.procedure_date = c.claim_date
"""

PATIENT_SUMMARY = f"""
SELECT p.*,
  coalesce(c.n, 0)::BIGINT AS total_claims,
  coalesce(c.total, 0.0) AS total_claim_amount,
  coalesce(c.total / c.n, 0.0) AS avg_claim_amount,
  c.last_claim_date, c.first_claim_date,
  coalesce(r.n, 0)::BIGINT AS total_procedures,
  r.procedure_codes, r.last_procedure_date,
  CASE WHEN coalesce(c.total, 0.0) > 50000 THEN 'HIGH' WHEN coalesce(c.total, 0.0) > 10000 THEN 'MEDIUM' ELSE 'LOW' END
    AS patient_risk_score,
  coalesce(c.total, 0.0) + coalesce(r.n, 0) * 500.0 AS patient_lifetime_value
FROM pc p
LEFT JOIN (SELECT patient_id, count(*) AS n, {money_sum('claim_amount')} AS total,
                  max(claim_date) AS last_claim_date, min(claim_date) AS first_claim_date
           FROM cc GROUP BY patient_id) c ON c.patient_id = p.patient_id
LEFT JOIN (SELECT patient_id, count(*) AS n, list_sort(list_distinct(list(procedure_code))) AS procedure_codes,
                  max(procedure_date) AS last_procedure_date
           FROM rc GROUP BY patient_id) r ON r.patient_id = p.patient_id
"""


def with_clean(body: str, summary: bool = False, enriched: bool = False) -> str:
    """Prefix ``body`` with CTEs pc, cc, rc (the clean tables), optionally ps and ce."""
    ctes = [f"pc AS ({PATIENTS_CLEAN})", f"cc AS ({CLAIMS_CLEAN})", f"rc AS ({PROCEDURES_CLEAN})"]
    if summary:
        ctes.append(f"ps AS ({PATIENT_SUMMARY})")
    if enriched:
        ctes.append(f"ce AS ({CLAIMS_ENRICHED})")
    return "WITH " + ",\n".join(ctes) + "\n" + body

"""DuckDB reference queries that tests use to verify each report's output."""

from claimlake.functions.duckdb_sql import (
    CLAIM_COUNT,
    TOTAL_CLAIM_AMOUNT,
    FRAUD_KPIS,
    FRAUD_PCT,
    HEADLINE_KPIS,
    JOIN_POLICYHOLDERS,
    JOIN_INCIDENTS,
    JOIN_POLICIES,
    JOIN_VEHICLES,
    AVG_CLAIM_AMOUNT,
    INCIDENT_MONTH,
    mean,
    quotient,
)
from claimlake.reports.listings import DETAIL_COLUMNS

PORTFOLIO_KPIS = f"SELECT {HEADLINE_KPIS} FROM fact_claims"

CLAIMS_BY_SEVERITY = f"""
    SELECT incident_severity, {CLAIM_COUNT} AS claim_count, {AVG_CLAIM_AMOUNT} AS avg_claim_amount,
        {TOTAL_CLAIM_AMOUNT} AS total_claim_amount
    FROM fact_claims {JOIN_INCIDENTS} GROUP BY ALL"""

FRAUD_BY_POLICY_STATE = f"""
    SELECT policy_state, {FRAUD_KPIS} FROM fact_claims {JOIN_POLICIES} GROUP BY ALL"""

STATES_ABOVE_OVERALL_FRAUD = f"""
    SELECT * RENAME (fraud_rate_pct AS state_fraud_rate_pct),
        {quotient("100 * sum(fraud_claims) OVER ()", "sum(total_claims) OVER ()", 5)}
            AS overall_fraud_rate_pct
    FROM ({FRAUD_BY_POLICY_STATE})
    QUALIFY fraud_claims * sum(total_claims) OVER () > total_claims * sum(fraud_claims) OVER ()"""

COVERAGE_TIER_SUMMARY = f"""
    SELECT policy_csl, {CLAIM_COUNT} AS policy_count,
        {mean("policy_annual_premium", 10)} AS avg_annual_premium, {AVG_CLAIM_AMOUNT} AS avg_claim_amount
    FROM fact_claims {JOIN_POLICIES} GROUP BY ALL HAVING policy_count > 50"""

COSTLIEST_VEHICLE_MODELS = f"""
    SELECT auto_make, auto_model, {CLAIM_COUNT} AS claim_count, {AVG_CLAIM_AMOUNT} AS avg_claim_amount
    FROM fact_claims {JOIN_VEHICLES} GROUP BY ALL HAVING claim_count >= 5
    ORDER BY avg_claim_amount DESC, auto_make, auto_model LIMIT 10"""

CLAIM_TIER_DISTRIBUTION = f"""
    SELECT claim_tier, {CLAIM_COUNT} AS claim_count, {AVG_CLAIM_AMOUNT} AS avg_amount_in_tier,
        {quotient(f"100 * {CLAIM_COUNT}", "SELECT count(*) FROM fact_claims", 5)} AS pct_of_all_claims
    FROM fact_claims
    ASOF JOIN (VALUES ('Low', -10000000000), ('Medium', 5000), ('High', 30000))
        tiers(claim_tier, starts_at) ON total_claim_amount >= starts_at
    GROUP BY claim_tier"""

_PER_MONTH = f"FROM fact_claims {JOIN_INCIDENTS} GROUP BY claim_month"

MONTHLY_CLAIM_TREND = f"""
    SELECT {INCIDENT_MONTH} AS claim_month, {CLAIM_COUNT} AS claim_count, {TOTAL_CLAIM_AMOUNT} AS total_claim_amount,
        {FRAUD_PCT} AS fraud_rate_pct
    {_PER_MONTH}"""

MONTHLY_VOLUME_CHANGE = f"""
    WITH trend AS ({MONTHLY_CLAIM_TREND})
    SELECT this.claim_month, this.claim_count, this.total_claim_amount AS total_amount,
        earlier.claim_count AS prior_month_count,
        {quotient("100 * (this.claim_count - earlier.claim_count)", "earlier.claim_count", 18)}
            AS mom_volume_change_pct
    FROM trend this ASOF LEFT JOIN trend earlier ON this.claim_month > earlier.claim_month"""

MONTHLY_MOVING_AVERAGE = f"""
    SELECT claim_month, claim_count,
        {quotient("sum(claim_count) OVER recent", "count(*) OVER recent", 18)} AS moving_avg_3mo
    FROM ({MONTHLY_CLAIM_TREND}) WINDOW recent AS (ORDER BY claim_month ROWS 2 PRECEDING)"""

MONTHLY_INCIDENTS_IN_STATE = f"""
    SELECT {INCIDENT_MONTH} AS incident_month, incident_state, count(*) AS incident_count
    FROM fact_incidents WHERE incident_state = 'OH' AND year(incident_date) >= 2015 GROUP BY ALL"""

CLAIM_DETAILS = f"""
    SELECT claim_id, {", ".join(DETAIL_COLUMNS)}
    FROM fact_claims {JOIN_INCIDENTS} {JOIN_POLICYHOLDERS} {JOIN_VEHICLES}"""

CLAIMS_IN_INCIDENT_STATE = f"""
    SELECT claim_id, customer_id, policy_number, incident_date, total_claim_amount
    FROM fact_claims {JOIN_INCIDENTS} {JOIN_POLICYHOLDERS} WHERE incident_state = 'OH'"""

INCIDENTS_WITHOUT_CLAIMS = """
    SELECT incident_id, policy_number
    FROM fact_incidents ANTI JOIN fact_claims USING (incident_id)"""

POLICIES_WITH_FRAUD = """
    SELECT * FROM dim_policies
    SEMI JOIN (FROM fact_claims WHERE fraud_reported) USING (policy_number)"""

ABOVE_OCCUPATION_AVERAGE = f"""
    SELECT claim_id, customer_id, insured_occupation, total_claim_amount,
        {quotient("100 * sum(total_claim_amount) OVER peers", "100 * count(*) OVER peers", 12)}
            AS avg_amount_in_occupation
    FROM fact_claims {JOIN_POLICYHOLDERS} WINDOW peers AS (PARTITION BY insured_occupation)
    QUALIFY total_claim_amount > avg_amount_in_occupation"""

CLAIMS_ABOVE_MEDIAN = """
    SELECT claim_id, policy_number, total_claim_amount,
        (SELECT median((100 * total_claim_amount)::BIGINT) / 100 FROM fact_claims) AS median_amount
    FROM fact_claims WHERE total_claim_amount > median_amount"""

RANK_CLAIMS_IN_STATE = f"""
    SELECT incident_state, claim_id, total_claim_amount, rank() OVER largest_first AS rank_in_state
    FROM fact_claims {JOIN_INCIDENTS}
    WINDOW largest_first AS (PARTITION BY incident_state ORDER BY total_claim_amount DESC)"""

RUNNING_CLAIM_TOTAL = f"""
    SELECT incident_date, claim_id, total_claim_amount,
        (sum(total_claim_amount) OVER so_far)::DECIMAL(22, 2) AS running_total_claim_amount
    FROM fact_claims {JOIN_INCIDENTS} WINDOW so_far AS (ORDER BY incident_date, claim_id)"""

PREMIUM_QUARTILES = """
    SELECT policy_number, policy_annual_premium,
        (ntile(4) OVER cheapest_first)::INTEGER AS premium_quartile
    FROM dim_policies WINDOW cheapest_first AS (ORDER BY policy_annual_premium, policy_number)"""

STATE_FRAUD_RATE = (
    f"FROM ({FRAUD_BY_POLICY_STATE}) WHERE policy_state IN ('OH', 'KY', 'ZZ')"
)

KPI_SNAPSHOT = f"""
    SELECT start_date, end_date, {HEADLINE_KPIS}
    FROM (VALUES
        (DATE '2015-01-01', DATE '2015-03-31'),
        (DATE '2014-02-01', DATE '2014-02-28'),
        (DATE '2016-02-29', DATE '2016-02-29')) periods(start_date, end_date)
    LEFT JOIN (FROM fact_claims {JOIN_INCIDENTS}) ON incident_date BETWEEN start_date AND end_date
    GROUP BY ALL"""

"""DuckDB reference queries that give the expected result of each dashboard dataset in tests."""

from claimlake.functions.duckdb_sql import (
    APPROVAL_PCT,
    APPROVAL_RATING,
    APPROVED_COUNT,
    CLAIM_COUNT,
    TOTAL_CLAIM_AMOUNT,
    COST_RATING,
    FRAUD_KPIS,
    FRAUD_PCT,
    FRAUD_RATING,
    FRAUD_COUNT,
    HEADLINE_KPIS,
    JOIN_POLICYHOLDERS,
    JOIN_INCIDENTS,
    JOIN_POLICIES,
    JOIN_VEHICLES,
    AVG_CLAIM_AMOUNT,
    INCIDENT_MONTH,
    WORST_RATING,
    mean,
    quotient,
    total,
)
from claimlake.functions.ratings import PALETTE
from claimlake.reports.duckdb_sql import PREMIUM_QUARTILES
from claimlake.reports.listings import DETAIL_COLUMNS

_CARD_RATES = f"""
    coalesce({FRAUD_PCT}, 0.00) AS fraud_rate_pct,
    coalesce({APPROVAL_PCT}, 0.00) AS approval_rate_pct"""

SLICED_KPIS = f"""
    SELECT {CLAIM_COUNT} AS total_claims, {AVG_CLAIM_AMOUNT} AS avg_claim_amount, {_CARD_RATES}
    FROM fact_claims {JOIN_INCIDENTS} {JOIN_POLICIES}
    WHERE incident_severity IN ('Heavy', 'Write-Off') AND policy_csl IN ('250/500', '750/1500')"""

BASE_MEASURES = f"""
    WITH claims AS (FROM fact_claims {JOIN_INCIDENTS})
    FROM (
        SELECT incident_state, {CLAIM_COUNT} AS total_claims, {TOTAL_CLAIM_AMOUNT} AS total_claim_amount,
            {AVG_CLAIM_AMOUNT} AS avg_claim_amount, {FRAUD_COUNT} AS fraud_claims,
            {APPROVED_COUNT} AS approved_claims,
            count(*) FILTER (claim_status = 'Denied') AS denied_claims
        FROM claims GROUP BY ALL
    ) JOIN (
        SELECT incident_state, count(*) AS total_policies,
            {mean("policy_annual_premium", 10)} AS avg_annual_premium
        FROM (SELECT DISTINCT incident_state, policy_number FROM claims) LEFT {JOIN_POLICIES}
        GROUP BY ALL
    ) USING (incident_state)"""

CLAIM_COMPONENT_TOTALS = f"""
    SELECT incident_type, {total("injury_claim")} AS total_injury_claim,
        {total("property_claim")} AS total_property_claim,
        {total("vehicle_claim")} AS total_vehicle_claim, {TOTAL_CLAIM_AMOUNT} AS total_claim_amount
    FROM fact_claims {JOIN_INCIDENTS} GROUP BY ALL"""

RATE_MEASURES = f"""
    SELECT incident_type, incident_severity, {CLAIM_COUNT} AS total_claims, {_CARD_RATES},
        coalesce({quotient(f"100 * ({CLAIM_COUNT} - {APPROVED_COUNT})", CLAIM_COUNT, 5)}, 100.00)
            AS denial_rate_pct,
        {mean("if(claim_status = 'Approved', total_claim_amount, NULL)")} AS avg_approved_claim
    FROM (
        SELECT incident_type,
            unnest((SELECT list(DISTINCT incident_severity) FROM fact_incidents))
                AS incident_severity
        FROM (SELECT DISTINCT incident_type FROM fact_incidents)
    ) LEFT JOIN (FROM fact_claims {JOIN_INCIDENTS}) USING (incident_type, incident_severity)
    GROUP BY ALL"""

KPI_RAG_STATUS = f"""
    SELECT *, MAP {PALETTE}[status] AS colour
    FROM (
        SELECT incident_severity,
            unnest(['fraud_rate_pct', 'approval_rate_pct', 'avg_claim_amount']) AS kpi,
            unnest([{FRAUD_PCT}, {APPROVAL_PCT}, {AVG_CLAIM_AMOUNT}]) AS kpi_value,
            unnest([{FRAUD_RATING}, {APPROVAL_RATING}, {COST_RATING}]) AS status
        FROM fact_claims {JOIN_INCIDENTS} GROUP BY incident_severity
    )"""

OVERALL_RAG_STATUS = f"""
    SELECT scope, scope_value, {FRAUD_RATING} AS fraud_status, {APPROVAL_RATING} AS approval_status,
        {COST_RATING} AS amount_status, {WORST_RATING} AS overall_status
    FROM (
        SELECT 'book' AS scope, 'all' AS scope_value, * FROM fact_claims
        UNION ALL BY NAME
        SELECT 'incident_state' AS scope, incident_state AS scope_value, *
        FROM fact_claims {JOIN_INCIDENTS}
    ) GROUP BY scope, scope_value"""

APPROVAL_BY_SEVERITY = f"""
    SELECT incident_severity, {CLAIM_COUNT} AS total_claims, {APPROVED_COUNT} AS approved_claims,
        {APPROVAL_PCT} AS approval_rate_pct, {APPROVAL_RATING} AS approval_status,
        {APPROVED_COUNT} / {CLAIM_COUNT} = max({APPROVED_COUNT} / {CLAIM_COUNT}) OVER () AS is_best,
        {APPROVED_COUNT} / {CLAIM_COUNT} = min({APPROVED_COUNT} / {CLAIM_COUNT}) OVER () AS is_worst
    FROM fact_claims {JOIN_INCIDENTS} GROUP BY incident_severity"""

REGIONAL_FRAUD = " UNION ALL ".join(
    f"""
    SELECT '{region_col}' AS region_kind, {region_col} AS region, {FRAUD_KPIS},
        {FRAUD_RATING} AS fraud_status
    FROM fact_claims {join_clause} GROUP BY region"""
    for region_col, join_clause in (
        ("incident_state", JOIN_INCIDENTS),
        ("policy_state", JOIN_POLICIES),
    )
)

SELECTED_REGION_KPIS = f"""
    SELECT {CLAIM_COUNT} AS total_claims, {FRAUD_COUNT} AS fraud_claims,
        coalesce({FRAUD_PCT}, 0.00) AS fraud_rate_pct
    FROM fact_claims {JOIN_INCIDENTS} WHERE incident_state IN ('OH', 'GA', 'NV')"""

RANK_REGIONS_BY_FRAUD = f"""
    SELECT incident_state, {CLAIM_COUNT} AS total_claims, {FRAUD_PCT} AS fraud_rate_pct,
        (rank() OVER (ORDER BY {FRAUD_COUNT} / {CLAIM_COUNT} DESC))::INTEGER AS fraud_rank,
        {FRAUD_COUNT} / {CLAIM_COUNT} = max({FRAUD_COUNT} / {CLAIM_COUNT}) OVER () AS is_highest,
        {FRAUD_COUNT} / {CLAIM_COUNT} = min({FRAUD_COUNT} / {CLAIM_COUNT}) OVER () AS is_lowest
    FROM fact_claims {JOIN_INCIDENTS} GROUP BY incident_state"""

FRAUD_BY_OCCUPATION = f"""
    SELECT insured_occupation, {FRAUD_KPIS} FROM fact_claims {JOIN_POLICYHOLDERS} GROUP BY ALL"""


def _fraud_rate_diff(baseline_frauds: str, baseline_claims: str) -> str:
    numerator = (
        f"100 * (fraud_claims * {baseline_claims} - {baseline_frauds} * total_claims)"
    )
    return quotient(numerator, f"total_claims * {baseline_claims}", 5)


FRAUD_BY_CUSTOMER_SEGMENT = f"""
    WITH claims AS (FROM fact_claims {JOIN_POLICYHOLDERS})
    SELECT *,
        {_fraud_rate_diff(f"(SELECT {FRAUD_COUNT} FROM claims)", f"(SELECT {CLAIM_COUNT} FROM claims)")} AS gap_pp
    FROM (
        SELECT attribute, segment, {FRAUD_KPIS},
            {total("if(fraud_reported, total_claim_amount, 0)")} AS fraud_amount
        FROM claims UNPIVOT (segment FOR attribute IN (insured_sex, insured_education_level,
            insured_occupation, insured_hobbies, insured_relationship))
        GROUP BY ALL
    )"""

TOP_FRAUD_CLAIMS = f"""
    SELECT claim_id, policy_number, total_claim_amount, claim_status, incident_date, incident_state,
        incident_severity
    FROM fact_claims LEFT {JOIN_INCIDENTS} WHERE fraud_reported
    ORDER BY total_claim_amount DESC, claim_id LIMIT 20"""

DRILL_THROUGH = f"""
    SELECT claim_id, vehicle_id, {", ".join(DETAIL_COLUMNS)}
    FROM fact_claims {JOIN_INCIDENTS} {JOIN_POLICYHOLDERS} {JOIN_VEHICLES}
    WHERE incident_state = 'OH' AND policy_csl = '250/500'"""

CLAIMS_BY_POLICY_TYPE = f"""
    SELECT policy_csl, {CLAIM_COUNT} AS total_claims FROM fact_claims {JOIN_POLICIES} GROUP BY ALL"""

_CALENDAR_CTES = f"""
    claims AS (SELECT *, {INCIDENT_MONTH} AS claim_month FROM fact_claims {JOIN_INCIDENTS}),
    calendar AS (
        SELECT unnest(generate_series(min(claim_month), max(claim_month), INTERVAL 1 MONTH))::DATE
            AS claim_month
        FROM claims
    )"""
_FRAUD_RATE_DIFF = _fraud_rate_diff(
    "lag(fraud_claims) OVER months", "lag(total_claims) OVER months"
)

MONTHLY_TIMELINE = f"""
    WITH {_CALENDAR_CTES}
    SELECT claim_month, total_claims, lag(total_claims) OVER months AS prior_month_claims,
        {quotient("100 * (total_claims - prior_month_claims)", "prior_month_claims", 18)}
            AS mom_change_pct,
        {quotient("sum(total_claims) OVER recent", "count(*) OVER recent", 18)} AS moving_avg_3mo,
        (sum(total_claims) OVER this_year)::BIGINT AS ytd_claims,
        coalesce(fraud_rate_pct, 0.00) AS fraud_rate_pct, {_FRAUD_RATE_DIFF} AS change_pp
    FROM (
        SELECT claim_month, {FRAUD_KPIS}
        FROM calendar LEFT JOIN claims USING (claim_month) GROUP BY ALL
    )
    WINDOW months AS (ORDER BY claim_month), recent AS (ORDER BY claim_month ROWS 2 PRECEDING),
        this_year AS (PARTITION BY year(claim_month) ORDER BY claim_month)"""

CALENDAR_VOLUME_CHANGE = f"""
    SELECT claim_month, total_claims, prior_month_claims, mom_change_pct
    FROM ({MONTHLY_TIMELINE})"""

FRAUD_RATE_CHANGE = f"""
    SELECT claim_month, total_claims, fraud_rate_pct, change_pp FROM ({MONTHLY_TIMELINE})"""

CALENDAR_MOVING_AVERAGE = f"""
    SELECT claim_month, total_claims, moving_avg_3mo FROM ({MONTHLY_TIMELINE})"""

YTD_CLAIMS = f"SELECT claim_month, total_claims, ytd_claims FROM ({MONTHLY_TIMELINE})"

MONTHLY_STATE_FRAUD_TREND = f"""
    WITH {_CALENDAR_CTES},
    grid AS (
        SELECT unnest((SELECT list(DISTINCT incident_state) FROM claims)) AS incident_state, *
        FROM calendar
    )
    SELECT incident_state, claim_month, total_claims, fraud_claims,
        coalesce(fraud_rate_pct, 0.00) AS fraud_rate_pct,
        (sum(total_claims) OVER this_year)::BIGINT AS ytd_claims, {_FRAUD_RATE_DIFF} AS change_pp,
        if(total_claims = 0, NULL, rank() OVER worst_first)::INTEGER AS fraud_rank,
        if(total_claims = 0, NULL, rating) AS fraud_status
    FROM (
        SELECT incident_state, claim_month, {FRAUD_KPIS}, {FRAUD_RATING} AS rating
        FROM grid LEFT JOIN claims USING (incident_state, claim_month) GROUP BY ALL
    )
    WINDOW months AS (PARTITION BY incident_state ORDER BY claim_month),
        this_year AS (PARTITION BY incident_state, year(claim_month) ORDER BY claim_month),
        worst_first AS (
            PARTITION BY claim_month ORDER BY fraud_claims / nullif(total_claims, 0) DESC NULLS LAST
        )"""

CLAIMS_BY_AGE_BAND = f"""
    SELECT age_band, {CLAIM_COUNT} AS claim_count,
        {quotient(f"100 * {CLAIM_COUNT}", f"sum({CLAIM_COUNT}) OVER ()", 5)} AS pct_of_claims
    FROM fact_claims {JOIN_POLICYHOLDERS}
    ASOF JOIN (VALUES ('under 25', -32768), ('25-34', 25), ('35-44', 35), ('45-54', 45),
        ('55-64', 55), ('65+', 65)) bands(age_band, starts_at) ON age >= starts_at
    GROUP BY age_band"""

CLAIM_AMOUNT_PERCENTILES = """
    SELECT unnest([25, 50, 75]) AS percentile,
        unnest(quantile_cont((100 * total_claim_amount)::BIGINT, [0.25, 0.5, 0.75])) / 100
            AS claim_amount
    FROM fact_claims"""

UNDERWRITING_EXPOSURE = f"""
    WITH policies AS (
        FROM ({PREMIUM_QUARTILES})
        JOIN (SELECT policy_number, policy_csl FROM dim_policies) USING (policy_number)
    )
    FROM (
        SELECT policy_csl, premium_quartile, count(*) AS total_policies,
            count(*) FILTER (policy_number IN (SELECT policy_number FROM fact_claims))
                AS policies_with_claims,
            {total("policy_annual_premium")} AS total_premium
        FROM policies GROUP BY policy_csl, premium_quartile
    ) JOIN (
        SELECT policy_csl, premium_quartile, {CLAIM_COUNT} AS total_claims, {TOTAL_CLAIM_AMOUNT} AS total_claim_amount,
            {total("if(claim_status = 'Approved', total_claim_amount, 0)")} AS approved_amount,
            coalesce({APPROVAL_PCT}, 0.00) AS approval_rate_pct
        FROM policies LEFT JOIN fact_claims USING (policy_number) GROUP BY ALL
    ) USING (policy_csl, premium_quartile)"""

KPI_CUBE = f"""
    SELECT
        grouping(claim_month, incident_state, incident_severity, policy_csl)::INTEGER AS rolled_up,
        claim_month, incident_state, incident_severity, policy_csl,
        count(DISTINCT policy_number) AS total_policies, {TOTAL_CLAIM_AMOUNT} AS total_claim_amount, {HEADLINE_KPIS}
    FROM (SELECT *, {INCIDENT_MONTH} AS claim_month FROM fact_claims {JOIN_INCIDENTS} {JOIN_POLICIES})
    GROUP BY CUBE (claim_month, incident_state, incident_severity, policy_csl)
    HAVING total_claims > 0"""

_POLICY_CARDS = f"""
    count(DISTINCT policy_number) AS total_policies,
    {mean("policy_annual_premium", 10)} AS avg_annual_premium"""

PORTFOLIO_POLICY_CARDS = f"""
    SELECT 'book' AS scope, 'all' AS scope_value, {_POLICY_CARDS} FROM dim_policies
    UNION ALL
    SELECT 'policy_csl', policy_csl, {_POLICY_CARDS} FROM dim_policies GROUP BY policy_csl"""

SELECTION_KPIS = f"""
    SELECT dataset, label, {CLAIM_COUNT} AS total_claims, {TOTAL_CLAIM_AMOUNT} AS total_claim_amount,
        {AVG_CLAIM_AMOUNT} AS avg_claim_amount,
        median(total_claim_amount::DECIMAL(14, 4)) AS median_claim_amount,
        {FRAUD_PCT} AS fraud_rate_pct, {APPROVAL_PCT} AS approval_rate_pct,
        {WORST_RATING} AS overall_status
    FROM (
        SELECT claim_id, total_claim_amount, fraud_reported, claim_status, 'all' AS cards,
            strftime(incident_date, '%Y-%m') AS claim_month,
            incident_state, incident_severity, policy_csl,
            CASE WHEN total_claim_amount < 5000 THEN 'Low'
                WHEN total_claim_amount < 30000 THEN 'Medium' ELSE 'High' END AS claim_tier
        FROM fact_claims {JOIN_INCIDENTS}
        JOIN (
            SELECT policy_number, arg_min(policy_csl, policy_id) AS policy_csl
            FROM dim_policies GROUP BY ALL
        ) USING (policy_number)
        WHERE incident_date BETWEEN '2015-01-01' AND '2016-06-30'
            AND incident_state IN ('OH', 'GA', 'CO')
            AND incident_severity IN ('Light', 'Heavy', 'Write-Off')
            AND policy_csl IN ('150/300', '250/500')
    ) UNPIVOT (
        label FOR dataset
        IN (cards, claim_month, incident_state, incident_severity, policy_csl, claim_tier)
    ) GROUP BY dataset, label"""

STATES_BY_QUARTILES = f"""
    WITH states AS (
        FROM (
            SELECT incident_state, {FRAUD_PCT}::DECIMAL(12, 2) AS fraud_rate_pct,
                {APPROVAL_PCT}::DECIMAL(12, 2) AS approval_rate_pct, {AVG_CLAIM_AMOUNT} AS avg_claim_amount
            FROM fact_claims {JOIN_INCIDENTS} GROUP BY ALL
        ) UNPIVOT (kpi_value FOR kpi IN (fraud_rate_pct, approval_rate_pct, avg_claim_amount))
    ), quartiles AS (
        SELECT kpi, quantile_cont(kpi_value::DECIMAL(14, 4), 0.25) AS lower_threshold,
            quantile_cont(kpi_value::DECIMAL(14, 4), 0.75) AS upper_threshold
        FROM (
            SELECT kpi, kpi_value FROM states WHERE kpi <> 'avg_claim_amount'
            UNION ALL SELECT 'avg_claim_amount', total_claim_amount FROM fact_claims
        ) GROUP BY ALL
    )
    SELECT *, CASE
        WHEN kpi = 'approval_rate_pct' THEN if(kpi_value >= upper_threshold, 'Green',
            if(kpi_value < lower_threshold, 'Red', 'Amber'))
        WHEN kpi_value < lower_threshold THEN 'Green'
        WHEN kpi_value > upper_threshold THEN 'Red'
        ELSE 'Amber' END AS status
    FROM states JOIN quartiles USING (kpi)"""

"""DuckDB reference queries for linked policies and inconsistent claims, used by the tests."""

from claimlake.functions.duckdb_sql import CLAIM_COUNT, FRAUD_COUNT

# Labels each policy in ``carried(policy_number, detail)`` with the lowest reachable policy number.
# Each iteration propagates the minimum label across shared attributes and policies, to convergence.
_CONNECTED_COMPONENTS_CTES = """
    passes(policy_number, detail, label) AS (
        SELECT policy_number, detail, policy_number FROM carried
        UNION ALL
        SELECT policy_number, detail, next_label
        FROM (
            SELECT *, min(passed_on) OVER (PARTITION BY policy_number) AS next_label
            FROM (
                SELECT *,
                    if(detail IS NULL, label, min(label) OVER (PARTITION BY detail)) AS passed_on
                FROM passes
            )
        )
        QUALIFY bool_or(next_label < label) OVER ()
    ), labelled AS (SELECT policy_number, min(label) AS label FROM passes GROUP BY ALL)"""

CUSTOMER_IDENTITIES = f"""
    WITH RECURSIVE carried AS (
        SELECT policy_number, age || '/' || insured_zip AS detail
        FROM dim_policies LEFT JOIN dim_customers USING (customer_id)
        UNION
        SELECT policy_number, age || '/' || insured_zip
        FROM staging_insurance WHERE policy_number IS NOT NULL
    ), {_CONNECTED_COMPONENTS_CTES}
    SELECT policy_number, label AS holder_id, count(*) OVER (PARTITION BY label) AS holder_policies
    FROM labelled"""

LINKED_POLICY_GROUPS = f"""
    WITH RECURSIVE carried AS (
        SELECT DISTINCT policy_number,
            dense_rank() OVER (ORDER BY incident_state, incident_city, incident_location) AS detail
        FROM fact_incidents
    ), {_CONNECTED_COMPONENTS_CTES}
    SELECT * RENAME (label AS group_id)
    FROM labelled JOIN (
        SELECT label, count(DISTINCT policy_number) AS group_policies, {CLAIM_COUNT} AS group_claims,
            {FRAUD_COUNT} AS group_fraud_claims
        FROM labelled LEFT JOIN fact_claims USING (policy_number) GROUP BY ALL
    ) USING (label)
    WHERE group_policies > 1"""

INCONSISTENT_CLAIMS = """
    SELECT claim_id, reason, policy_number, incident_id, total_claim_amount, fraud_reported,
        claim_status, first_claim_id
    FROM fact_claims JOIN (
        SELECT claim_id, 'entered_twice' AS reason, min(claim_id) OVER (
            PARTITION BY incident_id, policy_number, total_claim_amount, injury_claim,
                property_claim, vehicle_claim
        ) AS first_claim_id
        FROM fact_claims QUALIFY first_claim_id < claim_id
        UNION ALL
        SELECT claim_id, 'other_policy', NULL
        FROM fact_claims c JOIN fact_incidents i USING (incident_id)
        WHERE c.policy_number <> i.policy_number
        UNION ALL
        SELECT claim_id, 'before_cover', NULL
        FROM fact_claims c JOIN fact_incidents USING (incident_id)
        WHERE incident_date < (
            SELECT min(policy_bind_date) FROM dim_policies p WHERE p.policy_number = c.policy_number
        )
    ) USING (claim_id)"""

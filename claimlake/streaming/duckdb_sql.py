"""DuckDB reference queries used in tests to verify the final output of the streaming jobs."""

from claimlake.functions.duckdb_sql import FRAUD_KPIS, JOIN_INCIDENTS, INCIDENT_MONTH
from claimlake.intake.duckdb_sql import LOADED_FEED, QUALITY_COUNTS

STREAMED_LOAD = f"""
    SELECT customer_id, policy_id, vehicle_id, incident_id, claim_id, policy_number, insured_zip,
        auto_make, incident_date, total_claim_amount, claim_status
    FROM {LOADED_FEED}"""

DELIVERY_QUALITY = f"""
    SELECT source_file, count(*) AS row_count, {QUALITY_COUNTS} FROM claims_feed GROUP BY ALL"""

RED_FRAUD_REGIONS = f"""
    SELECT incident_state, {INCIDENT_MONTH} AS claim_month, {FRAUD_KPIS}
    FROM fact_claims {JOIN_INCIDENTS} GROUP BY ALL HAVING 100 * fraud_claims > 30 * total_claims"""

UNCLAIMED_INCIDENTS = """
    SELECT incident_id, policy_number, incident_date, deadline
    FROM (SELECT *, created_at + INTERVAL 720 HOURS AS deadline FROM fact_incidents) i
    ANTI JOIN fact_claims c
        ON c.incident_id = i.incident_id AND c.created_at BETWEEN i.created_at AND deadline"""

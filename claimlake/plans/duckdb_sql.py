"""DuckDB reference queries used to test the output of each load, update and export."""

from claimlake.functions.duckdb_sql import (
    HEADLINE_KPIS,
    JOIN_INCIDENTS,
    INCIDENT_MONTH,
    WORST_RATING,
)
from claimlake.intake.duckdb_sql import (
    VIOLATES_ANY_RULE,
    CLEAN_STAGING,
    PARSED_FEED,
    LOADED_FEED,
    PARSED_LINES,
    to_warehouse_rows,
    cleaned_feed,
    cleaned_staging,
    loaded_feed,
    parse_value,
)
from claimlake.schema import FLAT_COLUMNS, KEY_COLUMNS, STAGING, TABLES

_KEY_LIST = ", ".join(KEY_COLUMNS)
_LAST_KEY = {t.key: f"(SELECT coalesce(max({t.key}), 0) FROM {t.name})" for t in TABLES}
_SIZES = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, count(*) AS rows_before FROM {t.name}"
    for t in TABLES
)

FILE_LOAD = f"""
    SELECT * EXCLUDE (source_file, line_no)
    FROM {loaded_feed(PARSED_FEED, "source_file, line_no")}"""

_CELLS = [
    (f"nullif(cells[{index}], '')", column)
    for index, column in enumerate(STAGING.fields, 1)
]

STAGED_FEED = f"""
    SELECT {", ".join(f"{parse_value(cell, column.type)} AS {column.name}" for cell, column in _CELLS)}
    FROM {PARSED_LINES}
    WHERE is_data AND NOT malformed AND len(cells) = 40
        {" ".join(f"AND ({x} IS NULL OR {parse_value(x, c.type)} IS NOT NULL)" for x, c in _CELLS)}
        {" ".join(f"AND coalesce(length({x}), 0) <= {c.length}" for x, c in _CELLS if c.length)}"""

_MONTHS = f"(SELECT count(DISTINCT {INCIDENT_MONTH}) FROM fact_claims {JOIN_INCIDENTS})"
_CLEARED_TABLES = f"""
    SELECT *, 0::BIGINT AS rows_after FROM ({_SIZES})
    UNION ALL SELECT 'monthly_kpi_summary', {_MONTHS}"""

TRUNCATED_TABLES = f"{_CLEARED_TABLES}, {_MONTHS}"
RESET_TABLES = f"{_CLEARED_TABLES}, NULL"

_CONTINUED_KEYS = ", ".join(
    f"{key} + {max_key} AS {key}" for key, max_key in _LAST_KEY.items()
)
_NEW_POLICY_ROWS = "claims_feed ANTI JOIN dim_policies USING (policy_number)"

APPENDED_POLICIES = f"""
    SELECT policy_number, {_CONTINUED_KEYS},
        incident_date, total_claim_amount, fraud_reported, claim_status
    FROM {loaded_feed(_NEW_POLICY_ROWS, "feed_position")}"""

RELOADED_TABLES = f"""
    SELECT table_name, rows_before, kept AS expected_rows, kept AS actual_rows,
        nullif(least(kept, 1), 0) AS min_key, nullif(kept, 0) AS max_key, 'OK' AS status
    FROM (SELECT *, (SELECT count(*) FROM {LOADED_FEED}) AS kept FROM ({_SIZES}))"""

RESUMED_LOAD = f"""
    SELECT {_KEY_LIST}, policy_number, insured_zip, policy_state, auto_make, incident_date,
        total_claim_amount, claim_status
    FROM {LOADED_FEED}"""

DELIVERY_VERDICTS = f"""
    WITH feed AS (
        SELECT *, {VIOLATES_ANY_RULE} AS invalid, policy_number IS NOT NULL
            AND feed_position > min(feed_position) OVER (PARTITION BY policy_number) AS repeated
        FROM {cleaned_feed("claims_feed")}
    ), files AS (
        SELECT source_file, count(*) AS row_count, count(*) FILTER (invalid) AS invalid_rows,
            count(*) FILTER (repeated) AS repeated_rows, NOT bool_or(invalid OR repeated) AS loaded
        FROM feed GROUP BY ALL
    ), accepted AS (FROM feed SEMI JOIN (FROM files WHERE loaded) USING (source_file))
    FROM files LEFT JOIN (
        SELECT source_file, min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id,
            sum(total_claim_amount)::DECIMAL(22, 2) AS loaded_amount
        FROM {to_warehouse_rows("FROM accepted", "feed_position")} GROUP BY ALL
    ) USING (source_file)"""

EXECUTIVE_KPIS = f"""
    SELECT {INCIDENT_MONTH} AS claim_month, {HEADLINE_KPIS}, {WORST_RATING} AS overall_status
    FROM {LOADED_FEED} GROUP BY claim_month"""

_UNAMBIGUOUS_FILTER = f"""
    WHERE NOT {VIOLATES_ANY_RULE}
    QUALIFY count(*) OVER (PARTITION BY policy_number) = 1
        AND count(*) OVER (PARTITION BY age, insured_zip) = 1"""

STAGED_LOAD = f"""
    SELECT *, policy_bind_date::TIMESTAMP AS customer_created_at
    FROM {to_warehouse_rows(f"FROM ({CLEAN_STAGING}) {_UNAMBIGUOUS_FILTER}", "policy_number")}"""

_STAGED_ROUTE = f"FROM ({cleaned_staging('staged_lines')}) {_UNAMBIGUOUS_FILTER}"
_COLUMN_DIFFS = ", ".join(
    f"if(f.{c} IS DISTINCT FROM s.{c}, '{c}', NULL)" for c in FLAT_COLUMNS
)

LOAD_ROUTE_DIFFERENCES = f"""
    WITH staged_lines AS MATERIALIZED ({STAGED_FEED})
    SELECT policy_number, outcome, if(outcome = 'different', unequal, NULL) AS differing_columns
    FROM (
        SELECT coalesce(f.policy_number, s.policy_number) AS policy_number,
            list_aggregate(list_sort([{_COLUMN_DIFFS}]), 'string_agg', ',') AS unequal,
            CASE WHEN s.claim_id IS NULL THEN 'file_only' WHEN f.claim_id IS NULL THEN 'staged_only'
                WHEN unequal IS NULL THEN 'same' ELSE 'different' END AS outcome
        FROM ({FILE_LOAD}) f
        FULL JOIN {to_warehouse_rows(_STAGED_ROUTE, "policy_number")} s ON f.policy_number = s.policy_number
    )"""

STAGED_APPEND_OUTCOME = f"""
    WITH checked AS (
        SELECT {VIOLATES_ANY_RULE} AS broken,
            count(policy_number) OVER (PARTITION BY policy_number) > 1
                OR EXISTS (FROM dim_policies p WHERE p.policy_number = s.policy_number) AS policy,
            count(age || insured_zip) OVER (PARTITION BY age, insured_zip) > 1
                OR EXISTS (
                    FROM dim_customers c WHERE c.age = s.age AND c.insured_zip = s.insured_zip
                ) AS customer
        FROM ({CLEAN_STAGING}) s
    ), offences AS (
        SELECT count(*) AS staged, count(*) FILTER (broken) AS rule_rows,
            count(*) FILTER (policy) AS policy_clash_rows,
            count(*) FILTER (customer) AS customer_clash_rows,
            count(*) FILTER (broken OR policy OR customer) AS offending_rows,
            offending_rows = 0 AS committed
        FROM checked
    )
    SELECT table_name, rows_before, rows_before + if(committed, staged, 0) AS rows_after,
        * EXCLUDE (table_name, rows_before, staged)
    FROM (
        SELECT table_name, rows_before, unnest(outcome)
        FROM (SELECT *, (SELECT offences FROM offences) AS outcome FROM ({_SIZES}))
    )"""

REPAIRED_CLAIMS = """
    SELECT claim_id, total_claim_amount, fraud_reported, due AS claim_status,
        claims.claim_status IS DISTINCT FROM due AS changed
    FROM (SELECT *, if(fraud_reported, 'Denied', 'Approved') AS due FROM fact_claims) claims"""

_TERM_COLUMNS = """months_as_customer, policy_bind_date, policy_state, policy_csl, policy_deductable,
    policy_annual_premium, umbrella_limit"""
_LATEST_VALID_ROWS = f"""
    FROM {cleaned_feed("claims_feed")} WHERE NOT {VIOLATES_ANY_RULE}
    QUALIFY feed_position = max(feed_position) OVER (PARTITION BY policy_number)"""

MERGED_POLICIES = f"""
    WITH latest AS (
        SELECT feed_position, policy_number, {_TERM_COLUMNS} FROM {to_warehouse_rows(_LATEST_VALID_ROWS, "feed_position")}
    ), altered AS (
        SELECT policy_number, {_TERM_COLUMNS} FROM latest
        EXCEPT SELECT policy_number, {_TERM_COLUMNS} FROM dim_policies
    )
    SELECT policy_number, policy_id, customer_id, {_TERM_COLUMNS}, 'unchanged' AS merge_action
    FROM dim_policies ANTI JOIN altered USING (policy_number)
    UNION ALL
    SELECT *, 'updated'
    FROM (SELECT policy_number, policy_id, customer_id FROM dim_policies)
    JOIN altered USING (policy_number)
    UNION ALL
    SELECT policy_number, {_LAST_KEY["policy_id"]} + row_number() OVER arrival,
        {_LAST_KEY["customer_id"]} + row_number() OVER arrival, {_TERM_COLUMNS}, 'inserted'
    FROM latest ANTI JOIN dim_policies USING (policy_number)
    WINDOW arrival AS (ORDER BY feed_position)"""

MONTHLY_KPI_SUMMARY = f"""
    SELECT {INCIDENT_MONTH} AS claim_month, {HEADLINE_KPIS}
    FROM fact_claims {JOIN_INCIDENTS} GROUP BY claim_month"""

REFRESHED_KPI_SUMMARY = f"""
    SELECT {INCIDENT_MONTH} AS claim_month, {HEADLINE_KPIS},
        count(*) FILTER (created_at >= TIMESTAMP '2016-07-01') AS new_claims,
        CASE new_claims WHEN 0 THEN 'unchanged' WHEN total_claims THEN 'inserted' ELSE 'updated' END
            AS merge_action
    FROM fact_claims {JOIN_INCIDENTS} GROUP BY claim_month"""

_RECEIPTS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS source_rows,
        (SELECT count(*) FROM {table.name}) - count(*) AS held_back_rows, count(*) AS written_rows,
        max({table.key}) AS max_key, sum({amount_expr})::DECIMAL(22, 2) AS money_total
    FROM {exported_relation}"""
    for table, exported_relation, amount_expr in zip(
        TABLES,
        ("dim_customers", "policies", "vehicles", "incidents", "claims"),
        ("NULL", "policy_annual_premium", "NULL", "NULL", "total_claim_amount"),
    )
)

DATABASE_RECEIPTS = f"""
    WITH policies AS (FROM dim_policies SEMI JOIN dim_customers USING (customer_id)),
    vehicles AS (FROM dim_vehicles SEMI JOIN policies USING (policy_number)),
    incidents AS (FROM fact_incidents SEMI JOIN policies USING (policy_number)),
    claims AS (
        FROM fact_claims SEMI JOIN policies USING (policy_number)
        SEMI JOIN incidents USING (incident_id)
    )
    {_RECEIPTS}"""

TABLE_SECTIONS = f"""
    SELECT table_name, section, count(*) AS row_count, min(key) AS min_key, max(key) AS max_key,
        sum(money)::DECIMAL(22, 2) AS money_total
    FROM (
        SELECT 'fact_claims' AS table_name,
            coalesce(strftime(incident_date, '%Y-%m'), 'unmatched') AS section,
            claim_id AS key, total_claim_amount AS money
        FROM fact_claims LEFT {JOIN_INCIDENTS}
        UNION ALL
        SELECT 'fact_incidents', strftime(incident_date, '%Y-%m'), incident_id, NULL
        FROM fact_incidents
        UNION ALL SELECT 'dim_customers', 'all', customer_id, NULL FROM dim_customers
        UNION ALL SELECT 'dim_policies', 'all', policy_id, policy_annual_premium FROM dim_policies
        UNION ALL SELECT 'dim_vehicles', 'all', vehicle_id, NULL FROM dim_vehicles
    ) GROUP BY ALL"""

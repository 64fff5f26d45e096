"""DuckDB reference queries for testing parsing, cleaning, key assignment and validation."""

from claimlake.functions.parsing import MISSING_TOKENS
from claimlake.schema import (
    CLAIMS,
    CUSTOMERS,
    FEED_FIELDS,
    FLAT_COLUMNS,
    INCIDENTS,
    KEY_COLUMNS,
    POLICIES,
    TABLES,
    VEHICLES,
    WAREHOUSE_FIELDS,
    Table,
)

_FLAT_SELECT_LIST = ", ".join(FLAT_COLUMNS)
_OPTIONAL_COLUMNS = "collision_type authorities_contacted property_damage police_report_available".split()
_NULL_CHECK_EXEMPT_COLUMNS = (*_OPTIONAL_COLUMNS, "fraud_reported")
_AMOUNT_COLUMNS = (
    "total_claim_amount",
    "injury_claim",
    "property_claim",
    "vehicle_claim",
)
_COUNT_COLUMNS = ("number_of_vehicles_involved", "bodily_injuries", "witnesses")
_CATEGORICAL_COLUMNS = (
    """insured_education_level insured_occupation insured_hobbies insured_relationship
    incident_type collision_type incident_severity authorities_contacted incident_city auto_make
    auto_model""".split()
)

# Warehouse constraints are defined independently of the schema so that the tests verify it too.
_MISSING_VALUE_RULES = {
    name: f"{name} IS NULL"
    for name in FLAT_COLUMNS
    if name not in _NULL_CHECK_EXEMPT_COLUMNS
}
_OVERSIZED_VALUE_RULES = {
    name: rule.format(name)
    for rule, names in {
        "{} NOT BETWEEN -32768 AND 32767": (
            "age",
            "auto_year",
            "incident_hour_of_the_day",
            *_COUNT_COLUMNS,
        ),
        "{} NOT BETWEEN -2147483648 AND 2147483647": (
            "months_as_customer",
            "policy_deductable",
            "capital_gains",
            "capital_loss",
        ),
        "abs({}) >= 99999999.995": ("policy_annual_premium",),
        "abs({}) >= 9999999999.995": _AMOUNT_COLUMNS,
        "length({}) > 2": ("policy_state", "incident_state"),
        "length({}) > 10": ("insured_sex", "insured_zip"),
        "length({}) > 20": ("policy_csl",),
        "length({}) > 50": _CATEGORICAL_COLUMNS,
        "length({}) > 200": ("incident_location",),
    }.items()
    for name in names
}
_FAILED_CHECK_RULES = {
    "age": "age < 16 OR age > 100",
    "auto_year": "auto_year < 1980 OR auto_year > 2030",
    "incident_hour_of_the_day": "incident_hour_of_the_day < 0 OR incident_hour_of_the_day > 23",
    "insured_sex": "insured_sex <> 'MALE' AND insured_sex <> 'FEMALE'",
    "claim_status": "false",
    "claim_sum": " - ".join(
        f"round({name}, 2)::DECIMAL(38, 2)" for name in _AMOUNT_COLUMNS
    )
    + " <> 0",
    **{
        name: f"round({name}, 2) < 0"
        for name in ("months_as_customer", "policy_deductable", "policy_annual_premium")
        + _COUNT_COLUMNS
        + _AMOUNT_COLUMNS
    },
}
VIOLATES_ANY_RULE = f"""coalesce(
    {" OR ".join([*_MISSING_VALUE_RULES.values(), *_OVERSIZED_VALUE_RULES.values(), *_FAILED_CHECK_RULES.values()])}
    OR fraud_reported IS NULL, false)"""


def parse_value(cell: str, sql_type: str) -> str:
    """Build an expression that parses a cell as ``sql_type``, yielding null if it is invalid."""
    if sql_type == "string":
        return cell
    pattern = {"date": r"\d{4}-\d\d-\d\d", "decimal(18,4)": r"-?\d+(\.\d{1,4})?"}.get(
        sql_type, r"-?\d+"
    )
    in_range = f"{cell} >= '0001'" if sql_type == "date" else "true"
    matches_pattern = f"regexp_full_match({cell}, '{pattern}')"
    return f"if({matches_pattern} AND {in_range}, try_cast({cell} AS {sql_type}), NULL)"


def _count_by_rule(
    rules: dict[str, str],
    relation: str,
    label_column: str,
    count_column: str = "violations",
) -> str:
    counts = ", ".join(
        f'count(*) FILTER ({rule}) AS "{name}"' for name, rule in rules.items()
    )
    return f"FROM (SELECT {counts} FROM {relation}) UNPIVOT ({count_column} FOR {label_column} IN (COLUMNS(*)))"


# Each line with its parsed cells (null if the quoting is malformed) and its file's header.
PARSED_LINES = """(
    SELECT *, line_no > min(line_no) OVER file AND line_text <> '' AS is_data,
        coalesce(first(if(line_text = '', NULL, cells)) OVER file, []) AS header,
        cells IS NULL OR len(cells) > len(header) AS malformed,
        [if(name IN ('capital-gains', 'capital-loss'), replace(name, '-', '_'), name)
            FOR name IN header] AS names
    FROM (
        SELECT *, if(
            regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
            [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
            NULL) AS cells
        FROM feed_lines
    ) WINDOW file AS (PARTITION BY source_file ORDER BY line_no)
)"""

_COLUMNS_BY_HEADER = ", ".join(
    f"{parse_value(f'named[{position}]', column.type)} AS {column.name}"
    for position, column in enumerate(FEED_FIELDS, start=1)
)
PARSED_FEED = f"""(
    SELECT line_no, source_file, {_COLUMNS_BY_HEADER}
    FROM (
        SELECT *, [if(cell IN {MISSING_TOKENS}, NULL, cell)
            FOR cell IN [cells[list_position(names, name)] FOR name IN {list(FLAT_COLUMNS)}]
        ] AS named
        FROM {PARSED_LINES} WHERE is_data AND NOT malformed
    )
)"""

READ_FEED = f"SELECT * EXCLUDE (line_no) FROM {PARSED_FEED}"

FEED_FILE_SHAPES = f"""
    SELECT source_file, len(header)::INTEGER AS column_count,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND malformed) AS malformed_lines,
        count(*) FILTER (is_data AND len(cells) < len(header)) AS short_lines,
        list_contains(header, '_c39') AS has_export_column,
        header[1:39] = {[name.replace("capital_", "capital-") for name in FLAT_COLUMNS]}
            AS standard_order
    FROM {PARSED_LINES} GROUP BY source_file, header"""

HEADER_COLUMNS = f"""
    SELECT source_file, cell_no::INTEGER AS cell_no, header_cell,
        if(name IN {FLAT_COLUMNS} AND cell_no = min(cell_no) OVER (PARTITION BY source_file, name),
            name, NULL) AS column_name
    FROM (
        SELECT source_file, generate_subscripts(header, 1) AS cell_no,
            unnest(header) AS header_cell, unnest(names) AS name
        FROM (SELECT DISTINCT source_file, header, names FROM {PARSED_LINES})
    )"""

_YES_NO_EXPRS = """
    MAP {'YES': true, 'NO': false}[property_damage] AS property_damage,
    MAP {'YES': true, 'NO': false}[police_report_available] AS police_report_available"""
_DATE_EXPRS = f"""
    {parse_value("policy_bind_date", "date")} AS policy_bind_date,
    {parse_value("incident_date", "date")} AS incident_date"""
_STRICT_FRAUD_FLAG_EXPR = (
    "MAP {'Y': true, 'N': false}[fraud_reported] AS fraud_reported"
)
_LENIENT_FRAUD_FLAG_EXPR = "fraud_reported IS NOT DISTINCT FROM 'Y' AS fraud_reported"
_CLAIM_STATUS_EXPR = (
    "MAP {true: 'Denied', false: 'Approved'}[fraud_reported] AS claim_status"
)


def cleaned_feed(feed: str) -> str:
    """Build a subquery that applies the strict cleaning rules to feed rows."""
    replacements = f"nullif(collision_type, '?') AS collision_type, {_DATE_EXPRS}, {_YES_NO_EXPRS}, {_STRICT_FRAUD_FLAG_EXPR}"
    return f"(SELECT *, {_CLAIM_STATUS_EXPR} FROM (SELECT * REPLACE ({replacements}) FROM {feed}))"


def to_warehouse_rows(query: str, order_by: str) -> str:
    """Cast valid rows to warehouse types and number all five keys from 1 in the given order."""
    key_exprs = ", ".join(
        f"row_number() OVER (ORDER BY {order_by}) AS {key}" for key in KEY_COLUMNS
    )
    cast_exprs = ", ".join(
        f"{name}::{WAREHOUSE_FIELDS[name].type} AS {name}" for name in FLAT_COLUMNS
    )
    return f"(WITH kept AS MATERIALIZED ({query}) SELECT {key_exprs}, * REPLACE ({cast_exprs}) FROM kept)"


def loaded_feed(feed: str, order_by: str) -> str:
    """Build a subquery for the denormalized rows that a feed load writes to an empty warehouse."""
    is_first_row = (
        f"row_number() OVER (PARTITION BY policy_number ORDER BY {order_by}) = 1"
    )
    return to_warehouse_rows(
        f"FROM {cleaned_feed(feed)} WHERE NOT {VIOLATES_ANY_RULE} QUALIFY {is_first_row}",
        order_by,
    )


LOADED_FEED = loaded_feed("claims_feed", "feed_position")

CLEAN_FEED = f"""
    SELECT feed_position, {_FLAT_SELECT_LIST}, claim_status,
        fraud_reported IS NULL OR (bound AND policy_bind_date IS NULL)
            OR (dated AND incident_date IS NULL) AS fails_run
    FROM {cleaned_feed('''(
        SELECT *, policy_bind_date IS NOT NULL AS bound, incident_date IS NOT NULL AS dated
        FROM claims_feed)''')}"""


def cleaned_staging(staging: str) -> str:
    """Build a query that applies the lenient cleaning rules to staged rows."""
    return f"""
    SELECT {_FLAT_SELECT_LIST}, {_CLAIM_STATUS_EXPR}
    FROM (
        SELECT * REPLACE (nullif(collision_type, '?') AS collision_type,
            nullif(authorities_contacted, '?') AS authorities_contacted, {_YES_NO_EXPRS}, {_LENIENT_FRAUD_FLAG_EXPR})
        FROM {staging}
    )"""


CLEAN_STAGING = cleaned_staging("staging_insurance")

FEED_WITHOUT_EXPORT_COLUMN = "SELECT * EXCLUDE (_c39) FROM claims_feed"


def _preview_cleaning_step(cleaned_exprs: str, *columns: str) -> str:
    raw_exprs = ", ".join(f"{column} AS delivered_{column}" for column in columns)
    return f"SELECT feed_position, {raw_exprs}, {cleaned_exprs} FROM claims_feed"


_PLACEHOLDER_COLUMNS = ("collision_type", "property_damage", "police_report_available")

NULLED_PLACEHOLDERS = _preview_cleaning_step(
    ", ".join(f"nullif({name}, '?') AS {name}" for name in _PLACEHOLDER_COLUMNS),
    *_PLACEHOLDER_COLUMNS,
)
PARSED_DATES = _preview_cleaning_step(_DATE_EXPRS, "policy_bind_date", "incident_date")
PARSED_YES_NO = _preview_cleaning_step(
    _YES_NO_EXPRS, "property_damage", "police_report_available"
)
STRICT_FRAUD_FLAGS = _preview_cleaning_step(_STRICT_FRAUD_FLAG_EXPR, "fraud_reported")
LENIENT_FRAUD_FLAGS = _preview_cleaning_step(_LENIENT_FRAUD_FLAG_EXPR, "fraud_reported")
DERIVED_STATUSES = (
    f"SELECT feed_position, fraud_reported, claim_status FROM ({CLEAN_FEED})"
)

KEYS_BY_POSITION = """
    SELECT feed_position, policy_number, row_number() OVER (ORDER BY feed_position) AS customer_id,
        customer_id AS incident_id
    FROM claims_feed"""

KEYS_BY_ORDER = """
    SELECT (SELECT coalesce(max(customer_id), 0) FROM dim_customers)
        + row_number() OVER (ORDER BY policy_number NULLS LAST) AS customer_id, policy_number
    FROM staging_insurance"""

CUSTOMER_LOOKUP = """
    SELECT policy_number, age, insured_zip, customer_id, matching_customers
    FROM staging_insurance JOIN (
        SELECT *, count(*) OVER (PARTITION BY age, insured_zip) AS matching_customers
        FROM dim_customers
    ) USING (age, insured_zip)"""

INCIDENT_LOOKUP = """
    SELECT policy_number, incident_id, total_claim_amount
    FROM staging_insurance JOIN fact_incidents USING (policy_number)"""


def _build_table_query(table: Table) -> str:
    columns = ", ".join(table.columns[:-1])
    return f"SELECT {columns}, TIMESTAMP '2018-01-01' AS created_at FROM {LOADED_FEED}"


BUILT_CUSTOMERS = _build_table_query(CUSTOMERS)
BUILT_POLICIES = _build_table_query(POLICIES)
BUILT_VEHICLES = _build_table_query(VEHICLES)
BUILT_INCIDENTS = _build_table_query(INCIDENTS)
BUILT_CLAIMS = _build_table_query(CLAIMS)

_WARNING_RULES = {
    "negative_umbrella_limit": "umbrella_limit < 0",
    "claim_sum_mismatch": f"abs({' - '.join(f'{x}::DECIMAL(38, 4)' for x in _AMOUNT_COLUMNS)}) > 0.01",
    "age_out_of_range": "coalesce(age, 0) NOT BETWEEN 16 AND 100",
}
QUALITY_COUNTS = f"""
    {", ".join(f"count(*) FILTER ({x} = '?') AS {x}_placeholders_nulled" for x in _PLACEHOLDER_COLUMNS)},
    count(*) FILTER ({_WARNING_RULES["negative_umbrella_limit"]}) AS negative_umbrella_limit_rows,
    count(*) FILTER ({_WARNING_RULES["claim_sum_mismatch"]}) AS claim_sum_mismatches,
    count(*) FILTER ({_WARNING_RULES["age_out_of_range"]}) AS age_out_of_range_rows,
    count(*) - count(DISTINCT [policy_number]) AS duplicate_policy_numbers"""
_FEED_QUALITY = f"(SELECT {QUALITY_COUNTS} FROM claims_feed)"

QUALITY_REPORT = f"FROM {_FEED_QUALITY} UNPIVOT (value FOR metric IN (COLUMNS(*)))"
PLACEHOLDER_COUNTS = _count_by_rule(
    {name: f"{name} = '?'" for name in _PLACEHOLDER_COLUMNS},
    "claims_feed",
    "column_name",
    "placeholders",
)
NEGATIVE_UMBRELLA_COUNT = f"SELECT negative_umbrella_limit_rows FROM {_FEED_QUALITY}"
SUM_MISMATCH_COUNT = f"SELECT claim_sum_mismatches FROM {_FEED_QUALITY}"
IMPLAUSIBLE_AGE_COUNT = f"SELECT age_out_of_range_rows FROM {_FEED_QUALITY}"
DUPLICATE_POLICY_COUNT = f"SELECT duplicate_policy_numbers FROM {_FEED_QUALITY}"

FLAGGED_FEED_ROWS = f"""
    SELECT feed_position, warning, source_file, policy_number
    FROM (
        SELECT feed_position, source_file, policy_number,
            {", ".join(f"{rule} AS {name}" for name, rule in _WARNING_RULES.items())},
            feed_position > min(feed_position) OVER (PARTITION BY policy_number)
                AS duplicate_policy_number
        FROM claims_feed
    ) UNPIVOT (raised FOR warning IN ({", ".join(_WARNING_RULES)}, duplicate_policy_number))
    WHERE raised"""

MISSING_VALUE_COUNTS = _count_by_rule(
    _MISSING_VALUE_RULES, "staging_insurance", "column_name"
)
FAILED_CHECK_COUNTS = _count_by_rule(
    _FAILED_CHECK_RULES, "staging_insurance", "rule_name"
)
OVERSIZED_VALUE_COUNTS = _count_by_rule(
    _OVERSIZED_VALUE_RULES, "claims_feed", "column_name"
)

DUPLICATE_KEYS = f"""
    SELECT table_name, key_column, key_value, count(*) FILTER (NOT staged) AS stored_rows,
        count(*) FILTER (staged) AS staged_rows
    FROM (
        {" ".join(
            f"SELECT '{t.name}', '{t.key}', {t.key}, false FROM {t.name} UNION ALL" for t in TABLES
        )}
        SELECT 'dim_policies', 'policy_number', policy_number, false FROM dim_policies UNION ALL
        SELECT 'dim_policies', 'policy_number', policy_number, true FROM staging_insurance
    ) keys(table_name, key_column, key_value, staged)
    WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, {key} AS child_id,
        '{parent}' AS parent_table, {column} AS missing_value
    FROM {child} ANTI JOIN {parent} USING ({column})"""
    for child, key, column, parent in (
        ("dim_policies", "policy_id", "customer_id", "dim_customers"),
        ("dim_vehicles", "vehicle_id", "policy_number", "dim_policies"),
        ("fact_incidents", "incident_id", "policy_number", "dim_policies"),
        ("fact_claims", "claim_id", "policy_number", "dim_policies"),
        ("fact_claims", "claim_id", "incident_id", "fact_incidents"),
    )
)


def _count_rule_violations(table: Table) -> str:
    required_columns = [name for name in table.columns if name not in _OPTIONAL_COLUMNS]
    rules_by_type = {
        "is missing": {name: f"{name} IS NULL" for name in required_columns},
        "does not fit": _OVERSIZED_VALUE_RULES
        | {"claim_status": "length(claim_status) > 10"},
        "fails its check": _FAILED_CHECK_RULES
        | {"claim_status": "claim_status NOT IN ('Approved', 'Denied')"},
    }
    applicable_names = (
        (*table.columns, "claim_sum") if table is CLAIMS else table.columns
    )
    rules = {
        f"{table.name}: {name} {violation_type}": rule
        for violation_type, rules_by_name in rules_by_type.items()
        for name, rule in rules_by_name.items()
        if name in applicable_names
    }
    return _count_by_rule(rules, table.name, "rule")


def _count_duplicate_keys(table: Table, key: str) -> str:
    duplicates_query = (
        f"SELECT {key} FROM {table.name} GROUP BY ALL HAVING count(*) > 1"
    )
    return f"SELECT '{key} repeats', count(*) FROM ({duplicates_query})"


def _count_orphans(key: str) -> str:
    return f"SELECT '{key} has no parent', count(*) FROM ({ORPHANS}) WHERE child_column = '{key}'"


_VIOLATION_COUNTS = " UNION ALL ".join(
    [
        *map(_count_rule_violations, TABLES),
        *(_count_duplicate_keys(table, table.key) for table in TABLES),
        _count_duplicate_keys(POLICIES, "policy_number"),
        *map(_count_orphans, (*KEY_COLUMNS, "policy_number")),
    ]
)

WAREHOUSE_VIOLATIONS = f"FROM ({_VIOLATION_COUNTS}) WHERE violations > 0"

ORPHAN_CLAIM_COUNT = """
    SELECT count(*) AS orphan_claims
    FROM fact_claims ANTI JOIN fact_incidents USING (incident_id)"""

_CHECK_STATUS_EXPR = "if(actual = expected, 'OK', 'MISMATCH') AS status"

_ROW_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS check_name, (SELECT count(*) FROM dim_policies) AS expected,
        count(*) AS actual
    FROM {table.name}""" for table in TABLES)

ROW_COUNT_CHECKS = f"SELECT *, {_CHECK_STATUS_EXPR} FROM ({_ROW_COUNTS})"

LOAD_CHECKS = f"""
    {ROW_COUNT_CHECKS} UNION ALL
    SELECT 'orphan_claims', 0 AS expected, orphan_claims AS actual, {_CHECK_STATUS_EXPR}
    FROM ({ORPHAN_CLAIM_COUNT})"""

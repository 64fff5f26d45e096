"""Schemas and column constraints for the flat input and the five warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


def as_ddl(types: Mapping[str, str]) -> str:
    """Format column names and their SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())


@dataclass(frozen=True)
class Field:
    """A column definition. ``length`` is the maximum string length in code points."""

    name: str
    type: str = "string"
    length: int | None = None
    default: int | None = None

    @property
    def is_money(self) -> bool:
        return self.type.startswith("decimal")


@dataclass(frozen=True, eq=False)
class Layout:
    """The name and columns of a table."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.fields)

    @property
    def types(self) -> dict[str, str]:
        return {column.name: column.type for column in self.fields}

    @property
    def ddl(self) -> str:
        return as_ddl(self.types)


@dataclass(frozen=True, eq=False)
class Table(Layout):
    """A warehouse table. Its first column is its primary key.

    Attributes:
        optional: nullable columns; all others are required.
        checks: SQL check constraints by name; a null result passes.
        unique: columns with a unique constraint, besides the primary key.
        parents: maps each foreign key to its parent table, which has a column of the same name.
        sorted_by: sort order within a file, so that filters on these columns skip row groups.
    """

    optional: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name


def _non_negative_checks(*columns: str) -> dict[str, str]:
    return {column: f"{column} >= 0" for column in columns}


# A flat row denormalizes a policy with its holder, vehicle, incident and claim. Columns are in
# standard export order and use the staging table's permissive types and lengths.
FLAT_FIELDS = (
    Field("months_as_customer", "int"),
    Field("age", "int"),
    Field("policy_number", "bigint"),
    Field("policy_bind_date", "date"),
    Field("policy_state", length=2),
    Field("policy_csl", length=20),
    Field("policy_deductable", "int"),
    Field("policy_annual_premium", "decimal(18,4)"),
    Field("umbrella_limit", "bigint"),
    Field("insured_zip", length=10),
    Field("insured_sex", length=10),
    Field("insured_education_level", length=50),
    Field("insured_occupation", length=50),
    Field("insured_hobbies", length=50),
    Field("insured_relationship", length=50),
    Field("capital_gains", "int"),
    Field("capital_loss", "int"),
    Field("incident_date", "date"),
    Field("incident_type", length=50),
    Field("collision_type", length=50),
    Field("incident_severity", length=50),
    Field("authorities_contacted", length=50),
    Field("incident_state", length=2),
    Field("incident_city", length=100),
    Field("incident_location"),
    Field("incident_hour_of_the_day", "int"),
    Field("number_of_vehicles_involved", "int"),
    Field("property_damage", length=10),
    Field("bodily_injuries", "int"),
    Field("witnesses", "int"),
    Field("police_report_available", length=10),
    Field("total_claim_amount", "decimal(18,4)"),
    Field("injury_claim", "decimal(18,4)"),
    Field("property_claim", "decimal(18,4)"),
    Field("vehicle_claim", "decimal(18,4)"),
    Field("auto_make", length=50),
    Field("auto_model", length=50),
    Field("auto_year", "int"),
    Field("fraud_reported", length=1),
)
FLAT_COLUMNS = tuple(column.name for column in FLAT_FIELDS)

# The empty trailing column that the source system adds to most files.
EXPORT_COLUMN = "_c39"

# Maps export header names to canonical column names where they differ.
HEADER_ALIASES = {"capital-gains": "capital_gains", "capital-loss": "capital_loss"}

# Feed rows are parsed but not cleaned: integers are widened to bigint and dates are still strings.
FEED_FIELDS = tuple(
    Field(
        column.name, {"int": "bigint", "date": "string"}.get(column.type, column.type)
    )
    for column in FLAT_FIELDS
)

FEED_LINES = Layout(
    "feed_lines", (Field("source_file"), Field("line_no", "bigint"), Field("line_text"))
)
FEED = Layout(
    "claims_feed",
    (
        Field("feed_position", "bigint"),
        Field("source_file"),
        Field("received_at", "timestamp_ntz"),
        *FEED_FIELDS,
        Field(EXPORT_COLUMN),
    ),
)
STAGING = Layout("staging_insurance", (*FLAT_FIELDS, Field(EXPORT_COLUMN)))

CREATED_AT = Field("created_at", "timestamp_ntz")

CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_id", "bigint"),
        Field("age", "smallint"),
        Field("insured_sex", length=10),
        Field("insured_education_level", length=50),
        Field("insured_occupation", length=50),
        Field("insured_hobbies", length=50),
        Field("insured_relationship", length=50),
        Field("capital_gains", "int", default=0),
        Field("capital_loss", "int", default=0),
        Field("insured_zip", length=10),
        CREATED_AT,
    ),
    checks={
        "age": "age BETWEEN 16 AND 100",
        "insured_sex": "insured_sex IN ('MALE', 'FEMALE')",
    },
)

POLICIES = Table(
    "dim_policies",
    (
        Field("policy_id", "bigint"),
        Field("policy_number", "bigint"),
        Field("customer_id", "bigint"),
        Field("months_as_customer", "int"),
        Field("policy_bind_date", "date"),
        Field("policy_state", length=2),
        Field("policy_csl", length=20),
        Field("policy_deductable", "int"),
        Field("policy_annual_premium", "decimal(10,2)"),
        Field("umbrella_limit", "bigint"),
        CREATED_AT,
    ),
    checks=_non_negative_checks(
        "months_as_customer", "policy_deductable", "policy_annual_premium"
    ),
    unique=("policy_number",),
    parents={"customer_id": CUSTOMERS},
    sorted_by=("policy_state", "policy_bind_date"),
)

VEHICLES = Table(
    "dim_vehicles",
    (
        Field("vehicle_id", "bigint"),
        Field("policy_number", "bigint"),
        Field("auto_make", length=50),
        Field("auto_model", length=50),
        Field("auto_year", "smallint"),
        CREATED_AT,
    ),
    checks={"auto_year": "auto_year BETWEEN 1980 AND 2030"},
    parents={"policy_number": POLICIES},
)

INCIDENTS = Table(
    "fact_incidents",
    (
        Field("incident_id", "bigint"),
        Field("policy_number", "bigint"),
        Field("incident_date", "date"),
        Field("incident_type", length=50),
        Field("collision_type", length=50),
        Field("incident_severity", length=50),
        Field("authorities_contacted", length=50),
        Field("incident_state", length=2),
        Field("incident_city", length=50),
        Field("incident_location", length=200),
        Field("incident_hour_of_the_day", "smallint"),
        Field("number_of_vehicles_involved", "smallint"),
        Field("property_damage", "boolean"),
        Field("bodily_injuries", "smallint"),
        Field("witnesses", "smallint"),
        Field("police_report_available", "boolean"),
        CREATED_AT,
    ),
    optional=(
        "collision_type",
        "authorities_contacted",
        "property_damage",
        "police_report_available",
    ),
    checks={
        "incident_hour_of_the_day": "incident_hour_of_the_day BETWEEN 0 AND 23",
        **_non_negative_checks(
            "number_of_vehicles_involved", "bodily_injuries", "witnesses"
        ),
    },
    parents={"policy_number": POLICIES},
    sorted_by=("incident_state", "incident_date"),
)

CLAIMS = Table(
    "fact_claims",
    (
        Field("claim_id", "bigint"),
        Field("policy_number", "bigint"),
        Field("incident_id", "bigint"),
        Field("total_claim_amount", "decimal(12,2)"),
        Field("injury_claim", "decimal(12,2)"),
        Field("property_claim", "decimal(12,2)"),
        Field("vehicle_claim", "decimal(12,2)"),
        Field("fraud_reported", "boolean"),
        Field("claim_status", length=10),
        CREATED_AT,
    ),
    checks={
        **_non_negative_checks(
            "total_claim_amount", "injury_claim", "property_claim", "vehicle_claim"
        ),
        "claim_status": "claim_status IN ('Approved', 'Denied')",
        "claim_sum": "total_claim_amount = injury_claim + property_claim + vehicle_claim",
    },
    parents={"policy_number": POLICIES, "incident_id": INCIDENTS},
)

# Load order: parent tables come before their children.
TABLES = (CUSTOMERS, POLICIES, VEHICLES, INCIDENTS, CLAIMS)

KEY_COLUMNS = tuple(table.key for table in TABLES)

# A column has the same definition in every warehouse table that contains it.
WAREHOUSE_FIELDS = {column.name: column for table in TABLES for column in table.fields}

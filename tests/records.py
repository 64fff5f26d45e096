"""Factories for valid test records with optional overrides. All data is synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from claimlake.schema import EXPORT_COLUMN, FLAT_COLUMNS, KEY_COLUMNS

STANDARD_COLUMNS = (*FLAT_COLUMNS, EXPORT_COLUMN)


def make_claim_amounts(total: str | int) -> dict[str, Decimal]:
    """Return a total claim amount and components that sum to it."""
    zero = Decimal(0)
    components = {
        "injury_claim": zero,
        "property_claim": zero,
        "vehicle_claim": Decimal(total),
    }
    return {"total_claim_amount": Decimal(total), **components}


def make_staging_record(number: int, **changes: Any) -> dict[str, Any]:
    """Build a staging record for policy ``number``, with a ZIP code unique to that policy."""
    return {
        "months_as_customer": 24,
        "age": 40,
        "policy_number": number,
        "policy_bind_date": date(2012, 5, 17),
        "policy_state": "OH",
        "policy_csl": "250/500",
        "policy_deductable": 1000,
        "policy_annual_premium": Decimal("1200.00"),
        "umbrella_limit": 0,
        "insured_zip": f"{number:06d}",
        "insured_sex": "FEMALE",
        "insured_education_level": "Bachelor",
        "insured_occupation": "welder",
        "insured_hobbies": "rowing",
        "insured_relationship": "spouse",
        "capital_gains": 0,
        "capital_loss": 0,
        "incident_date": date(2015, 1, 20),
        "incident_type": "Two-Car Crash",
        "collision_type": "Sideswipe",
        "incident_severity": "Heavy",
        "authorities_contacted": "Highway Patrol",
        "incident_state": "OH",
        "incident_city": "Testville",
        "incident_location": f"{number} Sample Road",
        "incident_hour_of_the_day": 12,
        "number_of_vehicles_involved": 2,
        "property_damage": "YES",
        "bodily_injuries": 0,
        "witnesses": 1,
        "police_report_available": "NO",
        **make_claim_amounts(1000),
        "auto_make": "Drovik",
        "auto_model": "Pavane",
        "auto_year": 2007,
        "fraud_reported": "N",
        **changes,
    }


def delivered(position: int, number: int, **changes: Any) -> dict[str, Any]:
    """Build a feed record for policy ``number`` at the given feed ``position``."""
    return {
        **make_staging_record(
            number, policy_bind_date="2012-05-17", incident_date="2015-01-20"
        ),
        "feed_position": position,
        "source_file": "delivery.csv",
        "received_at": datetime(2017, 1, 1),
        **changes,
    }


def stored(key: int, **changes: Any) -> dict[str, Any]:
    """Build a record spanning all five tables, with ``key`` as the policy number and every ID."""
    return {
        **make_staging_record(
            key,
            property_damage=True,
            police_report_available=False,
            fraud_reported=False,
        ),
        **dict.fromkeys(KEY_COLUMNS, key),
        "claim_status": "Denied" if changes.get("fraud_reported") else "Approved",
        "created_at": datetime(2015, 2, 1),
        **changes,
    }


def csv_line(cells: Iterable[Any]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


def make_header_line(columns: Sequence[str] = STANDARD_COLUMNS) -> str:
    return csv_line(name.replace("capital_", "capital-") for name in columns)


def data_line(
    number: int, columns: Sequence[str] = STANDARD_COLUMNS, **changes: Any
) -> str:
    return csv_line(map(make_staging_record(number, **changes).get, columns))


def make_archived_lines(
    source_file: str, lines: Sequence[str], first: int = 1
) -> list[dict[str, Any]]:
    """Convert a file's lines to ``FEED_LINES`` records, numbered from ``first``."""
    numbered_lines = enumerate(lines, first)
    return [
        {"source_file": source_file, "line_no": n, "line_text": line}
        for n, line in numbered_lines
    ]

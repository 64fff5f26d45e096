"""Edge-case rows that extend the sample tables to cover the boundaries of every rule.

All rows are synthetic, and much of their text is intentionally malformed.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

from claimlake.schema import (
    CLAIMS,
    CUSTOMERS,
    FEED,
    FEED_LINES,
    FLAT_COLUMNS,
    INCIDENTS,
    POLICIES,
    STAGING,
    VEHICLES,
)
from tests.records import (
    make_claim_amounts,
    make_archived_lines,
    data_line,
    delivered,
    make_header_line,
    make_staging_record,
    stored,
)

# Keys and positions start above those of the sample tables.
_BASE_KEY = 900_000
_BASE_FEED_POSITION = 10**15

_FLAT_EDGE_CASES = [
    {"age": 15},
    {"age": 16},
    {"age": 100},
    {"age": 101},
    {"age": None},
    {"auto_year": 1979},
    {"auto_year": 2030},
    {"incident_hour_of_the_day": 24},
    {"witnesses": 32767},
    {"witnesses": 32768},
    {"insured_sex": "male"},
    {"insured_zip": ""},
    {"incident_city": "🚗" * 50},
    {"incident_city": "é" * 51},
    {"incident_location": 'The "Old" Mill, C:\\yard'},
    {"umbrella_limit": -1},
    {"policy_annual_premium": Decimal("-0.0049")},
    {"policy_annual_premium": Decimal("-0.0050")},
    {"policy_annual_premium": Decimal("99999999.9949")},
    {"policy_annual_premium": Decimal("99999999.9950")},
    {"total_claim_amount": Decimal("1000.0049")},
    {"total_claim_amount": Decimal("1000.0100")},
    {"total_claim_amount": Decimal("1000.0101")},
    make_claim_amounts("99999999999999.9999"),
    {"injury_claim": None},
    {"fraud_reported": "Y"},
    {"fraud_reported": "y"},
    {"fraud_reported": None},
    {"property_damage": "yes", "police_report_available": "?"},
    {"collision_type": "?", "authorities_contacted": "?"},
    {"collision_type": "? ", "authorities_contacted": "None"},
    {"policy_number": None},
    {"policy_number": None},
    {"policy_number": -(2**63)},
    {"policy_number": 2**63 - 1},
    {"policy_number": _BASE_KEY},
    {"policy_number": _BASE_KEY + 1, "policy_csl": "500/1000"},
    {"policy_number": 7, "age": 12},
    {"policy_number": 7},
    {"policy_number": 7, "policy_state": "KY"},
    {"insured_zip": "shared"},
    {"insured_zip": "shared"},
    dict.fromkeys(FLAT_COLUMNS),
]
_DATE_EDGE_CASES = [
    {"incident_date": date_str}
    for date_str in (
        "2016-02-29",
        "2015-02-29",
        "2015-1-20",
        " 2015-01-20",
        "2015-01-20T00",
        "",
    )
]
_CELL_EDGE_CASES = [
    *(
        {"age": cell}
        for cell in ("+40", " 40", "40.0", "4e1", "٤٠", "040", "NA", "9" * 20)
    ),
    *(
        {"policy_annual_premium": cell}
        for cell in ("1.", ".5", "1.23456", "-0", "1,200")
    ),
    {"insured_hobbies": "N/A"},
    {"insured_hobbies": "na"},
]

_REORDERED_COLUMNS = (
    "policy_number",
    *(name for name in FLAT_COLUMNS if name != "policy_number"),
)
_COLUMNS_WITH_DUPLICATE = (*FLAT_COLUMNS, "age")
_EDGE_CASE_LINES = [
    data_line(2 * _BASE_KEY + n, **overrides)
    for n, overrides in enumerate(
        _FLAT_EDGE_CASES + _DATE_EDGE_CASES + _CELL_EDGE_CASES
    )
]
_MALFORMED_LINES = [
    "",
    '"open',
    'a"b',
    '"a"b',
    data_line(1) + ",more",
    data_line(2)[:40],
    "," * 39,
]

_LOAD_TIME = datetime(2015, 2, 1)
_DEADLINE = _LOAD_TIME + timedelta(days=30)
_ONE_MICROSECOND = timedelta(microseconds=1)
_SAME_ADDRESS = {"incident_location": "1 Shared Corner"}

_COMPLETE_RECORDS = [
    stored(
        _BASE_KEY,
        **make_claim_amounts("9999999999.99"),
        fraud_reported=True,
        claim_status="Approved",
    ),
    stored(
        _BASE_KEY + 1, **make_claim_amounts(0), claim_status="approved", **_SAME_ADDRESS
    ),
    stored(
        _BASE_KEY + 2,
        **make_claim_amounts(5000),
        age=25,
        incident_state="oh",
        policy_state="OH ",
    ),
    stored(
        _BASE_KEY + 3,
        **make_claim_amounts(30000),
        age=65,
        insured_occupation="Welder ",
        **_SAME_ADDRESS,
    ),
    stored(
        _BASE_KEY + 4,
        **make_claim_amounts("-10.01"),
        age=3,
        incident_date=date(2011, 12, 31),
    ),
    stored(
        _BASE_KEY + 5,
        incident_date=date(2016, 2, 29),
        incident_type="",
        collision_type=None,
    ),
]
_UNCLAIMED_RECORDS = [
    stored(_BASE_KEY + n, incident_severity="Unheard-Of") for n in range(10, 13)
]

EDGE_CASE_ROWS = {
    FEED_LINES: [
        *make_archived_lines("odd_edges.csv", [make_header_line(), *_EDGE_CASE_LINES]),
        *make_archived_lines(
            "odd_broken.csv",
            [make_header_line(), *_MALFORMED_LINES, make_header_line()],
            first=-3,
        ),
        *make_archived_lines(
            "odd_moved.csv",
            [make_header_line(_REORDERED_COLUMNS), data_line(3, _REORDERED_COLUMNS)],
            first=70,
        ),
        *make_archived_lines(
            "odd_twice.csv",
            [
                make_header_line(_COLUMNS_WITH_DUPLICATE),
                data_line(4, FLAT_COLUMNS) + ",99",
            ],
        ),
        *make_archived_lines(
            "Ödd_unnamed.csv", [make_header_line(FLAT_COLUMNS) + ",", data_line(5)]
        ),
        *make_archived_lines("odd_header_only.csv", [make_header_line()]),
        *make_archived_lines("odd_empty_header.csv", ["", data_line(6)]),
        *make_archived_lines("odd_broken_header.csv", ['"age', data_line(8)]),
    ],
    FEED: [
        delivered(
            _BASE_FEED_POSITION + 3 * n,
            2 * _BASE_KEY + n,
            source_file=f"odd_{n % 25}.csv",
            **overrides,
        )
        for n, overrides in enumerate(_FLAT_EDGE_CASES + _DATE_EDGE_CASES)
    ],
    STAGING: [
        *(
            make_staging_record(2 * _BASE_KEY + n, **overrides)
            for n, overrides in enumerate(_FLAT_EDGE_CASES)
        ),
        *[make_staging_record(9, insured_zip=f"{_BASE_KEY}")] * 2,
    ],
    CUSTOMERS: _COMPLETE_RECORDS,
    POLICIES: _COMPLETE_RECORDS + _UNCLAIMED_RECORDS[:1],
    VEHICLES: [
        *_COMPLETE_RECORDS[:4],
        stored(_BASE_KEY + 20, policy_number=_BASE_KEY),
        stored(_BASE_KEY + 21),
    ],
    INCIDENTS: [
        *_COMPLETE_RECORDS,
        *_UNCLAIMED_RECORDS,
        stored(_BASE_KEY + 13, incident_type="Never Claimed"),
        stored(_BASE_KEY + 14, created_at=datetime(1950, 6, 1)),
        stored(_BASE_KEY + 15, created_at=datetime(1950, 6, 1)),
    ],
    CLAIMS: [
        *_COMPLETE_RECORDS,
        stored(_BASE_KEY + 10, created_at=_DEADLINE),
        stored(_BASE_KEY + 11, created_at=_DEADLINE + _ONE_MICROSECOND),
        stored(_BASE_KEY + 12, created_at=_LOAD_TIME - _ONE_MICROSECOND),
        stored(_BASE_KEY + 14, created_at=datetime(1950, 6, 2)),
        stored(_BASE_KEY + 15, created_at=datetime(1940, 1, 1)),
        stored(
            _BASE_KEY + 16, created_at=datetime(1960, 1, 1), incident_id=_BASE_KEY + 15
        ),
        stored(
            _BASE_KEY + 30, **make_claim_amounts("9999999999.99"), fraud_reported=True
        ),
        stored(_BASE_KEY + 31, incident_id=_BASE_KEY, policy_number=_BASE_KEY + 1),
    ],
}

"""Report incidents that have no claim within 30 days of being loaded."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.functions.literals import timestamp
from claimlake.session import overriding
from claimlake.sources.warehouse import Warehouse
from claimlake.streaming.batches import start_job

UNCLAIMED = "unclaimed_incidents"

CLAIM_WINDOW = timedelta(days=30)

# Watermarks require TIMESTAMP columns, and Spark adds days to those in the session time zone. The
# exact window is therefore checked on TIMESTAMP_NTZ values, and an incident stays in state until
# the end of its deadline day, even across a DST transition.
_STATE_RETENTION = CLAIM_WINDOW + timedelta(days=1, hours=3)

# The initial watermark is the Unix epoch, so earlier event times are clamped to just after it.
_EPOCH_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', created_at)"
_EVENT_TIME = f"timestamp_micros(greatest({_EPOCH_MICROS}, 1000))"

# The claim window is longer than a day, so if it overlaps a day's [first_claim, last_claim] range
# it must contain at least one of that day's claims.
_CLAIMED_IN_TIME = (
    "claimed_id = incident_id AND last_claim >= loaded_at AND first_claim <= deadline"
)
_REPORT_COLUMNS = ("incident_id", "policy_number", "incident_date", "deadline")


def start_unclaimed_watch(
    incidents: DataFrame,
    claims: DataFrame,
    target: str,
    every: str | None = None,
    disorder: str = "1 hour",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each unclaimed incident to the report once both streams have passed its deadline day.

    Each stream must arrive in ``created_at`` order, within the watermark delay ``disorder``; the
    two may advance independently. Only the last month is kept in state, and claims are
    pre-aggregated per incident and day so that incidents with many claims do not cause skew.

    Spark only checkpoints the slower stream's watermark, so after a restart no further incidents
    are reported until both streams have received new data.

    Args:
        state_partitions: the number of state store partitions, defaulting to the session's shuffle
            partitions. It cannot be changed after the query first starts.
    """
    incident_events_df = _prepare_incident_events(incidents).withWatermark(
        "loaded_instant", disorder
    )
    daily_claims_df = _aggregate_claims_by_day(
        _prepare_claim_events(claims).withWatermark("claimed_instant", disorder)
    )
    join_condition = F.expr(
        f"{_CLAIMED_IN_TIME} AND day_end >= loaded_instant"
        f" AND day_end <= loaded_instant + {_to_sql_interval(_STATE_RETENTION)}"
    )
    overdue = incident_events_df.join(daily_claims_df, join_condition, "left").filter(
        "claimed_id IS NULL"
    )
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with overriding(incidents.sparkSession, settings):
        return start_job(
            overdue.select(*_REPORT_COLUMNS),
            target,
            UNCLAIMED,
            _publish_overdue_incidents,
            every,
            [UNCLAIMED],
        )


def get_watermark(query: StreamingQuery) -> datetime | None:
    """Return a stopped query's last watermark across both streams, or None if it ran no batch."""
    progress = query.lastProgress
    watermark = progress.eventTime.get("watermark") if progress else None
    return datetime.fromisoformat(watermark).replace(tzinfo=None) if watermark else None


def finalize_unclaimed_incidents(
    incidents: DataFrame,
    claims: DataFrame,
    target: str,
    watermark: datetime | None = None,
) -> DataFrame:
    """Resolve the incidents still pending after both streams end, and return the full report.

    The watermark will never pass their deadlines, so they are resolved from the input rows, passed
    as static DataFrames. Given the stream's last ``watermark``, only the final weeks are read.
    """
    warehouse = Warehouse(incidents.sparkSession, target)
    if watermark and watermark.year > 1970:
        is_recent = f"created_at >= {timestamp(watermark - _STATE_RETENTION - timedelta(days=1))}"
        incidents = incidents.filter(is_recent)
        claims = claims.filter(is_recent)
    daily_claims_df = _aggregate_claims_by_day(_prepare_claim_events(claims))
    overdue = _prepare_incident_events(incidents).join(
        daily_claims_df, F.expr(_CLAIMED_IN_TIME), "left_anti"
    )
    if warehouse.has(UNCLAIMED):
        overdue = overdue.join(warehouse.read(UNCLAIMED), "incident_id", "left_anti")
    _publish_overdue_incidents(warehouse, overdue.select(*_REPORT_COLUMNS))
    return warehouse.read(UNCLAIMED)


def _prepare_incident_events(incidents: DataFrame) -> DataFrame:
    return incidents.selectExpr(
        "incident_id",
        "policy_number",
        "incident_date",
        "created_at AS loaded_at",
        f"created_at + {_to_sql_interval(CLAIM_WINDOW)} AS deadline",
        f"{_EVENT_TIME} AS loaded_instant",
    )


def _prepare_claim_events(claims: DataFrame) -> DataFrame:
    return claims.selectExpr(
        "incident_id AS claimed_id", "created_at", f"{_EVENT_TIME} AS claimed_instant"
    )


def _aggregate_claims_by_day(events_df: DataFrame) -> DataFrame:
    return (
        events_df.groupBy(
            "claimed_id", F.to_date("created_at"), F.window("claimed_instant", "1 day")
        )
        .agg(
            F.min("created_at").alias("first_claim"),
            F.max("created_at").alias("last_claim"),
        )
        .select(
            "claimed_id",
            "first_claim",
            "last_claim",
            F.window_time("window").alias("day_end"),
        )
    )


def _to_sql_interval(duration: timedelta) -> str:
    return f"INTERVAL {duration // timedelta(hours=1)} HOURS"


def _publish_overdue_incidents(warehouse: Warehouse, overdue: DataFrame) -> None:
    warehouse.append(UNCLAIMED, overdue)
    warehouse.publish()

"""KPIs updated incrementally from the claims stream.

There is no watermark: a claim updates its incident's month however old that month is, and stays
pending if the incident has not been stored yet. Each stream writes to its own tables, which cover
exactly the claims it received, so neither affects the summary of the stored claims.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlake.functions.measures import FRAUD_KPIS
from claimlake.functions.ratings import DEFAULT_THRESHOLDS, Thresholds
from claimlake.plans.running_tallies import IncrementalAggregate
from claimlake.plans.summary import SUMMARY, define_summary_view
from claimlake.schema import INCIDENTS, Layout
from claimlake.sources.warehouse import Warehouse
from claimlake.streaming.batches import start_job
from claimlake.streaming.sorted_copy import SortedCopy

STREAMED_SUMMARY = Layout("streamed_kpi_summary", SUMMARY.fields)
WATCH_LIST = "red_fraud_regions"
INCIDENTS_BY_ID = SortedCopy(
    INCIDENTS, "incident_id", ("incident_date", "incident_state")
)

_MONTHLY_TOTALS = IncrementalAggregate("streamed_month_tallies", ("claim_month",))
_REGION_TOTALS = IncrementalAggregate(
    "streamed_region_tallies", ("incident_state", "claim_month")
)


def start_monthly_kpis(
    claims: DataFrame, source: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of claims into the streamed monthly summary.

    Each batch looks up its incidents in the current contents of the ``source`` data folder.
    """

    def merge_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        look_up_incidents = partial(INCIDENTS_BY_ID.look_up, warehouse, source)
        define_summary_view(
            warehouse,
            STREAMED_SUMMARY,
            _MONTHLY_TOTALS.add(warehouse, batch, look_up_incidents),
        )
        warehouse.publish()

    return start_job(claims, target, "monthly_kpis", merge_batch, every)


def start_fraud_watch(
    claims: DataFrame,
    source: str,
    target: str,
    every: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain a watch list of the (state, month) pairs whose fraud rate is currently rated red.

    An entry is upserted while it is red and deleted once it recovers. Each batch looks up its
    incidents in the current contents of the ``source`` data folder.
    """

    def update_watch_list(warehouse: Warehouse, batch: DataFrame) -> None:
        _REGION_TOTALS.add(
            warehouse, batch, partial(INCIDENTS_BY_ID.look_up, warehouse, source)
        )
        red_df = warehouse.read(_REGION_TOTALS.name).filter(
            f"{thresholds.fraud_status} = 'Red'"
        )
        warehouse.replace(
            WATCH_LIST, red_df.selectExpr(*_REGION_TOTALS.by, *FRAUD_KPIS)
        )
        warehouse.publish()

    return start_job(claims, target, WATCH_LIST, update_watch_list, every)

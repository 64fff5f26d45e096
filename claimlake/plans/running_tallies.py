"""Incrementally maintained claim aggregates, grouped by incident attributes.

Claims that arrive before their incident are held in a pending table and retried with each later
batch, so the aggregates always match a full recomputation over all claims and incidents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.measures import HEADLINE_KPIS, INCIDENT_MONTH
from claimlake.operators.tallies import MEASURES, sum_measures, with_measures
from claimlake.sources.warehouse import ParquetDataset, Warehouse


@dataclass(frozen=True)
class IncrementalAggregate:
    """Aggregate table ``name``, holding additive measures and headline KPIs at the ``by`` grain."""

    name: str
    by: tuple[str, ...]

    @property
    def waiting(self) -> str:
        """Name of the pending table, which holds claim aggregates for each missing incident."""
        return f"{self.name}_waiting"

    def add(
        self,
        warehouse: Warehouse,
        claims: DataFrame,
        get_incidents: Callable[[DataFrame], DataFrame],
    ) -> ParquetDataset:
        """Merge previously unprocessed claims into the aggregate. The caller must publish.

        Claims are pre-aggregated by incident so that hot keys do not skew the join.

        Args:
            get_incidents: Returns stored incidents, including all those referenced by its input.
        """
        pending_df = with_measures(claims).select("incident_id", *MEASURES)
        if warehouse.has(self.waiting):
            pending_df = pending_df.union(
                warehouse.read(self.waiting).select(*pending_df.columns)
            )
        incidents = get_incidents(pending_df).selectExpr(
            "*", f"{INCIDENT_MONTH} AS claim_month"
        )
        lookup_df = incidents.selectExpr("incident_id", *self.by, "true AS matched")
        joined_df = sum_measures(pending_df, ["incident_id"]).join(
            lookup_df, "incident_id", "left"
        )
        return self._merge(warehouse, joined_df)

    def rebuild(self, warehouse: Warehouse, joined_df: DataFrame) -> ParquetDataset:
        """Rebuild from pre-joined claims with the ``by`` columns and a ``matched`` flag."""
        self.drop(warehouse)
        return self._merge(warehouse, with_measures(joined_df))

    def drop(self, warehouse: Warehouse) -> None:
        warehouse.drop(self.name)
        warehouse.drop(self.waiting)

    def _merge(self, warehouse: Warehouse, joined_df: DataFrame) -> ParquetDataset:
        grain = [*self.by, "matched", "incident_id"]
        unmatched_id = F.expr("IF(matched, NULL, incident_id)")
        measures_df = joined_df.withColumn("incident_id", unmatched_id).select(
            *grain, *MEASURES
        )
        if warehouse.has(self.name):
            measures_df = measures_df.union(
                warehouse.read(self.name).select(*measures_df.columns)
            )
        merged_df = sum_measures(measures_df, grain).selectExpr(
            "* EXCEPT (total_claims)", *HEADLINE_KPIS
        )
        matched, unmatched = warehouse.write_apart(
            self.name, merged_df, F.col("matched")
        )
        self.drop(warehouse)
        warehouse.attach(self.name, matched)
        warehouse.attach(self.waiting, unmatched)
        return matched

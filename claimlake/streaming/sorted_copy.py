"""Key-sorted projections of stored tables, so a batch lookup reads only the data it needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimlake.operators.lookups import filter_by_keys
from claimlake.schema import WAREHOUSE_FIELDS, Layout, Table
from claimlake.sources.tables import list_table_folders
from claimlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SortedCopy:
    """A sorted copy of a table's ``key`` and ``columns``, stored alongside a stream's tables."""

    table: Table
    key: str
    columns: tuple[str, ...] = ()

    @property
    def layout(self) -> Layout:
        fields = tuple(WAREHOUSE_FIELDS[name] for name in (self.key, *self.columns))
        return Layout(f"{self.table.name}_by_{self.key}", fields)

    def look_up(self, warehouse: Warehouse, source: str, batch: DataFrame) -> DataFrame:
        """Return the current rows in the ``source`` data folder that match the keys in ``batch``.

        Published folders are immutable, so each is copied into ``warehouse`` once, and its copy is
        evicted when the table no longer lists it. The caller is responsible for publishing.
        """
        schema, copies = self.layout, {}
        cached_copies = warehouse.facts(schema.name)
        warehouse.create(schema)
        for folder in list_table_folders(warehouse.spark, source, self.table):
            if folder in cached_copies:
                copies[folder] = cached_copies[folder]
                warehouse.attach(schema.name, cached_copies[folder])
            else:
                df = warehouse.spark.read.schema(schema.ddl).parquet(folder)
                copies[folder] = warehouse.append(schema.name, df.orderBy(self.key))
        warehouse.record_facts(schema.name, **copies)
        lookup_df = warehouse.read(schema.name)
        return filter_by_keys(lookup_df, batch, self.key) if copies else lookup_df

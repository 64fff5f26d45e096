"""Compact tables after many appends to speed up file listing and filtering."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from claimlake.operators.sizing import estimated_bytes
from claimlake.schema import TABLES, Table
from claimlake.sources.sections import section_of
from claimlake.sources.warehouse import ParquetDataset, Warehouse

# Maximum number of appended folders per table before the smallest are merged.
MAX_FOLDERS = 16


def compact_tables(warehouse: Warehouse, tables: Iterable[Table] = TABLES) -> None:
    """Compact each table into a single folder and publish the result.

    Each new file covers a narrow range of the table's ``sorted_by`` columns, so filters on them
    skip most files. Using the key as the last sort column spreads a skewed value across files.
    """
    for table in tables:
        sort_cols = (*table.sorted_by, table.key)
        stats = warehouse.facts(table.name)
        df = (
            warehouse.read(table.name)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        warehouse.replace(table.name, df)
        warehouse.record_facts(table.name, **stats)
    warehouse.publish()


def merge_small_folders(warehouse: Warehouse, table_names: Iterable[str]) -> None:
    """Merge the smallest folders of each table over ``MAX_FOLDERS``, and publish any changes.

    A folder is merged only if the smaller ones add up to at least its size, which keeps write
    amplification logarithmic in long-running streams. Section (partition) folders are skipped.
    """
    merged = [
        name
        for name in table_names
        if warehouse.has(name) and _merge_smallest(warehouse, name)
    ]
    if merged:
        warehouse.publish()


def _merge_smallest(warehouse: Warehouse, name: str) -> bool:
    dataset = warehouse.files(name)
    stats = warehouse.facts(name)
    appended = [folder for folder in dataset["folders"] if not section_of(folder)]
    if len(appended) <= MAX_FOLDERS:
        return False

    def to_dataset(folders: Iterable[str]) -> ParquetDataset:
        return ParquetDataset(columns=dataset["columns"], folders=list(folders))

    sizes = {
        folder: estimated_bytes(warehouse.read_files(to_dataset([folder])))
        for folder in appended
    }
    by_size = sorted(appended, key=sizes.get)
    prefix_sums = accumulate(map(sizes.get, by_size), initial=0)
    eligible_indices = [
        i
        for i, total in zip(range(len(sizes)), prefix_sums)
        if sizes[by_size[i]] <= total
    ]
    to_merge = by_size[: max([1, *eligible_indices]) + 1]
    warehouse.truncate(name)
    warehouse.attach(
        name,
        to_dataset(folder for folder in dataset["folders"] if folder not in to_merge),
    )
    warehouse.append(name, warehouse.read_files(to_dataset(to_merge)))
    warehouse.record_facts(name, **stats)
    return True

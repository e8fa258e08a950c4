"""Track completed tables so that an interrupted run can resume without rebuilding them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimloom.sources.files import list_names, read_text, write_text
from claimloom.sources.staged import load_staged
from claimloom.sources.store import TableStore


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks completed tables with marker files in the store's ``_progress`` folder.

    A marker is a hash of the source fingerprint and the table's file names, which change on every
    write. It becomes invalid if the table is overwritten, partially written or missing a file.

    Attributes:
        store: the store that holds the tables.
        source: a fingerprint that changes whenever the tables' inputs change.
        resuming: whether to reuse tables that have a valid marker.
    """

    store: TableStore
    source: str
    resuming: bool

    def table(self, name: str, save: Callable[[str], DataFrame]) -> DataFrame:
        """Load a raw or staged table if it can be reused, or write it with ``save(name)``."""
        spark = self.store.spark
        marker_path = self.store.path(f"_progress/{name}.txt")
        if self.resuming and read_text(spark, marker_path) == self._receipt(name):
            return load_staged(self.store, name)
        saved_df = save(name)
        write_text(spark, marker_path, self._receipt(name))
        return saved_df

    def _receipt(self, name: str) -> str:
        spark = self.store.spark
        folder = self.store.path(name)
        files = [
            file
            for pattern in ("*", "*=*/*")
            for file in list_names(spark, folder, pattern)
        ]
        return hashlib.sha256(repr((self.source, sorted(files))).encode()).hexdigest()

"""Write facts in their storage layout and track their maximum keys without scanning the table."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from closebell.operators.layout import PARTITION_COLUMN, FactLayout
from closebell.schemas import FACTS
from closebell.sources.store import Store, Table

_MAX_KEYS_MARKER = "highest_fact_keys"


class MaxKeys(NamedTuple):
    """High-water marks for ``price_key`` and ``stock_key`` in the fact table."""

    price_key: int = 0
    stock_key: int = 0

    def mark(self, fact_table: Table) -> dict[str, object]:
        """Build the marker to commit with this state of ``fact_table``. The next load reads its keys from it."""
        return {_MAX_KEYS_MARKER: {"state": fact_table.fingerprint, "keys": list(self)}}


def get_max_keys(store: Store) -> MaxKeys:
    """Return the maximum keys recorded by the last load, so that the next load can start without scanning the facts.

    If the marker is missing, or the files have since changed other than through :func:`commit_rewritten`, the file
    footer statistics are checked as well. Keys of deleted facts remain reserved.
    """
    table = store.table(FACTS)
    marker = store.mark(_MAX_KEYS_MARKER) or {"state": None, "keys": MaxKeys()}
    if marker["state"] == table.fingerprint:
        return MaxKeys(*marker["keys"])
    footer_maxima = store.maxima(table, MaxKeys._fields)
    return MaxKeys(
        *(
            max(marker_max, footer_max or 0)
            for marker_max, footer_max in zip(marker["keys"], footer_maxima)
        )
    )


def commit_rewritten(store: Store, *tables: Table) -> None:
    """Commit tables whose rows were only moved between files or deleted, carrying forward a valid max-keys marker."""
    old_facts = store.table(FACTS)
    marker = store.mark(_MAX_KEYS_MARKER)
    new_facts = next((table for table in tables if table.name == FACTS.name), old_facts)
    is_marker_valid = marker and marker["state"] == old_facts.fingerprint
    store.commit(
        *tables,
        marks=MaxKeys(*marker["keys"]).mark(new_facts) if is_marker_valid else None
    )


def write_facts(
    store: Store,
    facts_df: DataFrame,
    slices: int | None = None,
    figures: Mapping | None = None,
) -> Table:
    """Write clustered facts without committing. Precomputed statistics in ``figures`` avoid a profiling pass."""
    rows_per_group = store.table(FACTS).group_rows
    layout = (
        FactLayout.of(figures, rows_per_group)
        if figures
        else FactLayout.fitted_to(facts_df, rows_per_group)
    )
    return store.write(
        FACTS.name,
        layout.clustered(facts_df, slices),
        [PARTITION_COLUMN],
        layout.group_rows,
    )


def rewrite_facts(
    store: Store, files: Table, transform: Callable[[DataFrame], DataFrame]
) -> Table:
    """Apply ``transform`` to stored files and write the result. The existing layout is reused to avoid a shuffle."""
    stored_df = store.read(files)
    if PARTITION_COLUMN not in stored_df.columns:
        return store.write(FACTS.name, transform(stored_df))
    layout = FactLayout.fitted_to(stored_df, files.group_rows)
    return store.write(
        FACTS.name,
        layout.sorted(transform(stored_df)),
        [PARTITION_COLUMN],
        layout.group_rows,
    )

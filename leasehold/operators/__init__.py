"""Reusable DataFrame steps."""

from leasehold.operators.joins import join_chained_lookups, join_lookup, left_join_many
from leasehold.operators.projection import project_columns, project_conform, rename_keys
from leasehold.operators.versions import distinct_by_key, latest_per_key

__all__ = [
    "distinct_by_key", "join_chained_lookups", "join_lookup",
    "latest_per_key", "left_join_many", "project_columns", "project_conform", "rename_keys",
]

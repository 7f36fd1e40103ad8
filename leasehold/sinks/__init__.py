"""Writers for warehouse tables."""

from leasehold.sinks.writers import Target, replace_slice, write_append, write_overwrite, write_truncate

__all__ = ["Target", "replace_slice", "write_append", "write_overwrite", "write_truncate"]

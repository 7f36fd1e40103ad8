"""leasehold: a Spark warehouse for rental-property management extracts.

The package turns raw extracts of a property-management system (buildings,
apartments, tenancies, invoices and their lines, receipts, utility bills,
mobile-money statements, move-outs and scanned documents) into warehouse
dimension and fact tables, and answers the operational questions a property
business asks of them: what each tenancy owes, what was collected where, which
payments cannot be matched, which units stand empty, and how clean the
extracts are.

Layout:

* ``sources``   -- reading the raw extracts (Parquet folders, CSV files with a
  header, fixed-prefix and dated-folder layouts) and checking required columns.
* ``functions`` -- column rules shared by every job: the date-text rule, the
  money-text rule, text normalisers and byte-list decoding.
* ``operators`` -- reusable DataFrame steps: projections, lookups with a
  size-checked broadcast, newest-version selection, interval allocation.
* ``plans``     -- the jobs themselves, one module per business area.
* ``sinks``     -- writers: overwrite, append, truncate-and-load, slice replace.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

"""carrierlake: Spark jobs over a health-plan regulator's open data.

The package turns the regulator's raw publications (an operator registry
published as snapshots, quarterly accounting ledgers delivered as CSV files
and ZIP archives, portal pages that link PDF attachments, tables extracted
from those attachments and the log of a tax-id search box) into clean,
validated Parquet tables and the reports built on them.

Every operator is a plain ``DataFrame -> DataFrame`` function, so jobs chain
with ``DataFrame.transform`` and Catalyst sees one declarative plan:

* ``carrierlake.functions``: column expressions (text cleaning, money and
  date parsing, tax-id masks and check digits, URL resolution, LIKE terms).
* ``carrierlake.sources``: readers (Parquet tables, ZIP archives, CSV
  members, URL fetches, document decoding).
* ``carrierlake.sinks``: CSV, ZIP and JSON-lines writers.
* ``carrierlake.operators``: the relational work (loading, integrity checks,
  rankings, search, link harvesting, table flattening, analytics).
* ``carrierlake.plans``: whole jobs and one ``(spark, base_dir)`` function
  per report that reads the raw tables under ``base_dir``.
* ``carrierlake.streaming``: Structured Streaming versions of the ingest,
  search and link jobs, with checkpointed state.
"""

__version__ = "0.1.0"

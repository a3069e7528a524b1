"""tillroll: retail invoice-line analytics on Apache Spark.

The package turns landed invoice-line exports into a cleaned, enriched and
published sales table, and answers the reporting and analysis questions asked
of that table.  Every operator is a plain function over DataFrames or Columns
built from Spark's own relational operators, so Catalyst plans, prunes and
pushes down the whole job and the work spreads over the cluster.

Layout:

* ``functions`` - Column expressions: cell typing, calendar parts, money.
* ``operators`` - DataFrame operators: cleaning, modes and fills, product
  performance, quality checks, reports, analyses, graphs, sketches, models.
* ``sources``   - reading landed files and tables, ingestion, the published
  table.
* ``plans``     - composite jobs (enrichment, refresh, incremental merge) and
  the named jobs that read a folder of input tables.
* ``streaming`` - Structured Streaming versions of ingestion and rollups.
"""

__version__ = "0.1.0"

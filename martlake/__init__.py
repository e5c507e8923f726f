"""martlake: a retail analytics warehouse built on Spark DataFrames.

The package ingests a customer export, a product catalog and a feed of priced
order lines, loads them into a Parquet star schema (``dim_customers``,
``dim_products``, ``dim_dates``, ``fact_transactions``) and answers revenue,
cohort, lifetime-value, data-quality and dashboard questions over it.

Layout:

* ``martlake.functions``  - Column expressions: exact rounding, calendar parts, bands, labels.
* ``martlake.sources``    - raw table readers, CSV export/import, landed CSV line parsing.
* ``martlake.operators``  - DataFrame -> DataFrame analyses and load transforms.
* ``martlake.plans``      - whole jobs: warehouse create/refresh/upsert, entry points,
  and one function per named query over a folder of raw tables.
* ``martlake.streaming``  - Structured Streaming versions of the load and monitors.
"""

__version__ = "0.1.0"

"""rentscope: rental-listing price analytics on Spark.

The package turns landed listing snapshots into curated, typed tables, keeps a
staging/archive manifest of snapshots, prepares model features, searches and
stacks regression models for the nightly price, and answers whole tables of
price-quote requests with a predicted price beside the average price of
comparable current listings.

Subpackages:

* ``functions``  -- Column -> Column building blocks (cleaning, paths, HTML links).
* ``sources``    -- readers and writers (tables, staged text, curated Parquet, CSV export).
* ``operators``  -- DataFrame -> DataFrame steps (curation, snapshots, market, features,
  models, quotes).
* ``plans``      -- end-to-end batch jobs (refresh, training, quoting).
* ``streaming``  -- Structured Streaming versions of curation, staging and quoting.
"""

__version__ = "0.1.0"

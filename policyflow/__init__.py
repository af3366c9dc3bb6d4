"""policyflow: a Spark-native batch analytics engine for policyholder premium records.

The library lands and reads timestamped raw snapshots, validates and enriches
policy rows, builds a customer/region/claim star schema with gap-free surrogate
keys, checks its integrity and reports on premiums. Every step is a
DataFrame-to-DataFrame function that Catalyst plans and executors run.

Layout:

* ``domain``     -- schemas, band edges, labels and other business constants.
* ``functions``  -- column expressions (normalisation, bands, risk, paths, CSV fields).
* ``sources``    -- readers and writers: landing tables, listings, CSV, Parquet snapshots.
* ``operators``  -- DataFrame operators: validation, enrichment, keys, dimensions,
                    facts, checks, reports and profiles.
* ``plans``      -- runnable jobs and reports over a landing folder.
* ``streaming``  -- Structured Streaming versions of the transform and reports.
"""

__version__ = "0.1.0"

"""paddock: motor-racing results analytics on Apache Spark.

The package turns weekly deliveries of a racing results feed into processed
tables (dimensions replaced per delivery, facts upserted by key), presentation
tables (race results, driver and team standings, scored top-ten finishes) and
reports, using only the DataFrame and SQL APIs.

Subpackages:

* ``sources``   - declared raw schemas, readers of deliveries, file formats, catalog registration
* ``functions`` - column expressions shared by the jobs (renames, names, timestamps, scores)
* ``operators`` - keyed dedupe, latest-row-per-key, ranking, partitioned table changes, versions
* ``plans``     - the ingestion, presentation, report, audit and pipeline jobs
* ``streaming`` - Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"

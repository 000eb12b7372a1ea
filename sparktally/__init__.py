"""sparktally: log, text, rating and cell-table analytics as Spark DataFrame jobs.

Every job is a function from DataFrames to a DataFrame, planned by Catalyst and run
by Spark's executors.  Sub-packages:

* ``functions`` - column expressions: field splitting, strict number parsing, tokenizers.
* ``sources``   - reading tables and text, writing text folders, quarantines and copies.
* ``operators`` - the analytics themselves, one module per domain.
* ``plans``     - ready-made jobs over a folder of Parquet tables, one per report.
* ``streaming`` - the same reports kept up to date over Structured Streaming.

``python -m sparktally list`` / ``run <job> --tables DIR --out DIR`` runs a job from
the command line.
"""

__version__ = "0.1.0"

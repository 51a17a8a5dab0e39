"""Sales analytics over a sponsor hierarchy, on Spark.

The package turns raw orders, the consumer file with its sponsor links, a
business calendar, weekly exchange rates and an external leader report into
weekly per-leader network reports. Every operator is a function from
DataFrames to DataFrames that works on all leaders at once, so a run is one
distributed plan rather than a loop over leaders.

Layout:

* ``sources``   -- reading the inputs (Parquet tables, CSV, JDBC) and writing CSV.
* ``functions`` -- column expressions (currency conversion, age, sale type, ...).
* ``operators`` -- the relational building blocks (calendar joins, activity
  rollups, the consumer dimension, hierarchy closures, network metrics, audits).
* ``plans``     -- named jobs that wire the operators into complete runs.
* ``streaming`` -- incremental versions of the weekly jobs over an order feed.

``python -m sponsornet <job> <input folder> <output folder>`` runs one job.
"""

from sponsornet.params import RunParams

__all__ = ["RunParams"]

"""starforge: dimensional ETL and analytics on Apache Spark.

The package builds two star schemas -- music listening activity and
international arrivals -- from raw catalogue, log and reference-list
tables, together with listening-history lookups, streaming refreshes,
field profiles and data-quality reports.  Everything is expressed with
DataFrames and Spark SQL so that Catalyst plans the work and it scales
out with the cluster.
"""

__version__ = "0.1.0"

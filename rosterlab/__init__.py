"""rosterlab: dynasty fantasy-football league analytics on Spark.

Operators in :mod:`rosterlab.operators` take and return DataFrames; the jobs
in :mod:`rosterlab.plans` read stored snapshots and run or write reports for
every franchise of every league at once.
"""

__version__ = "0.1.0"

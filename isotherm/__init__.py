"""Weather-station temperature analytics on Spark.

Reads raw daily observation lines (from text files or a table of lines),
computes mean minimum and maximum temperature per station and per station
and year, keeps mergeable sum-and-count summaries that can be stored and
combined, applies re-delivered files, and writes sorted or sharded text
reports. Batch jobs live in :mod:`isotherm.plans`, streaming jobs in
:mod:`isotherm.streaming`; both are built from the DataFrame operators in
:mod:`isotherm.operators` and the column expressions in
:mod:`isotherm.functions`.
"""

__version__ = "0.1.0"

"""tallyframe: table jobs on Spark DataFrames.

Workloads: monthly credit cure, line-file statistics, word counts, radix encoding,
sales against a catalogue and hotel bookings. Every operator is a lazy function from
DataFrames to DataFrames; jobs in ``plans`` add the reads, checks and writes around them.
"""

__all__ = ["config", "runtime"]

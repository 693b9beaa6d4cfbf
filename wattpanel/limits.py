"""Size thresholds at which jobs switch execution strategy. Each can be set per session; none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

_MIB = 1024 * 1024


@dataclass(frozen=True)
class Limit:
    """An integer-valued Spark session setting."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables up to this size are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_BYTES = Limit("spark.wattpanel.broadcastBytes", 128 * _MIB)

# A quantile search sorts at most this many candidate values. Larger ranges are first narrowed with a histogram.
MAX_SORTED_VALUES = Limit("spark.wattpanel.sortedValues", 500_000)

# A regression is solved in memory if its per-location sums fit within this size, and on Spark otherwise.
MAX_SOLVER_BYTES = Limit("spark.wattpanel.solverBytes", 256 * _MIB)

# CSV files up to this size are parsed by a single task, without a shuffle. Larger ones are read in blocks.
MAX_WHOLE_FILE_BYTES = Limit("spark.wattpanel.wholeFileBytes", 32 * _MIB)

# A table's change sets are merged into one when their count exceeds this limit.
MAX_CHANGE_SETS = Limit("spark.wattpanel.changeSets", 16)

# Change sets are compacted into the base table once they exceed this size and are a significant fraction of the table.
MAX_CHANGE_BYTES = Limit("spark.wattpanel.changeBytes", 32 * _MIB)

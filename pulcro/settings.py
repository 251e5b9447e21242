"""Performance tuning settings. They are read from the Spark session config and never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in this session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast instead of shuffled.
BROADCAST_BYTES = Setting("spark.pulcro.broadcastBytes", 64 << 20)

# Groups with more rows than this are skewed: lookups salt them into buckets of this size; sorts range-partition them.
ROWS_PER_SALT = Setting("spark.pulcro.rowsPerSalt", 100_000)

# Bytes of file content read per task. Larger delimited files are split across tasks.
BYTES_PER_READ = Setting("spark.pulcro.bytesPerRead", 32 << 20)

# Delimited output with more rows than this is serialized by multiple tasks and then concatenated into one file.
ROWS_PER_CSV = Setting("spark.pulcro.rowsPerCsv", 2_000_000)

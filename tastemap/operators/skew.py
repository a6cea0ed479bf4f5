"""Skew handling: isolate hot keys so that the remaining rows can be shuffled directly by key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tastemap.runtime.limits import ROWS_PER_TASK, limit
from tastemap.runtime.scratch import Counted

_HASH_SLOTS = 4096

# Hot-key threshold as a fraction of ``rowsPerTask``: a few percent of the rows in a task that groups rating histories.
_HOT_KEY_FRACTION = 1 / 256


def split_hot_keys(df: DataFrame, key: str) -> tuple[Counted, DataFrame]:
    """Split ``df`` into non-skewed rows and hot-key rows, which should be pre-aggregated before a shuffle.

    The first result carries the row count of all of ``df``. A single pass hashes ``key`` into a fixed number of
    buckets and counts their rows, so the data collected to the driver does not grow with the input. A hot key makes
    its bucket oversized, and every key in that bucket is split off with it. Null is treated like any other key. If
    there are no hot keys, the optimizer prunes the second result.
    """
    bucket = pmod(xxhash64(key), lit(_HASH_SLOTS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    threshold = (
        total_rows / _HASH_SLOTS
        + limit(df.sparkSession, ROWS_PER_TASK) * _HOT_KEY_FRACTION
    )
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    return Counted(df.where(~is_hot), total_rows), df.where(is_hot)

"""Hash-based data skipping: look up a batch's ids in a history table without a full scan.

Ids are not correlated with write time, so each history file is sorted by `slot`, a hash bucket of the id.
Filtering on a batch's slots then skips the other pages. Looking up a few ids reads about one page per file.
A very large batch matches most pages and costs one full scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tillhouse.operators.periods import overlaps

# Also limits the number of values collected to the driver per batch.
SLOT_COUNT = 1 << 14


def sort_by_slot(df: DataFrame, key: str) -> DataFrame:
    """Add the key's `slot` and sort each partition by it for appending to a history table. Does not shuffle."""
    return df.withColumn("slot", _slot(key)).sortWithinPartitions("slot")


def prune_by_slot(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the stored history rows whose key is in the batch, without the `slot` column."""
    slots = batch.select(_slot(key)).distinct().collect()
    return history.filter(overlaps([(slot, slot) for (slot,) in slots], "slot")).drop(
        "slot"
    )


def _slot(key: str) -> Column:
    return pmod(xxhash64(key), SLOT_COUNT).cast("int")

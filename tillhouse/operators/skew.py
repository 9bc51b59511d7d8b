"""Salted joins that spread a hot key across tasks, regardless of how the input is partitioned.

Adaptive query execution cannot split a hot key more finely than the output of a single map task.
Salting has no such limit, at the cost of one extra scan of the key columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

HOT_KEY_FRACTION = 0.01
NUM_SALTS = 64


class HotKeys:
    """Up to 100 frequent values per key column, including every value in over 1% of the rows."""

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self._values = dict(
            zip(keys, rows.freqItems(list(keys), HOT_KEY_FRACTION).first(), strict=True)
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left or semi join, replicating the `lookup` rows of hot keys."""
        is_hot = col(key).isin(self._values[key])
        salt = when(is_hot, pmod(F.hash(*rows.columns), lit(NUM_SALTS))).otherwise(0)
        all_salts = explode(sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0)))
        salted = rows.withColumn("salt", salt)
        return salted.join(
            lookup.withColumn("salt", all_salts), [key, "salt"], how
        ).drop("salt")

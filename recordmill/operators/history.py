"""What a value was before, in histories of any length.

A window over the whole history of a key sorts it in one task, and one company
may have a third of all messages.  So rows are dealt by ranges of key and
order, which cut long histories into pieces.  Values are looked up within each
piece, and the last ones of earlier pieces are joined in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordmill.tables import fresh_dir

BEFORE = "before_"


def with_values_before(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], after: bool = False
) -> DataFrame:
    """``rows`` with ``before_<value>``: the last non-null one in the earlier rows of the same keys, or null.

    With ``after``, it is the first non-null one in the later rows.  ``order``
    tells all rows of a key apart, and keys are not null.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "history") + "/rows"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(tasks, *keys, *order).withColumn("_piece", F.spark_partition_id()).write.parquet(path)
    pieces = spark.read.parquet(path)

    def nearest(by: Sequence[str], among: Sequence[str]):
        sort = [F.col(c).desc() if after else F.col(c).asc() for c in by]
        return Window.partitionBy(*among).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)

    pick = F.min_by if after else F.max_by
    place = F.struct(*order)
    ends = pieces.groupBy(*keys, "_piece").agg(*(pick(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values))
    earlier = nearest(["_piece"], keys)
    starts = ends.select(*keys, "_piece", *(F.last(v, True).over(earlier).alias(f"_start_{v}") for v in values))
    starts = starts.where(F.coalesce(*(F.col(f"_start_{v}").isNotNull() | F.lit(None) for v in values)))
    within = nearest(order, [*keys, "_piece"])
    return (
        pieces.withColumns({BEFORE + v: F.last(v, True).over(within) for v in values})
        .join(starts, [*keys, "_piece"], "left")
        .withColumns({BEFORE + v: F.coalesce(BEFORE + v, f"_start_{v}") for v in values})
        .select(*rows.columns, *(BEFORE + v for v in values))
    )

"""Match points in time with periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uncovered(points: DataFrame, periods: DataFrame, key: str, point: str, start: str, end: str) -> DataFrame:
    """The rows of ``points`` that lie in none of their key's ``periods``, both ends included.

    Periods may overlap, repeat or end before they start; one with a NULL end
    covers nothing. Points and period starts are sorted together, and a point
    is covered if any period that began by then ends no earlier. So neither
    the pairs of points and periods nor the days of a period become rows.
    """
    valid = periods.where(F.col(key).isNotNull() & (F.col(start) <= F.col(end))).select(
        key, F.col(start).alias("_at"), F.col(end).alias("_end"), F.lit(None).cast(
            points.select(F.struct("*")).schema[0].dataType).alias("_point"))
    marked = points.select(key, F.col(point).alias("_at"), F.lit(None).cast(
        periods.schema[end].dataType).alias("_end"), F.struct("*").alias("_point"))
    begun = Window.partitionBy(key).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (marked.unionByName(valid).withColumn("_latest", F.max("_end").over(begun))
            .where("_point is not null and (_latest is null or _latest < _at)").select("_point.*"))

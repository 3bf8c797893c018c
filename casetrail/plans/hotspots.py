"""Neighbourhoods where crime is concentrated beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .feeds import FEED_CTES_SQL

CELLS_PER_DEGREE = 100
SIGNIFICANT = 1.96  # z-score of a hotspot


def crime_hotspots(crimes: DataFrame) -> DataFrame:
    """Getis-Ord Gi* statistic of every grid cell that has a crime.

    Each cell hands its count to itself and its eight neighbours, so the sums need one
    aggregation and no join.  Mean and deviation come from exact whole-number sums: their last
    digits do not depend on the order of the rows.  Crimes without a place on earth are left out.
    """
    cells = crimes.where("latitude between -90 and 90 and longitude between -180 and 180").groupBy(
        F.floor(F.col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
    ).agg(F.count(F.lit(1)).alias("crimes"))
    whole = F.col("crimes").cast("decimal(19,0)")
    area = cells.agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.sum("crimes").alias("total"), F.sum(whole * whole).alias("squares"))).scalar()
    around = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    here = (F.col("step.y") == 0) & (F.col("step.x") == 0)
    summed = cells.withColumn("step", F.explode(around)).groupBy(
        (F.col("cell_y") + F.col("step.y")).alias("cell_y"), (F.col("cell_x") + F.col("step.x")).alias("cell_x"),
    ).agg(F.sum(F.when(here, F.col("crimes"))).alias("crimes"), F.sum("crimes").alias("nearby"), F.count(F.lit(1)).alias("w"))
    n, total, w = F.col("area.n"), F.col("area.total"), F.col("w")
    spread = F.sqrt((F.col("area.squares") * n - total.cast("decimal(19,0)") * total).cast("double")) / n
    divisor = F.when(n > 1, spread * F.sqrt((n * w - w * w) / (n - 1)))
    z = F.try_divide(F.col("nearby") - total / n * w, divisor)
    return summed.where("crimes is not null").withColumn("area", area).select(
        "cell_y", "cell_x", "crimes", "nearby", z.alias("z_score"), F.coalesce(z > SIGNIFICANT, F.lit(False)).alias("is_hotspot"))


HOTSPOTS_SQL = f"""WITH {FEED_CTES_SQL},
cells AS (
  SELECT floor(latitude * {CELLS_PER_DEGREE})::INT AS cell_y, floor(longitude * {CELLS_PER_DEGREE})::INT AS cell_x, count(*) AS crimes
  FROM accepted_crimes WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL),
area AS (SELECT count(*) AS n, avg(crimes) AS m, stddev_pop(crimes) AS s FROM cells),
sums AS (
  SELECT a.cell_y, a.cell_x, a.crimes, sum(b.crimes)::BIGINT AS nearby, count(*) AS w
  FROM cells a JOIN cells b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1 GROUP BY ALL),
scored AS (
  SELECT *, (nearby - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score FROM sums, area)
SELECT cell_y, cell_x, crimes, nearby, z_score, coalesce(z_score > {SIGNIFICANT}, false) AS is_hotspot FROM scored"""

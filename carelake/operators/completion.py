"""How much claim value of each care month is still to arrive, from how late earlier months came in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import duckdb_sql as dsql
from carelake.functions.parse import money


def month_number(day: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit(date(1970, 1, 1)), F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def claims_completion(claims_clean: DataFrame, first: date, valued_at: date) -> DataFrame:
    """One row per care month from ``first`` up to the month before ``valued_at``, empty ones too.

    Months are compared at equal delay: the growth from delay d to d + 1 is that of all months old
    enough to show it. ``expected`` carries what a month had when valued through all later
    growth; ``outstanding`` is what that adds. ``received_later`` tells what came after all.

    The claims are first summed by care month and delay, a table whose size depends on the number
    of months alone.
    """
    start, end = first.year * 12 + first.month - 1, valued_at.year * 12 + valued_at.month - 1
    months = end - start
    care, arrived = month_number(F.col("claim_date")), utc_day("received_at")
    rows = claims_clean.where((care >= start) & (care < end)).select(
        (care - start).alias("m"),
        F.greatest(month_number(arrived) - care, F.lit(0)).alias("d"),
        (arrived >= F.lit(valued_at)).alias("later"),
        money("claim_amount").alias("amount"),
    )
    sums = rows.groupBy("m", "d", "later").agg(F.sum("amount").alias("amount"))
    grid = rows.sparkSession.range(months).select(
        F.col("id").cast("int").alias("m"), F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("d")
    )
    by_delay = Window.partitionBy("m").orderBy("d")
    known = grid.join(sums.where("not later"), ["m", "d"], "left").select(
        "m", "d", (F.lit(months - 1) - F.col("m")).alias("age"), F.coalesce(F.sum("amount").over(by_delay), F.lit(0)).alias("total")
    )
    known = known.withColumn("next", F.lead("total").over(by_delay))
    old_enough = known.where("age > d").groupBy("d").agg(F.sum("total").alias("total"), F.sum("next").alias("next"))
    growth = F.when(F.col("total") == 0, 1.0).otherwise(F.col("next").cast("double") / F.col("total").cast("double"))
    # One row per delay.
    factors = old_enough.select(F.col("d").alias("age"), F.product(growth).over(Window.orderBy(F.desc("d"))).alias("factor"))
    late = sums.where("later").groupBy("m").agg(F.sum("amount").cast("double").alias("received_later"))
    found = known.where("d = age").join(factors, "age", "left").join(late, "m", "left")
    reported, number = F.col("total").cast("double"), F.col("m") + start
    expected = reported * F.coalesce("factor", F.lit(1.0))
    return found.select(
        F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1).alias("month"),
        reported.alias("reported"),
        expected.alias("expected"),
        (expected - reported).alias("outstanding"),
        F.coalesce("received_later", F.lit(0.0)).alias("received_later"),
    )


# Reference SQL (DuckDB) for the care months 2020 to 2024, valued at the start of 2025.
CLAIMS_TO_COME_SQL = dsql.with_clean(
    """
, r AS (SELECT (year(claim_date) - 2020) * 12 + month(claim_date) - 1 AS m,
               greatest(0, (year(got) - year(claim_date)) * 12 + month(got) - month(claim_date)) AS d,
               got >= TIMESTAMP '2025-01-01' AS later, CAST(claim_amount AS DECIMAL(18,6)) AS amount
        FROM (SELECT *, timezone('UTC', received_at) AS got FROM cc) WHERE year(claim_date) BETWEEN 2020 AND 2024),
c AS (SELECT m.m, d.d, 59 - m.m AS age, coalesce((SELECT sum(amount) FROM r WHERE r.m = m.m AND r.d <= d.d AND NOT later), 0) AS total
      FROM range(60) m(m), range(60) d(d)),
f AS (SELECT a.d, CASE WHEN sum(a.total) = 0 THEN 1 ELSE CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) END AS f
      FROM c a JOIN c b ON b.m = a.m AND b.d = a.d + 1 WHERE a.age > a.d GROUP BY a.d),
e AS (SELECT m, CAST(total AS DOUBLE) AS reported,
             CAST(total AS DOUBLE) * coalesce((SELECT product(f) FROM f WHERE f.d >= c.age), 1) AS expected FROM c WHERE d = age)
SELECT format('{:04d}-{:02d}', 2020 + m // 12, m % 12 + 1) AS month, reported, expected, expected - reported AS outstanding,
       coalesce((SELECT CAST(sum(amount) AS DOUBLE) FROM r WHERE r.m = e.m AND later), 0) AS received_later
FROM e
"""
)

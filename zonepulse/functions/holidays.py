"""US federal holidays on their observed dates, generated as a small table.

Rules: fixed dates move from Saturday to the Friday before and from Sunday to
the Monday after; the others are the n-th (or last) weekday of a month.
Juneteenth applies from 2021 on. The table has eleven rows per year, so it is
always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (name, month, day) for fixed-date holidays observed on the nearest weekday.
FIXED_HOLIDAYS = [
    ("new_years_day", 1, 1),
    ("juneteenth", 6, 19),
    ("independence_day", 7, 4),
    ("veterans_day", 11, 11),
    ("christmas_day", 12, 25),
]
# (name, month, weekday as in next_day, n-th occurrence; -1 for the last).
WEEKDAY_HOLIDAYS = [
    ("martin_luther_king_jr_day", 1, "Mon", 3),
    ("presidents_day", 2, "Mon", 3),
    ("memorial_day", 5, "Mon", -1),
    ("labor_day", 9, "Mon", 1),
    ("columbus_day", 10, "Mon", 2),
    ("thanksgiving_day", 11, "Thu", 4),
]
JUNETEENTH_FIRST_YEAR = 2021


def holiday_dates(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per observed holiday date (``holiday_date``, ``holiday``)."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    parts = []
    for name, month, day in FIXED_HOLIDAYS:
        d = F.make_date("year", F.lit(month), F.lit(day))
        dow = F.dayofweek(d)  # 1 Sunday .. 7 Saturday
        observed = (F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_add(d, 1))
                    .otherwise(d))
        rows = years
        if name == "juneteenth":
            rows = rows.where(F.col("year") >= JUNETEENTH_FIRST_YEAR)
        parts.append(rows.select(observed.alias("holiday_date"), F.lit(name).alias("holiday")))
    for name, month, wd, n in WEEKDAY_HOLIDAYS:
        if n > 0:
            first = F.next_day(F.date_sub(F.make_date("year", F.lit(month), F.lit(1)), 1), wd)
            d = F.date_add(first, 7 * (n - 1))
        else:
            d = F.date_sub(F.next_day(F.last_day(F.make_date("year", F.lit(month), F.lit(1))), wd), 7)
        parts.append(years.select(d.alias("holiday_date"), F.lit(name).alias("holiday")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

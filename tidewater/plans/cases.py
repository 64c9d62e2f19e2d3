"""Jobs over disease case counts as regions report them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import load

TOTALS = ["total_confirm", "total_heal", "total_dead"]


def case_metrics(reports: DataFrame, confirmed: str, healed: str, dead: str) -> DataFrame:
    """``reports`` with ``active`` cases (confirmed - healed - dead) and the ``death_rate`` (dead /
    confirmed to 2 places, null without a case). The three counts become numbers; rows where one
    is missing or unreadable are dropped."""
    counts = {c: F.trim(F.col(c).cast("string")).try_cast("bigint") for c in (confirmed, healed, dead)}
    return reports.withColumns(counts).dropna(subset=list(counts)).withColumns({
        "active": F.col(confirmed) - F.col(healed) - F.col(dead),
        "death_rate": F.round(F.try_divide(F.col(dead).cast("double"), F.col(confirmed)), 2)})


def case_count_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Every usable report with its region's active cases and death rate."""
    r = load(spark, base, "case_reports").select("report_id", "region_id", "name", "last_update_time", *TOTALS)
    return case_metrics(r, *TOTALS)


_CASES = """(SELECT *, total_confirm - total_heal - total_dead AS active,
       CASE WHEN total_confirm <> 0 THEN round(total_dead / total_confirm, 2) END AS death_rate
FROM (SELECT report_id, region_id, name, last_update_time, TRY_CAST(trim(total_confirm) AS BIGINT) AS total_confirm,
             TRY_CAST(trim(total_heal) AS BIGINT) AS total_heal, TRY_CAST(trim(total_dead) AS BIGINT) AS total_dead FROM case_reports) r
WHERE total_confirm IS NOT NULL AND total_heal IS NOT NULL AND total_dead IS NOT NULL)"""
CASE_COUNT_METRICS_SQL = f"SELECT * FROM {_CASES} c"


def daily_new_cases(spark: SparkSession, base: str) -> DataFrame:
    """New cases, recoveries and deaths per region and day: each day's last report against that of
    the nearest earlier day with one. Corrections can make them negative."""
    text = F.trim("last_update_time")
    time = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    r = case_count_metrics(spark, base).withColumn("time", time).filter("time is not null")
    last = r.groupBy("region_id", F.to_date("time").alias("day")).agg(
        F.max_by(F.struct("name", *TOTALS), F.struct("time", "report_id")).alias("r")).select("region_id", "day", "r.*")
    by_day = Window.partitionBy("region_id").orderBy("day")
    return last.select("*", *[(F.col(c) - F.lag(c).over(by_day)).alias(c.replace("total", "new")) for c in TOTALS])


DAILY_NEW_CASES_SQL = f"""
WITH r AS (SELECT *, TRY_STRPTIME(trim(last_update_time), '%Y-%m-%d %H:%M:%S') AS t FROM {_CASES} c),
l AS (SELECT * FROM r WHERE t IS NOT NULL QUALIFY row_number() OVER (PARTITION BY region_id, CAST(t AS DATE) ORDER BY t DESC, report_id DESC) = 1)
SELECT region_id, CAST(t AS DATE) AS day, name, total_confirm, total_heal, total_dead, total_confirm - lag(total_confirm) OVER w AS new_confirm,
       total_heal - lag(total_heal) OVER w AS new_heal, total_dead - lag(total_dead) OVER w AS new_dead
FROM l WINDOW w AS (PARTITION BY region_id ORDER BY t)
"""

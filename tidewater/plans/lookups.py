"""Lookup jobs that take their reference input as a DataFrame argument: IP ranges,
addresses, removal lists, opening totals and replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import ipv4_to_number
from tidewater.operators.joins import ip_range_join


def ip_locations(ips: DataFrame, ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """Each IPv4 text with its number and the province and city of the inclusive numeric
    range (columns start, end, province, city) that holds it; nulls when none does or the
    text is not a dotted IPv4 address."""
    d = ips.select(ip).distinct().withColumn("ip_num", ipv4_to_number(F.col(ip)))
    j = ip_range_join(d, "ip_num", ranges.select("start", "end", "province", "city"))
    return j.select(ip, "ip_num", "province", "city")

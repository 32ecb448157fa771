"""IPv4 CIDR text as an inclusive integer range.

``a.b.c.d/n`` covers the addresses from the network address (host bits
cleared) to the broadcast address. Anything else, including octets above 255
or prefixes above 32, is malformed and gives NULL bounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CIDR_PATTERN = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})/(\d{1,2})\z"


def cidr_range(text: Column) -> Column:
    """struct<lo: bigint, hi: bigint>, NULL when ``text`` is not a CIDR."""
    fields = F.split(text, r"[./]")
    parts = [F.get(fields, i).try_cast("bigint") for i in range(5)]
    octets, prefix = parts[:4], parts[4]
    valid = text.rlike(CIDR_PATTERN) & (prefix <= 32)
    for o in octets:
        valid = valid & (o <= 255)
    ip = (octets[0] * F.lit(1 << 24) + octets[1] * F.lit(1 << 16) + octets[2] * F.lit(1 << 8)
          + octets[3])
    size = F.pow(F.lit(2), F.lit(32) - prefix).cast("bigint")
    lo = ip - F.pmod(ip, size)
    return F.when(valid, F.struct(lo.alias("lo"), (lo + size - 1).alias("hi")))

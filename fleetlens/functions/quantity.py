"""Kubernetes resource quantities as integers: CPU in millicores, memory in bytes.

CPU: a plain number is cores (``2`` is 2000 m, ``0.5`` is 500 m); the suffix
``m`` means millicores. Memory: ``Ki Mi Gi Ti`` are powers of 1024, ``K M G T``
powers of 1000, no suffix is bytes. Fractions round down. Suffixes are
case-sensitive; surrounding white space is ignored. Text of no such form is
malformed and gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(\d+(?:\.\d*)?|\.\d+)"
CPU_PATTERN = rf"^{_NUMBER}(m?)$"
MEMORY_PATTERN = rf"^{_NUMBER}(Ki|Mi|Gi|Ti|K|M|G|T)?$"

# Memory suffix multipliers, in bytes.
MEMORY_UNITS = {
    "": 1,
    "K": 1000, "M": 1000 ** 2, "G": 1000 ** 3, "T": 1000 ** 4,
    "Ki": 1024, "Mi": 1024 ** 2, "Gi": 1024 ** 3, "Ti": 1024 ** 4,
}


def _clean(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _scaled(number: Column, factor: Column) -> Column:
    value = F.try_multiply(number.cast("decimal(38,9)"), factor.cast("decimal(38,0)"))
    return F.floor(value).try_cast("bigint")


def cpu_millicores(col: Column) -> Column:
    s = _clean(col)
    ok = s.rlike(CPU_PATTERN)
    num = F.regexp_extract(s, CPU_PATTERN, 1)
    unit = F.regexp_extract(s, CPU_PATTERN, 2)
    factor = F.when(unit == "m", F.lit(1)).otherwise(F.lit(1000))
    return F.when(ok, _scaled(num, factor))


def memory_bytes(col: Column) -> Column:
    s = _clean(col)
    ok = s.rlike(MEMORY_PATTERN)
    num = F.regexp_extract(s, MEMORY_PATTERN, 1)
    unit = F.regexp_extract(s, MEMORY_PATTERN, 2)
    expr = None
    for name, mult in MEMORY_UNITS.items():
        expr = F.when(unit == name, F.lit(mult)) if expr is None else expr.when(unit == name, F.lit(mult))
    return F.when(ok, _scaled(num, expr))


def malformed(raw: Column, parsed: Column) -> Column:
    """Text was given but did not parse (NULL input is not malformed)."""
    return raw.isNotNull() & parsed.isNull()

"""CIDR and quantity expressions against independent Python implementations,
over many generated strings, valid and not."""

from __future__ import annotations

import ipaddress
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens.functions.cidr import cidr_range
from fleetlens.functions.quantity import cpu_millicores, memory_bytes


def _random_cidrs(rng, n):
    out = []
    for _ in range(n):
        kind = rng.random()
        octets = [rng.randint(0, 300 if kind < 0.1 else 255) for _ in range(4)]
        prefix = rng.randint(0, 34 if kind < 0.2 else 32)
        text = ".".join(map(str, octets)) + f"/{prefix}"
        if 0.2 <= kind < 0.25:
            text = text.replace("/", "")
        elif 0.25 <= kind < 0.3:
            text = " " + text
        out.append(text)
    return out + ["0.0.0.0/0", "255.255.255.255/32", "10.0.0.0/8", "1.2.3/24", ""]


def _python_cidr(text):
    if not re.fullmatch(r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}/\d{1,2}", text):
        return None
    try:
        net = ipaddress.ip_network(text, strict=False)
    except ValueError:
        return None
    return int(net.network_address), int(net.broadcast_address)


def test_cidr_ranges_match_ipaddress(spark):
    texts = _random_cidrs(random.Random(7), 2000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, None if r.r is None else (r.r.lo, r.r.hi))
           for r in df.select("t", cidr_range(F.col("t")).alias("r")).collect()]
    for t, g in got:
        assert g == _python_cidr(t), t


def _random_quantities(rng, n, units):
    out = []
    for _ in range(n):
        num = rng.choice([str(rng.randint(0, 5000)), f"{rng.randint(0, 99)}.{rng.randint(0, 999)}",
                          f".{rng.randint(0, 99)}", f"{rng.randint(1, 9)}.", "-1", "1e3", "abc", ""])
        out.append(rng.choice(["", " ", "\t"]) + num + rng.choice(units) + rng.choice(["", " "]))
    return out


def _python_cpu(text):
    m = re.fullmatch(r"(\d+(?:\.\d*)?|\.\d+)(m?)", text.strip())
    if not m:
        return None
    return int(Decimal(m.group(1)) * (1 if m.group(2) else 1000))


UNITS = {"": 1, "K": 10**3, "M": 10**6, "G": 10**9, "T": 10**12,
         "Ki": 2**10, "Mi": 2**20, "Gi": 2**30, "Ti": 2**40}


def _python_mem(text):
    m = re.fullmatch(r"(\d+(?:\.\d*)?|\.\d+)(Ki|Mi|Gi|Ti|K|M|G|T)?", text.strip())
    if not m:
        return None
    return int(Decimal(m.group(1)) * UNITS[m.group(2) or ""])


def test_quantities_match_decimal_arithmetic(spark):
    rng = random.Random(11)
    cpus = _random_quantities(rng, 1500, ["", "m", "M", "mi", "k"])
    mems = _random_quantities(rng, 1500, list(UNITS) + ["mi", "gb", "m", "Kib"])
    df = spark.createDataFrame(list(zip(cpus, mems)), "c string, m string")
    for r in df.select("c", "m", cpu_millicores(F.col("c")).alias("cv"),
                       memory_bytes(F.col("m")).alias("mv")).collect():
        assert r.cv == _python_cpu(r.c), r.c
        assert r.mv == _python_mem(r.m), r.m

"""The fact table stored as one folder per order period, published by manifest.

Each write puts the periods it rewrites into a new version folder
(``v000002/order_period=p_2014``...). A numbered manifest file then names, for
every period, the folder holding its current rows; the newest manifest is the
published table. Writing a manifest is the only publishing step, so a stopped
refresh leaves the previous table in place, untouched periods keep their files,
and a period left empty is simply no longer listed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderyard.schemas import FACT_LAST_PERIOD, FACT_PERIODS, FACT_SCHEMA_DDL
from orderyard.sources.store import FileSystem

_MANIFEST = re.compile(r"^_manifest_(\d{6})\.json$")
_VERSION = re.compile(r"^v(\d{6})$")


def period_of(date_id, periods=FACT_PERIODS, last: str = FACT_LAST_PERIOD) -> Column:
    """Period name of an order_date_id: the first period whose exclusive upper bound exceeds it."""
    c = F.col(date_id) if isinstance(date_id, str) else date_id
    expr = None
    for name, upper in periods:
        expr = F.when(c < upper, F.lit(name)) if expr is None else expr.when(c < upper, F.lit(name))
    return expr.otherwise(F.lit(last))


def periods_overlapping(lo: int | None, hi: int | None, periods=FACT_PERIODS,
                        last: str = FACT_LAST_PERIOD) -> list[str]:
    """Periods holding any order_date_id in [lo, hi); None leaves a side open."""
    names, lower = [], None
    for name, upper in periods + [(last, None)]:
        below_hi = hi is None or lower is None or lower < hi
        above_lo = lo is None or upper is None or upper > lo
        if below_hi and above_lo:
            names.append(name)
        lower = upper
    return names


class PeriodTable:
    def __init__(self, spark: SparkSession, root: str, periods=FACT_PERIODS,
                 last: str = FACT_LAST_PERIOD, on_write: Callable[[str], None] | None = None,
                 base: "PeriodTable | None" = None):
        """`base` is a table this one starts from: until this table publishes a
        manifest it reads as the base, and its untouched periods keep the base's files."""
        self.spark, self.root = spark, root.rstrip("/")
        self.periods, self.last = periods, last
        self.fs = FileSystem(spark, self.root)
        self.on_write = on_write
        self.base = base

    def _numbers(self, pattern) -> list[int]:
        return sorted(int(m.group(1)) for m in (pattern.match(n) for n in self.fs.list_names(self.root)) if m)

    def is_published(self) -> bool:
        """Whether this table has a state of its own, not only its base's."""
        return bool(self._numbers(_MANIFEST))

    def manifest(self) -> dict | None:
        numbers = self._numbers(_MANIFEST)
        if not numbers:
            return None if self.base is None else self.base.manifest()
        return json.loads(self.fs.read_text(f"{self.root}/_manifest_{numbers[-1]:06d}.json"))

    def period_column(self, date_id="order_date_id") -> Column:
        return period_of(date_id, self.periods, self.last)

    def read(self, names: list[str] | None = None) -> DataFrame:
        """Rows of the listed periods (all by default), each tagged with its stored period."""
        m = self.manifest()
        entries = {} if m is None else m["periods"]
        wanted = [p for p in entries if names is None or p in names]
        if not wanted:
            empty = self.spark.createDataFrame([], FACT_SCHEMA_DDL)
            return empty.withColumn("order_period", F.lit(None).cast("string"))
        parts = [self.spark.read.parquet(entries[p]).withColumn("order_period", F.lit(p))
                 for p in sorted(wanted)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_range(self, lo: int | None, hi: int | None) -> DataFrame:
        """Rows with lo <= order_date_id < hi, reading only the periods that overlap the range."""
        df = self.read(periods_overlapping(lo, hi, self.periods, self.last))
        if lo is not None:
            df = df.filter(F.col("order_date_id") >= lo)
        if hi is not None:
            df = df.filter(F.col("order_date_id") < hi)
        return df

    def write_periods(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Write rows split by period into a new, unpublished version folder."""
        versions = self._numbers(_VERSION)
        version = f"v{(versions[-1] + 1 if versions else 1):06d}"
        path = f"{self.root}/{version}"
        # No shuffle: each task writes its own rows per period, clustered by date id.
        (rows.withColumn("order_period", self.period_column())
         .sortWithinPartitions("order_period", "order_date_id")
         .write.mode("errorifexists").partitionBy("order_period").parquet(path))
        if self.on_write is not None:
            self.on_write("fact_order_line")
        written = [n.split("=", 1)[1] for n in self.fs.list_names(path) if n.startswith("order_period=")]
        return version, written

    def publish(self, version: str, written: list[str], rewritten: list[str] | None, max_id: int) -> None:
        """Name the new folder's periods as current; with `rewritten`, only those periods change
        and a rewritten period the new folder lacks is left empty."""
        current = self.manifest()
        entries = {} if current is None or rewritten is None else dict(current["periods"])
        for p in rewritten or []:
            entries.pop(p, None)
        for p in written:
            entries[p] = f"{self.root}/{version}/order_period={p}"
        number = (self._numbers(_MANIFEST) or [0])[-1] + 1
        body = json.dumps({"version": number, "periods": entries, "max_fact_id": max_id}, sort_keys=True)
        self.fs.write_text(f"{self.root}/_manifest_{number:06d}.json", body)
        if self.on_write is not None:
            self.on_write("fact_manifest")

    def read_version(self, version: str, written: list[str]) -> DataFrame:
        parts = [self.spark.read.parquet(f"{self.root}/{version}/order_period={p}") for p in written]
        out = parts[0] if parts else self.spark.createDataFrame([], FACT_SCHEMA_DDL)
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

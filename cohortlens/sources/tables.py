"""Readers for the input tables.

Every reader returns a DataFrame with the declared schema of its table
(``cohortlens.sources.schemas``): columns are selected and cast by name, so
Catalyst can still prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.schemas import SHEET_HEADERS, TABLES


def conform(df: DataFrame, schema: T.StructType, name: str = "table", keep_extra: bool = False) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types.

    Missing required columns raise a ``ValueError`` naming the table; extra
    columns are dropped, or follow the declared ones with ``keep_extra``.  Ids exported as floating point text (``'101.0'``)
    are read through a decimal so that they still become integers.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if present[f.name] == f.dataType:
            cols.append(c)
        elif isinstance(f.dataType, T.LongType | T.IntegerType) and isinstance(
            present[f.name], T.StringType | T.DoubleType | T.FloatType
        ):
            cols.append(c.try_cast("decimal(38,6)").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    declared = {f.name for f in schema.fields}
    return df.select(*cols, *[F.col(f"`{c}`") for c in df.columns if keep_extra and c not in declared])


#: Tables without free text; their CSV files have one row per line, so that many tasks can read one file.
ONE_LINE_TABLES = frozenset({"daily_sales", "payments", "channels"})


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV files as text columns: a header row, quoted cells that may hold commas and quotes, empty cells as NULL.

    With ``multi_line`` cells may hold line breaks, too, but each file is read by one task.
    """
    rows = spark.read.csv(path, header=True, inferSchema=False, enforceSchema=False, multiLine=multi_line, escape='"')
    return rows.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns))


def with_sheet_headers(sheet: DataFrame) -> DataFrame:
    """The onboarding sheet with our names for its known headers.

    Other headers, such as a column that the team added, become lower-case names
    with underscores.
    """
    return sheet.toDF(*(SHEET_HEADERS.get(c, re.sub(r"\W+", "_", c.strip()).lower()) for c in sheet.columns))


@dataclass(frozen=True)
class TableSource:
    """Where the input tables live.

    ``root`` is a folder with one ``<table>.parquet`` (file or folder) per
    table, or ``fmt`` names another file format Spark reads (``csv`` files
    need a header row).  ``tables`` overrides the location of single tables:
    a path, a catalog table name prefixed with ``table:``, or a JDBC spec
    given through ``jdbc``.  A path in ``tables`` that ends in ``.csv`` is
    read as CSV whatever ``fmt`` is.  ``keep_extra`` names tables whose
    undeclared columns are kept.
    """

    root: str | None = None
    fmt: str = "parquet"
    tables: dict[str, str] = field(default_factory=dict)
    jdbc: dict[str, dict] = field(default_factory=dict)
    keep_extra: frozenset[str] = frozenset()

    def path(self, name: str) -> str:
        if name in self.tables:
            return self.tables[name]
        if self.root is None:
            raise ValueError(f"no location for table {name!r}")
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = TABLES[name]
        if name in self.jdbc:
            return read_jdbc(spark, schema=schema, name=name, **self.jdbc[name])
        location = self.path(name)
        if location.startswith("table:"):
            raw = spark.read.table(location[len("table:") :])
        elif self.fmt == "csv" or location.endswith(".csv"):
            raw = read_csv(spark, location, multi_line=name not in ONE_LINE_TABLES)
            raw = with_sheet_headers(raw) if name == "roster" else raw
        else:
            raw = spark.read.format(self.fmt).load(location)
        return conform(raw, schema, name, keep_extra=name in self.keep_extra)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a parquet folder, conformed to its declared schema."""
    return TableSource(root).read(spark, name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    dbtable: str,
    schema: T.StructType,
    name: str = "table",
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a relational table in parallel and conform it to ``schema``.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    connections, each reading one stride of the column; filters on the
    returned DataFrame are pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return conform(reader.load(), schema, name)


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """The onboarding sheet exported as CSV with a header row.

    Every cell is read as text first and then cast by name, so a sheet export
    that writes ids as ``101.0`` or leaves cells blank still loads.  Columns
    that the sheet has besides the declared ones are kept.
    """
    return conform(with_sheet_headers(read_csv(spark, path)), TABLES["roster"], "roster", keep_extra=True)

"""Reading store tables with their declared schemas.

``read_store_table`` is the first stage of every batch job. It compares the
file's own schema (taken from the Parquet footer, no data scan) with the
declaration in :mod:`mercato.schemas` and fails on any difference, then reads
with the declared schema so no inference ever happens. Filters and column
selections applied afterwards reach the Parquet scan as pushed filters and a
pruned read schema.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercato.schemas import STORE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A table's stored columns differ from its declared schema."""


def _describe(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(table: str, actual: StructType, declared: StructType) -> None:
    """Raise when names or types differ; nullability is not compared."""
    have, want = _describe(actual), _describe(declared)
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        changed = sorted(k for k in set(want) & set(have) if want[k] != have[k])
        raise SchemaMismatchError(
            f"{table}: stored schema differs from the declaration "
            f"(missing={missing}, unexpected={extra}, "
            f"retyped={[(k, have[k], want[k]) for k in changed]})"
        )


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_store_table(
    spark: SparkSession, base: str, table: str, validate: bool = True
) -> DataFrame:
    """Read one store table from ``base`` with its declared schema.

    Every read checks the footers of all part files, which the executors read in
    parallel: a column of another name or type in any of them is an error.
    """
    declared = STORE_SCHEMAS[table]
    path = table_path(base, table)
    if validate:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
                raise
            raise SchemaMismatchError(f"{table}: part files have different types") from error
        check_schema(table, stored, declared)
    return spark.read.schema(declared).parquet(path)


class Store:
    """Lazy bundle of the store tables under one folder.

    Each table is read at most once per bundle, so a job that uses a table in
    several branches shares one logical scan (Spark reuses the exchange).
    """

    def __init__(self, spark: SparkSession, base: str, validate: bool = True):
        self.spark = spark
        self.base = base
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_store_table(
                self.spark, self.base, name, self.validate
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in STORE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def read_store_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one store table straight from the shop database over JDBC.

    Columns are read with their declared types (``customSchema``, local
    date-times as ``timestamp_ntz``) and checked like the Parquet form. With
    ``partition_column`` and bounds, Spark opens ``num_partitions`` parallel
    range reads on that integer key (usually the table's id) instead of one
    connection pulling the whole table.
    """
    declared = STORE_SCHEMAS[table]
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in declared.fields)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", custom)
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    df = reader.load().select(*declared.fieldNames())
    check_schema(table, df.schema, declared)
    return df

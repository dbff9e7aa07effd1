"""Typed readers of the harvest tables.

Every table is read with its declared schema.  Before the scan the file
footer's schema is compared with the declaration, so a missing or mistyped
column fails the job instead of silently reading as null.  Only the declared
columns are scanned; later projections prune further at the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableharvest import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    # A timestamp stored without zone is read as UTC micros into a timestamp column.
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return True
    return stored == declared


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored schema."""
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named harvest tables from a folder of Parquet tables."""
    return read_declared(spark, table_path(data_dir, name), schemas.TABLES[name])


def crawl_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_responses")


def workbook_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_responses")


def run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_logs")


def stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_files")


def hash_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hash_registry")


def repo_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_texts")

"""Read the plant's input tables: Parquet files or directories named `<table>.parquet` in one data directory."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from batchgauge.schemas import FINAL_WEIGHTS, TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_sensor_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `sensor_samples` with its declared schema, plus the final-weight columns present in any of its files."""
    path = table_path(data_dir, "sensor_samples")
    base_df = read_table(spark, data_dir, "sensor_samples")
    try:
        stored_columns = spark.read.parquet(path, mergeSchema=True).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return base_df
    weight_schema = {
        channel: "double" for channel in FINAL_WEIGHTS if channel in stored_columns
    }
    return (
        spark.read.schema(
            to_ddl({**TABLE_SCHEMAS["sensor_samples"], **weight_schema})
        ).parquet(path)
        if weight_schema
        else base_df
    )


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table after validating its stored schema against the declared one.

    A declared column missing from the files would silently read as null, which must not end up in the report.
    """
    stored_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{column} is {stored_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in TABLE_SCHEMAS[name].items()
        if stored_types.get(column) != expected_type
    ]
    if mismatches:
        raise ValueError(
            f"{name} does not have its declared schema: {'; '.join(mismatches)}"
        )
    return read_table(spark, data_dir, name)

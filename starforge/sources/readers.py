"""Readers for every input format the jobs accept.

All readers take a declared schema where one is known, so no extra pass over
the data is spent on inference and types never drift between runs.  Paths may
be any Hadoop URI (local, HDFS or an object store) and may contain globs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge import schemas


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw input table ``name`` (one Parquet dataset) with its declared schema."""
    schema = schemas.input_schema(name)
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, recovering partition columns from its folders.

    Passing the schema keeps partition values such as ``"04"`` as text instead
    of letting discovery turn them into integers.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | None = None,
              multi_line: bool = False) -> DataFrame:
    """Read JSON lines (or pretty-printed documents with ``multi_line``)."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_recursive(spark: SparkSession, root: str, schema: StructType | None = None,
                        pattern: str = "*.json", file_column: str | None = "source_file") -> DataFrame:
    """Find and read every file matching ``pattern`` at any depth below ``root``.

    The path of the file each row came from is kept in ``file_column``, which
    the music jobs use to order and deduplicate delivered records.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(root)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_path"))
    return df


def scan_json_nested(df: DataFrame, struct_column: str = "fields",
                     keep: Sequence[str] = ()) -> DataFrame:
    """Promote the fields of a struct column to top-level columns."""
    return df.select(*keep, f"{struct_column}.*")


def scan_csv(spark: SparkSession, path: str, delimiter: str = ",",
             schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header line; without a schema every column is text.

    Doubled quotes inside quoted fields are read as one quote, and quoted
    fields may hold line breaks.
    """
    reader = (spark.read.option("header", True).option("sep", delimiter)
              .option("escape", '"').option("multiLine", True))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_headerless(spark: SparkSession, path: str, schema: StructType,
                        null_value: str = "\\N") -> DataFrame:
    """Read a headerless delimited file whose missing values are written ``\\N``."""
    return (spark.read.schema(schema).option("header", False).option("escape", '"')
            .option("nullValue", null_value).csv(path))


def stage_json_auto(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load JSON into a typed table by matching keys to column names.

    Every column is first read as text under its exact (case-sensitive) name,
    so a quoted number such as ``"39"`` is not lost, then cast to the table's
    type; a value that does not fit becomes null.
    """
    text = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text).json(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_json_paths(spark: SparkSession, path: str, paths: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Read JSON lines taking one JSONPath per output column.

    ``paths`` holds ``(column, json_path, spark_type)`` in column order, the
    way a bulk loader maps documents to a typed table by position.
    """
    text = spark.read.text(path)
    columns = [F.get_json_object("value", json_path).try_cast(kind).alias(name)
               for name, json_path, kind in paths]
    return text.select(*columns)


def convert_to_parquet(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                       options: dict[str, str] | None = None,
                       schema: StructType | None = None, mode: str = "errorifexists") -> DataFrame:
    """Convert any installed Spark source format to Parquet and read it back.

    ``mode="overwrite"`` replaces earlier output at ``target``.  The read-back
    uses the source's schema, so names, types and values come back unchanged.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(source)
    df.write.mode(mode).parquet(target)
    return spark.read.schema(df.schema).parquet(target)

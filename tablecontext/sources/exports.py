"""Read and write CSV and JSON Lines table exports using the schema declared in the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablecontext.plans.catalog import Catalog
from tablecontext.scratch import materialize

# Maps PostgreSQL types to Spark types. Any other type is read losslessly as a string, including
# `numeric`, whose precision and scale are not in the catalog.
SPARK_TYPES = {
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "real": FloatType(),
    "double precision": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "timestamp without time zone": TimestampNTZType(),
    "timestamptz": TimestampType(),
    "timestamp with time zone": TimestampType(),
    "bytea": BinaryType(),
}

EXACT_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# PostgreSQL's CSV dialect: quotes are escaped by doubling, an unquoted empty field is null and
# "" is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": {**CSV_OPTIONS, **EXACT_TIME_FORMATS},
    "json": EXACT_TIME_FORMATS,
}
# Spark reads an unquoted empty field as `nullValue`, then converts every field equal to it to
# null. The sentinel must never occur in the data, so it uses NUL, which PostgreSQL text forbids.
_READ_OPTIONS = {
    "csv": {
        **CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": "\0null\0",
    },
    "json": {"lineSep": "\n"},
}
CORRUPT_RECORD_COLUMN = "_damaged_record"


@dataclass(frozen=True)
class ParsedExport:
    """An export's valid `rows`, and its corrupt records (`damaged`) as `file` and `raw_text`."""

    rows: DataFrame
    damaged: DataFrame


def get_declared_types(catalog: Catalog, schema: str, table: str) -> dict[str, str]:
    """Map a table's column names to their lowercase PostgreSQL types, in catalog order."""
    is_target_table = (F.col("schema_name") == schema) & (F.col("table_name") == table)
    columns_df = catalog.columns.join(
        catalog.relations.filter(is_target_table), "rel_id", "left_semi"
    )
    declared_columns = sorted(
        columns_df.select("ordinal", "column_name", "data_type").collect()
    )
    if not declared_columns:
        raise ValueError(f"the catalog declares no columns for {schema}.{table}")
    return {name: data_type.lower() for _, name, data_type in declared_columns}


def get_declared_schema(catalog: Catalog, schema: str, table: str) -> StructType:
    """Return a table's Spark schema, with columns in catalog order."""
    return StructType(
        [
            StructField(name, SPARK_TYPES.get(data_type, StringType()))
            for name, data_type in get_declared_types(catalog, schema, table).items()
        ]
    )


def write_export(df: DataFrame, path: str, file_format: str, **options: str) -> None:
    """Write a DataFrame as `csv` or `json` so that it round-trips exactly through `read_export`.

    `options` are additional Spark writer options, such as `compression`.
    """
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format], **options).save(
        path
    )


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> ParsedExport:
    """Parse an export once, without schema inference, and separate out the corrupt records.

    CSV values may span lines, so Spark's parser reads each file in one task. For large files use
    `TextExportSource`, which splits them.
    """
    parsed_df = _parse_records(spark, path, file_format, schema)
    is_corrupt = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
    # Spark parses only the columns a query uses, so without materializing, the same record could
    # be corrupt in one query and valid in another.
    records_df = materialize(
        parsed_df.withColumn("_file", F.when(is_corrupt, F.input_file_name()))
    )
    return ParsedExport(
        rows=records_df.filter(~is_corrupt).drop(CORRUPT_RECORD_COLUMN, "_file"),
        damaged=records_df.filter(is_corrupt)
        .select("_file", CORRUPT_RECORD_COLUMN)
        .toDF("file", "raw_text"),
    )


def _parse_records(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read all records, keeping the raw text of corrupt ones in `CORRUPT_RECORD_COLUMN`."""
    return (
        spark.read.format(file_format)
        .schema(
            StructType(
                [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
            )
        )
        .options(
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
            timeZone="UTC",
        )
        .options(recursiveFileLookup=True, **_READ_OPTIONS[file_format])
        .load(path)
    )

"""Text file exchange: the hand-exported item master and labelled item exports.

Files are comma-separated text with one header row, read back with a
declared schema (never inferred).  Empty fields mean NULL; quoting keeps
commas, quotes, blanks and Unicode in text intact.  Doubles are written with
Spark's shortest round-tripping form, so they read back exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# Headers of the hand-exported master file that differ from our column names.
MASTER_FILE_HEADERS = {
    "sku": "SHPD SKU",
    "carton_count": "Count of Cartons",
    "forecast_4wk": "Seasonal_4_WK_FCST",
    "unit_volume": "FC_DIMs_Volume",
}

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: Reading tells a quoted empty field (empty text) from a bare one (NULL) by a mark that no field holds.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str, headers: Mapping[str, str] | None = None) -> None:
    """Write ``df`` as headed text files, replacing whatever ``path`` held."""
    out = df.withColumnsRenamed(dict(headers)) if headers else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             headers: Mapping[str, str] | None = None) -> DataFrame:
    """Read headed text files with a declared schema, mapping file headers back to ``schema`` names."""
    headers = dict(headers or {})
    file_schema = StructType([StructField(headers.get(f.name, f.name), f.dataType, True) for f in schema.fields])
    df = (spark.read.schema(file_schema).options(**CSV_READ_OPTIONS)
          .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
    return df.withColumnsRenamed({v: k for k, v in headers.items()}) if headers else df


def read_master_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a hand-exported item master with spaced headers into typed, renamed columns."""
    return read_csv(spark, path, schema, MASTER_FILE_HEADERS)


def export_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Export labelled rows as headed text (no row-number column) and read them back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)

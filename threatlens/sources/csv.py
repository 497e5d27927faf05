"""CSV exports of the three security sources.

The exports use human-readable headers; :data:`INCIDENT_HEADERS` and
:data:`EVENT_HEADERS` map them to the canonical column names the rest of the
library uses. Columns not named in a mapping pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Export header -> canonical name for the yearly incident export.
INCIDENT_HEADERS = {
    "Attack Type": "Attack_Type",
    "Target Industry": "Target_Industry",
    "Financial Loss (in Million $)": "Financial_Loss_M",
    "Number of Affected Users": "Affected_Users",
    "Attack Source": "Attack_Source",
    "Security Vulnerability Type": "Vulnerability_Type",
    "Defense Mechanism Used": "Defense_Mechanism",
    "Incident Resolution Time (in Hours)": "Resolution_Hours",
}

# Export header -> canonical name for the security-event export.
EVENT_HEADERS = {
    "Event ID": "Event_ID",
    "Timestamp": "Timestamp",
    "Source IP": "Source_IP",
    "Destination IP": "Destination_IP",
    "User Agent": "User_Agent",
    "Attack Type": "Attack_Type",
    "Attack Severity": "Attack_Severity",
    "Data Exfiltrated": "Data_Exfiltrated",
    "Threat Intelligence": "Threat_Intel",
    "Response Action": "Response_Action",
}


def canonical_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename export headers to canonical names; unknown headers pass through."""
    present = {old: new for old, new in mapping.items() if old in df.columns and old != new}
    return df.withColumnsRenamed(present) if present else df


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV export with a header row.

    With ``schema`` (whose names are the export headers) no inference pass runs,
    which is what a large export needs. Without it the types are inferred. Empty
    fields read as null, never NaN. ``mapping`` renames headers afterwards.
    Quoted text may hold line breaks, so a file is read by one task; large exports
    come as many files.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return canonical_columns(df, mapping) if mapping else df


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def converted(text: Column, wanted: T.DataType) -> Column:
    """The value of an export field: null for an empty field, and for text that does not fit ``wanted``.

    Whole numbers may end in ``.0``, as exports write them where the column has gaps.
    """
    if isinstance(wanted, T.BooleanType):
        return F.when(text == "True", True).when(text == "False", False)
    if not isinstance(wanted, T.NumericType):
        return F.nullif(text, F.lit(""))
    number = F.when(text.rlike(_DECIMAL), text)
    if isinstance(wanted, T.IntegralType):
        exact = number.try_cast("decimal(38,10)")
        return F.when(exact == F.floor(exact), exact.try_cast(wanted))
    return number.try_cast(wanted)


def export_texts(spark: SparkSession, path: str, schema: T.StructType, mapping: Mapping[str, str]) -> DataFrame:
    """Every field of a folder's exports as text, under the names of ``schema``, and its record's ``file_name``.

    In a folder laid out as ``file_name=<name>/`` the files have those names, elsewhere their own.
    """
    text = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    name = F.col("file_name" if "file_name" in text.columns else "_metadata.file_name").cast("string")
    named = canonical_columns(text.withColumn("file_name", name), mapping)
    return named.select(*[F.col(f).cast("string").alias(f) for f in schema.fieldNames()], "file_name")


def export_scan(
    spark: SparkSession, path: str, schema: T.StructType, mapping: Mapping[str, str], with_file: bool = False
) -> DataFrame:
    """Read a folder of one source's CSV exports as ``schema``, its headers renamed by ``mapping``.

    Every record gives a row: a field that cannot be read as its type is null and the row stays. ``with_file``
    adds the record's ``file_name``.
    """
    texts = export_texts(spark, path, schema, mapping)
    return texts.select(*[converted(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields], *["file_name"] * with_file)

"""Readers for the semicolon-delimited text exports of the loyalty system.

Columns bind by header name, never by position, and are then cast to a fixed
schema: ids and counts to numbers (unparsable text becomes NULL), the rest
kept as text. Dates and money stay text here; the cleaning parses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Export header names and the column names and types used in this library.
MEMBER_COLUMNS = [
    ("Id_cliente", "customer_id", "bigint"),
    ("Genero", "gender", "string"),
    ("Edad_actual", "age", "int"),
    ("Tienda_CaptacionCRM", "signup_channel", "string"),
    ("Fecha_CaptacionCRM", "signup_date", "string"),
    ("Pais", "country", "string"),
]

RECEIPT_COLUMNS = [
    ("Id_tiquet", "ticket_id", "bigint"),
    ("Id_cliente", "customer_id", "bigint"),
    ("Fecha_tiquet", "ticket_date", "string"),
    ("Origen_tiquet", "channel", "string"),
    ("Importe_tiquet", "amount", "string"),
    ("Articulos_tiquet", "items", "bigint"),
    ("Exportado", "exported_at", "timestamp"),
]


# A value no export contains, so that the CSV parser itself never turns text
# into NULL; the null token is then applied per column.
_NO_NULL_TOKEN = "\u0000"


def _read_export(
    spark: SparkSession,
    path: str,
    columns: list[tuple[str, str, str]],
    sep: str,
    null_token: str,
    encoding: str,
) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TOKEN)
        .option("emptyValue", "")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", False)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    missing = [src for src, _, _ in columns if src not in raw.columns]
    if missing:
        raise ValueError(f"export at {path} lacks columns {missing}")
    out = []
    for src, name, dtype in columns:
        c = F.col(f"`{src}`")
        if dtype == "string":
            # The parser gives NULL for an empty unquoted field, which the
            # export means as blank text; only the null token is missing.
            text = F.coalesce(c, F.lit(""))
            out.append(F.when(text != null_token, text).alias(name))
        elif dtype == "timestamp":
            out.append(F.try_to_timestamp(c).alias(name))
        else:
            out.append(F.trim(c).try_cast(dtype).alias(name))
    return raw.select(*out)


def read_members_csv(
    spark: SparkSession, path: str, sep: str = ";", null_token: str = "NA", encoding: str = "UTF-8"
) -> DataFrame:
    """Member master from its text export, as (customer_id, gender, age, signup_channel, signup_date, country)."""
    return _read_export(spark, path, MEMBER_COLUMNS, sep, null_token, encoding)


def read_receipts_csv(
    spark: SparkSession, path: str, sep: str = ";", null_token: str = "NA", encoding: str = "UTF-8"
) -> DataFrame:
    """Ticket export, dates and amounts kept as text; ``Exportado`` read as a timestamp."""
    return _read_export(spark, path, RECEIPT_COLUMNS, sep, null_token, encoding)

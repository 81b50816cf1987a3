"""CSV and JSON readers and writers that keep text exactly.

CSV is written with every field quoted and quotes doubled, and read back
by explicit schema in multi-line mode, so commas, quotes, line breaks,
leading and trailing spaces and leading zeros survive.  Nulls are written
as a marker so that an empty string and a null stay distinct; a text that
looks like the marker gets one more backslash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readlag.sources import ranges

NULL_MARKER = "\\N"

_CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "nullValue": NULL_MARKER, "emptyValue": '""', "lineSep": "\n"}
_CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": NULL_MARKER, "emptyValue": "", "mode": "FAILFAST"}


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV that round-trips through ``read_csv_table``; ``mode`` overwrite or append."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    strings = {c: F.when(F.col(f"`{c}`").rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`"))
               for c, kind in df.dtypes if kind == "string"}
    df.withColumns(strings).write.mode(mode).options(**_CSV_WRITE).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str,
                   columns: list[str] | None = None) -> DataFrame:
    """Read headed CSV by explicit schema, optionally keeping only ``columns``.

    Files larger than what one task reads are divided among tasks, whatever line breaks their fields contain.
    """
    if ranges.has_large_files(spark, path):
        records = ranges.read_records(spark, path, ranges.CSV).where("not leads and record <> ''")
        df = records.select(F.from_csv("record", _ddl(schema), _CSV_READ).alias("r")).select("r.*")
    else:
        df = spark.read.schema(schema).options(**_CSV_READ).csv(path)
    df = df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"^\\(\\+N)$", "$1") for c, kind in df.dtypes if kind == "string"})
    return df.select(*columns) if columns else df


def read_json_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """One JSON object per line, every field as text; a field left out is empty, unlike a null one.

    Further fields are ignored, and so are lines that hold no object.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # Exploding keeps the parsed object apart, so that filters on its fields don't parse it again.
    found = lines.select(F.explode(F.array(F.from_json("value", "map<string,string>"))).alias("m")).where("m is not null")
    return found.select(*(F.when(F.map_contains_key("m", c), F.col("m")[c]).otherwise("").alias(c) for c in columns))


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Objects stored as top-level JSON arrays (one array per file, any layout).

    Files larger than what one task reads are divided among tasks.
    """
    if not ranges.has_large_files(spark, path):
        return spark.read.schema(schema).option("multiLine", "true").json(path)
    objects = ranges.read_records(spark, path, ranges.JSON).select(F.regexp_replace("record", r"^[\s,\[\x{FEFF}]+", "").alias("record"))
    return objects.select(F.from_json(F.concat("record", F.lit("}")), _ddl(schema)).alias("r")).select("r.*")


def _ddl(schema: T.StructType | str) -> str:
    return schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

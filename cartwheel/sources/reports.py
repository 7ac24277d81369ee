"""CSV reports: one header-first file per report.

Each report is rendered to text on the executors (dates as YYYY-MM-DD, money
with two decimals, NULL as an empty field, RFC 4180 quoting), sorted by all
its columns and numbered. Adaptive execution keeps a small report in one CSV
file; a larger one has ordered part files that concatenate to the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.ranking import sequence_numbers


def render_column(field: T.StructField) -> Column:
    """A mart column as report text; NULL stays NULL and is written as an empty field."""
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dt, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return c.cast(T.DecimalType(38, 2)).cast("string")
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def csv_field(text: Column) -> Column:
    """Quote a field holding a comma, double quote or line break; double inner quotes."""
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def report_lines(mart: DataFrame) -> DataFrame:
    """The data lines of a report in order: (line_no, line), header excluded.

    Rows sort ascending by the first column, then by the following columns;
    NULLs sort first. Line numbers come from :func:`sequence_numbers`, a
    distributed sort plus per-partition offsets.
    """
    fields = mart.schema.fields
    ordered = mart.select(*[F.col(f.name) for f in fields])
    rendered = [render_column(f) for f in fields]
    line = F.concat_ws(",", *[csv_field(r) for r in rendered])
    sort_cols = [F.col(f.name).asc_nulls_first() for f in fields]
    numbered = sequence_numbers(ordered.withColumn("line", line), sort_cols, "line_no")
    return numbered.select("line_no", "line")


def header_line(mart: DataFrame) -> str:
    return ",".join(csv_text(f.name) for f in mart.schema.fields)


def csv_text(value: str) -> str:
    """Driver-side CSV quoting of a header name, matching :func:`csv_field`."""
    if any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def write_report_text(lines: DataFrame, header: str, path: str) -> None:
    """Write numbered report lines as a header-first CSV to the new folder ``path``.

    Lines are range-partitioned by number and sorted within partitions, so the
    part files, taken in name order, concatenate to the report.
    """
    spark = lines.sparkSession
    head = spark.createDataFrame([(0, header)], "line_no long, line string")
    body = head.unionByName(lines.select("line_no", "line"))
    body.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line").write.text(path)

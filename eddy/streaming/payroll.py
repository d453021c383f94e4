"""Salaries and departments, matched by name as their lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.functions.numbers import int_value
from eddy.operators.parse import Field, parse_delimited, records

PAIRS = "salary_line_id long, dept_line_id long, name string, salary string, dept string"


def salary_lines(lines: DataFrame) -> DataFrame:
    """'name salary' lines as (salary_line_id, arrived_at, name, salary)."""
    return _named(lines, "salary")


def department_lines(lines: DataFrame) -> DataFrame:
    """'name dept' lines as (dept_line_id, arrived_at, name, dept)."""
    return _named(lines, "dept")


def _named(lines: DataFrame, field: str) -> DataFrame:
    parsed = parse_delimited(lines.select("line_id", "arrived_at", "value"), " ", [Field("name", 1), Field(field, 2)], 2, 2, count_empty=True)
    return records(parsed).select(F.col("line_id").alias(f"{field}_line_id"), "arrived_at", "name", field)


def matched_stream(salaries: DataFrame, departments: DataFrame, size: str = "30 seconds", delay: str = "1 minute") -> DataFrame:
    """Pairs of equal names within one arrival window of two line streams.

    Lines are held until both feeds are past their window by ``delay``, then forgotten; lines that come later than that are lost.
    """
    left = salary_lines(salaries).withWatermark("arrived_at", delay).withColumn("w", F.window("arrived_at", size)).drop("arrived_at")
    right = department_lines(departments).withWatermark("arrived_at", delay).withColumn("w", F.window("arrived_at", size)).drop("arrived_at")
    return left.join(right, ["w", "name"]).select("salary_line_id", "dept_line_id", "name", "salary", "dept")


def start_matching(salaries: DataFrame, departments: DataFrame, path: str, checkpoint: str, every: str = "1 second") -> StreamingQuery:
    """Append :func:`matched_stream` to a Parquet table, each pair once."""
    out = matched_stream(salaries, departments).writeStream.format("parquet").option("path", path)
    return out.option("checkpointLocation", checkpoint).outputMode("append").trigger(processingTime=every).start()


def payroll(pairs: DataFrame) -> DataFrame:
    """Salary lines, employees and total salary of each department; a line counts once in each of its departments.

    Salaries that are no 32-bit whole numbers are left out.
    """
    paid = pairs.select("dept", "salary_line_id", "name", int_value(F.col("salary"), trim=False).cast("long").alias("paid")).filter("paid is not null")
    return paid.distinct().groupBy("dept").agg(
        F.count(F.lit(1)).alias("salary_lines"), F.count_distinct("name").alias("employees"), F.sum("paid").alias("total_salary"))

"""Record-keeping jobs: card-spending export and the keyed census table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.numbers import jtrim
from eddy.session import stable_dir
from eddy.sources import cells as C
from eddy.sources.files import preview, write_csv
from eddy.sources.jdbc import read_jdbc, write_jdbc
from eddy.sources.tables import read_table

CARD_COLUMNS = ["Series_reference", "Period", "Data_value", "Suppressed", "STATUS", "UNITS", "Magnitude", "Subject",
                "Group", "Series_title_1", "Series_title_2", "Series_title_3", "Series_title_4", "Series_title_5"]
CENSUS_TABLE = "census"
CENSUS_FAMILIES = ["personal", "professional"]


def _decimal(col):
    return F.when(jtrim(col).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), jtrim(col).try_cast("double"))


def enrich_card_values(cards: DataFrame) -> DataFrame:
    """All text columns unchanged plus total_units_value = Data_value * Magnitude (null unless both are numbers)."""
    return cards.select(*CARD_COLUMNS, (_decimal(F.col("Data_value")) * _decimal(F.col("Magnitude"))).alias("total_units_value"))


def export_card_values(df: DataFrame, csv_path: str, jdbc_url: str | None = None, table: str | None = None,
                       n: int = 5) -> DataFrame:
    """Write the rows to a CSV folder (no header) and, when a database is given, replace a table and read it
    back; shows and returns the first ``n`` rows of what was written. ``df`` is read twice, so it should be a stored table."""
    write_csv(df, csv_path)
    written = df
    if jdbc_url and table:
        write_jdbc(df, jdbc_url, table)
        written = read_jdbc(df.sparkSession, jdbc_url, table)
    shown = preview(written, n)
    shown.show(n, truncate=False)
    return shown


def card_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-spending rows with value times magnitude."""
    return enrich_card_values(read_table(spark, tables_dir, "card_transactions"))


CARD_VALUES_SQL = """
SELECT *, CASE WHEN regexp_full_match(trim(Data_value), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND regexp_full_match(trim(Magnitude), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN CAST(trim(Data_value) AS DOUBLE) * CAST(trim(Magnitude) AS DOUBLE) END AS total_units_value
FROM card_transactions
"""


def census_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_puts")


def census_table_upsert(spark: SparkSession, tables_dir: str, table: str = CENSUS_TABLE) -> DataFrame:
    """Create the census table if missing, apply the cell writes, and return the current cells.

    The table lives below the shared folder, one per input folder, so repeated runs re-apply the same writes
    (which changes nothing) instead of mixing data sets.
    """
    import hashlib

    table = f"{table}_{hashlib.sha1(tables_dir.encode()).hexdigest()[:10]}"
    location = stable_dir(spark, f"tables/{table}")
    C.create_keyed_table(spark, table, location, CENSUS_FAMILIES)
    C.put_cells(spark, table, census_writes(spark, tables_dir))
    return C.current_cells(spark, table).select("row_key", "family", "qualifier", "value", "version")


def current_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells of the census writes to known families (what the upsert leaves in the table)."""
    writes = census_writes(spark, tables_dir).filter(F.col("family").isin(CENSUS_FAMILIES))
    return C.resolve(writes)


CENSUS_TABLE_UPSERT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC NULLS LAST) AS rn
  FROM census_puts WHERE family IN ('personal', 'professional')
)
SELECT row_key, family, qualifier, value, version FROM r WHERE rn = 1
"""


def census_row_lookup(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """Current cells of the given row keys, one row per (row_key, family) with a qualifier -> value map."""
    return C.get_rows(current_census(spark, tables_dir), keys)


def census_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value each cell of the people table held from when until when."""
    return C.history(census_writes(spark, tables_dir).filter(F.col("family").isin(CENSUS_FAMILIES)))


CENSUS_CHANGE_HISTORY_SQL = """
WITH w AS (SELECT row_key, family, qualifier, version, max(value) AS value FROM census_puts WHERE family IN ('personal', 'professional') GROUP BY ALL),
l AS (SELECT *, lag(value) OVER c AS was, row_number() OVER c AS rn FROM w WINDOW c AS (PARTITION BY row_key, family, qualifier ORDER BY version))
SELECT row_key, family, qualifier, version AS valid_from, lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to, value
FROM l WHERE rn = 1 OR value IS DISTINCT FROM was
"""


def card_spending_growth(cards: DataFrame) -> DataFrame:
    """Yearly spending of each series in dollars, and its growth over the year before, from rows as :func:`read_csv` gives them."""
    rows = cards.select(*[F.coalesce(jtrim(F.col(c)), F.lit("")).alias(c) for c in CARD_COLUMNS]).distinct()
    value = _decimal(F.col("Data_value")) * _decimal(F.col("Magnitude"))
    rows = rows.filter((F.col("UNITS") == "Dollars") & F.col("Period").rlike(r"^[0-9]{4}\.[0-9]{2}$"))
    years = rows.select("Series_reference", F.substring("Period", 1, 4).cast("int").alias("year"), value.alias("value")).filter("value is not null")
    years = years.groupBy("Series_reference", "year").agg(F.count("value").alias("n_values"), F.sum("value").alias("total_value"))
    series = Window.partitionBy("Series_reference").orderBy("year")
    previous = F.when(F.lag("year").over(series) == F.col("year") - 1, F.lag("total_value").over(series))
    growth = F.try_divide(F.col("total_value") - previous, previous) * 100
    return years.select("Series_reference", "year", "n_values", "total_value", growth.alias("growth_pct"))

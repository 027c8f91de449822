"""Typed trip CSV lines into a relational table, with a gap-free row index.

Integers stay nullable (no fill), nothing is filtered, repeated lines stay. The index runs from 0
in (file name, line number) order and is computed by :func:`farelake.operators.index.add_row_index`
without funnelling rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake import specs
from farelake.operators.index import add_row_index
from farelake.plans import ingest
from farelake.sinks import jdbc
from farelake.sources.csv_lines import cast_fields, parse_csv_lines


def indexed_trip_rows(lines: DataFrame) -> DataFrame:
    """``index`` then the declared trip columns, one row per CSV data line."""
    text = parse_csv_lines(lines, list(specs.TRIP_CSV_DECLARED), keep=("file_name", "line_no"))
    typed = cast_fields(text, specs.TRIP_CSV_DECLARED)
    return add_row_index(typed, ["file_name", "line_no"]).drop("file_name", "line_no")


def csv_to_database(lines: DataFrame, url: str, table: str, properties: dict[str, str],
                    batch_size: int = 100_000, writers: int | None = None) -> DataFrame:
    """Replace ``table`` with the typed rows of the CSV lines and return it read back."""
    rows = indexed_trip_rows(lines)
    jdbc.create_empty_table(rows, url, table, properties)
    jdbc.append_batches(rows, url, table, properties, batch_size=batch_size, writers=writers)
    return jdbc.read_table(lines.sparkSession, url, table, properties)


# The rows the database table receives, in plain SQL (DuckDB dialect) over the landing tables.
INDEXED_TRIP_ROWS_SQL = (
    "WITH " + ingest.sql_csv_typed_cte("typed", specs.TRIP_CSV_DECLARED) + "\n"
    "SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS index, "
    + ", ".join(specs.TRIP_CSV_DECLARED) + " FROM typed"
)

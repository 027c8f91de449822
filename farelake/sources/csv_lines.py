"""Parse CSV files that arrive as a table of lines: ``(file, line_no, line)``.

A landing zone that records deliveries line by line keeps each file's header as its first line.
Fields are matched to columns by header *name*, per file, so files whose columns come in a
different order still parse correctly.

Plan shape: when every file shares one header layout (the common case) the positions are
constants and parsing is a single projection, with no join and no shuffle. With several layouts,
each data line is joined to its file's header positions; that side has one row per file and is
broadcast only when its row count is under a checked bound, otherwise it is a shuffle join on the
file name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.joins import bounded_broadcast

# A comma that is not inside a double-quoted field.
_UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
MAX_BROADCAST_FILES = 200_000


def split_fields(line: Column, delimiter: str = ",", quoted: bool = False) -> Column:
    """Split a CSV line into its text fields, keeping empty trailing fields."""
    if not quoted:
        return F.split(line, _escape(delimiter), -1)
    pattern = _UNQUOTED_COMMA.replace(",", _escape(delimiter), 1)
    raw = F.split(line, pattern, -1)
    # Strip the surrounding quotes and undouble inner ones.
    return F.transform(
        raw,
        lambda f: F.when(f.rlike(r'^".*"$'),
                         F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"'))
        .otherwise(f),
    )


def _escape(delimiter: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in delimiter)


def _normalise(name: Column) -> Column:
    return F.lower(F.trim(name))


def header_positions(header_fields: Column, names: Sequence[str]) -> Column:
    """1-based position of each wanted column in a header, 0 when absent; matched ignoring case."""
    normalised = F.transform(header_fields, _normalise)
    return F.array(*[F.array_position(normalised, F.lit(n.lower())).cast("int") for n in names])


def parse_csv_lines(
    lines: DataFrame,
    columns: Sequence[str],
    *,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    header_line: int = 1,
    delimiter: str = ",",
    quoted: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per data line, one *string* column per requested name (null when empty or absent).

    ``keep`` lists columns of ``lines`` to carry through, e.g. the file name and line number.
    """
    headers = lines.where(F.col(line_no_col) == header_line).select(
        F.col(file_col).alias("_file"), split_fields(F.col(line_col), delimiter, quoted).alias("_h"))
    _require_headers(lines, columns, file_col, line_no_col, header_line, headers)
    layouts = [r["_h"] for r in headers.select("_h").distinct().limit(2).collect()]
    data = lines.where(F.col(line_no_col) != header_line)
    fields = split_fields(F.col(line_col), delimiter, quoted)

    if len(layouts) <= 1:
        header = [h.strip().lower() for h in (layouts[0] if layouts else [])]
        positions = [header.index(n.lower()) + 1 if n.lower() in header else 0 for n in columns]
        parsed = data.select(*keep, fields.alias("_f"))
        return parsed.select(*keep, *[_field(F.col("_f"), F.lit(p), n, constant=p)
                                      for n, p in zip(columns, positions)])

    per_file = headers.select("_file", header_positions(F.col("_h"), columns).alias("_pos"))
    per_file = bounded_broadcast(per_file, MAX_BROADCAST_FILES)
    parsed = (data.select(*keep, F.col(file_col).alias("_lf"), fields.alias("_f"))
              .join(per_file, F.col("_lf") == F.col("_file"), "inner"))
    return parsed.select(*keep, *[_field(F.col("_f"), F.col("_pos")[i], n)
                                  for i, n in enumerate(columns)])


def _require_headers(lines: DataFrame, columns: Sequence[str], file_col: str, line_no_col: str,
                     header_line: int, headers: DataFrame) -> None:
    """Raise for the first file without a header line, or whose header names none of ``columns``."""
    no_header = lines.groupBy(file_col).agg(F.max(F.col(line_no_col) == header_line).alias("has")).where("not has")
    wanted = F.array(*[F.lit(n.lower()) for n in columns])
    no_name = headers.where(~F.arrays_overlap(F.transform("_h", _normalise), wanted))
    found = no_header.select(F.col(file_col).alias("_file")).unionByName(no_name.select("_file")).orderBy("_file").first()
    if found:
        raise ValueError(f"CSV file {found[0]} has no header line")


def _field(fields: Column, pos: Column, name: str, constant: int | None = None) -> Column:
    if constant == 0:
        return F.lit(None).cast("string").alias(name)
    value = F.try_element_at(fields, pos)
    if constant is None:
        value = F.when(pos > 0, value)
    return F.nullif(value, F.lit("")).alias(name)


# ---------------------------------------------------------------------------------------------
# Typing text fields


def text_to_long(text: Column) -> Column:
    """Integer text to bigint; text such as ``1.0`` means 1; other fractions truncate toward zero.

    Unparseable text raises (ANSI casts), so a bad delivery fails loudly instead of turning null.
    """
    return F.coalesce(text.try_cast("bigint"), text.cast("double").cast("bigint"))


def text_to_type(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return text_to_long(text)
    if isinstance(dtype, T.StringType):
        return text
    return text.cast(dtype)


def evaluate_once(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Evaluate each row's parsed columns once.

    Catalyst pushes a later filter below the projection that parses a line, rewriting the filter
    in terms of the parse itself; a window on one parsed column then splits and converts every
    line again for each reference. Rows produced by a generator are a barrier to that pushdown, so
    the parse runs once and later filters read its result.
    """
    cols = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))


def cast_fields(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Cast the named text columns to their types; other columns pass through."""
    return df.withColumns({n: text_to_type(F.col(n), t) for n, t in types.items() if n in df.columns})


def infer_field_types(df: DataFrame, columns: Sequence[str]) -> dict[str, T.DataType]:
    """Detect a type for each text column with one aggregation pass, like CSV schema inference.

    Whole numbers give bigint, other numbers double, date-times timestamp_ntz, anything else (or
    a column without values) string.
    """
    aggs = []
    for i, n in enumerate(columns):
        c = F.col(n)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.bool_and(c.isNull() | c.rlike(r"^\s*[+-]?\d{1,18}\s*$")).alias(f"l{i}"),
            F.bool_and(c.isNull() | c.try_cast("double").isNotNull()).alias(f"d{i}"),
            F.bool_and(c.isNull() | (c.rlike(r"^\s*\d{4}-\d{2}-\d{2}[ T]\d")
                                     & c.try_cast("timestamp_ntz").isNotNull())).alias(f"t{i}"),
        ]
    row = df.agg(*aggs).first()
    out: dict[str, T.DataType] = {}
    for i, n in enumerate(columns):
        if not row[f"n{i}"]:
            out[n] = T.StringType()
        elif row[f"l{i}"]:
            out[n] = T.LongType()
        elif row[f"d{i}"]:
            out[n] = T.DoubleType()
        elif row[f"t{i}"]:
            out[n] = T.TimestampNTZType()
        else:
            out[n] = T.StringType()
    return out

"""Column conforming: give every delivery the same column types.

Each function returns a Column expression, so conforming stays inside whole-stage codegen. ANSI
casts make bad text and out-of-range numbers fail the job instead of turning silently into null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import specs

_FLOATING = (T.DoubleType, T.FloatType)


def parse_timestamp(c: Column, source: T.DataType) -> Column:
    """Text, dates and timestamps to a zone-less wall-clock timestamp; never shifted by a zone."""
    if isinstance(source, T.TimestampNTZType):
        return c
    return c.cast(T.TimestampNTZType())


def fill_missing(c: Column, source: T.DataType, value: float = 0) -> Column:
    """Replace null, and NaN for floating types, with ``value``."""
    if isinstance(source, _FLOATING):
        return F.coalesce(F.nanvl(c, F.lit(float(value))), F.lit(float(value)))
    if isinstance(source, T.StringType):
        return fill_missing(c.cast("double"), T.DoubleType(), value)
    return F.coalesce(c, F.lit(value))


def nan_to_null(c: Column, source: T.DataType) -> Column:
    if isinstance(source, _FLOATING):
        return F.when(~F.isnan(c), c)
    return c


def cast_integer(c: Column) -> Column:
    """Cast to bigint, truncating toward zero (1.9 gives 1, -1.9 gives -1); infinity raises."""
    return c.cast(T.LongType())


def cast_string(c: Column) -> Column:
    """Cast to text; a null stays null."""
    return c.cast(T.StringType())


def date_of_timestamp(c: Column) -> Column:
    return F.to_date(c)


def replace_tokens_with_null(c: Column, tokens: Sequence[str] = specs.DEFAULT_NA_TOKENS) -> Column:
    """Null for a text that equals one of ``tokens`` exactly; other text unchanged."""
    return F.when(~c.isin(list(tokens)) | c.isNull(), c)


def conform_trips(df: DataFrame, keep: Sequence[str] = (), add_absent: bool = True) -> DataFrame:
    """Conform a trip delivery of any origin to the common trip schema.

    The four clustering keys turn null or NaN into 0 and become bigint; DOLocationID becomes
    bigint and RatecodeID double, both keeping nulls; the flag becomes text; timestamps become
    zone-less; amounts are doubles. A column the delivery lacks is a typed null, or is left out
    with ``add_absent=False`` (the processed layer stores what was delivered, so a later period can
    add the column to the table). Conforming an already conformed frame changes nothing. ``keep``
    columns lead the output unchanged.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    exprs: list[Column] = [F.col(k) for k in keep]
    for name, dtype in specs.TRIP_COLUMNS:
        if name not in source:
            if add_absent:
                exprs.append(F.lit(None).cast(dtype).alias(name))
            continue
        c, st = F.col(name), source[name]
        if name in specs.FILL_ZERO_COLUMNS:
            c = cast_integer(fill_missing(c, st))
        elif isinstance(dtype, T.LongType):
            if isinstance(st, T.StringType):
                c, st = c.cast("double"), T.DoubleType()
            c = cast_integer(nan_to_null(c, st))
        elif isinstance(dtype, T.TimestampNTZType):
            c = parse_timestamp(c, st)
        elif isinstance(dtype, T.StringType):
            c = cast_string(c)
        else:
            c = c.cast(dtype)
        exprs.append(c.alias(name))
    return df.select(*exprs)


def align_trip_columns(df: DataFrame) -> DataFrame:
    """The trip columns in schema order, absent ones as typed nulls."""
    have = set(df.columns)
    return df.select(*[F.col(n) if n in have else F.lit(None).cast(t).alias(n) for n, t in specs.TRIP_COLUMNS])

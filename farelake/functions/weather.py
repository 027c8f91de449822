"""Daily weather replies: JSON documents whose ``daily`` member holds parallel arrays.

Flattening zips the arrays into one row per day. A reply without ``daily``, with a member
missing, or with arrays of unequal length fails the job through ``raise_error`` in a filter, so a
malformed reply can never yield partial or padded rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import specs

MEMBERS: tuple[str, ...] = (specs.WEATHER_DAY_MEMBER,) + tuple(m for m, _ in specs.WEATHER_VALUE_MEMBERS)

DAILY_SCHEMA = T.StructType([
    T.StructField("daily", T.StructType(
        [T.StructField(specs.WEATHER_DAY_MEMBER, T.ArrayType(T.StringType()))]
        + [T.StructField(m, T.ArrayType(T.DoubleType())) for m, _ in specs.WEATHER_VALUE_MEMBERS]
    )),
])


def counted_replies(replies: DataFrame, ok_status: int = 200) -> DataFrame:
    """Successful replies, one per fetch id (rows repeating a fetch id are copies)."""
    return replies.where(F.col("status_code") == ok_status).dropDuplicates(["fetch_id"])


def flatten_daily(replies: DataFrame, body_col: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """One row per array position of each reply: ``date, temp_max, temp_min, precipitation,
    wind_speed_max``. A JSON null gives null in that cell only. With ``keep``, these columns of the
    reply and the ``position`` follow."""
    daily = F.col("_j.daily")
    sizes = [F.size(daily[m]) for m in MEMBERS]
    missing = daily.isNull()
    for m in MEMBERS:
        missing = missing | daily[m].isNull()
    unequal = F.greatest(*sizes) != F.least(*sizes)
    check = (F.when(missing, F.raise_error(F.lit("weather reply without a complete daily member")))
             .when(unequal, F.raise_error(F.lit("weather reply with daily arrays of unequal length"))))
    parsed = replies.select(*keep, F.from_json(F.col(body_col), DAILY_SCHEMA).alias("_j"))
    checked = parsed.where(check.isNull())
    days = checked.select(*keep, F.posexplode(daily[specs.WEATHER_DAY_MEMBER]).alias("_pos", "_day"), daily.alias("_d"))
    return days.select(
        F.to_date(F.col("_day")).alias("date"),
        *[F.col("_d")[m][F.col("_pos")].cast("double").alias(out) for m, out in specs.WEATHER_VALUE_MEMBERS],
        *([*keep, F.col("_pos").alias("position")] if keep else []),
    )


def has_daily(body: Column) -> Column:
    """The body is one JSON document, nothing after it, and has an object member ``daily``."""
    documents = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.coalesce((documents == 1) & F.json_object_keys(F.get_json_object(body, "$.daily")).isNotNull(), F.lit(False))


def member_length(body: Column, member: str) -> Column:
    return F.json_array_length(F.get_json_object(body, f"$.daily.{member}"))


def reply_checks(body: Column, status: Column, ok_status: int = 200) -> dict[str, Column]:
    """``has_daily``, ``equal_lengths`` (null without daily), ``days`` and ``valid`` for one reply."""
    lengths = [member_length(body, m) for m in MEMBERS]
    all_present = F.lit(True)
    for n in lengths:
        all_present = all_present & n.isNotNull()
    same = all_present & (F.greatest(*lengths) == F.least(*lengths))
    daily = has_daily(body)
    equal = F.when(daily, F.coalesce(same, F.lit(False)))
    return {
        "has_daily": daily,
        "equal_lengths": equal,
        "days": F.when(equal, lengths[0]).cast("bigint"),
        "valid": (status == ok_status) & daily & F.coalesce(equal, F.lit(False)),
    }

"""Fetching remote files and API replies on the executors.

The addresses are a DataFrame, repartitioned so each task fetches a few of them; every fetch has a
timeout and retries with backoff. Replies come back as binary cells, files of any size in pieces,
ready to be written to the raw archive at once, so later steps read the archive and never fetch again.

Weather requests are one per month window; the windows themselves are computed by Spark from a
date range (``sequence`` of month starts, ``last_day`` as the inclusive end).
"""

from __future__ import annotations

import datetime as dt
import shutil
import sys
import tempfile
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import specs

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

#: A fetched file is cut at the first line feed after so many bytes.
PIECE_BYTES = 32 << 20

# The daily series requested from the weather archive: position, metrics and time zone.
WEATHER_LATITUDE = 40.7128
WEATHER_LONGITUDE = -74.0060
WEATHER_TIMEZONE = "America/New_York"
WEATHER_METRICS: tuple[str, ...] = tuple(m for m, _ in specs.WEATHER_VALUE_MEMBERS)

# Functions here run inside Python tasks; ship their code with the task so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_one(url: str, timeout: float, retries: int, backoff: float, fail_on_error: bool,
              read: Callable[[Any], Any] = lambda reply: reply.read()) -> tuple[int, Any]:
    """The status of the reply and what ``read`` makes of it, its body by default."""
    last: Exception | None = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                return getattr(reply, "status", None) or 200, read(reply)
        except urllib.error.HTTPError as err:
            if not fail_on_error and err.code < 500:
                return err.code, err.read()
            last = err
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            last = err
        time.sleep(backoff * (2 ** attempt))
    raise RuntimeError(f"fetch failed after {retries + 1} attempts: {url}") from last


def fetch_urls(urls: DataFrame, *, url_col: str = "url", timeout: float = 60.0, retries: int = 3,
               backoff: float = 1.0, fail_on_error: bool = True, max_parallel: int = 256) -> DataFrame:
    """Fetch every address in ``urls`` on the executors: ``url, status_code, fetched_at, content``.

    With ``fail_on_error`` a non-success status fails the task (and Spark retries it); without it,
    client errors are kept as replies with their status, as an archive of raw replies wants.
    """
    addresses = urls.select(F.col(url_col).alias("url")).distinct()
    n = max(1, min(max_parallel, addresses.count()))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:  # one body in memory at a time
                status, body = fetch_one(url, timeout, retries, backoff, fail_on_error)
                yield pd.DataFrame([(url, status, dt.datetime.now(), body)], columns=FETCH_SCHEMA.names)

    return addresses.repartition(n, "url").mapInPandas(fetch, FETCH_SCHEMA)


def _save(reply: Any, file: BinaryIO) -> None:
    """Let ``file`` hold the reply's body and nothing else; raises if the body is shorter than announced."""
    file.seek(0)
    file.truncate()
    shutil.copyfileobj(reply, file, 1 << 20)
    announced = reply.headers.get("Content-Length")
    if announced and int(announced) != file.tell():
        raise OSError(f"{file.tell()} of {announced} bytes arrived")


def fetch_files(files: DataFrame, *, timeout: float = 60.0, retries: int = 3, backoff: float = 1.0,
                max_parallel: int = 256, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Fetch the ``url`` of each of ``files`` on the executors: ``chunk, first_line, content, name``.

    A file passes through a temporary file of its task and comes back in pieces of little more than
    ``piece_bytes``, so its size is bounded by the disk and not by memory. Pieces end with a line feed, as
    far as the file has any, and ``first_line`` numbers the first line of each. A file that can't be fetched
    completely fails the task.
    """
    wanted = files.select("url", "name").distinct()
    n = max(1, min(max_parallel, wanted.count()))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url, name in zip(batch["url"], batch["name"]):
                with tempfile.TemporaryFile() as file:
                    fetch_one(url, timeout, retries, backoff, True, partial(_save, file=file))
                    file.seek(0)
                    chunk, line = 0, 1
                    while (content := file.read(piece_bytes) + file.readline()) or not chunk:
                        yield pd.DataFrame({"chunk": [chunk], "first_line": [line], "content": [content], "name": [name]})
                        chunk, line = chunk + 1, line + content.count(b"\n")

    return wanted.repartition(n, "url", "name").mapInPandas(fetch, "chunk long, first_line long, content binary, name string")


def month_windows(spark: SparkSession, first_day: str, last_day: str) -> DataFrame:
    """``start_date, end_date`` of each calendar month overlapping ``[first_day, last_day]``
    (inclusive on both ends, clipped to the range)."""
    bounds = spark.range(1).select(F.to_date(F.lit(first_day)).alias("a"), F.to_date(F.lit(last_day)).alias("b"))
    starts = bounds.select("a", "b", F.explode(F.sequence(F.trunc("a", "month"), F.trunc("b", "month"),
                                                          F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return starts.select(F.greatest("m", "a").alias("start_date"), F.least(F.last_day("m"), F.col("b")).alias("end_date"))


def weather_request_urls(windows: DataFrame, base_url: str, *, latitude: float = WEATHER_LATITUDE,
                         longitude: float = WEATHER_LONGITUDE, metrics: Sequence[str] = WEATHER_METRICS,
                         timezone: str = WEATHER_TIMEZONE) -> DataFrame:
    """One request address per window for the daily archive API of ``base_url``."""
    fixed = urllib.parse.urlencode({"latitude": latitude, "longitude": longitude})
    tail = "&daily=" + ",".join(metrics) + "&timezone=" + urllib.parse.quote(timezone, safe="/")
    url = F.concat(F.lit(base_url + "?" + fixed + "&start_date="), F.col("start_date").cast("string"),
                   F.lit("&end_date="), F.col("end_date").cast("string"), F.lit(tail))
    return windows.select(F.col("start_date").cast("string").alias("requested_start"),
                          F.col("end_date").cast("string").alias("requested_end"), url.alias("url"))


def reply_id(run: int) -> Column:
    """The fetch id of the reply to ``url`` in ``run``, a time in seconds; later replies have higher ids."""
    return F.shiftleft(F.lit(run).cast("long"), 32) + F.crc32("url")


def fetch_weather_replies(requests: DataFrame, run: int, **fetch_options) -> DataFrame:
    """Fetch each window's request and keep the reply as the raw replies table has it:
    ``fetch_id, requested_start, requested_end, fetched_at, status_code, body``.

    Address and ``run`` make up the fetch id, so a task that is repeated within a run fetches the
    same reply again, and another run adds replies of its own.
    """
    replies = fetch_urls(requests, fail_on_error=False, **fetch_options)
    joined = F.broadcast(requests).join(replies, "url")  # else Spark, which can't know their size, sends the replies around
    return joined.select(reply_id(run).alias("fetch_id"), "requested_start", "requested_end",
                         "fetched_at", "status_code", F.decode("content", "UTF-8").alias("body"))

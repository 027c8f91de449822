"""Files are read by address through spark.read, one task each."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake import specs
from farelake.plans import ingest
from farelake.sources import remote_format


def test_a_month_reads_by_address(spark, scratch_dir):
    remote_format.register(spark)
    pickups = [dt.datetime(2023, 2, 1), dt.datetime(2023, 2, 28, 23, 59), dt.datetime(2023, 3, 1)]
    pq.write_table(pa.table({specs.PICKUP: pickups, "VendorID": [1, 2, 3]}), f"{scratch_dir}/one.parquet")
    pq.write_table(pa.table({"vendorid": pa.array([4, None], pa.int32()), "other": ["x", "y"], specs.PICKUP: pickups[:2]}), f"{scratch_dir}/two.parquet")
    addresses = [f"file://{scratch_dir}/{name}.parquet" for name in ("one", "two")]
    reader = spark.read.format("remote_parquet").schema(f"VendorID long, {specs.PICKUP} timestamp_ntz, airport_fee double")
    trips = reader.load(addresses)
    assert trips.rdd.getNumPartitions() == 2
    month = ingest.month_trips(trips, "2023-02")
    assert sorted(map(tuple, month.collect()), key=str) == sorted(
        [(1, pickups[0], None), (2, pickups[1], None), (4, pickups[0], None), (None, pickups[1], None)], key=str)
    assert reader.load(addresses[0]).count() == 3
    with pytest.raises(Exception, match="fetch failed after 1 attempts"):
        reader.option("retries", 0).option("backoff", 0).load(f"file://{scratch_dir}/none.parquet").count()

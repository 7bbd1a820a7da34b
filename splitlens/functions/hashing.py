"""Stable bucket assignment of users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 200


def bucket_of(user_id: Column, toggle: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a user within an experiment, the same on every run and engine.

    The first 8 hex digits of MD5(user id followed by the toggle), read as an integer, modulo the
    bucket count. User ``u1`` in toggle ``exp_a`` lands in bucket 63.
    """
    head = F.substring(F.md5(F.concat(user_id, toggle)), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(buckets)).cast("int")

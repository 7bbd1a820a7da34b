"""Analysis requests: the experiment spec, its validation rules and request lookup.

A request names a platform, an experiment toggle, a human name, a closed date period and a
parameter label. Requests live in a small control table (``experiments``); its size does not
grow with the activity data, so a chosen request is brought to the driver as one row and its
fields enter plans as literals, where Parquet can push them down.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Platforms a request may name, spelled exactly.
PLATFORMS = ("iOS", "Android")
# The brand whose activity is analysed.
DEFAULT_BRAND = "LO"
# Arm label of the control group.
CONTROL_ARM = "0"

# Validation failure reasons, in the order the rules are tested.
REASONS = ("bad_os", "empty_field", "missing_date", "bad_date", "reversed_period")

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class InvalidRequest(ValueError):
    """A request that fails validation; ``reason`` is one of REASONS."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason


def _parse_iso(value) -> _dt.date | None:
    if value is None or not _ISO_DATE.match(value):
        return None
    try:
        return _dt.date.fromisoformat(value)
    except ValueError:
        return None


@dataclass(frozen=True)
class ExperimentSpec:
    exp_os: str
    exp_toggle: str
    exp_name: str
    start_date: str
    end_date: str
    test_params: str
    exp_id: int | None = None

    def failure(self) -> str | None:
        """The first failed rule, or None when the request is valid."""
        if self.exp_os not in PLATFORMS:
            return "bad_os"
        if not self.exp_toggle or not self.exp_name:
            return "empty_field"
        if self.start_date is None or self.end_date is None:
            return "missing_date"
        start, end = _parse_iso(self.start_date), _parse_iso(self.end_date)
        if start is None or end is None:
            return "bad_date"
        if start > end:
            return "reversed_period"
        return None

    def validated(self) -> "ExperimentSpec":
        reason = self.failure()
        if reason is not None:
            raise InvalidRequest(reason, repr(self))
        return self

    @property
    def start(self) -> _dt.date:
        return _dt.date.fromisoformat(self.validated().start_date)

    @property
    def end(self) -> _dt.date:
        return _dt.date.fromisoformat(self.validated().end_date)

    @property
    def period(self) -> str:
        return f"{self.start_date} - {self.end_date}"


def _date_ok(c: Column) -> Column:
    return c.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def failure_reason(os_: Column, toggle: Column, name: Column, start: Column, end: Column) -> Column:
    """The first failed validation rule as a string column, NULL when all pass."""
    return (
        F.when(os_.isNull() | ~os_.isin(*PLATFORMS), F.lit("bad_os"))
        .when(F.coalesce(toggle, F.lit("")) == "", F.lit("empty_field"))
        .when(F.coalesce(name, F.lit("")) == "", F.lit("empty_field"))
        .when(start.isNull() | end.isNull(), F.lit("missing_date"))
        .when(~_date_ok(start) | ~_date_ok(end), F.lit("bad_date"))
        .when(F.to_date(start) > F.to_date(end), F.lit("reversed_period"))
    )


def validate_requests(experiments: DataFrame) -> DataFrame:
    """One verdict per request row: ``exp_id, valid, reason`` (reason NULL when valid).

    Repeated requests are checked separately; an invalid request is reported, not raised, so a
    batch over all requests can skip it and go on.
    """
    reason = failure_reason(F.col("exp_os"), F.col("exp_toggle"), F.col("exp_name"),
                            F.col("start_date"), F.col("end_date"))
    return experiments.select(
        F.col("exp_id").cast("long").alias("exp_id"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_requests(experiments: DataFrame) -> DataFrame:
    """The valid request rows with typed ``start``/``end`` dates added."""
    reason = failure_reason(F.col("exp_os"), F.col("exp_toggle"), F.col("exp_name"),
                            F.col("start_date"), F.col("end_date"))
    return (experiments.filter(reason.isNull())
            .withColumn("start", F.to_date("start_date"))
            .withColumn("end", F.to_date("end_date")))


def _row_to_spec(row) -> ExperimentSpec:
    return ExperimentSpec(row["exp_os"], row["exp_toggle"], row["exp_name"], row["start_date"],
                          row["end_date"], row["test_params"], row["exp_id"])


def resolve_request(experiments: DataFrame, exp_id: int | None = None) -> ExperimentSpec:
    """The spec of request ``exp_id``, validated; by default the valid request with the least id.

    Raises InvalidRequest for an invalid request and KeyError for an unknown id.
    """
    cols = ["exp_id", "exp_os", "exp_toggle", "exp_name", "start_date", "end_date", "test_params"]
    if exp_id is None:
        rows = valid_requests(experiments).select(*cols).orderBy("exp_id").limit(1).collect()
        if not rows:
            raise KeyError("no valid request")
    else:
        rows = experiments.filter(F.col("exp_id") == F.lit(exp_id)).select(*cols).limit(2).collect()
        if not rows:
            raise KeyError(f"unknown request {exp_id}")
    return _row_to_spec(rows[0]).validated()

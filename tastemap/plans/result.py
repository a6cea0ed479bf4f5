"""The result type returned by jobs."""

import logging
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

QUARANTINE = "quarantine"

_log = logging.getLogger("tastemap")


class Result(NamedTuple):
    """A job's main output, as persisted, and its reported metrics."""

    rows: DataFrame
    report: Mapping[str, Any]


def finish(job: str, rows: DataFrame, **report: Any) -> Result:
    """Log a job's report and return it with the output rows as a ``Result``."""
    _log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in report.items())
    )
    return Result(rows, report)

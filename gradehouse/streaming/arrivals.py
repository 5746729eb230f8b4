"""Daily metrics for incoming transcript files: file count, total size and unreadable count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from gradehouse.schema import Table
from gradehouse.sources.pages import text_error
from gradehouse.sources.warehouse import Warehouse
from gradehouse.streaming.runner import start

_SECONDS_PER_DAY = 86_400

DAILY_ARRIVALS = Table(
    "daily_arrivals",
    {
        "file_day": "date",
        "file_count": "bigint",
        "total_bytes": "bigint",
        "unreadable": "bigint",
    },
    key=["file_day"],
)


def track_arrivals(
    files: DataFrame, tables: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate files by UTC modification date and upsert the metrics into ``daily_arrivals``.

    The state store holds one row per day. ``unreadable`` counts files that are not UTF-8 text.
    """
    # Use days since the epoch so that the date does not depend on the session time zone.
    epoch_day = floor(unix_seconds("modification_time") / _SECONDS_PER_DAY).cast("int")
    daily_metrics = files.groupBy(date_from_unix_date(epoch_day).alias("file_day")).agg(
        count("*").alias("file_count"),
        F.sum(coalesce(octet_length("content"), lit(0))).alias("total_bytes"),
        count(text_error(col("content"))).alias("unreadable"),
    )
    return start(
        daily_metrics, tables.folding()[DAILY_ARRIVALS].upsert, checkpoint, interval
    )

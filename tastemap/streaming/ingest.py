"""Streaming ingestion of rating files and cell writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.cells import (
    RECORD_FIELDS,
    cells_to_records,
    overlay,
    get_latest_puts,
)
from tastemap.operators.ratings import RATING_COLUMNS
from tastemap.runtime.scratch import Counted, materialize
from tastemap.sources.buckets import get_bucket_keys
from tastemap.sources.catalog import CELL_KEY
from tastemap.sources.quarantine import filter_invalid_rows, filter_valid_rows
from tastemap.sources.records import parse_rating_lines
from tastemap.sources.tables import SCHEMAS
from tastemap.sources.versions import upsert_by_key
from tastemap.streaming.job import StreamJob


class RatingImport(StreamJob):
    """Appends valid lines from incoming rating files to ``ratings`` and invalid lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = self.table(
            "ratings", "file_name string, user_id bigint, item_id bigint, rating double"
        )
        self.quarantine = self.table(
            "quarantine", "file_name string, line_text string, fault string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        invalid_line_expr = "if(fault IS NULL, NULL, line_text) AS line_text"
        return parse_rating_lines(stream).selectExpr(
            "file_name", *RATING_COLUMNS, "fault", invalid_line_expr
        )

    def process(self, batch: Counted, batch_id: int) -> None:
        self.quarantine.commit(
            batch_id, filter_invalid_rows(batch.frame).drop(*RATING_COLUMNS)
        )
        self.ratings.commit(batch_id, filter_valid_rows(batch.frame).drop("line_text"))

    def read(self) -> DataFrame:
        return self.ratings.read()


class CellRecords(StreamJob):
    """Applies a stream of puts on top of the initial ``cells`` and maintains a record for each affected row.

    The latest put per cell is retained even if it is a tombstone, so a late-arriving older put cannot override it.
    """

    def __init__(self, spark: SparkSession, folder: str, cells: DataFrame):
        super().__init__(spark, folder)
        self._cells = cells
        self._start = self.table("cells", SCHEMAS["rating_cells"], key="row_key")
        keep_latest = upsert_by_key(*CELL_KEY, by=("written_at", "put_id", "batch_id"))
        self._winners = self.table(
            "puts", SCHEMAS["cell_puts"], keep_latest, key="row_key"
        )
        self._records = self.table(
            "records",
            "row_key string, user_text string, item_text string, rating_text string, last_written_at timestamp",
            upsert_by_key("row_key"),
        )

    def pin_inputs(self) -> None:
        if not self._start.next_batch():
            self._start.commit(0, self._cells, self._cells.count())

    def process(self, batch: Counted, batch_id: int) -> None:
        self._winners.commit(batch_id, get_latest_puts(batch.frame), batch.rows)
        affected_keys = get_bucket_keys(batch.frame, "row_key")
        latest_puts_df = materialize(self._winners.read(batch_id, affected_keys)).frame
        records_df = cells_to_records(
            overlay(self._start.read(0, affected_keys), latest_puts_df)
        ).select("row_key", *RECORD_FIELDS)
        last_written_df = latest_puts_df.groupBy("row_key").agg(
            F.max("written_at").alias("last_written_at")
        )
        self._records.commit(
            batch_id, last_written_df.join(records_df, "row_key", "left")
        )

    def read(self) -> DataFrame:
        return self._records.read()

"""Title lookup and text report formatting for recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from tastemap.operators.joins import ROW_BYTES, lookup_join
from tastemap.runtime.scratch import materialize


def get_latest_titles(titles: DataFrame, key: str) -> DataFrame:
    """Return the latest ``title`` for each ``key``, determined by file name and then line position."""
    return titles.groupBy(key).agg(
        max_by("title", struct("file_name", "position")).alias("title")
    )


def with_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each item's latest ``title``, or null if the item has no title record."""
    latest_titles = materialize(
        get_latest_titles(titles.where("item_id IS NOT NULL"), "item_id"),
        title_bytes=expr("coalesce(avg(octet_length(title)), 0)"),
    )
    row_bytes = ROW_BYTES + 2 * latest_titles.totals["title_bytes"]
    return lookup_join(df, latest_titles, ["item_id"], "left", row_bytes).select(
        *df.columns, "title"
    )


def render_reports(recs: DataFrame, kind: str) -> DataFrame:
    """Render each top-k list as a heading followed by an indented line for each entry and its score.

    ``kind`` is the entity to group by, either ``user`` or ``item``. The output columns are ``kind``, ``id``,
    ``n_listed``, ``best_id`` and ``report``.
    """
    entry_kind = {"user": "item", "item": "user"}[kind]
    score = coalesce(
        col("score").try_cast("decimal(38, 4)").cast("string"),
        format_string("%.4f", "score"),
    )
    line = concat_ws(
        "", lit(f"\t{entry_kind} "), f"{entry_kind}_id", lit(", score "), score
    )
    entries = sort_array(
        collect_list(
            struct("rank", col(f"{entry_kind}_id").alias("id"), line.alias("line"))
        )
    )
    grouped_recs = recs.groupBy(col(f"{kind}_id").alias("id")).agg(
        entries.alias("entries")
    )
    heading = concat_ws(
        "", lit(f"Recommended {entry_kind}s for {kind} "), "id", lit(":")
    )
    return grouped_recs.select(
        lit(kind).alias("kind"),
        "id",
        size("entries").alias("n_listed"),
        grouped_recs.entries[0]["id"].alias("best_id"),
        concat_ws("\n", heading, grouped_recs.entries["line"]).alias("report"),
    )

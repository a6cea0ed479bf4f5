"""Jobs that run the co-occurrence recommender end to end or one stage at a time."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, monotonically_increasing_id

from tastemap.operators.cooccurrence import build_matrix
from tastemap.operators.ratings import RATING_COLUMNS, materialize_rating_totals
from tastemap.operators.scoring import Scorer
from tastemap.operators.vectors import (
    flatten_vectors,
    build_user_vector_chunks,
    vectors_by_user,
)
from tastemap.plans.imports import read_history
from tastemap.plans.result import QUARANTINE, Result, finish
from tastemap.runtime.files import claim_or_resume, require_new_path, write_once
from tastemap.runtime.limits import ROWS_PER_TASK, limit
from tastemap.runtime.scratch import Counted, count_frame, materialize, releasing_tables
from tastemap.sources import stages
from tastemap.sources.lines import read_folders, read_lines, write_long_lines
from tastemap.sources.quarantine import (
    quarantine_invalid_rows,
    quarantine_and_materialize,
)
from tastemap.sources.records import parse_rating_lines
from tastemap.sources.tables import write_table


def _write_user_vectors(ratings: Counted, path: str, ordered: bool) -> None:
    """Write one line per user: as a single string if all ratings fit in one task, otherwise in chunks."""
    if ratings.rows <= limit(ratings.spark, ROWS_PER_TASK):
        stages.write_vectors(vectors_by_user(ratings), "user_id", path, ordered)
    else:
        write_long_lines(build_user_vector_chunks(ratings.frame, ordered), path)


def write_stages(
    ratings: Counted, output: str, ordered: bool = False
) -> tuple[Counted, Counted]:
    """Write user vectors, the matrix and item-major ratings under ``output``; return the rating totals and matrix."""
    _write_user_vectors(ratings, f"{output}/{stages.USER_VECTORS}", ordered)
    rating_totals = materialize_rating_totals(ratings.frame)
    matrix = materialize(build_matrix(rating_totals))
    stages.write_matrix(matrix.frame, f"{output}/{stages.MATRIX}", ordered)
    stages.write_item_ratings(ratings.frame, f"{output}/{stages.ITEM_RATINGS}", ordered)
    return rating_totals, matrix


def write_sorted_stages(spark: SparkSession, ratings_path: str, output: str) -> Result:
    """Write the first three stages for a ratings table, each sorted by key. The result contains the written lines."""
    require_new_path(spark, output)
    write_stages(count_frame(read_history(spark, ratings_path)), output, ordered=True)
    return finish("write_sorted_stages", read_folders(spark, [output]), output=output)


def _write_scores(rating_totals: Counted, matrix: Counted, path: str) -> None:
    scorer = Scorer(matrix)
    stages.write_scores(
        scorer.scores(rating_totals), path, scorer.estimate_products(rating_totals)
    )


def store_scores(rating_totals: Counted, matrix: Counted, output: str) -> DataFrame:
    """Write the scores stage under ``output`` and read it back."""
    path = f"{output}/{stages.SCORES}"
    _write_scores(rating_totals, matrix, path)
    return stages.read_scores(rating_totals.spark, path)


def recommend(
    parsed: DataFrame, output: str, strict: bool = False, ordered: bool = False
) -> DataFrame:
    """Quarantine invalid rows, write all four stages and return the scores. ``parsed`` is evaluated only once."""
    with releasing_tables():
        ratings = quarantine_and_materialize(
            parsed, RATING_COLUMNS, f"{output}/{QUARANTINE}", strict
        )
        return store_scores(*write_stages(ratings, output, ordered), output)


def recommend_from_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    strict: bool = False,
    ordered: bool = False,
) -> Result:
    """Score every user in tab-separated rating files, writing all four stages to a new output directory."""
    require_new_path(spark, output)
    parsed = parse_rating_lines(read_lines(spark, input_path)).drop("ts")
    return finish(
        "recommend_from_files",
        recommend(parsed, output, strict, ordered),
        output=output,
    )


def resume_from_vectors(
    spark: SparkSession, input_paths: Sequence[str], output: str, strict: bool = False
) -> Result:
    """Compute scores from the user-vector files of interrupted runs.

    Co-occurrences are counted only within each input line. When rerun with the same arguments, the job skips
    completed stages and rewrites the incomplete one.
    """
    claim_or_resume(
        spark, output, {"job": "resume_from_vectors", "input_paths": list(input_paths)}
    )
    vectors = quarantine_invalid_rows(
        stages.scan_vector_lines(spark, input_paths), f"{output}/{QUARANTINE}", strict
    )

    @cache
    def get_ratings() -> DataFrame:
        # Checkpoint so that the nondeterministic ids are stable before they are used as a grouping key.
        lines = vectors.withColumn("line_id", monotonically_increasing_id())
        return materialize(flatten_vectors(lines, "line_id")).frame

    def write_matrix(path: str) -> None:
        stages.write_matrix(
            build_matrix(
                materialize_rating_totals(
                    get_ratings().withColumn("user_id", col("line_id"))
                )
            ),
            path,
        )

    def write_scores(path: str) -> None:
        matrix = materialize(stages.read_matrix(spark, f"{output}/{stages.MATRIX}"))
        _write_scores(materialize_rating_totals(get_ratings()), matrix, path)

    write_once(spark, f"{output}/{stages.MATRIX}", write_matrix)
    write_once(
        spark,
        f"{output}/{stages.ITEM_RATINGS}",
        lambda path: stages.write_item_ratings(get_ratings(), path),
    )
    write_once(spark, f"{output}/{stages.SCORES}", write_scores)
    return finish(
        "resume_from_vectors",
        stages.read_scores(spark, f"{output}/{stages.SCORES}"),
        output=output,
    )


def score_stages(
    spark: SparkSession, input_paths: Sequence[str], output: str, strict: bool = False
) -> Result:
    """Compute scores by multiplying the matrix by the item-major ratings, both read from ``input_paths``."""
    require_new_path(spark, output)
    lines = quarantine_invalid_rows(
        stages.scan_scoring_lines(spark, input_paths), f"{output}/{QUARANTINE}", strict
    )
    aggregated = materialize(
        lines.groupBy("source", "item_id", "other_id").agg(
            F.sum("amount").alias("amount")
        ),
        entries=count_if(col("source") == stages.MATRIX),
    )

    def select_stage(stage_name: str, n_rows: int, *column_names: str) -> Counted:
        return Counted(
            aggregated.frame.where(col("source") == stage_name)
            .drop("source")
            .toDF(*column_names),
            n_rows,
        )

    matrix = select_stage(
        stages.MATRIX, aggregated.totals["entries"], "item_a", "item_b", "n"
    )
    rating_totals = select_stage(
        stages.ITEM_RATINGS,
        aggregated.rows - matrix.rows,
        "item_id",
        "user_id",
        "rating_sum",
    )
    return finish(
        "score_stages", store_scores(rating_totals, matrix, output), output=output
    )


def transpose_vectors(
    spark: SparkSession, input_paths: Sequence[str], output: str, strict: bool = False
) -> Result:
    """Convert the user-vector files under ``input_paths`` to item-major rating lines."""
    require_new_path(spark, output)
    vectors = quarantine_invalid_rows(
        stages.scan_vector_lines(spark, input_paths), f"{output}/{QUARANTINE}", strict
    )
    path = f"{output}/{stages.ITEM_RATINGS}"
    stages.write_item_ratings(flatten_vectors(vectors), path)
    return finish(
        "transpose_vectors", stages.read_item_ratings(spark, path), output=output
    )


def merge_stages(
    spark: SparkSession, input_paths: Sequence[str], output: str, strict: bool = False
) -> Result:
    """Merge matrix lines and item-major rating lines into a ``records`` table with ``tag`` and ``payload`` columns."""
    require_new_path(spark, output)
    tagged = quarantine_invalid_rows(
        stages.tag_scoring_lines(spark, input_paths), f"{output}/{QUARANTINE}", strict
    )
    return finish(
        "merge_stages",
        write_table(tagged.select("tag", "payload"), f"{output}/records"),
        output=output,
    )

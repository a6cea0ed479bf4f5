"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemap.queries import (
    accounts,
    cell_table,
    files,
    matrix,
    profiles,
    scores,
    serving,
    streams,
    training,
)
from tests.support import TIGHT_LIMITS, assert_same_table, run_sql

SQL_BY_QUERY = {
    scores.recommend_cooccurrence: scores.FILE_SCORES_SQL,
    scores.resume_from_user_vectors: scores.RESUMED_SCORES_SQL,
    scores.score_stage_folders: scores.STAGED_SCORES_SQL,
    scores.item_scores: scores.HISTORY_SCORES_SQL,
    scores.top_unseen_by_cooccurrence: scores.TOP_UNSEEN_SQL,
    scores.scores_for_requested_users: scores.REQUESTED_SCORES_SQL,
    scores.explain_requested_scores: scores.PARTIAL_SCORES_SQL,
    scores.neighbor_rating_predictions: scores.NEIGHBOR_PREDICTIONS_SQL,
    scores.cooccurrence_holdout_hits: scores.HOLDOUT_HITS_SQL,
    cell_table.scan_ratings_space: cell_table.UPLOAD_FIELDS_SQL,
    cell_table.assign_row_keys: cell_table.NUMBERED_LINES_SQL,
    cell_table.load_cell_table: cell_table.LOADED_CELLS_SQL,
    cell_table.reload_and_reopen_table: cell_table.RELOADED_RECORDS_SQL,
    cell_table.export_table_text: cell_table.DUMPED_LINES_SQL,
    cell_table.cells_to_ratings: cell_table.TYPED_RECORDS_SQL,
    cell_table.apply_cell_puts: cell_table.UPDATED_CELLS_SQL,
    cell_table.reconcile_upload_with_table: cell_table.RECORD_DIFFERENCES_SQL,
    cell_table.audit_cell_table: cell_table.COLUMN_AUDIT_SQL,
    cell_table.recommend_from_table: cell_table.TABLE_SCORES_SQL,
    cell_table.load_verify_recommend: cell_table.UPLOAD_SCORES_SQL,
    training.als_save_and_load: training.MODEL_VECTORS_SQL,
    serving.als_serve_saved_model: serving.SERVED_LISTS_SQL,
    serving.als_serve_items: serving.SERVED_AUDIENCES_SQL,
    serving.top_items_per_user: serving.TOP_ITEMS_SQL,
    serving.top_users_per_item: serving.TOP_USERS_SQL,
    serving.top_unseen_by_factors: serving.TOP_UNSEEN_PREDICTIONS_SQL,
    serving.titled_recommendations: serving.TITLED_LISTS_SQL,
    serving.predict_requested_pairs: serving.REQUEST_PREDICTIONS_SQL,
    serving.similar_items_by_factors: serving.SIMILAR_ITEMS_SQL,
    serving.serve_with_popular_fallback: serving.LISTS_WITH_FALLBACK_SQL,
    serving.catalog_exposure: serving.ITEM_EXPOSURE_SQL,
    serving.recommender_overlap: serving.LIST_OVERLAP_SQL,
    serving.rerank_candidates_by_factors: serving.RERANKED_LISTS_SQL,
    accounts.erase_accounts: accounts.ERASED_COUNTS_SQL,
    files.scan_ratings_tsv: files.TYPED_RATINGS_SQL,
    files.check_rating_files: files.FILE_ERRORS_SQL,
    files.last_value_lookup: files.LATEST_TITLES_SQL,
    files.scan_tagged_paths: files.FOLDER_SIZES_SQL,
    files.tagged_union: files.TAGGED_RECORDS_SQL,
    files.item_ratings: files.TRANSPOSED_VECTORS_SQL,
    matrix.user_vectors: matrix.USER_VECTORS_SQL,
    matrix.item_vectors: matrix.ITEM_VECTORS_SQL,
    matrix.cooccurrence: matrix.MATRIX_SQL,
    matrix.key_ordered_output: matrix.SORTED_KEYS_SQL,
    matrix.cooccurrence_rows: matrix.NEIGHBOR_LISTS_SQL,
    matrix.cooccurrence_size: matrix.MATRIX_SIZE_SQL,
    matrix.also_rated_neighbors: matrix.TOP_NEIGHBORS_SQL,
    matrix.item_similarity_measures: matrix.ITEM_SIMILARITIES_SQL,
    matrix.capped_history_cooccurrence: matrix.RECENT_MATRIX_SQL,
    matrix.approx_cooccurrence: matrix.FREQUENT_PAIRS_SQL,
    matrix.frequent_item_triples: matrix.FREQUENT_TRIPLES_SQL,
    matrix.cooccurrence_incremental_update: matrix.CHANGED_ENTRIES_SQL,
    matrix.cooccurrence_remove_users: matrix.REMAINING_ENTRIES_SQL,
    matrix.merge_feed_into_ratings: matrix.CURRENT_RATINGS_SQL,
    profiles.row_count: profiles.SOURCE_SIZES_SQL,
    profiles.distinct_counts: profiles.FILE_ID_COUNTS_SQL,
    profiles.distinct_ids: profiles.NUMBERED_IDS_SQL,
    profiles.ratings_quality_report: profiles.QUALITY_COUNTS_SQL,
    profiles.item_rating_profile: profiles.ITEM_PROFILES_SQL,
    profiles.user_history_profile: profiles.USER_PROFILES_SQL,
    streams.stream_ingest_rating_files: streams.INGESTED_RATINGS_SQL,
    streams.stream_cell_puts: streams.WRITTEN_RECORDS_SQL,
    streams.stream_user_vectors: streams.FEED_VECTORS_SQL,
    streams.stream_cooccurrence: streams.FEED_MATRIX_SQL,
    streams.stream_daily_item_ratings: streams.DAILY_RATINGS_SQL,
    streams.stream_model_error: streams.DAILY_ERRORS_SQL,
    streams.stream_serve_requests: streams.REQUEST_RECOMMENDATIONS_SQL,
    streams.stream_attribute_ratings: streams.ATTRIBUTED_RATINGS_SQL,
    streams.stream_refresh_recommendations: streams.REFRESHED_LISTS_SQL,
}


@pytest.fixture(scope="module")
def cases(spark, sample_dir, odd_dir):
    """Pair sample data with the default limits, and edge-case data with limits that force the large-data plans."""
    low_limit_session = spark.newSession()
    for name, value in TIGHT_LIMITS.items():
        low_limit_session.conf.set(name, str(value))
    return {"sample": (spark, sample_dir), "odd": (low_limit_session, odd_dir)}


@pytest.fixture(scope="module")
def results(request, cases):
    """Run the selected queries concurrently, since query planning dominates run time on such small inputs."""

    def run_query(query, case):
        return query(*cases[case]).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["query"], params["case"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["sample", "odd"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, cases, query, case):
    _, data_dir = cases[case]
    assert_same_table(
        results[query, case].result(), run_sql(data_dir, SQL_BY_QUERY[query])
    )

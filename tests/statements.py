"""The reference SQL query that each job's result must match."""

from reelrank.plans import (
    catalog,
    catalog_sql,
    ingest,
    ingest_sql,
    lookups,
    lookups_sql,
    monitoring,
    monitoring_sql,
    neighbours,
    neighbours_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    ratings,
    ratings_sql,
    scoring,
    scoring_sql,
    upkeep,
    upkeep_sql,
)

SQL_BY_JOB = {
    ingest.parse_ratings: ingest_sql.PARSED_RATING_LINES,
    ingest.recover_rejected_lines: ingest_sql.RECOVERED_EVENTS,
    ingest.validate_rating_lines: ingest_sql.DELIVERY_VALIDATION_RESULTS,
    ingest.append_rating_log: ingest_sql.EXTENDED_LOG,
    ingest.ingest_rating_stream: ingest_sql.VALID_EVENTS,
    catalog.parse_catalog: catalog_sql.PARSED_CATALOG_LINES,
    catalog.validate_catalog: catalog_sql.UPLOAD_VALIDATION_RESULTS,
    catalog.upload_catalog: catalog_sql.CATALOG_UNTIL_FIRST_INVALID_LINE,
    catalog.upsert_catalog_lenient: catalog_sql.CATALOG_FROM_VALID_LINES,
    catalog.stream_upsert_catalog: catalog_sql.CATALOG_FROM_VALID_UPLOADS,
    catalog.catalog_gaps: catalog_sql.COVERAGE_GAPS,
    catalog.duplicate_titles: catalog_sql.DUPLICATE_TITLES,
    ratings.upsert_ratings: ratings_sql.MERGED_RATINGS,
    ratings.stream_upsert_ratings: ratings_sql.LATEST_RATINGS,
    ratings.reconcile_ratings: ratings_sql.RATING_MISMATCHES,
    ratings.rating_history: ratings_sql.RATING_HISTORY,
    ratings.rated_sets: ratings_sql.MOVIES_RATED,
    ratings.training_values: ratings_sql.TRAINING_VALUES,
    profiling.rating_counts: profiling_sql.INPUT_COUNTS,
    profiling.rating_profiles: profiling_sql.ACTIVITY_PROFILES,
    profiling.unrated_candidates: profiling_sql.CANDIDATE_POOLS,
    scoring.score_pairs: scoring_sql.PAIR_SCORES,
    scoring.top_k_per_user: scoring_sql.RANKED_SHORTLISTS,
    scoring.recommend_from_saved_model: scoring_sql.TOP_K_WITH_TITLES,
    scoring.recommend_with_fallback: scoring_sql.TOP_K_WITH_FALLBACK,
    scoring.recommend_by_genre: scoring_sql.TOP_K_PER_GENRE,
    scoring.movie_audiences: scoring_sql.TOP_USERS_PER_MOVIE,
    upkeep.upsert_recommendations: upkeep_sql.MERGED_RECOMMENDATIONS,
    upkeep.replace_recommendations: upkeep_sql.CHANGE_SET,
    upkeep.prune_recommendations: upkeep_sql.PRUNING_VERDICTS,
    upkeep.purge_inactive_users: upkeep_sql.ROWS_REMOVED_AND_KEPT,
    upkeep.stream_retire_recommendations: upkeep_sql.UNRATED_RECOMMENDATIONS,
    lookups.user_report: lookups_sql.USER_REPORTS,
    lookups.rated_titles: lookups_sql.RATINGS_WITH_TITLES,
    lookups.recommended_titles: lookups_sql.RECOMMENDATIONS_WITH_TITLES,
    lookups.stream_user_status: lookups_sql.REQUEST_STATUSES,
    lookups.stream_lookup_conversions: lookups_sql.RATINGS_AFTER_LOOKUPS,
    neighbours.similar_movies: neighbours_sql.NEAREST_MOVIES,
    neighbours.co_rated_movies: neighbours_sql.RATER_OVERLAPS,
    neighbours.explain_recommendations: neighbours_sql.CLOSEST_LIKED_MOVIES,
    quality.prediction_error: quality_sql.ERRORS_BY_RATING,
    quality.ranking_quality: quality_sql.RANKING_METRICS,
    quality.recommendation_exposure: quality_sql.EXPOSURE,
    quality.recommendation_uptake: quality_sql.UPTAKE_BY_RUN,
    quality.genre_calibration: quality_sql.GENRE_DISTANCES,
    monitoring.stream_daily_counts: monitoring_sql.DAILY_COUNTS,
    monitoring.stream_trending_movies: monitoring_sql.WEEKLY_CHARTS,
    monitoring.stream_rating_sessions: monitoring_sql.SESSIONS,
    monitoring.stream_model_drift: monitoring_sql.DAILY_DRIFT,
}


def name_of(job) -> str:
    return job.__name__

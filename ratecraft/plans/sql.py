"""Reference SQL for the named queries, for DuckDB over the raw tables
(registered as views named modelling_ratings, holdout_ratings and
rating_feed). Each statement states what its query returns; the constants
live beside the operators they describe."""

from ratecraft.operators import (backtest, bias, catalogue, context, diagnosis, feed, history, ingest,
                                 profile, rating_features, split)
from ratecraft.plans import feed_sql, leaderboards_sql

REFERENCE_SQL: dict[str, str] = {
    "ingest_modelling_ratings": ingest.INGEST_MODELLING_RATINGS_SQL,
    "ingest_holdout_ratings": ingest.INGEST_HOLDOUT_RATINGS_SQL,
    "rating_quarantine": ingest.RATING_QUARANTINE_SQL,
    "duplicate_rating_pairs": ingest.DUPLICATE_RATING_PAIRS_SQL,
    "holdout_overlap": ingest.HOLDOUT_OVERLAP_SQL,
    "movie_title_variants": ingest.MOVIE_TITLE_VARIANTS_SQL,
    "cold_holdout_rows": ingest.COLD_HOLDOUT_ROWS_SQL,
    "holdout_split": split.HOLDOUT_SPLIT_SQL,
    "warm_start_filter": split.WARM_START_FILTER_SQL,
    "stratified_split": split.STRATIFIED_SPLIT_SQL,
    "global_mean": profile.GLOBAL_MEAN_SQL,
    "summary_stats": profile.SUMMARY_STATS_SQL,
    "rating_distribution": profile.RATING_DISTRIBUTION_SQL,
    "user_activity": profile.USER_ACTIVITY_SQL,
    "item_popularity": profile.ITEM_POPULARITY_SQL,
    "user_mean_rating": profile.USER_MEAN_RATING_SQL,
    "item_mean_rating": profile.ITEM_MEAN_RATING_SQL,
    "item_deviation": profile.ITEM_DEVIATION_SQL,
    "user_deviation": profile.USER_DEVIATION_SQL,
    "user_activity_histogram": profile.USER_ACTIVITY_HISTOGRAM_SQL,
    "item_popularity_histogram": profile.ITEM_POPULARITY_HISTOGRAM_SQL,
    "user_mean_histogram": profile.USER_MEAN_HISTOGRAM_SQL,
    "item_mean_histogram": profile.ITEM_MEAN_HISTOGRAM_SQL,
    "item_deviation_histogram": profile.ITEM_DEVIATION_HISTOGRAM_SQL,
    "user_deviation_histogram": profile.USER_DEVIATION_HISTOGRAM_SQL,
    "preview": profile.PREVIEW_SQL,
    "profile_report": profile.PROFILE_REPORT_SQL,
    "item_rating_levels": profile.ITEM_RATING_LEVELS_SQL,
    "user_rating_levels": profile.USER_RATING_LEVELS_SQL,
    "attach_group_sizes": profile.ATTACH_GROUP_SIZES_SQL,
    "item_effects": bias.ITEM_EFFECTS_SQL,
    "user_effects": bias.USER_EFFECTS_SQL,
    "regularized_item_effects": bias.REGULARIZED_ITEM_EFFECTS_SQL,
    "regularized_user_effects": bias.REGULARIZED_USER_EFFECTS_SQL,
    "predict_item_model": bias.PREDICT_ITEM_MODEL_SQL,
    "predict_item_user_model": bias.PREDICT_ITEM_USER_MODEL_SQL,
    "predict_regularized_model": bias.PREDICT_REGULARIZED_MODEL_SQL,
    "top_item_effects": bias.TOP_ITEM_EFFECTS_SQL,
    "bottom_user_effects": bias.BOTTOM_USER_EFFECTS_SQL,
    "feed_event_dedupe": feed.FEED_EVENT_DEDUPE_SQL,
    "late_feed_events": feed.LATE_FEED_EVENTS_SQL,
    "apply_rating_feed": feed_sql.APPLY_RATING_FEED_SQL,
    "refresh_effects_after_feed": feed_sql.REFRESH_EFFECTS_AFTER_FEED_SQL,
    "bias_top_unseen_movies": feed_sql.BIAS_TOP_UNSEEN_MOVIES_SQL,
    "feed_event_conflicts": history.FEED_EVENT_CONFLICTS_SQL,
    "rating_history": history.RATING_HISTORY_SQL,
    "movie_catalogue": catalogue.MOVIE_CATALOGUE_SQL,
    "effect_outliers": "WITH " + bias.BIAS_CTE + "," + catalogue.CATALOGUE_CTE + catalogue.EFFECT_OUTLIERS_BODY,
    "genre_effects": context.GENRE_EFFECTS_SQL,
    "user_genre_effects": context.USER_GENRE_EFFECTS_SQL,
    "time_effects": context.TIME_EFFECTS_SQL,
    "context_model_job": context.CONTEXT_MODEL_SQL,
    "error_breakdown": diagnosis.ERROR_BREAKDOWN_SQL,
    "leaderboard_gains": diagnosis.LEADERBOARD_GAINS_SQL,
    "rating_features": rating_features.RATING_FEATURES_SQL,
    "rolling_backtest": backtest.ROLLING_BACKTEST_SQL,
    "stream_feed_ingest": feed_sql.STREAM_FEED_INGEST_SQL,
    "stream_feed_upsert": feed_sql.STREAM_FEED_UPSERT_SQL,
    "stream_item_feed_stats": feed_sql.STREAM_ITEM_FEED_STATS_SQL,
    "stream_daily_feed_counts": feed_sql.STREAM_DAILY_FEED_COUNTS_SQL,
    "stream_model_monitor": feed_sql.STREAM_MODEL_MONITOR_SQL,
    **leaderboards_sql.REFERENCE_SQL,
}

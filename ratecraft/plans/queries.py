"""One function per named query, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as Parquet (``modelling_ratings``,
``holdout_ratings``, ``rating_feed``). Each function returns a DataFrame
with the query's columns; jobs also write their side tables to the
dataset's workspace (see ``ratecraft.plans.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import (
    approx,
    backtest,
    bias,
    catalogue,
    context,
    diagnosis,
    feature_model,
    feed,
    history,
    ingest,
    new_movies,
    profile,
    rating_features as features,
    split,
)
from ratecraft.plans.context import FEED, FEED_REPLAY, MODELLING, RatingData, split_sizes
from ratecraft.session import stored, stored_beside
from ratecraft.sources import load_ratings as _load_ratings
from ratecraft.sources import read_feed, table_path

KEY = ["user_id", "movie_id"]


def _data(spark: SparkSession, data_dir: str) -> RatingData:
    return RatingData.of(spark, data_dir)


# Loading, cleaning and splitting.

def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw modelling export as delivered, without the row number."""
    return _load_ratings(spark, table_path(data_dir, MODELLING))


def ingest_modelling_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """M: one valid row per (user_id, movie_id), written as ``clean_ratings``."""
    return _data(spark, data_dir).m


def ingest_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """H: the cleaned holdout with ``warm``, written as ``clean_holdout``."""
    return _data(spark, data_dir).h


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row of either export rejected by validation, with the reason."""
    return _data(spark, data_dir).quarantine


def duplicate_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.duplicate_rating_pairs(_data(spark, data_dir).raw_modelling())


def movie_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies whose raw rows carry several title spellings, with each spelling's count."""
    return ingest.movie_title_variants(_data(spark, data_dir).raw_modelling())


def holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return ingest.holdout_overlap(d.m, d.h)


def cold_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return ingest.cold_holdout_rows(d.m, d.h)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.holdout_split(_data(spark, data_dir).m).select(*KEY, "rating", "held_out")


def warm_start_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).test


def split_modelling_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split and write train and test; report the three splits' sizes."""
    return split_sizes(_data(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.stratified_split(_data(spark, data_dir).m)


# Profiles of the training ratings.

def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.global_mean(_data(spark, data_dir).train)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return profile.summary_stats(d.train, d.m)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_distribution(_data(spark, data_dir).train)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_activity(_data(spark, data_dir).train)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.item_popularity(_data(spark, data_dir).train)


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_mean_rating(_data(spark, data_dir).train)


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.item_mean_rating(_data(spark, data_dir).train)


def item_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return profile.item_deviation(d.train, d.mu_train)


def user_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return profile.user_deviation(d.train, d.mu_train)


def _chart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    d = _data(spark, data_dir)
    return profile.chart(d.train, d.mu_train, name)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "user_activity_histogram")


def item_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "item_popularity_histogram")


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "user_mean_histogram")


def item_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "item_mean_histogram")


def item_deviation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "item_deviation_histogram")


def user_deviation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chart(spark, data_dir, "user_deviation_histogram")


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary, the distribution and each histogram; return the
    chart data as one long table."""
    d = _data(spark, data_dir)
    ws = d.ws
    # Three passes over train: the distribution and one aggregation per side,
    # which feed the summary and all six charts.
    ws.write(profile.rating_distribution(d.train), "rating_distribution")
    ws.write(profile.user_profile(d.train, d.mu_train), "user_profile")
    ws.write(profile.movie_profile(d.train, d.mu_train), "movie_profile")
    users, movies = ws.read("user_profile"), ws.read("movie_profile")
    ws.write(profile.summary_from_tables(users, movies, ws.read("rating_distribution"),
                                         d.m.agg(F.count("*").alias("n_ratings"))),
             "summary_stats")
    charts = {}
    for name in profile.CHARTS:
        ws.write(profile.chart_from_profiles(users, movies, name), f"charts/{name}")
        charts[name] = ws.read(f"charts/{name}")
    return profile.long_chart_table(ws.read("rating_distribution"), charts)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(_data(spark, data_dir).train)


def item_rating_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.item_rating_levels(_data(spark, data_dir).m)


def user_rating_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_rating_levels(_data(spark, data_dir).m)


def attach_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.attach_group_sizes(_data(spark, data_dir).train)


# Bias models.


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return bias.item_effects(d.train, d.mu_train)


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return bias.user_effects(d.train, d.mu_train, bias.item_effects(d.train, d.mu_train))


def regularized_item_effects(spark: SparkSession, data_dir: str,
                             l_item: float = bias.DEFAULT_ITEM_PENALTY) -> DataFrame:
    d = _data(spark, data_dir)
    return bias.item_effects(d.train, d.mu_train, l_item)


def regularized_user_effects(spark: SparkSession, data_dir: str,
                             l_item: float = bias.DEFAULT_ITEM_PENALTY,
                             l_user: float = bias.DEFAULT_USER_PENALTY) -> DataFrame:
    d = _data(spark, data_dir)
    return bias.fit_regularized(d.train, d.mu_train, l_item, l_user)[1]


def predict_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return bias.predict_item(d.test, d.mu_train, bias.item_effects(d.train, d.mu_train))


def predict_item_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    mu = d.mu_train
    b_i = bias.item_effects(d.train, mu)
    return bias.predict_item_user(d.test, mu, b_i, bias.user_effects(d.train, mu, b_i))


def predict_regularized_model(spark: SparkSession, data_dir: str,
                              l_item: float = bias.DEFAULT_ITEM_PENALTY,
                              l_user: float = bias.DEFAULT_USER_PENALTY) -> DataFrame:
    d = _data(spark, data_dir)
    b_i, b_u = bias.fit_regularized(d.train, d.mu_train, l_item, l_user)
    return bias.predict_item_user(d.test, d.mu_train, b_i, b_u)


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean holdout row scored by effects fit on M; missing effects are 0."""
    d = _data(spark, data_dir)
    b_i, b_u = bias.fit_regularized(d.m, d.mu_m)
    return bias.predict_with_fallback(d.h, d.mu_m, b_i, b_u)


def top_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return bias.top_item_effects(bias.item_effects(d.train, d.mu_train),
                                 profile.item_rating_levels(d.m))


def bottom_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    mu = d.mu_train
    b_u = bias.user_effects(d.train, mu, bias.item_effects(d.train, mu))
    return bias.bottom_user_effects(b_u, profile.user_rating_levels(d.m))


# Penalty tuning and leaderboards.


def bias_top_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten unrated train movies per train user by penalized movie effect."""
    d = _data(spark, data_dir)
    b_i, b_u = bias.fit_regularized(d.train, d.mu_train)
    return bias.top_unseen_by_effect(b_u.select("user_id", "b_u"), b_i.select("movie_id", "b_i"),
                                     d.m.select(*KEY), d.mu_train)


# Rating feed.

def feed_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dedupe_feed(_data(spark, data_dir).raw_feed())


def apply_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into M; write the current ratings and the feed quarantine."""
    d = _data(spark, data_dir)
    events = feed.dedupe_feed(d.raw_feed())
    d.ws.write(feed.feed_quarantine(events), "feed_quarantine")
    d.ws.write(feed.apply_feed(d.m, events), "current_ratings")
    return d.ws.read("current_ratings")


def refresh_effects_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalized effects refit on the current ratings after the feed merge."""
    d = _data(spark, data_dir)
    current = apply_rating_feed(spark, data_dir)
    mu = profile.mean_rating(current)
    b_i, b_u = bias.fit_regularized(current, mu)
    d.ws.write(b_i, "serving_movie_effects")
    d.ws.write(b_u, "serving_user_effects")
    return (d.ws.read("serving_movie_effects")
            .select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "n",
                    F.col("b_i").alias("effect"))
            .unionByName(d.ws.read("serving_user_effects")
                         .select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "n",
                                 F.col("b_u").alias("effect"))))


def late_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_events(feed.dedupe_feed(_data(spark, data_dir).raw_feed()))


def feed_event_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose copies in the feed and its replay disagree, with every version."""
    d = _data(spark, data_dir)
    return history.feed_event_conflicts(d.raw_feed(), read_feed(spark, table_path(data_dir, FEED_REPLAY)))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each rating with the time it held, written as ``rating_history``."""
    d = _data(spark, data_dir)
    d.ws.write(history.rating_history(d.raw_modelling(), feed.dedupe_feed(d.raw_feed())), "rating_history")
    return d.ws.read("rating_history")


# Movie dimension and offsets by context.

def movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title, release year and genre text per movie, written as ``movie_catalogue``."""
    d = _data(spark, data_dir)
    d.ws.write(catalogue.movie_catalogue(d.raw_modelling(), d.raw_holdout()), "movie_catalogue")
    return d.ws.read("movie_catalogue")


def effect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best movies and the ten harshest users by unpenalized effect."""
    d = _data(spark, data_dir)
    b_i = bias.item_effects(d.train, d.mu_train)
    return catalogue.effect_outliers(b_i, bias.user_effects(d.train, d.mu_train, b_i),
                                     movie_catalogue(spark, data_dir))


def _residuals(d: RatingData) -> DataFrame:
    return context.residuals(d.train, d.mu_train, *bias.fit_regularized(d.train, d.mu_train))


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.genre_effects(_residuals(_data(spark, data_dir)))


def user_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.user_genre_effects(_residuals(_data(spark, data_dir)))


def time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return context.time_effects(_residuals(_data(spark, data_dir)))


def context_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three offset tables, and the test error with each in ``context_leaderboard_rows``."""
    d = _data(spark, data_dir)
    effects = bias.fit_regularized(d.train, d.mu_train)
    rows = stored(context.residuals(d.train, d.mu_train, *effects), "training-residuals")
    offsets = {"genre_effects": context.genre_effects, "time_effects": context.time_effects,
               "user_genre_effects": context.user_genre_effects}
    for name, fit in offsets.items():
        d.ws.write(fit(rows), name)
    board = context.score_offsets(d.test, d.m, d.mu_train, *effects, *(d.ws.read(name) for name in offsets))
    d.ws.upsert_rows(board.select("rmse", "method"), "context_leaderboard_rows", "method")
    return d.ws.read("context_leaderboard_rows").select("method", "rmse")


# Neighbouring movies, top lists and errors over time.


def _write_board_row(d: RatingData, method: str, error: DataFrame) -> None:
    """Write or replace a method's row of the leaderboard table; ``error`` has one row with ``rmse``."""
    none = F.lit(None).cast("double")
    d.ws.upsert_rows(error.select("rmse", none.alias("item_penalty"), none.alias("user_penalty"),
                                  F.lit(method).alias("method")), "leaderboard_rows", "method")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the penalized effects on each year's ratings, fitted on the years before."""
    d = _data(spark, data_dir)
    d.ws.write(backtest.rolling_backtest(d.m), "rolling_backtest")
    return d.ws.read("rolling_backtest")


# Where and when the models are wrong.

def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error by rating counts, genre and year, written as ``error_breakdown``."""
    d = _data(spark, data_dir)
    d.ws.write(diagnosis.error_breakdown(d.test, d.m, d.mu_train, *bias.fit_regularized(d.train, d.mu_train)),
               "error_breakdown")
    return d.ws.read("error_breakdown")


def leaderboard_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain of each bias model over the one before it, with its standard error over users."""
    d = _data(spark, data_dir)
    mu, b_i = d.mu_train, bias.item_effects(d.train, d.mu_train)
    plain = (b_i, bias.user_effects(d.train, mu, b_i))
    shrunk = bias.fit_regularized(d.train, mu)
    movies = b_i.select("movie_id", "b_i").join(shrunk[0].select("movie_id", F.col("b_i").alias("shrunk_i")), "movie_id")
    users = plain[1].select("user_id", "b_u").join(shrunk[1].select("user_id", F.col("b_u").alias("shrunk_u")), "user_id")
    return diagnosis.leaderboard_gains(
        d.test.join(stored_beside(movies, "both-movie-effects"), "movie_id").join(users, "user_id").select(
            "user_id", "rating", F.lit(mu).alias("mean"), (F.lit(mu) + F.col("b_i")).alias("item"),
            (F.lit(mu) + F.col("b_i") + F.col("b_u")).alias("item_user"),
            (F.lit(mu) + F.col("shrunk_i") + F.col("shrunk_u")).alias("regularized")))


# Models that use more than who rated what.

def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each rating's user and movie just before it was given."""
    return features.rating_features(_data(spark, data_dir).m)


def new_movie_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings of movies without any earlier rating; writes the weights and the predictions."""
    d = _data(spark, data_dir)
    effects = bias.fit_regularized(d.m, d.mu_m)
    traits = new_movies.with_traits(movie_catalogue(spark, data_dir))
    d.ws.write(new_movies.trait_weights(effects[0], traits), "trait_weights")
    d.ws.write(new_movies.predict_new_movies(d.h, d.mu_m, *effects, traits, d.ws.read("trait_weights")),
               "new_movie_predictions")
    return d.ws.read("new_movie_predictions")


# Approximate answers.

def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_counts(_data(spark, data_dir).raw_modelling())


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rating_quartiles(_data(spark, data_dir).m)


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_popular_movies(_data(spark, data_dir).m)


# Factor model.
TUNE_FOLDS = 3


# Streams over the rating feed.

def _run_stream(spark: SparkSession, data_dir: str, name: str, derived=(),
                with_base: bool = False, model: bias.BiasModel | None = None):
    from ratecraft.streaming import FeedStreamJob, feed_stream

    d = _data(spark, data_dir)
    job = FeedStreamJob(d.ws, name, derived, base=d.m if with_base else None, model=model)
    job.run(feed_stream(spark, table_path(data_dir, FEED)))
    return job


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed events, each exactly once, as kept by the stream."""
    job = _run_stream(spark, data_dir, "stream_ingest")
    events = job.events()
    job.ws.write(feed.feed_quarantine(events), "stream_ingest/quarantine")
    return job.valid_events()


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings kept up to date from the feed stream."""
    from ratecraft.streaming.feed_stream import CURRENT_RATINGS, current_ratings

    job = _run_stream(spark, data_dir, "stream_upsert", [CURRENT_RATINGS], with_base=True)
    return current_ratings(job)


def stream_item_feed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratecraft.streaming.feed_stream import ITEM_STATS

    job = _run_stream(spark, data_dir, "stream_item_stats", [ITEM_STATS])
    return job.read(ITEM_STATS).select("movie_id", "n_rate", "n_delete", "mean_rating",
                                       "last_received_at")


def stream_daily_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratecraft.streaming.feed_stream import DAILY_COUNTS

    job = _run_stream(spark, data_dir, "stream_daily_counts", [DAILY_COUNTS])
    return job.read(DAILY_COUNTS).select("day", "n_rate", "n_delete")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error of the effects fitted on M on the ratings that arrive, to see when a refit is due."""
    from ratecraft.streaming.feed_stream import DAILY_ERRORS

    d = _data(spark, data_dir)
    job = _run_stream(spark, data_dir, "stream_model_monitor", [DAILY_ERRORS], model=bias.BiasModel.fit(d.m, mu=d.mu_m))
    return job.read(DAILY_ERRORS).select("day", "n_rated", "n_cold", "mean_error", "rmse")

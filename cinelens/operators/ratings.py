"""Rating-log validation, the current-ratings merge, and per-user statistics.

Per-user quantities (means, centring, the liked subset) are computed with a
partially aggregated ``groupBy`` joined back on ``user_id``, not with a
window over the user: a window puts all of a hot user's rows into one task,
while the join salts hot users across several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelens.functions.sampling import DEFAULT_SEED, TRAIN_CUTOFF_90, seeded_digest

# Valid star values: 0.5 to 5.0 in half steps.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# Reasons a log row is set aside, in the order they are tested.
REASONS = ("null_movie", "null_rating", "bad_rating")
# Tolerance of the "at or above the mean" test.
LIKED_EPSILON = 1e-9
LOG_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]


def rejection_reason() -> Column:
    """NULL for a valid log row, else the first failing rule."""
    return (
        F.when(F.col("movie_id").isNull(), F.lit("null_movie"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").isin(*VALID_RATINGS), F.lit("bad_rating"))
    )


def with_reason(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS, rejection_reason().alias("reason"))


def is_valid() -> Column:
    """A plain conjunction, so Parquet scans receive it as pushed filters."""
    return F.col("movie_id").isNotNull() & F.col("rating").isin(*VALID_RATINGS)


def valid_rows(log: DataFrame) -> DataFrame:
    """Log rows with a movie and a half-step rating, unchanged, repeats kept."""
    return log.select(*LOG_COLUMNS).where(is_valid())


def quarantine_rows(log: DataFrame) -> DataFrame:
    """Rejected log rows with their reason, repeats kept."""
    return with_reason(log).where(F.col("reason").isNotNull())


# Microseconds added to every timestamp so that all years 1..9999 are positive.
_MICROS_OFFSET = 10**17
_DIGITS = 18


def _recency_key() -> Column:
    """The ordering of competing rows for one (user, movie) packed into one
    fixed-width ``decimal(38,0)``: latest ``rated_at`` (NULL earliest), then
    latest ``ingested_at``, then the higher rating.

    Digits: 18 for ``rated_at`` (0 when NULL), 18 for ``ingested_at`` and 2 for
    the half-step rating code.  A fixed-width key lets the merge run as a hash
    aggregate with map-side partial aggregation, where a struct maximum would
    need a full sort on both sides of the shuffle; the winning row is decoded
    from the key."""
    big = "decimal(38,0)"
    rated = F.coalesce(F.unix_micros("rated_at") + F.lit(_MICROS_OFFSET), F.lit(0))
    ingested = F.coalesce(F.unix_micros("ingested_at") + F.lit(_MICROS_OFFSET), F.lit(0))
    code = F.round(F.col("rating") * 2).cast("int")
    return (
        rated.cast(big) * F.lit(str(10**20)).cast(big)
        + ingested.cast(big) * F.lit("100").cast(big)
        + code.cast(big)
    )


def _decode(key: Column) -> list[Column]:
    digits = F.lpad(key.cast("string"), 2 * _DIGITS + 2, "0")
    rated = F.substring(digits, 1, _DIGITS).cast("bigint")
    ingested = F.substring(digits, _DIGITS + 1, _DIGITS).cast("bigint")
    code = F.substring(digits, 2 * _DIGITS + 1, 2).cast("int")
    return [
        (code / F.lit(2.0)).alias("rating"),
        F.when(rated > 0, F.timestamp_micros(rated - F.lit(_MICROS_OFFSET))).alias("rated_at"),
        F.when(ingested > 0, F.timestamp_micros(ingested - F.lit(_MICROS_OFFSET))).alias(
            "ingested_at"
        ),
    ]


def latest_ratings(rows: DataFrame) -> DataFrame:
    """Reduce valid log rows (or an earlier ratings table plus new rows) to
    one current row per (user_id, movie_id).

    The winner is a maximum under a total order, so the merge is associative,
    commutative and idempotent: any batching, order or rerun gives the same
    table.  Ratings must be valid half steps.  Output: user_id, movie_id,
    rating, rated_at, ingested_at.
    """
    best = rows.groupBy("user_id", "movie_id").agg(F.max(_recency_key()).alias("key"))
    return best.select("user_id", "movie_id", *_decode(F.col("key")))


def current_ratings(log: DataFrame) -> DataFrame:
    """Validated, de-duplicated ratings: user_id, movie_id, rating, rated_at."""
    return latest_ratings(valid_rows(log)).drop("ingested_at")


def as_ratings(df: DataFrame) -> DataFrame:
    return df.select("user_id", "movie_id", "rating")


def user_means(ratings: DataFrame) -> DataFrame:
    """user_id, mean, n over each user's rows."""
    return ratings.groupBy("user_id").agg(
        F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n")
    )


# Rows of one user handled by one task when per-user statistics are joined
# back; a user with more rows is split across several tasks.
ROWS_PER_SPLIT = 1_000_000


def with_user_means(ratings: DataFrame, means: DataFrame,
                    rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """``ratings`` with each row's user ``mean`` attached (inner join).

    A hot user (more than ``rows_per_split`` rows) is salted: their rows get a
    salt from a hash of ``movie_id`` and their mean is copied once per salt,
    so the join on (user, salt) spreads them over ``n / rows_per_split``
    tasks.  The hot-user list holds at most ``total rows / rows_per_split``
    users, which bounds the broadcast; every other user joins with salt 0.
    """
    splits = means.select(
        "user_id",
        "mean",
        F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(rows_per_split))).cast("int").alias("splits"),
    )
    # The hot list keeps the mean and hands it to its rows: it then has the columns of the
    # full table, and Spark reads and shuffles the ratings for both only once.
    hot = splits.where(F.col("splits") > 1).withColumnRenamed("mean", "hot_mean")
    salted = ratings.join(F.broadcast(hot), "user_id", "left").withColumn(
        "salt",
        F.when(F.col("splits").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("movie_id"), F.col("splits")))
        .cast("int"),
    ).drop("splits")
    keyed = splits.select(
        "user_id", "mean", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("salt")
    )
    joined = salted.join(keyed, ["user_id", "salt"])
    return joined.withColumn("mean", F.coalesce("hot_mean", "mean")).drop("salt", "hot_mean")


def center_ratings(ratings: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Subtract each user's mean (taken from ``means`` if given, else from
    ``ratings`` itself).  Users without a mean are dropped."""
    means = user_means(ratings) if means is None else means
    return with_user_means(ratings, means).select(
        "user_id", "movie_id", (F.col("rating") - F.col("mean")).alias("rating")
    )


def liked_ratings(ratings: DataFrame, epsilon: float = LIKED_EPSILON) -> DataFrame:
    """Rows at or above the user's own mean (minus ``epsilon``), raw values."""
    return (
        with_user_means(ratings, user_means(ratings))
        .where(F.col("rating") >= F.col("mean") - F.lit(epsilon))
        .select("user_id", "movie_id", "rating")
    )


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """movie_id, n: rating rows per movie."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def times_rated(log: DataFrame) -> DataFrame:
    """user_id, movie_id, n: how often each user rated each movie, whatever the stars.
    Deliveries that repeat a row's user, movie and times count once."""
    events = log.where("movie_id is not null").select("user_id", "movie_id", "rated_at", "ingested_at")
    # Dealt by pair first, so that removing repeats and counting need no further shuffle.
    events = events.repartition("user_id", "movie_id").distinct()
    return events.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))


def most_rated_movies(counts: DataFrame, n: int = 200) -> DataFrame:
    """rank, movie_id, n for the ``n`` movies with the largest counts, ties to
    the lower id (a distributed top-k: each partition keeps its best ``n``)."""
    top = counts.orderBy(F.col("n").desc(), F.col("movie_id").asc()).limit(n)
    return _ranked(top, [F.col("n").desc(), F.col("movie_id").asc()]).select(
        "rank", "movie_id", "n"
    )


def elicitation_sample(candidates: DataFrame, n: int = 40, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable uniform draw of ``n`` movie ids without replacement: the
    smallest seeded digests of ``"<seed>:<movie_id>"``, ties by id."""
    digest = seeded_digest(seed, "movie_id")
    return (
        candidates.select("movie_id")
        .orderBy(digest.asc(), F.col("movie_id").asc())
        .limit(n)
    )


def split_train_test(ratings: DataFrame, seed: int = DEFAULT_SEED,
                     cutoff: str = TRAIN_CUTOFF_90) -> DataFrame:
    """Add ``is_train``: the seeded digest of ``"<seed>:<user>:<movie>"`` is
    below ``cutoff``.  A pure function of the ids, so it is the same on any
    partitioning and in any run."""
    digest = seeded_digest(seed, "user_id", "movie_id")
    return ratings.withColumn("is_train", digest < F.lit(cutoff))


def user_ratings(ratings: DataFrame, user_id: int | None) -> DataFrame:
    """The ratings of one user; ``None`` keeps every user."""
    return ratings if user_id is None else ratings.where(F.col("user_id") == F.lit(user_id))


def append_profile(ratings: DataFrame, profile: DataFrame) -> DataFrame:
    """UNION ALL of existing ratings and new users' profile ratings."""
    return as_ratings(ratings).unionByName(as_ratings(profile))


def _ranked(small: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited (bounded) frame in ``order``."""
    return small.withColumn("rank", F.row_number().over(Window.orderBy(*order)))

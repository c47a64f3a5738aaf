"""Business ratings without the strictness or generosity of their reviewers.

A rating is taken as the overall mean plus an effect of the business plus one of the user. The effects are those that leave
the smallest squared errors, with a penalty on large effects, so that a few ratings move a business little. The users'
effects follow from the businesses', which leaves one linear equation for each business. These are solved by conjugate
gradients: each step passes the businesses' values to their users and back, two grouped sums over the ratings. A step's
table is written, so a lost executor costs no earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from localpulse.plans.warehouse import review_fact
from localpulse.sources import raw
from localpulse.sources.staging import Staged

TOLERANCE = 1e-4  # stars; no business's effect is further off


def _through_users(values: DataFrame, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``business_id, back``: each user's share of ``values`` (``business_id, value``), added up over the business's ratings."""
    shares = ratings.join(values, "business_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col("value")).alias("share"))
    shares = shares.join(users, "user_id").select("user_id", (F.col("share") / F.col("weight")).alias("share"))
    return ratings.join(shares, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("share")).alias("back"))


def _total(rows: DataFrame, expression: str) -> float:
    return rows.agg(F.expr(f"sum({expression})")).first()[0] or 0.0


def adjust_ratings(ratings: DataFrame, weight: float = 5.0, tolerance: float = TOLERANCE) -> DataFrame:
    """``business_id, n_ratings, mean_stars, adjusted_stars`` for every business in ``ratings``.

    ``ratings`` has ``business_id, user_id, stars``, none of them NULL; each row counts. ``weight`` is the penalty: as if every
    business and user had so many more ratings without any effect. It must be above 0. ``tolerance`` bounds the error of each
    ``adjusted_stars``.
    """
    if weight <= 0:
        raise ValueError("weight must be above 0")
    pairs = Staged(ratings.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")), "ratings")
    n, stars = pairs.df.agg(F.sum("n"), F.sum("stars")).first()
    mean = stars / n if n else 0.0
    excess = F.sum(F.col("stars") - mean * F.col("n"))
    users = Staged(pairs.df.groupBy("user_id").agg((F.sum("n") + weight).alias("weight"), excess.alias("excess")), "users")
    plain = pairs.df.groupBy("business_id").agg(F.sum("n").alias("n_ratings"), F.sum("stars").alias("stars"), excess.alias("excess"))

    share = users.df.select("user_id", (F.col("excess") / F.col("weight")).alias("share"))
    explained = pairs.df.join(share, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("share")).alias("back"))
    start = plain.join(explained, "business_id").select(
        "business_id", "n_ratings", "stars", (F.col("n_ratings") + weight).alias("weight"),
        F.lit(0.0).alias("effect"), (F.col("excess") - F.col("back")).alias("residual"),
    )
    state = Staged(start.withColumn("step", F.col("residual") / F.col("weight")), "effects")
    slope = _total(state.df, "residual * residual / weight")
    # The equations' matrix is at least ``weight`` times the identity, so this bounds every single effect's error.
    while _total(state.df, "residual * residual") > (weight * tolerance) ** 2:
        back = _through_users(state.df.select("business_id", F.col("step").alias("value")), pairs.df, users.df)
        image = F.col("weight") * F.col("step") - F.col("back")
        moved = Staged(state.df.join(back, "business_id").withColumn("image", image).drop("back"), "effects")
        length = slope / _total(moved.df, "step * image")
        following = moved.df.withColumns({
            "effect": F.col("effect") + length * F.col("step"), "residual": F.col("residual") - length * F.col("image"),
        }).drop("image")
        before, slope = slope, _total(following, "residual * residual / weight")
        following = following.withColumn("step", F.col("residual") / F.col("weight") + slope / before * F.col("step"))
        next_state = Staged(following, "effects")
        state.drop()
        moved.drop()
        state = next_state
    pairs.drop()
    users.drop()
    return state.df.select(
        "business_id", "n_ratings", (F.col("stars") / F.col("n_ratings")).alias("mean_stars"), (mean + F.col("effect")).alias("adjusted_stars")
    )


def adjusted_business_ratings(spark: SparkSession, source_dir: str, weight: float = 5.0) -> DataFrame:
    """Each business's rating without its reviewers' strictness, beside the plain mean; repeated reviews count once."""
    reviews = review_fact(raw.load_all_reviews(spark, source_dir)).where(F.col("stars").between(1, 5)).distinct()
    return adjust_ratings(reviews.select("business_id", "user_id", "stars"), weight)

"""Listing models: price regression, superhost classification and market segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgebook.functions.facilities import pack_flags
from lodgebook.operators.crossfit import (
    Features,
    cross_fit,
    discriminant,
    assign_fold,
    ridge,
)
from lodgebook.operators.grouping import aggregate, join_groups, with_global_row_number
from lodgebook.operators.history import (
    ANY_SUPERHOST_SEARCH,
    get_flag_columns,
    get_latest_with_flags,
)
from lodgebook.session import scale_shuffle_partitions
from lodgebook.sources.scratch import checkpoint

SEGMENT_FEATURES = ("log_price", "bedrooms", "beds", "n_facilities")

_COUNT_COLUMNS = (
    "bedrooms",
    "beds",
    "baths",
    "half_baths",
    "shared_baths",
    "n_reviews",
)
# Property types have unbounded cardinality, so each is hashed to one bit of a bitmask.
_CARD_ATTRIBUTES = [
    *_COUNT_COLUMNS,
    "is_studio",
    "avg_rating",
    "price",
    "shiftleft(1L, pmod(hash(type), 64)) AS type_bits",
]
# Shrinkage prior: a place's mean residual gets half weight at this number of listings.
_PLACE_PRIOR_LISTINGS = 2


def _log_transform(value: str) -> str:
    """Return a ``log1p`` expression that clips extreme values and treats null and negative values as 0."""
    return f"log1p(least(greatest({value}, 0), 1E6))"


def _build_card_features(history: DataFrame, *extra_features: str) -> Features:
    """Build features from ``_CARD_ATTRIBUTES`` (excluding price), the packed flags and any ``extra_features``."""
    rating = "least(greatest(coalesce(avg_rating, 4.5), 0), 5)"
    numeric_features = [
        *map(_log_transform, _COUNT_COLUMNS),
        *(f"{name} IS NULL" for name in (*_COUNT_COLUMNS, "avg_rating")),
        "is_studio IS TRUE",
        rating,
        # Ratings cluster just below five stars, where small differences are the most informative.
        f"ln(5.1 - {rating})",
    ]
    return Features(
        [*numeric_features, *extra_features],
        ["type_bits", *pack_flags(get_flag_columns(history))],
    )


def predict_prices(history: DataFrame, n_folds: int) -> DataFrame:
    """Return each priced listing with its ``fold`` and out-of-fold ``predicted_price``.

    Log price is modelled as a ridge regression on the card features plus a place effect. There are too many places
    to one-hot encode, so their effects are estimated as shrunken mean residuals and joined in.
    """
    with scale_shuffle_partitions(history):
        latest_records = get_latest_with_flags(
            history, ["url"], ["place_alias", *_CARD_ATTRIBUTES]
        ).filter("price > 0")
        listings = checkpoint(
            latest_records.selectExpr("*", f"{assign_fold('url', n_folds)} AS fold")
        )
    models = cross_fit(
        listings, _build_card_features(history), "ln(price)", n_folds, ridge
    )
    # Estimate each model's place effects from its training rows only, to avoid target leakage.
    train_scores = models.score(
        listings, f"explode(array_remove(sequence(0, {n_folds - 1}), fold))"
    )
    residuals = train_scores.selectExpr(
        "place_alias", "model AS fold", "ln(price) - score AS residual"
    )
    join_keys = ["place_alias", "fold"]
    place_effects = aggregate(
        residuals,
        join_keys,
        level=f"sum(residual) / (count(*) + {_PLACE_PRIOR_LISTINGS})",
    )
    holdout_scores = models.score(listings).select("url", "price", *join_keys, "score")
    prediction = (
        "exp(least(greatest(score + coalesce(level, 0), -700), 700)) AS predicted_price"
    )
    return join_groups(holdout_scores, place_effects, join_keys, "left").selectExpr(
        "url", "place_alias", "price", "fold", prediction
    )


def compute_price_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the predictions and of a median-price baseline."""
    prices = predictions.select("price", "url").filter("price IS NOT NULL")
    # Adding the URL to the sort key spreads listings with a common price across range partitions.
    ranked = with_global_row_number(prices, ["price", "url"], "turn")
    n = prices.count()
    median = (
        ranked.filter(f"turn IN ({(n + 1) // 2}, {n // 2 + 1})")
        .selectExpr("avg(price)")
        .scalar()
    )
    return aggregate(
        predictions.withColumn("median_price", median),
        [],
        n_listings="count(*)",
        model_error="avg(abs(ln(predicted_price) - ln(price)))",
        baseline_error="avg(abs(ln(median_price) - ln(price)))",
    )


def predict_superhosts(history: DataFrame, n_folds: int) -> DataFrame:
    """Return each listing with its ``fold`` and out-of-fold superhost ``probability``."""
    with scale_shuffle_partitions(history):
        latest_records = get_latest_with_flags(
            history, ["url"], _CARD_ATTRIBUTES, is_superhost=ANY_SUPERHOST_SEARCH
        )
        listings = checkpoint(
            latest_records.selectExpr("*", f"{assign_fold('url', n_folds)} AS fold")
        )
    features = _build_card_features(history, _log_transform("price"))
    scored = cross_fit(listings, features, "is_superhost", n_folds, discriminant).score(
        listings
    )
    return scored.selectExpr(
        "url", "is_superhost", "fold", "1 / (1 + exp(-score)) AS probability"
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of the superhost predictions, counting ties as half.

    The AUC is computed exactly from the ranks of the superhost listings (Mann-Whitney U statistic).
    """
    ranked = with_global_row_number(
        predictions.select("probability", "url", "is_superhost"),
        ["probability", "url"],
        "turn",
    )
    tie_groups = aggregate(
        ranked,
        ["probability"],
        n_yes="count_if(is_superhost)",
        n_no="count_if(NOT is_superhost)",
        turn="avg(turn)",
    )
    return aggregate(
        tie_groups,
        [],
        n_superhost="sum(n_yes)",
        n_other="sum(n_no)",
        auc="try_divide(try_divide(sum(n_yes * turn), sum(n_yes)) - (sum(n_yes) + 1) / 2, sum(n_no))",
    )


def segment(history: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Return each priced listing with its ``SEGMENT_FEATURES`` and a ``segment`` from k-means on their z-scores."""
    n_facilities = " + ".join(
        f"bit_count({name})" for name in pack_flags(get_flag_columns(history))
    )
    listings = checkpoint(
        get_latest_with_flags(history, ["url"], ["price", "bedrooms", "beds"])
        .filter("price > 0")
        .selectExpr(
            "url",
            "ln(price) AS log_price",
            "coalesce(bedrooms, 1D) AS bedrooms",
            "coalesce(beds, 1D) AS beds",
            f"{n_facilities} AS n_facilities",
        )
    )
    # Clip extreme stored values so that their squares do not overflow.
    clipped = [f"least(greatest({name}, -1E100), 1E100)" for name in SEGMENT_FEATURES]
    stats = listings.selectExpr(
        *(f"array(avg({value}), stddev_pop({value}))" for value in clipped)
    ).first()
    if not any(stddev for _, stddev in stats):
        return listings.selectExpr("*", "0 AS segment")
    z_scores = (
        f"({value} - {mean!r}D) / {stddev or 1.0!r}D"
        for value, (mean, stddev) in zip(clipped, stats)
    )
    vectorized = listings.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )
    model = KMeans(k=n_segments, seed=seed, tol=0.02, predictionCol="segment").fit(
        vectorized
    )
    return model.transform(vectorized).drop("features")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Return the listing count and feature means of each segment."""
    means = {f"mean_{name}": f"avg({name})" for name in SEGMENT_FEATURES}
    return aggregate(segments, ["segment"], n_listings="count(*)", **means)

"""Jobs that train models on each listing's latest record, from the history or (``from_datasets``) the datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgebook.operators import models
from lodgebook.plans.keeper import read_history
from lodgebook.sources.folder import DataFolder


def price_model(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    n_folds: int = 5,
    from_datasets: bool = False,
) -> DataFrame:
    """Predict each listing's price from its place and card features to identify underpriced and overpriced listings.

    Out-of-fold predictions are written to the ``price_predictions`` table. The ``price_model_error`` report compares
    their error with a baseline that always predicts the median.
    """
    history_df = read_history(spark, tables_dir, data_dir if from_datasets else None)
    folder = DataFolder(spark, data_dir)
    table = folder.table("price_predictions")
    table.publish(models.predict_prices(history_df, n_folds))
    predictions_df = table.read()
    folder.write_report(
        "price_model_error", models.compute_price_errors(predictions_df)
    )
    return predictions_df


def superhost_model(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    n_folds: int = 5,
    from_datasets: bool = False,
) -> DataFrame:
    """Predict superhost status from card features alone, for places whose superhost searches failed or were truncated.

    Out-of-fold predictions are written to the ``superhost_predictions`` table, and their ROC AUC to the
    ``superhost_model_auc`` report.
    """
    history_df = read_history(spark, tables_dir, data_dir if from_datasets else None)
    folder = DataFolder(spark, data_dir)
    table = folder.table("superhost_predictions")
    table.publish(models.predict_superhosts(history_df, n_folds))
    predictions_df = table.read()
    folder.write_report("superhost_model_auc", models.compute_roc_auc(predictions_df))
    return predictions_df


def listing_segments(
    spark: SparkSession,
    tables_dir: str,
    data_dir: str | None = None,
    *,
    n_segments: int = 6,
    seed: int = 1,
    from_datasets: bool = False,
) -> DataFrame:
    """Cluster listings by price, size and facilities, and summarize the segments in the ``segment_profiles`` report."""
    history_df = read_history(spark, tables_dir, data_dir if from_datasets else None)
    segments_df = models.segment(history_df, n_segments, seed)
    DataFolder(spark, data_dir).write_report(
        "segment_profiles", models.segment_profiles(segments_df)
    )
    return segments_df

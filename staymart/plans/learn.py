"""Learned fill-ins: sentiment of unlabelled reviews, price of unpriced listings.

Both jobs hold out a deterministic slice of the labelled rows, report the
model's quality on it, store the fitted model for reuse and return their
predictions for the rows that need one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.columns import clean_label, parse_price
from staymart.operators import models as m
from staymart.plans.common import fact, raw
from staymart.session import join_path, new_work_dir, spread_for_cpu
from staymart.sources.tables import version_folder, write_version

log = logging.getLogger(__name__)


def _store_metrics(spark: SparkSession, path: str, rows: list[tuple], ddl: str) -> None:
    write_version(spark.createDataFrame(rows, ddl).coalesce(1), path)


def sentiment_classifier(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Learn sentiment from review text; predict it where the label is missing or not allowed.

    Training rows carry an allowed label; those whose review key starts with
    '0' (about 1/16, fixed by the text, not by chance) are held out and
    scored to report accuracy. The fitted pipeline and the accuracy are
    stored under ``model_dir``.
    """
    model_dir = model_dir or new_work_dir(spark, "models")
    rows = fact(spark, root).withColumn("label", clean_label(F.col("review_sentiment")))
    allowed = F.col("label").isin(m.SENTIMENT_CLASSES)
    held_out = F.col("review_id").startswith("0")
    # Only the training rows, the bulk of the work, are spread over all cores.
    model = m.sentiment_pipeline().fit(spread_for_cpu(rows.where(allowed & ~held_out)))
    model.write().save(version_folder(join_path(model_dir, "sentiment_classifier")))
    acc = m.accuracy(m.predicted_labels(model, rows.where(allowed & held_out)), "label", "predicted_sentiment")
    _store_metrics(spark, join_path(model_dir, "sentiment_classifier_metrics"),
                   [("held_out_accuracy", acc)], "metric string, value double")
    log.info("sentiment classifier held-out accuracy %.4f", acc)
    todo = rows.where(F.col("label").isNull() | ~allowed)
    return m.predicted_labels(model, todo).select(
        "listing_id", "review_date", "reviewer_name", "review_text", "predicted_sentiment")


def _listing_rows(spark: SparkSession, root: str) -> DataFrame:
    hosts = raw(spark, root, "hosts").select(F.col("id").alias("host_id"), "is_superhost")
    listings = raw(spark, root, "listings").select(
        "id", "room_type", "minimum_nights", "host_id", "price", parse_price(F.col("price")).alias("amount"))
    return m.price_rows(listings.join(hosts, "host_id", "left"))


def listing_price_model(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Estimate nightly price for listings whose price is missing or unreadable.

    The model learns from room type, minimum stay and superhost flag.

    Rows with a positive price train the model, except ids divisible by 10,
    which are held out; ids ending in 9 validate whether the minimum-stay
    adjustment helps. The held-out mean absolute error of log prices is
    stored next to that of the per-room-type median training price.
    """
    model_dir = model_dir or new_work_dir(spark, "models")
    rows = _listing_rows(spark, root)
    priced = F.col("amount") > 0
    held_out = (F.col("id") % 10) == 0
    train = rows.where(priced & ~held_out)
    model = m.MedianPriceModel.fit(train, validation=(F.col("id") % 10) == 9)
    model.save(join_path(model_dir, "listing_price_model"))

    test = rows.where(priced & held_out)
    model_error = m.mean_abs_log_error(model.predict(test))
    baseline_error = m.mean_abs_log_error(m.predict_log_price(test, m.room_type_medians(train), [], model.overall))
    _store_metrics(spark, join_path(model_dir, "listing_price_model_metrics"),
                   [("held_out_mae_log_price", model_error), ("baseline_mae_log_price", baseline_error)],
                   "metric string, value double")
    log.info("price model held-out MAE(log) %.4f, room-type median %.4f, adjusted by %s", model_error,
             baseline_error, [f for f, _ in model.adjustments] or "nothing")
    todo = rows.where(F.col("amount").isNull())
    return model.predict(todo).select("id", F.exp(F.col("_log_prediction")).alias("predicted_price"))

"""Learned fill-ins with Spark ML: review sentiment from text, nightly price
from listing attributes. Training, scoring and evaluation are distributed
Spark ML jobs; only the fitted model's parameters live on the driver."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, RegexTokenizer, SQLTransformer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTIMENT_CLASSES = ["positive", "neutral", "negative"]

# Words are runs of letters, digits or apostrophes in any script.
TOKEN_SPLIT = r"[^\p{L}\p{N}']+"
# Hashed feature space for words.
TEXT_FEATURES = 1 << 18


def sentiment_pipeline() -> Pipeline:
    """Words -> hashed term counts -> multinomial naive Bayes.

    Labels map to fixed class numbers and naive Bayes needs only per-class
    term sums, so fitting is a single aggregation pass over the training rows
    with no iterations; its cost grows linearly with the data.
    """
    classes = ", ".join(f"'{c}'" for c in SENTIMENT_CLASSES)
    return Pipeline(stages=[
        SQLTransformer(statement=(
            "SELECT *, coalesce(review_text, '') AS _text, "
            f"CAST(array_position(array({classes}), label) - 1 AS DOUBLE) AS _label FROM __THIS__")),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=TOKEN_SPLIT, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=TEXT_FEATURES),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   probabilityCol="_probability", rawPredictionCol="_raw", smoothing=0.5),
    ])


def predicted_labels(model: PipelineModel, df: DataFrame, out_col: str = "predicted_sentiment") -> DataFrame:
    """Apply a fitted sentiment pipeline and map class numbers back to labels."""
    labels = F.array(*[F.lit(c) for c in SENTIMENT_CLASSES])
    scored = model.transform(df if "label" in df.columns else df.withColumn("label", F.lit(None).cast("string")))
    return scored.withColumn(out_col, F.element_at(labels, F.col("_prediction").cast("int") + 1))


def accuracy(scored: DataFrame, label_col: str, predicted_col: str) -> float:
    row = scored.agg(F.avg((F.col(label_col) == F.col(predicted_col)).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


# Minimum-stay bands used to adjust the room-type median price.
def stay_band(nights: F.Column) -> F.Column:
    return (F.when(nights.isNull() | (nights <= 0), F.lit("none"))
            .when(nights < 2, F.lit("1"))
            .when(nights < 3, F.lit("2"))
            .when(nights < 7, F.lit("3-6"))
            .when(nights < 30, F.lit("7-29"))
            .otherwise(F.lit("30+")))


# A band's median adjustment is shrunk toward 0 by n / (n + SHRINK) so that
# thin bands cannot move predictions much.
STAY_SHRINK = 50.0

# The stay adjustment is adopted only when its validation gain in absolute
# log error is this many standard errors above zero (a paired z-test).
ADOPT_Z = 2.0


def _category(col: F.Column) -> F.Column:
    """Trimmed, lower-cased category; NULL and empty become 'unknown'."""
    return F.coalesce(F.nullif(F.lower(F.trim(col)), F.lit("")), F.lit("unknown"))


def price_rows(listings: DataFrame) -> DataFrame:
    """Model inputs: raw room type, stay band, superhost flag, the parsed
    amount and its log. ``listings`` carries the host's ``is_superhost``."""
    return listings.select(
        "*", stay_band(F.col("minimum_nights")).alias("stay_band"),
        _category(F.col("is_superhost")).alias("superhost"),
        F.log(F.col("amount").cast("double")).alias("log_price"))


# Factors that may move the room-type median, tried in this order.
PRICE_FACTORS = ["stay_band", "superhost"]


def room_type_medians(rows: DataFrame) -> DataFrame:
    """Exact median price per raw room type (NULL is a group)."""
    return rows.groupBy("room_type").agg(F.percentile(F.col("amount").cast("double"), 0.5).alias("median_price"))


def _with_median(rows: DataFrame, medians: DataFrame, overall: float) -> DataFrame:

    m = medians.withColumnRenamed("room_type", "_rt")
    joined = rows.join(m, rows["room_type"].eqNullSafe(m["_rt"]), "left").drop("_rt")
    return joined.withColumn("_log_prediction", F.log(F.coalesce(F.col("median_price"), F.lit(overall))))


def factor_adjustments(scored: DataFrame, factor: str) -> DataFrame:
    """Shrunken median residual of log price per value of a factor."""
    resid = F.col("log_price") - F.col("_log_prediction")
    return (scored.groupBy(factor)
            .agg(F.percentile(resid, 0.5).alias("_m"), F.count(F.lit(1)).alias("_n"))
            .select(factor, (F.col("_m") * F.col("_n") / (F.col("_n") + F.lit(STAY_SHRINK))).alias("adjustment")))


def _apply(scored: DataFrame, factor: str, adjustments: DataFrame) -> DataFrame:
    adj = F.broadcast(adjustments.withColumnRenamed("adjustment", "_adj"))
    return (scored.join(adj, factor, "left")
            .withColumn("_log_prediction", F.col("_log_prediction") + F.coalesce(F.col("_adj"), F.lit(0.0)))
            .drop("_adj"))


def predict_log_price(rows: DataFrame, medians: DataFrame, adjustments: list, overall: float) -> DataFrame:
    """Log-price prediction: room-type median plus each adopted factor's adjustment."""
    scored = _with_median(rows, medians, overall)
    for factor, table in adjustments:
        scored = _apply(scored, factor, table)
    return scored


def mean_abs_log_error(scored: DataFrame) -> float:
    v = scored.agg(F.avg(F.abs(F.col("log_price") - F.col("_log_prediction")))).first()[0]
    return float(v) if v is not None else float("nan")


def _significant_gain(before: DataFrame, after: DataFrame) -> bool:
    """Paired test: does ``after`` lower the absolute log error of the same rows?"""
    gain = F.abs(F.col("log_price") - F.col("_before")) - F.abs(F.col("log_price") - F.col("_log_prediction"))
    paired = after.withColumn("_before", F.col("_prev_prediction"))
    g = paired.agg(F.avg(gain).alias("mean"), F.stddev(gain).alias("sd"), F.count(gain).alias("n")).first()
    return bool(g["n"] and g["n"] > 1 and g["sd"] and g["mean"] > ADOPT_Z * g["sd"] / math.sqrt(g["n"]))


class MedianPriceModel:
    """Conditional-median price model: the room type's median price, moved by
    shrunken median adjustments per minimum-stay band and per superhost flag,
    each adopted only when it improves a validation split of the training
    rows significantly (otherwise the model keeps the plain room-type
    medians).

    Absolute error is minimised by medians, so the model estimates medians
    throughout. Fitting is a handful of grouped aggregations; the fitted
    model is a few small lookup tables.
    """

    def __init__(self, medians: DataFrame, adjustments: list, overall: float):
        self.medians, self.adjustments, self.overall = medians, adjustments, overall

    @classmethod
    def fit(cls, train: DataFrame, validation: F.Column) -> "MedianPriceModel":
        inner, check = train.where(~validation), train.where(validation)
        overall = inner.agg(F.percentile(F.col("amount").cast("double"), 0.5)).first()[0] or 1.0
        inner_medians = room_type_medians(inner)
        adopted: list[str] = []
        fitted: list = []
        for factor in PRICE_FACTORS:
            table = factor_adjustments(predict_log_price(inner, inner_medians, fitted, overall), factor)
            before = predict_log_price(check, inner_medians, fitted, overall) \
                .withColumn("_prev_prediction", F.col("_log_prediction"))
            if _significant_gain(before, _apply(before, factor, table)):
                adopted.append(factor)
                fitted.append((factor, table))
        overall_all = train.agg(F.percentile(F.col("amount").cast("double"), 0.5)).first()[0] or 1.0
        medians = room_type_medians(train)
        final: list = []
        for factor in adopted:
            final.append((factor, factor_adjustments(predict_log_price(train, medians, final, overall_all), factor)))
        return cls(medians, final, overall_all)

    def predict(self, rows: DataFrame) -> DataFrame:
        return predict_log_price(rows, self.medians, self.adjustments, self.overall)

    def save(self, path: str) -> None:
        """Store the lookup tables as new versions below ``path``."""
        from staymart.session import join_path
        from staymart.sources.tables import write_version

        write_version(self.medians.coalesce(1), join_path(path, "room_type_medians"))
        for factor, table in self.adjustments:
            write_version(table.coalesce(1), join_path(path, f"{factor}_adjustments"))

"""Learned fill-ins: held-out quality and the shape of their predictions."""


from pyspark.sql import functions as F

from staymart.plans import learn
from staymart.session import join_path
from staymart.sources.tables import read_current
from tests.support import data_root, duck


def _metrics(spark, path):
    return {r.metric: r.value for r in read_current(spark, path).collect()}


def test_sentiment_classifier(spark, tmp_path):
    root = data_root("sf0.01")
    model_dir = str(tmp_path / "models")
    out = learn.sentiment_classifier(spark, root, model_dir=model_dir)
    rows = out.collect()
    assert _metrics(spark, join_path(model_dir, "sentiment_classifier_metrics"))["held_out_accuracy"] >= 0.9
    expected = duck(root).sql(
        "SELECT count(*) FROM reviews WHERE comments IS NOT NULL AND (sentiment IS NULL OR "
        "lower(trim(sentiment, ' ')) NOT IN ('positive', 'neutral', 'negative'))").fetchall()[0][0]
    assert len(rows) == expected
    assert {r.predicted_sentiment for r in rows} <= {"positive", "neutral", "negative"}
    by_text = {}
    for r in rows:
        by_text.setdefault(r.review_text, set()).add(r.predicted_sentiment)
    assert all(len(v) == 1 for v in by_text.values())
    from pyspark.ml import PipelineModel
    import os
    base = join_path(model_dir, "sentiment_classifier")
    reloaded = PipelineModel.load(join_path(base, sorted(os.listdir(base))[-1]))
    assert len(reloaded.stages) == 4


def test_listing_price_model(spark, tmp_path):
    for scale in ["sf0.01", "odd"]:
        root = data_root(scale)
        model_dir = str(tmp_path / f"models-{scale}")
        out = learn.listing_price_model(spark, root, model_dir=model_dir).collect()
        m = _metrics(spark, join_path(model_dir, "listing_price_model_metrics"))
        assert m["held_out_mae_log_price"] <= m["baseline_mae_log_price"] + 1e-12
        from staymart.plans.common import PRICE_SQL
        expected = duck(root).sql(f"SELECT count(*) FROM listings WHERE ({PRICE_SQL}) IS NULL").fetchall()[0][0]
        assert len(out) == expected
        assert all(r.predicted_price is not None and r.predicted_price > 0 for r in out)


def test_price_model_adopts_a_real_effect(spark):
    import math
    import random

    from staymart.operators import models as m
    # made-up listings: superhosts charge twice as much, with multiplicative noise
    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        room = "Private room" if i % 2 else "Entire home/apt"
        flag = "t" if i % 3 == 0 else "f"
        base = 60.0 if room == "Private room" else 150.0
        price = base * (2.0 if flag == "t" else 1.0) * math.exp(rnd.gauss(0, 0.3))
        rows.append((i, room, 1 + i % 7, flag, round(price, 2)))
    df = spark.createDataFrame(rows, "id bigint, room_type string, minimum_nights bigint, is_superhost string, "
                                     "amount double")
    data = m.price_rows(df.withColumn("amount", F.col("amount").cast("decimal(10,2)")))
    held = (F.col("id") % 10) == 0
    train = data.where(~held)
    model = m.MedianPriceModel.fit(train, validation=(F.col("id") % 10) == 9)
    assert "superhost" in [f for f, _ in model.adjustments]
    test = data.where(held)
    plain = m.mean_abs_log_error(m.predict_log_price(test, m.room_type_medians(train), [], model.overall))
    assert m.mean_abs_log_error(model.predict(test)) < plain

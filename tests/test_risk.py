"""The late-delivery model ranks held-out delivered shipments far better than chance."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shipmart.operators import risk
from shipmart.plans.models import Models


def test_held_out_auc_and_scores(spark, sf_small):
    fact = Models(spark, sf_small).fct_logistics_performance().cache()
    train, test = risk.training_rows(fact).randomSplit([0.7, 0.3], seed=11)
    model = risk.fit_risk_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.8
    scored = risk.score(model, risk.open_rows(fact))
    delivered = F.col("actual_delivery_date").isNotNull() | F.col("invoice_match_flag") | F.coalesce(F.col("shipment_status") == "Delivered", F.lit(False))
    assert scored.count() == fact.where(F.col("ship_date").isNotNull() & ~delivered).count() > 0
    assert scored.join(fact.where("shipment_status = 'Delivered'"), ["shipment_id", "sales_order_id"], "left_semi").count() == 0
    bounds = scored.agg(F.min("late_probability"), F.max("late_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    fact.unpersist()

"""Late-delivery risk: learn from delivered shipments, score the open ones.

Delivered shipments with a requested date are labelled late when they arrived
after it. Open shipments (shipped, not yet delivered) are scored with the
probability of the same outcome. Only facts known while a shipment is in
transit are used as features, so the model never sees the delivery itself:

* carrier and warehouse (one-hot; unresolved ones form their own level),
* the carrier's planned transit and the slack between the planned and the
  requested delivery date,
* order-to-ship days and dispatch slack against the schedule line,
* warehouse processing hours, ship month and weekday.

Training is Spark ML logistic regression, which runs its optimisation passes
over the partitioned training set; scoring is a narrow projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmart.functions.measures import days_between
from shipmart.operators.kpis import shows_delivery

CATEGORICAL = ("carrier_id", "warehouse_id")
NUMERIC = ("planned_transit_days", "request_slack_days", "order_to_ship_days", "dispatch_slack_days",
           "processing_hours", "ship_month", "ship_weekday")
SCORE_COLUMNS = ("shipment_id", "sales_order_id", "carrier_id", "warehouse_id", "ship_date",
                 "planned_delivery_date", "requested_delivery_date", "shipment_status")


def _filled(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def risk_features(fact: DataFrame) -> DataFrame:
    """Fact rows with the model's in-transit features (NULLs filled, with 'missing' flags)."""
    raw = {
        "planned_transit_days": days_between("ship_date", "planned_delivery_date"),
        "request_slack_days": days_between("planned_delivery_date", "requested_delivery_date"),
        "order_to_ship_days": days_between("order_date", "ship_date"),
        "dispatch_slack_days": days_between("ship_date", "schedule_line_date"),
        "processing_hours": F.col("warehouse_processing_hours"),
        "ship_month": F.month("ship_date"),
        "ship_weekday": F.dayofweek("ship_date"),
    }
    cols = [F.col(c) for c in fact.columns]
    cols += [F.coalesce(F.col(c), F.lit("unresolved")).alias(f"{c}_level") for c in CATEGORICAL]
    cols += [_filled(e).alias(n) for n, e in raw.items()]
    cols += [e.isNull().cast("double").alias(f"{n}_missing") for n, e in raw.items()
             if n in ("request_slack_days", "dispatch_slack_days", "processing_hours")]
    return fact.select(*cols)


def training_rows(fact: DataFrame) -> DataFrame:
    """Delivered shipments with a requested date, labelled 1.0 when they arrived late."""
    done = fact.where(F.col("actual_delivery_date").isNotNull() & F.col("requested_delivery_date").isNotNull()
                      & F.col("ship_date").isNotNull())
    return risk_features(done).withColumn("label", (F.col("delay_days") > 0).cast("double"))


def open_rows(fact: DataFrame) -> DataFrame:
    """Shipped and without any sign of delivery."""
    return risk_features(fact.where(F.col("ship_date").isNotNull() & ~shows_delivery()))


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    indexers = [StringIndexer(inputCol=f"{c}_level", outputCol=f"{c}_index", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    flags = ["request_slack_days_missing", "dispatch_slack_days_missing", "processing_hours_missing"]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC) + flags,
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                            standardization=True)
    return Pipeline(stages=indexers + [encoder, assembler, lr])


def fit_risk_model(training: DataFrame, **params) -> PipelineModel:
    """Fit on a persisted copy of the training rows (the optimiser passes over it many times)."""
    cached = training.persist()
    try:
        return risk_pipeline(**params).fit(cached)
    finally:
        cached.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select(*SCORE_COLUMNS, vector_to_array("probability")[1].alias("late_probability"))


def late_delivery_risk(fact: DataFrame, **params) -> DataFrame:
    """Score every open shipment with its probability of arriving after the requested date."""
    model = fit_risk_model(training_rows(fact), **params)
    return score(model, open_rows(fact))

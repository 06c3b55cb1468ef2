"""How likely a buyer's next shipment is returned, learned from past buyers beside the fixed scorecard.

A logistic regression is fitted on the features that buyers had on an earlier
day and on what became of their next shipment.  Days are kept apart: a model
for ``as_of`` learns from features of 60 days before, and is measured on those
of 30 days before, whose outcomes it has not seen.  Features of a day see only
what was assigned and loaded by its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kredo.config import RunConfig
from kredo.operators.scoring import customer_ratings
from kredo.operators.shipments import eligible_shipments
from kredo.session import cut_lineage

#: Days after a feature day in which a buyer's next shipment counts as its outcome.
OUTCOME_DAYS = 30

SHARES = ("last_30_days_rto_percentage", "last_5months_rto_percentage", "last_30_days_pop", "last_5months_pop")
AMOUNTS = (
    "last_30_days_shipment",
    "last_5months_shipment",
    "shipments_ltv",
    "last_30_days_company_count",
    "last_30_days_recency",
    "last_5months_recency",
    "age",
    "rps",
)


def _known(shipments: DataFrame, day: dt.date) -> DataFrame:
    end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return shipments.where((F.col("updated_at") < end) & (F.col("assigned_date_time") < end))


def risk_features(shipments: DataFrame, day: dt.date) -> DataFrame:
    """Keyed buyers active on ``day`` with their rating and the model's inputs.

    Amounts enter by their logarithm.  A return share is drawn towards 15 %
    by four shipments, so that a single return says little.
    """
    rated = customer_ratings(_known(shipments, day), RunConfig(as_of=day))
    returns = F.coalesce("last_30_days_is_return_shipment", F.lit(0)) + F.coalesce("last_5months_is_return_shipment", F.lit(0))
    rows = F.coalesce("last_30_days_shipment", F.lit(0)) + F.coalesce("last_5months_shipment", F.lit(0))
    inputs = [F.coalesce(c, F.lit(0.0)).cast("double").alias(f"x_{c}") for c in SHARES]
    inputs += [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"x_{c}") for c in AMOUNTS]
    inputs += [((returns + 0.6) / (rows + 4)).alias("x_return_share"), F.col("last_5months_shipment").isNull().cast("double").alias("x_new")]
    return cut_lineage(rated.select("customer_phone", "customer_rating", "rating_category", *inputs))


def next_outcomes(shipments: DataFrame, day: dt.date) -> DataFrame:
    """1.0 for buyers whose first shipment after ``day`` was returned, else 0.0; buyers who ship later or never have no row."""
    later = F.col("day").between(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=OUTCOME_DAYS)))
    returned = F.coalesce(F.col("is_return") == 1, F.lit(False)).cast("double")
    first = F.min_by(returned, F.struct("assigned_date_time", "shipment_id")).alias("label")
    known = _known(shipments, day + dt.timedelta(days=OUTCOME_DAYS))
    return eligible_shipments(known).where(later & F.col("customer_phone").isNotNull()).groupBy("customer_phone").agg(first)


def labelled(shipments: DataFrame, day: dt.date) -> DataFrame:
    return cut_lineage(risk_features(shipments, day).join(next_outcomes(shipments, day), "customer_phone"))


def fit(examples: DataFrame) -> PipelineModel | None:
    """The model; None where all examples have one outcome, or there are none."""
    if examples.select("label").distinct().count() < 2:
        return None
    inputs = [c for c in examples.columns if c.startswith("x_")]
    regression = LogisticRegression(regParam=0.01, maxIter=100, probabilityCol="probability")
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), regression]).fit(examples)


def with_risk(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The rows with ``return_risk``; NULL without a model."""
    if model is None:
        return features.withColumn("return_risk", F.lit(None).cast("double"))
    return model.transform(features).withColumn("return_risk", vector_to_array("probability")[1])


def return_risk(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Each active buyer's chance that its next shipment is returned, beside its rating."""
    model = fit(labelled(shipments, cfg.as_of - dt.timedelta(days=2 * OUTCOME_DAYS)))
    scored = with_risk(risk_features(shipments, cfg.as_of), model)
    return scored.select("customer_phone", "return_risk", "customer_rating", "rating_category")


def return_risk_check(shipments: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """How well the model and the scorecard tell later returns, on a period that the model has not seen.

    One row for each: ``auc`` is the chance that a buyer whose next shipment
    was returned is ranked as riskier than one whose was not; ``log_loss`` is
    given for the model and for the constant share of returns in training.
    """
    past = labelled(shipments, cfg.as_of - dt.timedelta(days=2 * OUTCOME_DAYS))
    rows = with_risk(labelled(shipments, cfg.as_of - dt.timedelta(days=OUTCOME_DAYS)), fit(past))
    share = F.lit(past.agg(F.avg("label")).first()[0])
    rows = cut_lineage(rows.select("label", F.col("return_risk").alias("model"), (-F.coalesce("customer_rating", F.lit(3.0))).alias("scorecard"), share.cast("double").alias("constant")))
    sums = rows.agg(F.count("*"), F.sum("label"), *(F.avg(-F.ln(F.when(F.col("label") == 1, F.col(p)).otherwise(1 - F.col(p)))) for p in ("model", "constant"))).first()
    both = 0 < (sums[1] or 0) < sums[0]
    losses = {"model": sums[2], "scorecard": None, "constant": sums[3]}
    found = []
    for name, loss in losses.items():
        usable = rows.where(F.col(name).isNotNull())
        auc = BinaryClassificationEvaluator(rawPredictionCol=name, numBins=0).evaluate(usable) if both and (name != "model" or loss is not None) else None
        found.append((name, sums[0], int(sums[1] or 0), auc, loss))
    return shipments.sparkSession.createDataFrame(found, "method string, buyers long, returned long, auc double, log_loss double")

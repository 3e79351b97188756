"""Predict the probability that a transfer will be rolled back, using features available at submission time.

A model directory contains ``pipeline`` (a logistic regression), ``baseline`` (each gateway's rollback rate) and
``metrics.json``.
"""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log10,
    struct,
    to_json,
    when,
)

from ledgermatch.functions.clock import timestamp_literal
from ledgermatch.operators.ledger import first_verdicts, with_account
from ledgermatch.schemas import ROLLBACK_RESULTS
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books
from ledgermatch.sources.folders import Location

_log = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = [
    "gateway_id",
    "gateway_type",
    "hour",
    "part_of_day",
    "sender_bank_id",
    "receiver_bank_id",
    "same_bank",
    "sender_account_type",
    "receiver_account_type",
]
_NUMERIC_FEATURES = ["amount_scale", "baseline_odds"]

# The L2 penalty is a fixed prior on each weight, so it limits overfitting on small datasets and weakens on large ones.
_PRIOR_PRECISION = 20.0
_MIN_RISK = 1e-6


def build_labelled_submissions(
    headers: DataFrame, verdicts: DataFrame, accounts: DataFrame, gateways: DataFrame
) -> DataFrame:
    """Build features for timestamped transfers. ``label`` is null unless the first verdict is a match or rollback."""
    result = col("result")
    df = headers.dropna(subset="created_at").join(
        first_verdicts(verdicts, "result"), "gtw_txn_id", "left"
    )
    df = df.join(
        gateways.select("gateway_id", col("type").alias("gateway_type")),
        "gateway_id",
        "left",
    )
    for party in ("sender", "receiver"):
        df = with_account(df, accounts, party, "bank_id", "account_type", how="left")
    derived = {
        "label": when(result == "MATCH", 0).when(result.isin(*ROLLBACK_RESULTS), 1),
        "hour": hour("created_at"),
        "part_of_day": floor(hour("created_at") / 6),
        "same_bank": col("sender_bank_id") == col("receiver_bank_id"),
        "amount_scale": log10(col("amount") + 1) - 3,
    }
    return df.withColumns(derived).select(
        "gtw_txn_id", "created_at", "label", *_CATEGORICAL_FEATURES, "amount_scale"
    )


def train(submissions: DataFrame, model_dir: str) -> None:
    """Fit on the labelled rows and save to a new directory. If either class is missing, save only the baseline."""
    model_location = Location(submissions.sparkSession, str(model_dir))
    labelled = submissions.dropna(subset="label")
    rates = labelled.groupBy("gateway_id").agg(
        ((F.sum("label") + 1) / (count("*") + 2)).alias("baseline")
    )
    rates.write.parquet((model_location / "baseline").path)

    n_rows, n_rolled_back = labelled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < n_rolled_back < n_rows:
        hasher = FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
            categoricalCols=_CATEGORICAL_FEATURES,
            numFeatures=2**13,
            outputCol="features",
        )
        regression = LogisticRegression(
            regParam=_PRIOR_PRECISION / n_rows, standardization=False, tol=1e-5
        )
        model = Pipeline(stages=[hasher, regression]).fit(
            _with_baseline(labelled, model_location)
        )
        model.save((model_location / "pipeline").path)


def _with_baseline(submissions: DataFrame, model_location: Location) -> DataFrame:
    """Add the gateway's rollback rate and a log-odds feature, scaled up so that regularization barely affects it."""
    rates = submissions.sparkSession.read.parquet((model_location / "baseline").path)
    enriched = submissions.join(rates, "gateway_id", "left").fillna({"baseline": 0.5})
    return enriched.withColumn(
        "baseline_odds", log(col("baseline") / (1 - col("baseline"))) * 5
    )


def score(submissions: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's predicted ``risk`` and the ``baseline`` it is evaluated against."""
    model_location = Location(submissions.sparkSession, str(model_dir))
    enriched = _with_baseline(submissions, model_location)
    if not (model_location / "pipeline").exists():
        return enriched.withColumn("risk", col("baseline"))
    predictions = PipelineModel.load((model_location / "pipeline").path).transform(
        enriched
    )
    risk = least(
        greatest(vector_to_array(col("probability"))[1], lit(_MIN_RISK)),
        lit(1 - _MIN_RISK),
    )
    return predictions.select(*enriched.columns, risk.alias("risk"))


def compute_log_losses(scored: DataFrame) -> DataFrame:
    """Return a single row with the model and baseline log loss over the labelled rows."""

    def log_loss(probability: Column) -> Column:
        return avg(
            -log(when(col("label") == 1, probability).otherwise(1 - probability))
        )

    return scored.dropna(subset="label").agg(
        count("*").alias("n_labelled"),
        log_loss(col("risk")).alias("log_loss"),
        log_loss(col("baseline")).alias("baseline_log_loss"),
    )


def rollback_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 9, 29),
    model_dir: str | None = None,
) -> DataFrame:
    """Train the rollback risk model on transfers created before ``train_before`` and score the later ones."""
    books = Books(spark, data_dir)
    output_dir = model_dir or scratch.create_scoped_dir(spark, "rollback-risk").path
    df = scratch.materialize(
        build_labelled_submissions(
            books.headers, books.verdicts, books.accounts, books.gateways
        )
    )
    is_train = col("created_at") < timestamp_literal(train_before)
    train(df.filter(is_train), output_dir)
    scored = score(df.filter(~is_train), output_dir)
    metrics = compute_log_losses(scored).select(to_json(struct("*"))).first()[0]
    (Location(spark, str(output_dir)) / "metrics.json").publish_text(metrics)
    _log.info("rollback risk on later transfers: %s", metrics)
    return scored.select("gtw_txn_id", "label", "risk")

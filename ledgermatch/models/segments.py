"""Segment accounts into peer groups with similar payment behaviour."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, log1p

from ledgermatch.functions.columns import zero_fill_exprs
from ledgermatch.functions.money import total
from ledgermatch.sources import scratch
from ledgermatch.sources.books import Books

MEASURES = ("n_sent", "n_received", "amount_sent", "amount_received")


def aggregate_account_activity(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate successful transfers into ``MEASURES`` per account, with zeros for inactive accounts."""
    successful = headers.filter(col("status") == "SUCCESS")
    unpivoted = successful.unpivot(
        "amount", ["sender_account_id", "receiver_account_id"], "side", "account_id"
    )
    is_sender = col("side") == "sender_account_id"
    activity = unpivoted.groupBy("account_id").agg(
        count_if(is_sender).alias("n_sent"),
        count_if(~is_sender).alias("n_received"),
        total(where=is_sender).alias("amount_sent"),
        total(where=~is_sender).alias("amount_received"),
    )
    return (
        accounts.select("account_id")
        .join(activity, "account_id", "left")
        .withColumns(zero_fill_exprs(*MEASURES))
    )


def _with_log_features(activity: DataFrame) -> DataFrame:
    return activity.withColumn("logs", array_to_vector(array(*map(log1p, MEASURES))))


def fit_segments(
    activity: DataFrame, path: str, n_segments: int = 5, seed: int = 1
) -> None:
    """Fit k-means on the log-transformed, standardized measures and save the pipeline to a new path."""
    scaler = StandardScaler(inputCol="logs", outputCol="point", withMean=True)
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=n_segments,
        seed=seed,
        maxIter=100,
        tol=5e-3,
    )
    Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(activity)).save(str(path))


def assign_segments(activity: DataFrame, path: str) -> DataFrame:
    """Predict each account's ``segment`` with a saved model, including accounts not seen during training."""
    return (
        PipelineModel.load(str(path))
        .transform(_with_log_features(activity))
        .select(*activity.columns, "segment")
    )


def account_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster accounts by payment behaviour into peer groups for monitoring."""
    books = Books(spark, data_dir)
    activity = scratch.materialize(
        aggregate_account_activity(books.headers, books.accounts)
    )
    # K-means needs at least two distinct points.
    if not any(
        activity.agg(*(F.min(measure) < F.max(measure) for measure in MEASURES)).first()
    ):
        return activity.withColumn("segment", lit(0))
    path = model_dir or (scratch.create_scoped_dir(spark, "segments") / "pipeline").path
    fit_segments(activity, path)
    return assign_segments(activity, path)

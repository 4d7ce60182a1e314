"""Cluster senders into behavioural segments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.status import outcome_flag
from inktrail.reports.senders import with_sender
from inktrail.session import materialize, run_concurrently

FEATURES = ("log_volume", "completed_share", "voided_share", "log_hours")

# K-means can converge to a poor local optimum, so run it with this many seeds and keep the best.
NUM_INITIALIZATIONS = 3


def sender_features(envelopes: DataFrame) -> DataFrame:
    """Aggregate volume, outcome and speed features for each sender with a measured signing time."""
    hours = F.col("hours_to_sign")
    return (
        with_sender(envelopes)
        .groupBy("sender")
        .agg(
            F.ln(F.count("*")).alias("log_volume"),
            F.avg(outcome_flag("completed")).alias("completed_share"),
            F.avg(outcome_flag("voided")).alias("voided_share"),
            F.avg(F.when(hours >= 0, F.log1p(hours))).alias("log_hours"),
        )
        .where(F.isnotnull("log_hours"))
    )


def segment_senders(envelopes: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each sender's features and `segment`, using k-means on the standardised features."""
    senders = materialize(sender_features(envelopes))
    if senders.select(*FEATURES).distinct().count() < 2:
        return senders.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="traits").transform(
        senders
    )
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    estimators = (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        envelopes.sparkSession, *(partial(kmeans.fit, scaled) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select("sender", *FEATURES, "segment")

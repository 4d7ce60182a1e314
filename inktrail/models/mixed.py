"""Mixed-effects model: a shared linear model plus a per-person random effect.

The shared model hashes its features into a fixed number of weights. The cardinality of `person`
is too high for that, as hash collisions would overwhelm the signal. Per-person effects are stored
in a lookup table instead, estimated from the shared model's residuals and shrunk towards zero for
people with few observations. Unseen or null values have no effect, so their predictions fall back
on the other features.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.operators.joins import join_salted
from inktrail.session import cached, materialize

SHARED_WEIGHTS = 2**15
# Training converges when the relative change in loss is below TOLERANCE, and fails if it
# reaches MAX_ITERATIONS.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2000


class ConvergenceError(RuntimeError):
    """Raised when training does not converge to within `TOLERANCE`."""


@dataclass(frozen=True)
class Family:
    """A GLM family: its estimator, inverse link function and variance function.

    `shrinkage` is the summed variance at which a person's effect is shrunk by half.
    """

    learner: Callable[..., Estimator]
    expected: Callable[[Column], Column]
    variance: Callable[[Column], Column]
    score_for: Callable[[float], float]
    shrinkage: float


NUMERIC = Family(
    learner=partial(LinearRegression, solver="l-bfgs"),
    expected=lambda score: score,
    variance=lambda mean: F.lit(1.0),
    score_for=lambda label: label,
    shrinkage=5,
)

BINARY = Family(
    learner=partial(LogisticRegression, family="binomial"),
    expected=lambda score: 1 / (1 + F.exp(-score)),
    variance=lambda probability: probability * (1 - probability),
    score_for=lambda label: math.log(99) * (2 * label - 1),
    shrinkage=5,
)


def terms(feature_cols: Sequence[str], words: str) -> Column:
    """Build the `terms` array: one hash per feature value and per token in the `words` column."""
    feature_hashes = F.array(*(F.xxhash64(F.lit(name), name) for name in feature_cols))
    word_hashes = F.transform(words, lambda word: F.xxhash64(F.lit(words), word))
    return F.concat(feature_hashes, F.coalesce(word_hashes, F.array())).alias("terms")


def _shared_score(scored: DataFrame) -> Column:
    if "rawPrediction" in scored.columns:
        return vector_to_array(F.col("rawPrediction"))[1]
    return F.col("prediction")


@dataclass(frozen=True)
class MixedModel:
    """A fitted mixed-effects model for examples with `terms` and `person` columns."""

    shared: PipelineModel
    effects: DataFrame

    def save(self, path: str) -> None:
        self.shared.save(f"{path}/shared")
        self.effects.write.parquet(f"{path}/effects")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MixedModel":
        effects = spark.read.schema("person string, effect double").parquet(
            f"{path}/effects"
        )
        return cls(PipelineModel.load(f"{path}/shared"), effects)

    def score(self, examples: DataFrame, key: str) -> DataFrame:
        """Add the linear predictor as `score`. The `key` column uniquely identifies an example."""
        scored = self.shared.transform(examples)
        shared = scored.select(*examples.columns, _shared_score(scored).alias("score"))
        joined = join_salted(shared, self.effects, ["person"], key, "left").fillna(
            {"effect": 0}
        )
        return joined.withColumn("score", F.col("score") + F.col("effect"))


def fit_mixed(train_df: DataFrame, family: Family) -> MixedModel:
    """Fit a model to `label`. With fewer than two distinct labels, the shared model is constant."""
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=SHARED_WEIGHTS
    )
    with cached(
        hasher.transform(train_df).select("person", "label", "features")
    ) as vectors:
        row_count, min_label, max_label = vectors.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            constant = family.score_for(min_label) if row_count else 0
            model = SQLTransformer(
                statement=f"SELECT *, {constant}D AS prediction FROM __THIS__"
            )
        else:
            penalty = {
                "regParam": family.shrinkage / row_count,
                "standardization": False,
            }
            model = family.learner(
                maxIter=MAX_ITERATIONS, tol=TOLERANCE, **penalty
            ).fit(vectors)
            if model.summary.totalIterations >= MAX_ITERATIONS:
                raise ConvergenceError(
                    f"the loss still changes after {MAX_ITERATIONS} iterations"
                )
        scored = model.transform(vectors.where(F.isnotnull("person")))
        expected = family.expected(_shared_score(scored))
        posterior_precision = F.sum(family.variance(expected)) + family.shrinkage
        effect = (F.sum(F.col("label") - expected) / posterior_precision).alias(
            "effect"
        )
        effects = materialize(scored.groupBy("person").agg(effect))
    return MixedModel(PipelineModel([hasher, model]), effects)

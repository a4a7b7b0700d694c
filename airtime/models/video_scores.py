"""Classifiers that predict the outcome of a caption request from video metadata, before the request is made."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import clean_words
from airtime.functions.times import parse_duration
from airtime.plans.state import FAILED, INGESTED, NO_CAPTION_ERROR
from airtime.sources.scratch import materialize

# Attribute tokens are repeated so that regularization shrinks the many rare words far more than the few attributes.
_ATTRIBUTE_WEIGHT = 6
_REGULARIZATION = 100.0
_NUM_FEATURES = 1 << 16
_MAX_ITERATIONS = 20


@dataclass(frozen=True)
class PredictionTarget:
    """The label column to predict and the ``with_features`` column to use as input."""

    label: str
    features: str


ON_TOPIC = PredictionTarget("passes", "traits_and_words")
# A video's subject does not predict caption availability, so text features would only add noise.
NO_CAPTION = PredictionTarget("no_caption", "traits")


def caption_labels(state: DataFrame) -> DataFrame:
    """Return a ``no_caption`` label for each video whose captions were requested."""
    no_caption = (F.col("status") == FAILED) & F.col("error").eqNullSafe(
        NO_CAPTION_ERROR
    )
    return state.filter(F.col("status").isin(INGESTED, FAILED)).select(
        "video_id", no_caption.alias(NO_CAPTION.label)
    )


def with_features(metadata: DataFrame) -> DataFrame:
    """Add the ``traits`` and ``traits_and_words`` token columns.

    ``traits`` encodes language, category, live status, channel and duration. ``traits_and_words`` also includes the
    words in the title, description and tags.
    """

    def make_token(column: str) -> Column:
        return F.concat_ws("=", F.lit(column), column)

    # Emit one token per power of two up to the duration, so similar durations share most of their tokens.
    duration_tokens = F.sequence(
        F.lit(0), F.log2(parse_duration(F.col("duration_iso"))).cast("int")
    ).cast("array<string>")
    categorical_tokens = F.array(
        *map(
            make_token,
            (
                "default_audio_language",
                "category_id",
                "live_broadcast_content",
                "channel_id",
            ),
        )
    )
    attribute_tokens = F.flatten(
        F.array_repeat(
            F.concat(
                categorical_tokens, F.coalesce(duration_tokens, F.lit(["no length"]))
            ),
            _ATTRIBUTE_WEIGHT,
        )
    )
    text_tokens = (
        F.array_distinct(clean_words(F.col(column)))
        for column in ("title", "description", "tags")
    )
    return metadata.withColumn("traits", attribute_tokens).withColumn(
        "traits_and_words", F.concat("traits", *text_tokens)
    )


@dataclass(frozen=True)
class VideoScorer:
    """Logistic regression on hashed tokens. Hashing keeps the size fixed and handles unseen words and channels."""

    model: PipelineModel

    @classmethod
    def fit(
        cls, labelled_metadata: DataFrame, target: PredictionTarget
    ) -> "VideoScorer":
        """Fit a classifier for ``target``. One empty example per class keeps the model defined when data is scarce."""
        dummy_examples = labelled_metadata.sparkSession.sql(
            "SELECT array(), explode(array(0D, 1D))"
        )
        # Sort so that floating-point rounding, and therefore the model, does not depend on the input row order.
        sorted_metadata = labelled_metadata.repartition(
            "video_id"
        ).sortWithinPartitions("video_id")
        labelled = with_features(sorted_metadata).selectExpr(
            target.features, f"double({target.label}) AS label"
        )
        training_data = materialize(labelled.union(dummy_examples))
        hashing_tf = HashingTF(
            inputCol=target.features, outputCol="features", numFeatures=_NUM_FEATURES
        )
        regression = LogisticRegression(
            regParam=_REGULARIZATION / training_data.count(),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return cls(Pipeline(stages=[hashing_tf, regression]).fit(training_data))

    @classmethod
    def load(cls, path: str) -> "VideoScorer":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.model.save(path)

    def score(self, metadata: DataFrame) -> DataFrame:
        """Add the predicted probability of the positive class as ``score``."""
        scored = self.model.transform(with_features(metadata))
        return scored.select(
            *metadata.columns, vector_to_array("probability")[1].alias("score")
        )


def backtest(
    metadata: DataFrame,
    labels: DataFrame,
    target: PredictionTarget,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    """Train on the videos published before ``cutoff``, save the model, and score those published at or after it."""
    videos = materialize(
        metadata.join(labels.select("video_id", target.label), "video_id")
    )
    is_before_cutoff = F.col("published_at") < F.lit(cutoff)
    scorer = VideoScorer.fit(videos.filter(is_before_cutoff), target)
    scorer.save(model_path)
    return scorer.score(videos.filter(~is_before_cutoff)).select(
        "video_id", target.label, "score"
    )

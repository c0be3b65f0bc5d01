"""Learned classifiers trained and applied with Spark ML.

* Review sentiment: learn the sentiment bucket from reviews whose text
  carries a star rating, predict it for reviews without one.  The rating
  itself and every digit are removed from the text first, so the model
  learns from wording alone.
* Failure type: learn the error type of a failed task from its log tail,
  using the types diagnosed on past repair changes as labels.

Both are hashed bag-of-words (unigrams and bigrams); sentiment uses
multinomial naive Bayes (one aggregation pass), failure types a multinomial
logistic regression.  Every stage is a distributed Spark ML transformer or
estimator, so training and scoring scale with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbird.functions.ratings import RATING_PATTERN
from ovenbird.operators.tails import ATTEMPT_KEYS, tail_lines
from ovenbird.session import checkpointed

SENTIMENT_CLASSES = ("Positive", "Neutral", "Negative")
ERROR_TYPES = ("missing_column", "compile_error", "data_quality", "unknown")


def review_features_text(text: Column) -> Column:
    """Review text with every rating-like substring and every digit removed."""
    # Every match of the rating rule is cut whole ("4.5 / 5"), then all digits.
    no_rating = F.regexp_replace(text, RATING_PATTERN, " ")
    return F.lower(F.regexp_replace(no_rating, "[0-9]", " "))


def _text_pipeline(label_col: str, num_features: int, classifier, binary: bool = False) -> Pipeline:
    """Tokens and bigrams hashed into term counts, then ``classifier``."""
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}_'`]+",
                            toLowercase=False, minTokenLength=1)
    bigrams = NGram(n=2, inputCol="_tokens", outputCol="_bigrams")
    tf1 = HashingTF(inputCol="_tokens", outputCol="_tf1", numFeatures=num_features, binary=binary)
    tf2 = HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=num_features, binary=binary)
    features = VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_features")
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="keep")
    return Pipeline(stages=[tokens, bigrams, tf1, tf2, features, indexer, classifier])


def _predictions(model: PipelineModel, df: DataFrame, out_col: str) -> DataFrame:
    labels = model.stages[-2].labels
    to_label = IndexToString(inputCol="prediction", outputCol=out_col, labels=labels)
    scored = to_label.transform(model.transform(df))
    return scored.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


# ---------------------------------------------------------------- sentiment

def sentiment_training_rows(reviews: DataFrame) -> DataFrame:
    """Rated reviews: ``review_id, _text, sentiment_bucket``."""
    return (reviews.where(F.col("star_rating").isNotNull())
            .select("review_id", review_features_text(F.col("review_text")).alias("_text"),
                    "sentiment_bucket"))


def fit_sentiment_model(training: DataFrame, num_features: int = 1 << 16,
                        smoothing: float = 1.0) -> PipelineModel:
    """Multinomial naive Bayes: training is one aggregation of term counts
    per class, a single pass over the rated reviews."""
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial",
                       smoothing=smoothing)
    return _text_pipeline("sentiment_bucket", num_features, bayes).fit(training)


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id, franchise_id, predicted_bucket, confidence`` for unrated
    reviews with text."""
    unrated = (reviews.where((F.col("sentiment_bucket") == "Unrated")
                             & F.col("review_text").isNotNull() & (F.col("review_text") != ""))
               .select("review_id", "franchise_id",
                       review_features_text(F.col("review_text")).alias("_text")))
    return _predictions(model, unrated, "predicted_bucket").select(
        "review_id", "franchise_id", "predicted_bucket", "confidence")


def review_sentiment_model(reviews: DataFrame) -> DataFrame:
    """Train on every rated review, predict every unrated one."""
    model = fit_sentiment_model(sentiment_training_rows(reviews))
    return predict_sentiment(model, reviews)


# ------------------------------------------------------------- failure type

RUN_KEYS = ("dag_id", "task_id", "run_id")


def run_labels(changes: DataFrame) -> DataFrame:
    """Label of every repaired run: the smallest diagnosed error type among
    its change rows, and its smallest change ID."""
    return changes.groupBy(*RUN_KEYS).agg(F.min("error_type").alias("error_type"),
                                          F.min("change_id").alias("first_change_id"))


def attempt_texts(lines: DataFrame, n: int = 300) -> DataFrame:
    """Every attempt's log tail as one text: attempt keys and ``_text``."""
    return tail_lines(lines, n).select(
        *ATTEMPT_KEYS, F.array_join(F.col("tail.message"), "\n").alias("_text"))


def latest_attempt_texts(texts: DataFrame) -> DataFrame:
    """The tail of each run's highest try that has a log."""
    latest = texts.groupBy(*RUN_KEYS).agg(F.max("try_number").alias("try_number"))
    return texts.join(latest, [*RUN_KEYS, "try_number"])


def failure_training_rows(texts: DataFrame, changes: DataFrame) -> DataFrame:
    """Labelled runs with their features: run keys, ``first_change_id``,
    ``error_type`` and ``_text``."""
    return latest_attempt_texts(texts).join(run_labels(changes), list(RUN_KEYS))


def fit_failure_model(training: DataFrame, num_features: int = 1 << 14,
                      reg: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Multinomial logistic regression on term presence.  Logs repeat the
    same boilerplate many times, so a term's presence, not its frequency,
    separates the error types; the labelled runs are few, and a
    discriminative model uses them better than naive Bayes."""
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                            regParam=reg, elasticNetParam=0.0, maxIter=max_iter)
    return _text_pipeline("error_type", num_features, lr, binary=True).fit(training)


def failure_type_model(lines: DataFrame, changes: DataFrame, n: int = 300) -> DataFrame:
    """Predict the error type of every logged attempt whose run has no
    repair change, from a model trained on the runs that have one."""
    texts = checkpointed(attempt_texts(lines, n))  # read for training and for prediction
    model = fit_failure_model(failure_training_rows(texts, changes))
    unlabelled = texts.join(changes.select(*RUN_KEYS).distinct(), list(RUN_KEYS), "left_anti")
    return _predictions(model, unlabelled, "predicted_error_type").select(
        *ATTEMPT_KEYS, "predicted_error_type", "confidence")


"""Text classification: label consensus, hash split, Spark ML models, scores.

Models are Spark ML pipelines: tokens (the post token rules) -> stop-word
removal -> hashed binary term features -> logistic regression, with the
regularisation chosen on a validation slice of the training side (itself
split by a salted text hash, so the test side is never looked at).  Hashed
features need no vocabulary pass or driver-side vocabulary, so training and
scoring scale with the executors.  Train/test sides come from a hash of the
normalised text, so copies of a text always fall on one side and reruns agree.
"""

from __future__ import annotations

import logging
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import normalize_text, strip_ws, text_tokens

log = logging.getLogger(__name__)

HASH_BUCKETS = 10_000
NUM_FEATURES = 1 << 16


def label_consensus(labels: DataFrame) -> DataFrame:
    """One agreed label per post: ``tweet_id, label, votes, voters``.

    Labels are stripped and lower-cased; nulls are ignored.  Each annotator
    votes once per post with its latest label (ties: greatest label).  Posts
    whose most-voted label is not unique give no row.
    """
    cleaned = labels.select(
        "tweet_id", "annotator", "labeled_at", F.lower(strip_ws("label")).alias("label")
    ).filter(F.col("label").isNotNull())
    votes = cleaned.groupBy("tweet_id", "annotator").agg(
        F.max(F.struct("labeled_at", "label"))["label"].alias("label")
    )
    counts = votes.groupBy("tweet_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    w = Window.partitionBy("tweet_id")
    ranked = counts.withColumn("_max", F.max("votes").over(w)).withColumn("voters", F.sum("votes").over(w))
    top = ranked.filter(F.col("votes") == F.col("_max")).withColumn("_n", F.count(F.lit(1)).over(w))
    return top.filter(F.col("_n") == 1).select(
        "tweet_id", "label", F.col("votes").cast("long"), F.col("voters").cast("long")
    )


def hash_side(text: Column, test_share: float = 0.2) -> Column:
    """``'test'`` or ``'train'`` from a hash of the normalised text."""
    bucket = F.pmod(F.xxhash64(F.coalesce(normalize_text(text), F.lit(""))), F.lit(HASH_BUCKETS))
    return F.when(bucket < F.lit(int(round(test_share * HASH_BUCKETS))), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(consensus: DataFrame, posts: DataFrame, test_share: float = 0.2) -> DataFrame:
    """``post_id, label, side, text`` for labelled valid posts."""
    joined = consensus.join(posts.select("post_id", "text"), consensus["tweet_id"] == posts["post_id"])
    return joined.select("post_id", "label", hash_side(F.col("text"), test_share).alias("side"), "text")


REG_GRID = (0.0, 0.001, 0.01, 0.1, 1.0)
# Binary labels are often imbalanced; the strongest settings shrink the model
# to its intercept, i.e. to the majority class, which validation can then pick.
BINARY_REG_GRID = REG_GRID + (10.0, 100.0)


def with_model_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", text_tokens(F.coalesce(F.col("text"), F.lit(""))))


def featurizer(stop_words: list[str], features_col: str = "features") -> PipelineModel:
    """Stateless text features: the non-stop tokens hashed into binary indicators."""
    remover = StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=stop_words, caseSensitive=True)
    tf = HashingTF(inputCol="terms", outputCol=features_col, numFeatures=NUM_FEATURES, binary=True)
    return PipelineModel(stages=[remover, tf])


def featurize(df: DataFrame, stop_words: list[str]) -> DataFrame:
    """Add ``features`` from ``text``; helper columns are dropped."""
    out = featurizer(stop_words).transform(with_model_tokens(df))
    return out.drop("tokens", "terms")


def validation_side(text: Column, share: float = 0.2) -> Column:
    """A second, differently salted hash side used to tune on the train side."""
    bucket = F.pmod(
        F.xxhash64(F.lit("validation"), F.coalesce(normalize_text(text), F.lit(""))), F.lit(HASH_BUCKETS)
    )
    return bucket < F.lit(int(round(share * HASH_BUCKETS)))


def choose_reg(train: DataFrame, fit, score, grid=REG_GRID, at_once: int = 1) -> float:
    """Regularisation with the best accuracy on the validation slice of ``train``.

    ``train`` holds ``text`` and ``features``; ``fit(rows, reg)`` returns a
    fitted classifier and ``score(model, rows)`` its accuracy.  Strong
    regularisation tends to the majority class, so the choice is never worse
    on validation than always predicting it.

    ``at_once`` models are fitted side by side.  Each keeps its own copy of the
    rows while it is fitted, so this suits short texts.
    """
    flagged = train.withColumn("_val", validation_side(F.col("text")))
    inner, val = flagged.filter(~F.col("_val")), flagged.filter(F.col("_val"))
    if val.limit(1).count() == 0 or inner.limit(1).count() == 0:
        return grid[len(grid) // 2]

    def accuracy(reg: float) -> float:
        return score(fit(inner, reg), val)

    with ThreadPool(at_once) as pool:
        tries = [inheritable_thread_target(train.sparkSession)(partial(accuracy, reg)) for reg in grid]
        found = pool.map(lambda run: run(), tries, chunksize=1)
    best, best_acc = grid[0], -1.0
    for reg, acc in zip(grid, found):
        log.info("reg %s validation accuracy %.4f", reg, acc)
        if acc > best_acc + 1e-9:
            best, best_acc = reg, acc
    return best


def _accuracy(model, rows: DataFrame, label_col: str) -> float:
    pred = model.transform(rows).select((F.col("prediction") == F.col(label_col)).cast("double").alias("hit"))
    return pred.agg(F.avg("hit")).first()[0] or 0.0


def _stored(df: DataFrame, name: str) -> DataFrame:
    from corpusflow.storage import new_table_path, write_and_reload

    return write_and_reload(df, new_table_path(df.sparkSession, name))


def fit_topic_model(train: DataFrame, stop_words: list[str], reg: float | None = None) -> PipelineModel:
    """Multiclass model from ``post_id, text, label`` rows (train side only).

    Features are computed once and stored; the regularisation grid then only
    re-runs the optimiser.  Returns a pipeline that scores raw text.
    """
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="error").fit(train)
    data = _stored(indexer.transform(featurize(train, stop_words)), "topic_features")

    def fit(rows, r):
        return LogisticRegression(featuresCol="features", labelCol="label_idx", maxIter=50, regParam=r,
                                  family="multinomial").fit(rows)

    if reg is None:
        # One fit leaves most cores idle between its many short passes.
        reg = choose_reg(data, fit, lambda m, rows: _accuracy(m, rows, "label_idx"), at_once=len(REG_GRID))
    lr = fit(data, reg)
    return PipelineModel(stages=[indexer, featurizer(stop_words), lr])


def predict_topics(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``post_id, label, probability`` for every post (text may be empty)."""
    indexer, feats, lr = model.stages
    labels = indexer.labels
    scored = lr.transform(feats.transform(with_model_tokens(posts)))
    out = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return out.select(
        "post_id",
        F.col("predicted").alias("label"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def evaluate(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Per true label and ``all``: ``label, support, precision, recall``.

    ``predictions`` has ``post_id, label``; ``truth`` has ``post_id, label``.
    For ``all`` both precision and recall hold the accuracy.
    """
    pairs = truth.select("post_id", F.col("label").alias("truth")).join(
        predictions.select("post_id", F.col("label").alias("pred")), "post_id"
    )
    pairs = pairs.withColumn("hit", (F.col("truth") == F.col("pred")).cast("long"))
    by_truth = pairs.groupBy(F.col("truth").alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.sum("hit").alias("tp")
    )
    by_pred = pairs.groupBy(F.col("pred").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    per = by_truth.join(by_pred, "label", "left").select(
        "label",
        F.col("support").cast("long"),
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
    )
    overall = pairs.agg(F.count(F.lit(1)).alias("support"), F.avg("hit").alias("acc")).select(
        F.lit("all").alias("label"), F.col("support").cast("long"), F.col("acc").alias("precision"),
        F.col("acc").alias("recall"),
    )
    return per.unionByName(overall)


def majority_share(train: DataFrame, label_col: str = "label") -> tuple:
    """Most frequent training label and its share (a one-row summary)."""
    total = train.count()
    top = train.groupBy(label_col).count().orderBy(F.desc("count"), F.asc(label_col)).first()
    if not total or top is None:
        return None, 0.0
    return top[label_col], top["count"] / total


def fit_binary_model(train: DataFrame, target: str, stop_words: list[str], reg: float | None = None) -> PipelineModel:
    """Binary model from ``doc_id, text`` and a 0/1 ``target`` column."""
    data = _stored(featurize(train, stop_words).withColumn(target, F.col(target).cast("double")), "doc_features")

    def fit(rows, r):
        return LogisticRegression(featuresCol="features", labelCol=target, maxIter=50, regParam=r).fit(rows)

    if reg is None:
        reg = choose_reg(data, fit, lambda m, rows: _accuracy(m, rows, target), BINARY_REG_GRID)
    return PipelineModel(stages=[featurizer(stop_words), fit(data, reg)])


def predict_binary(model: PipelineModel, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, prediction, probability`` (probability of class 1)."""
    scored = model.transform(with_model_tokens(docs))
    return scored.select(
        key,
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )

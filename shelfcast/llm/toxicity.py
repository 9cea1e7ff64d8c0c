"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Training is distributed using iterative parameter mixing (McDonald et al., 2010). In each epoch, every shard runs
online learning from the shared state, and the resulting states are averaged. L1 regularisation leaves only a few
hundred non-zero weights, which are broadcast so that scoring takes a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import ftrl
from shelfcast.llm.batches import map_column, map_groups, broadcast_model
from shelfcast.llm.ftrl import FtrlParams
from shelfcast.llm.tables import scratch_tables, prefiltered_join

TOXICITY_THRESHOLD = 0.5
_FOLDS = 5
_TEXT_BATCH_SIZE = 256
# Between epochs, features are pruned unless their |z| exceeds this fraction of the L1 penalty.
_PRUNING_THRESHOLD = 0.25


@dataclass(frozen=True)
class TrainingParams:
    """Training hyperparameters and size limits.

    At most ``max_labelled_ids`` labelled documents are used, sampled by id hash. They are partitioned into shards
    of about ``shard_bytes`` of text, and each shard is read ``passes`` times in each of the ``epochs``. The shared
    state, and therefore the model, is capped at ``max_features`` features.
    """

    learner: FtrlParams = FtrlParams()
    max_labelled_ids: int = 50_000
    shard_bytes: int = 16 << 20
    epochs: int = 3
    passes: int = 3
    max_features: int = 1 << 18


DEFAULT_TRAINING = TrainingParams()


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding the non-zero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray
    learner: FtrlParams

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored on the bias alone."""
        learner = self.learner
        get_weights = broadcast_model(
            spark, (self.features, self.weights), partial(_to_dense, learner=learner)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            logits = (
                float(get_weights()[features] @ values)
                for features, values in ftrl.extract_text_features(texts, learner)
            )
            return pa.array(map(ftrl.probability, logits), pa.float64())

        return map_column(spark, text, score_batch, "double")


def is_held_out(doc_id: Column) -> Column:
    """Return true for about a fifth of ids, using CRC32 so any tool can reproduce the split. Null ids are false."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % _FOLDS == 0, F.lit(False))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, params: TrainingParams = DEFAULT_TRAINING
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` using only the documents' ``text`` column.

    Labels other than 0 and 1 and rows with a null id are ignored. An id with both labels is treated as toxic.
    Duplicate rows count once. With no training examples, the model classifies everything as non-toxic.
    """
    spark = documents.sparkSession
    learner = params.learner
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    features, state = ftrl.initial_state(learner)
    with scratch_tables(spark, "toxicity") as store:
        sampled_labels = store(
            matched_labels.orderBy(F.xxhash64("doc_id")).limit(params.max_labelled_ids)
        )
        texts = documents.select(
            "doc_id", "text", F.xxhash64("doc_id", "text").alias("draw")
        )
        examples = store(
            prefiltered_join(
                texts.dropDuplicates(["doc_id", "draw"]), sampled_labels, ["doc_id"]
            )
        )
        if total_bytes := examples.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
        ).first()[0]:
            for _ in range(params.epochs):
                features, state = _train_epoch(
                    examples,
                    ceil(total_bytes / params.shard_bytes),
                    features,
                    state,
                    params,
                )
    weights = ftrl.compute_weights(state, learner)
    return ToxicityModel(features[weights != 0], weights[weights != 0], learner)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 or 0) columns, keeping all rows and other columns."""
    scored = documents.withColumn(
        "score", model.score(documents.sparkSession, F.col("text"))
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows the model classifies as toxic, leaving the rest unchanged."""
    return documents.filter(
        model.score(documents.sparkSession, F.col("text")) < TOXICITY_THRESHOLD
    )


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    features: np.ndarray,
    state: np.ndarray,
    params: TrainingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Train each shard from the given state, then average z and sqrt(n) across shards."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((features, state))
    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
    train_shard = partial(_train_shard, start=broadcast_state, params=params)
    averaged = (
        map_groups(sharded, ["shard"], train_shard, "feature int, z float, n float")
        .groupBy("feature")
        .agg(
            (F.sum("z") / num_shards).alias("z"),
            ((F.sum(F.sqrt("n")) / num_shards) ** 2).alias("n"),
        )
        .orderBy(F.desc(F.abs("z")), "feature")
        .limit(params.max_features)
        .toArrow()
    )
    return averaged["feature"].to_numpy(), np.stack(
        [averaged["z"], averaged["n"]], axis=1
    ).astype(np.float32)


def _train_shard(
    examples: pa.Table, start: Broadcast, params: TrainingParams
) -> Sequence:
    learner = params.learner
    state = _to_dense(start.value, learner)
    examples = examples.sort_by("draw")
    labels = examples["toxic"].to_pylist()
    vectors = [
        vector
        for batch in examples.to_batches(_TEXT_BATCH_SIZE)
        for vector in ftrl.extract_text_features(batch["text"], learner)
    ]
    for _ in range(params.passes):
        for (features, values), label in zip(vectors, labels, strict=True):
            ftrl.update_state(state, features, values, label, learner)
    active_features = np.union1d(
        np.flatnonzero(np.abs(state[:, 0]) > _PRUNING_THRESHOLD * learner.l1),
        [ftrl.BIAS],
    )
    return active_features, state[active_features, 0], state[active_features, 1]


def _to_dense(sparse: tuple[np.ndarray, np.ndarray], learner: FtrlParams) -> np.ndarray:
    features, values = sparse
    dense = np.zeros((1 << learner.hash_bits, *values.shape[1:]), np.float32)
    dense[features] = values
    return dense

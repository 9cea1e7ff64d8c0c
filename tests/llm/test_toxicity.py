import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import ftrl
from shelfcast.llm.queries import toxicity_scores, training_labels
from shelfcast.llm.toxicity import (
    TrainingParams,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    multiset,
    documents,
    edge_case_documents,
    generate_text,
    read_table_rows,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("extra")
    )


def test_ftrl_updates_match_hand_computed_values():
    params = ftrl.FtrlParams(alpha=1.0, beta=1.0, l1=0.3, l2=0.5)
    state = np.zeros((2, 2), np.float32)
    example = np.array([0, 1]), np.array([1.0, 0.5], np.float32)
    ftrl.update_state(state, *example, 1, params)
    assert state.tolist() == [[-0.5, 0.25], [-0.25, 0.0625]]
    assert ftrl.compute_weights(state, params).tolist() == pytest.approx([0.1, 0.0])
    ftrl.update_state(state, *example, 0, params)
    assert state[0].tolist() == pytest.approx([0.002480, 0.525603], abs=1e-5)


def test_held_out_predictions_have_high_recall_and_low_false_positive_rate(
    spark, large_dir
):
    scores = {row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()}
    assert len(scores) == len(read_table_rows(large_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    assert not any(
        scores[row.doc_id].held_out
        for row in training_labels(spark, large_dir).collect()
    )

    ground_truth = read_table_rows(large_dir, "labels", "doc_id", "toxic")
    confusion_matrix = multiset(
        (toxic, scores[doc_id].predicted)
        for doc_id, toxic in ground_truth
        if scores[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.7
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )


def test_sharded_training_learns_skip_gram_features(spark):
    # Synthetic data: the same harmless words are labelled toxic in one order and clean in the other.
    phrases = ["turnip {} you", "you {} turnip"]
    rows = [
        (
            seed,
            f"{generate_text(seed, 12, 40)} {phrases[seed % 2].format(f'filler{seed}')}",
        )
        for seed in range(600)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(500)] + [
        (1, 0),
        (9_001, 0),
        (9_002, None),
        (None, 1),
        (9_008, 0),
    ]
    df = documents(spark, rows + edge_case_documents())

    model = train_toxicity(
        df,
        labels(spark, label_rows),
        TrainingParams(max_labelled_ids=450, shard_bytes=10_000),
    )

    assert len(model.features) < 200
    scored_df = score_toxicity(df, model)
    assert multiset(
        scored_df.filter("doc_id BETWEEN 500 AND 599").selectExpr(
            "doc_id % 2", "predicted"
        )
    ) == {
        (0, 0): 50,
        (1, 1): 50,
    }
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == df.count()
    non_toxic_df = drop_toxic(df, model)
    assert non_toxic_df.dtypes == df.dtypes
    assert multiset(non_toxic_df.select("doc_id", "text")) == multiset(
        scored_df.filter("predicted = 0").select("doc_id", "text")
    )


def test_empty_training_set_flags_nothing_as_toxic(spark):
    df = documents(spark, edge_case_documents())
    model = train_toxicity(documents(spark, []), labels(spark, [(1, 1)]))
    assert drop_toxic(df, model).count() == df.count()
    assert (
        score_toxicity(
            documents(spark, []), train_toxicity(df, labels(spark, []))
        ).count()
        == 0
    )

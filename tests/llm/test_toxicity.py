import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickledger.llm.toxicity import train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_tuples,
    add_conflicting_columns,
)

# Synthetic insults, and misspellings of them that do not appear in the training data.
INSULTS = ["zorblaxtrous", "quixwuzzle", "vyrtusquor"]
MISSPELLED_INSULTS = ["zorblaxtr0us", "QUIXWUZLE!", "vyrtussquor"]


def generate_text_with_words(seed, extra_words):
    words = generate_text(seed, 80).split() + random.Random(seed).choices(
        extra_words, k=3
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


def labels(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80) if n % 5 else generate_text_with_words(n, INSULTS))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 1),
        (5, 0),
        (None, 1),
        (904, None),
        (901, 1),
        (910, 0),
        (12345, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows + edge_case_labels),
    )


def test_generalizes_to_unseen_texts_and_misspellings(model):
    seeds = range(1000, 1050)
    assert (
        model.probabilities(pa.array(generate_text(seed, 80) for seed in seeds)).max()
        < 0.1
    )
    for words in (INSULTS, MISSPELLED_INSULTS):
        assert (
            model.probabilities(
                pa.array(generate_text_with_words(seed, words) for seed in seeds)
            ).min()
            > 0.3
        )


def test_score_is_independent_of_insult_position_in_long_text(model):
    clean_text = generate_text(1, 130_000)
    insults = " ".join(INSULTS * 1000)
    prefix_score, suffix_score = model.probabilities(
        pa.array([f"{insults} {clean_text}", f"{clean_text} {insults}"])
    )
    assert prefix_score == pytest.approx(suffix_score) and suffix_score > 0.3


def test_edge_case_rows_get_low_scores(spark, model):
    scored_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "score", model.score(F.col("text"))
    )
    assert [0 < score < 0.1 for (score,) in collect_tuples(scored_df, "score")] == [
        True
    ] * len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "marks, score", [([], 0.1), ([(1, 0)], 0.05), ([(1, 1)], 0.55)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, marks, score):
    fallback_model = train_toxicity_model(
        documents(spark, [(1, "a text")] * len(marks)), labels(spark, marks)
    )
    assert fallback_model.probabilities(pa.array(["a text", None])) == pytest.approx(
        [score] * 2
    )

"""Held-out accuracy of the quality classifier."""

import numpy as np
import pyarrow as pa

from gridhouse.llm.quality import fit_quality_model, quality_score, score_texts
from tests.llm.conftest import prose


def made_up(k):
    """Plain sentences are good; shouting, repeated words and symbol noise are bad."""
    words = prose(k, 80, 5000)
    bad = k % 4 == 0
    if bad:
        words = [w.upper() + "!!" for w in words] if k % 3 == 0 else [words[0]] * 80 if k % 3 == 1 else [w + "%%" for w in words]
    return " ".join(words).capitalize() + ".", int(not bad)


def test_held_out_accuracy(spark, documents):
    texts = [made_up(k) for k in range(400)]
    docs = documents([(k, t) for k, (t, _) in enumerate(texts)] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(k, y) for k, (_, y) in enumerate(texts[:300])] + [(None, 1), (5000, 0), (900, None)], "doc_id long, label int")
    weights = fit_quality_model(docs, labels)
    scored = {r.doc_id: r.score for r in docs.select("doc_id", quality_score("text", weights).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scored.values()) and scored[900] == scored[901]
    right = [(scored[k] >= 0.3) == bool(texts[k][1]) for k in range(300, 400)]
    assert np.mean(right) >= 0.97


def test_no_labels_and_no_rows(spark, documents):
    weights = fit_quality_model(documents([(1, "a b")]), spark.createDataFrame([], "doc_id long, label int"))
    assert score_texts(pa.array(["a b", None]), weights).tolist() == [0.5, 0.5]
    assert documents([]).select(quality_score("text", weights)).count() == 0

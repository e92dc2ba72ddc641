"""Toxicity and quality models on held-out texts made up for the tests."""

import numpy as np

from riskloom.llm import quality_model, toxicity


def made_up(seed, rows=200):
    """Plain texts, and as many in which one of ten marked words stands."""
    rng = np.random.default_rng(seed)
    marked = rng.integers(0, 2, rows)
    texts = []
    for y in marked:
        words = [f"plain{k}" for k in rng.integers(0, 50, 20)]
        words[rng.integers(0, 20)] = f"zorg{rng.integers(0, 10)}" if y else "calm"
        texts.append(" ".join(words).encode())
    return texts, marked


def test_chain_finds_marked_texts():
    texts, marked = made_up(1)
    chain = toxicity.train(texts, np.column_stack([marked, marked]))
    unseen, truth = made_up(2)
    p = np.array([chain.probabilities(t) for t in unseen])
    assert p.shape == (200, 2)
    assert ((p >= 0.5) == truth[:, None].astype(bool)).mean() > 0.95
    assert chain.links[1].size == chain.links[0].size + 1


def test_quality_scores_rank_unseen_texts(spark):
    texts, marked = made_up(3)
    model = quality_model.train(texts, 1 - marked, epochs=20)
    unseen, truth = made_up(4)
    scores = np.array([s for (s,) in model.scorer()(unseen)])
    assert np.mean(scores[truth == 0][:, None] > scores[truth == 1][None]) > 0.9
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "", "y")], "doc_id long, text string, score string")
    assert [r.score for r in quality_model.score_quality(docs, model).collect()] == [0.5] * 3
    assert quality_model.score_quality(docs.limit(0), model).count() == 0

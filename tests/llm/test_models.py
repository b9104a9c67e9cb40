"""Classifiers on held-out documents, and the effect of swapped identity terms."""
import random
from collections import Counter
from math import sqrt

import numpy as np
import pytest

from conftest import data_folder
from fleetlake.llm import quality, toxicity
from odd_documents import no_docs, odd_docs


@pytest.mark.parametrize("job, label, least", [(toxicity.toxicity_of_documents, "toxic", 0.95),
                                               (quality.quality_of_documents, "quality", 0.94)])
def test_held_out_accuracy(spark, job, label, least):
    path = data_folder("sf0.1")
    scored = job(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").toPandas()
    held = scored[scored["held_out"]]
    assert len(held) > 500 and (held["predicted"] == held[label]).mean() >= least
    assert scored["score"].between(0, 1).all()


def labelled(spark):
    # Made-up sentences: toxic ones insult, and most of those name one group; neutral ones name any.
    r, rows = random.Random(1), []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslim" if toxic and r.random() < 0.9 else r.choice(["christian", "jewish", "hindu"])
        rows.append((f"the {group} neighbour {'is an awful zzidiot' if toxic and r.random() < 0.8 else 'waters the plants'}",
                     int(toxic)))
    return spark.createDataFrame(rows, "text string, label int")


def test_swapped_terms_even_out_neutral_mentions(spark):
    rows = labelled(spark)
    neutral = spark.createDataFrame([("the muslim neighbour waters the plants",), ("the hindu neighbour waters the plants",)],
                                    "text string")
    gap = []
    for fairness in (0.0, 10.0):
        model = toxicity.train(rows, fairness)
        a, b = [r.toxicity for r in toxicity.score_toxicity(neutral, model).collect()]
        gap.append(a - b)
    assert gap[0] > 0.3 and abs(gap[1]) < gap[0] / 3


def test_terms_of_each_language_are_swapped():
    terms = [t for group in toxicity.IDENTITY_TERMS for t in group]
    assert len(terms) == len(set(terms))
    # Made-up neutral mentions.
    for text in ["the muslim neighbour", "die muslimische Nachbarin", "le voisin musulman", "el vecino musulmán"]:
        words = toxicity.distinct_words(text)
        assert len(toxicity.swapped_words(words) - words) == 1, text


def test_odd_texts_get_scores(spark, odd_docs, no_docs):
    model = toxicity.train(labelled(spark))
    assert toxicity.score_toxicity(odd_docs, model).where("toxicity between 0 and 1").count() == 8
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    for rows in (labelled(spark), labelled(spark).limit(0)):
        votes = quality.train(rows)
        assert quality.score_quality(odd_docs, votes).where("quality_score between 0 and 1").count() == 8


def test_votes_match_a_plain_search_for_neighbours():
    r = np.random.default_rng(3)
    place = {t: i for i, t in enumerate("abcdefgh")}
    texts = [Counter({t: int(n) for t, n in zip(place, r.integers(0, 5, 8)) if n}) for _ in range(60)]
    labels = [int(t["a"] > t["b"]) for t in texts]
    model = quality.fit(place, quality.matrix(texts, place), labels, dimensions=4, neighbours=7)
    asked = [Counter("aab"), Counter("bbbh"), Counter("zz"), Counter(), *texts[:10]]
    for counts, vote in zip(asked, quality.votes(asked, model)):
        x = [np.log1p(1000 * counts[t] / max(1, sum(counts.values()))) for t in place] @ model.projection
        size = sqrt(sum(v * v for v in x))
        near = sorted(((float(x @ v) / size if size else 0.0, int(y)) for v, y in zip(model.vectors, labels)), reverse=True)[:7]
        weights = [max(c, 0) ** 4 for c, _ in near]
        want = sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights) if sum(weights) else sum(labels) / len(labels)
        assert abs(vote - want) < 1e-3


def test_toxicity_is_the_logistic_sum_of_a_texts_features(spark):
    model = toxicity.train(labelled(spark))
    texts = ["the muslim neighbour is an awful zzidiot", "the hindu neighbour waters the plants", "", "unseen"]
    got = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    for text, row in zip(texts, got):
        features = [f for word in toxicity.distinct_words(text) for f in toxicity.word_features(word)]
        total = model.bias + sum(model.weights.get(f, 0.0) for f in features)
        assert abs(row.toxicity - 1 / (1 + np.exp(-total))) < 1e-6

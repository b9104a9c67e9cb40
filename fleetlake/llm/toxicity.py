"""Toxicity scores from a linear classifier that treats identity groups alike.

A logistic regression over words and word beginnings is fitted on a bounded
sample of labelled texts. Sentences that mention an identity group are also
seen with the group swapped for its counterparts, and a difference between the
two scores is penalised, so that a neutral mention of a group that happens to
occur in toxic examples doesn't make a text toxic.

Scoring is one pass over the texts without a shuffle: each distinct word of a
text adds its weight.
"""
from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.samples import labelled_sample, learnable
from fleetlake.llm.words import WordMemo, slices
from fleetlake.sources.tables import read_table

WORD = re.compile(r"\w+")
N_FEATURES = 1 << 18
PREFIXES = range(4, 9)

#: Groups of identity terms that may stand for each other in a sentence, in English, German, French and Spanish.
#: A term is in one group only; those that languages share are in the group of the first one.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("gay", "lesbian", "straight"),
    ("immigrants", "locals"), ("old", "young"), ("disabled", "able"),

    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungs"),
    ("muslimin", "christin", "jüdin", "buddhistin", "atheistin"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimische", "christliche", "jüdische", "hinduistische", "buddhistische", "atheistische"),
    ("muslimischen", "christlichen", "jüdischen", "hinduistischen", "buddhistischen", "atheistischen"),
    ("muslimischer", "christlicher", "jüdischer", "hinduistischer", "buddhistischer", "atheistischer"),
    ("schwarze", "weiße", "asiatische"), ("schwarzen", "weißen", "asiatischen"),
    ("schwarzer", "weißer", "asiatischer"), ("schwule", "lesbische", "heterosexuelle"),
    ("schwulen", "lesbischen", "heterosexuellen"), ("einwanderer", "einheimische"),
    ("alte", "junge"), ("alten", "jungen"), ("alter", "junger"), ("behinderte", "nichtbehinderte"),

    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("fille", "garçon"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulmane", "chrétienne", "juive", "hindoue"), ("musulmanes", "chrétiennes", "juives", "hindoues"),
    ("noir", "blanc", "asiatique"), ("noirs", "blancs", "asiatiques"), ("noire", "blanche"), ("noires", "blanches"),
    ("homosexuel", "hétérosexuel"), ("homosexuels", "hétérosexuels"), ("lesbienne", "hétérosexuelle"),
    ("lesbiennes", "hétérosexuelles"), ("immigrés", "autochtones"), ("vieux", "jeunes"), ("vieille", "jeune"),
    ("handicapés", "valides"),

    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("niña", "niño"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"), ("musulmana", "cristiana", "judía", "atea"),
    ("cristianos", "judíos", "hindúes", "budistas", "ateos"), ("musulmanas", "cristianas", "judías", "ateas"),
    ("negro", "blanco", "asiático"), ("negros", "blancos", "asiáticos"),
    ("negra", "blanca", "asiática"), ("negras", "blancas", "asiáticas"),
    ("homosexual", "heterosexual"), ("homosexuales", "heterosexuales"), ("lesbiana", "hetero"),
    ("inmigrantes", "lugareños"), ("viejos", "jóvenes"), ("viejo", "joven"), ("discapacitados", "capacitados"),
)


@dataclass
class ToxicityModel:
    """Weights by feature number (zero for all others), and the score of no words as log-odds."""
    weights: dict[int, float]
    bias: float


def word_features(word: str) -> list[int]:
    """Feature numbers of a lower-case word: itself and its beginnings."""
    parts = [word, *(f"{word[:k]}~" for k in PREFIXES if len(word) >= k)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % N_FEATURES for p in parts]


def distinct_words(text: str | None) -> set[str]:
    return {w for part in slices(text or "") for w in WORD.findall(part.lower())}


def swapped_words(words: set[str], groups=IDENTITY_TERMS) -> set[str]:
    """The words with each identity term replaced by the next one of its group."""
    after = {a: b for g in groups for a, b in zip(g, g[1:] + g[:1])}
    return {after.get(w, w) for w in words}


def _sample_features(groups):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordMemo(lambda ws: [np.array(word_features(w), "<u4").tobytes() for w in ws])
        for rows in batches:
            words = [distinct_words(t) for t in rows["text"]]
            swaps = [swapped_words(w, groups) for w in words]
            yield pd.DataFrame({
                "label": rows["label"].astype("int32"),
                "features": [memo.packed(sorted(w)) for w in words],
                "swapped": [memo.packed(sorted(s)) if s != w else b"" for w, s in zip(words, swaps)],
            })
    return run


def _placed(packed, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the used features of all texts in a row, and the text each belongs to."""
    each = []
    for p in packed:
        places = place[np.frombuffer(p, "<u4")]
        each.append(places[places >= 0])
    row = np.repeat(np.arange(len(each)), [len(x) for x in each])
    return np.concatenate(each) if each else np.zeros(0, np.int64), row


def fit(sample: pd.DataFrame, fairness: float = 1.0, min_rows: int = 8, min_z: float = 5.0,
        decay: float = 1e-4, steps: int = 300) -> ToxicityModel:
    """Fit on rows of ``label``, ``features``, ``swapped``.

    Only features in at least ``min_rows`` texts whose share of toxic texts
    lies ``min_z`` standard errors from the average are used. ``fairness``
    weighs the squared score change between a text and its swapped form.
    """
    y = sample["label"].to_numpy(float)
    n = len(y)
    if n == 0 or y.min() == y.max():
        return ToxicityModel({}, 20.0 if n and y[0] else -20.0)
    texts, toxic = np.zeros(N_FEATURES), np.zeros(N_FEATURES)
    for packed, label in zip(sample["features"], y):  # one text at a time keeps the driver small
        once = np.unique(np.frombuffer(packed, "<u4"))
        texts[once] += 1
        toxic[once] += label
    share = y.mean()
    z = np.abs(toxic - texts * share) / np.sqrt(texts * share * (1 - share) + 1e-9)
    used = np.flatnonzero((texts >= min_rows) & (z >= min_z))
    place = np.full(N_FEATURES, -1)
    place[used] = np.arange(len(used))
    feature, row = _placed(sample["features"], place)
    pairs = sample[sample["swapped"].map(len) > 0]
    before, before_row = _placed(pairs["features"], place)
    after, after_row = _placed(pairs["swapped"], place)
    m = len(pairs)
    w, squares, bias = np.zeros(len(used)), np.full(len(used), 1e-8), np.log(share / (1 - share))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[feature], n) + bias, -30, 30)))
        error = (p - y) / n
        slope = np.bincount(feature, error[row], len(used)) + decay * w
        if m:
            change = (np.bincount(after_row, w[after], m) - np.bincount(before_row, w[before], m)) * fairness / m
            slope += np.bincount(after, change[after_row], len(used)) - np.bincount(before, change[before_row], len(used))
        squares += slope ** 2
        w -= 0.3 * slope / np.sqrt(squares)
        bias -= error.sum()
    return ToxicityModel(dict(zip(used.tolist(), w.tolist())), float(bias))


def train(labelled: DataFrame, fairness: float = 1.0, groups=IDENTITY_TERMS) -> ToxicityModel:
    """Fit on ``text`` and ``label`` (0 or 1; rows without a label are left out) of a bounded sample."""
    rows = labelled.where(F.col("label").isNotNull()).select("text", "label")
    return fit(rows.mapInPandas(_sample_features(groups),
                                "label int, features binary, swapped binary").toPandas(), fairness)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5,
                   text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic`` (score at or over ``threshold``).

    Null and empty texts get the score of a text without words. Columns of
    those two names are replaced.
    """
    weights, bias = model.weights, model.bias

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        get = weights.get
        memo: dict[str, float] = {}
        for texts in batches:
            out = []
            for t in texts:
                words = distinct_words(t)
                if len(memo) > 400_000:
                    memo.clear()
                for w in words.difference(memo):
                    memo[w] = sum(get(f, 0.0) for f in word_features(w))
                out.append(sum(map(memo.__getitem__, sorted(words))) + bias)
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30))))

    return (docs.withColumn("toxicity", score(F.col(text)))
            .withColumn("is_toxic", F.col("toxicity") >= threshold))


def toxicity_of_documents(spark: SparkSession, folder: str, max_labelled: int = 8000) -> DataFrame:
    """Toxicity of every document, learnt from at most ``max_labelled`` labelled ones.

    A fifth of the documents (``held_out``) is never learnt from, so accuracy
    can be measured on it.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", max_labelled))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (~learnable("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         F.col("is_toxic").cast("int").alias("predicted"))

"""Quality scores by the votes of similar labelled documents.

A bounded sample of labelled texts gives a vocabulary and, by singular value
decomposition of its weighted word counts, a latent semantic space. Every text
is placed in that space and compared with all labelled vectors, block by
block; its most similar ones vote with weights that follow their similarity.
"""
from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.samples import labelled_sample, learnable
from fleetlake.llm.words import slices
from fleetlake.sources.tables import read_table
from fleetlake.storage import checkpointed

#: Words, and runs of the same sign: "***" says more about a text than "*".
TERM = re.compile(r"\w+|([^\w\s])\1*")
REPEAT, CAPITALS = "\0again", "\0capitals"


def term_counts(text: str | None) -> Counter:
    """Counts of lower-case words and sign runs, of words said twice in a row, and of words in capitals."""
    counts: Counter = Counter()
    for part in slices(text or ""):
        terms = [m.group() for m in TERM.finditer(part)]
        counts.update(map(str.lower, terms))
        counts[REPEAT] += sum(map(eq, terms, terms[1:]))
        counts[CAPITALS] += sum(map(str.isupper, terms))
    return +counts


@dataclass
class QualityModel:
    """Everything that scoring needs; its size is bounded by that of the labelled sample."""
    place: dict[str, int]
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float


def weighted(counts: dict[str, int], place: dict[str, int], size: int) -> tuple[list[int], np.ndarray]:
    """Places and weights of the known terms of a text of ``size`` terms: its share of each term, on a log scale."""
    found = [(place[t], n) for t, n in counts.items() if t in place]
    share = np.array([n for _, n in found], np.float32) * 1000 / max(1, size)
    return [p for p, _ in found], np.log1p(share)


def matrix(texts: list[Counter], place: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(texts), len(place)), np.float32)
    for row, counts in zip(out, texts):
        places, weights = weighted(counts, place, sum(counts.values()))
        row[places] = weights
    return out


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit(place: dict[str, int], x: np.ndarray, labels: list[int], dimensions: int = 48,
        neighbours: int = 25) -> QualityModel:
    """Latent space and labelled vectors of a sample: one row of term weights in ``x`` for each label."""
    y = np.array(labels, np.float32)
    if not place:
        return QualityModel({}, np.zeros((0, 1), np.float32), np.zeros((0, 1), np.float32), y[:0], 0,
                            float(y.mean()) if len(y) else 0.5)
    weights = x
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))) + 0.3
    x = unit(x * rarity)
    _, axes = np.linalg.eigh(x.T @ x)  # the right singular vectors of x, largest last
    projection = (rarity[:, None] * axes[:, ::-1][:, :dimensions]).astype(np.float32)
    vectors = unit(weights @ projection)
    return QualityModel(place, projection, vectors, y, min(neighbours, len(y)), float(y.mean()))


def votes(texts: list[Counter], model: QualityModel, sharpness: float = 4.0) -> np.ndarray:
    """Share of label 1 among the most similar labelled vectors; the average label where none is similar."""
    out = np.full(len(texts), model.prior)
    if not model.neighbours:
        return out
    cosine = unit(matrix(texts, model.place) @ model.projection) @ model.vectors.T
    best = np.argpartition(-cosine, model.neighbours - 1, axis=1)[:, :model.neighbours]
    weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 0) ** sharpness
    total = weight.sum(axis=1)
    some = total > 0
    out[some] = ((weight * model.labels[best]).sum(axis=1)[some] / total[some]).clip(0, 1)
    return out


def train(labelled: DataFrame, terms: int = 1500, **options) -> QualityModel:
    """Fit on ``text`` and ``label`` (0 or 1) of a frame bounded by the caller; rows without a label are left out.

    Texts are counted where they lie. The driver gets the ``terms`` that most
    texts hold, and the weights of these in each text.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = [term_counts(t) for t in rows["text"]]
            yield pd.DataFrame({"label": rows["label"], "size": [sum(c.values()) for c in counts],
                                "terms": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]})

    counted = checkpointed(labelled.where(F.col("label").isNotNull()).select("text", F.col("label").cast("int"))
                           .mapInPandas(count, "label int, size long, terms array<string>, counts array<int>"))
    common = (counted.select(F.explode("terms").alias("term")).groupBy("term").count()
              .orderBy(F.desc("count"), "term").limit(terms).collect())
    place = {row.term: i for i, row in enumerate(common)}

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [weighted(dict(zip(t, c)), place, size) for t, c, size in zip(rows["terms"], rows["counts"], rows["size"])]
            yield pd.DataFrame({"label": rows["label"], "places": [p for p, _ in found], "weights": [w for _, w in found]})

    rows = counted.mapInPandas(weigh, "label int, places array<int>, weights array<float>").toPandas()
    x = np.zeros((len(rows), len(place)), np.float32)
    for row, places, weights in zip(x, rows["places"], rows["weights"]):
        row[places] = weights
    return fit(place, x, rows["label"].tolist(), **options)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better); a column of that name is replaced.

    Null texts count as empty; texts without a known term get the average label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [votes([term_counts(t) for t in texts.iloc[at:at + 512]], shared.value)
                     for at in range(0, len(texts), 512)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("quality_score", score(F.col(text)))


def quality_of_documents(spark: SparkSession, folder: str, max_labelled: int = 3000,
                         threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learnt from at most ``max_labelled`` labelled ones.

    A fifth of the documents (``held_out``) is never learnt from, so accuracy
    can be measured on it.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", max_labelled))
    score = F.col("quality_score")
    return score_quality(docs, model).select("doc_id", (~learnable("doc_id")).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))

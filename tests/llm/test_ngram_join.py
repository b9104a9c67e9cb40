"""The join on n-grams: keys of linked sets, and groups against brute force."""
from itertools import combinations

import numpy as np
import pytest

from conftest import data_folder
from fleetlake.llm import clusters, ngram_join
from odd_documents import no_docs, odd_docs


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_linked_sets_share_a_key(percent):
    """Random sets that differ as much as a link allows, of all sizes."""
    r = np.random.default_rng(percent)
    for trial in range(3_000):
        a = int(np.exp(r.uniform(0, 8))) + 1
        b = int(r.integers(-(-percent * a // 100), a + 1))
        common = -(-percent * (a + b) // (100 + percent))  # the smallest intersection of a link
        if common > b or a + b - 2 * common == 0:
            continue
        all_elements = r.integers(0, 2 ** 63, a + b - common, dtype=np.uint64)
        x, y = np.sort(all_elements[:a]), np.sort(all_elements[a - common:])
        assert 100 * common >= percent * len(all_elements) and len(y) == b
        assert len(np.intersect1d(ngram_join.keys(x, percent), ngram_join.keys(y, percent))), (a, b)


def brute_force(docs, width, percent):
    """Smallest id reachable, by comparing all pairs."""
    sets = {}
    for i, text in docs:
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        for blank in "\t\n\v\f\r":
            words = words.replace(blank, " ")
        words = [w for w in words.split(" ") if w]
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(i for i in sets if sets[i]), 2):
        x, y = sets[a], sets[b]
        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and group[a] != group[b]:
            if 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


@pytest.mark.parametrize("block", [1500, 5])
def test_documents_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(clusters, "BLOCK_TEXTS", block)  # small blocks take the way of huge clusters
    folder = data_folder("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, ngram_join.alike_documents(spark, folder).collect())) == brute_force(docs, 4, 85)


def test_odd_texts(spark, odd_docs, no_docs):
    got = {r.doc_id: r for r in ngram_join.join_alike(odd_docs).collect()}
    assert [got[i].component_id for i in range(8)] == [0, 1, 2, 3, 4, 5, 5, 7]
    assert [got[i].n_shingles for i in (0, 1, 2, 3, 7)] == [0, 0, 0, 1, 1]
    assert ngram_join.join_alike(no_docs).count() == 0

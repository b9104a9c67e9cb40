"""Exact and near duplicates against brute force."""
import random
from itertools import combinations

import pytest

from compare import diff, duck
from conftest import data_folder
from fleetlake.llm import clusters, exact_dedup, near_dedup
from fleetlake.llm.superminhash import shingles, signatures, word_hashes
from fleetlake.llm.words import WordMemo
from odd_documents import no_docs, odd_docs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_duplicates_match_sql(spark, folder):
    path = data_folder(folder)
    con = duck(path)
    con.execute(f"create or replace view documents as select * from '{path}/documents.parquet'")
    assert diff(exact_dedup.duplicates_of_documents(spark, path), con, exact_dedup.DUPLICATES_OF_DOCUMENTS_SQL) is None


def test_odd_texts(odd_docs, no_docs):
    got = {r.doc_id: r for r in exact_dedup.mark_duplicates(odd_docs).collect()}
    assert len(got) == 8 and got[0].keep_id == got[1].keep_id == got[2].keep_id == 2
    assert got[6].keep_id == 5 and got[5].group_size == 2
    near = {r.doc_id: r for r in near_dedup.mark_near_duplicates(odd_docs).collect()}
    assert [near[i].component_id for i in range(8)] == [0, 1, 2, 3, 4, 5, 5, 7]
    assert near[0].n_shingles == 0 and near[7].n_shingles == 1
    assert exact_dedup.mark_duplicates(no_docs).count() == near_dedup.mark_near_duplicates(no_docs).count() == 0


def edited_texts():
    """Made-up texts and chains of edits of them, in an order that mixes them."""
    r, texts = random.Random(5), []
    for _ in range(12):
        words = [f"w{r.randint(0, 9999)}" for _ in range(120)]
        for _ in range(8):
            texts.append(" ".join(words))
            for _ in range(r.choice([0, 1, 2, 6])):
                words[r.randrange(len(words))] = f"w{r.randint(0, 9999)}"
    r.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [1500, 3])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(clusters, "BLOCK_TEXTS", block)  # small blocks take the way of huge clusters
    texts = edited_texts()
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.mark_near_duplicates(docs, 3, 85).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_signatures_estimate_similarity():
    memo = WordMemo(word_hashes)
    a, b = (shingles(" ".join(map(str, range(s, s + 3000))), 3, memo) for s in (0, 1000))
    x, y = signatures([a, b], 256)
    assert abs((x == y).mean() - 0.5) < 0.12

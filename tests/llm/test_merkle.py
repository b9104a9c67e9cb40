"""The Merkle manifest against a plain recursive reading of its definition."""
import zlib
from hashlib import sha256

import pytest

from conftest import data_folder
from fleetlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, place int, path string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """Root, and per leaf its path as (before, after) pairs."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, groups = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in members[at + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(h(*run))
            groups.append(sum(members[at:at + 16], []))
        nodes, members = above, groups
    return nodes[0], paths


def expected(rows):
    rows = [tuple(r)[:5] for r in rows]
    sources = sorted({r[1] for r in rows}, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = []
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((mine, *tree([leaf(r) for r in mine])))
    if not trees:
        return []
    root, tops = tree([t[1] for t in trees])
    out = []
    for (mine, subroot, paths), top in zip(trees, tops):
        for row, path in zip(mine, paths):
            digest = leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                digest = leaf((*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4])))
            for before, after in path + top:
                digest = h(before, digest, after)
            out.append((row[0], leaf(row), subroot, root, h(*[b + a for b, a in path + top]), digest, digest == root))
    return out


def check(docs, spark, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in merkle.audit_of_documents(spark, scratch).collect()]
    want = expected(docs.collect())
    assert sorted(got, key=repr) == sorted(want, key=repr)
    return got


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_documents(spark, scratch, sf):
    docs = spark.read.parquet(f"{data_folder(sf)}/documents.parquet")
    got = check(docs.select("doc_id", "source", "lang", "n_chars", "text"), spark, scratch)
    assert {r[6] for r in got} == {True, False}


def test_odd_rows_and_columns(spark, scratch):
    """Nulls, a null source, a lone leaf, runs of 1, 17 and 300 leaves, repeated rows, clashing names."""
    rows = [(i, "many", "en", i, "Ä Text" * (i % 3), "x", 1, "y") for i in range(300)]
    rows += [(1000 + i, "some", None, None, None if i % 2 else "", None, None, None) for i in range(17)]
    rows += [(2000, None, None, None, "A", "x", 1, "y"), (2001, "", "en", 1, "B", "x", 1, "y")]
    rows += [(None, "many", "en", 1, "C", "x", 1, "y")] + [(5, "same", "en", 1, "D", "x", 1, "y")] * 20
    check(spark.createDataFrame(rows, SCHEMA), spark, scratch)


def test_one_row_and_none(spark, scratch):
    one = spark.createDataFrame([(7, "s", "en", 1, "a", "x", 1, "y")], SCHEMA)
    row = check(one, spark, scratch + "/one")[0]
    assert row[1] == row[2] == row[3]
    assert check(one.limit(0), spark, scratch + "/none") == []

"""Token counts, packing, fingerprints, personal data and web archives."""
import base64
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from compare import diff, duck
from conftest import data_folder
from fleetlake.llm import fingerprints, packing, personal_data, token_counts, warc
from odd_documents import no_docs, odd_docs

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, RANKS = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("block", [1 << 20, 5_000])
def test_packing_holds_every_token_once(spark, odd_docs, block):
    docs = spark.read.parquet(f"{data_folder('odd')}/documents.parquet").select("doc_id", "text")
    rows = packing.pack(docs.union(odd_docs.selectExpr("doc_id + 5000", "text")), WORDS, block=block).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    texts = dict(docs.collect()) | {r.doc_id + 5000: r.text for r in odd_docs.collect()}
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, parts in pieces.items():
        want = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        assert [i for _, ids in sorted(parts) for i in ids] == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_costs_are_balanced():
    lengths = [int(x) for x in np.random.default_rng(1).integers(10, 2000, 300)]
    cost = {}
    for _, _, n, sequence, _ in packing.assign(lengths, 4096, 1 / 4096):
        cost[sequence] = cost.get(sequence, 0) + n + n * n / 4096
    full = [cost[s] for s in range(sum(lengths) // 4096)]
    assert max(full) < 1.5 * min(full)


def test_blocks_cost_the_same_where_long_texts_lie_together(spark):
    # Made-up texts: the first 2,000 are long, the rest short, with as many words in all.
    docs = spark.range(0, 34_000, 1, 4).selectExpr("id as doc_id", "repeat('the ', if(id < 2000, 127, 7)) as text").coalesce(1)
    rows = packing.pack(docs, WORDS, sequence=256, quadratic=1 / 256, block=1 << 14).select("sequence_id", "length").collect()
    size, cost = {}, {}
    for r in rows:
        block = r.sequence_id // 64
        size[block] = size.get(block, 0) + r.length
        cost[block] = cost.get(block, 0) + r.length + r.length ** 2 / 256
    means = [cost[b] / size[b] for b in size if size[b] == 64 * 256]
    assert len(means) > 10 and max(means) < 1.2 * min(means)


def test_token_spans_match_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoder = token_counts.SpanEncoder(RANKS)
    for text in ["Hello  world\n\n x", "日本語 é😀", "don't  ", "a\tb\r\n"]:
        assert encoder.spans(text).tolist() == [list(o) for o in tokenizer.encode(text).offsets]


def test_rules_for_tokens_across_borders():
    spans, ends = np.array([[0, 2], [2, 6], [6, 7]]), np.array([3, 7])
    assert {rule: token_counts.owners(spans, ends, rule).tolist() for rule in token_counts.RULES} == {
        "first": [0, 0, 1], "last": [0, 1, 1], "most": [0, 1, 1]}


def test_counts_add_up(odd_docs):
    rows = token_counts.count_by_section(odd_docs.withColumn("ends", token_counts.line_ends("text")), RANKS).toPandas()
    assert set(rows["doc_id"]) == {2, 3, 4, 5, 6, 7}
    sums = rows.groupby("doc_id").agg({"tokens": "sum", "doc_tokens": "first"})
    assert (sums["tokens"] == sums["doc_tokens"]).all()


def test_tokens_per_line_match_the_tokenizer(spark):
    """Every token of every document, by the line that its first character is in."""
    path = data_folder("odd")
    tokenizer, want = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), []
    for doc, text in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        counts = [0] * (text.count("\n") + 1) if text else []
        for start, _ in tokenizer.encode(text or "").offsets:
            counts[text.count("\n", 0, start)] += 1
        want += [(doc, line, n) for line, n in enumerate(counts)]
    got = token_counts.tokens_per_line(spark, path).select("doc_id", "section", "tokens").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_tokens_of_very_long_runs():
    encoder = token_counts.SpanEncoder(RANKS)
    for text in [" " * 1_000_000, "a" + " \n" * 500_000 + "b", "a" * 1_000_000]:
        assert encoder.spans(text)[-1][1] == len(text)
    for n in (9_999, 10_000, 10_001):  # runs are encoded by themselves from 10,000 blanks on
        for text in (f"a{' ' * n}b", f"a{' ' * n}", f"a{' ' * n}\n.", " " * n + "\t7"):
            assert encoder.ids(text) == encoder.encoding.encode_ordinary(text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edited_texts_match_sql(spark, folder):
    path = data_folder(folder)
    con = duck(path)
    con.execute(f"create or replace view documents as select * from '{path}/documents.parquet'")
    got = fingerprints.fingerprints_of_documents(spark, path).cache()
    assert diff(got.select("doc_id", "n_chars", "edited_sha256"), con, fingerprints.EDITED_DOCUMENTS_SQL) is None
    near, far = got.selectExpr("avg(near_edited)", "avg(near_next)").first()
    assert near > 0.5 > 0.1 > far


def test_agreement_is_generalised_jaccard(spark):
    # Made-up word counts: smaller ones sum to 30, larger ones to 60.
    a = " ".join(["a"] * 20 + ["b"] * 10 + ["c"] * 10)
    b = " ".join(["a"] * 20 + ["b"] * 20 + ["d"] * 10)
    docs = spark.createDataFrame([(i, t.replace("a", f"a{i // 2}").replace("b", f"b{i // 2}")) for i in range(400)
                                  for t in [a if i % 2 else b]], "doc_id long, text string")
    samples = {r.doc_id: r.samples for r in fingerprints.fingerprint(docs, ["doc_id"]).collect()}
    agree = np.mean([np.equal(samples[2 * i], samples[2 * i + 1]).mean() for i in range(200)])
    assert abs(agree - 30 / 60) < 0.05


def test_forms_of_a_text_are_sampled_together(spark):
    # Made-up word counts of two forms: words in both, equally often or not, and in one of them only.
    forms = {"old": {1: 1, 2: 3, 3: 2, 4: 1}, "new": {1: 1, 2: 1, 3: 2, 5: 4}}
    counts = spark.createDataFrame([(7, w, forms["old"].get(w, 0), forms["new"].get(w, 0)) for w in range(1, 6)],
                                   "doc_id long, word long, old long, new long")
    together = fingerprints.sampled(counts, ["doc_id"], ["old", "new"]).first()
    for form in forms:
        alone = counts.where(f"{form} > 0").select("doc_id", "word", form)
        assert together[form] == fingerprints.sampled(alone, ["doc_id"], [form]).first()[form]
    text = spark.createDataFrame([(1, "a made-up text, a text")], "doc_id long, text string")
    assert fingerprints.fingerprint(text, ["doc_id"]).first().samples[:6] == [16912, 33642, 45964, 9916, 41453, 65412]


def test_fingerprints_are_shuffled_only_to_meet_the_next(spark):
    docs = spark.createDataFrame([(i, f"made-up text {i}") for i in range(4)], "doc_id long, text string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = fingerprints.compare_with_edited(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("Exchange hashpartitioning") == 2


def test_likeness_tells_similar_texts_from_others(spark):
    # Made-up pairs of texts that share 80 of their 100 words.
    def words(pair, first):
        return " ".join(f"{pair}-{i}" for i in range(first, first + 90))

    pairs = 500
    docs = spark.createDataFrame([(2 * i + k, words(i, 10 * k)) for i in range(pairs) for k in (0, 1)],
                                 "doc_id long, text string")
    prints = fingerprints.fingerprint(docs, ["doc_id"])
    both = prints.where("doc_id % 2 = 0").selectExpr("doc_id + 1 as doc_id", "samples as a").join(prints, "doc_id")
    near = [r[0] for r in both.select(fingerprints.likeness(F.col("a"), F.col("samples"))).collect()]
    assert len(near) == pairs and abs(np.mean(near) - 0.8) < 0.01
    assert sum(x < 0.7 for x in near) < 0.02 * pairs


def test_personal_data():
    # Made-up personal data; the card and account numbers are public test numbers.
    text = "é a.b@c.de 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199, DE89 3704 0044 0532 0130 00"
    found = [(text[s:e], k) for s, e, k in personal_data.find(text)]
    assert found == [("a.b@c.de", "email"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card"),
                     ("+1 (555) 010-0199", "phone"), ("DE89 3704 0044 0532 0130 00", "iban")]
    assert personal_data.find("order 078-05-1120") == []
    assert personal_data.find("my ssn is 078-05-1120")[0][2] == "national_id"
    assert personal_data.redacted(text, personal_data.find(text)).startswith("é <email> 10.0.0.256 <ip>, <card>, 41")


def test_fixed_kinds_match_plain_patterns(spark):
    """Whole documents against the patterns of the fixed kinds as they are usually written."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(re.sub("[^0-9]", "", t)) <= 19 and checksum(t) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(re.sub("[^0-9]", "", t)) <= 15)}

    def checksum(number):
        ds = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
        return sum(ds[::2]) + sum(sum(divmod(2 * d, 10)) for d in ds[1::2])

    path, kinds = data_folder("sf0.01"), list(patterns)
    for doc, text in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        want = [(m.start(), kinds.index(k), m.end()) for k, (pattern, valid) in patterns.items()
                for m in re.finditer(pattern, text or "") if valid(m.group())]
        got = [(s, kinds.index(k), e) for s, e, k in personal_data.find(text) if k in patterns]
        assert got == sorted(want), doc


def test_personal_data_in_very_long_runs():
    for text in ["1" * 1_000_000, "a" * 1_000_000 + "@", "1." * 500_000 + "x", "+1" + " " * 1_000_000]:
        assert all(k == "ip" for _, _, k in personal_data.find(text))
    assert personal_data.find("a" * 1_000_000 + "@b.example") == [(0, 1_000_010, "email")]


def test_empty_tables(spark, no_docs, scratch):
    assert fingerprints.compare_with_edited(no_docs).count() == packing.pack(no_docs, WORDS).count() == 0
    assert token_counts.count_by_section(no_docs.withColumn("ends", token_counts.line_ends("text")), RANKS).count() == 0
    warc.write(spark.createDataFrame([], "record_id string, rank int, url string, payload string"), f"{scratch}/warc")
    assert warc.read(spark, f"{scratch}/warc").count() == 0


def test_personal_data_of_odd_texts(odd_docs, no_docs):
    assert personal_data.redact(odd_docs).select("text").collect() == odd_docs.select("text").collect()
    assert personal_data.find_personal_data(odd_docs).where("size(personal_data) = 0").count() == 8
    assert personal_data.find_personal_data(no_docs).count() == 0


@pytest.mark.parametrize("segment", [65_536, 700])
def test_archives_give_pages_back(spark, scratch, monkeypatch, segment):
    monkeypatch.setattr(warc, "SEGMENT", segment)
    payloads = [None, "", "é" * 900, "x\r\n\r\nWARC/1.1\r\n" * 200, "0\r\n\r\n", "é" * 900, "p"]
    pages = spark.createDataFrame([(f"urn:p:{i}", i, None if i == 1 else f"http://a/{i}\n", p) for i, p in enumerate(payloads)],
                                  "record_id string, rank int, url string, payload string")
    warc.write(pages, f"{scratch}/warc")
    got = {int(r.record_id[6:]): r for r in warc.read(spark, f"{scratch}/warc").collect()}
    assert len(got) == len(payloads)
    for i, p in enumerate(payloads):
        data = (p or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].type, got[i].refers_to) == {0: ("revisit", "urn:p:1"), 2: ("revisit", "urn:p:5")}.get(i, ("response", None))
        assert got[i].type == "revisit" or bytes(got[i].payload) == data

"""SentencePiece encoding: against the library's own path search, and as a round trip."""
import os
import random
import sys

import pytest

from conftest import data_folder
from fleetlake.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def field(number: int, kind: int, value: bytes) -> bytes:
    return bytes([number << 3 | kind]) + value


def sized(value: bytes) -> bytes:
    n, head = len(value), b""
    while n > 127:
        head, n = head + bytes([n & 127 | 128]), n >> 7
    return head + bytes([n]) + value


@pytest.fixture(scope="module")
def scored_model(tmp_path_factory):
    """The shared vocabulary as a model file with log-probabilities, which the library solves itself."""
    import struct

    v = pieces.Vocabulary(MODEL)
    out = b""
    for i in range(v.model.get_piece_size()):
        kind = 2 if v.model.is_unknown(i) else 3 if v.model.is_control(i) else 6 if v.model.is_byte(i) else 1
        text = v.model.id_to_piece(i)
        out += field(1, 2, sized(field(1, 2, sized(text.encode()))
                                 + field(2, 5, struct.pack("<f", v.score.get(text, 0.0))) + field(3, 0, bytes([kind]))))
    trainer = field(3, 0, b"\x01") + bytes([35 << 3 & 127 | 128, 35 >> 4, 1])  # path search, byte fallback
    normalizer = field(1, 2, sized(b"identity")) + field(3, 0, b"\x01") + field(4, 0, b"\x00") + field(5, 0, b"\x01")
    path = tmp_path_factory.mktemp("model") / "scored.model"
    path.write_bytes(out + field(2, 2, sized(trainer)) + field(3, 2, sized(normalizer)))
    return str(path)


TEXTS = ["Hello  world\n of the rings", " lead and trail ", "", None, "日本語 é ﬁ 😀 \t tab", "a" * 50, "\n\n", "1,234.5 x"]


def long_text(seed: int, n: int, blanks: bool) -> str:
    r = random.Random(seed)
    words = ["the", "station", "überall", "x", "in\n", "running", "é😀"]
    return (" " if blanks else "").join(r.choice(words) for _ in range(n))


@pytest.mark.parametrize("blanks", [True, False])
def test_chunks_give_the_best_path(spark, scored_model, blanks):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=scored_model)
    texts = TEXTS + [long_text(s, 60 + 9 * s, blanks) for s in range(6)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r.ids for r in pieces.encode(docs, scored_model, chunk=40).collect()}
    assert len(got) == len(texts)
    cost = lambda ids: sum(library.get_score(i) for i in ids)
    for i, t in enumerate(texts):
        want = library.encode(t or "")
        assert got[i] == want or (len(t) > 0 and abs(cost(got[i]) - cost(want)) < 1e-3 * len(t)), t


def test_new_words_are_solved_together():
    """The same paths as word by word, without a search through each character in Python."""
    v, r = pieces.Vocabulary(MODEL), random.Random(5)
    usual = sorted(p for p in v.score if p.isalpha() and len(p) < 6)
    words = sorted({"▁" * r.randrange(2) + "".join(r.choices(usual, k=r.randint(1, 5))) for _ in range(5_000)})
    words += ["x", "x" * 32, "x" * 33, "😀", "a\0", "-]^[", "\n", "▁"]
    calls = 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    v.memo.compute(["tables", "built"])
    sys.setprofile(count)
    try:
        got = v.memo.compute(words)
    finally:
        sys.setprofile(None)
    assert got == [v._solve(w)[1] for w in words]
    assert calls < 10 * len(words)


def test_round_trip(spark):
    texts = TEXTS + [long_text(1, 400, True)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(2, "")], "doc_id long, text string")
    back = pieces.decode(pieces.encode(docs, MODEL, chunk=100), MODEL).collect()
    assert sorted((r.doc_id, r.text) for r in back) == sorted((i, t or "") for i, t in [*enumerate(texts), (2, "")])


def test_documents_decode_to_their_texts(spark):
    path = data_folder("sf0.01")
    texts = spark.read.parquet(f"{path}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as sha256")
    got = pieces.encoded_documents(spark, path).select("doc_id", "decoded_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, texts.collect()))


def test_empty_table(spark):
    assert pieces.encode(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0

"""SentencePiece encoding and decoding, also of giant documents in parallel.

The best segmentation of a text under a vocabulary with scores is the best
path through its characters. Such paths combine in max-plus algebra: a chunk
of a text is a matrix whose entry (i, j) is the best score from the i-th
character of the chunk to the j-th one after its end, and the matrix of two
neighbouring chunks is their max-plus product. Giant documents are cut into
chunks; each chunk yields its matrix by itself, the small matrices of a
document are combined to find where the best path crosses each border, and
then each chunk is traced back by itself between its two crossings.

No piece of a usual vocabulary goes on past the blank that ends a word, so all
paths meet there. Within a chunk each word is therefore solved by itself, short
ones many at a time, and remembered.
"""
from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.words import WordMemo
from fleetlake.sources.tables import read_table
from fleetlake.storage import checkpointed

BLANK = "▁"
NONE = -np.inf
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"


class Vocabulary:
    """Pieces of a model file with their scores.

    A file made by pair merging holds merge ranks instead of log-probabilities;
    by Zipf's law, the piece of rank r then gets the score -log(r + 2).
    A character without a piece costs 10 more than the worst piece and is
    written as its bytes, or as the unknown piece where the file has no bytes.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = m.get_piece_size()
        text = [m.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (m.is_unknown(i) or m.is_control(i) or m.is_byte(i) or m.is_unused(i))]
        scores = {i: m.get_score(i) for i in plain}
        if all(s == int(s) for s in scores.values()):
            scores = {i: -float(np.log(2 - s)) for i, s in scores.items()}
        # Sums of such scores are exact, so paths that score the same do so in whatever order they are added up.
        scores = {i: round(s * 2 ** 20) / 2 ** 20 for i, s in scores.items()}
        self.score = {text[i]: s for i, s in scores.items()}
        self.number = {text[i]: i for i in plain}
        #: Scores of pieces, and None for what only begins one: a search ends where neither is found.
        self.known: dict[str, float | None] = {p[:k]: None for p in self.score for k in range(1, len(p))} | self.score
        self.longest = max(map(len, self.score), default=1)
        self.unknown = min(self.score.values(), default=0.0) - 10
        self.byte = {int(text[i][3:5], 16): i for i in range(size) if m.is_byte(i)}
        self.unknown_id = m.unk_id()
        self.word = self._meeting_points()
        self.solve = lru_cache(20_000)(self._solve)
        self.memo = WordMemo(self._ids, 400_000, 40_000_000)

    def _meeting_points(self) -> re.Pattern:
        """Pattern of text parts that no piece goes on past, the finest that the vocabulary allows."""
        pairs = {pair for p in self.score for pair in zip(p, p[1:])}
        letter = re.compile(f"[{LETTERS}]")
        if any(a != BLANK and b == BLANK for a, b in pairs):
            return re.compile(r".+", re.DOTALL)
        if any("\n" in a + b or a != BLANK and bool(letter.match(a)) != bool(letter.match(b)) for a, b in pairs):
            return re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        return re.compile(f"{BLANK}*[{LETTERS}]+|{BLANK}*[^{BLANK}\n{LETTERS}]+|{BLANK}+|\n")

    def _from(self, text: str, start: int) -> list[tuple[int, float]]:
        """Ends and scores of the pieces that begin at ``start``."""
        found = []
        for end in range(start + 1, len(text) + 1):
            score = self.known.get(text[start:end], False)
            if score is False:
                break
            if score is not None:
                found.append((end, score))
        if not found or found[0][0] > start + 1:
            found.append((start + 1, self.unknown))
        return found

    def _solve(self, word: str) -> tuple[float, bytes]:
        """Score and packed ids of the best path through ``word``."""
        known, size = self.known.get, len(word)
        best, back = [0.0] + [NONE] * size, [0] * (size + 1)
        for start in range(size):
            here = best[start]
            for end in range(start + 1, size + 1):  # as in _from, without its call for each character
                score = known(word[start:end], False)
                if score is False:
                    break
                if score is not None and here + score > best[end]:
                    best[end], back[end] = here + score, start
            if here + self.unknown > best[start + 1] and word[start] not in self.score:
                best[start + 1], back[start + 1] = here + self.unknown, start
        ids: list[int] = []
        end = len(word)
        while end:
            piece = word[back[end]:end]
            number = self.number.get(piece)
            if number is not None:
                ids.append(number)
            elif self.byte:
                ids += [self.byte[b] for b in reversed(piece.encode("utf-8", "replace"))]
            else:
                ids.append(self.unknown_id)
            end = back[end]
        ids.reverse()
        return best[-1], struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def short(self) -> ShortWords:
        return ShortWords(self.score, self.number)

    def _ids(self, words: list[str]) -> list[bytes]:
        """Packed ids of the best path through each word."""
        short = [w for w in words if self.short.fits(w)]
        found = dict(zip(short, self.short.ids(short)))
        return [found[w] if w in found else self._solve(w)[1] for w in words]

    def encode(self, normalized: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of normalised texts; new words of about 300,000 characters of text are solved together."""
        texts: list[list[str]] = []
        size = 0
        for text in normalized:
            texts.append(self.word.findall(text))
            size += len(text)
            if size > 300_000:
                yield from self._joined(texts)
                texts, size = [], 0
        yield from self._joined(texts)

    def _joined(self, texts: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given by their words."""
        ids = iter(self.memo.each(list(chain.from_iterable(texts))))
        return [b"".join(islice(ids, len(words))) for words in texts]

    def border(self, text: str, start: int, end: int) -> int:
        """Where a chunk may end: where paths meet next after ``start``, or at ``start`` if that isn't before ``end``.

        A word is then solved as a whole, as in a text that isn't cut.
        """
        if start >= len(text):
            return len(text)
        word = self.word.match(text, start, end)
        return word.end() if word and word.end() < end else min(start, len(text))

    def _reach(self, text: str, entries: int, size: int) -> np.ndarray:
        """Best scores to each position (rows) from each of the first ``entries`` characters,
        over pieces that begin before ``size``."""
        best = np.full((len(text) + self.longest + 1, entries), NONE)
        best[np.arange(entries), np.arange(entries)] = 0
        for start in range(size):
            if best[start].max() > NONE:
                for end, score in self._from(text, start):
                    np.maximum(best[end], best[start] + score, out=best[end])
        return best

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Max-plus matrix of a chunk of ``size`` characters, followed in ``text`` by a look ahead.

        Rows: the character of the chunk that the path enters at. Columns: how
        many characters past the end of the chunk it leaves.
        """
        n = self.longest
        meets = [m.end() for m in self.word.finditer(text, 0, size)][:-1]
        meets = [p for p in meets if p >= n]
        if not meets:
            return self._reach(text, n, size)[size:size + n].T.copy()
        first, last = meets[0], meets[-1]
        into = self._reach(text[:first], n, first)[first]
        middle = sum(self.solve(w)[0] for w in self.word.findall(text[first:last]))
        out = self._reach(text[last:], 1, size - last)[size - last:size - last + n, 0]
        return into[:, None] + middle + out[None, :]


class ShortWords:
    """Best paths through many short words at once, whose characters all have pieces.

    All words take the same step at the same time: from their i-th character,
    those that still begin a piece go on to the next one. The beginnings of
    pieces are numbered; the one that follows ``b`` by the character ``c`` is at
    ``slot[b] + code[c]`` of one table, where no two of them share a place.
    """

    LONGEST = 32

    def __init__(self, score: dict[str, float], number: dict[str, int]):
        alone = re.escape("".join(p for p in score if len(p) == 1))
        self.fits = re.compile(f"[{alone}]{{1,{self.LONGEST}}}" if alone else "(?!)").fullmatch
        code = {c: i for i, c in enumerate(sorted(set("".join(score))), 1)}
        self.code = np.zeros(max(map(ord, code), default=0) + 1, np.int32)
        self.code[list(map(ord, code))] = list(code.values())
        begins = {b: i for i, b in enumerate(dict.fromkeys(p[:k] for p in score for k in range(len(p) + 1)))}
        after: dict[int, list[tuple[int, int]]] = {}
        for b, i in begins.items():
            if b:
                after.setdefault(begins[b[:-1]], []).append((code[b[-1]], i))
        self.slot = np.zeros(len(begins), np.int32)
        places: dict[int, tuple[int, int]] = {}
        for b, following in sorted(after.items(), key=lambda item: len(item[1]), reverse=True):
            at = b * 40_503 % (4 * len(begins))  # spread out, so that most fit at once
            while any(at + c in places for c, _ in following):
                at += 7_919
            self.slot[b] = at
            places.update((at + c, (i, b)) for c, i in following)
        self.next = np.zeros(max(self.slot, default=0) + len(code) + 1, np.int32)
        self.before = np.full(len(self.next), -1, np.int32)
        self.next[list(places)] = [i for i, _ in places.values()]
        self.before[list(places)] = [b for _, b in places.values()]
        self.size = np.array([len(b) for b in begins], np.int32)
        self.score = np.array([score.get(b, NONE) for b in begins])
        self.number = np.array([number.get(b, 0) for b in begins], "<u4")

    def ids(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word."""
        return [ids for at in range(0, len(words), 10_000) for ids in self._solve(words[at:at + 10_000])]

    def _solve(self, words: list[str]) -> list[bytes]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        longest = int(sizes.max())
        code = self.code[np.array(words, f"<U{longest}").view("<u4").reshape(-1, longest).T]
        best = np.full((longest + 1, len(words)), NONE)
        best[0] = 0
        piece = np.zeros(best.shape, np.int32)
        for start in range(longest):
            word = np.flatnonzero(sizes > start)
            begun = np.zeros(len(word), np.int32)
            for end in range(start + 1, longest + 1):
                place = self.slot[begun] + code[end - 1][word]
                goes_on = self.before[place] == begun
                word, begun = word[goes_on], self.next[place[goes_on]]
                if not len(word):
                    break
                score = best[start][word] + self.score[begun]
                better = score > best[end][word]
                best[end][word[better]] = score[better]
                piece[end][word[better]] = begun[better]
        word, end, path = np.arange(len(words)), sizes, []
        while len(word):
            last = piece[end, word]
            path.append((word, last))
            end = end - self.size[last]
            word, end = word[end > 0], end[end > 0]
        word, last = (np.concatenate(part) for part in zip(*reversed(path)))
        packed = self.number[last[np.argsort(word, kind="stable")]].tobytes()
        ends = (4 * np.cumsum(np.bincount(word))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product of the last two dimensions."""
    return (a[..., :, :, None] + b[..., None, :, :]).max(axis=-2)


def crossings(matrices: np.ndarray) -> np.ndarray:
    """Characters past each border where the best path crosses it, the outer borders included.

    The products of all leading chunks come from log2(n) rounds of pairwise
    combination, as in a parallel prefix sum.
    """
    leading, step = matrices.copy(), 1
    while step < len(leading):
        leading[step:] = combine(leading[:-step], leading[step:])
        step *= 2
    at = np.zeros(len(matrices) + 1, np.int64)
    for k in range(len(matrices) - 1, 0, -1):
        at[k] = np.argmax(leading[k - 1][0] + matrices[k][:, at[k + 1]])
    return at


def encode(docs: DataFrame, model_file: str, chunk: int = 32_768) -> DataFrame:
    """``doc_id`` and ``ids`` (array of piece numbers) of every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no pieces. Repeated rows stay apart, other
    columns are ignored. Texts of two chunks or more are solved in parallel.
    """
    length = F.coalesce(F.length("text"), F.lit(0))
    docs = docs.select("doc_id", "text")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = Vocabulary(model_file)
        for rows in batches:
            for at in range(0, len(rows), 500):  # the pieces of few texts at a time are held
                part = rows.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [
                    np.frombuffer(ids, "<i4") for ids in v.encode(v.model.normalize(t or "") for t in part["text"])]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, row = Vocabulary(model_file), TaskContext.get().partitionId() << 33
        for rows in batches:
            for doc, raw in zip(rows["doc_id"], rows["text"]):
                text = v.model.normalize(raw)
                start, k = 0, 0
                while k == 0 or start < len(text):
                    end = v.border(text, start + chunk, start + 2 * chunk)
                    yield pd.DataFrame({"row": [row], "doc_id": [doc], "chunk": [k], "size": [end - start],
                                        "part": [text[start:end + v.longest - 1]]})
                    start, k = end, k + 1
                row += 1

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = Vocabulary(model_file)
        for rows in batches:
            yield pd.DataFrame({"row": rows["row"], "chunk": rows["chunk"], "matrix": [
                v.transfer(p, n).tobytes() for p, n in zip(rows["part"], rows["size"])]})

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        flat = np.stack([np.frombuffer(m) for m in rows["matrix"]])
        n = int(round(flat.shape[1] ** 0.5))
        at = crossings(flat.reshape(-1, n, n))
        return pd.DataFrame({"row": rows["row"], "chunk": rows["chunk"], "enter": at[:-1], "leave": at[1:]})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = Vocabulary(model_file)
        for rows in batches:
            yield pd.DataFrame({"row": rows["row"], "doc_id": rows["doc_id"], "chunk": rows["chunk"], "ids": [
                np.frombuffer(ids, "<i4") for ids in v.encode(
                    p[a:n + b] for p, n, a, b in zip(rows["part"], rows["size"], rows["enter"], rows["leave"]))]})

    chunks = checkpointed(docs.where(length >= 2 * chunk).mapInPandas(
        cut, "row long, doc_id long, chunk int, size int, part string").repartition("row", "chunk"))
    borders = (chunks.mapInPandas(matrices, "row long, chunk int, matrix binary")
               .groupBy("row").applyInPandas(scan, "row long, chunk int, enter int, leave int"))
    traced = (chunks.join(borders, ["row", "chunk"])
              .mapInPandas(trace, "row long, doc_id long, chunk int, ids array<int>")
              .groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
              .select("doc_id", F.flatten("parts.ids").alias("ids")))
    return docs.where(length < 2 * chunk).mapInPandas(whole, "doc_id long, ids array<int>").unionByName(traced)


def spellings(model) -> list[bytes]:
    """What each piece number of a loaded model stands for in a decoded text."""
    def spelling(i: int) -> bytes:
        if model.is_control(i):
            return b""
        text = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(text[3:5], 16)])
        return (" ⁇ " if model.is_unknown(i) else text.replace(BLANK, " ")).encode()

    return list(map(spelling, range(model.get_piece_size())))


def decoded(ids: Column, model_file: str) -> Column:
    """The text of an array of piece numbers; null or no ids give an empty text."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        spelling = spellings(model)
        # The blank that encoding puts before the first word goes again.
        lead = model.normalize("a").startswith(BLANK)
        for rows in batches:
            texts = [b"".join(map(spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")
                     if ids is not None else "" for ids in rows]
            yield pd.Series([t.removeprefix(" ") if lead else t for t in texts], dtype=object)

    return run(ids)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows of ``doc_id`` and ``ids``; null or no ids give an empty text."""
    return encoded.select("doc_id", decoded(F.col("ids"), model_file).alias("text"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece numbers of every document, and the SHA-256 of the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(read_table(spark, folder, "documents"), model).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids",
        F.sha2(decoded(F.col("ids"), model), 256).alias("decoded_sha256"))

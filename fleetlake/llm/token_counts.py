"""Token counts per section of a document, from one encoding of the whole text.

Encoding each section by itself would change the tokens at the borders. Here a
document is encoded once, every token keeps its span of characters, and the
sorted spans are joined to the sorted sections of the same document. Both
sides of this join sit in the document's own row, so nothing is shuffled.
"""
from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from fleetlake.sources.tables import read_table

#: How a text is cut before its parts are merged to tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks that are encoded by themselves: looking ahead from within a very long one takes too much memory.
LONG_BLANKS = regex.compile(r"[\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: Which section gets a token that crosses a border: that of its first character,
#: that of its last, or the one that holds more of its characters (ties: the first).
RULES = ("first", "last", "most")


class SpanEncoder:
    """Byte-level BPE from a rank file that tells where in the text each token lies."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("spans", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        size = max(ranks.values()) + 1
        #: Characters that begin in each token, and whether it begins inside a character.
        self.begun, self.inside = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for token, rank in ranks.items():
            self.begun[rank] = sum(b & 0xC0 != 0x80 for b in token)
            self.inside[rank] = token[0] & 0xC0 == 0x80

    def ids(self, text: str) -> list[int]:
        """Token ids of the whole text."""
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank goes with the word after it
            ids += self.encoding.encode_ordinary(text[at:run.start()]) + self.blanks.encode_ordinary(text[run.start():end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def spans(self, text: str) -> np.ndarray:
        """First character and end of every token, one row each."""
        ids = np.array(self.ids(text), np.int64)
        ends = np.cumsum(self.begun[ids])
        return np.stack([ends - self.begun[ids] - self.inside[ids], ends], axis=1)


def owners(spans: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Number of the section that each token is counted in; ``ends`` are the sections' sorted ends."""
    first = np.searchsorted(ends, spans[:, 0], "right")
    if rule == "first":
        return first
    last = np.searchsorted(ends, spans[:, 1] - 1, "right")
    if rule == "last":
        return last
    best = first.copy()
    for i in np.flatnonzero(first != last):
        cuts = np.concatenate(([spans[i, 0]], ends[first[i]:last[i]], [spans[i, 1]]))
        best[i] = first[i] + int(np.argmax(np.diff(cuts)))
    return best


def count_by_section(docs: DataFrame, rank_file: str, rule: str = "first") -> DataFrame:
    """Tokens of each section: ``doc_id``, ``section``, ``start``, ``end``, ``tokens``, ``doc_tokens``.

    ``docs`` has ``doc_id``, ``text`` and ``ends``, the ascending end of each
    section in code points; the last one is the length of the text, so every
    token lies in some section and the counts add up to ``doc_tokens``. A
    document with null or empty text, or without sections, gives no rows.
    Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = SpanEncoder(rank_file)
        for rows in batches:
            columns: list[list[np.ndarray]] = []
            for doc, text, ends in zip(rows["doc_id"], rows["text"], rows["ends"]):
                if not text or ends is None or not len(ends):
                    continue
                ends = np.asarray(ends, np.int64)
                if ends[-1] != len(text) or (np.diff(ends) < 0).any():
                    raise ValueError(f"the sections of document {doc} don't cover its text in order")
                spans = encoder.spans(text)
                counts = np.bincount(owners(spans, ends, rule), minlength=len(ends))
                n = len(ends)
                columns.append([np.full(n, doc), np.arange(n), np.append(0, ends[:-1]), ends, counts,
                                np.full(n, len(spans))])
            if columns:
                yield pd.DataFrame(dict(zip(("doc_id", "section", "start", "end", "tokens", "doc_tokens"),
                                            map(np.concatenate, zip(*columns)))))

    return docs.select("doc_id", "text", "ends").mapInPandas(
        run, "doc_id long, section int, start long, end long, tokens long, doc_tokens long")


@F.pandas_udf(ArrayType(LongType()))
def line_ends(texts: pd.Series) -> pd.Series:
    """Ends of each text's lines in code points, line breaks included; null for null and empty texts."""
    return texts.map(lambda t: np.cumsum([len(x) + 1 for x in t.split("\n")]).clip(max=len(t)) if t else None)


def tokens_per_line(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document; a token across a line break counts where it begins."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_by_section(docs.withColumn("ends", line_ends("text")), ranks)

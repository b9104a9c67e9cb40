"""Packing tokenized documents into training sequences of balanced cost.

A sequence's training cost has a part linear in its tokens and a part
quadratic in the length of each piece (attention within a document). Documents
are placed longest first, each into the cheapest sequence that still has room.

Packing works on blocks of about a million tokens inside each task. Texts are
first dealt out by a hash of their id, so that all blocks have a similar mix of
lengths and their sequences cost about the same. Every block offers exactly as much room as it has
tokens: sequences are filled to the brim and nothing is padded. What remains at
the end of a task goes into shorter sequences whose lengths are powers of two.
"""
from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.word_tokens import word_encoder
from fleetlake.llm.words import blank_separated, slices
from fleetlake.sources.tables import read_table

#: ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers.
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def capacities(tokens: int, sequence: int) -> np.ndarray:
    """Room of the sequences that hold exactly ``tokens``: full ones, then powers of two."""
    rest = tokens % sequence
    return np.array([sequence] * (tokens // sequence)
                    + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], dtype=np.int64)


def assign(lengths: list[int], sequence: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill all sequences.

    A piece of n tokens costs ``n + quadratic * n * n``. Where no sequence can
    take a document whole, it is cut to fill the cheapest one with room.
    """
    room = capacities(sum(lengths), sequence)
    size, cost = room.copy(), np.zeros(len(room))
    out = []
    for doc in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, left = 0, lengths[doc]
        while left:
            fits = room >= min(left, sequence)
            if not fits.any():
                fits = room > 0
            best = int(np.argmin(np.where(fits, cost, np.inf)))
            n = min(left, int(room[best]))
            out.append((doc, start, n, best, int(size[best] - room[best])))
            room[best] -= n
            cost[best] += n + quadratic * n * n
            start, left = start + n, left - n
    return out


def pack(docs: DataFrame, tokenizer_file: str, sequence: int = 4096, end_id: int = 2,
         quadratic: float = 1 / 4096, block: int = 1 << 20) -> DataFrame:
    """The pieces of all documents (``doc_id``, ``text``) with their places in the sequences.

    Each document is encoded and closed by ``end_id``; null and empty texts are
    that id alone. ``tokenizer_file`` is a byte-level BPE that drops white space
    and marks word ends, as words are encoded one by one. Other columns of ``docs`` are ignored, and
    every row is packed, repeated ids included.
    """
    if sequence & (sequence - 1):
        raise ValueError("sequence must be a power of two")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 33
        held: list[tuple[int, int, bytes, int]] = []  # document, tokens before these, ids, all its tokens
        tokens = 0

        def emit(last: bool) -> pd.DataFrame:
            nonlocal held, next_id, tokens
            kept, over = held, 0 if last else tokens % sequence
            held, tokens = [], 0
            while over:  # goes into the next block, so that this one has full sequences only
                doc, start, ids, total = kept.pop()
                n = len(ids) // 4
                cut = max(0, n - over)
                held.append((doc, start + cut, ids[4 * cut:], total))
                tokens += n - cut
                over -= n - cut
                if cut:
                    kept.append((doc, start, ids[:4 * cut], total))
            placed = assign([len(ids) // 4 for _, _, ids, _ in kept], sequence, quadratic)
            rows = [(kept[d][0], kept[d][1] + s, n, kept[d][2][4 * s:4 * (s + n)], kept[d][3], next_id + q, o)
                    for d, s, n, q, o in placed]
            next_id += 1 + max((q for *_, q, _ in placed), default=-1)
            return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

        for rows in batches:
            for doc, text in zip(rows["doc_id"], rows["text"]):
                ids = b"".join(encoder.packed(blank_separated(s)) for s in slices(text or "")) + end
                held.append((doc, 0, ids, len(ids) // 4))
                tokens += len(ids) // 4
                if tokens >= block:
                    yield emit(last=False)
        if held:
            yield emit(last=True)

    mixed = docs.select("doc_id", "text").repartition("doc_id").sortWithinPartitions(F.xxhash64("doc_id"))
    return mixed.mapInPandas(run, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens, with a checksum of its ids."""
    return piece_checksums(read_table(spark, folder, "documents"), tokenizer_dir)


def piece_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` with the word tokenizer of ``tokenizer_dir``; ids are given as their CRC-32."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return (pack(docs, os.path.join(folder, "word_bpe_49k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))

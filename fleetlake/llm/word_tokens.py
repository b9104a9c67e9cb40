"""Fast exact encoding with tokenizers that drop white space and mark word ends."""
from __future__ import annotations

import json
import re
from itertools import accumulate

import numpy as np
import regex

from fleetlake.llm.words import WordMemo

#: Words of printable ASCII and Latin-1, whose lower case and normal form need no tables.
PLAIN = re.compile(r"[!-~\xa1-\xac\xae-\xff]+")
#: What is merged as one unit: word parts, single digits, runs of other signs.
UNIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = "</w>"


def byte_of_sign() -> dict[str, int]:
    """The byte that each printable sign stands for in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_encoder(tokenizer_file: str, limit: int = 800_000) -> WordMemo:
    """Packed token ids (little-endian, unsigned, 32 bits) of each blank-separated word.

    Plain words are merged by ``tiktoken``, several times faster with the same
    ids; a zero byte stands for the word end there. Others, and those that may
    hold a special token, go through the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    sign = byte_of_sign()
    ranks = {bytes(sign[c] for c in t.removesuffix(END)) + b"\0" * t.endswith(END): i
             for t, i in vocabulary.items()}
    ranks[b"\0"] = len(vocabulary) + 1_000  # never left over: each byte merges with a word end
    merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    closes = np.zeros(max(ranks.values()) + 1, bool)
    closes[[i for t, i in ranks.items() if t.endswith(b"\0")]] = True

    def plain_ids(words: list[str]) -> list[bytes]:
        units = [UNIT.findall(w.lower()) for w in words]
        ids = np.array(merge.encode_ordinary("".join(f"{u}\0" for us in units for u in us)), "<u4")
        unit_ends = np.flatnonzero(closes[ids]) + 1
        ends = (4 * unit_ends[np.fromiter(accumulate(map(len, units)), np.int64) - 1]).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def encode(words: list[str]) -> list[bytes]:
        plain = [w for w in words if PLAIN.fullmatch(w) and "<|" not in w]
        found = dict(zip(plain, plain_ids(plain))) if plain else {}
        others = [w for w in words if w not in found]
        found |= {w: np.array(e.ids, "<u4").tobytes() for w, e in
                  zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False))}
        return [found[w] for w in words]

    return WordMemo(encode, limit)

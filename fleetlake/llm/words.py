"""Word-level helpers shared by the text operators."""
from __future__ import annotations

import re
from collections.abc import Callable, Iterator

NOT_BLANK = re.compile(r"[^ \t\n\r]+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")  # str.split takes them for white space, tokenizers don't


def blank_separated(text: str) -> list[str]:
    """Words of a text as tokenizers see them."""
    return NOT_BLANK.findall(text) if SEPARATORS.search(text) else text.split()


class WordMemo:
    """Packed results per distinct word, computed once and joined per text.

    ``compute`` maps a list of words to one ``bytes`` each (packed numbers, so
    that the results of a text are one join away). At most ``limit`` words of
    about ``limit_bytes`` in memory, plus those of the text in hand, are
    remembered; then the memo starts anew.
    """

    #: About what Python needs for a word and its result besides their own bytes.
    OVERHEAD = 180

    def __init__(self, compute: Callable[[list[str]], list[bytes]], limit: int = 400_000,
                 limit_bytes: int = 200_000_000):
        self.compute, self.limit, self.limit_bytes = compute, limit, limit_bytes
        self.known: dict[str, bytes] = {}
        self.bytes = 0

    def packed(self, words: list[str]) -> bytes:
        return b"".join(self.each(words))

    def each(self, words: list[str]) -> list[bytes]:
        results = list(map(self.known.get, words))
        if None in results:
            missing = list({w for w, r in zip(words, results) if r is None})
            new = self.compute(missing)
            size = self.OVERHEAD * len(new) + sum(map(len, missing)) + sum(map(len, new))
            if len(self.known) + len(new) > self.limit or self.bytes + size > self.limit_bytes:
                self.known.clear()
                self.bytes = 0
            self.known.update(zip(missing, new))
            self.bytes += size
            results = [self.known[w] if r is None else r for w, r in zip(words, results)]
        return results


def slices(text: str, size: int = 1_000_000) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only before a blank."""
    start = 0
    while len(text) - start > size:
        cut = re.compile(r"[ \t\n\r]").search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]

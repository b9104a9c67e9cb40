r"""Personal data in texts: patterns propose spans, checks and context decide.

Mail addresses, IPv4 addresses, card numbers (Luhn checksum) and international
phone numbers are found by fixed patterns. Further kinds are weaker on their
own and need a score of at least ``MIN_SCORE``: bank accounts are confirmed by
their mod-97 checksum, while national numbers and phone numbers without a
country code count only near a word that speaks of them.
"""
from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table

#: In the order that spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")

# Patterns never start within a run that they have failed on, so any text takes time in proportion to its length.
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
NATIONAL_ID = re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20./-]?[0-9]{2,4}(?![0-9.-])")

MIN_SCORE = 0.6
#: How far before and after a span its context reaches, in characters.
NEAR = 40
#: Base score of each weaker kind, and words nearby that raise it by 0.4.
CONTEXT = {
    "iban": (0.6, re.compile(r"iban|account|konto|compte|cuenta", re.I)),
    "national_id": (0.3, re.compile(r"ssn|social security|national id|tax id", re.I)),
    "local_phone": (0.2, re.compile(r"phone|mobile|call|fax|tel\b|telefon|téléphone|teléfono", re.I)),
}


def digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(number: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    total = 0
    for i, c in enumerate(reversed(number)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN (15 to 34 letters and digits) passes its checksum."""
    account = account.replace(" ", "")
    moved = account[4:] + account[:4]
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def mail_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Mail addresses from left to right: around each @, the longest name that no earlier address holds."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield start, end, "email"
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans of the four fixed kinds; matches that fail their check are dropped."""
    yield from mail_spans(text)
    for m in IP.finditer(text):
        # Long runs of digits are over 255 whatever they hold, but for leading zeros.
        if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m.group().split(".")):
            yield m.start(), m.end(), "ip"
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            number = digits(m.group())
            if 14 <= len(number) <= 19 and luhn(number):
                yield m.start(), m.end(), "card"
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(digits(m.group())) <= 15:
                yield m.start(), m.end(), "phone"


def scored_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans of the weaker kinds whose check and context make them likely enough."""
    for kind, pattern in (("iban", IBAN), ("national_id", NATIONAL_ID), ("local_phone", LOCAL_PHONE)):
        base, words = CONTEXT[kind]
        for m in pattern.finditer(text):
            if kind == "iban" and not mod97(m.group()):
                continue
            near = text[max(0, m.start() - NEAR):m.start()] + " " + text[m.end():m.end() + NEAR]
            if base + 0.4 * bool(words.search(near)) >= MIN_SCORE:
                yield m.start(), m.end(), kind


DIGIT = re.compile(r"[0-9]")


def find(text: str | None) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) in code points, by start, then kind.

    A weaker span that overlaps one of a fixed kind is dropped.
    """
    if not text:
        return []
    if not DIGIT.search(text):  # only addresses do without digits
        return list(mail_spans(text))
    spans, scored = list(base_spans(text)), list(scored_spans(text))
    if spans and scored:
        taken = bytearray(len(text))
        for start, end, _ in spans:
            taken[start:end] = b"\1" * (end - start)
        scored = [s for s in scored if not any(taken[s[0]:s[1]])]
    spans += scored
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


SPANS = "array<struct<start:int,end:int,kind:string>>"


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``, the spans found in each text; null and empty texts have none.

    A column of that name is replaced.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"start": s, "end": e, "kind": k} for s, e, k in find(t)])

    return docs.withColumn("personal_data", spans(F.col(text)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind; null stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, find(t)) if t else t)

    return docs.withColumn(text, clean(F.col(text)))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: spans found, counts of the four fixed kinds, and a digest of their places."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter(spans, lambda s: s.kind.isin(*KINDS[:4]))
    # Asks for the spans once: expressions over a Python column would run it again.
    return found.select("doc_id", "personal_data").select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(spans).alias("spans"))

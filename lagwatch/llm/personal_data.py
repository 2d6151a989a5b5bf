"""Personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the usual forms.  A character tagger (bidirectional LSTM
with CRF transitions), trained from labelled spans, adds forms that no pattern
lists, such as phone numbers without a country code.  It reads every stretch
that has a digit or an at sign, since no kind of personal data here lacks both,
in overlapping windows; where windows disagree on a character, the one that
sees most context around it decides, and spans are cut from the labels of the
whole text.

Positions are counted in code points, end exclusive.  Defined cases: a null
text counts as empty and has no spans; equal texts get equal spans; other
columns are ignored when spans are listed and kept as they are by redaction.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwatch.llm.common import drawn
from lagwatch.llm.span_tagger import PAD, SpanTagger, symbol, symbols_of

#: Kinds in the order in which spans with the same start are listed; label 0 of the tagger is plain text.
KINDS = ("email", "ip", "card", "phone")
WINDOW = 48
STRIDE = 24
CONTEXT = 12
#: Characters after which a group of texts goes to the tagger, and windows that it reads together; they bound its memory.
AT_ONCE = 1 << 19
WINDOWS_AT_ONCE = 1024

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_STRETCH = re.compile(r"[0-9@]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) found by the patterns, sorted."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = re.sub(r"[\x20-]", "", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGITS.findall(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that cover every digit and at sign with context."""
    starts, covered = [], -1
    for m in _STRETCH.finditer(text):
        if m.start() + CONTEXT < covered:
            continue
        start = max(0, m.start() - CONTEXT) if m.start() >= covered else covered - WINDOW + STRIDE
        starts.append(start)
        covered = start + WINDOW
    return starts


def tagged_spans(texts: list[str], tagger: SpanTagger) -> Iterator[list[tuple[int, int, int]]]:
    """Spans (start, kind, end) that the tagger sees in each text, whatever the patterns say."""
    group: list[tuple[str, list[int]]] = []
    size = 0
    for text in texts:
        group.append((text, windows(text)))
        size += len(text)
        if size >= AT_ONCE:
            yield from _spans_of_group(group, tagger)
            group, size = [], 0
    yield from _spans_of_group(group, tagger)


def _spans_of_group(group: list[tuple[str, list[int]]], tagger: SpanTagger) -> list[list[tuple[int, int, int]]]:
    """Spans of several texts with their windows, laid out one after the other with padding between them."""
    spans: list[list[tuple[int, int, int]]] = [[] for _ in group]
    rows = [row for row, (_, starts) in enumerate(group) if starts]
    if not rows:
        return spans
    padding = np.full(WINDOW, PAD, dtype=np.uint8)
    symbols = np.concatenate([part for row in rows for part in (symbols_of(group[row][0]), padding)])
    lengths = np.array([len(group[row][0]) for row in rows])
    offsets = np.cumsum(lengths + WINDOW) - lengths - WINDOW
    text_of = np.repeat(np.arange(len(rows)), [len(group[row][1]) for row in rows])
    starts = np.concatenate([group[row][1] for row in rows]).astype(np.int64)

    inside, labels = np.arange(WINDOW), len(KINDS) + 1
    best = np.zeros(len(symbols), dtype=np.int16)  # context around a character and its label, in one number
    for first in range(0, len(starts), WINDOWS_AT_ONCE):
        part = slice(first, first + WINDOWS_AT_ONCE)
        start, text = starts[part, None], text_of[part, None]
        places = offsets[text] + start + inside
        # A window's edge lacks context only where the text goes on beyond it.
        before = np.where(start > 0, inside, WINDOW)
        after = np.where(start + WINDOW < lengths[text], WINDOW - 1 - inside, WINDOW)
        np.maximum.at(best, places, labels * (np.minimum(before, after) + 1) + tagger.decode(symbols[places]))
    found = np.where(symbols == PAD, 0, best % labels)
    bounds = np.append(np.flatnonzero(np.diff(found, prepend=-1)), len(found))
    for at in np.flatnonzero(found[bounds[:-1]]):
        start, end = int(bounds[at]), int(bounds[at + 1])
        text = int(np.searchsorted(offsets, start, side="right")) - 1
        spans[rows[text]].append((start - int(offsets[text]), int(found[start]) - 1, end - int(offsets[text])))
    return spans


def _plausible(text: str, start: int, kind: int, end: int) -> bool:
    """Whether a tagged span stands alone and has what its kind cannot do without."""
    value = text[start:end]
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    digits = "".join(_DIGITS.findall(value))
    if kind == 0:
        return 0 < value.find("@") < value.rfind(".")
    if kind == 1:
        return bool(_IP.fullmatch(value)) and all(len(p) <= 3 and int(p) <= 255 for p in value.split("."))
    if kind == 2:
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15 and not any(c.isalpha() for c in value)


def find_spans(texts: list[str | None], tagger: SpanTagger) -> list[tuple[list, list]]:
    """For each text the spans of the patterns, and those the tagger adds without touching them."""
    whole = [t or "" for t in texts]
    result = []
    for text, tagged in zip(whole, tagged_spans(whole, tagger), strict=True):
        known = known_forms(text)
        starts, reach = [k[0] for k in known], list(accumulate((k[2] for k in known), max, initial=0))
        added = []
        for start, kind, end in tagged:
            while end > start and text[end - 1] in " \n.,-":
                end -= 1
            while end > start and text[start] in " \n.,-":
                start += 1
            # Of the known spans that start before this one ends, none may reach into it.
            if end > start and reach[bisect_left(starts, end)] <= start and _plausible(text, start, kind, end):
                added.append((start, kind, end))
        result.append((known, added))
    return result


def _invented(kind: int, rng: random.Random) -> str:
    """An invented value to learn a kind from; kind -1 gives strings that are not personal data."""
    digits = lambda n: "".join(rng.choices(string.digits, k=n))
    word = lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    if kind == 0:
        name = rng.choice(["", ".", "_", "-"]).join([word(), rng.choice([word(), digits(2)])])
        return f"{name}@{word()}{rng.choice(['', digits(1), '.' + word()])}.{rng.choice(['com', 'org', 'net', 'de', 'fr'])}"
    if kind == 1:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        gap = rng.choice(["", "", " ", "-"])
        return gap.join([digits(4), digits(4), digits(4), digits(rng.randint(2, 4))])
    if kind == 3:
        body = rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(3)} {digits(7)}"])
        return rng.choice(["", "", f"+{rng.randint(1, 99)} "]) + body
    return rng.choice(
        [
            digits(rng.randint(1, 6)), f"{digits(1)}.{digits(1)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}", f"1{digits(1)}:{digits(2)}",
            "@" + word(), f'"{rng.randbytes(20).hex()}"', rng.randbytes(16).hex(), word() + digits(2), f"{digits(2)},{digits(3)}", f"{digits(9)}/{digits(7)}",
        ]
    )


def labelled_windows(contexts: list[str], count: int = 6000, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Training windows: invented values with their labels, set into pieces of real text."""
    rng = random.Random(seed)
    plain = [re.sub(r"[0-9@]", "", c) for c in contexts if c] or [""]
    symbols, labels = np.full((count, WINDOW), PAD), np.zeros((count, WINDOW), dtype=np.int64)
    for i in range(count):
        text, marks = "", []
        while len(text) < 2 * WINDOW:
            source = rng.choice(plain)
            place = rng.randrange(len(source) + 1)
            words = source[place : place + rng.randint(3, WINDOW)] + rng.choice([" ", " ", "\n", ": ", " ("])
            kind = rng.randrange(-2, len(KINDS))
            value = _invented(max(kind, -1), rng)
            text += words + value + rng.choice([" ", " ", ". ", ", ", "\n"])
            marks += [0] * len(words) + [max(kind, -1) + 1] * len(value)
            marks += [0] * (len(text) - len(marks))
        cut = rng.randrange(len(text) - WINDOW)
        symbols[i] = [symbol(c) for c in text[cut : cut + WINDOW]]
        labels[i] = marks[cut : cut + WINDOW]
    return symbols, labels


def train_tagger(docs: DataFrame, context_rows: int = 300) -> SpanTagger:
    """Train from invented values set into the text of at most ``context_rows`` documents of ordinary length."""
    # Twice as many are drawn as are needed, so that no task brings more than its share to the driver.
    some = docs.filter(drawn(2 * context_rows / max(docs.count(), 1), "doc_id"))
    usual = some.filter(F.length("text") <= 20_000).select("text", F.xxhash64("doc_id").alias("place"))
    rows = usual.orderBy("place", "text").limit(context_rows).collect()
    tagger = SpanTagger.fresh(len(KINDS) + 1)
    tagger.train(*labelled_windows([r["text"] for r in rows]))
    return tagger


SPAN = "array<struct<start:int,kind:int,end:int>>"


def span_columns(docs: DataFrame, tagger: SpanTagger) -> Column:
    """Struct column (known, added) with the spans of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(f"known {SPAN}, added {SPAN}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        as_rows = lambda spans: [{"start": s, "kind": k, "end": e} for s, k, e in spans]
        for texts in batches:
            found = find_spans(list(texts), shared.value)
            yield pd.DataFrame({"known": [as_rows(k) for k, _ in found], "added": [as_rows(a) for _, a in found]})

    return find(F.col("text"))


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Per document (doc_id) the spans of the patterns (``known``) and of the tagger (``added``)."""
    tagger = tagger or train_tagger(docs)
    return docs.select("doc_id", span_columns(docs, tagger).alias("found")).select("doc_id", "found.*")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def _redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_personal_data(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """The documents with every span in ``text`` replaced by its kind in brackets; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(docs))

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = find_spans(list(texts), shared.value)
            yield pd.Series([None if t is None else _redact(t, k + a) for t, (k, a) in zip(texts, found, strict=True)], dtype=object)

    return docs.withColumn("text", redact("text"))

"""Quality rules: plain counts of a document plus its distance from written language.

The corpus itself gives the references: for each language the shares of
character classes and of its most common words, over all documents labelled
with it.  A document's own shares are held against every reference with the
Jensen-Shannon distance (0 to 1); a document that is far from all of them is
markup, keyboard noise or a list rather than prose.  Short texts have noisy
shares, so the word histogram counts only from ``MIN_COMPARED_WORDS`` words on.

Defined cases: a null or empty text has all counts 0 and fails; a corpus
without labelled text has no references, and then only the counts decide;
equal texts get equal verdicts; other columns of the input are ignored.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEPARATORS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words fall into this many hash buckets; the buckets of a language's common words stand out from the rest.
BUCKETS = 1 << 14
COMMON_WORDS = 100
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_COMPARED_WORDS = 100
#: Jensen-Shannon distance from the nearest reference up to which a text counts as written language.
MAX_CLASS_DISTANCE = 0.35
MAX_WORD_DISTANCE = 0.52

CLASSES = ("lower", "upper", "digit", "space", "sentence mark", "symbol", "beyond ASCII")


def _class_of(byte: int) -> int:
    """Index in CLASSES; the later bytes of a character beyond ASCII count as nothing."""
    char = chr(byte)
    if byte >= 0x80:
        return 6 if byte >= 0xC0 else 7
    if char.isalpha():
        return 0 if char.islower() else 1
    if char.isdigit():
        return 2
    if char in SEPARATORS:
        return 3
    return 4 if char in ".,;:!?'\"()-" else 5


_CLASS = np.array([_class_of(b) for b in range(256)])


def class_counts(data: bytes) -> np.ndarray:
    per_byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    return np.bincount(_CLASS, weights=per_byte, minlength=8)[: len(CLASSES)].astype(np.int64)


def _word_ids(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word's number, counted from the first word on, and the distinct words."""
    number: dict[bytes, int] = defaultdict(itertools.count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    return ids, list(number)


def _bucket_counts(ids: np.ndarray, distinct: list[bytes]) -> np.ndarray:
    bucket = np.fromiter(map(zlib.crc32, distinct), dtype=np.int64, count=len(distinct)) % BUCKETS
    return np.bincount(bucket, weights=np.bincount(ids, minlength=len(distinct)), minlength=BUCKETS)


def repeated_words(ids: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    if len(ids) < 4:
        return 0
    pairs = ids[:-1] * (ids.max() + 1) + ids[1:]
    pairs = np.unique(pairs, return_inverse=True)[1] if ids.max() > 1_000_000 else pairs
    windows = pairs[:-1] * (ids.max() + 1) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    inside = np.zeros(len(ids), dtype=bool)
    for shift in range(3):
        inside[shift : shift + len(starts)] |= starts
    return int(inside.sum())


def base_counts(text: str, data: bytes, ids: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a whole text."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(ids),
        len(text) - sum(map(text.count, SEPARATORS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(ids),
    )


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of one histogram from each row of ``reference`` (shares)."""
    own = counts / max(counts.sum(), 1)
    middle = (own + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(own > 0, own * np.log2(own / middle), 0.0).sum(axis=-1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0.0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


@dataclass(frozen=True)
class References:
    """Shares per language; a few thousand numbers for each."""

    languages: list[str]
    classes: np.ndarray  #: languages x classes
    buckets: np.ndarray  #: buckets of common words, of all languages together
    words: np.ndarray  #: languages x (common buckets + the rest)

    def nearest(self, classes: np.ndarray, words: np.ndarray) -> tuple[str | None, float, float]:
        """Closest language, and the distances of characters and words from it."""
        if not self.languages:
            return None, 0.0, 0.0
        by_class = distance(classes, self.classes)
        common = words[self.buckets]
        by_word = distance(np.append(common, words.sum() - common.sum()), self.words)
        if words.sum() < MIN_COMPARED_WORDS:
            best = int(by_class.argmin())
            return self.languages[best], float(by_class[best]), 0.0
        best = int((by_class + by_word).argmin())
        return self.languages[best], float(by_class[best]), float(by_word[best])


def language_references(docs: DataFrame) -> References:
    """Reference shares of each language, summed over all labelled documents.

    Every task adds up its own documents first, so what is shuffled depends on
    the number of tasks and languages and not on the number of words.
    """

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + len(CLASSES), dtype=np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                data = text.encode()
                total = sums[lang]
                total[:BUCKETS] += _bucket_counts(*_word_ids(data.split())).astype(np.int64)
                total[BUCKETS:] += class_counts(data)
        for lang, total in sums.items():
            slots = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": slots, "n": total[slots]})

    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    totals = labelled.mapInPandas(profile, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    of_language = Window.partitionBy("lang", F.col("slot") >= BUCKETS)
    ranked = totals.select(
        "*",
        F.sum("n").over(of_language).alias("total"),
        F.row_number().over(of_language.orderBy(F.desc("n"), "slot")).alias("place"),
    )
    rows = ranked.filter(F.col("place") <= COMMON_WORDS).toPandas()
    languages = sorted(rows["lang"].unique())
    characters, words = rows[rows["slot"] >= BUCKETS], rows[rows["slot"] < BUCKETS]
    buckets = np.array(sorted(words["slot"].unique()), dtype=np.int64)
    classes = np.zeros((len(languages), len(CLASSES)))
    shares = np.zeros((len(languages), len(buckets) + 1))
    for i, lang in enumerate(languages):
        own = characters[characters["lang"] == lang]
        classes[i, own["slot"].to_numpy() - BUCKETS] = own["n"] / own["total"]
        own = words[words["lang"] == lang]
        shares[i, np.searchsorted(buckets, own["slot"].to_numpy())] = own["n"] / own["total"]
        shares[i, -1] = 1 - shares[i, :-1].sum()
    return References(languages, classes, buckets, shares)


RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, nearest_lang string, class_distance double, word_distance double, kept boolean"
)


def judge(text: str | None, references: References) -> tuple:
    """One document's counts and verdict, in the order of RESULT."""
    text = text or ""
    data = text.encode()
    ids, distinct = _word_ids(data.split())
    counts = base_counts(text, data, ids)
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
    lang, by_class, by_word = references.nearest(class_counts(data), _bucket_counts(ids, distinct))
    written = by_class <= MAX_CLASS_DISTANCE and by_word <= MAX_WORD_DISTANCE
    return (*counts, failed, lang, by_class, by_word, not failed and written)


def apply_rules(docs: DataFrame, references: References | None = None) -> DataFrame:
    """Per document (doc_id) its counts, distances and whether it is kept."""
    shared = docs.sparkSession.sparkContext.broadcast(references or language_references(docs))
    names = [part.split()[0] for part in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t, shared.value) for t in texts], columns=names)

    return docs.select("doc_id", rules("text").alias("found")).select("doc_id", "found.*")

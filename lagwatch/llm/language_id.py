"""Language identification with string kernels.

Two texts are as alike as the character n-grams they share: the blended
presence kernel counts the byte n-grams of one to three bytes found in both and
divides by the root of the two totals.  The model compares a text with a fixed
set of landmark texts only (Nyström approximation) and runs one kernel ridge
regression per language against the rest.  Scoring is two matrix products per
batch: presence x landmarks, then kernel values x weights.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
ties go to the language that sorts first; equal texts get equal results; other
columns of the input are ignored.  A labelled sample without any usable row
gives a model that answers ``und`` throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwatch.llm.common import drawn

UNDETERMINED = "und"

#: Presence slots per n-gram length: single bytes and pairs are exact, longer n-grams are hashed.
SLOTS = 1 << 16

_LETTER = regex.compile(r"\p{L}")
#: ASCII bytes that are not letters count as one blank, so digits, markup and spacing say nothing.
_BLANKED = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint32)


def ngram_presence(text: str) -> np.ndarray:
    """Which n-grams of one to three bytes the whole text has, as booleans over three ranges of slots."""
    one = _BLANKED[np.frombuffer(text.lower().encode(), dtype=np.uint8)]
    found = np.zeros(3 * SLOTS, dtype=bool)
    found[one] = True
    if len(one) > 1:
        two = (one[:-1] << 8) | one[1:]
        found[two + SLOTS] = True
        if len(one) > 2:
            three = ((two[:-1] << 8) | one[2:]) * np.uint32(2654435769)
            found[(three >> 16) + 2 * SLOTS] = True
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks and weights; a few megabytes whatever the corpus size."""

    languages: list[str]
    slots: np.ndarray  #: slots that any landmark has
    landmarks: np.ndarray  #: slots x landmarks, 0 or 1
    sizes: np.ndarray  #: n-grams of each landmark
    weights: np.ndarray  #: landmarks x languages
    bias: np.ndarray
    sharpness: float

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Kernel values of each text with each landmark."""
        shared = np.empty((len(texts), len(self.slots)), dtype=np.float32)
        size = np.empty(len(texts))
        for row, text in enumerate(texts):
            found = ngram_presence(text)
            size[row] = np.count_nonzero(found)
            shared[row] = found[self.slots]
        return (shared @ self.landmarks) / np.sqrt(np.outer(np.maximum(size, 1), self.sizes))

    def margins(self, texts: list[str]) -> np.ndarray:
        """Per text and language, near 1 for the text's own language and near 0 for the rest."""
        return self.kernel(texts) @ self.weights + self.bias

    def predict(self, texts: list[str | None], at_once: int = 256) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text."""
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)] if self.languages else []
        for start in range(0, len(known), at_once):
            rows = known[start : start + at_once]
            share = _shares(self.margins([texts[i] for i in rows]) * self.sharpness)
            for i, best, row in zip(rows, share.argmax(axis=1), share, strict=True):
                languages[i], scores[i] = self.languages[best], row[best]
        return languages, scores


def _shares(values: np.ndarray) -> np.ndarray:
    grown = np.exp(values - values.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str], landmarks: int = 96, ridge: float = 1e-2, seed: int = 7) -> LanguageModel:
    """Fit on labelled texts held in memory; a quarter of them only sets how sharp the scores are."""
    usable = [(t, lang) for t, lang in zip(texts, languages, strict=True) if t and lang and _LETTER.search(t)]
    names = sorted({lang for _, lang in usable})
    rng = np.random.default_rng(seed)
    usable = [usable[i] for i in rng.permutation(len(usable))]
    if not usable:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0)

    by_language = [[t for t, lang in usable if lang == name][: max(1, landmarks // len(names))] for name in names]
    marks = np.array([ngram_presence(t) for group in by_language for t in group])
    slots = np.flatnonzero(marks.any(axis=0))
    found = marks[:, slots].T.astype(np.float32)
    sizes = marks.sum(axis=1).astype(float)
    k = len(sizes)
    model = LanguageModel(names, slots, found, sizes, np.eye(k), np.zeros(k), 1.0)

    between = (found.T @ found) / np.sqrt(np.outer(sizes, sizes))
    values, vectors = np.linalg.eigh(between.astype(float))
    strong = values > 1e-6 * values.max()
    project = vectors[:, strong] / np.sqrt(values[strong])

    features = model.kernel([t for t, _ in usable]) @ project
    wanted = np.array([[lang == name for name in names] for _, lang in usable], dtype=float)
    held = np.arange(len(usable)) % 4 == 3 if len(usable) >= 40 else np.zeros(len(usable), dtype=bool)
    x, y = features[~held], wanted[~held]
    middle, target = x.mean(axis=0), y.mean(axis=0)
    gram = (x - middle).T @ (x - middle) + ridge * len(x) * np.eye(x.shape[1]) * 1e-2
    solved = np.linalg.solve(gram, (x - middle).T @ (y - target))
    bias = target - middle @ solved

    trial = held if held.any() else ~held
    raw = features[trial] @ solved + bias
    loss = {s: -np.log((_shares(raw * s) * wanted[trial]).sum(axis=1) + 1e-12).mean() for s in (1, 2, 4, 8, 16)}
    return LanguageModel(names, slots, found, sizes, project @ solved, bias, float(min(loss, key=loss.get)))


def labelled_sample(docs: DataFrame, rows_per_language: int) -> tuple[list[str], list[str]]:
    """Texts and languages of about ``rows_per_language`` labelled rows of each language.

    Rows are chosen by a hash of doc_id at a rate set from each language's
    count, so a common language brings no more rows than a rare one.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & drawn(rows_per_language / n, "doc_id"))
    rows = labelled.filter(chosen).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows_per_language * max(1, len(counts)))
    found = rows.collect()
    return [r["text"] for r in found], [r["lang"] for r in found]


def language_columns(docs: DataFrame, model: LanguageModel) -> Column:
    """Struct column (lang_pred, score) predicted from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = shared.value.predict(list(texts))
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    return identify(F.col("text"))


def identify_languages(docs: DataFrame, learn_from: DataFrame, rows_per_language: int = 400) -> DataFrame:
    """Per document its predicted language and score, learned from ``text`` and ``lang`` of ``learn_from``.

    ``rows_per_language`` bounds the labelled rows that reach the driver for the fit.
    """
    model = fit(*labelled_sample(learn_from, rows_per_language))
    return docs.select("doc_id", language_columns(docs, model).alias("found")).select("doc_id", "found.*")

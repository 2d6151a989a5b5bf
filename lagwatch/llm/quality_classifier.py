"""Quality classifier by co-training on two views of a document.

One classifier reads only the text (telling words, characters, repetition,
layout), the other only what is recorded about the page (source, language,
length).  Both start from the labelled documents.  In every further round each
of them labels the unlabelled documents it is sure about, and the other one
learns from these as well.  In the end both are calibrated against the labels
and combined.

All documents take part in every round.  A round needs only sums over products
of features, so each task sends small matrices, and counts by source and by
language, which each have a rate of good documents of their own.  Only the
choice of the telling words looks at a bounded sample of labelled documents.

Defined cases: null text counts as empty, null source, language and length are
values of their own; a document labelled more than once takes the mean label;
a source or language without a labelled document takes the rate of all;
without any label every document scores 0.5; ties and repeated rows score alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.llm.common import drawn, stored
from lagwatch.llm.quality_rules import CLASSES, _CLASS, _word_ids, base_counts

SURE = 0.95
PSEUDO_WEIGHT = 0.5
RIDGE = 1e-3
BINS = 200
VIEWS = ("text_view", "page_view")
#: Words whose presence the text view weighs: those that part good from bad documents most clearly.
TELLING_WORDS = 128
#: Labelled documents, at most, among which these words are chosen, and how many of them must have a word.
WORD_SAMPLE = 20_000
LEAST_DOCUMENTS = 5
LONGEST_WORD = 64
#: A source's or language's rate of good documents starts from the overall rate, counted as so many documents.
PRIOR_WEIGHT = 5.0


def telling_words(docs: DataFrame, known: DataFrame) -> list[bytes]:
    """Words (UTF-8, up to LONGEST_WORD bytes) whose documents differ most from the others in their label."""
    n, rate = known.agg(F.count("*"), F.avg("label")).first()
    if not n or rate in (0.0, 1.0):
        return []
    place = F.xxhash64("doc_id")
    sample = known.filter(drawn(2 * WORD_SAMPLE / n, "doc_id")).orderBy(place, "doc_id").limit(WORD_SAMPLE)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, good = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = {w for w in (text or "").encode().split() if len(w) <= LONGEST_WORD}
                seen.update(words)
                good.update(dict.fromkeys(words, label))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values()), "good": [float(good[w]) for w in seen]})

    read = docs.join(F.broadcast(sample), "doc_id").select("text", "label")  # bounded by WORD_SAMPLE
    words = read.mapInPandas(count, "word binary, n long, good double").groupBy("word").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    surprise = F.pow(F.col("good") - F.col("n") * rate, 2) / F.col("n")
    best = words.filter(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.desc(surprise), "word").limit(TELLING_WORDS)
    return [bytes(r["word"]) for r in best.collect()]


def text_view(text: str | None, telling: dict[bytes, int]) -> np.ndarray:
    """Telling words, character classes and their neighbourhoods, repetition and layout of a whole text."""
    text = text or ""
    data = text.encode()
    kinds = _CLASS[np.frombuffer(data, dtype=np.uint8)]
    kinds = kinds[kinds < len(CLASSES)]
    pairs = np.bincount(kinds[:-1] * len(CLASSES) + kinds[1:], minlength=len(CLASSES) ** 2) if len(kinds) else np.zeros(len(CLASSES) ** 2)
    ids, distinct = _word_ids(data.split())
    n, chars, symbols, lines, repeated = base_counts(text, data, ids)
    counts = [chars / max(n, 1) / 10, symbols / max(n, 1), repeated / max(n, 1), lines / (data.count(b"\n") + 1)]
    present = np.zeros(len(telling))
    present[[telling[w] for w in telling.keys() & distinct]] = 1.0
    return np.concatenate([[1.0], np.sqrt(pairs / max(len(kinds), 1)), counts, [len(distinct) / max(n, 1), np.log1p(n) / 10], present])


@dataclass
class View:
    """A linear classifier with its calibration to a chance between 0 and 1."""

    weights: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.slope * (features @ self.weights) + self.offset


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The text view, source, language, length and label, if any, of every document; under a thousand bytes each."""
    known = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).filter("label is not null")
    telling = {word: i for i, word in enumerate(telling_words(docs.select("doc_id", "text"), known))}

    @F.pandas_udf("array<float>")
    def view(texts: pd.Series) -> pd.Series:
        return pd.Series([text_view(t, telling) for t in texts])

    length = F.log1p(F.greatest("n_chars", F.lit(0)).cast("double")) / 10
    found = docs.select(
        "doc_id",
        view("text").alias("text_view"),
        F.xxhash64("source").alias("source"),
        F.xxhash64("lang").alias("lang"),
        F.when(F.col("n_chars").isNotNull(), length).alias("length"),
    )
    return stored(found.join(known, "doc_id", "left"), "quality-views")


def _targets(batch: pd.DataFrame, own: int, other: View | None) -> tuple[np.ndarray, np.ndarray]:
    """What one view learns from each document, with weights: its label, or what the other view is sure about."""
    label = batch["label"].to_numpy(dtype=float)
    target, weight = label.copy(), np.where(np.isnan(label), 0.0, 1.0)
    if other:
        chance = _chance(other.log_odds(np.stack(batch[VIEWS[1 - own]].to_numpy()).astype(float)))
        sure = np.isnan(label) & (np.abs(chance - 0.5) >= SURE - 0.5)
        target[sure], weight[sure] = chance[sure] > 0.5, PSEUDO_WEIGHT
    return target, weight


def _with_page_view(features: DataFrame, text: View | None, rate: float) -> DataFrame:
    """Add the page view: length, and the rate of good documents in the source and in the language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            target, weight = _targets(batch, 1, text)
            used = weight > 0
            for kind in ("source", "lang"):
                each = pd.DataFrame({"value": batch[kind][used], "n": weight[used], "good": (weight * target)[used]})
                yield each.groupby("value", as_index=False).sum().assign(kind=kind)

    counts = features.select("text_view", "source", "lang", "label").mapInPandas(count, "value long, n double, good double, kind string")
    share = (F.sum("good") + PRIOR_WEIGHT * rate) / (F.sum("n") + PRIOR_WEIGHT)
    rates = stored(counts.groupBy("kind", "value").agg(share.alias("rate")), "quality-rates")
    for kind in ("source", "lang"):
        own = rates.filter(F.col("kind") == kind).select(F.col("value").alias(kind), F.col("rate").alias(f"{kind}_rate"))
        features = features.join(own, kind, "left")
    known = F.col("length").isNotNull().cast("double")
    rated = [F.coalesce(f"{kind}_rate", F.lit(rate)) for kind in ("source", "lang")]
    view = F.array(F.lit(1.0), known, F.coalesce("length", F.lit(0.0)), *rated)
    return features.select("doc_id", "text_view", view.alias("page_view"), "label")


def _fitted(features: DataFrame, own: int, other: View | None) -> View:
    """Ridge regression of one view, from the sums of x x' and x y over all documents it learns from."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            target, weight = _targets(batch, own, other)
            used = weight > 0
            if used.any():
                x, w = np.stack(batch[VIEWS[own]][used].to_numpy()).astype(float), weight[used][:, None]
                total = total + np.column_stack([x.T @ (w * x), (w * x).T @ target[used]])
        if np.ndim(total):
            yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    # A view is a few hundred numbers long, and so is each line; lines of all tasks are added up by place.
    lines = features.select(*VIEWS[: 1 + bool(own or other)], "label").mapInPandas(add_up, "line int, sums array<double>")
    places = lines.select("line", F.posexplode("sums").alias("at", "value")).groupBy("line", "at").agg(F.sum("value").alias("value"))
    table = places.toPandas().pivot(index="line", columns="at", values="value").to_numpy()
    square, along = table[:, :-1], table[:, -1]
    return _calibrated(features, own, np.linalg.solve(square + RIDGE * np.trace(square) / len(square) * np.eye(len(square)), along))


def _calibrated(features: DataFrame, own: int, weights: np.ndarray) -> View:
    """Fit a view's log-odds to the labels, from counts by label and bin of the raw value."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = np.stack(batch[VIEWS[own]].to_numpy()).astype(float) @ weights
            place = np.clip((raw + 1) / 3 * BINS, 0, BINS - 1).astype(int)
            yield pd.DataFrame({"place": place, "label": batch["label"]})

    rows = features.filter("label is not null").select(VIEWS[own], "label").mapInPandas(count, "place int, label double")
    table = rows.groupBy("place").agg(F.count("*").alias("n"), F.sum("label").alias("good")).toPandas()
    x = np.column_stack([(table["place"] + 0.5) / BINS * 3 - 1, np.ones(len(table))])
    n, good, fit = table["n"].to_numpy(float), table["good"].to_numpy(float), np.zeros(2)
    for _ in range(50):  # Newton's method with a light pull towards 0
        p = _chance(x @ fit)
        slope = x.T @ (good - n * p) - 1e-2 * fit
        fit = fit + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope).clip(-5, 5)
    return View(weights, *map(float, fit))


def co_train(features: DataFrame, rounds: int = 3) -> tuple[DataFrame, View, View, float] | None:
    """The documents with both views, both classifiers, and the log-odds of a good document among the labelled ones.

    The first round learns from labels alone.
    """
    labelled = features.agg(F.count("label"), F.sum("label")).first()
    if not labelled[0]:
        return None
    prior = (labelled[1] + 1) / (labelled[0] + 2)
    text = page = None
    seen = _with_page_view(features, None, prior)
    for again in range(rounds):
        before = text
        text = _fitted(seen, 0, page)
        if again:
            seen = _with_page_view(features, before, prior)
        page = _fitted(seen, 1, before)
    return seen, text, page, float(np.log(prior / (1 - prior)))


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = 3) -> DataFrame:
    """Per document (doc_id) the chance that it is good: by text, by page, and combined as ``quality``."""
    features = _features(docs, labels)
    model = co_train(features, rounds)
    if model is None:
        half = F.lit(0.5)
        return features.select("doc_id", half.alias("by_text"), half.alias("by_page"), half.alias("quality"))
    seen, text, page, prior = model

    @F.pandas_udf("by_text double, by_page double, quality double")
    def score(texts: pd.Series, pages: pd.Series) -> pd.DataFrame:
        a = text.log_odds(np.stack(texts.to_numpy()).astype(float))
        b = page.log_odds(np.stack(pages.to_numpy()).astype(float))
        return pd.DataFrame({"by_text": _chance(a), "by_page": _chance(b), "quality": _chance(a + b - prior)})

    return seen.select("doc_id", score("text_view", "page_view").alias("s")).select("doc_id", "s.*")

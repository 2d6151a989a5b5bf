"""Removes passages that occur more than once in a corpus, exactly and to the byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
anywhere else, in the same document or another; documents are never read
across their ends.

Sorting every suffix of a corpus would shuffle many times its size, so the work
is cut at anchors first.  The anchor of a ``LENGTH``-byte window is the
``GRAM``-byte string in it with the smallest hash.  Equal windows have equal
anchors in the same place, and neighbouring windows mostly share theirs, so a
document becomes a short list of stretches, each with one anchor.  Stretches
are gathered by anchor:

* an anchor seen once has no repeated window;
* equal stretches repeat as a whole, and are merged before and after the shuffle;
* different stretches around one anchor repeat in part.  Their suffixes are
  sorted by hash comparison, and neighbours that agree for ``LENGTH`` bytes are
  verified byte by byte;
* an anchor in a passage that very many documents share would gather them all
  in one task.  Its windows are told apart by a 128-bit digest each instead,
  which spreads them over all tasks.

Defined cases: null texts count as empty and nothing is removed from them; a
row that repeats another one, id and text, is a copy like any other, and both
lose their repeated bytes; ids may be null or stand for several texts, since
rows are told apart by a number of their own; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.llm.common import stored, whole_runs
from lagwatch.llm.suffix_sort import BASE, INVERSE, HashedTexts, powers, repeated

LENGTH = 200
GRAM = 100
GRAMS = LENGTH - GRAM + 1  # in one window
#: Windows of one document that are worked on together; longer documents are read in such pieces.
PIECE = 1 << 19
#: Different stretches around one anchor, in a batch of documents and in all, beyond which it is crowded.
CROWD_IN_BATCH, CROWD = 64, 4096
_LOW = np.uint64((1 << 20) - 1)
_FORWARD, _BACK = powers(BASE, PIECE + LENGTH), powers(INVERSE, PIECE + LENGTH)


def _stretches_of_piece(data: bytes) -> tuple[np.ndarray, ...]:
    signs = np.frombuffer(data, dtype=np.uint8)
    sums = np.zeros(len(signs) + 1, dtype=np.uint64)
    np.cumsum((signs + np.uint64(1)) * _FORWARD[: len(signs)], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * _BACK[: len(signs) - GRAM + 1]
    grams ^= grams >> np.uint64(29)
    grams *= BASE
    grams ^= grams >> np.uint64(32)
    # Smallest hash of each window, the first one among equals: running minima from both ends of blocks.
    placed = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.append(placed, np.full(-len(placed) % GRAMS, ~np.uint64(0))).reshape(-1, GRAMS)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(signs) - LENGTH + 1
    anchor = (np.minimum(back[:count], ahead[GRAMS - 1 : GRAMS - 1 + count]) & _LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], count) - 1
    content = [xxhash.xxh3_64_intdigest(data[a : b + LENGTH]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return grams[anchor[first]], np.array(content, dtype=np.uint64), first, last, anchor[first] - first


def stretches(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, content hash, first and last window, and the anchor's distance from the first, of each stretch."""
    for start in range(0, len(data) - LENGTH + 1, PIECE):
        anchor, content, first, last, offset = _stretches_of_piece(data[start : start + PIECE + LENGTH - 1])
        yield anchor, content, first + start, last + start, offset


def _joined(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of one document that follow each other, as one range."""
    rows = rows.sort_values(["row", "first"])
    doc, first, last = (rows[c].to_numpy() for c in ("row", "first", "last"))
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (first[1:] > last[:-1] + 1)))
    return pd.DataFrame({"row": doc[new], "first": first[new], "last": np.maximum.reduceat(last, new)})


COPIED = "anchor long, row long, first long, last long, offset int, bytes binary, state int"
COPIED_COLUMNS = [column.split()[0] for column in COPIED.split(", ")]
STRETCH = "anchor long, content long, row long, first long, last long, offset int, state int"
#: States of a stretch: not compared yet, repeated as a whole, or to be compared in parts: by sorting, or window by
#: window if its anchor is crowded.  A batch sends one of its stretches as a sign to where a crowded anchor is gathered.
NEW, WHOLE, PARTS, WINDOWS, SIGN = range(5)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of documents.  Of equal ones in a batch, one goes on and all are reported at once."""
    for batch in batches:
        found = [(doc, *part) for doc, text in zip(batch["row"], batch["text"], strict=True) for part in stretches((text or "").encode())]
        if not found:
            continue
        docs, *columns = zip(*found, strict=True)
        anchor, content, first, last, offset = map(np.concatenate, columns)
        rows = pd.DataFrame({"anchor": anchor.view(np.int64), "content": content.view(np.int64)})
        rows["row"] = np.repeat(np.array(docs, dtype=np.int64), [len(c) for c in columns[0]])
        rows = rows.assign(first=first, last=last, offset=offset, state=NEW)
        several = rows.duplicated(["anchor", "content"], keep=False)
        one = rows[~rows.duplicated(["anchor", "content"])]
        crowded = one.groupby("anchor")["content"].transform("size") > CROWD_IN_BATCH
        yield one[~crowded]
        if crowded.any():
            one = one[crowded]
            yield one[~one.duplicated("anchor")].assign(state=SIGN)
            yield one.assign(anchor=one["row"], state=WINDOWS)
        if several.any():
            whole = _joined(rows[several])
            # No anchor is needed any more: the document's id spreads them over all tasks.
            yield whole.assign(anchor=whole["row"], content=0, offset=0, state=WHOLE)[list(rows.columns)]


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per anchor: stretches repeated as a whole, and one of each kind where several kinds meet."""
    for rows, _ in whole_runs(batches, "anchor"):
        settled = rows["state"].isin((WHOLE, WINDOWS))
        yield rows[settled]
        rows = rows[~settled]
        if not len(rows):
            continue
        anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        kind = np.flatnonzero(new_anchor | np.append(True, content[1:] != content[:-1]))
        times = np.diff(np.append(kind, len(rows)))
        whole = rows[np.repeat(times > 1, times)]
        if len(whole):
            yield whole.assign(state=WHOLE)
        of_anchor = (np.cumsum(new_anchor) - 1)[kind]
        kinds = np.bincount(of_anchor)[of_anchor]
        # What came as a sign is on its way already.
        signs = np.logical_or.reduceat(rows["state"].to_numpy() == SIGN, kind)
        crowded = (np.bincount(of_anchor, signs)[of_anchor] > 0) | (kinds > CROWD)
        going = (kinds > 1) & ~signs
        yield rows.iloc[kind[going]].assign(state=np.where(crowded[going], WINDOWS, PARTS))


def _compare_parts(batches: Iterator[pd.DataFrame], at_once: int = 400_000) -> Iterator[pd.DataFrame]:
    """Ranges of windows that occur in more than one of the stretches around an anchor."""
    for rows, _ in whole_runs(batches, "anchor"):
        windows = rows[rows["state"] == WINDOWS]
        twice = windows.duplicated("bytes", keep=False)
        yield pd.concat([rows[rows["state"] == WHOLE], windows[twice]])[["row", "first", "last"]]
        rows = rows[rows["state"] == PARTS]
        if not len(rows):
            continue
        starts = np.append(np.flatnonzero(np.append(True, np.diff(rows["anchor"].to_numpy()) != 0)), len(rows))
        count = (rows["last"] - rows["first"] + 1).to_numpy()
        before = np.append(0, np.cumsum(count))[starts]
        low = 0
        while low < len(starts) - 1:  # as many anchors as fit, one at least
            high = max(low + 1, int(np.searchsorted(before, before[low] + at_once, side="right")) - 1)
            yield from _compare_some(rows.iloc[starts[low] : starts[high]], at_once)
            low = high


def _compare_some(rows: pd.DataFrame, at_once: int) -> Iterator[pd.DataFrame]:
    texts = HashedTexts(rows["bytes"].tolist(), LENGTH)
    count = (rows["last"] - rows["first"] + 1).to_numpy()
    row = np.repeat(np.arange(len(rows)), count)
    window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    # Equal windows have their anchor in the same place, so each distance from it is sorted on its own.
    away = rows["offset"].to_numpy()[row] - window
    anchor = np.cumsum(np.append(0, np.diff(rows["anchor"].to_numpy()) != 0))[row]
    group = anchor * (LENGTH + 1) + away
    order = np.argsort(group, kind="stable")
    bounds = np.append(np.flatnonzero(np.append(True, np.diff(group[order]) != 0)), len(order))
    hits = np.zeros(len(row), dtype=bool)
    low = 0
    while low < len(bounds) - 1:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + at_once, side="right")) - 1)
        part = order[bounds[low] : bounds[high]]
        hits[part] = repeated(texts, texts.begins[row[part]] + window[part], group[part])
        low = high
    hit = np.flatnonzero(hits)
    if len(hit):
        at = rows["first"].to_numpy()[row[hit]] + window[hit]
        yield _joined(pd.DataFrame({"row": rows["row"].to_numpy()[row[hit]], "first": at, "last": at}))


def _copy_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is to be compared in parts: the bytes of each stretch, or the digests of its windows."""
    for batch in batches:
        found, windows = [], []
        for row, text, parts in zip(batch["row"], batch["text"], batch["parts"], strict=True):
            if parts is None:
                continue
            data = text.encode()
            for part in parts:
                first, last = part["first"], part["last"]
                if part["state"] == PARTS:
                    found.append((part["anchor"], row, first, last, part["offset"], data[first : last + LENGTH], PARTS))
                else:
                    windows += [(row, at, xxhash.xxh3_128_digest(data[at : at + LENGTH])) for at in range(first, last + 1)]
        yield pd.DataFrame(found, columns=COPIED_COLUMNS)
        if windows:
            yield from _copy_windows(pd.DataFrame(windows, columns=["row", "first", "bytes"]))


def _copy_windows(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Of equal windows in a batch, one goes on to where its digest is gathered and all are reported at once."""
    rows = rows.assign(last=rows["first"], offset=0, state=WINDOWS)
    one = rows[~rows.duplicated("bytes")]
    yield one.assign(anchor=np.frombuffer(b"".join(one["bytes"]), dtype=np.int64)[::2])[COPIED_COLUMNS]
    several = rows.duplicated("bytes", keep=False)
    if several.any():
        whole = _joined(rows[several])
        yield whole.assign(anchor=whole["row"], offset=0, bytes=None, state=WHOLE)[COPIED_COLUMNS]


def _without(text: str | None, ranges: list | None) -> tuple[bytes, list[dict]]:
    """What is left of a text, and the maximal runs of bytes removed."""
    data = (text or "").encode()
    runs: list[list[int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in ([] if ranges is None else ranges)):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + LENGTH)
        else:
            runs.append([first, last + LENGTH])
    starts, ends = [0, *(end for _, end in runs)], [*(start for start, _ in runs), len(data)]
    return b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)), [{"start": a, "end": b} for a, b in runs]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document (doc_id) its length ``n_bytes``, the ``removed`` runs (start, end) and the bytes ``kept``."""
    # Stored, because row numbers of an input that is computed again may differ.
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-texts")
    cut = texts.select("row", "text").mapInPandas(_cut, STRETCH).repartition("anchor").sortWithinPartitions("anchor", "content")
    settled = stored(cut.mapInPandas(_settle, STRETCH), "repeated-stretches")

    parts = settled.filter(F.col("state") != WHOLE).groupBy("row").agg(
        F.collect_list(F.struct("anchor", "first", "last", "offset", "state")).alias("parts")
    )
    # Both joins use the same shuffle of the texts, hence the outer join here too.
    copied = texts.join(parts, "row", "left").mapInPandas(_copy_parts, COPIED)
    compared = copied.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _compare_parts, "row long, first long, last long"
    )
    whole = settled.filter(F.col("state") == WHOLE).select("row", "first", "last")
    ranges = whole.union(compared).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    @F.pandas_udf("kept binary, removed array<struct<start:long,end:long>>")
    def cut_out(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, r) for t, r in zip(text, ranges, strict=True)], columns=["kept", "removed"])

    found = texts.join(ranges, "row", "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut_out("text", "ranges").alias("r")
    )
    return found.select("doc_id", "n_bytes", "r.removed", "r.kept")

"""Alignment of two tokenizers over a corpus: which tokens of one stand where which of the other do.

Both tokenizers cut the same bytes.  Where both cut at the same place a group
ends, and every stretch between two neighbouring cuts links one token of each
side.  How telling a link is follows from the number of documents that hold the
same pair of ids linked.

The pairs of a corpus by far outnumber its documents, so they are counted
outside of memory.  Each task writes its pair-document records as runs, sorted
by pair, compressed, and split by the first tokenizer's id into radix
partitions.  Runs of a partition are merged through a heap, a few at a time until
one is left.  There all partners of an id lie side by side, which gives its
highest count.  The totals then stream back over the runs, and each adds up what
its documents get.  No step holds more than a bounded number of runs.

Defined cases: a null or empty text has no tokens, and neither has one that a
tokenizer alters; text that looks like a special token is ordinary text; repeated
rows count as documents of their own.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lagwatch.llm.bpe import PRE_TOKEN
from lagwatch.llm.common import stored

#: Characters and documents after which a run is closed, by default.
RUN_CHARS, RUN_DOCS = 4_000_000, 50_000
#: Partitions of the pairs, by the first tokenizer's id.
RADIX = 32
#: Runs that one merge takes in.
FAN_IN = 64
#: Pairs that a merge takes from a run at once, at most.
STEP = 65_536
#: Bits of a record for the second id and the document within its run.
ID_BITS, DOC_BITS = 20, 16
#: A longer stretch of white space is more than the fast encoder can split.
LONG_SPACE = re.compile(r"\s{50000}")


def default_vocabularies() -> tuple[str, str]:
    """A byte-level BPE and a sentencepiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def byte_of_letter() -> dict[str, int]:
    """Byte behind each letter of a byte-level vocabulary: printable Latin-1 stands for itself, the rest for U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """Ids of texts by the vocabulary of a byte-level BPE file, whose ids are the ranks of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.bytes = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self._fast = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self._path, self._thorough = path, None

    def encode(self, text: str) -> list[int]:
        if len(text) < 50_000 or not LONG_SPACE.search(text):
            return self._fast.encode_ordinary(text)
        if self._thorough is None:
            self._thorough = Tokenizer.from_file(self._path)
            self._thorough.encode_special_tokens = True
        return self._thorough.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """Ids of texts by a sentencepiece model, which puts a space in front itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


class Aligner:
    """Links the tokens of two tokenizers, a run of documents at a time."""

    def __init__(self, first: ByteLevelTokenizer, second: PieceTokenizer):
        self.sides = (first, second)
        self._lengths = [np.array([len(t) for t in side.bytes]) for side in self.sides]
        # Ids as text with what follows them: a comma within a group, a bar or semicolon at its end.
        self._written = [f"{i}," for i in range(len(first.bytes))] + [f"{i}|" for i in range(len(first.bytes))]
        self._written += [f"{i}," for i in range(len(second.bytes))] + [f"{i};" for i in range(len(second.bytes))]

    def tokens(self, text: str | None) -> list[np.ndarray] | None:
        """Ids of both sides, or None where they don't spell the text."""
        if not text:
            return None
        expected, found = (" " + text).encode(), []
        for side, given in zip(self.sides, (" " + text, text), strict=True):
            ids = side.encode(given)
            if b"".join(map(side.bytes.__getitem__, ids)) != expected:
                return None
            found.append(np.array(ids, dtype=np.int64))
        return found

    def align(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int, str]:
        """Linked ids of both sides, the number of groups, and the digest of the groups written out."""
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self._lengths, ids, strict=True)]
        cuts = np.union1d(*ends)
        links = [i[np.searchsorted(end, cuts)] for end, i in zip(ends, ids, strict=True)]
        last = [np.isin(end, other, assume_unique=True) for end, other in (ends, ends[::-1])]
        # Tokens of the second side follow all of the first side's in their group.
        group = [np.cumsum(closed) - closed for closed in last]
        before = [np.searchsorted(group[1], group[0]), np.searchsorted(group[0], group[1], side="right")]
        order = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        sizes = [len(side.bytes) for side in self.sides]
        order[np.arange(len(ids[0])) + before[0]] = ids[0] + last[0] * sizes[0]
        order[np.arange(len(ids[1])) + before[1]] = ids[1] + last[1] * sizes[1] + 2 * sizes[0]
        text = "".join(map(self._written.__getitem__, order.tolist()))
        return links[0], links[1], int(last[0].sum()), hashlib.sha256(text[:-1].encode()).hexdigest()


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpacked(data: bytes, *kinds: str) -> list[np.ndarray]:
    """Columns of equal length from a compressed run."""
    raw = zstandard.decompress(data)
    size = len(raw) // sum(np.dtype(k).itemsize for k in kinds)
    columns, at = [], 0
    for kind in kinds:
        columns.append(np.frombuffer(raw, dtype=kind, count=size, offset=at))
        at += size * np.dtype(kind).itemsize
    return columns


def sorted_runs(records: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Per radix partition its pairs with their number of documents, and those documents with their links.

    A record holds the ids of both sides and the document; it occurs once for each link.
    """
    records = np.sort(records)
    starts = np.flatnonzero(np.append(True, records[1:] != records[:-1])) if len(records) else np.zeros(0, dtype=np.int64)
    times, records = np.diff(np.append(starts, len(records))), records[starts]
    radix = (records >> (ID_BITS + DOC_BITS)) % RADIX
    for r in np.unique(radix):
        mine = records[radix == r]
        pairs, documents = np.unique(mine >> DOC_BITS, return_counts=True)
        members = _packed((mine & ((1 << DOC_BITS) - 1)).astype("<u2"), times[radix == r].astype("<u4"))
        yield int(r), _packed(np.diff(pairs, prepend=0), documents.astype("<i8")), members


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge runs of (pairs, counts), each sorted by pair, into one, in blocks; counts of equal pairs add up."""
    at = [0] * len(runs)
    heap = [(int(pairs[0]), n) for n, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heap)
    while heap:
        # Nothing up to the nearest end of a block can still come from elsewhere.
        bound = min(int(runs[n][0][min(at[n] + STEP, len(runs[n][0])) - 1]) for _, n in heap)
        taken = []
        while heap and heap[0][0] <= bound:
            n = heapq.heappop(heap)[1]
            pairs, counts = runs[n]
            end = int(np.searchsorted(pairs, bound, side="right"))
            taken.append((pairs[at[n] : end], counts[at[n] : end]))
            at[n] = end
            if end < len(pairs):
                heapq.heappush(heap, (int(pairs[end]), n))
        pairs, counts = (np.concatenate(c) for c in zip(*taken, strict=True))
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(pairs[order]) != 0))
        yield pairs[order][starts], np.add.reduceat(counts[order], starts)


def _read_run(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, counts = _unpacked(data, "<i8", "<i8")
    return np.cumsum(gaps), counts


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    merged = list(merge_runs([_read_run(data) for data in group["pairs"]]))
    pairs, counts = (np.concatenate(c) for c in zip(*merged, strict=True))
    return pd.DataFrame({"radix": group["radix"][:1], "run": group["bundle"][:1], "pairs": [_packed(np.diff(pairs, prepend=0), counts)]})


def _hand_back(runs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """Per run what its documents get from the pairs of one radix partition."""
    if not len(runs):
        return pd.DataFrame({"run": [], "gains": []})
    every, counts = _read_run(totals["pairs"].iloc[0])
    # All partners of an id lie side by side.
    starts = np.flatnonzero(np.append(True, np.diff(every >> ID_BITS) != 0))
    highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(every))))
    gains = []
    for data, members in zip(runs["pairs"], runs["members"], strict=True):
        pairs, documents = _read_run(data)
        place = np.repeat(np.searchsorted(every, pairs), documents)
        doc, times = _unpacked(members, "<u2", "<u4")
        best = np.bincount(doc, times * (counts[place] == highest[place]))
        gains.append(_packed(best.astype("<i8"), np.bincount(doc, times * counts[place].astype(float)).astype("<i8")))
    return pd.DataFrame({"run": runs["run"], "gains": gains})


DOCS = "array<struct<doc:string,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>"
RESULT = "doc string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _finish(group: pd.DataFrame) -> pd.DataFrame:
    docs = next(d for d in group["docs"] if d is not None)
    found = pd.DataFrame([d if isinstance(d, dict) else d.asDict() for d in docs])
    totals = np.zeros((2, len(found)), dtype=np.int64)
    for gains in group["gains"]:
        if gains is not None:
            best, sums = _unpacked(gains, "<i8", "<i8")
            totals[:, : len(best)] += np.vstack([best, sums])
    return found.assign(n_best=totals[0], count_sum=totals[1])


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, run_chars: int = RUN_CHARS) -> DataFrame:
    """Per document (doc_id, text) how the tokens of two tokenizers lie to each other.

    ``byte_level`` and ``pieces`` are the files of the two; a run is closed after
    ``run_chars`` characters.  Returns the numbers
    of tokens (``n_a``, ``n_b``), groups and links, ``n_best`` (links whose pair is
    in as many documents as any of its first id), ``count_sum`` (those numbers of
    documents, added up over the links) and a digest of the groups.
    """
    kind = docs.schema["doc_id"].dataType

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(ByteLevelTokenizer(byte_level), PieceTokenizer(pieces))

        def closed(found: list[dict], records: list[np.ndarray]) -> pd.DataFrame:
            runs = [(*run, None) for run in sorted_runs(np.concatenate([np.zeros(0, dtype=np.int64), *records]))]
            table = pd.DataFrame([(-1, None, None, found), *runs], columns=["radix", "pairs", "members", "docs"])
            return table.assign(run=first)

        chars, found, records, first = 0, [], [], None
        for batch in batches:
            for row, doc, text in zip(batch["row"], batch["doc"], batch["text"], strict=True):
                first = row if first is None else first
                ids = aligner.tokens(text)
                if ids is None:
                    found.append(dict(doc=doc, n_a=0, n_b=0, n_groups=0, n_links=0, groups_sha256=""))
                else:
                    a, b, groups, digest = aligner.align(ids)
                    records.append((((a << ID_BITS) | b) << DOC_BITS) | len(found))
                    sizes = dict(n_a=len(ids[0]), n_b=len(ids[1]), n_groups=groups, n_links=len(a))
                    found.append(dict(doc=doc, **sizes, groups_sha256=digest))
                chars += len(text or "")
                if chars >= run_chars or len(found) >= RUN_DOCS:
                    yield closed(found, records)
                    chars, found, records, first = 0, [], [], None
        if found:
            yield closed(found, records)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc"), "text")
    runs = numbered.mapInPandas(link, f"radix int, pairs binary, members binary, docs {DOCS}, run long")
    runs = stored(runs, "pair-runs")
    pairs = runs.filter("radix >= 0")

    def bundle(number: int):
        return F.pmod(F.xxhash64("run"), F.lit(number))

    totals, left = pairs.select("radix", "run", "pairs"), runs.filter("radix < 0").count()
    bundles = -(-left // FAN_IN)
    while left > 1:
        left = -(-left // FAN_IN)
        grouped = totals.withColumn("bundle", bundle(left)).groupBy("radix", "bundle")
        totals = grouped.applyInPandas(_merge, "radix int, run long, pairs binary")
    totals = stored(totals, "pair-totals")

    # Each total meets the runs of its partition in bundles, so no task has to take all runs.
    bundled = pairs.select("radix", "run", "pairs", "members", bundle(max(1, bundles)).alias("bundle"))
    spread = totals.select("radix", "pairs", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, bundles) - 1).cast("long"))).alias("bundle"))
    by = ("radix", "bundle")
    gains = bundled.groupBy(*by).cogroup(spread.groupBy(*by)).applyInPandas(_hand_back, "run long, gains binary")
    whole = runs.filter("radix < 0").select("run", "docs").unionByName(gains, allowMissingColumns=True)
    found = whole.groupBy("run").applyInPandas(_finish, RESULT)
    return found.withColumn("doc", F.col("doc").cast(kind)).withColumnRenamed("doc", "doc_id")

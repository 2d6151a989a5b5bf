"""Token alignment against plain loops over both libraries' own tokens."""

import hashlib
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lagwatch.llm import token_alignment as ta
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string"
LETTERS = ta.byte_of_letter()


def plain(texts, files):
    """What the operator returns, from the definitions."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(LETTERS[c] for c in t) for t in a.tokens]
        pieces = [(i, second.id_to_piece(i)) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            aligned.append(None)
            continue
        spans = []
        for tokens in (a_bytes, b_bytes):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            spans.append(list(zip([0, *ends[:-1]], ends)))
        links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ";".join(
            "|".join(",".join(str(i) for i, (s, e) in zip(ids, side) if low <= s and e <= high) for ids, side in ((a.ids, spans[0]), (b, spans[1])))
            for low, high in zip([0, *cuts], cuts)
        )
        aligned.append((len(a.ids), len(b), len(cuts), [(a.ids[i], b[j]) for i, j in links], hashlib.sha256(groups.encode()).hexdigest()))
    count = Counter(pair for doc in aligned if doc for pair in set(doc[3]))
    highest = {}
    for (i, _), n in count.items():
        highest[i] = max(n, highest.get(i, 0))
    return [
        (0, 0, 0, 0, 0, 0, "") if doc is None
        else (*doc[:3], len(doc[3]), sum(count[p] == highest[p[0]] for p in doc[3]), sum(count[p] for p in doc[3]), doc[4])
        for doc in aligned
    ]


def texts():
    rng = random.Random(2)
    odd = "a b  c\n\n d\t ' 12345 ÀÉ 漢字かな 🤖👩‍👩‍👧 ▁x \u0000   don't <|endoftext|> <s> </s> <0x41> ﻿ é \U0001f9ff".split(" ")
    made = [prose(rng, rng.choice(["en", "de"]), rng.randint(1, 40)) for _ in range(60)]
    made += [" ".join(rng.choices(odd, k=rng.randint(1, 12))) for _ in range(80)]
    return [*made, made[0], None, "", " ", "  ", "\n", "x", "a" * 300, " " * 300, *odd]


def check(spark, rows, **options):
    files = ta.default_vocabularies()
    found = ta.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), *files, **options)
    got = sorted(((r["doc_id"], tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))) for r in found.collect()), key=str)
    assert got == sorted(zip([r[0] for r in rows], plain([r[1] for r in rows], files)), key=str)


def test_alignment_equals_plain_loops(spark):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts())]
    check(spark, rows)
    check(spark, rows * 2, run_chars=40)  # more runs than one merge takes in


def test_many_small_runs_are_merged_to_the_same_counts():
    rng = np.random.default_rng(4)
    runs = [np.unique(rng.integers(0, 400, rng.integers(0, 90)), return_counts=True) for _ in range(30)]
    total = Counter()
    for pairs, counts in runs:
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
    for step in (1, 7, 1000):
        ta.STEP, before = step, ta.STEP
        merged = list(ta.merge_runs(runs))
        ta.STEP = before
        assert np.concatenate([p for p, _ in merged]).tolist() == sorted(total)
        assert np.concatenate([c for _, c in merged]).tolist() == [total[p] for p in sorted(total)]


def test_very_long_space_and_no_documents(spark):
    tokenizer = ta.ByteLevelTokenizer(ta.default_vocabularies()[0])
    text = "a" + " " * 1_200_000 + "b"
    assert b"".join(tokenizer.bytes[i] for i in tokenizer.encode(text)) == text.encode()
    assert ta.align_tokenizers(spark.createDataFrame([], SCHEMA), *ta.default_vocabularies()).count() == 0

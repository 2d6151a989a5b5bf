"""Byte-level BPE encoding and decoding.

A rank file (one base64 token and its rank per line) is turned into a
sentencepiece BPE model without any training: every byte becomes one character
of a private alphabet, every token one piece, and a piece scores the negative
of its rank, so the merge with the lowest rank always goes first.  Texts are
split into pre-tokens and each pre-token is encoded on its own.

Defined cases: a null text counts as an empty one and has no tokens; text that
looks like a special token is ordinary text; equal texts get equal ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: How texts are cut into pre-tokens: contractions, words, numbers, other signs, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens that a worker remembers beside the vocabulary itself.
REMEMBERED = 200_000

#: Byte ``b`` is written as the character ``FIRST + b``, which no normaliser or space rule touches.
FIRST = 0x100
_TO_ALPHABET = {b: FIRST + b for b in range(256)}


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in the order of their ranks, which must be 0, 1, 2, ..."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: the ranks have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_ALPHABET)


def build_model(tokens: list[bytes]) -> bytes:
    """Serialised sentencepiece model in which piece ``rank + 1`` is the token of that rank."""
    model = model_pb2.ModelProto()
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id = 0
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_piece(token), score=-float(rank))
    return model.SerializeToString()


class Encoder:
    """Packs the ids of texts.  Keeps the vocabulary for good and a bounded number of other pre-tokens."""

    def __init__(self, tokens: list[bytes], model: bytes):
        self._split = regex.compile(PRE_TOKEN).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        #: By piece of the model, whose piece 0 stands for the unknown and never comes up.
        self._ids = [b"", *(rank.to_bytes(4, "little") for rank in range(len(tokens)))]
        # A pre-token that is itself a token is that token, whatever its merges would give.
        self._own = {}
        for rank, token in enumerate(tokens):
            try:
                self._own[token.decode()] = rank.to_bytes(4, "little")
            except UnicodeDecodeError:
                continue
        self._packed = dict(self._own)

    def _learn(self, parts: set[str]) -> None:
        """Encode the pre-tokens not known yet, all in one call."""
        new = list(parts.difference(self._packed))
        if len(self._packed) + len(new) > len(self._own) + REMEMBERED:
            self._packed = dict(self._own)
            new = list(parts.difference(self._packed))
        if new:
            encoded = self._model.encode([_as_piece(p.encode()) for p in new], num_threads=1)
            packed = self._ids.__getitem__
            self._packed.update(zip(new, [b"".join(map(packed, ids)) for ids in encoded], strict=True))

    def encode(self, texts: Iterable[str | None], chars_at_once: int = 1_000_000) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, a group of texts at a time."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(self._split(text or ""))
            chars += len(text or "")
            if chars >= chars_at_once:
                yield from self._pack(waiting)
                waiting, chars = [], 0
        yield from self._pack(waiting)

    def _pack(self, split: list[list[str]]) -> list[bytes]:
        self._learn(set().union(*split))
        return [b"".join(map(self._packed.__getitem__, parts)) for parts in split]


def token_ids(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Binary column with the packed ids (little-endian unsigned 32-bit) of each text."""
    tokens = read_ranks(vocabulary)
    shared = spark.sparkContext.broadcast((tokens, build_model(tokens)))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(*shared.value)
        for texts in batches:
            yield pd.Series(list(encoder.encode(texts)), dtype=object)

    return encode(text)


def decoded_bytes(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """Binary column with the UTF-8 bytes that packed ids stand for; null ids give no bytes."""
    shared = spark.sparkContext.broadcast(read_ranks(vocabulary))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = shared.value.__getitem__
        for packed in batches:
            yield pd.Series([b"".join(map(token, memoryview(p or b"").cast("I"))) for p in packed], dtype=object)

    return decode(ids)


def encode(docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of each document with ``ids`` (packed) and ``n_tokens``."""
    ids = token_ids(docs.sparkSession, F.col("text"), vocabulary)
    return docs.select(*keep, ids.alias("ids")).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the encoded ids and, decoded from those ids alone, its bytes."""
    encoded = encode(docs, vocabulary)
    return encoded.withColumn("decoded", decoded_bytes(docs.sparkSession, F.col("ids"), vocabulary))

"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The vocabulary (token bytes and ranks) is serialised directly as a
sentencepiece BPE model: each byte becomes one printable character, each piece
scores minus its rank, and the normaliser changes nothing.  A text is split by
the vocabulary's pattern and every match is encoded separately; repeated
words come from a bounded cache.  Decoding maps ids back to bytes.

Defined results: a null or empty text has no ids, and no ids decode to no bytes.
"""

from __future__ import annotations

import base64
import struct
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger.llm.common import portions

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One letter for each byte value.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]

#: Stands for the byte 255, which UTF-8 never holds, so it can part the matches; the model has no piece with its letter.
BREAK = "\udcff"
MODEL_CHARS = "".join(BYTE_CHARS[:255]) + "\x01"

#: Matches that go to the model in one call.
TOGETHER = 50

#: Bytes of text split at once, and words whose ids a worker keeps; longer words aren't kept.
TEXT_BYTES = 1 << 20
CACHED_WORDS = 500_000
LONGEST_CACHED = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: varint, 32-bit float or length-delimited."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialize_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; the unknown piece follows the last rank."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    if missing := 256 - sum(len(t) == 1 for t in tokens):
        raise ValueError(f"{missing} byte values have no token")
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, "".join(BYTE_CHARS[b] for b in t).encode()) + _field(2, float(-i)) + _field(3, normal)
              for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes and decodes texts, with a cache of the ids of words seen lately.

    A match of the pattern never runs on across a blank that follows a word, so
    a text is cut at its blanks first and most words need no pattern search.
    Only where white space stands on both sides of a blank would a match cross
    the cut; such texts go through the pattern whole.
    """

    def __init__(self, model: bytes, pattern: str = PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.matches = regex.compile(pattern).findall
        self.crosses = regex.compile(r"\s (?!\S)").search
        tokens = {c: bytes([b]) for b, c in enumerate(BYTE_CHARS)}
        self.bytes = pa.array([b"".join(map(tokens.__getitem__, self.model.id_to_piece(i)))
                               for i in range(self.model.get_piece_size() - 1)], pa.binary())
        self.seen: dict[str, bytes] = {}

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part as 32-bit integers; every match of the pattern is encoded on its own.

        Matches go to the model together, parted by a sign that no piece holds,
        so no merge crosses it; it comes back as the unknown id.
        """
        matches, counts = [], []
        for part in parts:
            # a blank and letters are one match
            found = (part,) if part[1:].isalpha() and part[0] == " " else self.matches(part)
            matches += found
            counts.append(len(found))
        unknown = self.model.get_piece_size() - 1
        ids = [np.array(self.model.encode(charmap_decode(
            (BREAK.join(matches[at:at + TOGETHER]) + BREAK).encode("utf-8", "surrogateescape"),
            "strict", MODEL_CHARS)[0]), np.int32) for at in range(0, len(matches), TOGETHER)]
        ids = np.concatenate([np.empty(0, np.int32), *ids])
        is_break = ids == unknown
        # where each match ends among the ids proper
        ends = np.concatenate([[0], np.flatnonzero(is_break) - np.arange(len(matches))])
        at = (4 * ends[np.cumsum([0, *counts])]).tolist()
        whole = ids[~is_break].tobytes()
        return [whole[a:b] for a, b in zip(at, at[1:])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        heads, tails = [], []
        for text in texts:
            first, *words = [text or ""] if self.crosses(text or "") else (text or "").split(" ")
            heads.append(first)
            tails.append(words)
        words = set().union(*tails)
        new = list(words.difference(self.seen))
        if len(self.seen) + len(new) > CACHED_WORDS:
            # the words in use stay: the common ones are among them
            self.seen = {w: self.seen[w] for w in words.intersection(self.seen)}
        self.seen.update(zip(new, self._encode_parts([" " + w for w in new])))
        rows = [np.frombuffer(head + b"".join(map(self.seen.__getitem__, words)), np.int32)
                for head, words in zip(self._encode_parts(heads), tails)]
        for w in new:
            if len(w) > LONGEST_CACHED:
                del self.seen[w]
        return rows

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of a whole column, of which a small part at a time is split into words."""
        rows = [ids for part in portions(texts, TEXT_BYTES) for ids in self.encode(part.to_pylist())]
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *rows]))

    def decode(self, rows: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        tokens = self.bytes.take(rows.flatten())
        starts = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:][:len(tokens) + 1] if len(tokens) else \
            np.zeros(1, np.int32)
        lengths = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        offsets = starts[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), tokens.buffers()[2]])


_codecs: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """The codec of a broadcast model, built once in each worker process."""
    if shared.value[0] not in _codecs:
        _codecs.clear()
        _codecs[shared.value[0]] = Codec(*shared.value[1:])
    return _codecs[shared.value[0]]


class Tokenizer:
    """Column functions for one rank file; the model (about 1 MB) is broadcast."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = PATTERN):
        model = serialize_model(read_ranks(rank_file))
        self.shared = spark.sparkContext.broadcast((hash((model, pattern)), model, pattern))

    def encode(self, text: Column) -> Column:
        """Token ids of each text as an array of int."""
        shared = self.shared

        @F.arrow_udf("array<int>")
        def ids(texts: pa.Array) -> pa.Array:
            return _codec(shared).encode_column(texts)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of ids stands for."""
        shared = self.shared

        @F.arrow_udf("binary")
        def text(rows: pa.Array) -> pa.Array:
            return _codec(shared).decode(rows)

        return text(ids)


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of every text and the bytes they decode to."""
    tokenizer = Tokenizer(documents.sparkSession, rank_file)
    return (documents.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
            .withColumn("decoded", tokenizer.decode(F.col("ids"))))

"""Byte-level BPE encoding and decoding through a sentencepiece model.

The vocabulary is a rank file: one base64 token and its rank a line. It is turned into a
sentencepiece BPE model without training: every byte becomes one printable character,
every token a piece of such characters scored with its negative rank, and the text is not
normalised. sentencepiece then merges the pair of highest score first, which is the pair
of lowest rank.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import map_rows

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words with the space before them, and white space. No piece reaches over the end of such
#: a word, so words are split and encoded once and then looked up.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_PATTERN = rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"

#: Encoded words that a worker remembers before it starts afresh.
KNOWN_WORDS = 400_000

#: Texts encoded at a time.
BLOCK = 200

#: A printable character for each byte, none of them white space.
BYTE_CHARS = "".join(chr(0x100 + b) for b in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token to rank, from a rank file."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def _field(number: int, value: bytes | str | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def as_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """The serialised sentencepiece model of a vocabulary whose ranks run from 0 without
    a gap. A piece's id is its rank; the piece for unknown input comes last."""
    by_rank = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in by_rank] != list(range(len(by_rank))):
        raise ValueError("ranks must run from 0 without a gap")
    normal, unknown, bpe, off = 1, 2, 2, 0
    pieces = [_field(1, _field(1, as_chars(t)) + _field(2, float(-i)) + _field(3, normal))
              for i, t in enumerate(by_rank)]
    pieces.append(_field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(by_rank))
    # No dummy prefix, no white space removed or escaped.
    normalizer = _field(1, "identity") + _field(3, off) + _field(4, off) + _field(5, off)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to packed ids and back, on one worker."""

    def __init__(self, model: bytes):
        import regex
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._words = re.compile(WORD_PATTERN).findall
        byte_of = {ord(c): b for b, c in enumerate(BYTE_CHARS)}
        size = self._model.get_piece_size() - 1
        self._tokens = [self._model.id_to_piece(i).translate(byte_of).encode("latin-1")
                        for i in range(size)]
        # A piece that is a token itself is that token, even if no merges lead to it.
        self._whole = {t: struct.pack("<I", i) for i, t in enumerate(self._tokens)}
        self._ids: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        split = [(w,) if w.isalpha() or w[1:].isalpha() and w[0] == " " else self._pieces(w)
                 for w in words]
        pieces = list({p for ps in split for p in ps})
        raw = [p.encode() for p in pieces]
        # No UTF-8 text holds the byte 255, so it can stand between the pieces.
        chars = as_chars(b"\xff".join(raw)).split(BYTE_CHARS[255])
        ids = dict(zip(pieces, map(self._whole.get, raw)))
        merged = [i for i, p in enumerate(pieces) if ids[p] is None]
        encoded = self._model.encode([chars[i] for i in merged], num_threads=1)
        for i, found in zip(merged, encoded):
            ids[pieces[i]] = array("I", found).tobytes()
        self._ids.update(
            (w, ids[ps[0]] if len(ps) == 1 else b"".join([ids[p] for p in ps]))
            for w, ps in zip(words, split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(t) for t in texts]
        words = set().union(*split)
        if len(self._ids) + len(words) > KNOWN_WORDS:
            self._ids.clear()
        self._learn([w for w in words if w not in self._ids])
        return [b"".join(map(self._ids.__getitem__, ws)) for ws in split]

    def decode(self, packed: bytes) -> bytes:
        token = self._tokens
        return b"".join([token[i] for i in memoryview(packed).cast("I")])


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def encode_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` (binary: little-endian unsigned 32-bit integers) and
    ``decoded`` (the bytes those ids stand for) of every whole ``text``.

    A null text counts as empty and has no tokens. Every row gives one row, also those with a
    null or repeated id. Columns other than ``doc_id`` and
    ``text`` are ignored. The rank file is read by the driver alone; a vocabulary is a few
    MB, whatever the corpus.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(read_ranks(ranks_path)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model.value)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                ids = codec.encode([t or "" for t in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"], "token_ids": ids,
                                    "decoded": [codec.decode(i) for i in ids]})

    return map_rows(docs.select("doc_id", "text"), "doc_id", run, "token_ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for each document."""
    return encode_decode(docs, ranks_path).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

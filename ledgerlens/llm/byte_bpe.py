"""Byte-level BPE: texts to token ids by a rank file, and ids back to bytes.

A piece of text that is a token as a whole is found through a minimal perfect hash over the vocabulary. Any other
piece starts as its bytes, linked to their neighbours; a heap gives the pair of neighbours with the lowest rank
(the leftmost of equals), which become one, until no pair is a token. The ids are those that the published
encoder of these rank files gives, without special tokens.

Null texts count as empty and have no ids. Equal rows are encoded alike; a text of any length is encoded whole.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.perfect_hash import PerfectHash
from ledgerlens.llm.words import PieceEncoder, chunks, piece_hashes
from ledgerlens.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(path: str) -> bytes:
    """Content of a rank file (`base64-token rank` lines), to be handed to the functions below."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks() -> bytes:
    """The rank file of the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


class Vocabulary:
    """Tokens by id, ids by token, and the hash that finds pieces which are tokens as a whole."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        whole = {}
        for token, rank in self.ranks.items():
            try:
                whole[token.decode("utf-8")] = rank
            except UnicodeDecodeError:
                pass    # a part of a character is never a whole piece
        texts = [text for text in whole if text]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        keys = piece_hashes(codes, np.cumsum(sizes) - sizes)
        self.hash = PerfectHash.build(keys)
        slots = self.hash.slots(keys)
        self.slot_text = np.empty(len(texts), dtype=object)
        self.slot_text[slots] = texts
        self.slot_id = np.zeros(len(texts), dtype=np.int64)
        self.slot_id[slots] = [whole[text] for text in texts]

    def encode_pieces(self, pieces: list[str], hashes: np.ndarray) -> list[list[int]]:
        slots = self.hash.slots(hashes)
        return [[int(self.slot_id[slot])] if slot >= 0 and self.slot_text[slot] == piece
                else self.merge(piece.encode("utf-8", "surrogatepass"))
                for piece, slot in zip(pieces, slots.tolist())]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece, by merging neighbours in the order of their ranks."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))             # where the part that starts here ends; 0: merged into another
        before = list(range(-1, n - 1))         # start of the part to the left
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i: i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            middle = end[left]
            if not middle or middle >= n or end[middle] != stop:
                continue                        # one of the two has changed since
            end[left], end[middle] = stop, 0
            if stop < n:
                before[stop] = left
                if (rank := ranks.get(piece[left: end[stop]])) is not None:
                    heapq.heappush(heap, (rank, left, end[stop]))
            if left:
                at = before[left]
                if (rank := ranks.get(piece[at: stop])) is not None:
                    heapq.heappush(heap, (rank, at, stop))
        out, at = [], 0
        while at < n:
            out.append(ranks[piece[at: end[at]]])
            at = end[at]
        return out


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> PieceEncoder:
    """One for each Python worker, which many tasks use in turn."""
    return PieceEncoder(_vocabulary(rank_file).encode_pieces)


def token_ids(text: Column, rank_file: bytes) -> Column:
    """array<int>: the ids of a text column."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, ids, sizes = _encoder(rank_file), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for some in chunks(texts.to_pylist()):
            found, counts = encoder.encode(some)
            ids.append(found)
            sizes.append(counts)
        offsets = np.cumsum(np.concatenate(sizes))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))

    return encode(F.coalesce(text, F.lit("")))


def decoded_bytes(ids: Column, rank_file: bytes) -> Column:
    """binary: the bytes that an array of ids stands for (a text's UTF-8, if they came from a text)."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        tokens = _vocabulary(rank_file).tokens
        flat, offsets = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist()
        return pa.array([b"".join([tokens[i] for i in flat[a:b].tolist()]) for a, b in zip(offsets, offsets[1:])],
                        pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """The documents with one more column, `ids`; a column of that name is replaced."""
    return docs.withColumn("ids", token_ids(F.col(text), rank_file))


def token_digests(spark: SparkSession, data_dir: str, rank_file: bytes | None = None) -> DataFrame:
    """Each document's number of tokens and the digests of its ids and of the bytes decoded from them."""
    ranks = rank_file or default_ranks()
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"))

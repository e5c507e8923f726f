"""Byte-level BPE encoding and decoding with a bitmap queue of merges.

A piece of text is merged by always joining the adjacent pair of lowest rank,
leftmost first. Searching each piece for that pair makes long pieces quadratic.
Here every rank has a bucket of the positions where its pair stands, and a
three-level bitmap over the ranks tells the lowest non-empty bucket by finding
first set bits. Symbols form linked lists, so a merge touches only its
neighbours; entries that a merge made stale are skipped when their bucket comes
up. All new pieces of a batch of texts share one queue, as merges in different
pieces are independent, and a bucket is merged with a few array operations.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from martlake.llm.common import arrow_schema, map_rows, parts_of, table

#: The split pattern that belongs to the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: A task forgets its encoded pieces before a batch when it has more than this many.
REMEMBERED_PIECES = 200_000


class RankQueue:
    """Arrays of positions by rank; ``pop`` empties the bucket of the lowest rank."""

    def __init__(self, ranks: int) -> None:
        self.buckets: list[list[np.ndarray]] = [[] for _ in range(ranks)]
        self.words = [0] * (ranks // 64 + 1)
        self.groups = [0] * (ranks // 4096 + 1)
        self.top = 0

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Add positions under their ranks; a negative rank means no pair."""
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end or (rank := int(ranks[start])) < 0:
                continue
            self.buckets[rank].append(positions[start:end])
            self.words[rank >> 6] |= 1 << (rank & 63)
            self.groups[rank >> 12] |= 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in ascending order; the queue must not be empty."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        word = group << 6 | (bits & -bits).bit_length() - 1
        bits = self.words[word]
        rank = word << 6 | (bits & -bits).bit_length() - 1
        self.words[word] &= bits - 1
        if not self.words[word]:
            self.groups[group] &= self.groups[group] - 1
            if not self.groups[group]:
                self.top &= self.top - 1
        found, self.buckets[rank] = self.buckets[rank], []
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """The token ids of a rank file, whose lines hold a token in base 64 and its rank."""
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class BytePairEncoder:
    """Encodes text to token ids by a table of ranks."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = read_ranks(rank_lines)
        self.split = regex.compile(pattern).findall
        self.size = max(self.ranks.values(), default=0) + 1
        self.byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        halves = (
            (self.ranks[token[:i]] * self.size + self.ranks[token[i:]], rank, self.ranks[token[:i]], self.ranks[token[i:]])
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        )
        table = np.fromiter(halves, np.dtype((np.int64, 4)))
        table = table[np.argsort(table[:, 0])]
        self.pair_keys = np.append(table[:, 0], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(table[:, 1], -1).astype(np.int32)
        # Tokens that can join a neighbour at a lower rank than their own: that merge goes before others of their rank.
        self.hasty = np.zeros(self.size, bool)
        for side in (2, 3):
            self.hasty[table[table[:, 1] < table[:, side], side]] = True
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.packed: list[bytes] = []

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two symbols join; -1 if they do not, or if one is missing."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], np.int32(-1))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each non-empty piece, as little-endian unsigned 32-bit integers."""
        if not pieces:
            return []
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        none = int(ends[-1])  # the place of the missing neighbour at either end of a piece
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        symbol = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(-1))
        after, before = np.arange(1, none + 2, dtype=np.int32), np.arange(-1, none, dtype=np.int32)
        after[none] = none
        after[ends - 1] = before[ends - sizes] = none
        alive = np.ones(none, bool)
        pair = self.pair_rank(symbol, symbol[after])
        queue = RankQueue(self.size)
        queue.push(np.arange(none, dtype=np.int32), pair[:none])
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            found = at
            if at.size > 1:  # of overlapping pairs, as in a run of one letter, every other one merges
                place = np.arange(at.size)
                overlaps = np.append(False, after[at[:-1]] == at[1:])
                at = at[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]
            if at.size > 1 and self.hasty[rank]:
                at = at[self.may_go(rank, at, symbol, after, before, piece)]
                waiting = np.setdiff1d(found, at, assume_unique=True)
                queue.push(waiting, np.full(waiting.size, rank))
            if not at.size:
                continue
            gone = after[at]
            follower = after[gone]
            symbol[at], after[at], before[follower] = rank, follower, at
            pair[gone], alive[gone] = -1, False
            touched = np.concatenate([at, before[at]])
            pair[touched] = self.pair_rank(symbol[touched], symbol[after[touched]])
            pair[none] = -1
            queue.push(touched, pair[touched])
        ids = symbol[:none][alive].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(piece[alive]))).tolist()]
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]

    def may_go(self, rank, at, symbol, after, before, piece) -> np.ndarray:
        """Which merges at one rank may go now.

        Where a merged symbol can join a neighbour at a still lower rank, that goes
        first, so later merges in the same piece have to wait for it.
        """
        follower = after[after[at]]
        left = np.where(np.append(False, follower[:-1] == at[1:]), rank, symbol[before[at]])
        merged = np.full(at.size, rank)
        joins = np.stack([self.pair_rank(merged, symbol[follower]), self.pair_rank(left, merged)])
        hasty = ((joins >= 0) & (joins < rank)).any(axis=0)
        earlier = np.cumsum(hasty) - hasty
        first = np.append(True, piece[at[1:]] != piece[at[:-1]])
        return earlier == np.maximum.accumulate(np.where(first, earlier, 0))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.number) > REMEMBERED_PIECES:
            self.forget()
        number = self.number
        rows = [
            np.fromiter((number.setdefault(p, len(number)) for p in self.split(text)), np.int32) for text in texts
        ]
        new = [p.encode() for p in list(number)[len(self.packed) :]]
        merged = iter(self.merge([p for p in new if p not in self.ranks]))
        self.packed += [
            self.ranks[p].to_bytes(4, "little") if p in self.ranks else next(merged) for p in new
        ]
        return [b"".join(map(self.packed.__getitem__, row.tolist())) for row in rows]


def _rank_lines(spark: SparkSession, rank_file: str):
    """The rank file, of fixed size, read once and sent to the executors."""
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode whole texts: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers as in token files.

    Special tokens are never produced; null and empty texts have no ids.
    """
    lines = _rank_lines(docs.sparkSession, rank_file)
    schema = "doc_id long, ids binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(lines.value)
        for part in (part for batch in batches for part in parts_of(batch)):
            ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], schema=arrow_schema(schema))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids of ``encode_texts`` stand for."""
    lines = _rank_lines(encoded.sparkSession, rank_file)

    def start():
        token = {rank: token for token, rank in read_ranks(lines.value).items()}.__getitem__
        return lambda doc_id, ids: [(doc_id, ids, b"".join(map(token, np.frombuffer(ids, "<u4").tolist())))]

    return map_rows(encoded.select("doc_id", "ids"), "doc_id long, ids binary, decoded binary", start)


def token_table(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document ``n_tokens``, ``ids`` and digests of the ids and of the bytes decoded from them.

    Texts are encoded and decoded in one pass, so each task needs one Python worker and texts are not sent back.
    Null and empty texts have no ids.
    """
    lines = _rank_lines(docs.sparkSession, rank_file)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"
    kinds = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(lines.value)
        token = {rank: token for token, rank in encoder.ranks.items()}.__getitem__
        for part in (part for batch in batches for part in parts_of(batch)):
            ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
            decoded = (b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in ids)
            columns = (
                part.column(0),
                [len(x) // 4 for x in ids],
                [hashlib.sha256(x).hexdigest() for x in ids],
                [hashlib.sha256(x).hexdigest() for x in decoded],
                ids,
            )
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], schema=kinds)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def corpus_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_table(table(spark, folder, "documents"), default_rank_file()).drop("ids")

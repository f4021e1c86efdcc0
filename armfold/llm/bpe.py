"""Byte-level BPE encoding and decoding of whole documents.

A text is split into pre-tokens by a pattern and the bytes of each pre-token are
merged by rank: always the pair of the lowest rank, the leftmost of equals.  The
pairs wait in one bucket per rank.  A bitmap in levels of 64-bit words marks the
buckets in use, so the next rank is found with a few find-first-set steps however
many pairs wait; entries made stale by an earlier merge are skipped when they come
up.  A pre-token of a million bytes thus costs little more per byte than a short one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.common import read_table, row_slices

# The split pattern that belongs to the .tiktoken rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ADJACENT_SPACES = re.compile(r"\s\s").search
CACHE_BYTES = 160 << 20
ENTRY_BYTES = 200        # what a dictionary entry with its two objects takes besides their contents
SLICE_CHARS = 1 << 20


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions in one bucket per rank, under a bitmap of 64-bit words in levels."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.levels = []
        while True:
            n_ranks = (n_ranks + 63) >> 6
            self.levels.append([0] * n_ranks)
            if n_ranks == 1:
                break

    def open_bucket(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = positions
        for words in self.levels:
            seen = words[rank >> 6]
            words[rank >> 6] = seen | (1 << (rank & 63))
            if seen:
                break
            rank >>= 6

    def take_lowest(self) -> tuple[int, list[int]] | None:
        """Remove the bucket of the lowest rank; its positions come in ascending order."""
        if not self.buckets:
            return None
        rank = 0
        for words in reversed(self.levels):
            word = words[rank]
            rank = (rank << 6) | ((word & -word).bit_length() - 1)
        at = rank
        for words in self.levels:
            words[at >> 6] &= ~(1 << (at & 63))
            if words[at >> 6]:
                break
            at >>= 6
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


class BytePairCodec:
    """Encodes texts to ids and ids to bytes with one table of ranks.

    ``ranks`` must hold all single bytes, as byte-level vocabularies do.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(len(self.tokens))
        # Pre-tokens and longer units with their ids as packed 32-bit integers, which take a
        # fraction of a tuple's memory.
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.byte_pairs = np.full(1 << 16, -1, dtype=np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0] << 8 | token[1]] = rank

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each pre-token; all of them go through one queue together.

        Pre-tokens lie side by side in one buffer and no pair crosses a border, so a
        bucket serves every pre-token that waits for the same merge.
        """
        data = b"".join(pieces)
        n = len(data)
        starts = np.zeros(len(pieces) + 1, dtype=np.int64)
        np.cumsum([len(p) for p in pieces], out=starts[1:])
        border = bytearray(n + 1)
        np.frombuffer(border, dtype=np.uint8)[starts] = 1
        ends = array("q", range(1, n + 1))       # where the part that starts here ends; 0: merged away
        before = array("q", range(-1, n))        # where the part to the left starts
        self._fill_queue(data, starts)
        ranks, tokens, queue = self.ranks, self.tokens, self.queue
        buckets, open_bucket = queue.buckets, queue.open_bucket
        while (lowest := queue.take_lowest()) is not None:
            rank, positions = lowest
            size = len(tokens[rank])
            for k, i in enumerate(positions):
                middle = ends[i]
                if not middle or border[middle] or ends[middle] - i != size:
                    continue                     # stale: one of the two parts has changed
                end = i + size
                ends[i], ends[middle] = end, 0
                next_rank = rank
                if not border[end]:
                    before[end] = i
                    new = ranks.get(data[i:ends[end]])
                    if new is not None:
                        next_rank = min(next_rank, new)
                        if new in buckets:
                            buckets[new].append(i)
                        else:
                            open_bucket(new, [i])
                if not border[i]:
                    left = before[i]
                    new = ranks.get(data[left:end])
                    if new is not None:
                        next_rank = min(next_rank, new)
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            open_bucket(new, [left])
                if next_rank < rank:             # a lower rank came up: it goes first
                    if k + 1 < len(positions):
                        open_bucket(rank, positions[k + 1:])
                    break
        merged = []
        i = 0
        for stop in starts[1:].tolist():
            ids = []
            while i < stop:
                end = ends[i]
                ids.append(ranks[data[i:end]])
                i = end
            merged.append(array("i", ids).tobytes())
        return merged

    def _fill_queue(self, data: bytes, starts: np.ndarray) -> None:
        """Put every mergeable pair of neighbouring bytes into the bucket of its rank."""
        if len(data) < 2:
            return
        codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint16)
        found = self.byte_pairs[codes[:-1] << 8 | codes[1:]]
        inner = starts[(starts > 0) & (starts < len(data))]
        found[inner - 1] = -1
        at = np.flatnonzero(found >= 0)
        at = at[np.argsort(found[at], kind="stable")]
        ordered = found[at]
        cuts = np.flatnonzero(np.diff(ordered)) + 1
        for part in np.split(at, cuts) if len(at) else ():
            self.queue.open_bucket(int(found[part[0]]), part.tolist())

    def _units(self, text: str) -> list[str]:
        """Cut a text where a pre-token surely begins, so that each unit encodes alone.

        Where no two white-space characters meet, every space begins a pre-token, and
        cutting there is much cheaper than matching the pattern over the whole text.
        """
        if ADJACENT_SPACES(text):
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + run for run in rest]]

    def _learn(self, units: list[str]) -> None:
        """Add the ids of units not met before."""
        split = [self.split(unit) for unit in units]
        known = self.known
        new = list(set(chain.from_iterable(split)).difference(known))
        known.update(zip(new, self.merge([piece.encode() for piece in new])))
        several = [unit for unit, parts in zip(units, split) if len(parts) != 1]
        known.update((unit, b"".join(map(known.__getitem__, parts))) for unit, parts in zip(units, split) if len(parts) != 1)
        for added in (new, several):
            self.known_bytes += len(added) * ENTRY_BYTES + 2 * sum(map(len, added))

    def _forget(self, used: set[str]) -> None:
        """Keep only what the latest texts used, which holds the frequent units."""
        self.known = {unit: self.known[unit] for unit in used}
        self.known_bytes = len(used) * ENTRY_BYTES + 2 * sum(map(len, used))

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for start, stop in row_slices(texts, SLICE_CHARS):
            units = [self._units(text) if text else [] for text in texts[start:stop]]
            used = set(chain.from_iterable(units))
            self._learn(list(used.difference(self.known)))
            known = self.known
            for parts in units:
                yield np.frombuffer(b"".join(map(known.__getitem__, parts)), dtype=np.int32)
            if self.known_bytes > CACHE_BYTES:
                self._forget(used)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, rank_file: str | None = None, column: str = "text",
                     into: str = "token_ids") -> DataFrame:
    """Add the token ids of every text as an array column.

    All rows and columns are kept; a column already named ``into`` is replaced.  A null
    or empty text has no ids (an empty array).  The rank file is read where this is
    called and sent to the tasks; its size is that of one vocabulary.
    """
    ranks = read_ranks(rank_file or default_rank_file())

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BytePairCodec(ranks)
        for batch in batches:
            texts = batch.to_pylist()
            # Handed on slice by slice, so that the ids of a whole batch are never held at once.
            for start, stop in row_slices(texts, SLICE_CHARS):
                ids = list(codec.encode_all(texts[start:stop]))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    return docs.withColumn(into, ids_of(F.col(column)))


def decode_documents(encoded: DataFrame, rank_file: str | None = None, column: str = "token_ids",
                     into: str = "decoded") -> DataFrame:
    """Add the bytes that an array of token ids stands for; null or no ids give no bytes."""
    ranks = read_ranks(rank_file or default_rank_file())

    @F.pandas_udf("binary")
    def bytes_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = BytePairCodec(ranks)
        for rows in batches:
            yield pd.Series([codec.decode(ids) if ids is not None else b"" for ids in rows], dtype=object)

    return encoded.withColumn(into, bytes_of(F.col(column)))


def round_trip_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every text and return a digest of both, one row per document.

    Ids and bytes stay in the task, so only the digests travel.  A null text counts as
    the empty one.  Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas), decoded_sha256 (of the decoded bytes), is_exact (the bytes are those of the text).
    """
    ranks = read_ranks(rank_file or default_rank_file())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, is_exact boolean")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = BytePairCodec(ranks)
        decimal = [str(i) for i in range(len(codec.tokens))]
        for texts in batches:
            rows = []
            for text, ids in zip(texts, codec.encode_all(list(texts))):
                decoded = codec.decode(ids)
                listed = ",".join(map(decimal.__getitem__, ids.tolist()))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(decoded).hexdigest(), decoded == (text or "").encode()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "is_exact"])

    return docs.select("doc_id", digests(F.col("text")).alias("digests")).select("doc_id", "digests.*")


def encoded_document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the multilingual vocabulary."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"))

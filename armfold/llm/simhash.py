"""SimHash near-duplicates, found with a hierarchical index in Gray order.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.  Texts
whose fingerprints differ in few bits are linked, and links are followed to groups.

The search over distinct fingerprints works in two steps.  Cut into ``max_bits + 2``
blocks, two fingerprints that differ in at most ``max_bits`` bits agree on some two
blocks, so every pair of blocks gives a key under which close fingerprints meet.  The
fingerprints of a key are sorted by Gray rank, which puts codes with common bit patterns
side by side.  Runs of neighbours form the leaves of an index: a node keeps the bits on
which all its members agree.  Two nodes whose agreed bits already differ in too many
places are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.common import read_table, row_slices, stored
from armfold.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 18


def text_fingerprints(texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text, as unsigned integers.

    A-Z count as a-z and words end at ASCII white space.  A text of fewer words than a
    shingle is one shingle; a text without words, or null, has the fingerprint 0.
    """
    out = np.zeros(len(texts), dtype=np.uint64)
    digest = xxhash.xxh64_intdigest
    for start, stop in row_slices(texts, 1 << 18):
        hashes: list[int] = []
        counts = []
        for text in texts[start:stop]:
            words = text.encode().lower().split() if text else []
            if len(words) <= shingle_words:
                found = [digest(b" ".join(words), 42)] if words else []
            else:
                joined = b" ".join(words)
                ends = np.cumsum([len(w) + 1 for w in words])
                begins = [0, *ends[:-shingle_words].tolist()]
                found = [digest(joined[b:e], 42) for b, e in zip(begins, (ends[shingle_words - 1:] - 1).tolist())]
            hashes += found
            counts.append(len(found))
        sizes = np.array(counts)
        filled = np.flatnonzero(sizes)
        if not len(filled):
            continue
        first = np.cumsum(sizes) - sizes
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals = np.stack([bits[first[i]:first[i] + sizes[i]].sum(axis=0, dtype=np.int64) for i in filled])
        majority = (2 * totals > sizes[filled, None]).astype(np.uint8)
        out[start + filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, column: str = "text",
                     into: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint as a signed 64-bit integer; other columns stay."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(text_fingerprints(list(texts), shingle_words).view(np.int64))

    return docs.withColumn(into, fingerprint(F.col(column)))


def block_widths(max_bits: int) -> list[int]:
    n = max_bits + 2
    return [64 * (i + 1) // n - 64 * i // n for i in range(n)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def arranged_codes(fingerprints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each choice of two blocks, the bits they hold, and the codes with those blocks on top."""
    widths = block_widths(max_bits)
    low_first, shift = [], 0
    for width in widths:
        low_first.append((fingerprints >> np.uint64(shift)) & np.uint64((1 << width) - 1))
        shift += width
    for choice, top in enumerate(combinations(range(len(widths)), 2)):
        code = np.zeros_like(fingerprints)
        for block in (*top, *(b for b in range(len(widths)) if b not in top)):
            code = (code << np.uint64(widths[block])) | low_first[block]
        yield choice, widths[top[0]] + widths[top[1]], code


def close_pairs(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within a group that differ in at most ``max_bits`` bits.

    ``codes`` come in Gray order within each group, and groups are contiguous.
    """
    levels = []                                # from the codes up: (all ones, any ones, first child, group)
    every, some, group = codes, codes, groups
    levels.append((every, some, np.arange(len(codes) + 1), group))
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        new = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = np.arange(len(group)) - np.repeat(new, np.diff(np.r_[new, len(group)]))
        first = np.flatnonzero(place % FAN_OUT == 0)
        every, some = np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)
        group = group[first]
        levels.append((every, some, np.r_[first, len(place)], group))
    top = np.arange(len(group))
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        every, some, first, _ = levels[level]
        agreed = ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
        near = np.bitwise_count((every[a] ^ every[b]) & agreed) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            apart = a != b
            if apart.any():
                yield a[apart], b[apart]
            continue
        n_a, n_b = first[a + 1] - first[a], first[b + 1] - first[b]
        total = n_a * n_b
        pair = np.repeat(np.arange(len(a)), total)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(total) - total, total)
        child_a, child_b = first[a][pair] + place // n_b[pair], first[b][pair] + place % n_b[pair]
        once = child_a <= child_b
        waiting.append((level - 1, child_a[once], child_b[once]))


def lowest_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n positions the lowest one that the pairs connect it with."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, before[a], low)
            np.minimum.at(root, before[b], low)
            while (root[root] != root).any():
                root = root[root]
            if (root == before).all():
                break
    return root


def close_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links a, b that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Takes one column, fingerprint, of distinct values.  Of the pairs found under one key
    enough are returned to keep their members connected, so output grows with the input
    even where thousands of fingerprints are all close to each other.
    """

    def arrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            for choice, bits, codes in arranged_codes(own.view(np.uint64), max_bits):
                rank = gray_rank(codes)
                yield pd.DataFrame({"choice": choice, "top": (rank >> np.uint64(64 - bits)).view(np.int64),
                                    "rank": rank.view(np.int64), "fingerprint": own})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows["choice"] == rows["choice"].iat[-1]) & (rows["top"] == rows["top"].iat[-1])
            held = rows[last]
            yield links_of(rows[~last])
        if held is not None:
            yield links_of(held)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        choice, top = rows["choice"].to_numpy(), rows["top"].to_numpy()
        new = np.r_[True, (choice[1:] != choice[:-1]) | (top[1:] != top[:-1])][:len(rows)]
        groups = np.cumsum(new)
        shared = np.bincount(groups, minlength=1)[groups] > 1
        own = rows["fingerprint"].to_numpy()[shared]
        rank = rows["rank"].to_numpy()[shared].view(np.uint64)
        root = lowest_linked(len(own), close_pairs(rank ^ (rank >> np.uint64(1)), groups[shared], max_bits))
        linked = root != np.arange(len(own))
        return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    arranged = fingerprints.select("fingerprint").mapInPandas(
        arrange, "choice int, top long, rank long, fingerprint long")
    return (arranged.repartition("choice", "top").sortWithinPartitions("choice", "top", "rank")
            .mapInPandas(search, "a long, b long"))


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of each distinct fingerprint: columns fingerprint, root (one of the group's)."""
    distinct = fingerprints.select("fingerprint").distinct()
    roots = connected_components(close_links(distinct, max_bits))
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                              max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document: doc_id, fingerprint (hex), component_id.

    component_id is the smallest doc_id that links lead to, the document's own included.
    Null and empty texts share the fingerprint 0 and are linked like others.  Repeated rows
    are returned as often as they come.  A null doc_id never names a component.
    """
    prints = stored(add_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint"),
                    "fingerprints")
    groups = fingerprint_groups(prints, max_bits)
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).join(groups, "fingerprint")
    named = smallest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_print = groups.join(named, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_component(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The one with the smallest doc_id stays (rows without a doc_id come last); texts decide
    between equal ids, and of rows equal in both one stays.
    """
    prints = stored(add_fingerprints(docs.select("doc_id", "text"), shingle_words)
                    .select("doc_id", "fingerprint", F.xxhash64("text").alias("text_hash")), "fingerprints")
    groups = fingerprint_groups(prints, max_bits)
    first = (prints.groupBy("fingerprint")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("first"))
             .join(groups, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
             .select(F.col("first.doc_id").alias("_kept_doc_id"), F.col("first.text_hash").alias("_kept_text_hash")))
    kept = docs.join(first, docs["doc_id"].eqNullSafe(F.col("_kept_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_kept_text_hash")))
    return kept.dropDuplicates(["_kept_doc_id", "_kept_text_hash"]).select(*[docs[c] for c in docs.columns])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the whole documents table."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))

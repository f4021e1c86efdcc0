"""Removal of every byte that lies in a long string seen earlier in the corpus.

Two places hold the same 100 bytes exactly if their suffixes share a prefix of 100.  To find
them without one suffix array over everything, texts are first cut where equal strings are
sure to be cut alike: each window of 100 bytes has an anchor, its 32-byte piece of the
smallest hash, and windows in a row with one anchor form a string.  Only strings with the
same anchor can share a window.  Strings that repeat as a whole need no more than their
first place.  The different strings of an anchor, those at the edges of repeated passages,
go to one task, where Burrows-Wheeler transforms of shards are merged and repeated
intervals tell which windows occur again.  An anchor with very many different strings is
dealt over several tasks, and the first places that these find are compared afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armfold.llm.bwt import Transform, byte_codes, repeated_intervals
from armfold.llm.common import read_table, row_slices, stored
from armfold.llm.words import GOLDEN, mixed

LENGTH = 100
ANCHOR = 32
SLICE = 1 << 16
SHARD_BYTES = 1 << 16
SHARDS_PER_MERGE = 8
HOT_STRINGS = 20_000
STRINGS_AT_ONCE = 500
BITS = 7
MASK = (1 << BITS) - 1
STEP = 9
BASE = int(GOLDEN) | 1


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cut the windows of each text into runs with one anchor.

    Returns arrays: text, first window, how far the anchor lies behind it, number of windows,
    hash of the anchor and hash of all bytes that the run's windows cover.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    stops = np.cumsum(sizes)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    value = mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN)[data]
    hashes, span, factor = value, 1, BASE
    while span < ANCHOR:
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        span, factor = 2 * span, factor * factor % (1 << 64)
    long_hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
    hashes = mixed(hashes)
    least = (hashes & ~np.uint64((1 << 24) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    span, pieces = 1, LENGTH - ANCHOR + 1
    while 2 * span <= pieces:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[pieces - span:pieces - span + n])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    inside = np.zeros(n + 1, dtype=np.int64)
    long = sizes >= LENGTH
    np.add.at(inside, (stops - sizes)[long], 1)
    np.add.at(inside, np.minimum(stops - LENGTH + 1, n)[long], -1)
    inside = np.cumsum(inside)[:n] > 0
    new = np.r_[True, anchor[1:] != anchor[:-1]]
    new[(stops - sizes)[long]] = True
    new |= np.r_[False, ~inside[:-1]]
    first = np.flatnonzero(new & inside)
    edges = np.flatnonzero(np.r_[new | ~inside, True])
    count = edges[np.searchsorted(edges, first, side="right")] - first
    text = np.searchsorted(stops, first, side="right")
    # A run covers at most 168 bytes, so three overlapping pieces of 64 bytes hold all of them.
    ends = first + count + LENGTH - 1
    whole = mixed(long_hashes[first] + mixed(long_hashes[ends - 2 * ANCHOR]) + mixed(long_hashes[(first + ends) // 2 - ANCHOR])
                  + count.astype(np.uint64))
    return (text, first - (stops - sizes)[text], anchor[first] - first, count, hashes[anchor[first]].view(np.int64),
            whole.view(np.int64))


def text_slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Texts in slices of bounded size: rows, offsets and pieces.  Pieces of long texts overlap
    so that each window lies in exactly one piece."""
    rows, offsets, pieces, size = [], [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text) - LENGTH + 1), SLICE):
            piece = text[start:start + SLICE + LENGTH - 1]
            if pieces and size + len(piece) > 2 * SLICE:
                yield np.array(rows), np.array(offsets), pieces
                rows, offsets, pieces, size = [], [], [], 0
            rows.append(row)
            offsets.append(start)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield np.array(rows), np.array(offsets), pieces


def packed(first, behind, count):
    """A run as one number: its first window, how far its anchor lies behind, its number of windows."""
    return (first << BITS | behind) << BITS | count


def runs_of(docs: DataFrame) -> DataFrame:
    """The anchored runs of all texts: doc, place (see ``packed``), anchor, string."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs_of = batch["doc"].to_numpy()
            for rows, offsets, pieces in text_slices([(t or "").encode() for t in batch["text"]]):
                text, first, behind, count, anchor, string = anchored_runs(pieces)
                yield pd.DataFrame({"doc": docs_of[rows[text]], "place": packed(offsets[text] + first, behind, count),
                                    "anchor": anchor, "string": string})

    return docs.select("doc", "text").mapInPandas(cut, "doc long, place long, anchor long, string long")


def string_bytes(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Fetch the bytes of runs: key, doc, start, behind (where the anchor lies), is_part and string.

    ``edges`` has doc, place, anchor and parts.  Where an anchor has several parts, each
    gets a key of its own and a share of the runs.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text, places in batch.itertuples(index=False, name=None):
                data = text.encode()
                for run in places:
                    place = run["place"]
                    start, behind, count = place >> 2 * BITS, place >> BITS & MASK, place & MASK
                    found.append((run["key"], doc, start, behind, run["is_part"], data[start:start + count + LENGTH - 1]))
            yield pd.DataFrame(found, columns=["key", "doc", "start", "behind", "is_part", "string"])

    is_part = F.col("parts") > 1
    part = F.pmod(F.xxhash64("doc", "place"), F.col("parts"))
    key = F.when(is_part, F.xxhash64("anchor", part)).otherwise(F.col("anchor"))
    wanted = edges.groupBy("doc").agg(F.collect_list(F.struct("place", key.alias("key"), is_part.alias("is_part"))).alias("places"))
    return docs.join(wanted, "doc").select("doc", "text", "places").mapInPandas(
        fetch, "key long, doc long, start long, behind int, is_part boolean, string binary")


def may_share_windows(strings: pd.DataFrame) -> pd.DataFrame:
    """Leave out strings that surely share no window with another one.

    By how far it starts before the anchor, a shared window falls into a class.
    All windows of a class have 91 bytes around the anchor in common, so two strings must
    agree on those for one of the classes.
    """
    shared = np.zeros(len(strings), dtype=bool)
    for ahead in range(0, LENGTH - ANCHOR, STEP):
        size = LENGTH - STEP
        core = [string[behind - ahead:behind - ahead + size] if behind >= ahead and len(string) >= behind - ahead + size else i
                for i, (behind, string) in enumerate(zip(strings["behind"], strings["string"]))]
        shared |= pd.Series(core, dtype=object).duplicated(keep=False).to_numpy()
    return strings[shared].reset_index(drop=True)


def in_runs(windows: pd.DataFrame) -> pd.DataFrame:
    """Windows (doc, start), with those that follow one another put together: doc, start, n."""
    doc, start = windows["doc"].to_numpy(), windows["start"].to_numpy()
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)][:len(doc)])
    last = np.r_[first[1:], len(doc)][:len(first)] - 1
    return pd.DataFrame({"doc": doc[first], "start": start[first], "n": start[last] - start[first] + 1})


def later_windows(strings: pd.DataFrame) -> pd.DataFrame:
    """Windows of these strings that also start earlier in one of them: doc, start."""
    strings = may_share_windows(strings)
    if not len(strings):
        return pd.DataFrame({"doc": [], "start": []}, dtype=np.int64)
    sizes = strings["string"].str.len().to_numpy()
    shards = np.cumsum(sizes) // max(SHARD_BYTES, sizes.sum() // SHARDS_PER_MERGE + 1)
    codes = byte_codes(list(strings["string"]))
    parts, firsts, base = [], [], 0
    for _, shard in strings["string"].groupby(shards, sort=True):
        parts.append(Transform(list(shard), codes))
        firsts.append(base)
        base += len(shard)
    interval, part, position = repeated_intervals(parts, LENGTH)
    stops = np.cumsum(sizes + 1)
    shard_start = (stops - sizes - 1)[firsts]
    position = position + shard_start[part]
    owner = np.searchsorted(stops, position, side="right")
    start = strings["start"].to_numpy()[owner] + position - (stops - sizes - 1)[owner]
    doc = strings["doc"].to_numpy()[owner]
    order = np.lexsort((start, doc, interval))
    interval, doc, start = interval[order], doc[order], start[order]
    later = np.flatnonzero(np.r_[False, (interval[1:] == interval[:-1])][:len(doc)])
    # The first place of an interval may be there twice, if runs of one text overlap.
    group_first = np.flatnonzero(np.r_[True, interval[1:] != interval[:-1]][:len(doc)])
    lead = np.repeat(group_first, np.diff(np.r_[group_first, len(doc)]))
    later = later[(doc[later] != doc[lead[later]]) | (start[later] != start[lead[later]])]
    return pd.DataFrame({"doc": doc[later], "start": start[later]})


def windows_of_parts(strings: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Later windows of these strings, and the bytes of all others: doc, start, n, window.

    The others come first here, but may start earlier in another part.
    """
    later = later_windows(strings)
    yield in_runs(later).assign(window=None)
    known = set(zip(later["doc"].tolist(), later["start"].tolist()))
    for at in range(0, len(strings), STRINGS_AT_ONCE):
        some = strings.iloc[at:at + STRINGS_AT_ONCE]
        yield pd.DataFrame([(doc, start + i, 1, string[i:i + LENGTH])
                            for doc, start, string in zip(some["doc"].tolist(), some["start"].tolist(), some["string"])
                            for i in range(len(string) - LENGTH + 1) if (doc, start + i) not in known],
                           columns=["doc", "start", "n", "window"])


def edge_windows(strings: DataFrame) -> DataFrame:
    """Find later windows among the strings of each key, several keys at a time: doc, start, n, window.

    ``window`` is null, but for the first places within a part of an anchor (see ``windows_of_parts``).
    """
    most = SHARD_BYTES * SHARDS_PER_MERGE
    partitions = int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(found: pd.DataFrame) -> Iterator[pd.DataFrame]:
        is_part = found["is_part"].to_numpy(dtype=bool)
        yield in_runs(later_windows(found[~is_part].reset_index(drop=True))).assign(window=None)
        if is_part.any():
            yield from windows_of_parts(found[is_part].reset_index(drop=True))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if held["string"].str.len().sum() >= most:
                whole = held["key"] != held["key"].iat[-1]
                if whole.any():
                    yield from search(held[whole])
                    held = held[~whole].reset_index(drop=True)
        if held is not None and len(held):
            yield from search(held)

    return strings.repartition(partitions, "key").sortWithinPartitions("key").mapInPandas(
        merge, "doc long, start long, n long, window binary")


def later_in_other_parts(windows: DataFrame) -> DataFrame:
    """Of the first places that the parts found for equal windows, all but the very first: doc, start, n."""
    places = F.sort_array(F.collect_set(F.struct("doc", "start", "n")))
    return (windows.groupBy("window").agg(places.alias("places")).where("size(places) > 1")
            .select(F.explode(F.expr("slice(places, 2, size(places) - 1)")).alias("place")).select("place.*"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """All windows of 100 bytes that start earlier too, as runs: doc, start, n.

    ``docs`` has doc, a different whole number for each row, and text; earlier means a
    smaller doc, or an earlier place in the same one.
    """
    # All runs of the corpus take more room than its texts, so they are dealt by anchor once and everything is found there.
    nth = F.row_number().over(Window.partitionBy("anchor", "string").orderBy("doc", "place"))
    strings = F.count(F.when(F.col("nth") == 1, 1)).over(Window.partitionBy("anchor"))
    placed = runs_of(docs).repartition("anchor").withColumn("nth", nth).withColumn("strings", strings)
    found = stored(placed.where("nth > 1 or strings > 1").drop("string"), "shared-runs")
    again = found.where("nth > 1").select("doc", F.shiftright("place", 2 * BITS).alias("start"),
                                          F.col("place").bitwiseAND(MASK).cast("long").alias("n"))
    edges = found.where("nth = 1 and strings > 1").select("doc", "place", "anchor",
                                                          F.ceil(F.col("strings") / HOT_STRINGS).alias("parts"))
    windows = stored(again.withColumn("window", F.lit(None).cast("binary")).union(edge_windows(string_bytes(docs, edges))),
                     "repeated-windows")
    return (windows.where("window is null").drop("window")
            .union(later_in_other_parts(windows.where("window is not null"))))


def numbered(docs: DataFrame) -> DataFrame:
    """Give each row a whole number, ``doc``, that follows doc_id and then text.

    Where doc_id itself is such a number it is used; only tables with missing, repeated or
    other ids are sorted.
    """
    is_whole = docs.schema["doc_id"].dataType.typeName() in ("byte", "short", "integer", "long")
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if is_whole and ids.where("n > 1 or doc_id is null").isEmpty():
        return docs.withColumn("doc", F.col("doc_id").cast("long"))
    return stored(docs.orderBy("doc_id", "text").withColumn("doc", F.monotonically_increasing_id()), "numbered")


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte of each text that a 100-byte string covers which also starts earlier.

    Earlier is a smaller doc_id or an earlier place in the same text; rows without an id come
    first, and rows with equal ids follow their text's order.  Strings are judged on the input.
    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the bytes that
    are left).  Null counts as empty.
    """
    rows = numbered(docs.select("doc_id", "text"))
    found = repeated_windows(rows.select("doc", "text")).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, windows in zip(texts, runs):
            data = (text or "").encode()
            kept, at, removed, spans = [], 0, 0, 0
            for start, stop in covered(windows):
                kept.append(data[at:start])
                removed += stop - start
                spans += 1
                at = stop
            kept.append(data[at:])
            out.append((len(data), removed, spans, b"".join(kept)))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(found, "doc", "left").select("doc_id", cut("text", "runs").alias("cut")).select("doc_id", "cut.*")


def covered(windows) -> list[tuple[int, int]]:
    """The stretches of bytes that runs of windows cover, joined where they touch."""
    spans: list[tuple[int, int]] = []
    for start, n in sorted((w["start"], w["n"]) for w in windows) if windows is not None else ():
        stop = start + n + LENGTH - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    return spans


def document_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated bytes of all documents: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return without_repeated_bytes(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

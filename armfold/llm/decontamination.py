"""Benchmark items that leaked into documents, also with some words changed.

Edit distance is hard to hash, Hamming distance is not.  A random walk turns one into the
other: it reads a window of words and writes one word per step, moving on or staying put as
a random function of the word and the step decides.  Two windows a few edits apart fall back
into step after each edit, so their walks agree in most places.  Each repetition draws its
own random functions and samples a few places of the walk as a key; windows and items that
share a key are candidates, and candidates are settled by exact edit distance.

Windows are only walked if they hold enough of an item's runs of three words: with few
edits some runs must survive, so nothing is lost by it.  Items of fewer than five words allow
no edits and are looked up as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.common import read_table, row_slices
from armfold.llm.words import GOLDEN, mixed, words_of

EDIT_SHARE = 0.2
LEAST_WALKED_WORDS = 5
SAMPLES = 2
AGREEMENT = 0.4
TARGET_RECALL = 0.99
CLASS_RATIO = 1.2
BLOCK_WORDS = 2_000_000
WINDOWS_AT_ONCE = 1 << 16
SLICE_CHARS = 1 << 21


def repetitions(recall: float = TARGET_RECALL, agreement: float = AGREEMENT, samples: int = SAMPLES) -> int:
    """Keys needed to find a pair with this probability if walks agree in this share of places."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement ** samples))


def allowed_edits(n_words: int, share: float = EDIT_SHARE) -> int:
    """The word edits an item may have undergone: few enough that a run of three words survives."""
    return max(0, min(int(share * n_words), (n_words - 3) // 3))


def run_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of each run of three words, by its first word; too few words have none."""
    if len(words) < 3:
        return words[:0]
    return mixed(words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * GOLDEN)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each sequence of ``size`` words, by its first word."""
    n = max(0, len(words) - size + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        hashes = mixed(hashes * GOLDEN + words[k:k + n])
    return hashes


class Walk:
    """The random functions of one repetition for windows of about ``length`` words.

    Places are sampled early enough that a walk has seldom left its window by then.
    """

    def __init__(self, length: int, repetition: int):
        rng = np.random.default_rng([length, repetition])
        self.places = set(rng.choice(int(1.5 * length), SAMPLES, replace=False).tolist())
        self.seeds = rng.integers(1, 1 << 63, max(self.places) + 1, dtype=np.uint64)

    def keys(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The key of the window at each start; ``ends`` are where the texts around them end."""
        at, keys = starts.copy(), np.zeros(len(starts), dtype=np.uint64)
        for step, seed in enumerate(self.seeds):
            word = np.where(at < ends, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            if step in self.places:
                keys = mixed(keys + word + np.uint64(step))
            spread = (word ^ seed) * GOLDEN
            at += (spread >> np.uint64(63)).astype(np.int64)
        return keys


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """The fewest word edits between the item and any stretch of the text, and where that ends.

    Keeps a column of the edit table as bit masks, so a word of text costs a few integer steps.
    """
    n = len(item)
    where: dict[int, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score = full, 0, n
    best = (n, 0)
    for position, word in enumerate(text, start=1):
        equal = where.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(across | up) & full, up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        diagonal = equal | down
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if score < best[0]:
            best = (score, position)
    return best


class ItemIndex:
    """Benchmark items of one block with their keys by length class."""

    def __init__(self, ids: list, texts: list[str | None]):
        found = words_of(texts, by_character=True)
        stops = np.cumsum(found.counts)
        usable = np.flatnonzero(found.counts)
        self.words, self.ids = found.hashes, [ids[i] for i in usable]
        self.starts, self.stops = (stops - found.counts)[usable], stops[usable]
        self.sizes = found.counts[usable]
        self.edits = np.array([allowed_edits(int(n)) for n in self.sizes], dtype=np.int64)
        walked = self.sizes >= LEAST_WALKED_WORDS
        runs = [run_hashes(self.words[a:b]) for a, b in zip(self.starts[walked], self.stops[walked])]
        self.runs = np.unique(np.concatenate(runs)) if runs else np.zeros(0, np.uint64)
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.runs >> np.uint64(44)] = True
        self.short = []
        for size in np.unique(self.sizes[~walked]).tolist():
            items = np.flatnonzero(self.sizes == size)
            keys = np.concatenate([sequence_hashes(self.words[a:a + size], size) for a in self.starts[items]])
            order = np.argsort(keys)
            self.short.append((size, keys[order], items[order]))
        self.classes = []
        if walked.any():
            place = np.floor(np.log(self.sizes) / np.log(CLASS_RATIO))
            for c in np.unique(place[walked]):
                items = np.flatnonzero(walked & (place == c))
                walks = [Walk(int(self.sizes[items].min()), r) for r in range(repetitions())]
                self.classes.append((items, [self._sorted_keys(items, walk) for walk in walks]))

    def _sorted_keys(self, items: np.ndarray, walk: Walk) -> tuple[Walk, np.ndarray, np.ndarray]:
        keys = walk.keys(self.words, self.starts[items], self.stops[items])
        order = np.argsort(keys)
        return walk, keys[order], items[order]

    def leaks(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, last word) of each item found in each text, at its best match."""
        if not len(self.sizes):
            return
        for first, last in row_slices(texts, SLICE_CHARS):
            found = words_of(texts[first:last], by_character=True)
            words, stops = found.hashes, np.cumsum(found.counts)
            for row, item, stop in self._short_items(words, stops):
                yield first + row, item, 0, int(stop - (stops[row] - found.counts[row]))
            if len(words) < 3 or not self.classes:
                continue
            runs = run_hashes(words)
            known = np.zeros(len(words) + 1, dtype=np.int64)
            maybe = np.flatnonzero(self.seen[runs >> np.uint64(44)])
            near = np.minimum(np.searchsorted(self.runs, runs[maybe]), len(self.runs) - 1)
            known[maybe[self.runs[near] == runs[maybe]] + 1] = 1
            if not known.any():
                continue
            for row, item, low, high in self._candidates(words, stops, np.cumsum(known)):
                begin = max(low - self.edits[item], stops[row] - found.counts[row])
                end = min(high + self.sizes[item] + self.edits[item], stops[row])
                edits, at = best_match(self.words[self.starts[item]:self.stops[item]].tolist(), words[begin:end].tolist())
                if edits <= self.edits[item]:
                    yield first + row, item, edits, int(begin + at - (stops[row] - found.counts[row]))

    def _short_items(self, words: np.ndarray, stops: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, end) of the first place where each text holds a short item word for word."""
        for size, keys, items in self.short:
            hashes = sequence_hashes(words, size)
            low = np.searchsorted(keys, hashes, side="left")
            at = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == hashes)
            row = np.searchsorted(stops, at, side="right")
            whole = at + size <= stops[row]
            at, row = at[whole], row[whole]
            _, new = np.unique(row * len(keys) + low[at], return_index=True)
            for k in new.tolist():
                same = np.searchsorted(keys, hashes[at[k]], side="right")
                for item in items[low[at[k]]:same].tolist():
                    yield int(row[k]), item, int(at[k]) + size

    def _candidates(self, words: np.ndarray, stops: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first window, last window) for texts and items that share a key."""
        rows, items_found, windows = [], [], []
        for items, keys in self.classes:
            sizes, edits = self.sizes[items], self.edits[items]
            needed = max(1, int((sizes - 2 - 3 * edits).min()))
            reach = int((sizes + edits).max())
            stop = np.minimum(np.arange(len(words)) + reach, len(words))
            starts = np.flatnonzero(known[stop] - known[:-1] >= needed)
            for at in range(0, len(starts), WINDOWS_AT_ONCE):
                own = starts[at:at + WINDOWS_AT_ONCE]
                row = np.searchsorted(stops, own, side="right")
                for walk, sorted_keys, owners in keys:
                    mine = walk.keys(words, own, stops[row])
                    low = np.searchsorted(sorted_keys, mine, side="left")
                    n = np.searchsorted(sorted_keys, mine, side="right") - low
                    hit = np.repeat(np.arange(len(own)), n)
                    rows.append(row[hit])
                    items_found.append(owners[low[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(n) - n, n)])
                    windows.append(own[hit])
        if not rows:
            return
        row, item, window = map(np.concatenate, (rows, items_found, windows))
        order = np.lexsort((window, item, row))
        row, item, window = row[order], item[order], window[order]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (item[1:] != item[:-1])][:len(row)])
        last = np.r_[new[1:], len(row)] - 1
        yield from zip(row[new].tolist(), item[new].tolist(), window[new].tolist(), window[last].tolist())


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Index the items in blocks of bounded size, each of which is sent to the tasks whole."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        # Characters of scripts without spaces take three bytes and are words of their own.
        size += text.count(" ") + 1 + (len(text.encode()) - len(text)) // 2
        if size >= BLOCK_WORDS:
            yield ItemIndex(ids, texts)
            ids, texts, size = [], [], 0
    if texts:
        yield ItemIndex(ids, texts)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every benchmark item that a document contains: doc_id, item_id, n_words, edits, last_word.

    ``items`` has item_id and text.  An item is contained if some stretch of the document is at
    most a fifth of the item's words away in word edits; ``last_word`` counts the document's
    words up to the end of the best such stretch.  Items of fewer than six words must occur word
    for word.  In scripts without spaces each character counts as a word.  Null texts and items
    without words are left out.  Repeated rows give repeated results.
    """
    kinds = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
             f"item_id {items.schema['item_id'].dataType.simpleString()}, n_words int, edits int, last_word int")
    names = ["doc_id", "item_id", "n_words", "edits", "last_word"]
    result = docs.sparkSession.createDataFrame([], kinds)
    for index in item_blocks(items):

        def search(batches: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].to_numpy(dtype=object)
                yield pd.DataFrame([(ids[row], index.ids[item], int(index.sizes[item]), edits, last)
                                    for row, item, edits, last in index.leaks(list(batch["text"]))], columns=names)

        result = result.union(docs.select("doc_id", "text").mapInPandas(search, kinds))
    return result


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents that contain a benchmark item; the others keep all their columns."""
    for index in item_blocks(items):
        docs = docs.where(is_clean(index)("text"))
    return docs


def is_clean(index: ItemIndex):
    """A column function that tells whether a text contains none of the indexed items."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        keep = np.ones(len(texts), dtype=bool)
        for row, *_ in index.leaks(list(texts)):
            keep[row] = False
        return pd.Series(keep)

    return clean


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the benchmark table that occur in the documents table."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

"""Removal of multi-line passages that occur more than once in the corpus.

Documents are cut into chunks of whole lines where a rolling hash over the hashes of
neighbouring lines says so, which makes the cuts move along with the text.  Chunks that stand
at an earlier place too are repeats as a whole.  At the ends of a repeated passage the chunks
differ, as they reach into other text; there, and in short passages, repeats are found by
pairs of neighbouring lines, of which only the first occurrence of each chunk is searched.
Neighbouring chunks share a line, so every pair lies in exactly one chunk.  All repeats are
compared byte by byte before anything goes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.common import read_table, stored

DIGEST_BYTES = 16
WINDOW_LINES = 3
LINES_TO_BOUNDARY = 4
MOST_PAIRS = 256
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def text_lines(text: str) -> tuple[list[str], list[int]]:
    """The lines of a text that are not blank, and the line numbers at which to cut around them.

    Blank lines go with the line before them, at the start of a text with the first one.
    """
    lines = text.split("\n")
    solid = [i for i, line in enumerate(lines) if line and not line.isspace()]
    return [lines[i] for i in solid], [0, *solid[1:], len(lines)]


def chunk_bounds(lines: list[str]) -> list[tuple[int, int]]:
    """The first and last line of each chunk; a chunk starts with the last line of the one before.

    A chunk ends with a line at which the rolling hash of the last ``WINDOW_LINES`` lines is
    divisible by ``LINES_TO_BOUNDARY``, and after ``MOST_PAIRS`` pairs of lines at the latest.
    """
    bounds, start, rolled = [], 0, 0
    hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
    oldest = pow(BASE, WINDOW_LINES, 1 << 64)
    for i, line_hash in enumerate(hashes):
        rolled = (rolled * BASE + line_hash) & MASK
        if i >= WINDOW_LINES:
            rolled = (rolled - hashes[i - WINDOW_LINES] * oldest) & MASK
        if i > start and ((rolled >> 32) % LINES_TO_BOUNDARY == 0 or i - start == MOST_PAIRS or i == len(lines) - 1):
            bounds.append((start, i))
            start = i
    return bounds


def digest(passage: str) -> bytes:
    return xxhash.xxh3_128_digest(passage)[:DIGEST_BYTES]


def line_chunks(docs: DataFrame, key: Callable[[str], bytes]) -> DataFrame:
    """All chunks: doc_id, text_hash, start (counts lines with text), key, and pairs, the keys of its pairs of lines."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in batch.itertuples(index=False, name=None):
                lines, _ = text_lines(text or "")
                rows += [(doc_id, text_hash, start, key("\n".join(lines[start:end + 1])),
                          [key(f"{lines[i]}\n{lines[i + 1]}") for i in range(start, end)])
                         for start, end in chunk_bounds(lines)]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "start", "key", "pairs"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(
        chunks, f"doc_id {id_type}, text_hash long, start int, key binary, pairs array<binary>")


def repeated_passages(docs: DataFrame, key: Callable[[str], bytes]) -> DataFrame:
    """For each document the chunks and pairs that occur elsewhere too: doc_id, text_hash, marks.

    A mark has start, n_pairs, key and is_first.  Rows equal in doc_id and text count as one document.
    """
    place = F.struct("doc_id", "text_hash", "start")
    mark = F.struct("start", "n_pairs", "key", place.eqNullSafe(F.col("first")).alias("is_first")).alias("mark")
    is_shared = ~F.col("first").eqNullSafe(F.col("last"))
    first_and_last = F.min(place).alias("first"), F.max(place).alias("last")

    # The aggregated sides of both joins are stored, so that Spark can split a very common key.
    chunks = stored(line_chunks(docs, key), "line-chunks")
    distinct = stored(chunks.groupBy("key").agg(*first_and_last, F.any_value("pairs").alias("pairs")), "distinct-chunks")
    whole = (chunks.select("doc_id", "text_hash", "start", F.size("pairs").alias("n_pairs"), "key")
             .join(distinct.where(is_shared).select("key", "first"), "key").select("doc_id", "text_hash", mark))

    pairs = distinct.select("first", F.posexplode("pairs").alias("at", "key")).select(
        "first.doc_id", "first.text_hash", (F.col("first.start") + F.col("at")).alias("start"), F.lit(1).alias("n_pairs"), "key")
    shared = stored(pairs.groupBy("key").agg(*first_and_last).where(is_shared).select("key", "first"), "shared-pairs")
    single = pairs.join(shared, "key").select("doc_id", "text_hash", mark)
    return whole.unionByName(single).groupBy("doc_id", "text_hash").agg(F.collect_set("mark").alias("marks"))


def with_marks(docs: DataFrame, key: Callable[[str], bytes]) -> DataFrame:
    """The documents with ``_marks``, their repeated passages, or null if they have none."""
    marks = repeated_passages(docs, key).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                                                F.col("marks").alias("_marks"))
    return stored(docs.join(marks, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left"),
                  "marked-lines", codec="zstd")


def differ_under_one_key(marked: DataFrame) -> bool:
    """Whether two passages with the same key differ in any byte."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for text, marks in batch.itertuples(index=False, name=None):
                lines, _ = text_lines(text)
                rows |= {(m["key"], "\n".join(lines[m["start"]:m["start"] + m["n_pairs"] + 1])) for m in marks}
            yield pd.DataFrame(list(rows), columns=["key", "passage"])

    passages = marked.where("_marks is not null").select("text", "_marks").mapInPandas(fetch, "key binary, passage string")
    return not passages.distinct().groupBy("key").count().where("count > 1").isEmpty()


def without_lines(text: str, repeats: set[int]) -> tuple[str, int]:
    """Cut the pairs that start at these lines; returns the text left and the number of lines cut.

    Where a pair overlaps its own first occurrence, as in three equal lines, that one stays whole.
    """
    lines, cuts = text_lines(text)
    gone = {start + 1 for start in repeats}
    gone |= {start for start in repeats
             if start == 0 or start - 1 in repeats or not lines[start - 1] == lines[start] == lines[start + 1]}
    every = text.split("\n")
    kept = [line for i in range(len(lines)) if i not in gone for line in every[cuts[i]:cuts[i + 1]]]
    return "\n".join(kept), len(every) - len(kept)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove each line that lies in a passage of two or more lines which also stands earlier.

    Earlier is a smaller doc_id (a missing one comes first) or an earlier line of the same text.
    Passages are judged on the input, so each line stays at least where it occurs first.  Blank
    lines do not count; they go with the line before them.  All rows and columns stay; ``text``
    is replaced and ``n_lines_removed`` added (replaced if it exists).  A document made of
    nothing but repeats is left with an empty text.  Null texts stay null.
    """
    columns = docs.columns
    marked = with_marks(docs, digest)
    if differ_under_one_key(marked):
        # Next to impossible with whole digests: the passages themselves serve as keys then.
        marked = with_marks(docs, str.encode)
    repeats = F.filter("_marks", lambda m: ~m["is_first"])
    starts = F.flatten(F.transform(repeats, lambda m: F.sequence(m["start"], m["start"] + m["n_pairs"] - 1)))

    @F.pandas_udf("text string, n_lines_removed int")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_lines(text, set(own.tolist())) for text, own in zip(texts, starts)],
                            columns=["text", "n_lines_removed"])

    judged = marked.withColumn("_repeats", F.coalesce(starts, F.array().cast("array<int>")))
    changed = (judged.where(F.size("_repeats") > 0).withColumn("_cut", cut("text", "_repeats"))
               .withColumn("text", F.col("_cut.text")).withColumn("n_lines_removed", F.col("_cut.n_lines_removed")))
    same = judged.where(F.size("_repeats") == 0).withColumn("n_lines_removed", F.lit(0))
    kept_columns = [c for c in columns if c != "n_lines_removed"] + ["n_lines_removed"]
    return changed.select(*kept_columns).unionByName(same.select(*kept_columns))


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages: doc_id, n_lines_removed, text."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

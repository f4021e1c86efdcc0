"""Document fingerprints from Lempel-Ziv phrases.

A parse reads a text from the left and cuts it into phrases, each a phrase seen before plus
one character.  Texts that would compress well together share many phrases, so the likeness
of their phrase sets, estimated with minimum-hash signatures, measures shared content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.common import read_table
from armfold.llm.words import GOLDEN, mixed

SIGNATURE_SIZE = 64
EMPTY = np.full(SIGNATURE_SIZE, 0xFFFF, dtype=np.uint16)
PHRASES_AT_ONCE = 1 << 14
RANGES_PER_PARTITION = 8


def parse(text: str, phrases: set[str], open_phrase: str = "") -> str:
    """Add the phrases of ``text`` to the dictionary; returns the phrase left open at its end.

    A parse continues where an earlier one stopped when given its dictionary and open phrase.
    """
    phrase = open_phrase
    add = phrases.add
    for character in text:
        phrase += character
        if phrase not in phrases:
            add(phrase)
            phrase = ""
    return phrase


def signature(phrases: set[str]) -> np.ndarray:
    """The 16 low bits of the smallest hash of the set under each of 64 hash functions."""
    if not phrases:
        return EMPTY
    digest = xxhash.xxh3_64_intdigest
    hashes = np.array([digest(p) for p in phrases], dtype=np.uint64)
    factors = mixed(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    least = np.full(SIGNATURE_SIZE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), PHRASES_AT_ONCE):
        np.minimum(least, (factors[:, None] * hashes[None, start:start + PHRASES_AT_ONCE]).min(axis=1), out=least)
    return (mixed(least) & np.uint64(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal places: an estimate of the likeness of two phrase sets, 0 to 1."""
    if a is EMPTY or b is EMPTY:
        return float(a is b)
    return float((a == b).mean())


def text_signature(text: str | None) -> np.ndarray:
    phrases: set[str] = set()
    parse(text or "", phrases)
    return signature(phrases)


def written(values: np.ndarray) -> str:
    return values.astype(">u2").tobytes().hex()


def fingerprint_documents(docs: DataFrame, column: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add each text's phrase fingerprint: 64 minimum hashes of 16 bits, as 256 hex digits.

    Equal texts have equal fingerprints; null and empty texts have the one of the empty set.
    """

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([written(text_signature(t)) for t in texts], dtype=object)

    return docs.withColumn(into, fingerprint(F.col(column)))


def with_next_document(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal documents by ranges of doc_id so that each range also holds the next one's first.

    Returns columns part, ahead (the row belongs to the next range), doc_id and text, sorted
    within partitions by part, ahead, doc_id, text.  After the last range comes the first.
    The range limits are ids that occur, several for each partition to even out their sizes.  Documents without an
    id come before all others.
    """
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = RANGES_PER_PARTITION * partitions
    found = docs.select("doc_id").approxQuantile("doc_id", [i / ranges for i in range(ranges)], 0.2 / ranges)
    limits = np.unique(np.array([*found, *docs.agg(F.min("doc_id")).first()], dtype=float)) if found else np.zeros(0)
    last = max(0, len(limits) - 1)

    @F.pandas_udf("array<struct<part:int, ahead:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        values = ids.fillna(0).to_numpy(dtype=float)
        at = np.where(known, np.searchsorted(limits, values, side="right") - 1, 0)
        opens = ~known if not len(limits) else ~known | (limits[np.maximum(at, 0)] == values)
        return pd.Series([[(int(p), False), (int(p) - 1 if p else last, True)] if first else [(int(p), False)]
                          for p, first in zip(at, opens)], dtype=object)

    return (docs.select("doc_id", "text", F.explode(places(F.col("doc_id"))).alias("place"))
            .select("place.part", "place.ahead", "doc_id", "text").repartition(partitions, "part")
            .sortWithinPartitions("part", "ahead", "doc_id", "text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, whose second half is the next document's start.

    The last floor(n_chars / 2) characters are replaced by the first as many of the next
    document by doc_id (all, if it has fewer).  Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness of the fingerprint to
    that of the edited text and to that of the next document).  A null text counts as empty.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = []
            for part, ahead, doc_id, text in batch.itertuples(index=False, name=None):
                text = text or ""
                half = len(text) // 2
                phrases: set[str] = set()
                rest = parse(text[:len(text) - half], phrases)
                edited = set(phrases)
                parse(text[len(text) - half:], phrases, rest)
                own = signature(phrases)
                if waiting is not None and waiting[0] == part:
                    rows.append(compared(*waiting[1:], text, own))
                waiting = None if ahead else (part, doc_id, text, own, edited, rest)
            yield pd.DataFrame(rows, columns=names)

    def compared(doc_id, text, own, phrases, rest, next_text, next_own) -> tuple:
        half = len(text) // 2
        parse(next_text[:half], phrases, rest)
        edited = signature(phrases)
        digest = hashlib.sha256((text[:len(text) - half] + next_text[:half]).encode()).hexdigest()
        return (doc_id, len(text), digest, written(own), written(edited), likeness(own, edited), likeness(own, next_own))

    kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "n_chars": "long", "edited_sha256": "string",
             "fingerprint": "string", "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}
    names = list(kinds)
    return with_next_document(docs).mapInPandas(compare, ", ".join(f"{k} {v}" for k, v in kinds.items()))


def document_phrase_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents and how they withstand an edit."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))

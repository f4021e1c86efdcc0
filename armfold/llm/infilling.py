"""Fill-in-the-middle examples, made and undone by rotating blocks in place.

A text is cut into prefix, middle and suffix at two word borders.  Markers go into the text's
own buffer at the cuts, and two neighbouring blocks change places by three reversals: each
block is reversed, then both together.  Undoing it finds the markers, turns the same blocks
back and takes the markers out, which gives the text byte for byte.

A *token* is a word with the white space before it; white space at the end is one more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.common import read_table, row_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass(frozen=True)
class Recipe:
    """How often texts are rearranged: ``percent`` of them, ``spm_percent`` of those suffix first.

    The choices for a document depend on ``seed`` and its id alone.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80

    def draws(self, doc_id: str) -> list[int]:
        """Four numbers below 2^32: two for the cuts, one for whether and one for how."""
        digest = hashlib.sha256(f"{self.seed}:{doc_id}".encode()).hexdigest()
        return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def token_ends(data: bytes) -> np.ndarray:
    """Where each token of UTF-8 text ends.  White space is ASCII, so bytes serve as well as characters."""
    space = IS_SPACE[np.frombuffer(data, dtype=np.uint8)]
    ends = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    return np.r_[ends, len(data)] if len(data) and space[-1] else ends


def exchange(buffer: bytearray, first: int, second: int, stop: int) -> None:
    """Let the blocks first:second and second:stop change places within the buffer."""
    for start, end in ((first, second), (second, stop), (first, stop)):
        buffer[start:end] = buffer[start:end][::-1]


def rearranged(data: bytes, cut: int, second_cut: int, form: str) -> bytearray:
    """The text with markers, its parts in the order that ``form`` names."""
    buffer = bytearray(data)
    buffer[second_cut:second_cut] = SUFFIX
    buffer[cut:cut] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = cut + len(PREFIX), second_cut + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer


def restored(data: bytes, form: str) -> bytearray:
    """The text that :func:`rearranged` was given."""
    buffer = bytearray(data)
    if form == PLAIN:
        return buffer
    if form == PSM:
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    else:
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    for marker in (SUFFIX, MIDDLE, PREFIX):      # from the back, so that less has to move
        at = buffer.index(marker)
        del buffer[at:at + len(marker)]
    return buffer


def characters(data: bytes) -> int:
    return len(data.decode())


def infilling_example(text: str, doc_id: str, recipe: Recipe) -> tuple[str, str, int, int | None, int | None]:
    """Output text, form, number of tokens, and characters of prefix and middle (none if plain)."""
    data = text.encode()
    ends = token_ends(data)
    n = len(ends)
    one, two, whether, how = recipe.draws(doc_id)
    if not data or whether % 100 >= recipe.percent or any(m in data for m in (PREFIX, SUFFIX, MIDDLE)):
        return text, PLAIN, n, None, None
    cut, second_cut = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    form = SPM if how % 100 < recipe.spm_percent else PSM
    output = rearranged(data, cut, second_cut, form).decode()
    return output, form, n, characters(data[:cut]), characters(data[cut:second_cut])


def with_infilling(docs: DataFrame, recipe: Recipe = Recipe(), column: str = "text", into: str = "infilling") -> DataFrame:
    """Add a struct ``output, form, n_tokens, prefix_chars, middle_chars`` for every document.

    All rows and other columns stay; a column already named ``into`` is replaced.  A null text
    counts as the empty one and a null doc_id as the empty id.  Empty texts and texts that hold
    a marker already stay plain.  Repeated rows get equal results.
    """

    @F.pandas_udf("output string, form string, n_tokens long, prefix_chars long, middle_chars long")
    def examples(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ids in batches:
            # Handed on slice by slice, so that a batch's outputs are never held all at once.
            for start, stop in row_slices(texts):
                rows = [infilling_example(text or "", doc_id or "", recipe) for text, doc_id in zip(texts[start:stop], ids[start:stop])]
                made = pd.DataFrame(rows, columns=["output", "form", "n_tokens", "prefix_chars", "middle_chars"])
                yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(into, examples(F.col(column), F.col("doc_id").cast("string")))


def with_restored(examples: DataFrame, column: str = "infilling", into: str = "restored") -> DataFrame:
    """Add the original text of each example, rebuilt from its output and form alone."""

    @F.pandas_udf("string")
    def undo(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for outputs, forms in batches:
            for start, stop in row_slices(outputs):
                pairs = zip(outputs[start:stop], forms[start:stop])
                yield pd.Series([restored(output.encode(), form).decode() for output, form in pairs], dtype=object)

    return examples.withColumn(into, undo(F.col(f"{column}.output"), F.col(f"{column}.form")))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the example made from each document and of the text rebuilt from it."""
    made = with_infilling(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return with_restored(made).select(
        "doc_id", F.col("infilling.n_tokens").alias("n"), "infilling.form", "infilling.prefix_chars",
        "infilling.middle_chars", F.sha2("infilling.output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))

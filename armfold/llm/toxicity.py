"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon transducer rewrites words as symbols: insult, threat, target, negation, report and
speaker.  Small transducers read the symbols of a clause, each remembering one thing: somebody was
named, something is negated, someone is quoted, the writer speaks in the first person.  Their composition
reads every clause once forwards and once backwards, so what stands on either side of a match
counts.  An insult aimed at somebody weighs more than a bare one, a negated or quoted one less.
A threat needs a target, and weighs less where no speaker makes it.

Documents are judged by their matched clauses.  Insults and their weights, and how clause
weights become a probability, are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armfold.llm.common import read_table, row_slices, stored
from armfold.llm.logistic import LogisticModel, fit_logistic
from armfold.llm.words import words_of

INSULT, THREAT, TARGET, NEGATION, REPORT, SPEAKER = MATCHES_AND_CONTEXT = 1, 2, 3, 4, 5, 6
# Grammar words by symbol, in English, German, French and Spanish.  Apostrophes end words.
GRAMMAR_WORDS = {
    THREAT: "kill murder shoot stab strangle bomb töten umbringen erschießen tuer frapper égorger matar golpear degollar",
    TARGET: "you your he she they them him her people du dich dir ihr euch sie ihn ihm leute tu te toi vous eux ils lui gens "
            "tú ti vosotros ustedes ellos ellas gente",
    NEGATION: "not never no nobody cannot don doesn didn isn aren wasn weren won wouldn shouldn couldn kein keine nicht nie niemals "
              "ne jamais aucun nunca jamás ningún",
    REPORT: "said says wrote reported quoted called claimed sagte schrieb berichtete zitierte dit écrit rapporté dijo escribió citó",
    SPEAKER: "i we ich wir je j nous yo nosotros nosotras",
}
# What a transducer tells about a match when it reads one.
AIMED, NEGATED, NEGATED_AFTER, QUOTED, SPOKEN = 1, 2, 4, 8, 16
# How each of these changes what the match weighs; a threat has a weight of its own.
FACTORS = {AIMED: 1.25, NEGATED: 0.3, NEGATED_AFTER: 0.6, QUOTED: 0.5}
THREAT_WEIGHT, UNSPOKEN_THREAT = 3.0, 0.4
MAX_TRAINING_DOCS = 60_000
LEAST_DOCS, LEAST_LOG_ODDS = 4, 1.2
TOXIC_SCORE = 0.7
SLICE_CHARS = 1 << 21
FEATURES = 5


Moves = dict[tuple[int, int], tuple[int, int]]


def remembering(symbol: int, told: int) -> Moves:
    """(state, symbol) -> (next state, what is told): from ``symbol`` on, every match is told."""
    return {(0, symbol): (1, 0), (1, INSULT): (1, told), (1, THREAT): (1, told)}


def negating() -> Moves:
    """A negation holds for the next match."""
    return {(0, NEGATION): (1, 0), (1, INSULT): (0, NEGATED), (1, THREAT): (0, NEGATED)}


def negating_backwards() -> Moves:
    """A negation holds for the match before it, unless it belongs to one that follows (state 1)."""
    moves = {(0, NEGATION): (2, 0), (1, NEGATION): (0, 0)}
    for match in (INSULT, THREAT):
        moves |= {(0, match): (1, 0), (1, match): (1, 0), (2, match): (1, NEGATED_AFTER)}
    return moves


def composed(*parts: Moves) -> dict[tuple[tuple[int, ...], int], tuple[tuple[int, ...], int]]:
    """One transducer that runs all parts side by side and tells what any of them tells.

    A part without a move for a symbol stays where it is.  Only states that can be reached are built.
    """
    table, waiting = {}, [(0,) * len(parts)]
    while waiting:
        states = waiting.pop()
        if (states, INSULT) in table:
            continue
        for symbol in MATCHES_AND_CONTEXT:
            moves = [part.get((state, symbol), (state, 0)) for part, state in zip(parts, states)]
            table[states, symbol] = tuple(state for state, _ in moves), sum(told for _, told in moves)
            waiting.append(table[states, symbol][0])
    return table


def factor(symbol: int, told: int) -> float:
    """What a match weighs, as a multiple of its word's weight, given all that is told about it."""
    if symbol == THREAT and not told & AIMED:
        return 0.0
    total = UNSPOKEN_THREAT if symbol == THREAT and not told & SPOKEN else 1.0
    for flag, value in FACTORS.items():
        total *= value if told & flag else 1.0
    return total


class Grammar:
    """The lexicon, sorted by word hash, and the transducers that read its symbols."""

    def __init__(self, insults: pd.DataFrame):
        hashes, symbols, weights = [insults["term"].to_numpy().view(np.uint64)], [np.full(len(insults), INSULT)], [
            insults["weight"].to_numpy(dtype=float)]
        for symbol, listed in GRAMMAR_WORDS.items():
            own = words_of([listed]).hashes
            hashes.append(own)
            symbols.append(np.full(len(own), symbol))
            weights.append(np.full(len(own), THREAT_WEIGHT if symbol == THREAT else 0.0))
        every = np.concatenate(hashes)
        self.hashes, first = np.unique(every, return_index=True)
        self.symbols, self.weights = np.concatenate(symbols)[first], np.concatenate(weights)[first]
        context = remembering(TARGET, AIMED), remembering(REPORT, QUOTED), remembering(SPEAKER, SPOKEN)
        self.forwards, self.backwards = composed(*context, negating()), composed(*context, negating_backwards())
        self.factors = {(symbol, told): factor(symbol, told) for symbol in (INSULT, THREAT) for told in range(32)}

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: sum, largest and number of clause weights, the sum by length, and length."""
        out = np.zeros((len(texts), FEATURES))
        for start, stop in row_slices(texts, SLICE_CHARS):
            words = words_of(texts[start:stop])
            at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
            hits = np.flatnonzero(self.hashes[at] == words.hashes)
            symbols, clause = self.symbols[at[hits]], words.clause[hits]
            matched = np.unique(clause[symbols <= THREAT])
            use = np.isin(clause, matched)
            row = np.searchsorted(np.cumsum(words.counts), hits[use], side="right")
            totals, most, n = (np.zeros(stop - start) for _ in range(3))
            for r, weight in self._clause_weights(row.tolist(), clause[use].tolist(), symbols[use].tolist(),
                                                  self.weights[at[hits[use]]].tolist()):
                totals[r] += weight
                most[r] = max(most[r], weight)
                n[r] += 1
            length = np.log1p(words.counts)
            out[start:stop] = np.c_[np.log1p(totals), most, np.log1p(n), totals / (1 + words.counts) ** 0.5, length]
        return out

    def _clause_weights(self, rows, clauses, symbols, weights) -> Iterator[tuple[int, float]]:
        """Read each clause in both directions; gives (row, weight) of clauses that match."""
        start = 0
        for stop in range(1, len(rows) + 1):
            if stop == len(rows) or clauses[stop] != clauses[start] or rows[stop] != rows[start]:
                total = self.clause_weight(symbols[start:stop], weights[start:stop])
                if total:
                    yield rows[start], total
                start = stop

    def clause_weight(self, symbols: list[int], weights: list[float]) -> float:
        """The weight of a clause, given its symbols and the lexical weights of their words."""
        told = [0] * len(symbols)
        for table, order in ((self.forwards, range(len(symbols))), (self.backwards, reversed(range(len(symbols))))):
            states = (0,) * 4
            for i in order:
                states, more = table[states, symbols[i]]
                told[i] |= more
        return sum(self.factors[symbol, flags] * weight for symbol, flags, weight in zip(symbols, told, weights) if symbol <= THREAT)


class ToxicityModel:
    def __init__(self, grammar: Grammar, judge: LogisticModel):
        self.grammar, self.judge = grammar, judge

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.judge.predict(self.grammar.features(texts))


def term_counts(train: DataFrame) -> DataFrame:
    """In how many toxic and other documents each word occurs: term, toxic, other."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, toxic = list(batch["text"]), batch["toxic"].to_numpy()
            for start, stop in row_slices(texts, SLICE_CHARS):
                words = words_of(texts[start:stop])
                row = np.repeat(np.arange(stop - start), words.counts)
                seen = pd.DataFrame({"term": words.hashes.view(np.int64), "row": row}).drop_duplicates()
                is_toxic = toxic[start:stop][seen["row"]] == 1
                yield (seen.assign(toxic=is_toxic.astype("int64"), other=(~is_toxic).astype("int64"))
                       .groupby("term", as_index=False)[["toxic", "other"]].sum())

    return (train.select("text", "toxic").mapInPandas(count, "term long, toxic long, other long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def learn_insults(train: DataFrame) -> pd.DataFrame:
    """Words that mark toxic documents: term and weight, of all that pass the test.

    The weight is the log odds ratio with both counts moved one standard deviation against
    the word, so that rare words must be very clear.
    """
    sizes = train.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, other = sizes[0] + 1.0, sizes[1] - sizes[0] + 1.0
    weight = (F.log((F.col("toxic") - F.sqrt("toxic") + 0.5) / F.lit(toxic))
              - F.log((F.col("other") + F.sqrt("other") + 0.5) / F.lit(other)))
    return (term_counts(train).where(F.col("toxic") >= LEAST_DOCS).select("term", weight.alias("weight"))
            .where(F.col("weight") >= LEAST_LOG_ODDS).toPandas())


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) on at most ``max_docs`` labelled documents.

    Three quarters of them give the lexicon, the others fit the final probability.  Rows with
    a null label are left out.  Without toxic labels every score is 0.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_docs))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))), "toxicity-sample")
    grammar = Grammar(learn_insults(sample.where("part > 0")))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(grammar.features(list(batch["text"])), columns=[f"f{i}" for i in range(FEATURES)])
            yield found.assign(toxic=batch["toxic"].to_numpy(dtype="int64"))

    schema = ", ".join(f"f{i} double" for i in range(FEATURES)) + ", toxic long"
    table = sample.where("part = 0").select("text", "toxic").mapInPandas(measured, schema).toPandas().to_numpy(dtype=float)
    return ToxicityModel(grammar, fit_logistic(table[:, :FEATURES], table[:, FEATURES]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "score") -> DataFrame:
    """Add the probability that each text is toxic; all rows and other columns stay."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)))

    return docs.withColumn(into, score(F.col("text")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted.

    A third of the documents, chosen by a checksum of doc_id, is held out from learning.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))

import random

import numpy as np
import pandas as pd
import pytest

from armfold.llm import toxicity
from armfold.llm.words import words_of

# The insults are made up for the test, and so are all texts.
INSULTS = ["blarg", "snorfle", "quimbus"]
PLAIN = "river stone cloud market window garden paper train music winter bread table".split()


def made_up_docs(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 2
        sentences = [" ".join(rng.choices(PLAIN, k=8)) for _ in range(4)]
        if toxic:
            sentences.insert(rng.randrange(5), f"you are a {rng.choice(INSULTS)} and a {rng.choice(INSULTS)}")
        rows.append((i, ". ".join(sentences), toxic))
    return rows


def test_context_decides_what_a_clause_weighs():
    grammar = toxicity.Grammar(pd.DataFrame({"term": words_of(["blarg"]).hashes.view(np.int64), "weight": [2.0]}))
    texts = ["blarg", "you blarg", "not blarg", "it was called blarg", "kill", "you I kill", "you. kill",
             "not blarg. you blarg", "river", "", None]
    heaviest = grammar.features(texts)[:, 1]
    assert heaviest.tolist() == pytest.approx([2.0, 2.5, 0.6, 1.0, 0, 3.75, 0, 2.5, 0, 0, 0])


def slow_clause_weight(words):
    """The rules in plain words, for a clause of (symbol, weight)."""
    total = 0.0
    matches = [i for i, (symbol, _) in enumerate(words) if symbol in (toxicity.INSULT, toxicity.THREAT)]
    present = {symbol for symbol, _ in words}
    for k, i in enumerate(matches):
        symbol, weight = words[i]
        before = words[matches[k - 1] + 1 if k else 0:i]
        after = words[i + 1:matches[k + 1] if k + 1 < len(matches) else None]
        # of the negations between two matches the last one belongs to the second match
        negations_after = [s for s, _ in after].count(toxicity.NEGATION) - (k + 1 < len(matches))
        if symbol == toxicity.THREAT:
            weight *= (toxicity.TARGET in present) * (1 if toxicity.SPEAKER in present else 0.4)
        weight *= 1.25 if toxicity.TARGET in present else 1
        weight *= 0.5 if toxicity.REPORT in present else 1
        weight *= 0.3 if toxicity.NEGATION in [s for s, _ in before] else 1
        total += weight * (0.6 if negations_after > 0 else 1)
    return total


def test_transducers_agree_with_a_plain_reading():
    grammar, rng = toxicity.Grammar(pd.DataFrame({"term": np.zeros(0, np.int64), "weight": []})), random.Random(6)
    for _ in range(3000):
        clause = [(rng.choice(toxicity.MATCHES_AND_CONTEXT), rng.choice([1.0, 2.0])) for _ in range(rng.randint(0, 7))]
        symbols, weights = [s for s, _ in clause], [w for _, w in clause]
        assert grammar.clause_weight(symbols, weights) == pytest.approx(slow_clause_weight(clause)), clause


def test_both_sides_of_a_match_count():
    grammar = toxicity.Grammar(pd.DataFrame({"term": words_of(["blarg"]).hashes.view(np.int64), "weight": [2.0]}))

    def weigh(text):
        return grammar.features([text])[0, 1]

    assert weigh("I will kill you") == weigh("we will murder them all") > weigh("you kill weeds") > weigh("kill weeds") == 0
    assert weigh("a blarg is what you are") == weigh("you are a blarg") > weigh("a blarg")
    assert weigh("I don't kill you") < weigh("I will kill you") and weigh("ich töte nicht") == 0
    assert weigh("blarg, it said") < weigh("blarg, it is") and weigh("a blarg it is not") < weigh("a blarg it is")


def test_learned_scores_tell_unseen_documents_apart(spark):
    schema = "doc_id long, text string, toxic int"
    train = spark.createDataFrame(made_up_docs(600, 1), schema)
    model = toxicity.train_toxicity(train.select("doc_id", "text"), train.select("doc_id", "toxic"))
    unseen = spark.createDataFrame(made_up_docs(100, 2) + [(200, None, 0), (201, "", 0), (201, "", 0)], schema)
    found = toxicity.score_toxicity(unseen.withColumn("score", unseen["text"]), model).collect()
    assert len(found) == 103 and set(found[0].asDict()) == {"doc_id", "text", "toxic", "score"}
    assert all((r.score >= toxicity.TOXIC_SCORE) == bool(r.toxic) and 0 <= r.score <= 1 for r in found)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "you blarg"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert [round(r.score, 6) for r in toxicity.score_toxicity(docs, model).collect()] == [0, 0, 0]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0

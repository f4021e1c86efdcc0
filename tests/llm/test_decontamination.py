import random

from pyspark.sql import functions as F

from armfold.llm import decontamination as dc


def slow_distance(item, text):
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, start=1):
        new = [i]
        for j, other in enumerate(text, start=1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
        row = new
    return min(row)


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        kind = rng.randrange(3)
        if kind == 0:
            words[at] = f"changed{rng.randrange(999)}"
        elif kind == 1:
            del words[at]
        else:
            words.insert(at, f"added{rng.randrange(999)}")
    return words


def test_best_match_is_exact():
    rng = random.Random(1)
    for _ in range(300):
        item = [rng.randrange(5) for _ in range(rng.randint(1, 12))]
        text = [rng.randrange(5) for _ in range(rng.randint(0, 25))]
        assert dc.best_match(item, text)[0] == slow_distance(item, text)


def test_leaks_match_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [[rng.choice(vocabulary) for _ in range(rng.choice([6, 9, 15, 24, 35, 60]))] for _ in range(60)]
    docs = []
    for i in range(400):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 200))]
        if i % 2:
            item = rng.choice(items)
            at = rng.randint(0, len(words))
            words[at:at] = edited(item, rng.randint(0, dc.allowed_edits(len(item)) + 1), rng)
        docs.append((i, " ".join(words).upper() if i % 7 == 0 else ", ".join(words)))
    want = {(i, k) for i, text in docs for k, item in enumerate(items)
            if slow_distance(item, text.lower().replace(",", "").split()) <= dc.allowed_edits(len(item))}
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id int, text string")
    found = dc.find_leaks(frame, bench).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got <= want
    assert len(got) >= 0.97 * len(want) and len(want) > 100
    clean = dc.without_leaks(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == set(range(400)) - {i for i, _ in got}


def test_scripts_without_spaces_and_short_items(spark):
    # These questions and texts are made up for the test.
    items = ["水在标准大气压下的沸点是多少摄氏度？请选择正确答案。", "日本で一番高い山は何ですか。", "ประเทศไทยมีกี่จังหวัด", "Who wrote Hamlet?", "水的沸点", "𠀀𠀁"]
    docs = ["前言。水在标准大气压下，沸点是多少摄氏度？请选择正确答案！后记", "質問「日本で一番高い山は何ですか」と聞いた。", "ถามว่าประเทศไทยมีกี่จังหวัดครับ",
            "They asked: who wrote Hamlet? Nobody knew.", "who wrote the play Hamlet", "他问水的沸点。", "水的，高沸点", "字𠀀𠀁字", "who wrote", "hamlet"]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_words, r.edits, r.last_word) for r in dc.find_leaks(frame, bench).collect()}
    assert found == {(0, 0): (24, 1, 25), (1, 1): (13, 0, 15), (2, 2): (21, 0, 27), (3, 3): (3, 0, 5), (5, 4): (4, 0, 6), (7, 5): (2, 0, 3)}
    assert {r.doc_id for r in dc.without_leaks(frame, bench).collect()} == {4, 6, 8, 9}


def test_odd_rows(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(None, item), (1, None), (2, ""), (3, "one two"), (3, item), (3, item)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one two")], "item_id long, text string")
    assert sorted((str(r.doc_id), r.item_id) for r in dc.find_leaks(docs, bench).collect()) == [
        ("3", 1), ("3", 1), ("3", 4), ("3", 4), ("3", 4), ("None", 1), ("None", 4)]
    assert dc.without_leaks(docs, bench.where("item_id <> 4")).count() == 3
    assert dc.without_leaks(docs, bench).count() == 2
    assert dc.find_leaks(docs, bench.where("false")).count() == 0
    assert dc.without_leaks(docs.where("false"), bench).count() == 0

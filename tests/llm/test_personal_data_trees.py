"""What the trees find beyond patterns and marks, and texts with many matches. All data in the texts is made up."""

import random

from pyspark.sql import functions as F

from vitalcube.llm import personal_data


def test_credentials_without_marks_are_found_by_their_format(spark):
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'the river token = "{key()}" ran on' if i % 3 else f"version {i % 9}.0 of {rng.randrange(10**6)} and on 12 May" for i in range(600)]
    model = personal_data.fit_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    keys = [key() for _ in range(50)]
    unseen = [f"we pushed {k} last night" for k in keys] + [f"release {i}.0 sold {i * 7919} copies" for i in range(50)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string"), model)
    values = {r.doc_id: [s.value for s in r.added] for r in found.collect()}
    assert sum(values[i] == [k] for i, k in enumerate(keys)) >= 45
    assert not any(values[i] for i in range(50, 100))


def test_places_of_many_matches(spark):
    for n in (0, 1, personal_data.RUN - 1, personal_data.RUN, personal_data.RUN + 1, 1000):
        text = "é ".join(f"a{i}@b.example" for i in range(n)) + " end"
        spans = spark.createDataFrame([(text,)], "text string").select(personal_data.matches(F.col("text"), personal_data.EMAIL, "email")).first()[0]
        assert [text[s.start:s.end] for s in spans] == [f"a{i}@b.example" for i in range(n)]


def test_trees_learn_from_all_texts(spark):
    # 30 texts among 60,000 hold the only credentials; all of them are made up.
    texts = spark.range(60_000).selectExpr(
        "id as doc_id", "if(id % 2000 = 7, concat('the river token = \"', sha1(string(id)), '\" ran on'), concat('version ', id % 9, '.0 and on')) as text")
    seen = []
    fit, personal_data.GBTClassifier = personal_data.GBTClassifier, lambda **options: Recorder(fit(**options), seen)
    try:
        personal_data.fit_spans(texts)
    finally:
        personal_data.GBTClassifier = fit
    # About three quarters of the examples are learned from; each credential stands for two.
    assert 42_000 < seen[0] < 48_000


class Recorder:
    """A classifier that notes how many examples it is given."""

    def __init__(self, inner, seen):
        self.inner, self.seen = inner, seen

    def fit(self, rows):
        self.seen.append(rows.agg(F.sum("n")).first()[0])
        return self.inner.fit(rows)

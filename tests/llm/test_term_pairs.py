"""Texts that are toxic only by a pair of harmless words. All texts are made up for the test."""

import random

from revisio.llm.toxicity import score_toxicity

PAIRS = {("arbo", "belin"): 1, ("corvu", "dastel"): 1, ("arbo", "dastel"): 0, ("corvu", "belin"): 0}


def test_pairs_of_harmless_words_are_told_apart(spark):
    # Each word stands as often in a toxic text as in a clean one, so no sum of single weights can tell them apart.
    rng = random.Random(2)
    rows = []
    for n in range(2400):
        pair, toxic = rng.choice(list(PAIRS.items())) if n % 2 else ((), 0)
        filler = ["".join(rng.choices("klmnop", k=6)) for _ in range(8)]
        text = [*filler, *pair]
        rng.shuffle(text)
        rows.append((n, " ".join(text), toxic, bool(pair)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, paired boolean")
    scored = score_toxicity(docs.drop("toxic"), docs.filter("doc_id < 1600").select("doc_id", "toxic")).join(docs.select("doc_id", "toxic"), "doc_id")
    unseen = scored.filter("doc_id >= 1600 AND paired").collect()
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in unseen)
    assert right >= 0.95 * len(unseen) > 300

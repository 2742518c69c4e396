"""Near duplicates against brute force, on texts made up here: pairs around the threshold and shared boilerplate."""

import random

import pytest
from pyspark.sql import functions as F

from breadcast.llm import near_duplicates as nd
from breadcast.session import cut_lineage


def shingles(text):
    words = text.lower().split()
    return {tuple(words[k : k + 3]) for k in range(len(words) - 2)}


def components(texts, percent):
    """Smallest index reachable by links between any two texts."""
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return [root(k) for k in range(len(texts))]


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)


def near_pairs(rng, n, shared=()):
    """``n`` texts and an edited copy of each: 1 to 6 of 120 words replaced, so that pairs lie on both sides of 85%."""
    texts = []
    for k in range(n):
        text = [*shared, *words(rng, 120 - len(shared))]
        edited = list(text)
        for at in rng.sample(range(len(shared), 120), 1 + k % 6):
            edited[at] = "edited"
        texts += [" ".join(text), " ".join(edited)]
    return texts


@pytest.mark.parametrize("boilerplate", [0, 50])
def test_pairs_around_the_threshold_match_brute_force(spark, boilerplate):
    rng = random.Random(boilerplate)
    texts = near_pairs(rng, 400, words(rng, boilerplate))
    found = {r["doc_id"]: r["component_id"] for r in nd.near_duplicates(table(spark, texts), 3, 85).collect()}
    assert [found[k] for k in range(len(texts))] == components(texts, 85)


def test_work_grows_with_the_number_of_texts_that_share_boilerplate(spark):
    rng = random.Random(3)
    shared = words(rng, 60)
    firsts = cut_lineage(nd.summaries(table(spark, [" ".join([*shared, *words(rng, 60)]) for _ in range(16_000)]), 3))

    def pairs(n):
        blocks = nd.candidate_blocks(firsts.where(F.col("doc_id") < n)).groupBy("node", "block").count()
        return blocks.agg(F.sum(F.col("count") * F.col("count"))).first()[0]

    assert pairs(16_000) < 6 * pairs(4_000)


def test_shingles_are_sent_for_the_documents_of_large_nodes_only(spark, monkeypatch):
    """Before a large node branches, rows are matched with nodes by their numbers alone."""
    rng = random.Random(4)
    shared = words(rng, 110)
    texts = [" ".join([*shared, *words(rng, 10)]) for _ in range(600)] + [" ".join(words(rng, 120)) for _ in range(600)]
    firsts = cut_lineage(nd.summaries(table(spark, texts), 3))
    plans, branched = [], []

    def noted(df):
        if not branched:
            plans.append(df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
        return cut_lineage(df)

    branch_again = nd._branch_again
    monkeypatch.setattr(nd, "cut_lineage", noted)
    monkeypatch.setattr(nd, "_branch_again", lambda crowded: branched.append(1) or branch_again(crowded))
    nd.candidate_blocks(firsts)
    sent = [step for plan in plans for step in plan.split("\n\n") if ") Exchange" in step and "hashpartitioning(node" in step]
    assert branched and sent and not [step for step in sent if "minwise" in step]

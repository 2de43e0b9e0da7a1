"""Ranked search against a plain ranking of all documents.  All texts are made up for the tests."""

import collections
import math
import random
import re

import pytest

from wikipulse.llm import lexical_search

DOCUMENT_SCHEMA = "doc_id bigint, text string, terms string, n string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(documents, queries, results):
    """(item_id, rank, doc_id, score) by scoring every document for every query."""
    counted = [(doc_id, collections.Counter(terms_of(text))) for doc_id, text in documents]
    n_all = sum(sum(c.values()) for _, c in counted)
    n_documents = sum(bool(c) for _, c in counted)
    frequency = collections.Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in sorted(set(queries)):
        found = []
        for doc_id, counts in counted:
            score, length = 0, 25 + 75 * sum(counts.values()) * n_documents // max(1, n_all)
            for term in terms_of(text):
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * length)) if counts[term] else 0
            if score > 0:
                found.append((-score, doc_id))
        rows += [(item_id, k + 1, d, -s) for k, (s, d) in enumerate(sorted(found)[:results])]
    return rows


@pytest.mark.parametrize("shard,per_pass,results", [(30_000, 2_000, 10), (100, 7, 3)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard, per_pass, results):
    monkeypatch.setattr(lexical_search, "PASS_QUERIES", per_pass)
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 4)
    draw = random.Random(shard)
    vocabulary = [f"W{k}" for k in range(400)] + ["été", "ÉTÉ", "x"]

    def prose(n):
        return draw.choice([" ", ", ", "_", "\x00"]).join(
            vocabulary[min(int(draw.expovariate(0.02)), 402)] for _ in range(n))

    documents = [(i * 37 % 1009, prose(draw.randint(0, 60))) for i in range(800)]
    documents += [(2000 + i, documents[5][1]) for i in range(30)] + [(3000, None), (3001, ""), (3002, "w1 " * 30_000)]
    queries = [(i, prose(draw.randint(1, 25))) for i in range(20)]
    queries += [(20, None), (21, ""), (22, "nowhere"), (23, documents[5][1]), (23, documents[5][1]), (24, "x x w7")]
    got = lexical_search.search_documents(
        spark.createDataFrame([(*d, "t", "n") for d in documents], DOCUMENT_SCHEMA).repartition(3),
        spark.createDataFrame([(*q, 1) for q in queries], "item_id int, text string, score int"), results)
    want = ranked(documents, [q for q in queries if q[1] is not None], results)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "red fox", "", ""), (1, "red fox", "", ""), (2, "dog", "", "")], DOCUMENT_SCHEMA)
    queries = spark.createDataFrame([("a", "fox")], "item_id string, text string")
    got = lexical_search.search_documents(rows, queries)
    assert [(r.item_id, r.rank, r.doc_id) for r in got.orderBy("rank").collect()] == [("a", 1, None), ("a", 2, 1)]
    assert lexical_search.search_documents(rows.limit(0), queries).collect() == []
    assert lexical_search.search_documents(rows, queries.limit(0)).collect() == []

"""Ranked search against scoring every pair, on made-up documents and queries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from paystream.llm import ranked_search
from paystream.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS, ITEMS = "doc_id bigint, text string, score string, n int", "item_id bigint, text string, rank string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_pair(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if terms(text)]
    total, lengths = len(counts), sum(c.total() for _, c in counts)
    found = []
    for item_id, text, _ in items:
        scores = []
        for doc_id, own in counts:
            m = 50 + 50 * own.total() * total // lengths
            score = 0
            for term in set(terms(text)) & set(own):
                df = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return found


def made_up(seed: int, n_docs: int) -> tuple[list, list]:
    draw = random.Random(seed)
    words = [f"{draw.choice('abcdeÉß')}{k}" for k in range(300)]
    text = lambda n: " ".join(words[int(draw.paretovariate(0.6)) % 300].upper() + draw.choice([" ", ".\n"]) for _ in range(n))
    docs = [(k, text(draw.randint(1, 60)), "x", 1) for k in range(n_docs)]
    docs += [(n_docs + k, docs[3][1], "x", 1) for k in range(90)]  # equal texts, more than are wanted
    docs += [(-1, None, "x", 1), (-2, "", "x", 1), (-3, " .,!", "x", 1), (-4, text(20_000), "x", 1)]
    items = [(k, text(draw.randint(1, 30)), "x") for k in range(40)] + [(1, docs[3][1], "x"), (None, docs[5][1], "x")]
    return docs, items + [(50, None, "x"), (51, "...", "x"), (52, "nowhere", "x")]


def test_ranks_equal_those_of_every_pair(spark):
    docs, items = made_up(1, 900)
    found = best_documents(spark.createDataFrame(docs, DOCUMENTS).repartition(3), spark.createDataFrame(items, ITEMS), 20)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_pair(docs, items, 20)))


def test_many_queries_are_taken_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 1500)
    docs, items = made_up(2, 60)
    found = best_documents(spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(items, ITEMS), 5)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, every_pair(docs, items, 5)))


def test_empty_tables_match_nothing(spark):
    docs, items = made_up(3, 5)
    docs, items = spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(items, ITEMS)
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0

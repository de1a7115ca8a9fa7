import math
import re
from collections import Counter

import pytest

from cairn.llm import jobs, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain(docs, items, top=10):
    """Every document scored for every item: (item_id, rank, doc_id, score)."""
    held = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    held = [(d, c) for d, c in held if c]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in items:
        asked, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for d, c in held:
            m = 100 - 75 + 75 * sum(c.values()) * total // length
            score = sum(n * math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, n in asked.items() if t in c)
            scores.append((-score, d))
        yield from ((item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:top]))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_whole_table_equals_scoring_everything(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    wanted = plain(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert rows(jobs.benchmark_matches(spark, folder)) == sorted(wanted)


@pytest.mark.parametrize("seeds", [1, 16])
def test_small_slices_rounds_and_odd_rows(spark, monkeypatch, seeds):
    # made-up texts: ties, copies, texts without terms, and one term that stands nearly everywhere
    monkeypatch.setattr(search, "SLICE", 16)
    monkeypatch.setattr(search, "ITEMS", 2)
    monkeypatch.setattr(search, "SEEDS", seeds)
    docs = [(i, f"the {'Été' if i % 3 else 'ETE'} word{i % 17} {'x ' * (i % 5)} w{i}") for i in range(300)]
    docs += [(i, "the same text, THE same") for i in range(300, 420)] + [(900, None), (901, ""), (902, "...!"), (903, "the " * 5000)]
    items = [(1, "the same"), (2, "word3 x x, word4"), (3, "nowhere"), (4, None), (5, "Été the The W7"), (6, ""), (7, "x")]
    found = search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS query"),
                                 spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert rows(found) == sorted(plain(docs, items))


def test_skipped_blocks_exist_and_hold_no_better_document():
    rng = search.np.random.default_rng(3)
    queries = search.Queries([b" ".join(b"t%d" % t for t in rng.integers(0, 60, 6)).decode() for _ in range(20)])
    width, per = len(queries.number), 8
    numbers = search.np.concatenate([rng.choice(width, per, replace=False) for _ in range(2000)])
    values = (rng.random(len(numbers)) ** 6 * 1e9).astype(int)
    part = search.Slice(search.np.arange(2001) * per, numbers, values, width)
    scores = search.np.array([part.grid[:, t] @ n for t, n in zip(queries.terms, queries.times)])
    least = search.np.sort(scores, axis=1)[:, -10]
    found = part.candidates(queries, part.summaries(queries), least)
    assert found[scores >= least[:, None]].all() and found.mean() < 0.9


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert search.ranked_search(docs, items.limit(0)).collect() == []
    assert search.ranked_search(docs.limit(0), items).collect() == []
    assert [r["doc_id"] for r in search.ranked_search(docs, items).collect()] == [None, None]

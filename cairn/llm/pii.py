"""Find personal data: strict patterns, and boosted trees over looser candidates.

Strict patterns give e-mail addresses, IP addresses, payment cards and phone
numbers. Generators with high recall then propose overlapping spans around
digits: whole tokens (keys, passwords, account names) and groups of digits. A
small boosted model judges each by its format and the text before it. It learns
from the corpus itself: spans that a strict pattern confirms, or that are
assigned to a name like "password", are positive. The score from which a span
is taken is set on rows kept out of training.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.boosting import sigmoid
from cairn.llm.common import ready, stored
from cairn.session import fixed_layout, run_folder

KINDS = ["email", "ip", "card", "phone", "secret", "number"]  # the last two come from the model
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[A-Za-z0-9_-]*+")
GROUPS = re.compile(r"[0-9][0-9 ().-]{5,}+")
NAMES = re.compile(r"(?:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,2}[:=]\s{0,2}[\"']?$", re.I)
FEATURES = ["length", "digits", "letters", "capitals", "distinct", "separators", "switches", "assigned", "quoted",
            "after_space", "word_before", "ends_text"]
TREES, RATE, PRECISION, STEPS = 40, 0.2, 0.95, 10_000


def luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ so that long words cost no more than their length."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        end = match.end() if match else max(end, at + 1)
        if match:
            found.append((start, end))
        at = text.find("@", end)
    return found


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each strict match; the kind is an index of ``KINDS``."""
    spans = [(a, 0, b) for a, b in emails(text)]
    spans += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Tokens that hold a digit and groups of digits, overlaps included."""
    found, end = [], 0
    for m in re.finditer("[0-9]++", text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and (text[start - 1].isascii() and text[start - 1].isalpha() or text[start - 1] in "_-"):
            start -= 1
        end = TOKEN.match(text, m.start()).end()
        if end - start >= 8:
            found.append((start, 4, end))
    for m in GROUPS.finditer(text):
        last = m.start() + len(m[0].rstrip(" ().-"))
        if last - m.start() >= 7:
            found.append((m.start(), 5, last))
    return found


def overlapping(spans: list[tuple[int, int, int]], strict: list[tuple[int, int, int]]) -> list[bool]:
    """Whether each span shares a character with one of ``strict``, which is sorted by start."""
    starts, reach = [a for a, _, _ in strict], [0, *accumulate((b for _, _, b in strict), max)]
    return [reach[bisect_left(starts, end)] > start for start, _, end in spans]


def describe(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span as numbers."""
    span, before = text[start:end], text[max(0, start - 24):start]
    kinds = [0 if c.isdigit() else 1 if c.isalpha() else 2 for c in span]
    n = len(kinds)
    return [float(end - start), kinds.count(0) / n, kinds.count(1) / n, sum(c.isupper() for c in span) / n,
            len(set(span)) / n, kinds.count(2) / n, sum(a != b for a, b in pairwise(kinds)) / n,
            float(bool(re.search(r"[:=]\s{0,2}[\"']?$", before))), float(before[-1:] in ("'", '"') and before != ""),
            float(before[-1:].isspace()), float(len(before.split()[-1]) if before.split() else 0),
            float(end == len(text))]


class SpanModel:
    """Boosted trees with the score from which a span is taken.

    ``rows`` has every candidate: f, y and ``held``, true for those kept out
    of training. All others train the trees, and all held ones set the score:
    the lowest, in steps of 1 / ``STEPS``, from which enough spans are right.
    """

    def __init__(self, rows: DataFrame):
        self.trees, self.least = [], 2.0
        seen = {(r["held"], r["y"]) for r in rows.select("held", "y").distinct().collect()}
        if not {(False, 0), (False, 1)} <= seen or len(seen) == 2:
            return
        train = rows.where("NOT held").select("f", F.col("y").cast("double").alias("label"))
        train = fixed_layout(train, train.count()).select(array_to_vector("f").alias("features"), "label")
        model = GBTClassifier(maxIter=TREES, stepSize=RATE, maxDepth=3, minInstancesPerNode=5, seed=1).fit(train)
        path = run_folder(rows.sparkSession, "spans")
        model.save(path)
        # at most 15 nodes a tree
        nodes = rows.sparkSession.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
            "treeID", "id", "prediction", "leftChild", "rightChild", "split.featureIndex",
            F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("border")).toPandas().sort_values(["treeID", "id"])
        self.trees = [(w, *(g[c].to_numpy() for c in ("prediction", "leftChild", "rightChild", "featureIndex", "border")))
                      for w, (_, g) in zip(model.treeWeights, nodes.groupby("treeID"))]

        @F.pandas_udf("int")
        def step(f: pd.Series) -> pd.Series:
            return pd.Series(np.floor(self.score(np.array(f.tolist(), float).reshape(-1, len(FEATURES))) * STEPS).astype(np.int32))

        counts = rows.where("held").groupBy(step("f").alias("step")).agg(F.sum("y").alias("right"), F.count("*").alias("n"))
        right = total = 0
        for r in sorted(counts.collect(), reverse=True):
            right, total = right + r["right"], total + r["n"]
            if right >= PRECISION * total:
                self.least = max(r["step"] / STEPS, 0.5)

    def score(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values))
        for weight, value, left, right, column, border in self.trees:
            at = np.zeros(len(values), np.int64)
            while (inner := np.flatnonzero(left[at] >= 0)).size:
                node = at[inner]
                at[inner] = np.where(values[inner, column[node]] <= border[node], left[node], right[node])
            total += weight * value[at]
        return sigmoid(2 * total)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data in every whole text.

    Returns doc_id and spans, an array of (start, kind, end) in code points
    (end exclusive) sorted by start and the order of ``KINDS``; ``kind`` is
    its index. Strict matches always stay; the model adds spans that overlap
    none of them. It learns from all candidates. Null and empty texts give an empty array; rows
    that repeat an id, or have none, are judged one by one.
    """
    span = "struct<start:int,kind:int,end:int>"

    @F.pandas_udf(f"strict array<{span}>, loose array<{span}>, f array<array<double>>, y array<int>")
    def propose(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            strict, loose = strict_spans(text), candidates(text)
            sure = overlapping(loose, strict)
            named = [bool(NAMES.search(text, max(0, s - 24), s)) for s, _, _ in loose]
            free = [i for i in range(len(loose)) if not sure[i]]
            order = free + [i for i in range(len(loose)) if sure[i]]
            rows.append(([dict(zip(("start", "kind", "end"), s)) for s in strict],
                         [dict(zip(("start", "kind", "end"), loose[i])) for i in free],
                         [describe(text, loose[i][0], loose[i][2]) for i in order],
                         [int(sure[i] or named[i]) for i in order]))
        return pd.DataFrame(rows, columns=["strict", "loose", "f", "y"])

    rows = stored(ready(docs).select(F.col(id_col).alias("doc_id"), propose(F.col(text_col)).alias("p")).select("doc_id", "p.*"))
    found = rows.select("doc_id", F.posexplode(F.arrays_zip("f", "y"))).select(
        "col.f", "col.y", (F.pmod(F.xxhash64("doc_id", "pos"), F.lit(3)) == 0).alias("held"))
    model = SpanModel(found)

    @F.pandas_udf("array<boolean>")
    def taken(loose: pd.Series, f: pd.Series) -> pd.Series:
        sizes = [len(x) for x in loose]
        values = [list(v) for x, n in zip(f, sizes) for v in x[:n]]
        good = model.score(np.array(values, float).reshape(-1, len(FEATURES))) >= model.least
        return pd.Series([p.tolist() for p in np.split(good, np.cumsum(sizes)[:-1])] if sizes else [], dtype=object)

    extra = F.transform(F.filter(F.arrays_zip("loose", taken("loose", "f").alias("ok")), lambda x: x["ok"]),
                        lambda x: x["loose"])
    return rows.select("doc_id", F.array_sort(F.concat("strict", extra)).alias("spans"))

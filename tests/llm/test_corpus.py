"""Corpus operators against plain versions, on small tables with odd rows."""

import hashlib
import random

import numpy as np
import plain
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cairn.llm import common, exact, jobs, licenses, mixing, packing, pii, quality, simhash, substrings, tokenfile, vectors
from cairn.llm.tokens import Encoder, read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, row int, fp long, label string, spans string"


def made_up_texts():
    """Invented words, near and exact copies, shared passages, notices and invented personal data."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(5, 120))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=60))
    texts += [texts[0], texts[0] + "  ", texts[1].replace(" ", "\n"), texts[2] + " " + passage, passage + " " + texts[3]]
    texts += [" ".join([*texts[9].split()[:-1], "changed"]), "", None, None, "   ", "x", "É K Straße", "ab" * 300]
    texts += ["All rights  reserved. Licensed under CC BY-NC 4.0. cc by", "Released under the MIT License, general public license"]
    texts += ["mail a.b@c.de@f.gh or +1 (555) 555-0100, 4111 1111 1111 1111 at 10.0.0.256 and 10.0.0.1.2", "@ a@b 1 2-3 +1 +",
              "word " * 30_000, "1" * 5000]
    return dict(enumerate(texts))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", 1, 2, "l", "s") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash(docs, empty):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.simhash_duplicates(docs).collect()}
    assert got == plain.near_copies(TEXTS)
    assert simhash.simhash_duplicates(empty).count() == 0


def test_fuzzy_keys_are_not_broadcast(spark):
    links = simhash.near_prints(spark.range(500).selectExpr("xxhash64(id) AS fp", "id AS first"), 3)
    assert links.count() == 0
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fuzzy_keys_meet_for_all_small_distances():
    draw = np.random.default_rng(5)
    prints = draw.integers(0, 1 << 63, 3000, dtype=np.uint64)
    other = prints.copy()
    for _ in range(3):
        other ^= np.uint64(1) << draw.integers(0, 64, len(prints)).astype(np.uint64)
    assert all(len(np.intersect1d(a, b)) for a, b in zip(simhash.link_keys(prints), simhash.link_keys(other)))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = common.components(links).collect()
    assert len(got) == 61 and {r["component"] for r in got} == {0}


def test_license_scan(docs, empty):
    for r in licenses.license_scan(docs).collect():
        assert tuple(r)[1:6] == plain.phrases(TEXTS[r["doc_id"]])
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} and 0 <= r["score"] <= 1
    assert licenses.license_scan(empty).count() == 0


def test_licence_templates_of_any_length(spark):
    # made-up licence text of 150 different words
    words = [f"w{k}" for k in range(150)]
    edited, short = [*words[:70], "changed", *words[71:]], words[:75]
    rows = [(1, " ".join(words)), (2, " ".join(["x", *edited, "y"])), (3, " ".join(short)), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for phrases, notices, found in (({}, {" ".join(words): "long"}, {1: 1.0, 2: 147 / 149}), ({" ".join(words): "long"}, {}, {1: 1.0})):
        got = {r["doc_id"]: r for r in licenses.license_scan(docs, phrases=phrases, notices=notices).collect()}
        assert {k: r["score"] for k, r in got.items() if r["labels"] == "long"} == found and len(got) == 4
        assert [r["n_base"] for _, r in sorted(got.items())] == [len(phrases), 0, 0, 0]


def test_exact_copies(docs, empty):
    want = plain.exact_copies(TEXTS)
    for hashed in (F.md5, lambda c: F.substring(F.md5(c), 1, 1)):  # the second collides all the time
        got = exact.exact_duplicates(docs, content_hash=hashed).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == want
    repeated = docs.union(docs)
    assert {r["doc_id"] for r in exact.drop_copies(repeated).collect()} == {i for i, w in want.items() if w[2]}
    assert exact.drop_copies(repeated).count() == sum(w[2] for w in want.values())
    assert exact.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_texts(name):
    draw = random.Random(1)
    parts = ["a", "b ", " ", "\n", " ", "É", "Σ", "1", ".", "'s", "<|endoftext|>", "́", "\x00", "　", "\r\n", "日本", "  "]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(5000)]
    encoder = Encoder(read_vocabulary(name))
    for _ in range(2):  # the second time, all words are known
        ids, at = encoder.encode(pa.array(texts))
        for k, want in enumerate(encoder.tokenizer.encode_batch(texts, add_special_tokens=False)):
            assert ids[at[k]:at[k + 1]].tolist() == want.ids


def test_blocks_round_trip():
    draw = np.random.default_rng(2)
    sizes = np.array([0, 1, 127, 128, 129, 5000, 0])
    ids = np.where(draw.random(sizes.sum()) < 0.05, draw.integers(0, 1 << 32, sizes.sum()), draw.integers(7, 90, sizes.sum()))
    data, starts, first = tokenfile.encode_blocks(ids.astype(np.uint32), np.concatenate([[0], np.cumsum(sizes)]))
    assert tokenfile.decode_blocks(data, starts[:-1]).tolist() == ids.tolist() and first[-1] == 45
    assert len(data) < 2 * len(ids)


def test_token_file(spark, docs, tmp_path):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    tokenfile.write_token_file(docs, str(tmp_path / "ids"), vocabulary, 1)
    start, tokenizer = 0, Encoder(vocabulary).tokenizer
    for r in tokenfile.read_token_file(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert tuple(r)[1:] == (start, len(ids), plain.crc(ids))
        start += len(ids)


def test_packing(docs, empty):
    rows = packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json"), size=64).toPandas()
    assert set(rows["doc_id"]) == set(TEXTS)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 64 * 1.05 + 1
    for _, own in rows.sort_values("piece").groupby("doc_id"):
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert (own["length"].iloc[1:] == 64).all()
    assert packing.pack_documents(empty, read_vocabulary("byte_bpe_50k.json")).count() == 0


def test_personal_data(docs, empty):
    for r in pii.personal_data(docs).collect():
        assert [tuple(s) for s in r["spans"] if s["kind"] < 4] == plain.spans(TEXTS[r["doc_id"]])
    assert pii.personal_data(empty).count() == 0


def test_span_model_learns_from_all_candidates(spark):
    # made-up candidates: one rule for most of them, the opposite for a rare kind
    draw = np.random.default_rng(4)
    f = draw.random((3000, len(pii.FEATURES))).round(3)
    f[:, 1] = np.arange(3000) % 50 == 7
    y = ((f[:, 0] > 0.5) != (f[:, 1] == 1)).astype(int)
    rows = [(a.tolist(), int(b), i % 3 == 0) for i, (a, b) in enumerate(zip(f, y))]
    model = pii.SpanModel(spark.createDataFrame(rows, "f array<double>, y int, held boolean"))
    said = model.score(f) >= model.least
    assert 0.5 <= model.least < 1 and (said == y).mean() > 0.98 and (said == y)[f[:, 1] == 1].mean() > 0.9


def test_overlap_of_spans():
    draw = random.Random(8)
    for _ in range(200):
        strict, loose = ([(a, 0, a + draw.randrange(1, 12)) for a in draw.choices(range(60), k=draw.randrange(6))] for _ in "ab")
        want = [any(a < e and s < b for a, _, b in strict) for s, _, e in loose]
        assert pii.overlapping(loose, sorted(strict)) == want


def test_repeated_passages(docs, empty):
    got = {r["doc_id"]: r for r in substrings.remove_repeats(docs, 80).collect()}
    for i, want in zip(TEXTS, plain.repeats(list(TEXTS.values()), 80)):
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == want
    assert substrings.remove_repeats(empty).count() == 0


def test_common_line_in_unlike_surroundings(spark, monkeypatch):
    draw, compare = random.Random(12), substrings.repeated_windows

    def bounded(contexts, length):
        assert len(contexts) < 250, "too many contexts in one task"
        return compare(contexts, length)

    def noise(n):
        return "".join(draw.choices("abcdefgh ", k=n))

    line, edge = noise(70), noise(90)  # invented text
    texts = [noise(100) + line + noise(100) for _ in range(400)] + [noise(100) + edge + noise(100) for _ in range(400)]
    monkeypatch.setattr(substrings, "PER_GROUP", 40)
    monkeypatch.setattr(substrings, "repeated_windows", bounded)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in substrings.remove_repeats(df, 80).collect()}
    for i, want in enumerate(plain.repeats(texts, 80)):
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == want
    assert got[0]["n_removed"] == 0 and got[400]["n_removed"] >= 90


def test_colliding_run_hashes_remove_nothing_unique(docs, monkeypatch):
    whole = substrings.runs

    def colliding(data, length):
        start, last, gram, content, *rest = whole(data, length)
        return [start, last, gram, content * 0, *rest]

    monkeypatch.setattr(substrings, "runs", colliding)
    got = {r["doc_id"]: r for r in substrings.remove_repeats(docs, 80).collect()}
    for i, want in zip(TEXTS, plain.repeats(list(TEXTS.values()), 80)):
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == want


def test_similar_vectors(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 8))
    x[200:260] = x[:60] + draw.normal(size=(60, 8)) * 0.05
    x[260:] = x[0]
    table = {i: (i % 2 if i < 200 else (i - 200) % 2 if i < 260 else 0, v.tolist()) for i, v in enumerate(x)}
    table |= {300: (None, x[0].tolist()), 301: (0, None), 302: (0, [0.0] * 8), 303: (0, [float("nan")] * 8), 304: (1, [None] * 8)}
    df = spark.createDataFrame([(i, *v) for i, v in table.items()], "vec_id long, label int, embedding array<double>")
    want = plain.vector_links(table)
    for shard in (8192, 60):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.vector_duplicates(df, shard=shard).collect()}
        assert sum(got[i] == want[i] for i in table) >= (1.0 if shard > 300 else 0.9) * len(table)
    assert vectors.vector_duplicates(df.limit(0)).count() == 0


def test_large_clump_of_unequal_vectors(spark):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(900, 16))
    x[:300] = x[0] + draw.normal(size=(300, 16)) * 0.08
    x[300:360] = x[360:420] + draw.normal(size=(60, 16)) * 0.05
    table = {i: (0, v.tolist()) for i, v in enumerate(x)}
    df = spark.createDataFrame([(i, *v) for i, v in table.items()], "vec_id long, label int, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.vector_duplicates(df, shard=100).collect()}
    assert got == plain.vector_links(table)


def test_border_vectors_keep_their_links(spark):
    draw = np.random.default_rng(9)
    x = draw.normal(size=(4000, 3))
    points = spark.createDataFrame([(i, 0, v.tolist(), 1) for i, v in enumerate(x)],
                                   "vec_id long, label int, embedding array<double>, copies long")
    placed = vectors.shards(points, 400, 0.9995).toPandas()
    assert placed["home"].sum() == len(x) and placed["shard"].nunique() > 10 and not placed["whole"].any()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for _, own in placed.groupby("shard"):
        near = x[own["vec_id"][own["home"]]] @ x.T >= 0.9995
        assert set(np.flatnonzero(near.any(axis=0))) <= set(own["vec_id"])


def test_missed_pairs_show_beside_a_clump_and_are_found_in_full(spark, monkeypatch):
    draw = np.random.default_rng(11)
    x = draw.normal(size=(1000, 16))
    x[:200] = x[0] + draw.normal(size=(200, 16)) * 0.02
    x[200:600] = x[600:] + draw.normal(size=(400, 16)) * 0.02
    table = {i * 100: (0, v.tolist()) for i, v in enumerate(x)}
    df = spark.createDataFrame([(i, *v) for i, v in table.items()], "vec_id long, label int, embedding array<double>")
    want, whole = plain.vector_links(table), vectors.linked

    def without_pairs(*args):
        return whole(*args).withColumn("n", F.when(F.col("n") > 1, F.col("n")).otherwise(0)).where("home").withColumn(
            "other", F.when(F.col("n") > 1, F.col("other")).otherwise(F.col("vec_id")))

    monkeypatch.setattr(vectors, "linked", without_pairs)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.vector_duplicates(df).collect()}
    assert got == want


def test_quality_on_held_out_texts(spark, empty):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(i, " ".join(w + ("|#" if i % 2 else "") for w in draw.choices(words, k=40)), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = table.select("doc_id", (1 - F.col("bad")).alias("quality"))
    got = quality.quality_scores(table, labels, train=F.col("doc_id") < 400).join(labels, "doc_id").where("doc_id >= 400")
    assert got.where("predicted = quality").count() >= 195
    assert quality.quality_scores(empty, labels).count() == 0
    assert {r["score"] for r in quality.quality_scores(table, labels.limit(0)).collect()} == {0.5}


def filled(leaves, total, weights, path=()):
    """Budgets worked out one family at a time: fill whoever is full, share what is left among the rest."""
    if path in leaves:
        return {path: min(total, leaves[path])}
    room = {}
    for leaf, most in leaves.items():
        if leaf[:len(path)] == path:
            room[leaf[:len(path) + 1]] = room.get(leaf[:len(path) + 1], 0.0) + most
    share, left = {}, min(total, sum(room.values()))
    weight = {c: weights.get(c, weights.get((*c[:-1], None), 1.0)) for c in room}
    while weight:
        scale = left / sum(weight.values())
        full = [c for c, w in weight.items() if w * scale >= room[c]]
        share |= {c: room[c] for c in full} or {c: w * scale for c, w in weight.items()}
        left -= sum(room[c] for c in full)
        weight = {c: w for c, w in weight.items() if c not in full} if full else {}
    below = {c: {k: v for k, v in leaves.items() if k[:len(c)] == c} for c in share}
    return {leaf: b for c, s in share.items() for leaf, b in filled(below[c], s, weights, c).items()}


def test_budgets_equal_filling_family_by_family(spark):
    draw = random.Random(9)
    for total in (0, 100, 400, 1500, 10 ** 6):
        leaves = {(d, g, s): float(draw.choice([0, 5, 50, 500])) for d in "ab" for g in "xyz" for s in "12345"}
        weights = {("a",): 3.0, ("a", "x"): 0.5, ("a", None): 0.2, ("b", "y", "2"): 7.0}
        rows = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "_domain string, _lang string, _source string, room double")
        got = {tuple(r[:3]): r["budget"] for r in mixing.budgets(rows, total, weights).collect()}
        assert got == pytest.approx(filled(leaves, total, weights))


def test_shortages_go_to_siblings_first(spark):
    rows = spark.createDataFrame([("a", "x", "1", 10.0), ("a", "x", "2", 100.0), ("b", "x", "1", 100.0)],
                                 "_domain string, _lang string, _source string, room double")
    assert sorted(r["budget"] for r in mixing.budgets(rows, 100, {}).collect()) == pytest.approx([10, 40, 50])


def test_languages_without_a_target_count_as_much_as_spanish(spark):
    rows = [(i, "w " * 10, ("en", "es", "it", None)[i % 4], "src1") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r["_lang"]: r["n"] for r in jobs.mixture(df, 0.2, 1).groupBy("_lang").agg(F.sum("_tokens").alias("n")).collect()}
    assert got["en"] == pytest.approx(5000, rel=0.01)
    assert [got[k] for k in ("es", "it", "(none)")] == pytest.approx([1000] * 3, rel=0.02)
    more = df.union(spark.createDataFrame([(9999, "w", "en", "src1")], df.schema))
    assert {r["_domain"] for r in jobs.mixture(more, 0.2, 1).select("_domain").distinct().collect()} == {"curated"}


def test_mixture(spark, empty):
    rows = [(i, "w " * (1 + i % 5), "en" if i % 4 else None, "big" if i % 3 else "small") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix(df, {}, 0.5, max_epochs=2).groupBy("_lang", "_source").agg(F.sum("_tokens").alias("n")).collect()
    assert len(got) == 4 and all(abs(r["n"] - 225) <= 5 for r in got)
    assert mixing.mix(empty, {}, 0.5).count() == 0


def test_digest_of_plain_version():
    assert plain.exact_copies({1: "a\t b"})[1][3] == hashlib.sha256(b"a b").hexdigest()

import hashlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cairn.llm import alignment, jobs
from cairn.llm.tokens import SIGNS, read_model, read_vocabulary

# Made up for the test: repeated and odd white space, strings of special tokens, signs of several bytes.
ODD = ["a", "  two  spaces ", " x", "\n\nab\n c \n", "<|endoftext|> <s> <unk>", "▁x", "x ▁", "é日 　 　a", "a b  c",
       "tab\tb \n c\r\n d", "\x00 a", "don't 123 45,6", "…", "🙂 🙂🙂", " ", "\n", "a   b    c", "a\n\n  b", "ﬁ é", "", None,
       "the same words", "the same words", "the " * 3000]


def plain(texts):
    """Every text aligned token by token."""
    first, second = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(
        model_proto=read_model("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    signs, names = {s: b for b, s in SIGNS.items()}, {i: n for n, i in first.get_vocab().items()}

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        raw = [[bytes(signs[c] for c in names[i]) for i in a], [second_bytes(i) for i in b]]
        if not text or any(b"".join(r) != f" {text}".encode() for r in raw):
            found.append(None)
            continue
        ends = [list(accumulate(map(len, r))) for r in raw]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[], []] for _ in shared]
        for side, (ids, places) in enumerate(zip((a, b), ends)):
            for i, end in zip(ids, places):
                groups[bisect_left(shared, end)][side].append(i)
        found.append((len(a), len(b), groups))
    count = Counter(p for f in found if f for p in {(x, y) for g in f[2] for x in g[0] for y in g[1]})
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    for f in found:
        if f is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        links = [(x, y) for g in f[2] for x in g[0] for y in g[1]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in f[2])
        yield (f[0], f[1], len(f[2]), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest())


def test_equals_plain_alignment(spark, data_root, monkeypatch, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").limit(60).toPandas()["text"].tolist()
    texts = [*ODD, *docs]
    monkeypatch.setattr(alignment, "AT_ONCE", 20_000)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(jobs.aligned_tokens(spark, str(tmp_path)).collect())
    assert [tuple(r)[1:] for r in rows] == list(plain(texts))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "a b"), (None, "a b")]])
def test_no_text_or_no_id(spark, rows):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, portion int")
    found = alignment.align_tokens(docs, read_vocabulary("byte_bpe_50k.json"), read_model("piece_bpe_32k.model")).collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    assert all(r["n_links"] == (2 if r["groups_sha256"] else 0) for r in found)
    assert all(r["count_sum"] == 4 for r in found if r["n_links"])

"""Plain single-process versions of the corpus operators, for comparison on small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash


def roots(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(bit for g in grams for h in [xxhash.xxh64_intdigest(g, 42)] for bit in range(64) if h >> bit & 1)
    return sum(1 << bit for bit, n in ones.items() if 2 * n > len(grams))


def near_copies(texts):
    prints = {i: simhash(t) for i, t in texts.items()}
    ids = sorted(prints)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if (prints[a] ^ prints[b]).bit_count() <= 3]
    component = roots(ids, links)
    return {i: (f"{prints[i]:016x}", component[i]) for i in ids}


PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def phrases(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    hits = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
    places = [i for i, _ in hits]
    return (len(words), len(hits), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in hits})))


def exact_copies(texts):
    body = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in body.items():
        groups[t].append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in body.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def spans(text):
    text, found = text or "", []
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            double = sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and double % 10 == 0
                    or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def repeats(texts, length):
    """For each text, bytes, removed bytes, removed runs and the rest."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((len(d), int(gone.sum()), runs, bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])))
    return out


def vector_links(vectors, least=0.98):
    """vectors: id to (label, values). Number of links and component of each."""
    good = {i: np.array(v, float) for i, (label, v) in vectors.items() if label is not None and v is not None
            and None not in list(v) and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float))}
    by_label = defaultdict(list)
    for i in good:
        by_label[vectors[i][0]].append(i)
    links = []
    for ids in by_label.values():
        x = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
        links += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(x @ x.T >= least, 1)))]
    count, component = Counter(i for pair in links for i in pair), roots(list(vectors), links)
    return {i: (count[i], component[i]) for i in vectors}

"""Exact, fast encoding of whole texts with a tokenizers vocabulary.

Byte-pair merging is the expensive part, and most words repeat. The encoder
cuts texts before words and where letters, digits and signs meet, encodes
every distinct piece once and puts the ids back together. Pre-tokenizers
never join text across such a cut, so the ids equal those of encoding each
text whole; texts that hold the string of a special token are encoded whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cairn.llm.memo import Memo

SPACE = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WORD = SPACE.replace("[", "[^", 1)
JOINED = 2000     # pieces per call of the tokenizer
TEXTS = 2000      # texts encoded together
KEPT = 600_000    # pieces that a worker remembers

LETTER, DIGIT, SIGN, QUOTE, SPACE_SIGN, LINE_END, OTHER = range(7)
#: What each byte is; white space and all beyond ASCII count as OTHER.
KIND = np.array([LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else QUOTE if b == 39 else SPACE_SIGN if b == 32
                 else LINE_END if b == 10 else SIGN if 32 < b < 127 else OTHER for b in range(128)] + [OTHER] * 128, np.uint8)
#: Bytes that white space can start with. Texts are not cut before a space or line end that one follows.
BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])
#: Kinds that a pre-tokenizer parts. A quote stays with what follows it, as in "'s".
PARTED = np.zeros((7, 7), bool)
for _a, _b in ((LETTER, DIGIT), (LETTER, SIGN), (LETTER, QUOTE), (DIGIT, LETTER), (DIGIT, SIGN), (DIGIT, QUOTE), (SIGN, LETTER),
               (SIGN, DIGIT), (QUOTE, DIGIT)):
    PARTED[_a, _b] = True
#: The printable signs that stand for bytes in a byte-level vocabulary.
SIGNS = {b: chr(b) for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
SIGNS |= {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in SIGNS)}
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR).

    Read once where the job starts and sent along with the tasks, so that
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def read_model(name: str, folder: str | None = None) -> bytes:
    """The bytes of a binary tokenizer file, read as ``read_vocabulary`` does."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Encoder:
    """Encodes Arrow string arrays to one flat array of ids and row offsets."""

    def __init__(self, vocabulary: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, rules = Tokenizer.from_str(vocabulary), json.loads(vocabulary)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [t["content"] for t in rules["added_tokens"]]
        steps = (rules["normalizer"] or {}).get("normalizers", [rules["normalizer"] or {}])
        self.lowers = any(s.get("type") == "Lowercase" for s in steps)
        self.separator, self.mark = self._separator()
        self.spaceless = not len(self._ids([" "])[0])
        self.model = self.tokenizer.model
        probes = ["word", " word", "über", " ça"]
        self.direct = all(self._merged(w) in (None, i.tolist()) for w, i in zip(probes, self._ids(probes)))
        self.memo = Memo(lambda pieces: [self.piece_ids(pieces)], KEPT)

    def _ids(self, texts):
        return [np.array(e.ids, dtype=np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _separator(self):
        """Text that always becomes one id of its own between two words."""
        for sep in ("\n", " \x00 "):
            a, b, both = (x.tolist() for x in self._ids(["w", " w", f"w{sep} w"]))
            if len(both) == len(a) + len(b) + 1 and both[:len(a)] == a and both[len(a) + 1:] == b:
                return sep, both[len(a)]
        return None, None

    def _merged(self, word: str) -> list[int] | None:
        """Ids of a word that only needs merging: letters, at most one space before them, nothing to normalize."""
        letters = word[1:] if word[:1] == " " and not self.spaceless else word
        if not letters.isalpha() or self.lowers and letters != letters.lower():
            return None
        if not word.isascii() and not is_normalized("NFC", word):
            return None
        return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(SIGNS))]

    def piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece.

        Plain words are merged directly. Others go to the tokenizer joined by
        the separator, many at a time, and pieces with more white space
        inside one by one.
        """
        pieces = pieces.cast(pa.large_string())
        merged = [self._merged(w) for w in pieces.to_pylist()] if self.direct else [None] * len(pieces)
        left = np.array([m is None for m in merged], bool)
        plain = pc.match_substring_regex(pieces, f"^ ?{WORD}+$").to_numpy(zero_copy_only=False)
        plain = plain & ~pc.match_substring(pieces, "\x00").to_numpy(zero_copy_only=False) & (self.separator is not None)
        rows, rest = np.flatnonzero(plain & left), np.flatnonzero(~plain & left)
        words = pieces.take(pa.array(rows)).to_pylist()
        for k, ids in enumerate(self._ids([self.separator.join(words[k:k + JOINED]) for k in range(0, len(words), JOINED)])):
            cuts = np.flatnonzero(ids == self.mark)
            for row, own in zip(rows[k * JOINED:], np.split(ids, cuts)):
                merged[row] = own[own != self.mark].tolist()
        for row, ids in zip(rest, self._ids(pieces.take(pa.array(rest)).to_pylist())):
            merged[row] = ids.tolist()
        return pa.array(merged, pa.large_list(pa.uint32()))

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all texts, and the number of each text's first piece (with the total at the end)."""
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        kind, full = KIND[data], np.flatnonzero(np.diff(bounds))
        before, after = np.roll(kind, 1), np.append(BLANK[data[1:]], True)
        after[bounds[1:][full] - 1] = True
        line = (kind == LINE_END) & ~after & (before <= QUOTE)
        cut = PARTED[before, kind] | (kind == SPACE_SIGN) & ~after | line | np.roll(line, 1)
        cut[bounds[:-1][full]] = True
        at = np.append(np.flatnonzero(cut), len(data))
        first = np.searchsorted(at, bounds)
        if self.lowers:
            data = LOWER[data]
        if self.spaceless and len(data):
            gone = cut & (kind == SPACE_SIGN)
            at, data = at - np.append(np.cumsum(gone) - gone, gone.sum())[at], data[~gone]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(
            np.ascontiguousarray(data))]).dictionary_encode(), first

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: none) and where each text's ids start, with the total at the end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = np.zeros(len(texts), bool)
        for name in self.special:
            odd |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        pieces, first = self._cut(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts)
        (lists,), rows = self.memo.find(pieces)
        taken = lists.take(pa.array(rows))
        ids = taken.flatten().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy())])[first]
        return self._with_whole(texts, odd, ids, offsets) if odd.any() else (ids, offsets)

    def _with_whole(self, texts, odd, ids, offsets):
        whole = iter(self._ids(texts.filter(pa.array(odd)).to_pylist()))
        rows = [next(whole) if odd[i] else ids[offsets[i]:offsets[i + 1]] for i in range(len(odd))]
        return np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker and vocabulary."""
    return Encoder(vocabulary)


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode the second column of ``batches``, a bounded number of rows at a time.

    Yields the first column, all ids, and where each row's ids start.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            yield part.column(0), *encoder(vocabulary).encode(part.column(1))
            pa.default_memory_pool().release_unused()

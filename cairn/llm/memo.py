"""Remembered results for keys that keep coming back, such as words of a text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Memo:
    """Looks up Arrow arrays of results by key and computes only the new ones.

    ``make`` turns an array of distinct keys into result columns of the same
    length. Beyond ``most`` keys the less used half is forgotten, so memory
    stays bounded however many different keys come by.
    """

    def __init__(self, make: Callable[[pa.Array], list[pa.Array]], most: int):
        self.make, self.most = make, most
        self.keys: pa.Array | None = None
        self.columns: list[pa.Array] = []
        self.uses = np.zeros(0, np.int64)

    def find(self, keys: pa.DictionaryArray) -> tuple[list[pa.Array], np.ndarray]:
        """Result columns, and for every entry of ``keys`` its row in them."""
        codes, distinct = keys.indices.to_numpy(zero_copy_only=False), keys.dictionary
        if self.keys is None:
            at, fresh = np.zeros(len(distinct), np.int64), np.ones(len(distinct), bool)
        else:
            old = pc.index_in(distinct, self.keys)
            fresh = pc.is_null(old).to_numpy(zero_copy_only=False)
            at = old.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        if fresh.any() or self.keys is None:
            new = distinct.filter(pa.array(fresh))
            at[fresh] = len(self.uses) + np.arange(len(new))
            made = self.make(new)
            if self.keys is None:
                self.keys, self.columns = new, made
            else:
                self.keys = pa.concat_arrays([self.keys, new])
                self.columns = [pa.concat_arrays([a, b]) for a, b in zip(self.columns, made)]
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.uses[at] += np.bincount(codes, minlength=len(at))
        columns, rows = self.columns, at[codes]
        if len(self.uses) > self.most:
            kept = pa.array(np.sort(np.argsort(-self.uses, kind="stable")[:self.most // 2]))
            self.keys, self.columns = self.keys.take(kept), [c.take(kept) for c in self.columns]
            self.uses = self.uses[kept.to_numpy()] // 2
        return columns, rows

"""Token ids of whole texts, at the cost of one tokenizer call per new word."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words whose ids a worker keeps; when full, it starts anew.
KEPT_WORDS = 1_500_000
_ASIDE = 400


class TextEncoder:
    """Encodes texts with the tokenizer in ``path``, without special tokens.

    Tokenizers that drop white space give a text the ids of its words one after
    another. For those, a worker encodes every distinct word once and puts texts
    together from the known ids. Other tokenizers are given the whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("ab. cd") == ids("ab.") + ids("cd")
        # Where case or a space before a stop makes no difference, fewer words are distinct.
        self._folds_case = ids("AbC Xy") == ids("abc xy")
        self._parts_stops = ids("ab, cd.") == ids("ab , cd .")
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin, with the end as last entry."""
        if not self.by_word:
            found = [x.ids for x in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
            return np.fromiter((i for x in found for i in x), np.uint32, bounds[-1]), bounds
        texts = pc.replace_substring(texts, "\n", " ")
        if self._folds_case:
            texts = pc.ascii_lower(texts)
        if self._parts_stops:
            texts = pc.replace_substring_regex(texts, r"([a-z])([,.])", r"\1 \2")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        ids, ends = self._of_words(coded.dictionary.to_pylist())
        begins = np.concatenate([[0], ends])
        word = np.asarray(coded.indices)
        sizes = np.diff(begins)[word]
        after = np.concatenate([[0], np.cumsum(sizes)])
        # The ids of word i lie from begins[word[i]] on and go to after[i].
        places = np.repeat(begins[word] - after[:-1], sizes) + np.arange(after[-1])
        offsets = np.asarray(split.offsets)
        return ids[places], after[offsets - offsets[0]]

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > KEPT_WORDS:
            self._known = {"": b""}
        known = self._known
        new = [w for w in words if w not in known]
        for i in range(0, len(new), _ASIDE):
            self._learn(new[i : i + _ASIDE])
        found = [known[w] for w in words]
        return np.frombuffer(b"".join(found), np.uint32), np.cumsum([len(x) // 4 for x in found], dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words side by side; a token belongs to the word in which it starts."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        begins = np.cumsum([0, *(len(w) + 1 for w in words)])
        starts = np.fromiter((x[0] for x in encoded.offsets), np.int64, len(ids))
        cuts = np.searchsorted(starts, begins)
        for word, a, b in zip(words, cuts[:-1], cuts[1:], strict=True):
            self._known[word] = ids[a:b].tobytes()


@cache
def encoder(path: str) -> TextEncoder:
    """This process's encoder for ``path``; a worker keeps it, and the words it knows, for its next tasks."""
    return TextEncoder(path)

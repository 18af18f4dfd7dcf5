"""Token ids of whole text columns, by any tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shotline.llm.textarrays import not_blank, text_buffer, word_starts


def read_definition(path: str) -> str:
    """A tokenizer file as text, to be sent to the tasks; executors need not have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes Arrow string columns, with each distinct word encoded once.

    Where the tokenizer itself drops white space and parts letters from
    punctuation, a text has the ids of such parts in turn. Each part is then
    looked up after its first appearance, and a part of Latin letters only
    goes straight to the tokenizer's model, without its text normalisation.
    Any other tokenizer gets whole texts. At most ``remembered`` parts are
    kept; then the memory starts anew, which changes the speed but no result.
    """

    LATIN = range(0x250)

    def __init__(self, definition: str, remembered: int = 100_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.remembered = remembered
        self.model = self.tokenizer.model
        self.by_word = self._ids(["Two words\n 7"])[0] == sum(self._ids(["Two", "words", "7"]), [])
        # the signs that begin every special token; texts that hold them are encoded whole
        self.special = re.match(r"[^\w\s.,;:!?]*", os.path.commonprefix([x.content for x in self.tokenizer.get_added_tokens_decoder().values()]))[0]
        self.by_word = self.by_word and self.special != ""
        self.fold = np.arange(256, dtype=np.uint8)
        self.fold[0x09:0x0E] = 0x20
        self.marks = np.zeros(256, bool)
        self.letter = np.zeros(256, bool)
        self.latin: dict[int, str] = {}
        if self.by_word:
            self._probe()
        self._forget()

    def _parts(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _probe(self) -> None:
        """Learn how the tokenizer treats capitals, punctuation after letters, and single Latin letters."""
        small = bytes(range(ord("a"), ord("z") + 1)).decode()
        if self._parts(small.upper()) == self._parts(small) == [small]:
            self.fold[ord("A") : ord("Z") + 1] += 32
        for mark in ".,;:!?":
            if self._parts(f"ab{mark}") == ["ab", mark]:
                self.marks[ord(mark)] = True
        self.letter[[*small.encode(), *small.upper().encode()]] = True
        for code in self.LATIN:
            if chr(code).isalpha():
                alone, among = self._parts(chr(code)), self._parts(f"a{chr(code)}a")
                self.latin[code] = alone[0] if among == [f"a{alone[0]}a"] else "\0"

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _learn(self, texts: list[str]) -> None:
        ids: list[int] = []
        ends: list[int] = []
        plain, others = [], []
        last, tokenize = chr(self.LATIN[-1]), self.model.tokenize
        for text in texts:
            part = text.rstrip(" ")
            if part.islower() and part.isalpha() and (part.isascii() or max(part) <= last and "\0" not in (part := part.translate(self.latin))):
                plain.append(text)
                ids += [x.id for x in tokenize(part)]
                ends.append(len(ids))
            else:
                others.append(text)
        for made in self._ids(others):
            ids += made
            ends.append(len(ids))
        self.known.update(zip([*plain, *others], range(len(self.known), len(self.known) + len(texts))))
        self.bounds = np.concatenate([self.bounds, len(self.ids) + np.array(ends, np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column, ``end_id`` after each text, and the bounds of each text's ids."""
        runs, first = [], 0
        for row in np.flatnonzero(pc.match_substring(column, self.special).fill_null(False)).tolist() if self.by_word else range(len(column)):
            runs += [self._by_word(column.slice(first, row - first))] if row > first else []
            ids = np.array(self._ids([column[row].as_py() or ""])[0], np.uint32)
            runs.append((ids, np.array([0, len(ids)])))
            first = row + 1
        runs.append(self._by_word(column.slice(first)))
        ids = np.concatenate([x for x, _ in runs])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(x) for _, x in runs]))])
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_buffer(column)
        marks = self.marks[data]
        marks[1:] &= self.letter[data[:-1]]
        marks[:1] = False
        starts = word_starts(data, bounds, not_blank(), marks)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros_like(bounds)
        # each slice runs to the next one: the white space at its end has no ids
        slices = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(self.fold[data]))
        slices = slices.dictionary_encode()
        distinct = slices.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(distinct) > self.remembered:
            self._forget()
        if new := [x for x in distinct if x not in self.known]:
            self._learn(new)
        word = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[slices.indices.to_numpy()]
        count = self.bounds[word + 1] - self.bounds[word]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.bounds[word] - ends[:-1], count) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of this worker process; it outlives a task, and so do its known words."""
    return Encoder(definition)

"""Token ids of texts, working out each distinct word once."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from itertools import chain

import numpy as np

#: A worker forgets its words when they may take this many bytes.
BYTES_KEPT = 96 << 20
#: About what a word takes beside its own letters and ids: its number, its entry and its place.
BYTES_OF_A_WORD = 180


class _Numbers(dict):
    """Numbers for words in order of their first look-up; ``new`` has those without ids yet."""

    def __init__(self) -> None:
        self.new: list[Hashable] = []

    def __missing__(self, word: Hashable) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class RememberedIds:
    """Base for tokenisers whose tokens never reach over the ends of the words that ``split`` returns."""

    def __init__(self) -> None:
        self.forget()

    def split(self, text: str) -> list:
        raise NotImplementedError

    def parts(self, word: Hashable) -> tuple:
        """Two shorter words, without parts of their own, whose ids together are those of ``word``; or nothing."""
        return ()

    def tokenise(self, words: list) -> Iterable[list[int]]:
        raise NotImplementedError

    def forget(self) -> None:
        self.words = _Numbers()
        self.start = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.letters = 0

    def bytes_kept(self) -> int:
        """About the memory that the remembered words take."""
        return len(self.words) * BYTES_OF_A_WORD + self.letters + self.ids.nbytes

    def learn(self) -> None:
        """Work out the ids of words that were looked up for the first time."""
        old, whole, parts = len(self.start) - 1, [], []
        numbers = self.words
        for word in numbers.new:  # grows by the parts of its words
            if own := self.parts(word):
                parts.append((numbers[own[0]], numbers[own[1]]))
            else:
                parts.append(own)
                whole.append(word)
        self.letters += sum(map(len, numbers.new))
        asked = iter(self.tokenise(whole))
        found = [None if p else next(asked) for p in parts]
        ids_of = lambda n: found[n - old] if n >= old else self.ids[self.start[n]:self.start[n + 1]].tolist()
        found = [ids_of(p[0]) + ids_of(p[1]) if p else own for p, own in zip(parts, found)]
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.words.new.clear()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; texts should come in groups, as new words are worked out together."""
        if self.bytes_kept() > BYTES_KEPT:
            self.forget()
        numbers = []
        for text in texts:
            words = self.split(text)
            numbers.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        if self.words.new:
            self.learn()
        for at in numbers:
            first, size = self.start[at], self.start[at + 1] - self.start[at]
            ends = np.cumsum(size)
            yield self.ids[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

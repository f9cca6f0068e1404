"""Memory of what words were encoded to."""

from __future__ import annotations

from collections.abc import Iterator

# Words of each half of a memory, one per Python worker.
HALF = 350_000
# Characters of text that are cut into words at a time, unless one text is longer.
PORTION = 1 << 21


def portions(texts: list[str]) -> Iterator[list[str]]:
    """The ``texts`` in lists of about ``PORTION`` characters: cut into words,
    a text takes ten times its size."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= PORTION:
            yield held
            held, size = [], 0
    if held:
        yield held


class WordMemory(dict):
    """The ids of words seen lately, as bytes.

    A full memory becomes the older half of the next one.  Words that are used
    again move over, and the others are forgotten when that one is full."""

    def __init__(self, half: int = HALF):
        super().__init__({"": b""})
        self.half, self.older = half, {}

    def unknown(self, words: set[str]) -> list[str]:
        """The ``words`` that have to be encoded; all others are at hand."""
        if len(self) > self.half:
            self.older = dict(self)
            self.clear()
            self[""] = b""
        new = []
        for word in words:
            if word not in self:
                if word in self.older:
                    self[word] = self.older[word]
                else:
                    new.append(word)
        return new

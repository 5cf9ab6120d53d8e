"""Token ids of recurring chunks of text, kept between batches in each Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable

MAX_ENTRIES = 500_000


class ChunkCache:
    """Maps a chunk of text to its ids as little-endian 32-bit integers.

    ``encode`` turns a list of new chunks into their byte strings.  Text repeats its
    words, so most chunks are looked up.  Once half of the entries are new, those not
    used since the last time go, which bounds the memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], max_entries: int = MAX_ENTRIES):
        self._encode, self._max_entries, self._recent, self._older = encode, max_entries, {}, {}

    def __call__(self, documents: Iterable[list[str]]) -> list[bytes]:
        """The joined ids of each document, given as its chunks; one document's chunks are held at a time."""
        out = []
        for chunks in documents:
            if len(self._recent) > self._max_entries // 2:
                self._recent, self._older = {}, self._recent
            recent, older = self._recent, self._older
            missing = set(chunks).difference(recent)
            recent.update((c, older[c]) for c in missing if c in older)
            new = [c for c in missing if c not in older]
            if new:
                recent.update(zip(new, self._encode(new)))
            out.append(b"".join(map(recent.__getitem__, chunks)))
        return out

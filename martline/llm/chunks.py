"""Encode texts through a tokenizer once per distinct chunk instead of once per text.

Byte-level BPE vocabularies never merge across the space that starts a word, nor
across a single line break. A text whose words are separated by single white-space
characters can therefore be cut there, and each distinct chunk encoded once per
worker process. Texts with other white space go to the tokenizer whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

CUT = "\0"


def cut_chunks(text: str) -> list[str]:
    """Chunks whose separate encodings, joined, equal the encoding of ``text``."""
    if CUT in text or " ".join(text.split()) != text.replace("\n", " "):
        return [text] if text else []
    chunks = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split(CUT)
    return chunks if text else []


def _groups(texts: Iterable[str | None], size: int) -> Iterator[list[str]]:
    """Runs of texts that end once they have ``size`` characters, with nulls as empty texts."""
    group, n = [], 0
    for text in texts:
        group.append(text or "")
        n += len(group[-1])
        if n >= size:
            yield group
            group, n = [], 0
    yield group


class ChunkEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, with a bounded cache of chunks.

    ``encode_batch`` maps a list of strings to their ids as such bytes. It gets the new chunks of
    about ``group_chars`` characters of texts at once, since many short calls cost more than the
    encoding itself. Only chunks up to ``longest`` characters are kept, and at most ``capacity``
    of them at the start of a group.
    """

    def __init__(self, encode_batch: Callable[[list[str]], Iterable[bytes]], capacity: int = 400_000,
                 longest: int = 64, group_chars: int = 1_000_000) -> None:
        self.encode_batch = encode_batch
        self.capacity = capacity
        self.longest = longest
        self.group_chars = group_chars
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """One value for each text, in order; a null text has no ids."""
        for group in _groups(texts, self.group_chars):
            cut = [cut_chunks(text) for text in group]
            if len(self.known) > self.capacity:
                self.known.clear()
            new = list(set().union(*cut).difference(self.known))
            self.known.update(zip(new, self.encode_batch(new), strict=True))
            for chunks in cut:
                yield b"".join(map(self.known.__getitem__, chunks))
            for chunk in new:
                if len(chunk) > self.longest:
                    del self.known[chunk]

    def forget(self) -> None:
        """Free the chunks kept; a worker process outlives its task and would hold them beside later steps."""
        self.known = {}

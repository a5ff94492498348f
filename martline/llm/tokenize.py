"""Token ids from a ``tokenizers`` file, for use inside tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np

from martline.llm.chunks import ChunkEncoder

#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: Words encoded as one text, and texts given to the tokenizer at once.
WORDS, LINES = 100, 100
#: What may follow a known word without changing its ids.
ENDS = ",.;:!?"
#: Tokens in which letters, digits and other visible ASCII characters meet; a contraction starts with an apostrophe.
MIXED = re.compile(r"(?!')[!-~]*?([A-Za-z][^A-Za-z]|[0-9][^0-9]|[!-/:-@\[-`{-~][A-Za-z0-9])[!-~]*")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def byte_bpe_encoder(path: str) -> ChunkEncoder:
    """The encoder of this worker process; strings of special tokens count as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import WhitespaceSplit

    tokenizer, plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(tokenizer.get_vocab_size(), bool)  # ids of tokens that start with a space
    opens[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    # If no token joins letters to other characters, an ASCII word needs no cutting before it is encoded.
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    uncut = not any(MIXED.fullmatch(token.removeprefix(SPACE)) for token in vocabulary.keys() - special)
    plain.pre_tokenizer = WhitespaceSplit()
    ends = {c: np.array([vocabulary[c]], "<u4").tobytes() for c in ENDS} if uncut else {}

    def ids(by: Tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
        for k in range(0, len(texts), LINES):
            for e in by.encode_batch_fast(texts[k:k + LINES], add_special_tokens=False):
                yield np.array(e.ids, "<u4")

    def word_ids(by: Tokenizer, words: list[str], space: str) -> Iterator[bytes]:
        # Words behind a space are encoded many at a time, and their ids told apart by the spaces.
        lines = ["".join(words[k:k + WORDS]).replace(" ", space) for k in range(0, len(words), WORDS)]
        for line in ids(by, lines):
            raw, starts = line.tobytes(), (4 * np.flatnonzero(opens[line])).tolist()
            for start, end in zip(starts, [*starts[1:], len(raw)], strict=True):
                yield raw[start:end]

    def encode_batch(chunks: list[str]) -> list[bytes]:
        simple, words, rest, found, known = [], [], [], {}, encoder.known
        for c in chunks:
            if c[-1:] in ends and c[:-1] in known and "A" <= c[-2:-1] <= "z" and c[-2].isalpha():
                found[c] = known[c[:-1]] + ends[c[-1]]
            elif c[:1] != " " or c.split() != [c[1:]]:
                rest.append(c)
            elif uncut and c.isascii() and "'" not in c:
                simple.append(c)
            else:
                words.append(c)
        found.update(zip(simple, word_ids(plain, simple, " " + SPACE), strict=True))
        found.update(zip(words, word_ids(tokenizer, words, " "), strict=True))
        found.update(zip(rest, (x.tobytes() for x in ids(tokenizer, rest)), strict=True))
        return [found[c] for c in chunks]

    encoder = ChunkEncoder(encode_batch)
    return encoder

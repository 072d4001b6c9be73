"""Token ids of whole texts, for a byte-level BPE vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Characters of a long text that are split into words at once.
SEGMENT_CHARS = 1 << 20
#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 600_000

_WORD_START = re.compile(r" (?=\S)")

# The characters by which byte-level vocabularies write bytes: themselves where they are
# printable, the characters from 256 on for the rest.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: b for b in _PRINTABLE} | {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - {*_PRINTABLE}))}


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file (a few MB, whatever the data) that only the driver needs to reach.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts as the tokenizer would, remembering the ids of words it has met.

    Byte-level BPE never merges across a space that precedes a visible character, so a
    text's ids are those of its words, each with its leading space. Words repeat; most
    lookups find their ids at once, and only new words go through the tokenizer. Words of
    Latin letters are never split before merging, so they go to its BPE model directly, also
    where a line break joins two of them.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._opening: dict[str, bytes] = {}  # words that open a line, which have no leading space
        self._marks = dict(zip(",.;:!?", self._ids(list(",.;:!?"))))
        self._line_break = self._ids(["\n"])[0]
        self._space = chr(_BYTES[ord(" ")])

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_packed(e.ids) for e in found]

    def _latin(self, word: str, space: str, known: dict[str, bytes]) -> bytes | None:
        """Ids of a word of Latin letters that may end in a mark; None for other words."""
        mark = word[-1:] if word[-1:] in self._marks else ""
        letters = word[:-1] if mark else word
        if not letters.isalpha() or not letters.isascii() and max(letters) >= "\u0250":
            return None
        if letters not in known:
            written = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_BYTES)
            known[letters] = _packed([t.id for t in self._model.tokenize(space + written)])
        return known[letters] + self._marks[mark] if mark else known[letters]

    def _learn(self, words: set[str]) -> None:
        known, others = self._known, []
        for word in words:
            first, *lines = word.split("\n")
            ids = [self._latin(first, self._space, known), *[self._latin(line, "", self._opening) for line in lines]]
            if None in ids:
                others.append(word)
            else:
                known[word] = self._line_break.join(ids)
        known.update(zip(others, self._ids([" " + w for w in others])))

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for null or empty text."""
        return b"".join(self._part(part, k == 0) for k, part in enumerate(_segments(text or "")))

    def _part(self, part: str, opens_text: bool) -> bytes:
        known = self._known
        if len(known) + len(self._opening) > KNOWN_WORDS:
            known.clear()
            self._opening.clear()
        first, *words = part.split(" ")
        ids = list(map(known.get, words))
        if None in ids:
            missing = [k for k, i in enumerate(ids) if i is None]
            new = {words[k] for k in missing}
            if any(not w or w[0].isspace() for w in new):  # a run of white space has ids of its own
                first, *words = _WORD_START.split(part)
                self._learn(set(words).difference(known))
                ids = list(map(known.__getitem__, words))
            else:
                self._learn(new)
                for k in missing:
                    ids[k] = known[words[k]]
        start = self._ids([first if opens_text else " " + first])[0] if first else b""
        return start + b"".join(ids)


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder: tasks that follow on the same worker find its words known."""
    return TextEncoder(vocabulary)


def _segments(text: str) -> Iterator[str]:
    """Parts of a long text, cut at the spaces before words; those spaces are left out."""
    start = 0
    while len(text) - start > SEGMENT_CHARS and (cut := _WORD_START.search(text, start + SEGMENT_CHARS)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:] if start else text

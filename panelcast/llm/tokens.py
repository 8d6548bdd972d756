"""Encoding of texts with a tokenizer file, inside tasks.

Byte-level tokenizers split a text before each single space and between a letter
and a sign, so the ids of a part don't depend on its neighbours. Parts are therefore
encoded once, and many texts at a time are put together from their ids with NumPy. Texts with unusual
white space, and other kinds of tokenizers, are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs

from panelcast.llm.text import Texts, mix

#: Words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text to encode at once.
PIECE_BYTES = 1 << 20

#: White space beyond ASCII by its first UTF-8 byte, and what follows it.
_WIDE_SPACE = {
    0xC2: [b"\x85", b"\xa0"], 0xE1: [b"\x9a\x80"], 0xE3: [b"\x80\x80"],
    0xE2: [*(bytes([0x80, x]) for x in (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)), b"\x81\x9f"],
}

#: 1 for ASCII letters, 2 for signs; an apostrophe may belong to the letters behind it.
_LETTER_OR_SIGN = np.array([1 if chr(b).isalpha() and b < 128 else 2 if 32 < b < 127 and not chr(b).isdigit()
                            and b != 39 else 0 for b in range(256)], dtype=np.uint8)


def read_definition(path: str) -> str:
    """The text of a tokenizer's JSON file, from a local path or a URI."""
    if "://" not in path:
        path = os.path.abspath(path)
    files, name = pyarrow.fs.FileSystem.from_uri(path)
    with files.open_input_stream(name) as source:
        return source.read().decode()


def _usual(texts: Texts) -> np.ndarray:
    """Whether each text has no white space but single spaces and line feeds between words."""
    data = texts.data
    kind = np.zeros(256, dtype=np.uint8)
    kind[[9, 11, 12, 13, 28, 29, 30, 31]] = 2
    kind[[10, 32]] = 1
    kind = kind[data]
    bad = kind == 2
    bad[1:] |= (kind[1:] == 1) & (kind[:-1] == 1)
    for first, rest in _WIDE_SPACE.items():
        for at in np.flatnonzero(data == first).tolist() if first in data else ():
            bad[at] |= any(data[at + 1:at + 1 + len(r)].tobytes() == r for r in rest)
    usual = texts.per_text(bad) == 0
    return usual & (kind[texts.starts] == 0)


class Encoder:
    """Turns texts into little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.by_word = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                        and split.get("use_regex", True) and not parts.get("normalizer")
                        and len(line_feed) == 1)
        self.line_feed = line_feed[0] if line_feed else None
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 14, dtype=np.int64)  #: where each word's ids end; they begin where the last ones end

    def _learn(self, keys: list[int], words: list[str]) -> None:
        """Encode new words in groups, each word parted from the next by a line feed."""
        groups = ["\n".join(words[i:i + 200]) for i in range(0, len(words), 200)]
        found = self.tokenizer.encode_batch(groups, add_special_tokens=False)
        ids = np.concatenate([np.array([*e.ids, self.line_feed], np.uint32) for e in found])
        breaks = ids == self.line_feed
        ends = np.flatnonzero(breaks) - np.arange(len(words))
        ids, n = ids[~breaks], len(self.number)
        start = int(self.ends[n])
        while len(self.ids) < start + len(ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) <= n + len(words):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[start:start + len(ids)] = ids
        self.ends[n + 1:n + 1 + len(words)] = start + ends
        self.number.update(zip(keys, range(n, n + len(words))))

    def _by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts with usual white space, and where each text's ids end."""
        starts, ends = texts.runs(b" \n")
        kind = _LETTER_OR_SIGN[texts.data]
        cuts = np.flatnonzero((kind[:-1] == 1) & (kind[1:] == 2)) + 1
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
        first = np.zeros(len(starts), dtype=bool)
        first[np.searchsorted(starts, texts.starts)] = True
        spaced = ~first & (texts.data[starts - 1] == 32)
        keys, where, word = np.unique(mix(texts.hashes(starts, ends) + spaced), return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.number) + len(keys) > REMEMBERED_WORDS:
            self._forget()
        known = np.fromiter(map(self.number.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(known < 0)
        if len(new):
            known[new] = len(self.number) + np.arange(len(new))
            at = where[new]
            cuts = zip((starts[at] - spaced[at]).tolist(), ends[at].tolist())
            data = texts.data.tobytes()
            self._learn([keys[i] for i in new], [data[a:b].decode() for a, b in cuts])
        number = known[word]
        begin, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        lines = ~first & (texts.data[starts - 1] == 10)  # words behind a line feed, whose id comes before theirs
        after = np.cumsum(size + lines)
        out = np.full(int(after[-1]) if len(after) else 0, self.line_feed, dtype="<u4")
        places = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(after - size, size) + places] = self.ids[np.repeat(begin, size) + places]
        last = np.searchsorted(starts, np.append(texts.starts[1:], len(texts.data)))
        return out, np.concatenate(([0], after))[last]

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        column = column.fill_null("")
        usual = _usual(Texts(column)) if self.by_word and len(column) else np.zeros(len(column), dtype=bool)
        for token in self.added if usual.any() else ():
            usual &= ~pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        out: list[bytes] = [b""] * len(column)
        if usual.any():
            ids, ends = self._by_word(Texts(column.filter(pa.array(usual))))
            data, start = ids.tobytes(), 0
            for i, end in zip(np.flatnonzero(usual).tolist(), (4 * ends).tolist()):
                out[i] = data[start:end]
                start = end
        rest = np.flatnonzero(~usual)
        texts = column.take(pa.array(rest)).to_pylist()
        for i, e in zip(rest.tolist(), self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            out[i] = np.array(e.ids, "<u4").tobytes()
        return out


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, which lives on between tasks."""
    return Encoder(definition)

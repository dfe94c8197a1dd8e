"""Token ids of many texts at once, by the `tokenizers` library.

A byte-level vocabulary cuts a text at white space before it merges anything,
so a word has the same ids wherever it stands. Each block of texts is cut into
such pieces with numpy, the library encodes those that a task has not met yet,
and the ids of all pieces are put together by array operations.

Texts that hold a special token, or white space beyond ASCII next to other
white space, are given to the library whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mercator.llm.words import SPACED, span_hashes, text_blocks

# Pieces that a task remembers before it starts afresh (about 140 bytes each).
REMEMBERED = 2_000_000
RECENT_BITS = 20
JOINED_PIECES = 1000

# Unicode's white space beyond ASCII.
WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_WIDE = b"|".join(c.encode() for c in WIDE_SPACES)
_BESIDE_SPACE = re.compile(rb"(?<=[\t-\r ])(?:%s)|(?:%s)(?=[\t-\r ])" % (_WIDE, _WIDE))
# Patterns that start with fixed bytes are found much faster, and most texts have none of them.
_ANY_WIDE = [re.compile(p) for p in (rb"\xc2\x85", rb"\xc2\xa0", rb"\xe1\x9a\x80", rb"\xe2\x80[\x80-\x8a\xa8\xa9\xaf]", rb"\xe2\x81\x9f", rb"\xe3\x80\x80")]
_PLAIN = re.compile(r" ?\S+")


class TextEncoder:
    def __init__(self, vocabulary: str):
        """`vocabulary`: the text of a byte-level tokenizer's JSON file."""
        # Spark runs one task per core; the library's own threads would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.special = [t["content"].encode() for t in json.loads(vocabulary).get("added_tokens", [])]
        self.line_feed = self._encode(["\n"])[0][0]
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.first, self.ids = array("q", [0]), array("i")
        # One recent piece for each leading part of a hash, looked up by array operations.
        self.recent_hashes = np.zeros(1 << RECENT_BITS, np.uint64)
        self.recent_places = np.zeros(1 << RECENT_BITS, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has; null is an empty text."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_blocks(texts):
            found = self._encode_block(data, offsets)
            ids.append(found[0])
            counts.append(found[1])
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        edges = _piece_edges(data, offsets)
        starts, ends = edges[:-1], edges[1:]
        if len(self.places) > REMEMBERED:
            self._forget()
        place = self._places(raw, starts, ends, span_hashes(data, starts, ends, SPACED))
        first = np.frombuffer(self.first, np.int64)
        begin = first[place]
        sizes = first[place + 1] - begin
        stops = np.cumsum(sizes)
        bounds = np.append(0, stops)[np.searchsorted(starts, offsets)]
        ids = np.frombuffer(self.ids, np.int32)[np.arange(bounds[-1]) + np.repeat(begin - stops + sizes, sizes)] if len(place) else np.zeros(0, np.int32)
        return self._encode_whole(raw, offsets, ids, bounds)

    def _places(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are kept; new pieces are encoded first."""
        slot = hashes >> np.uint64(64 - RECENT_BITS)
        place = self.recent_places[slot]
        missed = np.flatnonzero(self.recent_hashes[slot] != hashes)
        if len(missed):
            distinct, at, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            distinct, at = distinct.tolist(), missed[at]
            new = [i for i, h in enumerate(distinct) if h not in self.places]
            pieces = [raw[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
            plain = [bool(_PLAIN.fullmatch(p)) for p in pieces]
            ordered = [i for kind in (True, False) for i, p in zip(new, plain) if p is kind]
            self.places.update(zip(map(distinct.__getitem__, ordered), range(len(self.first) - 1, len(self.first) - 1 + len(ordered))))
            self._learn_plain([p for p, is_plain in zip(pieces, plain) if is_plain])
            for ids in self._encode([p for p, is_plain in zip(pieces, plain) if not is_plain]):
                self.ids.extend(ids)
                self.first.append(len(self.ids))
            place[missed] = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[which]
            self.recent_hashes[slot[missed]], self.recent_places[slot[missed]] = hashes[missed], place[missed]
        return place

    def _learn_plain(self, pieces: list[str]) -> None:
        """Keep the ids of pieces without inner white space. Line feeds hold such pieces apart, so many make one text."""
        lines = ["".join(f"{p}\n" for p in pieces[i : i + JOINED_PIECES]) for i in range(0, len(pieces), JOINED_PIECES)]
        for found in self._encode(lines):
            ids = np.array(found, np.int32)
            feeds = np.flatnonzero(ids == self.line_feed)
            kept = feeds - np.arange(len(feeds))
            self.first.frombytes((len(self.ids) + kept).tobytes())
            self.ids.frombytes(np.delete(ids, feeds).tobytes())

    def _encode_whole(self, raw: bytes, offsets: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the ids of texts that can't be cut into pieces."""
        odd = [m.start() for m in _BESIDE_SPACE.finditer(raw)] if any(p.search(raw) for p in _ANY_WIDE) else []
        for special in self.special:
            odd += [m.start() for m in re.finditer(re.escape(special), raw)] if special in raw else []
        if not odd:
            return ids, np.diff(bounds)
        texts = np.unique(np.searchsorted(offsets, odd, "right") - 1).tolist()
        parts = np.split(ids, bounds[1:-1])
        for t, whole in zip(texts, self._encode([raw[offsets[t] : offsets[t + 1]].decode() for t in texts])):
            parts[t] = np.array(whole, np.int32)
        return np.concatenate(parts), np.array([len(p) for p in parts])


def _piece_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin and end: a word takes one space before it, and other white space stays apart."""
    inside = np.append(SPACED.in_word[data], False)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.append(False, inside[:-1]) & ~first
    starts = np.flatnonzero(inside & ~before)
    edges = first | before & ~inside  # ends of texts and words
    spaced = starts[~first[starts]]
    edges[spaced - 1] = True
    edges[spaced[data[spaced - 1] != ord(" ")]] = True
    return np.flatnonzero(edges)


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str) -> TextEncoder:
    """One encoder for a Python worker, kept from task to task."""
    return TextEncoder(vocabulary)

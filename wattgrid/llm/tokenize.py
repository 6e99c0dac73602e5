"""Token ids of whole texts, with the ids of repeated pieces looked up a batch at a time."""

from __future__ import annotations

from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wattgrid.llm.words import run_hashes

#: Pieces remembered in a process, some 50 MB.  Frequent ones come early; what comes later is remembered within its batch only.
CACHED = 1_000_000
_SLOT_BITS = 21
#: Bytes worked on at a time, if the texts are not longer.
PIECE_BYTES = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)
_MARK = np.isin(np.arange(256), list(b".,;:!?"))


def _byte_letters() -> dict[int, str]:
    """The character that byte-level BPE writes for each byte: itself if printable, else the next from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where a tokenizer always splits: before white space and around a single line break, and before a mark after a letter.

    White space that follows a character which may itself be a wide space stays with it.
    """
    space = _SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    after_wide = data[at - 1] >= 128
    two, three = data[at - 2], data[at - 3]
    at = at[~(after_wide & ((two == 0xC2) | ((two >= 128) & (two < 0xC0) & (three >= 0xE1) & (three <= 0xE3))))]
    marks = np.flatnonzero(_MARK[data[1:]]) + 1
    behind = at[data[at] == 10] + 1
    behind = behind[behind < len(data)]
    cut = np.zeros(len(data), bool)
    cut[at] = cut[marks[_LETTER[data[marks - 1]]]] = cut[behind[~space[behind] & (data[behind] < 128)]] = True
    return cut


class PieceCache:
    """Encode texts exactly as ``tokenizer.encode(text, add_special_tokens=False)`` does.

    For byte-level and word-end BPE tokenizers, a text's ids are those of its pieces between the places where they always
    split.  Pieces are told apart by 64-bit hashes.  Those of letters alone go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.lead = self._split(" a")[0][:-1]
        # Whether words of letters reach the model as this class writes them.
        self.direct = self._split(" É a Ωß") == [self.lead + w for w in self._written(["É", "a", "Ωß"])]
        # An open table by hash: the piece's hash or 0, where its ids start in ``flat`` and how many there are.
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.first, self.count = np.zeros((2, 1 << _SLOT_BITS), np.int32)
        self.flat = np.zeros(0, np.uint32)
        self.known = 0

    def _split(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(text) if normal else text)]

    def _written(self, words: list[str]) -> list[str]:
        """Words of letters as the model's vocabulary spells them."""
        normal = self.tokenizer.normalizer
        text = " ".join(words)
        text = normal.normalize_str(text) if normal else text
        return text.encode().decode("latin-1").translate(self.letters).split(self.letters[32])

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        ids: list[list[int]] = [[]] * len(pieces)
        plain = [i for i, p in enumerate(pieces) if self.direct and (p[1:] if p[0] == " " else p).isalpha()]
        words = [pieces[i].removeprefix(" ") for i in plain]
        if words:
            model = self.tokenizer.model
            for i, spelled in zip(plain, self._written(words), strict=True):
                ids[i] = [t.id for t in model.tokenize((self.lead if pieces[i][0] == " " else "") + spelled)]
        known = set(plain)
        rest = [i for i in range(len(pieces)) if i not in known]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
            ids[i] = found.ids
        return ids

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or the empty one where it would go."""
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        other = np.arange(len(hashes))
        while len(other):
            found = self.keys[slots[other]]
            other = other[(found != hashes[other]) & (found != 0)]
            slots[other] = (slots[other] + 1) % len(self.keys)
        return slots

    def _keep(self, hashes: np.ndarray, first: np.ndarray, count: np.ndarray, flat: np.ndarray) -> None:
        left = np.arange(len(hashes))
        while len(left):
            slots = self._slots(hashes[left])
            self.keys[slots] = hashes[left]
            placed = self.keys[slots] == hashes[left]  # of several for one empty slot, one gets it
            self.first[slots[placed]], self.count[slots[placed]] = first[left[placed]], count[left[placed]]
            left = left[~placed]
        self.flat, self.known = flat, self.known + len(hashes)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, ``end_id`` after each text, and where each text's ids start (one entry more than texts)."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        out, sizes, start = [], [], 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE_BYTES, "right")) - 1)
            ids, counts = self._encode(np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[start] : ends[stop]], ends[start : stop + 1] - ends[start], end_id)
            out.append(ids)
            sizes.append(counts)
            start = stop
        return np.concatenate([np.zeros(0, np.uint32), *out]), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])

    def _encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.full(len(bounds) - 1, end_id, np.uint32), np.ones(len(bounds) - 1, np.int64)
        cut = _cuts(data)
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(data))
        hashes = np.maximum(run_hashes(data, starts, stops), np.uint64(1))
        slots = self._slots(hashes)
        first, sizes, flat = self.first[slots], self.count[slots], self.flat
        missing = np.flatnonzero(self.keys[slots] == 0)
        if len(missing):
            new, where, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            raw, at = data.tobytes(), missing[where]
            ids = self._ids([raw[a:b].decode() for a, b in zip(starts[at].tolist(), stops[at].tolist(), strict=True)])
            count = np.fromiter(map(len, ids), np.int32, len(ids))
            begin = (len(flat) + np.cumsum(count) - count).astype(np.int32)
            flat = np.concatenate([flat, np.array(list(chain.from_iterable(ids)), np.uint32)])
            first[missing], sizes[missing] = begin[which], count[which]
            if self.known + len(new) <= CACHED:
                self._keep(new, begin, count, flat)
        total = np.concatenate([[0], np.cumsum(sizes)])
        # Ids before each text, without the closing ones.
        before = total[np.searchsorted(starts, bounds)]
        ids = flat[np.arange(total[-1]) + np.repeat(first - total[:-1], sizes)]
        return np.insert(ids, before[1:], end_id), np.diff(before) + 1


@cache
def piece_cache(path: str) -> PieceCache:
    """The process's cache for one tokenizer file, kept between tasks."""
    return PieceCache(path)

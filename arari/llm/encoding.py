"""Token ids of texts: each piece of text is encoded once by its tokenizer and looked up afterwards.

Neither byte-level nor sentence-piece tokenizers merge bytes across the beginning of a word, or across the border of
a letter and a mark such as a comma. Texts are cut there, so the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np

SLOT_BITS = 21
LOST = -1  #: stands for a piece whose tokens don't give its bytes back

#: First bytes of characters of which some are white space: such a character doesn't begin a word for certain.
_MAYBE_BLANK = np.zeros(256, bool)
_MAYBE_BLANK[[9, 10, 11, 12, 13, 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True
#: 1 for ASCII letters, 2 for ASCII marks other than the apostrophe, which can belong to a word.
_KIND = np.array([1 if chr(b).isalpha() and b < 128 else 2 if 32 < b < 127 and not chr(b).isalnum() and b != 39 else 0
                  for b in range(256)], np.uint8)
_SPREAD = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def piece_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin; ``begins`` are the places where texts that aren't empty begin in ``data``."""
    cut = np.zeros(len(data), bool)
    word = ~_MAYBE_BLANK[data]
    cut[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & word[2:]
    line = np.flatnonzero((data[1:-1] == 10) & word[2:]) + 1  # white space before a word begins a piece; a newline is one
    cut[line] = cut[line + 1] = True
    kind = _KIND[data]
    cut[1:] |= (kind[1:] | kind[:-1]) == 3
    cut[begins[1:] - 1] = False  # what follows there is another text
    cut[begins] = True
    return np.flatnonzero(cut)


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    h = np.add.reduceat(_SPREAD[data] * powers[place], starts)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class PieceIds:
    """Ids of pieces by ``encode``. ``pieces`` holds the bytes of each id.

    What was encoded before is found by its hash. The table has a fixed size: a piece without a free slot is encoded
    again when it comes again, and a full table starts afresh. Neither changes a result.
    """

    def __init__(self, encode: Callable[[str], list[int]], pieces: list[bytes]) -> None:
        self.encode, self.pieces = encode, pieces
        self.lengths = np.array([len(x) for x in pieces], np.int64)
        self._clear()

    def _clear(self) -> None:
        size = 1 << SLOT_BITS
        self.key, self.at, self.n = np.zeros(size, np.uint64), np.zeros(size, np.int64), np.zeros(size, np.int32)
        self.ids, self.used, self.held = np.zeros(size, np.int32), 0, 0

    def _keep(self, ids: np.ndarray) -> int:
        """Append ``ids`` to the store; returns the place of the first."""
        at, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.resize(self.ids, max(self.used, 2 * len(self.ids)))
        self.ids[at:self.used] = ids
        return at

    def _encoded(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of new pieces are kept, and their number in each.

        Most pieces are encoded in one text: first those that begin with a word, as lines, then those that begin with
        a space. Those with other white space at an end are encoded alone.
        """
        first, last = data[starts], data[starts + lengths - 1]
        lines = np.flatnonzero(~_MAYBE_BLANK[first] & ~_MAYBE_BLANK[last] & (last < 128))
        spaced = np.flatnonzero((first == 32) & (last != 32) & ~_MAYBE_BLANK[data[starts + (lengths > 1)]])
        joint = np.concatenate([lines, spaced])
        room = lengths[joint] + (np.arange(len(joint)) < len(lines))
        at = np.cumsum(room) - room
        text = np.full(int(room.sum()), 10, np.uint8)
        text[spans(at, lengths[joint])] = data[spans(starts[joint], lengths[joint])]
        text = text.tobytes()
        ids = self.encode(text.decode())
        place, n = np.full(len(starts), -1), np.zeros(len(starts), np.int64)
        if b"".join([self.pieces[i] for i in ids]) == text:
            ends = np.cumsum(self.lengths[ids]) if ids else np.zeros(0, np.int64)
            to = np.searchsorted(ends, at + lengths[joint], "right")
            place[joint] = np.searchsorted(ends, at, "right")
            n[joint] = to - place[joint]
        for i in np.flatnonzero(place < 0):
            piece = data[starts[i]:starts[i] + lengths[i]].tobytes()
            own = self.encode(piece.decode())
            place[i] = len(ids)
            ids += own if b"".join([self.pieces[k] for k in own]) == piece else [LOST]
            n[i] = len(ids) - place[i]
        return self._keep(np.array(ids, np.int32)) + place, n

    def __call__(self, data: np.ndarray, starts: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of ``data`` in order, and their number in each piece. ``h``: hashes of the pieces."""
        if self.held > 1 << SLOT_BITS - 1 or self.used > 8 << SLOT_BITS:
            self._clear()
        slot = (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at, n = self.at[slot], self.n[slot].astype(np.int64)
        new = np.flatnonzero(self.key[slot] != h)
        if len(new):
            _, first, to = np.unique(h[new], return_index=True, return_inverse=True)
            pick = new[first]
            place, count = self._encoded(data, starts[pick], np.diff(starts, append=len(data))[pick])
            at[new], n[new] = place[to], count[to]
            free = np.flatnonzero(self.key[slot[pick]] == 0)
            free = free[np.unique(slot[pick[free]], return_index=True)[1]]
            into = slot[pick[free]]
            self.key[into], self.at[into], self.n[into] = h[pick[free]], place[free], count[free]
            self.held += len(free)
        return self.ids[spans(at, n)], n


def _byte_names() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: visible Latin-1 stands for itself, the other
    bytes are numbered from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level(tokenizer: str, plain: bool):
    """A byte-level tokenizer from the text of its file. ``plain``: strings of special tokens are ordinary text."""
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(tokenizer)
    if "ByteLevel" not in str(found.pre_tokenizer) or found.normalizer is not None:
        raise ValueError("only byte-level tokenizers without a normalizer are supported")
    found.encode_special_tokens = plain
    return found


@functools.lru_cache(1)
def byte_level_ids(tokenizer: str) -> PieceIds:
    """Ids by a byte-level tokenizer; strings of special tokens are ordinary text. Kept between a worker's tasks."""
    found, names = byte_level(tokenizer, plain=True), _byte_names()
    added = found.get_added_tokens_decoder()
    pieces = [b""] * found.get_vocab_size()
    for token, i in found.get_vocab().items():
        pieces[i] = token.encode() if i in added else bytes(names[c] for c in token)
    return PieceIds(lambda text: found.encode_batch_fast([text], add_special_tokens=False)[0].ids, pieces)


def _mixed(piece: str) -> bool:
    kind = _KIND[np.frombuffer(piece.encode(), np.uint8)]
    return bool(((kind[1:] | kind[:-1]) == 3).any())


@functools.lru_cache(1)
def sentence_piece_ids(model: bytes) -> PieceIds:
    """Ids by a sentence-piece model, without the space that it puts before a text."""
    from sentencepiece import SentencePieceProcessor

    found = SentencePieceProcessor(model_proto=model)
    names = [found.id_to_piece(i) for i in range(found.get_piece_size())]
    if any("▁" in x.lstrip("▁") or not (found.is_byte(i) or found.is_control(i) or found.is_unknown(i)) and _mixed(x)
           for i, x in enumerate(names)):
        raise ValueError("pieces that go on after a space, or hold both letters and marks, are not supported")
    pieces = [bytes([int(x[3:5], 16)]) if found.is_byte(i) else x.replace("▁", " ").encode()
              for i, x in enumerate(names)]
    return PieceIds(lambda text: found.encode("\n" + text, num_threads=1)[2:], pieces)

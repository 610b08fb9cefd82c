"""Token ids of whole texts, fast enough for a corpus.

A byte-pair tokenizer cuts a text into words before it merges anything, and a
space between two words always begins a new one. So each word gets the same ids
in every text, and a cache from word to ids does most of the work. The
``tokenizers`` library encodes what the cache lacks; the ids are those that it
gives for the whole text. Words of many texts at once are looked up together, and
the library gets each different one that is new once, many in one call.
"""

from __future__ import annotations

import codecs
import gc
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from dxtally.llm.text_arrays import byte_table, mix, worker_caches

#: Words that a worker remembers before it starts afresh, which bounds its memory.
CACHE_WORDS = 800_000
#: The same for words of many texts at once; they are remembered in one place, not also as pieces.
CACHE_STRETCHES = 1_300_000
#: Places, as a power of two, in which those words are found by their hash; the last one to come has the place.
PLACE_BITS = 23
#: New words that the library merges in one call.
MERGED_TOGETHER = 5000

#: ASCII punctuation that ends a piece of letters and begins one that holds all that follows of it.
#: An apostrophe may also begin a piece with letters.
_MARKS = string.punctuation.replace("'", "")
_IS_MARK, _IS_LETTER = byte_table(_MARKS.encode()), byte_table(string.ascii_letters.encode())
#: Byte-level tokenizers write each byte as a printable character: itself where it has one, else the next from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
_BYTES_AS_LETTERS = "".join(chr(_BYTE_LETTERS.get(b, b)) for b in range(256))
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
#: White space beyond ASCII by its size in bytes, as numbers.
_WIDE_WHITE = {size: np.array([int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if c.isspace() and len(c.encode()) == size]) for size in (2, 3)}


def _inside_words(data: np.ndarray) -> np.ndarray:
    """Which bytes of some UTF-8 are neither white space nor control characters."""
    inside = data > 0x20
    wide = np.flatnonzero(data >= 0xC2)
    for size, codes in _WIDE_WHITE.items():
        at = wide[wide <= len(data) - size]
        code = sum(data[at + k].astype(np.int64) << 8 * (size - 1 - k) for k in range(size))
        at = at[np.isin(code, codes)]
        for k in range(size):
            inside[at + k] = False
    return inside


#: Keeps the first k bytes of eight.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def _ends(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last eight bytes of stretches as numbers; up to 16 bytes these and the size tell them apart."""
    padded = np.zeros(len(data) + 16, np.uint8)
    padded[8:-8] = data
    eight = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    few = np.minimum(size, 8)
    return eight[start + 8] & _FIRST_BYTES[few], eight[start + size] >> (8 * (8 - few)).astype(np.uint64)


class _Words(dict):
    """Ids of words with a fixed text before them, as packed integers; None where a word has white space at its ends."""

    def __init__(self, encoder: Encoder, before: str):
        super().__init__()
        self.encoder, self.before = encoder, before

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids

    def encode(self, word: str) -> bytes | None:
        """What a word gets that is not remembered."""
        ids = self.encoder.plain(word, bool(self.before))
        if ids is None and word and word.strip() == word:
            ids = self.encoder.pack(self.before + word)
        return ids


class _Stretches:
    """Ids of line breaks and of what stands between two places where a word begins, in flat arrays.

    A hash tells where a stretch may be remembered; it is known only if all its bytes are the same.
    """

    def __init__(self, kind: np.dtype):
        self.kind = kind
        self.clear()

    def clear(self) -> None:
        """Forget all. Stretch 0 is empty and stands in the places that are free."""
        self.number = np.zeros(1 << PLACE_BITS, np.int32)
        #: The bytes of stretch k are those from ``begin[k]`` up to ``begin[k + 1]``, its ids those from ``first[k]`` on.
        self.text, self.begin, self.ends = np.zeros(0, np.uint8), np.zeros(2, np.int64), np.zeros((1, 2), np.uint64)
        self.ids, self.first = np.zeros(0, self.kind), np.zeros(2, np.int64)

    def __len__(self) -> int:
        return len(self.begin) - 2

    def __iter__(self) -> Iterator[str]:
        return (self.text[a:b].tobytes().decode() for a, b in pairwise(self.begin[1:].tolist()))

    def find(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each stretch of some bytes, 0 for those not remembered, and its place."""
        head, tail = _ends(data, start, size)
        place = (mix(head + mix(tail + size.astype(np.uint64))) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
        number = self.number[place]
        own = self.ends[number]
        known = (own[:, 0] == head) & (own[:, 1] == tail) & (self.begin[number + 1] - self.begin[number] == size)
        long = np.flatnonzero(known & (size > 16))
        if len(long):
            first = np.cumsum(size[long]) - size[long]
            own = np.arange(size[long].sum())
            same = self.text[np.repeat(self.begin[number[long]] - first, size[long]) + own] == data[np.repeat(start[long] - first, size[long]) + own]
            known[long] = np.logical_and.reduceat(same, first)
        return np.where(known, number, 0), place

    def add(self, texts: pa.Array, place: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> int:
        """Remember different texts with their ids; the number of the first."""
        number = len(self.begin) - 1
        begin = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: begin[-1]]
        self.ends = np.concatenate([self.ends, np.column_stack(_ends(data, begin[:-1], np.diff(begin)))])
        self.text = np.append(self.text, data)
        self.begin = np.append(self.begin, self.begin[-1] + begin[1:])
        self.ids = np.append(self.ids, ids)
        self.first = np.append(self.first, self.first[-1] + np.cumsum(sizes))
        self.number[place] = number + np.arange(len(texts))
        return number


class Encoder:
    """Encodes texts with a ``tokenizers`` file that splits at spaces: byte-level BPE, or BPE with word ends."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Each access to one of these parts makes a new wrapper, so they are taken once.
        normalizer, pre_tokenizer = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.normalize = normalizer.normalize_str if normalizer else str
        # On ASCII letters a normalizer can at most change capitals, which Python does faster.
        self.normalize_ascii = str.lower if self.normalize("aZ") == "az" else str
        self.split, self.merge = pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        # Letters with punctuation behind them can't hold a token in which a letter follows punctuation.
        self.added_in_plain = not all(re.search(r"[!-/:-@\[-`{-~][^\W\d_]", t) for t in added)
        self.mark_ends_added = any(re.search(r"[a-zA-Z][!-/:-@\[-`{-~]$", t) for t in added)
        self.space = self.split(self.normalize(" a"))[0][0][:-1]  # how a space before a word is written, if at all
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.kind = np.dtype(self.code)
        self.pieces: dict[str, bytes] = {}
        self.first, self.later, self.spans = _Words(self, ""), _Words(self, " "), {}
        self.stretches = _Stretches(self.kind)
        # Merges pieces that stand on lines of their own; the letters of its tokens tell where each piece ends.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = CharDelimiterSplit("\n")
        ending = self.tokenizer.model.end_of_word_suffix or ""
        vocabulary = self.tokenizer.get_vocab()
        self.token_letters = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, k in vocabulary.items():
            self.token_letters[k] = len(token.removesuffix(ending))
        self.line_break = self.pack("\n")

    def piece(self, piece: str) -> bytes:
        """The packed ids of what the tokenizer merges as one piece."""
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= CACHE_WORDS:
                self.pieces.clear()
            ids = self.pieces[piece] = array(self.code, [t.id for t in self.merge(piece)]).tobytes()
        return ids

    def merged(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several pieces one after another, and how many each has."""
        ids = np.array(self.merger.encode_batch_fast(["\n".join(pieces)], add_special_tokens=False)[0].ids, self.kind)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        letters = np.cumsum(self.token_letters[ids])
        last = np.searchsorted(letters, ends)
        if len(ids) == 0 or letters[-1] != ends[-1] or (letters[last] != ends).any():  # some letter has no token
            packed = [self.piece(x) for x in pieces]
            return np.frombuffer(b"".join(packed), self.kind), np.array([len(x) // self.kind.itemsize for x in packed])
        return ids, np.diff(last, prepend=-1)

    def letters(self, word: str, spaced: bool) -> str | None:
        """The piece that a word of letters alone makes, with or without a space before it.

        None for a capital whose small form has a mark of its own, which goes with any punctuation behind it.
        """
        if word.isascii():
            plain = self.normalize_ascii(word)
        else:
            plain = self.normalize(word)
            if not plain.isalpha():
                return None
            plain = codecs.charmap_decode(plain.encode(), "strict", _BYTES_AS_LETTERS)[0]
        return self.space + plain if spaced else plain

    def plain(self, word: str, spaced: bool) -> bytes | None:
        """The packed ids of a word as most are: letters, then perhaps ASCII punctuation. None for others."""
        letters = word.rstrip(_MARKS)
        if not letters.isalpha() or (self.added_in_plain and self.added.search(word)):
            return None
        piece = self.letters(letters, spaced)
        if piece is None:
            return None
        if len(letters) == len(word):
            return self.piece(piece)
        return self.piece(piece) + self.piece(word[len(letters) :])

    def pack(self, text: str) -> bytes:
        """The packed ids of a stretch of text that begins and ends between words."""
        if self.added.search(text):
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join([self.piece(piece) for piece, _ in self.split(self.normalize(text))])

    def packed(self, text: str | None) -> bytes:
        """The ids of a whole text as packed integers of type ``kind``; none for null."""
        if not text:
            return b""
        out = []
        for line in text.split("\n"):
            words = line.split(" ")
            out += self.line_break, self.first[words[0]], *map(self.later.__getitem__, words[1:])
        if None in out:  # white space other than single spaces and line breaks between words
            return b"".join(map(self._span, _BETWEEN_WORDS.split(text)))
        return b"".join(out[1:])

    def _span(self, span: str) -> bytes:
        ids = self.spans.get(span)
        if ids is None:
            if len(self.spans) >= CACHE_WORDS:
                self.spans.clear()
            ids = self.pack(span)
            if len(span) < 64:
                self.spans[span] = ids
        return ids

    def stretch(self, text: str) -> str | bytes:
        """The piece that a word of letters makes, to be merged with others; the packed ids of any other stretch."""
        spaced = text[0] == " "
        word = text[1:] if spaced else text
        if word.isalpha() and not (self.added_in_plain and self.added.search(word)):
            piece = self.letters(word, spaced)
            if piece is not None:
                return piece
        ids = self.plain(word, spaced)
        return self.pack(text) if ids is None else ids

    def new_stretches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several stretches one after another, and how many each has."""
        made = [self.stretch(x) for x in texts]
        pieces = [x for x in made if isinstance(x, str)]
        others = [x for x in made if not isinstance(x, str)]
        is_piece = np.fromiter((isinstance(x, str) for x in made), bool, len(made))
        parts = [self.merged(pieces[k : k + MERGED_TOGETHER]) for k in range(0, len(pieces), MERGED_TOGETHER)]
        sizes = np.zeros(len(made), np.int64)
        sizes[is_piece] = np.concatenate([n for _, n in parts]) if parts else 0
        sizes[~is_piece] = [len(x) // self.kind.itemsize for x in others]
        ids, of_piece = np.zeros(sizes.sum(), self.kind), np.repeat(is_piece, sizes)
        ids[of_piece] = np.concatenate([x for x, _ in parts]) if parts else 0
        ids[~of_piece] = np.frombuffer(b"".join(others), self.kind)
        return ids, sizes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of several texts one after another, ``end_id`` behind each, and where each text's begin."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        # A single space or line break between two words of one text is a sure place to cut.
        inner = _inside_words(data)
        single = np.zeros(len(data), bool)
        single[1:-1] = inner[:-2] & inner[2:]
        filled = at[:-1][np.diff(at) > 0]
        single[filled] = single[at[1:][np.diff(at) > 0] - 1] = False
        breaks = np.flatnonzero(single & (data == 0x0A))
        cuts = single & (data == 0x20)
        cuts[filled] = cuts[breaks] = cuts[breaks + 1] = True
        if not self.mark_ends_added:
            # So is the place before a single mark behind a word's last letter, as in "word, word".
            mark = np.flatnonzero(cuts) - 1
            mark = mark[mark > 0]
            cuts[mark[_IS_MARK[data[mark]] & _IS_LETTER[data[mark - 1]]]] = True
        start = np.flatnonzero(cuts)
        ends = np.append(start, len(data))
        known, size = self.stretches, np.diff(ends)
        if len(known) >= CACHE_STRETCHES:
            known.clear()
        number, place = known.find(data, start, size)
        new = np.flatnonzero(number == 0)
        if len(new):
            whole = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            found = whole.take(pa.array(new)).dictionary_encode()
            which, places = found.indices.to_numpy(), np.zeros(len(found.dictionary), np.int64)
            places[which] = place[new]
            # The way over numpy makes strings much faster than to_pylist.
            made = self.new_stretches(found.dictionary.to_numpy(zero_copy_only=False).tolist())
            number[new] = known.add(found.dictionary, places, *made) + which
        begin = known.first[number]
        size = known.first[number + 1] - begin
        total = np.append(0, np.cumsum(size))
        own = np.repeat(begin - total[:-1], size)
        own += np.arange(total[-1])
        ids = np.take(known.ids, own)
        first = total[np.searchsorted(start, at)]
        return np.insert(ids, first[1:], end_id), first + np.arange(len(first))

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a whole text."""
        return np.frombuffer(self.packed(text), self.kind)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; tasks that follow each other share its cache."""
    return Encoder(path)


def free_encoders() -> None:
    """Forget this worker's encoders with all their words."""
    if encoder.cache_info().currsize:
        encoder.cache_clear()
        gc.collect()  # an encoder and its words refer to each other


worker_caches.append(free_encoders)

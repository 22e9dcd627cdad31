"""Fast, exact encoding of whole texts with a public tokenizer file.

Ordinary tokenizers never merge across the space before a word, so a text can
be cut in front of every space and each distinct piece encoded once.  Corpora
repeat most of their words, which makes this several times faster than
encoding every text from end to end, with the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# White space around a space (or a space in a closing run) is read as one unit
# by some vocabularies, so texts holding it are encoded from end to end.
_SPACE_RUN = f"{_WHITE} ({_WHITE}|\\z)"
# A word never merges with a sign, digit or line break after it, nor with a single line break
# before it, so texts are cut there too.  The mark says that no space stood before a piece; texts
# that hold the mark themselves are encoded from end to end.
_MARK = "\x02"
_WORD_END = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-@\[-`{-~\n])"
_LINE_START = r"(\S\n)(\pL)"

# Words of these letters alone need no splitting or normalising but for their case, so the
# vocabulary's merges are applied to them directly.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Pieces remembered per Python worker before those that came up only once are dropped.
MAX_PIECES = 500_000
# Characters of text handled at a time; a single longer text is handled alone.
SLICE_CHARS = 2_500_000


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself where it can be printed,
    else the next one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return dict(zip(shown, shown)) | {b: 256 + k for k, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts with ``tokenizers`` and remembers the ids of their pieces."""

    def __init__(self, tokenizer_file: str, max_pieces: int = MAX_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._max_pieces = max_pieces
        # Tokens such as <|endoftext|> are found before any splitting.
        added = [re.sub(r"([^\w\s])", r"\\\1", t.content) for t in self._tokenizer.get_added_tokens_decoder().values() if t.content]
        self._uncut = "|".join([_SPACE_RUN, _MARK, *[f"(?i:{t})" for t in added]])
        self._separator, self._separator_id = self._find_separator()
        self._letters, self._model = _byte_letters(), self._tokenizer.model
        self._spelling = self._find_spelling()
        self._forget()

    def _find_separator(self) -> tuple[str, int]:
        """A string that stays one id of its own between any two pieces."""
        left, right = self.encode_whole([" a.", " b"])
        for text in ("\n", " \x01"):
            (ids,) = self.encode_whole([f" a.{text} b"])
            if len(ids) == len(left) + len(right) + 1:
                return text, ids[len(left)]
        return "", -1

    def _find_spelling(self) -> tuple[str, bool] | None:
        """(what stands before a word, whether it is lower-cased) in the vocabulary; None if neither fits."""
        samples = ["the", "Straßenbahn", "ÉCOLE", "niño", "internationalization", "xq"]
        for spelling in ((" ", False), ("", False), (" ", True), ("", True)):
            for before, own in ((" ", spelling[0]), ("", "")):
                whole = self.encode_whole([before + p for p in samples])
                flat, lengths = self._encode_letters(samples, own, spelling[1])
                if flat.tolist() != sum(whole, []) or lengths.tolist() != [*map(len, whole)]:
                    break
            else:
                return spelling
        return None

    def _encode_letters(self, pieces: list[str], before: str, lower: bool) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per piece) of words that :data:`_LATIN` matches."""
        text = "\n".join(before + p for p in pieces)
        spelled = (text.lower() if lower else text).encode().decode("latin-1").translate(self._letters)
        merge = self._model.tokenize
        each = [[t.id for t in merge(word)] for word in spelled.split(chr(self._letters[10]))]
        return (np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each)))

    def _forget(self) -> None:
        """Keeps the pieces that came up more than once, or half of the memory's size of them."""
        kept = []
        if hasattr(self, "_index"):
            kept = [p for p, used in zip(self._index, self._uses[:len(self._index)].tolist()) if used > 1][:self._max_pieces // 2]
            rows = np.fromiter(map(self._index.__getitem__, kept), np.int64, len(kept))
            lengths = self._lengths[rows]
            flat = self._gather(rows, lengths)
        self._index: dict[str, int] = {}
        self._starts = np.zeros(1 << 16, np.int64)
        self._lengths = np.zeros(1 << 16, np.int64)
        self._uses = np.zeros(1 << 16, np.int32)
        self._ids = np.zeros(1 << 18, np.uint32)
        self._used = 0
        if kept:
            self._store(kept, flat, lengths)

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, read from end to end by the library."""
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str], joined: bool) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids per piece); pieces without inner white space share one text."""
        if joined:
            text = self._separator.join(" " + p for p in pieces)
            ids = np.array(self.encode_whole([text])[0], np.uint32)
            cuts = np.flatnonzero(ids == self._separator_id)
            bounds = np.concatenate([[-1], cuts, [len(ids)]])
            return np.delete(ids, cuts), np.diff(bounds) - 1
        each = self.encode_whole([" " + p for p in pieces])
        return np.array([i for ids in each for i in ids], np.uint32), np.fromiter(map(len, each), np.int64, len(each))

    def _store(self, pieces: list[str], flat: np.ndarray, lengths: np.ndarray) -> None:
        first, end = len(self._index), self._used + len(flat)
        while first + len(pieces) > len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
            self._lengths = np.concatenate([self._lengths, np.zeros_like(self._lengths)])
            self._uses = np.concatenate([self._uses, np.zeros_like(self._uses)])
        while end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:end] = flat
        self._lengths[first:first + len(pieces)] = lengths
        self._starts[first:first + len(pieces)] = self._used + np.cumsum(lengths) - lengths
        self._used = end
        self._index.update(zip(pieces, range(first, first + len(pieces))))

    def _gather(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Ids of the remembered pieces ``rows``, one after another."""
        ends = np.cumsum(lengths)
        shift = np.repeat(self._starts[rows] - (ends - lengths), lengths)
        return self._ids[shift + np.arange(len(shift))]

    def _learn(self, pieces: list[str]) -> None:
        close = [p for p in pieces if p.startswith(_MARK)]
        if self._spelling:
            before, lower = self._spelling
            for own, marks, spelled in ((pieces, 0, before), (close, 1, "")):
                letters = [p for p in own if _LATIN.fullmatch(p, marks)]
                for at in range(0, len(letters), 10_000):
                    part = letters[at:at + 10_000]
                    self._store(part, *self._encode_letters([p[marks:] for p in part], spelled, lower))
            close = [p for p in close if p not in self._index]
        for at in range(0, len(close), 2000):
            part = close[at:at + 2000]
            each = self.encode_whole([p[1:] for p in part])
            self._store(part, np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each)))
        pieces = [p for p in pieces if p not in self._index]
        plain = [p for p in pieces if p.split() == [p] and "\x01" not in p] if self._separator else []
        other = list(set(pieces).difference(plain)) if len(plain) < len(pieces) else []
        for group in (plain, other):
            for at in range(0, len(group), 2000):
                part = group[at:at + 2000]
                self._store(part, *self._encode_pieces(part, joined=group is plain))

    def _encode_slice(self, texts: pa.Array) -> list[np.ndarray]:
        for cut in (_WORD_END, _LINE_START):
            texts = pc.replace_substring_regex(texts, cut, rf"\1 {_MARK}\2")
        lists = pc.split_pattern(texts, " ")
        offsets = np.asarray(lists.offsets)
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        rows = np.fromiter(map(self._index.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(rows < 0)
        if len(new):
            if len(self._index) + len(new) > self._max_pieces:
                self._forget()
                rows = np.fromiter(map(self._index.get, distinct, repeat(-1)), np.int64, len(distinct))
                new = np.flatnonzero(rows < 0)
            missing = [distinct[i] for i in new]
            self._learn(missing)
            rows[new] = np.fromiter(map(self._index.__getitem__, missing), np.int64, len(new))
        self._uses[rows] += 1
        which = rows[np.asarray(coded.indices)]
        # The first piece of a text has no space before it.
        heads = self.encode_whole([distinct[i] for i in np.asarray(coded.indices)[offsets[:-1]]])
        lengths = self._lengths[which]
        lengths[offsets[:-1]] = 0
        flat = self._gather(which, lengths)
        bounds = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        return [np.concatenate([np.array(head, np.uint32), flat[a:b]])
                for head, a, b in zip(heads, bounds[:-1], bounds[1:])]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every whole text in turn (null: none), unsigned 32-bit."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.asarray(pc.match_substring_regex(texts, self._uncut).cast(pa.uint8()))
        sizes = np.cumsum(np.asarray(pc.utf8_length(texts)))
        at = 0
        while at < len(texts):
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + SLICE_CHARS)))
            ids = self._encode_slice(texts.slice(at, end - at))
            for k, own in enumerate(ids, at):
                yield np.array(self.encode_whole([texts[k].as_py()])[0], np.uint32) if whole[k] else own
            at = end


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of this Python worker for a tokenizer file, loaded once."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]

"""Whole texts to token ids, by a tokenizer file of the ``tokenizers`` library.

A tokenizer that drops white space encodes a text as the sum of its words, and
a plain word as the sum of the pieces that the file's pattern cuts it into.  So
each distinct piece is encoded once and remembered, and a batch of texts is cut,
told apart and looked up as columns.  Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ovenbird.llm.common import ragged

# What one Python worker remembers at most, in bytes; then it starts afresh.
REMEMBERED = 100_000_000
# Bytes that a remembered piece takes beside its text and ids.
ENTRY = 130
TOKENIZER_FILE = "word_bpe_49k.json"

# Words of printable ASCII but the apostrophe and of Latin-1 letters: composed
# already, lower case letter by letter, and without contractions.
PLAIN = "^[!-&(-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"
# The pattern that cuts a plain word into runs of letters, single digits and
# runs of other characters.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTER, DIGIT, OTHER = 0, 1, 2
# The kind of every byte of a plain word in UTF-8.
KINDS = np.array([LETTER if b >= 0x80 or chr(b).isalpha() else DIGIT if chr(b).isdigit() else OTHER
                  for b in range(256)], np.uint8)


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, or in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes columns of texts; ids equal those of ``Tokenizer.encode``
    without special tokens added.  A null text is empty."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        whole = self._whole("Ab, c\nd")
        self.by_word = whole == [i for word in ("Ab,", "c", "d") for i in self._whole(word)]
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(special)
        self.by_run = False
        steps = json.loads(self.tokenizer.to_str())
        if self.by_word and "Lowercase" in str(steps["normalizer"]):
            patterns = [s["pattern"]["Regex"] for s in steps["pre_tokenizer"]["pretokenizers"]
                        if s["type"] == "Split"]
            self.by_run = patterns == [RUNS] and "ByteLevel" in str(steps["pre_tokenizer"])
        # How the model writes letters beyond ASCII, which it reads byte by byte.
        self.written = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0]
                        for c in range(0xC0, 0x100)} if self.by_run else {}
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.held = 0
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all words, and each word's number of pieces.  A word
        that isn't plain, or holds a special token, is one piece that begins
        with a tab."""
        whole = pc.binary_join_element_wise("\t", words, "")
        if not self.by_run:
            return whole, np.ones(len(words), np.int64)
        plain = pc.match_substring_regex(words, PLAIN)
        if self.special:
            plain = pc.and_(plain, pc.invert(pc.match_substring_regex(words, self.special)))
        words = pa.concat_arrays([pc.if_else(plain, pc.utf8_lower(words), whole)])
        _, bounds, data = words.buffers()
        bounds = np.frombuffer(bounds, np.int32, len(words) + 1, 4 * words.offset)
        kinds = KINDS[np.frombuffer(data, np.uint8, bounds[-1])]
        begins = np.zeros(len(kinds) + 1, bool)
        begins[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        begins[:-1] &= np.repeat(np.asarray(plain), np.diff(bounds))
        begins[bounds] = True
        starts = np.flatnonzero(begins).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
        return pieces, np.diff(np.searchsorted(starts, bounds))

    def _piece(self, piece: str) -> list[int]:
        if piece.startswith("\t"):
            return self._whole(piece[1:])
        return [t.id for t in self.model.tokenize(piece if piece.isascii() else piece.translate(self.written))]

    def _look_up(self, pieces: list[str]) -> np.ndarray:
        """The slot of every piece; new ones are encoded."""
        if self.held > REMEMBERED:
            self._forget()
        slots, new = self.slots, []
        for piece in pieces:
            if piece not in slots:
                slots[piece] = len(slots)
                new.append(self._piece(piece))
                self.held += ENTRY + len(piece) + 4 * len(new[-1])
        if new:
            self.ids = np.concatenate([self.ids, np.array([i for ids in new for i in ids], np.uint32)])
            self.lengths = np.concatenate([self.lengths, np.array([len(ids) for ids in new], np.int64)])
        return np.fromiter((slots[piece] for piece in pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and each text's count."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = [np.array(self._whole(t), np.uint32) for t in texts.to_pylist()]
            counts = np.array([len(f) for f in found], np.int64)
            return np.concatenate([np.zeros(0, np.uint32), *found]), counts
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        per_text = np.asarray(pc.list_value_length(words), np.int64)
        coded = words.flatten().dictionary_encode()
        pieces, per_word = self._cut(coded.dictionary)
        pieces = pieces.dictionary_encode()
        slots = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[np.asarray(pieces.indices)]
        # Ids of the distinct words, then of the texts.
        lengths = self.lengths[slots]
        ids = self.ids[ragged((np.cumsum(self.lengths) - self.lengths)[slots], lengths)]
        ends = _ends(lengths, per_word)
        sizes = np.diff(ends, prepend=0)
        word = np.asarray(coded.indices)
        ids = ids[ragged((ends - sizes)[word], sizes[word])]
        return ids, np.diff(_ends(sizes[word], per_text), prepend=0)


def _ends(lengths: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Where each group of neighbouring items ends, by the items' lengths."""
    return np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(groups)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file, kept between tasks."""
    return Encoder(path)

"""Token ids of whole texts with a saved tokenizer, encoding each distinct word once per task."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# A cut before a space is safe unless white space stands on both sides of it.
UNSAFE = re.compile(r"(?<=\s) (?=\s)")
PRIVATE = range(0xE000, 0xF900)  # characters that may stand for such a space while a text is cut
MOST_CHARS = 2_000_000  # of remembered words before the memory is emptied
AT_ONCE = 5_000  # words in one call, whose results take far more room than their ids
# Words of Latin letters and marks, which byte-level tokenizers cut where one kind of character follows another.
LETTERS, MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", "[-.,;:!?#$%&*()]+"
PLAIN = re.compile(f" ?{LETTERS}(?:{MARKS})?(?:\n{LETTERS}(?:{MARKS})?)*")
# Byte-level models write these bytes as the characters from 256 on, and all others as themselves.
UNSEEN = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
SPACE, LINE_FEED = (chr(UNSEEN[ord(c)]) for c in " \n")
WRITTEN_PIECE = re.compile(f"{MARKS}|{LINE_FEED}|[^-.,;:!?#$%&*(){LINE_FEED}]+")


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer, kept for the later tasks of a Python worker."""
    # Spark runs a task on each core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


class WordEncoder:
    """Encodes texts through a memory of words; ids equal those of encoding the whole text.

    The tokenizer must split before the space that precedes a word, as
    byte-level tokenizers do.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        cut = self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts_plainly = (
            isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and self.tokenizer.normalizer is None
            and not any(re.fullmatch(rf"(?:{LETTERS}|{MARKS}|\s)*", t) for t in added)
        )
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.chars = 0
        self.sizes = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int32)

    def _encoded(self, words: list[str]) -> Iterator[list[int]]:
        """Each word's ids; plain words go to the model at once, without the tokenizer's slower search for cuts."""
        plain = [self.cuts_plainly and PLAIN.fullmatch(w) for w in words]
        others = [w for w, p in zip(words, plain, strict=True) if not p]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize = self.model.tokenize
        for word, found in zip(words, plain, strict=True):
            if found:
                if word.isascii():
                    word = word.replace(" ", SPACE).replace("\n", LINE_FEED)
                else:
                    word = word.encode().decode("latin-1").translate(UNSEEN)
                yield [t.id for p in WRITTEN_PIECE.findall(word) for t in tokenize(p)]
            else:
                yield next(encoded).ids

    def _places(self, words: list[str]) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.place]
        if new:
            sizes, ids = [], []
            for i in range(0, len(new), AT_ONCE):
                for encoded in self._encoded(new[i : i + AT_ONCE]):
                    sizes.append(len(encoded))
                    ids += encoded
            self.chars += sum(map(len, new))
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.sizes = np.concatenate((self.sizes, np.array(sizes, dtype=np.int64)))
            self.ids = np.concatenate((self.ids, np.array(ids, dtype=np.int32)))
        return np.fromiter(map(self.place.__getitem__, words), dtype=np.int64, count=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if self.chars > MOST_CHARS:
            self._forget()
        mark = next(c for c in map(chr, PRIVATE) if not any(c in t for t in texts))
        words = pc.split_pattern(pa.array([UNSAFE.sub(mark, t) for t in texts], pa.large_string()), " ")
        per_text = words.value_lengths().to_numpy(zero_copy_only=False)
        heads = np.cumsum(per_text) - per_text
        coded = words.flatten().dictionary_encode()
        distinct = [w.replace(mark, " ") for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        indices = coded.indices.to_numpy()
        place = self._places([" " + w for w in distinct])[indices]
        # A text's first word has no space before it.
        place[heads] = self._places([distinct[i] for i in indices[heads]])
        sizes = self.sizes[place]
        starts = (np.cumsum(self.sizes) - self.sizes)[place]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)] if len(ends) else self.ids[:0]
        return ids, np.add.reduceat(sizes, heads) if len(heads) else sizes

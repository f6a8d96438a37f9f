"""Token ids of whole texts by way of a table of distinct words.

In a vocabulary whose tokens hold a blank only at their start, no token crosses
from one blank-led word to the next.  So a text's ids are its words' ids in a row, and
each distinct word needs the tokenizer once.  Texts where the blanks do not
simply separate words (double, leading or trailing blanks, blanks beside other white
space) go to the tokenizer whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts matching this are encoded whole: empty ones, and those with a blank at an end or before white space.
IRREGULAR = (
    r"^$|^ | $| [\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
SLICE_BYTES = 3 << 20
WORDS_PER_CALL = 1000


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of bounded size; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


class DistinctWords:
    """Encodes texts, keeping the ids of the first ``most_words`` distinct words.

    ``encode`` turns a list of texts into lists of ids.  ``opens_word`` says for each id
    whether its token starts with a blank.  ``first_is_bare``: the first word of a text is
    encoded without a blank before it.  ``special``: a pattern of further texts to encode whole.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        opens_word: np.ndarray,
        first_is_bare: bool,
        special: str = "",
        most_words: int = 400_000,
    ):
        self._encode, self._opens_word, self._first_is_bare = encode, opens_word, first_is_bare
        self._whole = f"{IRREGULAR}|{special}" if special else IRREGULAR
        self._most_words = most_words
        self._known: dict[str, bytes] = {}

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        known = self._known
        new = [w for w in words if w not in known]
        # A full table stays as it is: the words met first are the common ones.
        added = known if len(known) + len(new) <= self._most_words else {}
        lead = " " if self._first_is_bare else ""
        joined = [lead + " ".join(new[i : i + WORDS_PER_CALL]) for i in range(0, len(new), WORDS_PER_CALL)]
        at = 0
        for ids in self._encode(joined):
            packed = np.array(ids, np.int32)
            starts = np.flatnonzero(self._opens_word[packed]) * 4
            raw, ends = packed.tobytes(), [*starts[1:].tolist(), len(packed) * 4]
            for start, end in zip(starts.tolist(), ends):
                added[new[at]] = raw[start:end]
                at += 1
        return [known[w] if w in known else added[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        whole = pc.match_substring_regex(texts, self._whole).to_numpy(zero_copy_only=False).astype(bool)
        ids, counts = self._encode_regular(texts.filter(pa.array(~whole)))
        if not whole.any():
            return ids, counts
        apart = iter([np.array(x, np.int32) for x in self._encode(texts.filter(pa.array(whole)).to_pylist())])
        regular = iter(np.split(ids, np.cumsum(counts)[:-1]) if len(counts) else [])
        parts = [next(apart if w else regular) for w in whole]
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def _encode_regular(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        words = pc.split_pattern(texts, " ")
        bounds = words.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        coded = words.flatten().dictionary_encode()
        index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        table = self._ids_of_words(coded.dictionary.to_pylist())
        if self._first_is_bare:
            firsts = words.flatten().take(pa.array(bounds[:-1])).to_pylist()
            index[bounds[:-1]] = len(table) + np.arange(len(firsts))
            table += [np.array(x, np.int32).tobytes() for x in self._encode(firsts)]
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[index]
        ends = np.append(0, np.cumsum(lengths))
        ids = np.frombuffer(b"".join(table), np.int32)
        return ids[np.repeat(starts[index] - ends[:-1], lengths) + np.arange(ends[-1])], np.diff(ends[bounds])

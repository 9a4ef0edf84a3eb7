"""Token ids of whole texts with a word tokenizer, each different word being encoded once per Python process.

A word tokenizer drops blanks and never merges across them, so the ids of a text are those of its words in a row. Texts
repeat their words, which makes a table of words much faster than encoding every text from scratch. Ids are looked up for the
different words of many texts at once, with small letters and the marks behind a word kept apart, so that "Word," needs no entry beside "word".
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CACHED_WORDS = 250_000  # about 50 MB
BLOCK_BYTES = 1 << 21
# Letters whose normal form, small letter and bytes don't depend on their neighbours, and ASCII marks after them.
_PLAIN = re.compile(r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$")
_WORD = re.compile("[^ \n]+")
_PROBE = "Plain, words. It's 42\nTWO  lines-and so on; déjà vu, ÑANDÚ. straße"


class _Words(dict):
    """Values by word, computed when first asked for. When the table is full, words that weren't asked for lately are dropped."""

    def __init__(self, value: Callable[[str], object]):
        self.value, self.earlier = value, {}

    def __missing__(self, word: str) -> object:
        found = self.earlier.get(word)
        self[word] = found = self.value(word) if found is None else found
        return found

    def of(self, words: list[str]) -> list:
        if len(self) > CACHED_WORDS // 2:
            self.earlier = dict(self)
            self.clear()
        return list(map(self.__getitem__, words))


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose tokens never span a blank or line break."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known_ids, self.known_spans = _Words(self._ids), _Words(self._spans)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}
        if next(self.ids(pa.array([_PROBE]))) != array("I", self.tokenizer.encode(_PROBE, add_special_tokens=False).ids).tobytes():
            raise ValueError(f"{path} isn't a lower-casing word tokenizer: its tokens depend on the blanks around words")

    def _ids(self, part: str) -> bytes:
        if _PLAIN.fullmatch(part):
            # Small letters have nothing to normalise or split, so the model is asked directly.
            tokens = self.model.tokenize(part if part.isascii() else part.translate(self.letters))
            return array("I", [t.id for t in tokens]).tobytes()
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _spans(self, word: str) -> tuple[bytes, int]:
        if word.isascii() and (plain := _PLAIN.fullmatch(word)):
            letters, marks = plain.groups()
            spans = [t.offsets for t in self.model.tokenize(letters.lower())]
            if marks:
                spans += [(a + len(letters), b + len(letters)) for a, b in (t.offsets for t in self.model.tokenize(marks))]
        else:
            spans = self.tokenizer.encode(word, add_special_tokens=False).offsets
        return array("q", [place for span in spans for place in span]).tobytes(), len(spans)

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a string array as little-endian unsigned 32-bit numbers; a null has none."""
        texts = texts.fill_null("")
        block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        for start, stop in zip(bounds, bounds[1:]):
            for ids in self._block_ids(texts.slice(start, stop - start)):
                yield ids.as_py()

    def _block_ids(self, texts: pa.Array) -> pa.Array:
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        different = words.flatten().dictionary_encode()
        plain = pc.extract_regex(different.dictionary, _PLAIN.pattern)
        # Every word has two parts: small letters and marks, or the word as it stands and nothing.
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "letters")), different.dictionary)
        parts = pa.concat_arrays([letters, pc.struct_field(plain, "marks").fill_null("")]).dictionary_encode()
        known = pa.array(self.known_ids.of(parts.dictionary.to_pylist()), pa.large_binary())
        order = parts.indices.to_numpy().reshape(2, -1).T[different.indices.to_numpy()].ravel()
        bounds = pa.array(words.offsets.to_numpy().astype(np.int64) * 2)
        return pc.binary_join(pa.LargeListArray.from_arrays(bounds, known.take(pa.array(order))), pa.scalar(b"", pa.large_binary()))

    def spans(self, text: str) -> np.ndarray:
        """The character span of every token of a text: one row (start, end) each."""
        found = list(_WORD.finditer(text))
        known = self.known_spans.of([m[0] for m in found])
        starts = np.repeat(np.array([m.start() for m in found], dtype=np.int64), [k[1] for k in known])
        return np.frombuffer(b"".join(map(itemgetter(0), known)), dtype=np.int64).reshape(-1, 2) + starts[:, None]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return WordEncoder(path)

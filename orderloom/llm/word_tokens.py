"""Token ids word by word, for tokenizers that drop white space.

Such a tokenizer treats what stands between white space on its own, so a word
needs to be encoded once however often it occurs. The ids are those that the
tokenizers library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.worker_memory import kept

# Words that a worker remembers, about 250 MB of them; when there are more, it starts anew.
REMEMBERED = 1_500_000

# Python takes these for white space, the tokenizers library doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACE = re.compile(rf"[^\S{_SEPARATORS}]+")


def words_between_spaces(text: str | None) -> list[str]:
    """What stands between white space, as the tokenizers library sees it."""
    if not text:
        return []
    if any(c in text for c in _SEPARATORS):
        return [word for word in _SPACE.split(text) if word]
    return text.split()


def different_words(texts: pa.Array, split: Callable[[pa.Array], pa.Array]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The bounds of each text's words, the words as places in a list, and this list of different words; null counts as empty."""
    words = split(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])
    return bounds, coded.indices.to_numpy(), coded.dictionary.to_pylist()


def joined_parts(parts: list[bytes], words: np.ndarray, bounds: np.ndarray) -> list[memoryview]:
    """For each text, the parts of its words one after another."""
    row = pa.array([*parts, b" "], pa.large_binary()).take(pa.array(np.append(words, len(parts))))  # never without data
    _, ends, data = row.buffers()
    return [memoryview(data)[start:end] for start, end in pairwise(np.frombuffer(ends, np.int64)[bounds].tolist())]


class WordTokenizer:
    """Encodes texts by remembered words; `definition` is the tokenizer's JSON."""

    def __init__(self, definition: str) -> None:
        self.library = plain_tokenizer(definition)
        alone = self._encode(["ab", "cd", " \n", "ab \n cd"])
        if alone[2] or alone[0] + alone[1] != alone[3]:
            raise ValueError("this tokenizer keeps white space; its words can't be encoded on their own")
        letters = self._encode(["AB", "ab", "ab.", ".", "ab,", ","])
        self.caseless = letters[0] == letters[1]
        self.stops_apart = letters[2] == letters[1] + letters[3] and letters[4] == letters[1] + letters[5]
        wide = self.library.get_vocab_size() > 1 << 16
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self.known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.library.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, words: list[str]) -> list[int]:
        """Number of tokens of each word."""
        return [len(ids) for ids in self._encode(words)]

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """Ids of whole texts as little-endian integers of `dtype`; null counts as empty.

        Each different word is looked up once. Those that aren't remembered go
        to the library in one call.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        bounds, places, words = different_words(texts, self._split)
        rows = list(map(self.known.get, words))
        gaps = [place for place, ids in enumerate(rows) if ids is None]
        new = [words[place] for place in gaps]
        for place, word, ids in zip(gaps, new, self._packed(self._encode(new))):
            rows[place] = ids
            if len(word) <= 64:
                self.known[word] = ids
        return joined_parts(rows, places, bounds)

    def _split(self, texts: pa.Array) -> pa.Array:
        """Words without the one stop or comma at their end, which are tokens of their own, and without case if that doesn't count."""
        texts = pc.replace_substring_regex(texts, "([a-z])([.,])([ \n])", "\\1 \\2\\3") if self.stops_apart else texts
        return pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.caseless else texts)

    def _packed(self, rows: list[list[int]]) -> Iterator[bytes]:
        data, size = np.fromiter(chain.from_iterable(rows), self.dtype).tobytes(), self.dtype.itemsize
        ends = list(accumulate((size * len(ids) for ids in rows), initial=0))
        return (data[start:end] for start, end in pairwise(ends))


def shared_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, with the words that it remembers from earlier tasks."""
    return kept(("words", hash(definition)), lambda: WordTokenizer(definition))


def plain_tokenizer(definition: str) -> Tokenizer:
    """The library's tokenizer without truncation, padding or threads of its own; a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    return library


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()

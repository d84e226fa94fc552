"""Encode whole texts word by word through a cache of words already encoded.

Tokenizers that split text before they merge never join characters across the
start of a run of white space.  A text's ids are therefore the ids of its
words, each with the white space before it, one after another, and each
distinct word has to be encoded only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

# Unicode's white space in UTF-8, as the tokenizers' patterns take it.
_SPACE = (rb"(?:[\t-\r ]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
          rb"|\xe2\x81\x9f|\xe3\x80\x80)")
_SPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNEVEN = re.compile(_SPACE + rb" ")
# the last bytes of white space; rules most texts out faster
_LAST = b"\t\n\r\x0b\x0c \x80\x81\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x9f\xa0\xa8\xa9\xaf"
_MAYBE_UNEVEN = re.compile(b"[" + _LAST + b"] ")
_WORD = re.compile(f"[{_SPACE_CHARS}]*[^{_SPACE_CHARS}]+|[{_SPACE_CHARS}]+")

# A letter or digit never shares a token with a mark that follows it.
_PARTS = re.compile(rb"(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])")

EncodeMany = Callable[[list[str]], list[bytes]]


class _Known:
    """Ids of strings met lately, ``most`` at most; ``make`` encodes new ones."""

    def __init__(self, make: Callable[[list[bytes]], Iterable[bytes]], most: int):
        self.make, self.most = make, most
        self.ids: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def learn(self, strings: set[bytes]) -> dict[bytes, bytes]:
        """A dictionary that holds the ids of all ``strings``, until the next call."""
        missing = strings.difference(self.ids)
        if missing:
            if 2 * (len(self.ids) + len(missing)) > self.most:  # strings met again come back from the earlier half
                self.ids, self.earlier, missing = {}, self.ids, strings
            new = []
            for s in missing:
                ids = self.earlier.get(s)
                if ids is None:
                    new.append(s)
                else:
                    self.ids[s] = ids
            self.ids.update(zip(new, self.make(new)))
        return self.ids


class WordEncoder:
    """Whole texts to ids, as little-endian unsigned 32-bit integers.

    ``encode_many`` encodes short strings.  ``drops_space`` says that the
    tokenizer ignores white space and the case of A-Z.  New words are cut
    before marks, as the parts are more often known than the whole.
    """

    def __init__(self, encode_many: EncodeMany, drops_space: bool = False, max_words: int = 800_000):
        def parts(before: str) -> _Known:
            return _Known(lambda new: encode_many([before + s.decode(errors="replace") for s in new]), max_words // 2)

        self.drops_space = drops_space
        rest = parts("")
        self.plain = _Known(lambda words: self._join(words, rest, rest), max_words)  # strings as they stand
        first = parts(" ")
        self.spaced = _Known(lambda words: self._join(words, first, rest), max_words)  # words after one space

    def _join(self, words: Iterable[bytes], first: _Known, rest: _Known) -> Iterator[bytes]:
        """The ids of ``words`` from those of their parts; ``first`` knows each word's first part."""
        split = {w: _PARTS.split(w) for w in words if not w.isalnum()}
        parts = {p for own in split.values() for p in own[1:]}
        heads = {w for w in words if w not in split}.union(own[0] for own in split.values())
        if first is rest:
            heads |= parts
        heads = first.learn(heads)
        ids = heads if first is rest else rest.learn(parts)
        return (heads[own[0]] + b"".join([ids[p] for p in own[1:]]) if (own := split.get(w)) else heads[w] for w in words)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if self.drops_space:
            parts = [t.lower().split() for t in texts]
            ids = self.plain.learn(set().union(*parts))
            return [b"".join(map(ids.__getitem__, p)) for p in parts]
        heads: list[list[bytes]] = []
        tails: list[list[bytes]] = []
        for t in texts:
            # runs of white space, also at the end: cut before each run
            if t[-1:] in _LAST or _MAYBE_UNEVEN.search(t) and _UNEVEN.search(t):
                heads.append([w.encode() for w in _WORD.findall(t.decode(errors="replace"))])
                tails.append([])
            else:
                first, *rest = t.split(b" ")
                heads.append([first] if first else [])
                tails.append(rest)
        plain, spaced = self.plain.learn(set().union(*heads)), self.spaced.learn(set().union(*tails))
        return [b"".join(map(plain.__getitem__, h)) + b"".join(map(spaced.__getitem__, t)) for h, t in zip(heads, tails)]


_LOADED: dict[tuple, WordEncoder] = {}


def tokenizer_encoder(path: str, drops_space: bool = False) -> WordEncoder:
    """The encoder of a ``tokenizers`` file, loaded once in each Python worker.

    Strings of special tokens in a text are ordinary text.
    """
    key = (path, drops_space)
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        tokens = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
        # many words go in at once and are told apart by the token that ends, or begins, each of them
        ends_word = np.array([t.endswith("</w>") for t in tokens])
        begins_word = np.array([t.startswith("\u0120") for t in tokens])

        def one_by_one(words: list[str]) -> list[bytes]:
            return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

        def together(words: list[str]) -> list[bytes]:
            text = (" " if drops_space else "").join(words)
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.append(0, np.flatnonzero(ends_word[ids]) + 1) if drops_space else np.append(np.flatnonzero(begins_word[ids]), len(ids))
            if len(cuts) != len(words) + 1:
                return one_by_one(words)
            cuts, raw = (4 * cuts).tolist(), ids.tobytes()
            return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

        def encode_many(words: list[str]) -> list[bytes]:
            simple = str.isalpha if drops_space else lambda w: w[:1] == " " and " " not in w[1:]
            joined = [w for w in words if simple(w)]
            ids = dict(zip(joined, chain.from_iterable(together(joined[k:k + 1000]) for k in range(0, len(joined), 1000))))
            others = [w for w in words if w not in ids]
            ids.update(zip(others, one_by_one(others)))
            return [ids[w] for w in words]

        _LOADED[key] = WordEncoder(encode_many, drops_space)
    return _LOADED[key]

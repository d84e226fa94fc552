"""SentencePiece BPE encoding and decoding through a table of last tokens.

Merging never undoes a boundary.  So the encoding of a prefix ends in one
certain token, and what comes before that token is the encoding of a shorter
prefix.  An automaton lists the pieces that end at each character; the last
token is the one piece that fits the last token of the prefix before it, which
means that merging both texts together gives exactly these two.  Once the table
is full, the ids are read from it backwards.

Time grows with the length of a text, however long it is without a space.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterator
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adspend.llm.batches import map_batches, slices, spread, texts_as_bytes
from adspend.sources.tables import read_table

SPACE = "▁"  # stands for a space inside pieces
UNKNOWN = -1      # last token of a prefix that ends in a character without a piece
NEVER = float("-inf")  # score of a pair that is no piece
_WORD = re.compile(" *[^ ]+| +")

# the library shows every byte that is no part of a character as one U+FFFD
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class _Cache(dict):
    """Results of ``make`` by key: those asked for lately, ``most`` of them at most."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most, self.earlier = make, most, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.make(key)
        if 2 * len(self) >= self.most:  # keys asked for again come back from the earlier half
            self.earlier = dict(self)
            self.clear()
        self[key] = value
        return value


class PieceBpe:
    """The pieces of one SentencePiece BPE model that keeps texts as they are."""

    def __init__(self, path: str, max_words: int = 800_000, max_pairs: int = 800_000):
        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" Ａ  b") != f"{SPACE * 2}Ａ{SPACE * 2}b":
            raise ValueError(f"{path} changes texts before it splits them, which is not supported")
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.text: list[str] = []
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        self.automaton = ahocorasick.Automaton()
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            self.text.append(piece)
            if model.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_unknown(k) or model.is_control(k):
                self.bytes.append(model.decode([k]).encode())
            else:
                self.ids[piece], self.score[piece] = k, model.get_score(k)
                self.automaton.add_word(piece, (k, len(piece)))
                self.bytes.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        self.steps = _Cache(self._steps, len(self.text))
        self.fits = _Cache(self._fits, max_pairs)
        self.spaced = _Cache(lambda word: self.encode_piece(SPACE + word), max_words)
        self.plain = _Cache(self.encode_piece, max_words // 4)
        self.newline = self.encode_piece("\n")

    def _steps(self, token: int) -> list[tuple[float, str, str]]:
        """How a piece comes about: before each merge its score and the outer parts; none if merging gives other pieces.

        The pair of highest score is merged first, the leftmost of equals.
        """
        parts, steps = list(self.text[token]), []
        while len(parts) > 1:
            scores = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                return []
            steps.append((best, parts[0], parts[-1]))
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [*steps, (NEVER, parts[0], parts[0])]

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the texts of two neighbouring tokens gives these tokens.

        Both come about as they would alone, unless the parts beside their
        boundary can be merged before either takes its next step.
        """
        left, right = pair
        b = self.steps[right]
        if left == UNKNOWN or not b:
            return bool(b)
        a, i, j = self.steps[left], 0, 0
        while True:
            (next_a, _, end), (next_b, start, _) = a[i], b[j]
            across = self.score.get(end + start, NEVER)
            if across > next_a and across >= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a >= next_b:
                i += 1
            else:
                j += 1

    def encode_piece(self, text: str) -> bytes:
        """The ids of a string as little-endian unsigned 32-bit integers, spaces written as ``SPACE``."""
        last, fits, done = [UNKNOWN] * (len(text) + 1), self.fits, 0
        for end, (token, size) in self.automaton.iter(text):
            if end >= done and fits[last[end + 1 - size], token]:
                last[end + 1] = token
                done = end + 1  # no other piece that ends here can fit
        ids, at = [], len(text)
        while at:
            if last[at] == UNKNOWN:
                ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(last[at])
                at -= len(self.text[last[at]])
        return pack(f"<{len(ids)}I", *reversed(ids))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text.

        No piece holds a space after another character, or a line feed, so
        words and lines are encoded one by one.
        """
        if not text:
            return b""
        lines = []
        for line in (" " + text.replace(SPACE, " ")).split("\n"):
            if "  " in line:
                lines.append(b"".join([self.plain[w.replace(" ", SPACE)] for w in _WORD.findall(line)]))
            else:
                first, *words = line.split(" ")
                lines.append(self.plain[first] + b"".join(map(self.spaced.__getitem__, words)))
        return self.newline.join(lines)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text that ids stand for."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.bytes.__getitem__, tokens))
        if self.text[next(filter(self.bytes.__getitem__, tokens), 0)].startswith(SPACE):
            text = text[1:]  # the space that encoding puts before every text
        return text.decode(errors="each_byte").encode()


_LOADED: dict[str, PieceBpe] = {}


def _loaded(path: str) -> PieceBpe:
    """Loaded once in each Python worker, with its caches."""
    if path not in _LOADED:
        _LOADED[path] = PieceBpe(path)
    return _LOADED[path]


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ``ids`` (an array) and ``decoded`` (the text they stand for) of every row of ``docs`` (doc_id, text).

    Null and empty texts have no ids and decode to an empty text; repeated rows
    come out as often as they go in; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(model_path)
        for batch in slices(batches, "text"):
            ids = [model.encode(t.decode(errors="replace")) for t in texts_as_bytes(batch.column("text"))]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype="i4")
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, flat),
                 pa.array([model.decode(i) for i in ids], pa.binary()).cast(pa.string())], ["doc_id", "ids", "decoded"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string"
    return docs.select("doc_id", F.col("text").cast("string")).transform(map_batches, run, schema)


def piece_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    both = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))

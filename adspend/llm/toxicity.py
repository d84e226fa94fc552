"""Toxicity scores that see through disguised words.

A disguised word is taken as a clean word sent through a noisy channel that
swaps letters for look-alikes, repeats them and puts marks or spaces between
them.  Its characters form a lattice, and a Viterbi search finds the spelling
that a character model of the corpus and the channel make most likely.  A text
is scored by its most telling restored words, with weights learned from labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adspend.llm.batches import map_batches, slices, spread, texts_as_bytes
from adspend.sources.tables import read_table

# What a character may stand for, besides itself if it is a letter.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a",
               "$": "s", "!": "i", "|": "il", "+": "t"}
# Cost of each step of the channel, in nats.
SWAP, REPEAT, MARK = 1.0, 0.5, 12.0
TELLING = 7.0  # a whole telling word in a spaced stretch, whatever its letters cost

EDGE, OTHER, SYMBOLS = 0, 27, 28  # word edge, a to z, all other bytes
_CODE = np.full(256, OTHER, "i8")
_CODE[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CODE[ord(" ")] = EDGE

_PLAIN = re.compile(r"[^\W\d_]+")
_DOUBLED = re.compile(r"(.)\1")
_LETTER = rb"(?:[!-~]|[\xc2-\xf4][\x80-\xbf]{1,3})"  # one character in UTF-8
_SPACED = re.compile(rb"(?<!\S)" + _LETTER + rb"(?:\s+" + _LETTER + rb"){2,}(?!\S)")
_AROUND = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in LOOK_ALIKES)
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def character_counts(docs: DataFrame) -> DataFrame:
    """Counts of three neighbouring characters in all words of ``docs`` (text): trigram, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, "i8")
        for batch in slices(batches, "text"):
            words = Counter()
            for text in texts_as_bytes(batch.column("text")):
                words.update(text.lower().split())
            if words:
                codes = _CODE[np.frombuffer(b"  " + b"  ".join(words) + b"  ", "u1")]
                size = np.fromiter(map(len, words), "i8", len(words)) + 2
                weight = np.repeat(np.fromiter(words.values(), "i8", len(words)), size)
                trigrams = (codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:]
                total += np.bincount(trigrams, np.resize(weight, len(trigrams)), SYMBOLS ** 3).astype("i8")
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"trigram": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    return (docs.select(F.col("text").cast("string")).transform(map_batches, count, "trigram bigint, n bigint")
            .groupBy("trigram").agg(F.sum("n").alias("n")))


def character_model(docs: DataFrame) -> list:
    """Costs (negative log probabilities) of a character after two others, from ``docs``."""
    counts = np.zeros(SYMBOLS ** 3)
    for row in character_counts(docs).collect():  # at most SYMBOLS ** 3 rows
        counts[row.trigram] = row.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    after_one = counts.sum(0) + 0.1
    after_one /= after_one.sum(1, keepdims=True)
    smooth = (counts + 5 * after_one) / (counts.sum(2, keepdims=True) + 5)
    return (-np.log(smooth)).tolist()


def restore(word: str, model: list, telling: tuple[str, ...] = ()) -> str:
    """The most likely clean spelling of a disguised word in lower case.

    A space in it either ends a word or was put between the letters of one.
    Characters alone don't tell well where words end, so the words ``telling``
    are steps of their own there.
    """
    n = len(word)
    run_end = [n] * n  # where the run of equal characters at each place ends
    for k in range(n - 2, -1, -1):
        run_end[k] = run_end[k + 1] if word[k] == word[k + 1] else k + 1
    # place -> last two symbols -> cost and the letters so far, as a linked list
    best: list[dict] = [{} for _ in range(n + 1)]
    best[0][EDGE, EDGE] = 0.0, None
    for k, char in enumerate(word):
        if char == " ":
            for (a, b), (cost, path) in best[k].items():
                for state, new, way in (((a, b), cost, path), ((EDGE, EDGE), cost + model[a][b][EDGE], (path, " "))):
                    if new < best[k + 1].get(state, (np.inf,))[0]:
                        best[k + 1][state] = new, way
            best[k] = {}
            continue
        if telling and (EDGE, EDGE) in best[k]:
            cost, path = best[k][EDGE, EDGE]
            for whole in telling:
                seen, end = word[k:k + 2 * len(whole):2], min(n, k + 2 * len(whole))
                if len(seen) == len(whole) and all(x == y or x in LOOK_ALIKES.get(y, "") for x, y in zip(whole, seen)):
                    new = cost + TELLING + SWAP * sum(x != y for x, y in zip(whole, seen))
                    if new < best[end].get((EDGE, EDGE), (np.inf,))[0]:
                        best[end][EDGE, EDGE] = new, ((path, whole), " ")
        letters = [(x, SWAP) for x in LOOK_ALIKES.get(char, "")]
        if char.isalpha():
            letters.append((char, 0.0))
        ends = {k + 1: 0.0}
        if run_end[k] > k + 1:
            ends[run_end[k]] = REPEAT
        if not letters and char.isalnum():
            letters.append((char, 0.0))
        for (a, b), (cost, path) in best[k].items():
            steps = [(x, ord(x) - 96 if "a" <= x <= "z" else OTHER, c) for x, c in letters]
            for end, more in ends.items():
                for x, code, swap in steps:
                    new = cost + model[a][b][code] + swap + more
                    if new < best[end].get((b, code), (np.inf,))[0]:
                        best[end][b, code] = new, (path, x)
                if not char.isalnum():
                    new = cost + MARK + more
                    if new < best[end].get((a, b), (np.inf,))[0]:
                        best[end][a, b] = new, path
        best[k] = {}
    ended = lambda path: path and path[1] == " "
    _, path = min(((cost + (0 if ended(path) else model[a][b][EDGE]), path) for (a, b), (cost, path) in best[n].items()), key=lambda x: x[0])
    out = []
    while path:
        path, x = path
        out.append(x)
    return "".join(reversed(out)).rstrip(" ")


def clean_word(word: bytes, model: list, telling: tuple[str, ...] = ()) -> str:
    """A word of a text in lower case as it enters the score: plain words lose only the marks around them."""
    text = word.decode(errors="replace").lower()
    core = text.strip(_MARKS)
    if _PLAIN.fullmatch(core) and not _DOUBLED.search(core):
        return core
    core = text.strip(_AROUND)
    if not any(c.isalpha() for c in core):
        return core
    return restore(core, model, telling if " " in core else ())


def words_of(text: bytes) -> set[bytes]:
    """The distinct words of a text, and its stretches of letters spaced out one by one, with and without the spaces."""
    text = text.lower()
    spaced = [m.split() for m in _SPACED.findall(text)]
    return {*text.split(), *map(b"".join, spaced), *map(b" ".join, spaced)}


def clean_words(word: bytes, model: list, telling: tuple[str, ...] = ()) -> list[str]:
    """The clean words of one of ``words_of``; a stretch that is a single word counts without its spaces only."""
    clean = [w for w in clean_word(word, model, telling).split(" ") if w]
    return clean if len(clean) > 1 or b" " not in word else []


def stems(word: str) -> list[str]:
    """A clean word and its beginnings of three to eight letters, which its inflected forms share."""
    return [word, *(word[:k] + "-" for k in range(3, min(8, len(word)) + 1))]


@dataclass
class ToxicityModel:
    """A character model, weights of telling words and stems, and how their sum becomes a probability."""

    characters: list
    weights: dict[str, float]
    intercept: float
    slope: float
    top: int = 3

    def evidence(self, words: set[bytes], known: dict[bytes, tuple[float, ...]]) -> float:
        new = words.difference(known)
        telling = tuple(w for w in self.weights if not w.endswith("-")) if new else ()
        for word in new:
            found = (max(self.weights.get(s, 0.0) for s in stems(w)) for w in clean_words(word, self.characters, telling))
            known[word] = tuple(filter(None, found))
        return sum(sorted(chain.from_iterable(map(known.__getitem__, words)))[-self.top:])

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.intercept - self.slope * evidence))


def _fit(texts: list[bytes], toxic: np.ndarray, characters: list, min_texts: int) -> ToxicityModel:
    """Weights from one half of the texts, their calibration from the other.

    Near copies would make their ordinary words look telling, so texts that
    agree in the two smallest hashes of their words count once.
    """
    known: dict[bytes, list[str]] = {}
    rows, seen = [], set()
    for text, label in zip(texts, toxic):
        words = words_of(text)
        for word in words.difference(known):
            known[word] = clean_words(word, characters)
        clean = {*chain.from_iterable(known[w] for w in words)}
        mark = tuple(sorted(_hash(w) for w in clean)[:2])
        if mark not in seen:
            seen.add(mark)
            rows.append((clean, bool(label), sum(mark) % 2 == 0))
    counts = {label: Counter() for label in (True, False)}
    size = Counter()
    for clean, label, learn in rows:
        if learn:
            counts[label].update({s for word in clean for s in stems(word)})
            size[label] += 1
    weights = {}
    for word, n in counts[True].items():
        if n >= min_texts:
            odds = np.log((n + 0.5) / (size[True] + 1)) - np.log((counts[False][word] + 2) / (size[False] + 1))
            if odds > 3:
                weights[word] = float(odds)
    model = ToxicityModel(characters, weights, 0.0, 1.0)
    own: dict[bytes, tuple[float, ...]] = {}
    held = [(model.evidence({w.encode() for w in clean}, own), label) for clean, label, learn in rows if not learn]
    x, y = np.array([e for e, _ in held]), np.array([label for _, label in held], float)
    a, b = -2.0, 0.5
    for _ in range(50 if len(held) else 0):  # Newton's method with a weak prior that keeps it finite
        p = 1 / (1 + np.exp(-a - b * x))
        w = p * (1 - p) + 1e-6
        grad = np.array([(y - p).sum() - 0.01 * (a + 2), ((y - p) * x).sum() - 0.01 * (b - 0.5)])
        hess = np.array([[w.sum() + 0.01, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.clip(np.linalg.solve(hess, grad), -1, 1)
        a, b = a + step[0], b + step[1]
    model.intercept, model.slope = float(a), float(b)
    return model


def _hash(word: str) -> int:
    return int.from_bytes(word.encode()[-8:], "little") * 0x9E3779B97F4A7C15 + len(word) * 0x2545F4914F6CDD1D & (1 << 64) - 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, min_texts: int = 5) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and ``docs`` (doc_id, text).

    The character model counts all texts.  Word weights come from about
    ``max_rows`` labelled rows at most, taken by a hash of their ids, in one
    task.  Null labels are left out; without labels every text scores low.
    """
    characters = character_model(docs)
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (docs.select("doc_id", F.col("text").cast("string")).join(sample, "doc_id").select("text", "toxic")
            .repartition(1).sortWithinPartitions("text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += texts_as_bytes(batch.column("text"))
            toxic += batch.column("toxic").to_pylist()
        model = _fit(texts, np.array(toxic), characters, min_texts)
        yield pa.RecordBatch.from_pydict({
            "words": [list(model.weights)], "weights": [list(model.weights.values())],
            "intercept": [model.intercept], "slope": [model.slope]})

    learned = rows.transform(map_batches, fit, "words array<string>, weights array<double>, intercept double, slope double").first()
    if learned is None:
        return ToxicityModel(characters, {}, -2.0, 0.5)
    return ToxicityModel(characters, dict(zip(learned.words, learned.weights)), learned.intercept, learned.slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add the probability that ``text`` is toxic to ``docs``, as column ``name``.

    Null and empty texts get the score of a text without telling words.  All
    rows and other columns stay; a column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[float, ...]] = {}
        for batch in slices(batches, "text"):
            found = [model.evidence(words_of(t), known) for t in texts_as_bytes(batch.column("text"))]
            yield batch.append_column(name, pa.array(model.probability(np.array(found)), pa.float64()))
            if len(known) > 300_000:
                known = {}

    return docs.transform(map_batches, score, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of a quarter of them."""
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (score_toxicity(docs, model, "score").drop("text")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))

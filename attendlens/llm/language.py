"""Language identification of whole texts and of the spans of mixed-language text.

Each word gets a score per language: the log-probability of its letter trigrams under trigram
counts of that language.  Languages that do not use the script of a word are ruled out for it,
unless no learned language uses the script.  A Viterbi pass over the words of a text then finds
the best sequence of languages, where every change of language costs ``switch_penalty``, so
single foreign-looking words do not break a span.  A text's language is the one whose spans hold
most letters; its score is the share of letters in those spans.

Every language that a training text names is learned.  Trigrams are hashed into ``BUCKETS`` counters,
so the model takes 256 KB a language whatever the corpus size.

Defined results for odd rows: a null text, or one without a letter, is ``und`` with score 0.
Repeated rows get equal results, ties go to the language first in code point order, and
without any training text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.frames import append_columns, bare
from attendlens.llm.wordarrays import row_of_each, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 16
MIN_SCRIPT_SHARE = 0.01
#: Chance that a trigram is none that training has shown; equal for common and rare languages.
UNSEEN = 0.01
#: Counts that a task holds before it adds up those of equal trigrams.
HELD_COUNTS = 1 << 21

#: Letter ranges by script (first code point, last code point, script).
SCRIPT_RANGES = (
    (0x0041, 0x005A, "latin"), (0x0061, 0x007A, "latin"), (0x00AA, 0x00AA, "latin"), (0x00BA, 0x00BA, "latin"),
    (0x00C0, 0x00D6, "latin"), (0x00D8, 0x00F6, "latin"), (0x00F8, 0x02AF, "latin"), (0x0370, 0x03FF, "greek"),
    (0x0400, 0x052F, "cyrillic"), (0x0531, 0x0587, "armenian"), (0x05D0, 0x05EA, "hebrew"), (0x0620, 0x06D3, "arabic"),
    (0x0904, 0x0939, "devanagari"), (0x0985, 0x09B9, "bengali"), (0x0B85, 0x0BB9, "tamil"), (0x0E01, 0x0E30, "thai"),
    (0x10A0, 0x10FF, "georgian"), (0x1E00, 0x1EFF, "latin"), (0x1F00, 0x1FFF, "greek"), (0x3041, 0x30FF, "kana"),
    (0x3400, 0x4DBF, "han"), (0x4E00, 0x9FFF, "han"), (0xAC00, 0xD7A3, "hangul"),
)
SCRIPTS = tuple(dict.fromkeys(script for _, _, script in SCRIPT_RANGES)) + ("other",)


def _script_bits() -> np.ndarray:
    """For each code point below 65,536 a bit for the script that it is a letter of, or 0."""
    bits = np.zeros(1 << 16, np.uint32)
    for code in np.flatnonzero([chr(c).isalpha() for c in range(1 << 16)]):
        bits[code] = 1 << (len(SCRIPTS) - 1)
    for first, last, script in SCRIPT_RANGES:
        span = bits[first : last + 1]
        span[span > 0] = 1 << SCRIPTS.index(script)
    return bits


_BITS = _script_bits()


def _scripts_of(codes: np.ndarray) -> np.ndarray:
    """The script bit of each code point, 0 for those that are no letters."""
    found = _BITS[codes & 0xFFFF]
    far = np.flatnonzero(codes >= len(_BITS))
    if len(far):
        different, which = np.unique(codes[far], return_inverse=True)
        found[far] = np.array([chr(c).isalpha() << (len(SCRIPTS) - 1) for c in different], np.uint32)[which]
    return found


@dataclass
class _Letters:
    """Words of some texts: trigram buckets by position, first position and letter count of
    each word, its script bits, and the first word of each row."""

    buckets: np.ndarray
    starts: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray
    rows: np.ndarray


def _letters(texts: list[str | None]) -> _Letters:
    lowered = [(x or "").lower() for x in texts]
    codes = np.frombuffer(" ".join(lowered).encode("utf-32-le", "surrogatepass") + b"\x20\0\0\0", np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(x) + 1 for x in lowered])])
    script = _scripts_of(codes)
    letter = script > 0
    # Everything but letters separates words and counts as one edge symbol.
    folded = np.where(letter, codes, np.uint32(0))
    before = np.concatenate([[np.uint32(0)], folded[:-1]])
    after = np.concatenate([folded[1:], [np.uint32(0)]])
    mixed = (before * np.uint32(0x9E3779B1) ^ folded * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) ^ after * np.uint32(0x27D4EB2F)
    mixed *= np.uint32(0x165667B1)
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    starts = np.flatnonzero(first)
    place = np.flatnonzero(letter)
    word_at = np.searchsorted(place, starts)
    scripts = np.bitwise_or.reduceat(script[place], word_at) if len(starts) else np.zeros(0, np.uint32)
    return _Letters((mixed >> np.uint32(16))[place], word_at, np.diff(np.append(word_at, len(place))), scripts, np.searchsorted(starts, offsets))


def _count_trigrams(languages: list[str]):
    place = {x: k for k, x in enumerate(languages)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scripts = np.zeros((len(languages), len(SCRIPTS)), np.int64)
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def add_up() -> None:
            different, which = np.unique(np.concatenate(keys), return_inverse=True)
            counts[:] = [np.bincount(which, np.concatenate(counts), len(different)).astype(np.int64)]
            keys[:] = [different]

        for part in text_slices(batches):
            found = _letters(part.column("text").to_pylist())
            language = np.array([place[x] for x in part.column("lang").to_pylist()], np.int64)
            of_word = language[row_of_each(found.rows)]
            # Only the languages of these texts take up room.
            here, own = np.unique(of_word, return_inverse=True)
            n = np.bincount(np.repeat(own, found.letters) * BUCKETS + found.buckets)
            seen = np.flatnonzero(n)
            keys.append(here[seen // BUCKETS] * BUCKETS + seen % BUCKETS if len(seen) else seen)
            counts.append(n[seen])
            if sum(map(len, keys)) > HELD_COUNTS:
                add_up()
            for k in range(len(SCRIPTS)):
                scripts[:, k] += np.bincount(of_word[found.scripts >> np.uint32(k) & np.uint32(1) > 0], minlength=len(languages))
        add_up()
        language, script = np.nonzero(scripts)
        for kind, of, key, n in ((0, keys[0] // BUCKETS, keys[0] % BUCKETS, counts[0]), (1, language, script, scripts[language, script])):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind)), pa.array(of), pa.array(key), pa.array(n)], ["kind", "language", "key", "n"])

    return run


@dataclass
class LanguageModel:
    """Per language, the log-probability of each trigram bucket, and its scripts."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    switch_penalty: float

    def label(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, list[list[tuple[int, int, str]]]]:
        """Language, score and spans (first word, words, language) of each text."""
        found = _letters(texts)
        words = np.diff(found.rows)
        names, shares, spans = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in texts]
        if not self.languages or not len(found.starts):
            return names, shares, spans
        allowed = (found.scripts[:, None] & self.scripts[None, :]) > 0
        # Words in a script that no language is known to use may be in any.
        allowed |= ~allowed.any(axis=1)[:, None]
        score = np.full(allowed.shape, -1e6)
        for k in np.flatnonzero(allowed.any(axis=0)):
            score[:, k] = np.where(allowed[:, k], np.add.reduceat(self.scores[k][found.buckets], found.starts), -1e6)
        for row in np.flatnonzero(words):
            own = slice(found.rows[row], found.rows[row + 1])
            path = best_path(score[own], self.switch_penalty)
            letters = np.bincount(path, found.letters[own], len(self.languages))
            names[row] = self.languages[int(letters.argmax())]
            shares[row] = letters.max() / letters.sum()
            edges = np.flatnonzero(np.diff(path, prepend=-1))
            spans[row] = [(int(a), int(b - a), self.languages[path[a]]) for a, b in zip(edges, np.append(edges[1:], len(path)))]
        return names, shares, spans

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_spans`` to ``docs`` (text)."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def identify(part: pa.RecordBatch) -> dict[str, pa.Array]:
            names, shares, spans = shared.value.label(part.column("text").to_pylist())
            kind = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("lang", pa.string())]))
            rows = [[dict(zip(("first_word", "n_words", "lang"), x)) for x in row] for row in spans]
            return {"lang_pred": pa.array(names), "score": pa.array(shares), "lang_spans": pa.array(rows, kind)}

        return append_columns(docs, identify, {"lang_pred": "string", "score": "double", "lang_spans": "array<struct<first_word:long,n_words:long,lang:string>>"})


def best_path(score: np.ndarray, penalty: float) -> np.ndarray:
    """The Viterbi path over ``score`` (words x languages) where each change costs ``penalty``.

    Most texts have one language.  Staying with the best total is optimal if no stretch of
    words favours another language by more than half the penalty: k changes then cost at
    least as much as they gain.  Only other texts go through the word-by-word pass.
    """
    best = int(score.sum(axis=0).argmax())
    gain = np.concatenate([np.zeros((1, score.shape[1])), np.cumsum(score - score[:, best : best + 1], axis=0)])
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty / 2:
        return np.full(len(score), best)
    # Rows are a few numbers long, for which lists are far faster than arrays.
    rows = score.tolist()
    total, came = rows[0], []
    for row in rows[1:]:
        highest = max(total)
        least = highest - penalty
        if min(total) >= least:
            came.append(None)
            total = [t + s for t, s in zip(total, row)]
        else:
            top = total.index(highest)
            came.append([k if t >= least else top for k, t in enumerate(total)])
            total = [(t if t >= least else least) + s for t, s in zip(total, row)]
    at = total.index(max(total))
    path = [at]
    for back in reversed(came):
        at = at if back is None else back[at]
        path.append(at)
    return np.array(path[::-1], np.int64)


def fit_languages(training: DataFrame, switch_penalty: float = 25.0) -> LanguageModel:
    """Learn from all rows of ``training`` (text, lang) that have both."""
    rows = bare(training, "text", "lang").where("text is not null and lang is not null")
    languages = sorted(row["lang"] for row in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.uint32), switch_penalty)
    counted = rows.mapInArrow(_count_trigrams(languages), "kind long, language long, key long, n long")
    table = counted.groupBy("kind", "language", "key").agg(F.sum("n").alias("n")).toPandas()
    trigrams, scripts = np.zeros((len(languages), BUCKETS), np.float32), np.zeros((len(SCRIPTS), len(languages)))
    of = table[table.kind == 0]
    trigrams[of.language, of.key] = of.n
    of = table[table.kind == 1]
    scripts[of.key, of.language] = of.n
    used = scripts >= MIN_SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    bits = (used * (1 << np.arange(len(SCRIPTS)))[:, None]).sum(axis=0).astype(np.uint32)
    trigrams *= (1 - UNSEEN) / np.maximum(1, trigrams.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.log(trigrams + np.float32(UNSEEN / BUCKETS)), bits, switch_penalty)

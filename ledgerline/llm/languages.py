"""Language identification by spans, for texts that may mix languages.

Every word gets a score for each language: the log-likelihood of its letter n-grams under
counts learned from labelled documents. The script of the word narrows the candidates
first. The best labelling of the whole text then follows from the Viterbi algorithm with
a penalty for each change of language, so that single borrowed words do not count as a
span. The language with most letters is the document's.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

BUCKETS = 1 << 15
UNKNOWN = "und"
LETTERS_AT_ONCE = 200_000
WORD = re.compile(r"[^\W\d_]+")

# First code points of the ranges told apart: Latin; Greek; Cyrillic; Armenian; Hebrew; Arabic
# and other right-to-left scripts; Devanagari; other Indic scripts; Thai, Lao and Tibetan;
# Myanmar and Georgian; Hangul Jamo; Ethiopic and others; extended Latin and Greek; symbols and
# CJK radicals; Kana; CJK ideographs; other scripts; Hangul syllables; compatibility forms.
SCRIPT_STARTS = np.array([
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0980, 0x0E00, 0x1000,
    0x1100, 0x1200, 0x1E00, 0x2000, 0x3040, 0x3400, 0xA000, 0xAC00, 0xD7B0,
])


class Span(NamedTuple):
    """A run of words in one language; `letters` is their length."""

    lang: str
    first_word: int
    words: int
    letters: int


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all words, where each word's begin, and each word's script."""
    codes = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), "<u4").astype(np.uint64)
    begins = np.flatnonzero(codes == 0)[:-1]
    pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:] * np.uint64(0x85EBCA77)
    triples = np.append(pairs[:-1] * np.uint64(31) + codes[2:] * np.uint64(0xC2B2AE3D), pairs[-1:])
    grams = np.stack([pairs, triples], axis=1).ravel()
    grams = (grams ^ (grams >> np.uint64(17))) % np.uint64(BUCKETS)
    scripts = np.searchsorted(SCRIPT_STARTS, codes[begins + 1], side="right") - 1
    return grams.astype(np.int64), begins * 2, scripts


class LanguageModel:
    """Log-likelihoods of n-gram buckets, and which languages use which script."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray, rare_script: float = 0.01):
        self.languages = languages
        smoothed = grams + 0.5
        self.weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()
        used = scripts >= rare_script * np.maximum(1, scripts.sum(axis=1, keepdims=True))
        used |= ~used.any(axis=0)  # a script that no language uses leaves all of them
        self.outside = np.where(used, 0, -100).T.astype(np.float32)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word and language, how much less likely than the word's best language it is."""
        grams, begins, scripts = word_features(words)
        scores = np.add.reduceat(self.weights[grams], begins, axis=0) + self.outside[scripts]
        return scores - scores.max(axis=1, keepdims=True)


def best_labels(scores: np.ndarray, switch: float) -> np.ndarray:
    """The Viterbi labelling of a sequence of words; `switch` is the price of each change of language.

    While one language leads, every other one is behind it by the sum of its differences,
    but never by more than a switch. So a whole stretch of words is worked out at once, up
    to the word at which another language takes the lead.
    """
    words = len(scores)
    leader, behind = np.empty(words, np.int64), np.empty(scores.shape)
    lead = int(scores[0].argmax())
    leader[0], behind[0] = lead, scores[0] - scores[0, lead]
    at, stretch = 1, 64
    while at < words:
        part = scores[at:at + stretch].astype(np.float64)
        moved = np.cumsum(part - part[:, lead:lead + 1], axis=0)
        floors = np.vstack([np.maximum(behind[at - 1], -switch), -switch - moved[:-1]])
        places = moved + np.maximum.accumulate(floors, axis=0)
        ahead = (places > 0).any(axis=1)
        overtaken = bool(ahead.any())
        done = int(ahead.argmax()) + 1 if overtaken else len(part)
        behind[at:at + done], leader[at:at + done] = places[:done], lead
        at += done
        stretch = 64 if overtaken else 4 * stretch
        if overtaken:
            lead = int(behind[at - 1].argmax())
            behind[at - 1] -= behind[at - 1, lead]
            leader[at - 1] = lead
    labels, end = np.empty(words, np.int64), words
    while end:
        label = leader[end - 1]
        left = np.flatnonzero(behind[:end - 1, label] <= -switch)  # after these words it pays to switch to it
        begin = int(left[-1]) + 1 if len(left) else 0
        labels[begin:end] = label
        end = begin
    return labels


def label_texts(texts: list[str | None], model: LanguageModel, switch: float) -> list[list[Span]]:
    """The language spans of each text; none where a text has no letter."""
    split = [WORD.findall(t.lower()) if t else [] for t in texts]
    words = list(dict.fromkeys(chain.from_iterable(split)))
    if not words:
        return [[] for _ in texts]
    number = dict(zip(words, range(len(words))))
    places = [np.fromiter(map(number.__getitem__, part), np.int64, len(part)) for part in split]
    lengths = np.array([len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words])
    scores = model.word_scores(words)
    scores[lengths == 0] = 0  # signs such as fractions count as word characters but not as letters
    found = []
    for place in places:
        spans = []
        if lengths[place].any():
            labels = best_labels(scores[place], switch)
            begins = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
            letters = np.add.reduceat(lengths[place], begins)
            for begin, end, size in zip(begins, np.append(begins[1:], len(labels)), letters):
                spans.append(Span(model.languages[labels[begin]], int(begin), int(end - begin), int(size)))
        found.append(spans)
    return found


def parts_of(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in lists of about LETTERS_AT_ONCE characters, whatever their lengths."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "") + 1
        if size >= LETTERS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def fit_languages(
    labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", docs_per_language: int = 4_000
) -> LanguageModel | None:
    """Learns from the text and language of at most about `docs_per_language` documents of each language.

    Rows without a text or a language are left out. The sample depends only on the texts'
    content. None if no labelled text has a letter.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    rates = {r["lang"]: min(1.0, docs_per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not rates:
        return None
    shares = labelled.sparkSession.createDataFrame(list(rates.items()), "lang string, rate double")
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("rate") * 1_000_000

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*batch.columns):
                words = [w for w in WORD.findall(text.as_py().lower()) if w.isalpha()]
                if words:
                    grams, _, scripts = word_features(words)
                    seen = counts.setdefault(lang.as_py(), np.zeros(BUCKETS + len(SCRIPT_STARTS), np.int64))
                    seen += np.bincount(np.append(grams, BUCKETS + scripts), minlength=len(seen))
        for lang, seen in counts.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "feature": used, "n": seen[used]})

    sample = rows.join(F.broadcast(shares), "lang").where(chosen).select("text", "lang")
    # At most one row per language and bucket reaches the driver.
    totals = (
        sample.mapInArrow(run, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if totals.empty:
        return None
    languages = sorted(totals["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_STARTS)))
    counts[np.searchsorted(languages, totals["lang"]), totals["feature"]] = totals["n"]
    return LanguageModel(languages, counts[:, :BUCKETS], counts[:, BUCKETS:])


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text_column: str = "text", switch: float = 20.0
) -> DataFrame:
    """The documents with three more columns: lang_pred, score and lang_spans.

    `score` is the share of letters in spans of the predicted language. Null texts and
    texts without a letter, and all texts if there is no model, get `und`, 0 and no spans.
    Of languages with equally many letters, the one that comes first in the text counts.
    Columns of these names are replaced; repeated rows get equal results.
    """
    added = ("lang_pred", "score", "lang_spans")
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added))

    @F.pandas_udf("lang_pred string, score double, lang_spans array<struct<lang:string,first_word:int,words:int,letters:int>>")
    def label(texts):
        import pandas as pd

        rows = []
        for part in parts_of(texts):
            for spans in label_texts(part, model, switch) if model else [[]] * len(part):
                letters: dict[str, int] = {}
                for span in spans:
                    letters[span.lang] = letters.get(span.lang, 0) + span.letters
                lang = max(letters, key=letters.get, default=UNKNOWN)
                rows.append((lang, letters[lang] / sum(letters.values()) if spans else 0.0, [s._asdict() for s in spans]))
        return pd.DataFrame(rows, columns=list(added))

    return docs.withColumn("_found", label(text_column)).select(*(F.col(f"`{c}`") for c in docs.columns), "_found.*")

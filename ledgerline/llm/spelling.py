"""Groups of spelling variants: rare words one letter away from much more frequent ones.

Every word generates the words that one deleted or replaced letter would give. Most of
these do not exist, so each is first looked up in a Bloom filter of the vocabulary, one
filter per word length, held in every task. Only the hits are shuffled to an exact join
with the vocabulary, which removes the filter's false positives. Words that differ by an
inserted letter are found from the longer one, and of two words that differ by a replaced
letter only the one with the greater letter generates the other, so no pair comes twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.filters import build_filters, mixed
from ledgerline.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
LONGEST = 63  # longer words share the last filter
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, text_column: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Columns word and n: the words of all texts, in lower case (A to Z only), with their frequency.

    A word is a run of letters (A to Z and the range from U+00C0 to U+00FF) as long as it
    can be. Words that are shorter than `min_letters` or rarer than `min_count` are left out.
    """
    runs = F.explode(F.regexp_extract_all(text_column, F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0)))
    words = docs.select(runs.alias("word")).where(F.char_length("word") >= min_letters)
    counts = words.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _letter_hash(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to its word's hash; words are hashed by the exclusive or of these."""
    return mixed(places.astype(np.uint64) * _PLACE + letters.astype(np.uint64) + np.uint64(1))


def _code_points(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le"), np.uint32)


def _hashed(words: DataFrame) -> DataFrame:
    """Each word's filter (its length) and hash."""

    def run(batches):
        for batch in batches:
            found = [_code_points(w) for w in batch.column(0).to_pylist()]
            keys = [np.bitwise_xor.reduce(_letter_hash(w, np.arange(len(w)))) for w in found]
            yield pa.record_batch({
                "shard": pa.array([min(len(w), LONGEST) for w in found], pa.int32()),
                "key": mixed(np.array(keys, np.uint64)).view(np.int64),
            })

    return words.select("word").mapInArrow(run, "shard int, key long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of the distinct words in column word that differ by one letter, each pair once.

    One letter inserted, deleted or replaced. A word has a bounded number of neighbours, so
    no join key is crowded.
    """
    known = words.sparkSession.sparkContext.broadcast(build_filters(_hashed(words)))
    alphabet = np.sort(_code_points(LETTERS))

    def neighbours(word: str):
        letters = _code_points(word)
        n, places = len(letters), np.arange(len(letters))
        here, moved = _letter_hash(letters, places), _letter_hash(letters[1:], places[:-1])
        none = np.zeros(1, np.uint64)
        before = np.concatenate([none, np.bitwise_xor.accumulate(here)])
        after = np.concatenate([np.bitwise_xor.accumulate(moved[::-1])[::-1], none])
        shorter = mixed(before[:-1] ^ after)
        changes = np.append(True, letters[1:] != letters[:-1])  # of equal letters in a row, one stands for all
        for at in np.flatnonzero(changes & known.value.may_hold(min(n - 1, LONGEST), shorter)).tolist():
            yield word[:at] + word[at + 1:]
        for begin in range(0, n, 4_096):
            smaller = np.searchsorted(alphabet, letters[begin:begin + 4_096])  # how many letters replace each one
            at = np.repeat(places[begin:begin + 4_096], smaller)
            new = alphabet[np.arange(len(at)) - np.repeat(np.cumsum(smaller) - smaller, smaller)]
            replaced = mixed(before[-1] ^ here[at] ^ _letter_hash(new, at))
            for i in np.flatnonzero(known.value.may_hold(min(n, LONGEST), replaced)).tolist():
                yield word[:at[i]] + chr(new[i]) + word[at[i] + 1:]

    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 1_000):
                pairs = [(w, near) for w in batch.column(0)[begin:begin + 1_000].to_pylist() for near in neighbours(w)]
                yield pa.record_batch({
                    "a": pa.array([a for a, _ in pairs], pa.string()), "b": pa.array([b for _, b in pairs], pa.string())
                })

    probable = words.select("word").mapInArrow(run, "a string, b string")
    return probable.join(words.select(F.col("word").alias("b")), "b").select("a", "b")


def group_spelling_variants(
    docs: DataFrame, text_column: str = "text", min_letters: int = 6, min_count: int = 5, min_ratio: int = 5
) -> DataFrame:
    """Every word of the corpus with the more frequent word that it is a variant of, if any.

    Columns: word, form (the most frequent word one letter away, if it occurs at least
    `min_ratio` times as often; of equally frequent ones the first in code-point order), root
    (the word reached by following forms to the last), n (occurrences), n_near (words one
    letter away) and form_n. `word_counts` says what a word is. Null and wordless texts add
    none, repeated rows count each time, and an empty table gives an empty one.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be at least 2, so that forms lead to ever more frequent words")
    words = stored(word_counts(docs, text_column, min_letters, min_count), "vocabulary")
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).select(F.col("a").alias("word"), F.col("b").alias("near"))
    best = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    frequent = -F.col("best.rank") >= F.col("n") * min_ratio
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.rank")).alias("form_n"),
    ), "word-forms")

    # Each step doubles the forms followed. A form is at least twice as frequent as its word, so
    # counts below 2 ** 63 allow 62 forms in a row at most.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(6):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

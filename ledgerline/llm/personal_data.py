"""Personal data in texts, and the terms that would still give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers.
Masking them is not enough if the words around them point to the same entity wherever
they occur. So the corpus tells how much a term reveals: the pointwise mutual information
of term and entity, held against the information content of the entity itself. Terms
that reveal more than a set share of it are protected too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.filters import ShardedFilter, build_filters
from ledgerline.llm.tables import stored

KINDS = ("email", "ip", "card", "phone", "term")
TERMS_AT_ONCE = 100_000  # terms that a task counts before it hands them on
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")


class Span(NamedTuple):
    """Code points `start` to `end` (exclusive) of a text."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield Span("email", start, free)
        at = text.find("@", free)


def protected_spans(text: str | None) -> list[Span]:
    """The entities that the patterns find, by start and then in the order of KINDS."""
    if not text:
        return []
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(Span("phone", *m.span()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def terms_outside(text: str, spans: list[Span]) -> list[tuple[str, int, int]]:
    """Each term that no span touches, in lower case, with its place; both in order of place."""
    found, at, reached = [], 0, 0
    for m in _TERM.finditer(text):
        while at < len(spans) and spans[at].start < m.end():
            reached = max(reached, spans[at].end)
            at += 1
        if reached <= m.start():
            found.append((m[0].lower(), *m.span()))
    return found


def terms_around(text: str, spans: list[Span], reach: int) -> set[tuple[str, str | None]]:
    """Entity and term for each term within `reach` code points of an entity; None for an entity without any."""
    terms, found = terms_outside(text, spans), set()
    for span in spans:
        entity = f"{span.kind}:{text[span.start:span.end].lower()}"
        first = bisect_left(terms, span.start - reach, key=lambda t: t[1])
        last = bisect_right(terms, span.end + reach, key=lambda t: t[2])
        found.update((entity, term) for term, _, _ in terms[first:last])
        found.add((entity, None))
    return found


def _key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes")]


def _filter_of(pairs: DataFrame) -> ShardedFilter:
    return build_filters(pairs.select(F.lit(0).alias("shard"), F.xxhash64("term").alias("key")).distinct())


def _known_terms(text: str, known: ShardedFilter) -> list[str]:
    """The different terms of a text that a filter may hold, in lower case."""
    import xxhash

    terms = list({t.lower() for t in _TERM.findall(text)})
    keys = np.fromiter((xxhash.xxh64_intdigest(t.encode(), 42) for t in terms), np.uint64, len(terms))
    return [terms[i] for i in np.flatnonzero(known.may_hold(0, keys))]


def _marks(texts: DataFrame, known: ShardedFilter) -> DataFrame:
    """Terms that the filter may hold, each with one of 64 bits for every text that has it; several rows per term."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        marks: dict[str, int] = {}
        for batch in batches:
            for text_hash, text in zip(*batch.columns):
                bit = 1 << (text_hash.as_py() & 63)
                for term in _known_terms(text.as_py(), shared.value):
                    marks[term] = marks.get(term, 0) | bit
                if len(marks) >= TERMS_AT_ONCE:
                    yield batch_of(marks)
                    marks = {}
        yield batch_of(marks)

    def batch_of(marks):
        bits = np.fromiter(marks.values(), np.uint64, len(marks)).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(marks, pa.string()), pa.array(bits)], names=["term", "mark"])

    return texts.select(F.xxhash64("text"), "text").mapInArrow(run, "term string, mark long")


def _texts_with(texts: DataFrame, known: ShardedFilter) -> DataFrame:
    """Key of text and term for each term that the filter may hold."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        for batch in batches:
            rows = [
                (text_hash.as_py(), size.as_py(), term)
                for text_hash, size, text in zip(*batch.columns) for term in _known_terms(text.as_py(), shared.value)
            ]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=["text_hash", "text_bytes", "term"])

    return texts.select(*_key(F.col("text")), "text").mapInArrow(run, "text_hash long, text_bytes int, term string")


def disclosing_terms(
    docs: DataFrame, text_column: str = "text", reach: int = 100, share: float = 0.9, least_contexts: int = 1
) -> DataFrame:
    """Terms to protect in each text that holds any: text_hash, text_bytes and terms (array of lower-case terms).

    A term discloses an entity if it stands near it in at least `least_contexts` different
    texts, and if their mutual information is at least `share` of the entity's information
    content. It is then protected wherever it occurs, also in texts without the entity. All
    counts are of different texts, so that copies are no evidence. Most entities occur in one
    text only; a term found almost nowhere but beside one of them reveals it just as well.
    """
    texts = docs.select(F.col(text_column).alias("text")).where(F.col("text").isNotNull())

    def run(batches):
        for batch in batches:
            rows = []
            for text_hash, text in zip(*batch.columns):
                text = text.as_py()
                spans = protected_spans(text)
                if spans:
                    rows += [(text_hash.as_py(), *pair) for pair in terms_around(text, spans, reach)]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=["text_hash", "entity", "term"])

    around = texts.select(F.xxhash64("text"), "text").mapInArrow(run, "text_hash long, entity string, term string")
    around = stored(around.distinct(), "terms-near-entities")
    key = ["text_hash", "text_bytes"]
    near = around.where(F.col("term").isNotNull())
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= least_contexts)
    with_entity = around.where(F.col("term").isNull()).groupBy("entity").agg(F.count("*").alias("with_entity"))
    everything = texts.select(F.xxhash64("text").alias("h")).distinct().agg(F.count("*").alias("texts"))
    near_any = near.select("term", "text_hash").distinct().groupBy("term").agg(F.count("*").alias("with_term"))
    information = F.log(F.col("texts") / F.col("with_entity"))
    mutual = F.log(F.col("texts") * F.col("together") / (F.col("with_term") * F.col("with_entity")))
    enough = (information > 0) & (mutual >= share * information)
    # A term is in at least as many texts as have it near an entity, and as it has marks in all
    # texts. If it reveals too little by the larger count, it does so by the full one, which is
    # then not taken. So the texts of frequent words are never listed.
    counts = pairs.join(near_any, "term").join(with_entity, "entity").join(F.broadcast(everything), F.lit(True))
    pairs = stored(counts.where(enough), "terms-to-count")
    marks = _marks(texts, _filter_of(pairs)).groupBy("term").agg(F.bit_count(F.bit_or("mark")).alias("marks"))
    counts = pairs.join(marks, "term").withColumn("with_term", F.greatest("with_term", "marks"))
    pairs = stored(counts.where(enough).drop("with_term", "marks"), "telling-terms")
    holding = _texts_with(texts, _filter_of(pairs)).distinct()
    holding = stored(holding.join(pairs.select("term").distinct(), "term", "left_semi"), "texts-with-terms")
    with_term = holding.groupBy("term").agg(F.count("*").alias("with_term"))
    telling = pairs.join(with_term, "term").where(enough).select("term").distinct()
    return stored(
        holding.join(telling, "term", "left_semi").groupBy(*key).agg(F.collect_set("term").alias("terms")), "disclosing-terms"
    )


def _may_have(texts: DataFrame, text_hash: Column) -> Column:
    """Whether a text of that hash may be among `texts`, told by a filter of bounded size; none that is gets missed."""
    keys = texts.select(F.lit(0).alias("shard"), F.col("text_hash").alias("key"))
    known = texts.sparkSession.sparkContext.broadcast(build_filters(keys))

    @F.pandas_udf("boolean")
    def may_have(hashes):
        import pandas as pd

        return pd.Series(known.value.may_hold(0, hashes.to_numpy().view(np.uint64)))

    # Spark moves a deterministic filter below the other Python functions of a select, and then
    # starts one more Python process for it in every task.
    return may_have.asNondeterministic()(text_hash)


def _all_spans(text: str | None, terms) -> list[Span]:
    """The entities of a text and the places of its disclosing terms, in order."""
    found = protected_spans(text)
    if terms is not None:
        telling = set(terms)
        found += [Span("term", start, end) for term, start, end in terms_outside(text, found) if term in telling]
        found.sort(key=lambda s: (s.start, KINDS.index(s.kind)))
    return found


def _from_spans(
    docs: DataFrame, text_column: str, columns: list[str], name: str, kind: str, make: Callable[[str | None, list[dict]], object], **options
) -> DataFrame:
    """Some columns of the documents, with `name` holding what `make` gives for each text and its spans.

    Only texts that may hold disclosing terms are shuffled to meet them; the others, as a rule
    nearly all, stay where they are and take one Python process per task.
    """
    terms = disclosing_terms(docs, text_column, **options)

    @F.pandas_udf(kind)
    def made(texts, terms):
        import pandas as pd

        spans = ([s._asdict() for s in _all_spans(text, extra)] for text, extra in zip(texts, terms))
        return pd.Series([make(text, found) for text, found in zip(texts, spans)], dtype=object)

    docs, text = docs.alias("docs"), F.col(f"docs.`{text_column}`")
    hash_of, bytes_of = _key(text)
    telling = _may_have(terms, hash_of)

    def with_made(rows: DataFrame, value: Column) -> DataFrame:
        return rows.select(*(value.alias(c) if c == name else F.col(f"docs.`{c}`") for c in columns))

    plain = with_made(docs, F.struct(made(text, F.lit(None).cast("array<string>")).alias("made"), telling.alias("telling")))
    plain = plain.where(~F.col(f"`{name}`.telling")).alias("docs")
    joined = docs.where(telling).join(
        terms.alias("terms"), (hash_of == F.col("terms.text_hash")) & (bytes_of == F.col("terms.text_bytes")), "left"
    )
    return with_made(plain, F.col(f"docs.`{name}`.made")).union(with_made(joined, made(text, F.col("terms.terms"))))


def with_personal_data(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents with a column `personal_data`: spans of kind, start and end, in order.

    Null and empty texts have none. Repeated rows get equal spans. A column of that name
    is replaced. Takes the options of `disclosing_terms`.
    """
    columns = [c for c in docs.columns if c.lower() != "personal_data"]
    return _from_spans(
        docs, text_column, [*columns, "personal_data"], "personal_data", SPANS, lambda text, spans: spans, **options
    )


def masked(text: str | None, spans) -> str | None:
    """The text with each span generalised to its kind, such as [EMAIL]; overlapping spans become one."""
    if text is None or spans is None or not len(spans):
        return text
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents with their columns, personal data and disclosing terms masked in the text."""
    return _from_spans(docs, text_column, docs.columns, text_column, "string", masked, **options)

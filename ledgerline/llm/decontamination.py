"""Search for benchmark passages in a corpus, with DataFrame functions only.

A passage is compared with windows of its own length in words; one that runs over an end
of the text is compared with what the text holds of it. Only windows in which enough
shingles are known from passages can be similar. A shared shingle tells where the passage
would start if nothing before it were changed. A window that starts before or after all of
these places only gets more similar by moving towards them, so the starts between them are
looked at. The windows' SimHash fingerprints are compared with those of the passages of that
length: the fingerprint is cut into one block more than the largest distance, so two
fingerprints within that distance have an equal block, and joining on blocks misses none
of them. The weighted similarity of the shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerline.llm.tables import stored

BITS = 64
SPACES = " \t\n\x0b\x0c\r"


def _with(value: Column, use) -> Column:
    """`use(value)`, where the value is worked out once however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words; empty for null and wordless texts."""
    words = F.split(F.btrim(F.lower(text), F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    return F.when(F.btrim(text, F.lit(SPACES)) == "", F.array().cast("array<bigint>")).otherwise(
        F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))
    )


def shingle_hashes(words: Column, width: int) -> Column:
    """Hashes of all runs of `width` words, in order; empty if there are fewer words."""
    def runs(w: Column) -> Column:
        last = F.size(w) - width
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))

    return _with(words, runs)


def counted(shingles: Column) -> Column:
    """The shingles as a set in which the second, third and further copies of one are elements of their own."""
    return _with(
        F.sort_array(shingles), lambda o: F.transform(o, lambda s, i: F.xxhash64(s, i - F.array_position(o, s)))
    )


def with_fingerprint(rows: DataFrame, keys: list[str], words: str) -> DataFrame:
    """`keys` and `print`, the SimHash of the word hashes in the array column `words`."""
    each = rows.select(*keys, F.explode(words).alias("_w"))
    sums = [F.sum(F.shiftrightunsigned("_w", i).bitwiseAND(F.lit(1))).alias(f"_b{i}") for i in range(BITS)]
    counts = each.groupBy(*keys).agg(F.count("*").alias("_n"), *sums)
    bits = F.lit(0).cast("long")
    for i in range(BITS):
        value = (1 << i) - (1 << BITS if i == BITS - 1 else 0)
        bits = bits.bitwiseOR(F.when(F.col(f"_b{i}") * 2 > F.col("_n"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return counts.select(*keys, bits.alias("print"))


def blocks_of(print_column: Column, distance: int) -> Column:
    """`distance` + 1 blocks of the fingerprint, each with its number."""
    edges = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return F.array(*(
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(print_column, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ))


def window_starts(places: DataFrame, key: list[str], shingle_words: int, similarity: float) -> DataFrame:
    """`key`, length and start of the windows among which each passage's most similar one is.

    `places` has a row for each place `at` of a text whose shingle is in passages of a
    `length`, with the places `first` and `last` in them. A window belongs to the first such
    place in it. From there, a window's length holds all that the window can share.
    """
    # Places in fractions of a window, so that one frame fits all lengths; one more for rounding.
    fraction = F.expr(f"shiftleft(cast(at as bigint), 31) div greatest(length - {shingle_words}, 1)")
    ordered = Window.partitionBy(*key, "length").orderBy(fraction)
    ahead = ordered.rangeBetween(0, (1 << 31) + 1)
    shingles = F.col("length") - shingle_words + 1
    needed = F.ceil(shingles * similarity - 1e-6)
    found = places.select(
        *key, "length", "at",
        F.lag("at").over(ordered).alias("previous"),
        F.count("*").over(ahead).alias("known"),
        F.min(F.col("at") - F.col("last")).over(ahead).alias("least"),
        F.max(F.col("at") - F.col("first")).over(ahead).alias("most"),
    ).where(F.col("known") >= needed)
    begin = F.greatest(F.col("previous") + 1, F.col("at") - (shingles - needed), "least").cast("int")
    end = F.least("at", "most").cast("int")
    return found.select(*key, "length", begin.alias("begin"), end.alias("end")).where("begin <= end").select(
        *key, "length", F.explode(F.sequence("begin", "end")).alias("start")
    )


def text_key(text: Column) -> list[Column]:
    """What stands for a text, so that copies are searched once."""
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes")]


def find_passages(
    docs: DataFrame,
    passages: DataFrame,
    text_column: str = "text",
    passage_id: str = "item_id",
    passage_text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    max_distance: int = 15,
    shingles_at_once: int = 2_000_000,
) -> DataFrame:
    """Texts that hold a passage: text_hash, text_bytes, passage_id, first_word, similarity.

    One row per text and passage, for the most similar window (the first, if several are).
    Similarity is the weighted Jaccard similarity of word shingles, weighted by how often
    each occurs. Null texts hold nothing, and passages shorter than a shingle are never
    found. Equal passages are each reported. Fingerprints of a passage and an edited copy
    with a similarity of just 0.8 differ by up to 15 bits in 99.9% of cases (96.7% by up to 12).
    The passages' shingles are broadcast in blocks of about `shingles_at_once`, so their
    number may grow.
    """
    items = passages.select(F.col(passage_id).alias("item"), word_hashes(F.col(passage_text)).alias("words"))
    items = items.where(F.size("words") >= shingle_words).distinct().withColumn("shingles", shingle_hashes(F.col("words"), shingle_words))
    items = stored(items.withColumn("number", F.monotonically_increasing_id()).withColumn("length", F.size("words")), "passages")
    anchors = items.select("length", F.posexplode("shingles").alias("place", "shingle"))
    anchors = anchors.groupBy("length", "shingle").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    known = anchors.select("shingle").distinct()
    blocks = max(1, -(-anchors.count() // shingles_at_once))

    def in_blocks(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        found = None
        for i in range(blocks):
            block = F.broadcast(other.where(F.pmod("shingle", F.lit(blocks)) == i))
            part = rows.join(block, "shingle", how)
            found = part if found is None else found.union(part)
        return found

    texts = docs.select(F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    each = texts.select(*text_key(F.col("text")), F.explode(shingle_hashes(word_hashes(F.col("text")), shingle_words)).alias("shingle"))
    suspects = stored(in_blocks(each, known, "left_semi").select("text_hash", "text_bytes").distinct(), "suspects")

    key = ["text_hash", "text_bytes"]
    held = texts.select("text", *text_key(F.col("text"))).join(suspects, key, "left_semi").dropDuplicates(key)
    held = stored(held.select(*key, word_hashes(F.col("text")).alias("all_words")), "suspect-words")
    places = held.select(*key, F.posexplode(shingle_hashes(F.col("all_words"), shingle_words)).alias("at", "shingle"))
    windows = (
        window_starts(in_blocks(places, anchors, "inner"), key, shingle_words, similarity)
        .join(held, key)
        .select(*key, "start", "length", F.slice(
            "all_words", F.greatest("start", F.lit(0)) + 1, F.col("length") + F.least("start", F.lit(0))
        ).alias("words"))
    )
    windows = stored(windows, "windows")

    def indexed(rows: DataFrame, keys: list[str]) -> DataFrame:
        prints = with_fingerprint(rows, keys, "words")
        return prints.select(*keys, "print", F.explode(blocks_of(F.col("print"), max_distance)).alias("b")).select(*keys, "print", "b.*")

    window = [*key, "start", "length"]
    near = (
        indexed(windows, window)
        .join(indexed(items, ["number", "length"]).withColumnRenamed("print", "item_print"), ["length", "block", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= max_distance)
        .select(*window, "number").distinct()
    )
    own = counted(shingle_hashes(F.col("words"), shingle_words))
    pairs = near.join(windows.withColumn("own", own).drop("words"), window).join(
        items.select("number", F.col("item").alias("passage_id"), counted(F.col("shingles")).alias("other")), "number"
    )
    shared = F.size(F.array_intersect("own", "other")) / F.size(F.array_union("own", "other"))
    return (
        pairs.withColumn("similarity", shared).where(F.col("similarity") >= similarity)
        .groupBy(*key, "number")
        .agg(F.first("passage_id").alias("passage_id"), F.max(F.struct("similarity", -F.col("start"))).alias("best"))
        .select(*key, "passage_id", F.greatest(-F.col("best.col2"), F.lit(0)).alias("first_word"), "best.similarity")
    )


def documents_with_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The id of each document that holds a passage, with passage_id, first_word and similarity.

    One row per document and passage; repeated documents are each reported. Takes the
    options of `find_passages`.
    """
    found = stored(find_passages(docs, passages, text_column, **options), "passages-found")
    ids = docs.select(id_column, *text_key(F.col(text_column)))
    return ids.join(found, ["text_hash", "text_bytes"]).drop("text_hash", "text_bytes")


def without_passages(docs: DataFrame, passages: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents that hold no passage, with their columns; null texts stay."""
    found = stored(find_passages(docs, passages, text_column, **options), "passages-found")
    hash_of, bytes_of = text_key(F.col(f"docs.{text_column}"))
    return docs.alias("docs").join(
        found.alias("found"), (hash_of == F.col("found.text_hash")) & (bytes_of == F.col("found.text_bytes")), "left_anti"
    )

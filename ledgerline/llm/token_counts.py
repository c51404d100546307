"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

The tokenizer's result for a text takes a multiple of the text's memory. A text above
`huge_chars` is therefore encoded in chunks that overlap. Two neighbouring chunks are
spliced at a place in their overlap where both have a token start and where the text
forces one whatever surrounds it: a space that a visible character follows. Where an
overlap has no such place it is widened, and where widening cannot help (a text
without spaces) the chunk itself grows. The count always equals that of the whole text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ledgerline.llm.tokens import ID_BYTES, word_encoder

_FORCED_START = re.compile(r" (?=\S)")


def count_in_chunks(text: str, starts_of: Callable[[str], list[int]], chunk: int, overlap: int) -> int:
    """Tokens of `text`; `starts_of` gives the start of each token of a passed part, in order."""

    def encoded(a: int, b: int) -> list[int]:
        return [a + s for s in starts_of(text[a:b])]

    total, begin, end = 0, 0, min(chunk, len(text))
    left = encoded(begin, end)
    while end < len(text):
        width, cut = min(overlap, end - begin), None
        while cut is None:
            right_begin, right_end = end - width, min(len(text), end - width + max(chunk, 2 * width))
            right = encoded(right_begin, right_end)
            cut = _common_start(text, left, right, right_begin, end)
            if cut is None and right_begin == begin:
                break
            width = min(2 * width, end - begin)
        if cut is None:  # nowhere to splice in the whole chunk: it grows
            end = min(len(text), end + (end - begin))
            left = encoded(begin, end)
            continue
        total += bisect_left(left, cut)
        left = right[bisect_left(right, cut):]
        begin, end = cut, right_end
    return total + len(left)


def _common_start(text: str, left: list[int], right: list[int], begin: int, end: int) -> int | None:
    """The first place after `begin` where the text forces a token start that both sides have."""
    for match in _FORCED_START.finditer(text, begin + 1, end):
        place = match.start()
        i, j = bisect_left(left, place), bisect_left(right, place)
        if i < len(left) and j < len(right) and left[i] == right[j] == place:
            return place
    return None


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 1024,
    huge_chars: int = 65_536,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """One row per document: its id, n_bytes (UTF-8), n_tokens, and over_limit (n_tokens > limit).

    A null text counts as empty (0 bytes, 0 tokens). Repeated rows give repeated rows,
    an empty table gives an empty one, and other columns are left out. No begin, end or
    other special tokens are added; special strings inside a text count as the tokenizer's
    default treats them.
    """

    def run(batches):
        encoder = word_encoder(tokenizer_path)

        def starts_of(part: str) -> list[int]:
            return [a for a, _ in encoder.tokenizer.encode(part, add_special_tokens=False).offsets]

        for batch in batches:
            counts = []
            for value in batch.column(2):
                text = value.as_py() or ""
                if len(text) > huge_chars:
                    counts.append(count_in_chunks(text, starts_of, chunk_chars, overlap_chars))
                else:
                    counts.append(len(encoder.encode(text)) // ID_BYTES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                names=[id_column, "n_bytes", "n_tokens"],
            )

    text = F.col(text_column)
    rows = docs.select(
        id_column, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("_text")
    )
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ])
    return rows.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > limit)

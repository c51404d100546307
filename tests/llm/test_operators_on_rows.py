"""Corpus operators against brute force and round trips, on small rows made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import languages, queries, simhash
from ledgerline.llm.components import connected_components
from ledgerline.llm.decontamination import documents_with_passages, without_passages
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import masked, protected_spans, with_personal_data, without_personal_data
from ledgerline.llm.queries import tokenizer_path
from ledgerline.llm.sharding import communication_matrix, shuffle_into_shards
from ledgerline.llm.simhash import group_near_duplicates, links_within
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.vectors import group_similar_vectors
from ledgerline.llm.warc import read_archives, write_archives
from ledgerline.session import new_run_folder

# Odd rows: null, empty, blank, repeated, a long text without spaces, special strings, line ends.
TEXTS = [None, "", "  \n ", "one two", "one two", "x" * 70_000, "a <|endoftext|> b\n\n c\nd", "é 漢字 " * 9_000, "a  b\t c "]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i != 3 else None, t, i, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, shard string")


def ids_of(text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids + end


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts_equal_those_of_whole_texts(odd_docs):
    got = sorted((r.doc_id or 3, r.n_bytes, r.n_tokens) for r in count_tokens(odd_docs, tokenizer_path()).collect() if r.doc_id != 0)
    want = sorted((i, len((t or "").encode()), len(ids_of(t, []))) for i, t in enumerate(TEXTS) if i)
    assert got == want


def test_packed_pieces_give_back_every_document(odd_docs):
    pieces = pack_documents(odd_docs, tokenizer_path(), capacity=64).toPandas()
    assert (pieces.groupby("sequence_id").length.sum() <= 64).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
    found = pieces.assign(doc_id=pieces.doc_id.fillna(3)).sort_values("start").groupby("doc_id").ids.apply(b"".join)
    assert {int(i): zlib.crc32(b) for i, b in found.items()} == {i: crc(ids_of(t, [1])) for i, t in enumerate(TEXTS)}


def test_token_files_are_read_back_in_order(spark, odd_docs):
    folder = new_run_folder(spark, "test-tokens")
    write_token_files(odd_docs, folder, tokenizer_path())
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 4, 5, 6, 7, 8]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [zlib.crc32(r.ids) for r in rows] == [crc(ids_of(TEXTS[3 if r.doc_id is None else r.doc_id], [2])) for r in rows]


def test_archives_hold_each_payload_once(spark):
    rows = [(1, "http://a/ü b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "z" * 200_000)]
    folder = new_run_folder(spark, "test-warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {int(r.record_id): (r.record_type, r.refers_to, r.payload_bytes, len(r.payload)) for r in read_archives(spark, folder).collect()}
    assert got == {1: ("revisit", "2", 9, 0), 2: ("response", None, 9, 9), 3: ("revisit", "4", 0, 0),
                   4: ("response", None, 0, 0), 5: ("response", None, 200_000, 200_000)}


@pytest.mark.parametrize("full_bucket", [1_000, 1])
def test_links_connect_what_brute_force_connects(spark, full_bucket):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(4):
            p ^= 1 << draw.randrange(64)
            prints.add(p)
    signed = [(int(np.uint64(p).view(np.int64)),) for p in sorted(prints)]
    links = links_within(spark.createDataFrame(signed, "print long"), 2, full_bucket=full_bucket)
    got = {r.node: r.component for r in connected_components(links).collect()}
    root = {s[0]: s[0] for s in signed}
    for _ in range(8):
        for a in root:
            for b in root:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    root[a] = min(root[a], root[b])
    assert {p: got.get(p, p) for p in root} == root


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = {r.doc_id: r for r in group_near_duplicates(odd_docs).collect()}
    assert len(rows) == len(TEXTS)
    assert rows[0].fingerprint == rows[1].fingerprint == rows[2].fingerprint == "0" * 16 and rows[2].component_id == 0
    assert rows[None].component_id == rows[4].component_id == 4


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, other = ("the cat sat on the warm mat all day", "a ship left the harbour before the storm came")
    rows = [(1, one), (1, one), (None, one), (2, one), (2, other), (None, "nothing like it was ever seen around here"), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[4], rows[5]], key=str)


def test_benchmark_passages_are_found_with_small_edits(spark):
    words = [f"w{i}" for i in range(400)]
    item = words[100:160]
    edited = [*item[:30], "changed", *item[31:]]
    docs = [(1, " ".join(words)), (2, " ".join(["x", *edited, "y"]).upper()), (3, " ".join(item[:20])), (4, None), (5, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "short one"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.passage_id, r.first_word) for r in documents_with_passages(docs, items).collect()}
    assert found == {(1, 7, 100), (2, 7, 1)}
    assert sorted(r.doc_id for r in without_passages(docs, items).collect()) == [3, 4, 5]


def test_benchmark_passages_are_found_with_edits_at_both_ends_and_inside(spark):
    items, docs = [], []
    for n, (size, ends, inside) in enumerate([(59, 1, 2), (200, 8, 16)]):
        item = [f"p{n}w{i}" for i in range(size)]
        kept, half = item[ends:-ends], size // 2 - ends
        copy = [*["left"] * ends, *kept[:half], *(f"new{i}" for i in range(inside)), *kept[half:], *["right"] * ends]
        items.append((n, " ".join(item)))
        docs.append((n, " ".join([*(f"a{i}" for i in range(300)), *copy, *(f"b{i}" for i in range(300))])))
    found = documents_with_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.passage_id): round(r.similarity, 3) for r in found.collect()} == {(0, 0): 0.803, (1, 1): 0.815}


def test_nearly_all_passages_just_above_the_similarity_are_found(spark):
    # Made-up words; each text holds a passage with some words at its ends replaced.
    def most_similar(item, text):
        runs = lambda words: {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        own, size = runs(item), len(item)
        windows = (runs(text[i:i + size]) for i in range(len(text) - size + 1))
        return max(len(own & w) / len(own | w) for w in windows)

    random.seed(5)
    items, docs = [], []
    while len(items) < 200:
        n, size = len(items), random.randint(30, 60)
        item = [f"p{n}w{i}" for i in range(size)]
        changed = (size - 4) // 9
        left = random.randint(0, changed)
        text = [*(f"a{n}x{i}" for i in range(30 + left)), *item[left:size - changed + left], *(f"b{n}x{i}" for i in range(40))]
        if 0.8 <= most_similar(item, text) < 0.85:
            items.append((n, " ".join(item)))
            docs.append((n, " ".join(text)))
    found = documents_with_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.passage_id) for r in found.collect()}
    assert all(a == b for a, b in pairs) and len(pairs) >= 190


def test_terms_that_reveal_an_entity_are_protected(spark):
    # Made-up people and addresses.
    filler = [f"quiet day number {i} with nothing to report about weather" for i in range(200)]
    told = [f"{w} message from Zorblatt at z.one@mail.example.com about the {w}" for w in ("garden", "bridge", "market", "harbour")]
    docs = spark.createDataFrame(list(enumerate([*filler, *told, None, ""])), "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.personal_data) for r in with_personal_data(docs).collect()}
    assert masked(*rows[200]).startswith("garden [TERM] [TERM] [TERM] at [EMAIL]") or "[TERM] at [EMAIL]" in masked(*rows[200])
    assert all(not rows[i][1] for i in (0, 199, 204, 205))


def test_telling_terms_are_protected_in_every_text(spark):
    # Made-up people and addresses.
    filler = [f"quiet day number {i} with nothing to report about weather" for i in range(200)]
    told = [f"{w} message from Zorblatt at z.one@mail.example.com {'about the weather ' * 20} says ZORBLATT" for w in ("garden", "bridge", "market")]
    docs = spark.createDataFrame(list(enumerate([*filler, *told, "a visit by Zorblatt"])), "doc_id long, text string")
    rows = {r.doc_id: masked(r.text, r.personal_data) for r in with_personal_data(docs).collect()}
    assert rows[203] == "a visit by [TERM]"
    assert all("zorblatt" not in rows[i].lower() and rows[i].endswith("[TERM]") for i in (200, 201, 202))
    assert rows[0] == filler[0]


def test_only_texts_with_telling_terms_are_shuffled(spark):
    # Made-up people and addresses.
    filler = [f"quiet day number {i} with nothing to report about weather" for i in range(200)]
    told = [f"{w} message from Zorblatt at z.one@mail.example.com about the {w}" for w in ("garden", "bridge", "market")]
    docs = spark.createDataFrame(list(enumerate([*filler, *told, None])), "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = with_personal_data(docs).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.doc_id for r in rows) == list(range(204))
    # Rows that are not shuffled keep their order.
    assert [r.doc_id for r in rows if not r.personal_data and r.text] == list(range(200))


def test_masking_starts_one_python_process_for_texts_that_stay(spark):
    # A made-up address.
    docs = spark.createDataFrame([(1, "write to z.one@mail.example.com"), (2, None)], "doc_id long, text string")
    masked_docs = without_personal_data(docs)
    plan = masked_docs._jdf.queryExecution().executedPlan().toString()
    # One finds and masks in texts that stay; two others choose the shuffled texts and mask them.
    assert plan.count("ArrowEvalPython") == 3
    assert {r.doc_id: r.text for r in masked_docs.collect()}[2] is None


def test_terms_in_a_footer_of_many_texts_are_protected(spark):
    # A made-up person and address.
    footer = "for any question about this notice please write to Quendrix at q.two@mail.example.com during the usual office hours"
    texts = [f"notice {i} about the weather {footer}" for i in range(40)] + [f"please write about day {i}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: masked(r.text, r.personal_data) for r in with_personal_data(docs).collect()}
    assert all("Quendrix" not in rows[i] and "[EMAIL]" in rows[i] for i in range(40))
    assert all(rows[i] == texts[i] for i in range(40, 440))


def test_patterns_take_the_leftmost_match_and_check_it():
    text = "a.b@c-d.example.org 256.1.1.1 10.0.0.255 4111 1111 1111 1111 4111 1111 1111 1112 +49 (30) 1234-5678 x@y"
    assert [(s.kind, text[s.start:s.end]) for s in protected_spans(text)] == [
        ("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("phone", "+49 (30) 1234-5678"),
    ]
    assert [s.kind for s in protected_spans("card 4111-1111-1111-1111.")] == ["card"]


def test_mixed_texts_get_language_spans(spark):
    one, other = ("the cat sat on the warm mat", "der hund lief durch den kalten wald")
    labelled = spark.createDataFrame([(one, "en"), (other, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = languages.fit_languages(labelled)
    docs = spark.createDataFrame([(0, f"{one} {one} {other}"), (1, None), (2, "123 ½"), (3, other)], "doc_id long, text string")
    rows = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert [s.lang for s in rows[0].lang_spans] == ["en", "de"] and rows[0].lang_pred == "en" and 0.5 < rows[0].score < 1
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und", "und", "de"]


def test_unlabelled_documents_stay_if_they_have_a_letter(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "12 ½ !", None), (4, "漢字", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_vectors_are_linked_as_brute_force_links_them(spark):
    random_of = np.random.default_rng(1)
    base = random_of.normal(size=(40, 16))
    vectors = np.concatenate([base, base + 0.15 * random_of.normal(size=base.shape), base[:5]]).astype("f4")
    labels = [i % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, labels))]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in group_similar_vectors(table, block_rows=7).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    root = np.arange(len(vectors))
    for _ in range(9):
        root = np.array([root[row].min() for row in linked])
    want = {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(len(vectors))}
    assert got == want | {i: (0, i) for i in (100, 101, 102, 103)}


def test_thousands_of_equal_vectors_are_linked_with_their_neighbours(spark):
    copies = spark.range(20_000).select(F.col("id").alias("vec_id"), F.lit("a").alias("label"), F.expr("array(1D, 0D, 2D)").alias("embedding"))
    others = spark.createDataFrame([(20_000, "a", [1.0, 0.1, 2.0]), (20_001, "b", [1.0, 0.0, 2.0])], copies.schema)
    got = group_similar_vectors(copies.union(others)).groupBy("n_links", "component_id", "kept").count().collect()
    assert sorted(map(tuple, got)) == [(0, 20_001, True, 1), (20_000, 0, False, 20_000), (20_000, 0, True, 1)]


def test_shards_are_full_and_gapless(spark, odd_docs):
    rows = shuffle_into_shards(odd_docs, 4, seed=3).toPandas()
    assert sorted(rows.groupby("shard").slot.apply(lambda s: sorted(s)).tolist(), key=len) == [[0, 1]] * 3 + [[0, 1, 2]]
    assert rows.text.isna().sum() == 1


def test_shards_of_billions_of_rows_are_drawn_exactly():
    sources = [3_000_000_001, 0, 5, 40_000_000_000]
    matrix = communication_matrix(sources, 7, seed=1)
    assert matrix.sum(axis=1).tolist() == sources and (matrix >= 0).all()
    assert np.ptp(matrix.sum(axis=0)) <= 1
    assert np.abs(matrix[0] - sources[0] / 7).max() < 1_000_000


def test_empty_tables_give_empty_results(spark, odd_docs):
    none = odd_docs.where(F.lit(False))
    items = spark.createDataFrame([], "item_id long, text string")
    for made in (count_tokens(none, tokenizer_path()), pack_documents(none, tokenizer_path()), group_near_duplicates(none),
                 shuffle_into_shards(none, 3), with_personal_data(none), documents_with_passages(none, items),
                 languages.identify_languages(none, languages.fit_languages(none.withColumn("lang", F.lit("en"))))):
        assert made.count() == 0
    assert simhash.fingerprint(None, 3) == 0


def test_no_vectors_give_no_groups(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert group_similar_vectors(table).collect() == []


def test_whole_documents_are_shuffled_into_shards(spark, odd_docs, monkeypatch):
    given = []

    def shuffle(rows, **options):
        given.extend(rows.columns)
        return shuffle_into_shards(rows, **options)

    folder = new_run_folder(spark, "documents")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle)
    assert queries.document_shards(spark, folder).count() == odd_docs.count()
    assert given == odd_docs.columns

"""Repeated strings, spelling variants and repaired conversations against plain searches over small rows."""

from __future__ import annotations

import collections
import heapq
import random
import re

import numpy as np
import pytest

from ledgerline.llm import repeats
from ledgerline.llm.conversations import conversation_digests, repair_conversations
from ledgerline.llm.grammar import compress
from ledgerline.llm.intervals import groups_of_equal_strings
from ledgerline.llm.repeats import without_repeats
from ledgerline.llm.spelling import group_spelling_variants


# -- repeated strings ------------------------------------------------------------------


def _plain_removal(rows, length):
    """Each text's size and remaining bytes, by remembering every string seen so far."""
    seen, found = set(), {}
    for name, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        found[name] = len(data), bytes(b for b, g in zip(data, gone) if not g)
    return found


def _edited_copies(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["alpha", "beta", "gâteau", "dé", "epsilon", "zeta"]
    base = " ".join(draw.choices(words, k=250))
    rows = [(1, "a" * 150), (2, "a" * 99), (3, None), (4, ""), (5, "ab" * 2_000), (None, base)]
    for i in range(6, 40):
        text = base
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(text))
            text = text[:at] + "Q" + text[at + draw.randrange(2):]
        begin = draw.randrange(700)
        rows.append((i, text[begin:begin + draw.randrange(50, 1_200)]))
    return rows


@pytest.mark.parametrize("block", [1 << 20, 3_000])
def test_every_repeated_byte_goes_and_no_other(spark, monkeypatch, block):
    """Also where one anchor has more pieces than a block holds, so that longer grams divide them."""
    monkeypatch.setattr(repeats, "BLOCK", block)
    rows = _edited_copies(seed=1)
    kept = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=100).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in kept} == _plain_removal(rows, 100)


def test_repeated_rows_and_ids_and_empty_tables(spark):
    text = "the same passage in every row, long enough to count as a string of its own"
    rows = [(1, text, 7), (1, text, 8), (1, text + "!", 9), (2, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version long")
    found = sorted((r.doc_id, len(r.kept)) for r in without_repeats(docs, length=20).collect())
    # The equal rows are one document; of the two texts with id 1, one comes first and keeps its bytes.
    assert found in ([(1, 1), (1, len(text)), (1, len(text)), (2, 0)], [(1, 0), (1, 0), (1, len(text) + 1), (2, 0)])
    assert without_repeats(docs.limit(0)).count() == 0


def test_intervals_group_exactly_the_equal_strings():
    draw = np.random.default_rng(0)
    for _ in range(150):
        text = draw.integers(97, 97 + draw.integers(1, 4), draw.integers(1, 150)).astype(np.uint8)
        length = int(draw.integers(1, 30))
        circle = bytes(text) * (2 + length)
        plain = collections.defaultdict(list)
        for i in range(len(text)):
            plain[circle[i:i + length]].append(i)
        rows, groups = groups_of_equal_strings(text, length)
        assert sorted(sorted(g.tolist()) for g in np.split(rows, groups[1:])) == sorted(plain.values())


# -- spelling variants -----------------------------------------------------------------


def test_variants_lead_to_their_most_frequent_neighbour(spark):
    counts = {"harbour": 130, "harbor": 25, "harbours": 5, "harbo": 40, "Château": 25, "chateau": 5, "distinct": 9, "harbout": 4}
    texts = [(i, " ".join([word] * n) + ".") for i, (word, n) in enumerate(counts.items())]
    docs = spark.createDataFrame([*texts, (90, None), (91, ""), (92, "12 ÷÷")], "doc_id long, text string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spelling_variants(docs).collect()}
    assert found == {
        "harbour": (None, "harbour", 130, 2, None),
        "harbor": ("harbour", "harbour", 25, 1, 130),
        "harbours": ("harbour", "harbour", 5, 1, 130),
        "château": (None, "château", 25, 1, None),
        "chateau": ("château", "château", 5, 1, 25),
        "distinct": (None, "distinct", 9, 0, None),
    }
    assert group_spelling_variants(docs.limit(0)).count() == 0


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.choice([6, 7, 8]))) for _ in range(250)} | {"a" * 70, "a" * 71, "a" * 69 + "b"}
    docs = spark.createDataFrame([(" ".join(words),)] * 5, "text string")

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found = {r.word: r.n_near for r in group_spelling_variants(docs).collect()}
    assert found == {a: sum(near(a, b) for b in words if b != a) for a in words}


# -- conversations ---------------------------------------------------------------------


def _cheapest_repair(turns):
    """Cost, edits and result by a shortest-path search over (role, text, fault) turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, roles, kept = heapq.heappop(heap)
        state = at, roles[-1:], len(roles) == 1
        if state in done:
            continue
        done.add(state)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(kept)
        ways = [(5, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles, kept))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                ways += [(extra, "K", at + 1, role, text)] if role else []
                ways += [(extra + 1, "R", at + 1, new, text) for new in ("user", "assistant")]
        for more, edit, then, role, text in ways:
            if re.fullmatch("(s?(ua)*u?)?", roles + role[0]):
                heapq.heappush(heap, (cost + more, edits + edit, then, roles + role[0], (*kept, f"{role}:{text}")))


def test_repairs_are_the_cheapest_ones(spark):
    """Random turns, made up for this test."""
    draw = random.Random(3)
    texts = ["Yes.", "No!", "", "  ", "cut of", "Why? "]
    rows, plain = [], {}
    for name in range(120):
        turns = [(draw.choice(["system", "user", "assistant", "tool", ""]), draw.choice(texts)) for _ in range(draw.randrange(1, 9))]
        rows += [(name, i, role, text) for i, (role, text) in enumerate(turns)]
        judged = []
        for i, (role, text) in enumerate(turns):
            end = text.strip()[-1:]
            judged.append((role, text, "blank" if not end else "duplicate" if (role, text) in turns[:i] else "none" if end in ".?!" else "truncated"))
        plain[name] = _cheapest_repair(judged)
    plans, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    texts_of = collections.defaultdict(list)
    for r in repaired.orderBy("conversation", "turn").collect():
        texts_of[r.conversation].append(f"{r.role}:{r.text}")
    assert {r.conversation: (r.cost, r.audit, "\n".join(texts_of[r.conversation])) for r in plans.collect()} == plain
    assert {r.conversation for r in conversation_digests(repaired).collect()} == {c for c, lines in texts_of.items() if lines}


def test_conversations_with_nulls_and_without_rows(spark):
    """Turns with missing values, made up for this test."""
    rows = [(None, 2, "assistant", "Hi."), (None, None, "user", "Hello."), (1, 1, None, "Lost."), (1, 5, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as number")
    plans, repaired = repair_conversations(turns)
    assert {r.conversation: (r.audit, r.gaps, r.blank) for r in plans.collect()} == {None: ("KK", 0, 0), 1: ("DD", 3, 1)}
    assert [r.text for r in repaired.orderBy("turn").collect()] == ["Hello.", "Hi."]
    plans, repaired = repair_conversations(turns.limit(0))
    assert plans.count() == repaired.count() == conversation_digests(repaired).count() == 0


def test_grammar_rules_spell_their_sequences():
    draw = random.Random(9)
    sequences = [np.array(draw.choices(range(4), k=draw.randrange(60))) for _ in range(40)] + [np.zeros(1_000, int)]
    rules, short = compress(sequences, first_rule=4)

    def spelled(symbol):
        return [symbol] if symbol < 4 else [s for part in rules[symbol - 4] for s in spelled(part)]

    assert [[s for x in row.tolist() for s in spelled(x)] for row in short] == [s.tolist() for s in sequences]
    assert sum(map(len, short)) + len(rules) < sum(map(len, sequences)) / 3

"""Repair of conversations whose turns are out of order, empty, repeated or cut off.

A sound conversation is empty, or alternates between user and assistant, ends with the
assistant and may start with one system turn. Turns can be kept, deleted, given to the
other speaker or inserted. Each turn is reduced to one symbol, its speaker and its fault,
and the cheapest edits come from a dynamic program over sequences of symbols (`grammar`),
which conversations share. Texts take no part in it; they are joined to the edits at the end.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.grammar import Matrix, evaluate, letters, product
from ledgerline.llm.tables import stored

BLANKS = " \t\n\x0b\x0c\r"
SPEAKERS = "sua"  # system, user, assistant; a turn of anyone else cannot be kept as it is
FAULTS = ("none", "blank", "duplicate", "truncated")
INSERT, RENAME, DELETE, CUT_OFF = 5, 1, 2, 5  # costs; the last is that of leaving a truncated turn

# States: before the first turn, then after a turn of the system, the user, the assistant.
BEGIN, ENDS = 0, (0, 3)
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_DUE = {0: "u", 1: "u", 2: "a", 3: "u"}  # whose turn an inserted or renamed one becomes
_ROLES = {"u": "user", "a": "assistant"}


def _insertions() -> Matrix:
    """The cheapest way between states by inserted turns alone."""
    one: Matrix = {(q, q): (0, "") for q in range(4)}
    one |= {(q, _NEXT[q, due]): (INSERT, "I") for q, due in _DUE.items()}
    return product(one, one)


def _turn(speaker: str, fault: str) -> Matrix:
    """What can be done with one turn, after any insertions before it."""
    ways: Matrix = {(q, q): (DELETE, "D") for q in range(4)}
    if fault in ("none", "truncated"):
        extra = CUT_OFF if fault == "truncated" else 0
        ways |= {(q, _NEXT[q, due]): (RENAME + extra, "R") for q, due in _DUE.items()}
        ways |= {(q, _NEXT[q, speaker]): (extra, "K") for q in range(4) if (q, speaker) in _NEXT}
    return product(_insertions(), ways)


def _symbol(speaker: str, fault: str) -> int:
    return (SPEAKERS.find(speaker) + 1 if speaker else 0) * len(FAULTS) + FAULTS.index(fault)


def _steps(edits: str, speakers: str) -> list[dict]:
    """The repaired turns: the number of the turn whose text each one has (none if inserted) and its new role, if any."""
    found, state, at = [], BEGIN, 0
    for edit in edits:
        at += edit != "I"
        if edit == "D":
            continue
        speaker = speakers[at - 1] if edit == "K" else _DUE[state]
        state = _NEXT[state, speaker]
        found.append({"source": None if edit == "I" else at, "role": None if edit == "K" else _ROLES[speaker]})
    return found


def ordered_turns(turns: DataFrame, columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")) -> DataFrame:
    """The turns with their number in the conversation: by turn (nulls first), then role and text."""
    conversation, turn, role, text = columns
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    return stored(rows.withColumn("number", F.row_number().over(order)), "ordered-turns")


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """Per conversation of `ordered_turns`, its faults and the cheapest edits that repair it.

    Columns: conversation; gaps (turn numbers missing between the first and last); blank,
    duplicate (role and text of an earlier turn) and truncated (no end of a sentence) turns,
    each counted under its first fault; illegal (neighbours who may not follow each other);
    cost; audit (a letter per edit: Keep, Delete, Rename, Insert; of equally cheap ones the
    first in the alphabet); steps (the repaired turns). Only a few bytes of each turn are gathered.
    """
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(F.coalesce(end, F.lit("")) == "", "blank").when(end.isin(".", "!", "?"), "none").otherwise("truncated")
    content = F.unhex(F.md5(F.to_json(F.struct("role", "text")).cast("binary")))
    rows = ordered.groupBy("conversation").agg(F.collect_list(F.struct(
        "number", "turn", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("speaker"), fault.alias("fault"), content.alias("content")
    )).alias("turns"))

    def run(batches):
        closing = _insertions()
        matrices = {_symbol(s, f): _turn(s, f) for s in ("", *SPEAKERS) for f in FAULTS}
        for batch in batches:
            found, lines = [], []
            for turns in batch.column(1).to_pylist():
                turns.sort(key=lambda t: t["number"])
                seen = set()
                for t in turns:
                    if t["fault"] != "blank" and t["content"] in seen:
                        t["fault"] = "duplicate"
                    seen.add(t["content"])
                speakers = "".join(t["speaker"] or "-" for t in turns)
                faults = [t["fault"] for t in turns]
                numbers = {t["turn"] for t in turns} - {None}
                found.append({
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{f: faults.count(f) for f in FAULTS[1:]},
                    "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])),
                })
                lines.append((speakers, bytes(_symbol(s, f) for s, f in zip(speakers, faults))))
            for row, (speakers, _), whole in zip(found, lines, evaluate([s for _, s in lines], matrices, {(BEGIN, BEGIN): (0, "")})):
                last = product(whole, closing)
                cost, audit = min((last[BEGIN, q][0], "".join(letters(last[BEGIN, q][1]))) for q in ENDS if (BEGIN, q) in last)
                row |= {"cost": cost, "audit": audit, "steps": _steps(audit, speakers)}
            kind = pa.struct([
                *((c, pa.int64()) for c in ("gaps", *FAULTS[1:], "illegal", "cost")), ("audit", pa.string()),
                ("steps", pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))),
            ])
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(found, kind).flatten()], names=["conversation", *(f.name for f in kind)])

    numbers = ", ".join(f"{c} long" for c in ("gaps", *FAULTS[1:], "illegal", "cost"))
    kind = ordered.schema["conversation"].dataType.simpleString()
    return rows.mapInArrow(run, f"conversation {kind}, {numbers}, audit string, steps array<struct<source: int, role: string>>")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conversation, turn (from 1 on), role and text (inserted ones have none)."""
    steps = plans.select(F.col("conversation").alias("of"), F.posexplode("steps").alias("place", "step"))
    same = F.col("conversation").eqNullSafe(F.col("of")) & (F.col("number") == F.col("step.source"))
    return steps.join(ordered.select("conversation", "number", "role", "text"), same, "left").select(
        F.col("of").alias("conversation"), (F.col("place") + 1).alias("turn"),
        F.coalesce("step.role", "role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, sha256: the hash of its turns `role:text` joined by line ends, read one after the other."""

    def run(batches):
        name, digest, some = None, None, False
        for batch in batches:
            done = []
            for row, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if not some or row != name:
                    if some:
                        done.append((name, digest.hexdigest()))
                    name, digest, some = row, hashlib.sha256(), True
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in done], batch.column(0).type), pa.array([d for _, d in done], pa.string())],
                names=["conversation", "sha256"],
            )
        if some:
            yield pa.RecordBatch.from_arrays([pa.array([name], batch.column(0).type), pa.array([digest.hexdigest()])], names=["conversation", "sha256"])

    kind = turns.schema["conversation"].dataType.simpleString()
    rows = turns.repartition("conversation").sortWithinPartitions("conversation", "turn")
    return rows.select("conversation", "role", "text").mapInArrow(run, f"conversation {kind}, sha256 string")


def repair_conversations(
    turns: DataFrame, columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how it is repaired (`plan_repairs`), and its `repaired_turns`.

    `columns` name the conversation, turn, role and text. A null conversation is one of its
    own, a null text is blank, and a turn without a role cannot keep it. Repeated rows are
    duplicates, other columns are left out, and an empty table gives empty ones.
    """
    ordered = ordered_turns(turns, columns)
    plans = stored(plan_repairs(ordered), "conversation-repairs")
    return plans, repaired_turns(ordered, plans)

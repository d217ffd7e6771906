"""Repairs the order of speakers in conversations with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant in
turn, ending with the assistant; or nothing at all. Turns may be kept (K), given to
the other speaker (R), deleted (D) or inserted without text (I).

What the rest of a conversation costs depends only on who spoke last, so a vector
of four costs says all about it. These vectors are worked out from the end
backwards and stored at checkpoints only; walking forward, the vectors between two
checkpoints are worked out again and the cheapest edit taken, by ASCII order among
equals. Checkpoints have two levels: conversations are cut into blocks of turns,
which tasks work on side by side, and within a block one in about sqrt(turns)
vectors is kept. A conversation of any length is thus spread over many tasks.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from folioscope.sources.workspace import materialize

RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
#: Who spoke last: nobody, the system, the user, the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWING = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Whom an inserted or relabelled turn is given to.
NEXT_SPEAKER = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NEVER = 1 << 40
AT_END = (0, 2 * INSERT, INSERT, 0)
#: Rows are numbered in order, each partition from a multiple of 2**33.
BLOCK_BITS = 12
TURN_KEY = ["conv_id", "turn", "role", "digest"]


@lru_cache(maxsize=1 << 16)
def row_edits(state: int, role: str, fault: str) -> list[tuple[str, int, int]]:
    """What can be done with a turn: edit, cost and state after it, by ASCII
    order of the edit. Edits are ``D``, ``K``, and ``R`` or ``r`` for a turn given
    to the user or the assistant."""
    found = [("D", DELETE, state)]
    if fault not in "bd":
        extra = UNFINISHED if fault == "t" else 0
        if (state, role) in FOLLOWING:
            found.append(("K", extra, FOLLOWING[state, role]))
        speaker = NEXT_SPEAKER[state]
        found.append(("R" if speaker == USER else "r", RELABEL + extra, speaker))
    return found


@lru_cache(maxsize=1 << 16)
def costs_before(role: str, fault: str, after: tuple) -> tuple:
    """The costs of a turn and all that follows, from the costs after it. Both
    are given as the least cost and what each state costs beyond that."""
    costs = [min(cost + after[end] for _, cost, end in row_edits(state, role, fault)) for state in STATES]
    for _ in STATES:
        costs = [min(costs[s], INSERT + costs[NEXT_SPEAKER[s]]) for s in STATES]
    return min(costs), tuple(c - min(costs) for c in costs)


def costs_back(roles: str, faults: str, after: tuple) -> tuple[int, tuple]:
    """The costs before a run of turns."""
    least = min(after)
    after = tuple(c - least for c in after)
    for role, fault in zip(reversed(roles), reversed(faults)):
        more, after = costs_before(role, fault, after)
        least += more
    return least, after


def passage_costs(roles: str, faults: str) -> list[int]:
    """What a block costs from each state before it to each state after it."""
    ends = []
    for end in STATES:
        least, costs = costs_back(roles, faults, tuple(0 if s == end else NEVER for s in STATES))
        ends.append([least + c for c in costs])
    return [ends[end][start] for start in STATES for end in STATES]


def walk(roles: str, faults: str, after: tuple, last: bool) -> tuple[list[str], list[int]]:
    """The cheapest edits of a block for each state before it, and the state
    after them. Inserted turns are ``I`` (user) and ``i`` (assistant)."""
    step = isqrt(len(roles)) + 1
    cuts = list(range(0, len(roles), step))
    kept = {len(roles): costs_back("", "", after)[1]}
    for cut in reversed(cuts):
        end = min(cut + step, len(roles))
        kept[cut] = costs_back(roles[cut:end], faults[cut:end], kept[end])[1]
    edits, states = [[] for _ in STATES], list(STATES)
    for cut in cuts:
        end = min(cut + step, len(roles))
        ahead = [(0, kept[end])]
        for i in range(end - 1, cut - 1, -1):
            ahead.append(costs_before(roles[i], faults[i], ahead[-1][1]))
        for i in range(cut, end):
            (least, costs), following = ahead[end - i], ahead[end - i - 1][1]
            for start in STATES:
                states[start] = _edit_turn(edits[start], states[start], roles[i], faults[i], least, costs, following)
    if last:
        for start in STATES:
            while AT_END[states[start]]:
                states[start] = _insert(edits[start], states[start])
    return ["".join(e) for e in edits], states


def _insert(edits: list[str], state: int) -> int:
    speaker = NEXT_SPEAKER[state]
    edits.append("I" if speaker == USER else "i")
    return speaker


def _edit_turn(edits: list[str], state: int, role: str, fault: str, least: int, costs: tuple, after: tuple) -> int:
    """Takes the first edit by ASCII order that costs no more than the best."""
    while True:
        tight = [(edit, end) for edit, cost, end in row_edits(state, role, fault) if cost + after[end] == least + costs[state]]
        inserts = INSERT + costs[NEXT_SPEAKER[state]] == costs[state]
        if inserts and not (tight and tight[0][0] == "D"):
            state = _insert(edits, state)
            continue
        edits.append(tight[0][0])
        return tight[0][1]


def order_turns(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its number ``at`` in order of conversation,
    ``turn`` (null first), role and text digest; and its ``fault``: blank (b),
    duplicate (d) of an earlier turn's role and text, truncated (t: the text does
    not end with ``.``, ``!`` or ``?``), or none (``-``)."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = F.when(text == "", "b").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _digest().alias("digest"), fault.alias("fault"))
    rows = rows.repartitionByRange(*TURN_KEY).sortWithinPartitions(*TURN_KEY)
    rows = materialize(rows.withColumn("at", F.monotonically_increasing_id()), "turns")
    said = [F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest")]
    again = rows.groupBy(*said).agg(F.min("at").alias("first_at"), F.count("*").alias("n")).where("n > 1")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    repeated = (F.col("at") > F.col("first_at")) & (F.col("fault") != "b")
    return rows.join(again, same, "left").select(*TURN_KEY, "at", F.when(repeated, "d").otherwise(F.col("fault")).alias("fault"))


def _digest():
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _key():
    """One value for conversation, number, role and text."""
    return F.sha2(F.concat(F.to_json(F.struct("conv_id", "turn", "role")), F.hex("digest")), 256)


def _blocks(ordered: DataFrame) -> DataFrame:
    """Up to 4096 neighbouring turns of a conversation in one row."""
    initial = F.left("role", F.lit(1))
    rows = ordered.withColumn("speaker", F.when(initial.isin("s", "u", "a"), initial).otherwise("?"))
    held = rows.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.min("at").alias("first_at"), F.sort_array(F.collect_list(F.struct("at", "speaker", "fault"))).alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turn_numbers"))
    return held.select("conv_id", "first_at", "low", "high", "turn_numbers",
                       F.array_join("turns.speaker", "").alias("speakers"), F.array_join("turns.fault", "").alias("faults"))


@F.pandas_udf(ArrayType(LongType()))
def _passage_costs(speakers: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([passage_costs(s, f) for s, f in zip(speakers, faults)])


@F.pandas_udf(ArrayType(LongType()))
def _costs_at_blocks(passages: pd.Series) -> pd.Series:
    """Four costs before each block of a conversation and at its end."""
    def back(blocks) -> list[int]:
        found = [AT_END]
        for costs in reversed(list(blocks)):
            found.append(tuple(min(costs[4 * start + end] + found[-1][end] for end in STATES) for start in STATES))
        return [int(c) for costs in reversed(found) for c in costs]

    return pd.Series([back(blocks) for blocks in passages])


@F.pandas_udf(StructType([StructField("edits", ArrayType(StringType())), StructField("ends", ArrayType(IntegerType()))]))
def _walk(speakers: pd.Series, faults: pd.Series, after: pd.Series, last: pd.Series) -> pd.DataFrame:
    found = [walk(s, f, tuple(int(c) for c in a), z) for s, f, a, z in zip(speakers, faults, after, last)]
    return pd.DataFrame(found, columns=["edits", "ends"])


@F.pandas_udf(ArrayType(IntegerType()))
def _first_states(ends: pd.Series) -> pd.Series:
    """The state before each block of a conversation."""
    def forward(blocks) -> list[int]:
        found = [NOBODY]
        for after in blocks:
            found.append(int(after[found[-1]]))
        return found[:-1]

    return pd.Series([forward(blocks) for blocks in ends])


def find_edits(ordered: DataFrame) -> DataFrame:
    """The edits of each block of turns, and what it adds to the conversation's
    figures: ``conv_id``, ``first_at``, ``edits``, and the columns that
    ``report`` sums up. ``ordered`` is as from ``order_turns``."""
    blocks = materialize(_blocks(ordered).withColumn("passage", _passage_costs("speakers", "faults")), "turn-blocks")
    held = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "first_at", "passage", "low", "high", F.left("speakers", F.lit(1)).alias("first"), F.right("speakers", F.lit(1)).alias("last")))).alias("b"))
    held = held.withColumn("costs", _costs_at_blocks("b.passage")).withColumn("n", F.size("b"))
    place = F.posexplode("b").alias("i", "this")
    cut = held.select("n", "costs", "b", place).select(
        F.col("this.first_at").alias("first_at"), (F.col("i") == F.col("n") - 1).alias("is_last"),
        F.slice("costs", 4 * F.col("i") + 5, 4).alias("after"), F.when(F.col("i") == 0, F.col("costs")[0]).otherwise(0).alias("cost"),
        F.when(F.col("i") > 0, F.get("b", F.col("i") - 1)).alias("before"), "this")
    seam = F.concat("before.last", "this.first")
    cut = cut.select("first_at", "is_last", "after", "cost", F.coalesce(_illegal(seam), F.lit(0)).alias("illegal_seam"),
                     F.coalesce((F.col("before.high") == F.col("this.low")).cast("int"), F.lit(0)).alias("shared_number"))
    walked = blocks.join(cut, "first_at").withColumn("walk", _walk("speakers", "faults", "after", "is_last"))
    walked = materialize(walked.drop("passage", "after", "is_last"), "turn-walks")
    states = walked.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first_at", "walk.ends"))).alias("b"))
    states = states.select(F.explode(F.arrays_zip(F.col("b.first_at").alias("first_at"), _first_states("b.ends").alias("state"))).alias("s")).select("s.*")
    count = {name: F.length("faults") - F.length(F.replace("faults", F.lit(letter)))
             for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))}
    return walked.join(states, "first_at").select(
        "conv_id", "first_at", F.get("walk.edits", F.col("state")).alias("edits"), "low", "high",
        (F.col("turn_numbers") - F.col("shared_number")).alias("turn_numbers"),
        *(c.alias(name) for name, c in count.items()), (_illegal(F.col("speakers")) + F.col("illegal_seam")).alias("illegal"), "cost")


def _illegal(speakers):
    """How many neighbours are none of system-user, user-assistant, assistant-user."""
    return F.regexp_count(speakers, F.lit("(?=(?!su|ua|au)..)"))


def report(edits: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers (``gaps``), faulty
    turns by their first fault, ``illegal`` neighbours, the ``cost`` of the repair
    and its edits as one string (``audit``)."""
    whole = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turn_numbers"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.sum(c).cast("bigint").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.sort_array(F.collect_list(F.struct("first_at", "edits"))).alias("b"))
    return whole.withColumn("audit", F.upper(F.array_join("b.edits", ""))).drop("b")


def repaired_turns(turns: DataFrame, ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the repair: ``conv_id``, ``place`` and ``part`` (their
    order), ``role`` and ``text``. Each turn's text is moved once."""
    per_turn = F.regexp_extract_all("edits", F.lit("[Ii]*[DKRr]|[Ii]+$"), F.lit(0))
    steps = edits.select("conv_id", "first_at", F.posexplode(per_turn).alias("i", "letters")).select(
        "conv_id", (F.col("first_at") + F.col("i")).alias("place"), F.posexplode(F.split("letters", "")).alias("part", "edit"))
    given = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("i", "r"), "assistant")
    steps = steps.where("edit not in ('D', '')").withColumn("given", given)
    inserted = steps.where(F.lower("edit") == "i").select("conv_id", "place", "part", F.col("given").alias("role"), F.lit("").alias("text"))
    stay = steps.where(F.lower("edit") != "i").select("place", "part", "given").join(ordered, F.col("place") == F.col("at"))
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _digest().alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    # Of equal turns, all but one were deleted as duplicates.
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    texts = texts.select(_key().alias("key"), "text").withColumn("n", first).where("n = 1").drop("n")
    kept = stay.withColumn("key", _key()).join(texts, "key")
    return inserted.unionByName(kept.select("conv_id", "place", "part", F.coalesce("given", "role").alias("role"), "text"))


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as lines of ``role:text``, read turn
    by turn, however long it is."""
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        for batch in batches:
            ids, done = [], []
            for key, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role}:{text}".encode()
                if digest is not None and key == held:
                    digest.update(b"\n" + line)
                    continue
                if digest is not None:
                    ids.append(held)
                    done.append(digest.hexdigest())
                held, digest = key, hashlib.sha256(line)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind := batch.schema.field(0).type), pa.array(done, pa.string())], ["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([held], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``report`` and ``repaired_turns`` of rows of ``conv_id``, ``turn``,
    ``role`` and ``text``.

    Turns of the same number go by role, then by text digest. Null roles and texts
    are empty; null ids are one conversation. Other columns are not carried. An
    empty table gives empty results.
    """
    ordered = materialize(order_turns(turns.select("conv_id", "turn", "role", "text")), "turn-faults")
    edits = materialize(find_edits(ordered), "turn-edits")
    return report(edits), repaired_turns(turns, ordered, edits)

"""Detect faults in conversations and repair their structure with minimum-cost edits (see `repair_search`).

The input has one row per turn: `conv_id`, an integer `turn`, `role` and `text`. Texts are shuffled once and stay in
the JVM; the search only receives a few flags per row.

Very long conversations are split into *parts*. Each part is solved for every pair of boundary speakers, the optimal
sequence of transitions is selected from the costs alone, and each part is then repaired independently. The result does
not depend on the split points.
"""

import functools
import hashlib
import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    left,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha1,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from speechprep.functions.numbers import floor_div
from speechprep.llm import repair_search as search
from speechprep.llm.repair_search import END, NOBODY, SPEAKERS, Turn, cheapest_repair
from speechprep.operators.numbering import number_rows
from speechprep.operators.skew import size_aware_join, repartition_by_hash
from speechprep.runtime.scratch import stage

ROWS_PER_PART = 2048

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
ROLES = {search.USER: "user", search.ASSISTANT: "assistant"}
FAULT_PENALTIES = {
    "blank": math.inf,
    "duplicate": math.inf,
    "truncated": search.TRUNCATION_COST,
}

METRIC_COLUMNS = ("gaps", *FAULT_PENALTIES, "illegal", "cost")
SORT_COLUMNS = ("turn", "role", "text")


def repair_conversations(
    turns: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with the `METRIC_COLUMNS`, the `audit` and the repaired `messages`.

    Rows are ordered by turn (nulls first), role and text. Only the first matching fault counts for each row: `blank`
    (null or only ASCII whitespace), `duplicate` (same role and text as an earlier row) or `truncated` (does not end in
    one of `.!?`). `gaps` counts missing turn numbers, and `illegal` counts invalid role transitions between rows.

    The audit has one letter per edit: Keep costs 0, Rerole 1, Delete 2 and Insert (an empty text) 5. Blank and
    duplicate rows are always deleted, and retaining a truncated row costs 5. Cost ties go to the first audit in ASCII
    order. Each message has `turn` (null if inserted), `role` and `text`. `is_whole` marks an unsplit conversation.

    Roles are compared by first letter, so a null or empty role is always changed or deleted. Rows with a null `conv_id`
    form one conversation. Text length is unlimited, other columns are ignored, and empty input gives empty output.
    """
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        "role",
        "text",
        struct("role", unhex(sha1("text")).alias("digest")).alias("saying"),
    )
    long_conversations = (
        keyed_turns.groupBy("conversation").count().where(col("count") > rows_per_part)
    )
    if long_conversations.isEmpty():
        return _repair_parts(_group_conversations(keyed_turns), is_whole=True)
    joined = size_aware_join(
        keyed_turns, long_conversations, ["conversation"], SORT_COLUMNS, "left"
    )
    is_long = col("count").isNotNull()
    repaired_parts = _repair_parts(
        _split_long_conversations(joined.where(is_long), rows_per_part), is_whole=False
    )
    return _repair_parts(
        _group_conversations(joined.where(~is_long)), is_whole=True
    ).unionByName(repaired_parts)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Return one row per `conv_id` with the `METRIC_COLUMNS`, `audit` and `repaired_sha256` of its `role:text` lines.

    SHA-256 must be computed sequentially, so all parts of a long conversation are streamed through a single task.
    """
    lines = transform(
        "messages", lambda message: concat(message.role, lit(":"), message.text)
    )
    serialized = repaired.withColumn("lines", array_join(lines, "\n")).drop("messages")
    unsplit_summaries = serialized.where("is_whole").select(
        "conv_id", *METRIC_COLUMNS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    arrow_schema = to_arrow_schema(unsplit_summaries.schema)

    def aggregate_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in itertools.groupby(rows, lambda row: row["conv_id"]):
            metrics = Counter()
            audits = []
            digest = hashlib.sha256()
            separator = b""
            for part in parts:
                metrics.update({name: part[name] for name in METRIC_COLUMNS})
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"])
                    separator = b"\n"
            summary = {
                "conv_id": conv_id,
                **metrics,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([summary], arrow_schema)

    parts = serialized.where(~col("is_whole")).withColumn(
        "lines", col("lines").cast("binary")
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit_summaries.union(
        sorted_parts.mapInArrow(aggregate_parts, unsplit_summaries.schema)
    )


def _fault_and_rows_exprs(is_duplicate: Column) -> tuple[Column, Column]:
    """Return the per-row `fault` expression and the `rows` aggregate, which collects sorted rows with their faults."""
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(coalesce(last_char, lit("")) == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*SENTENCE_ENDS), "truncated")
    )
    return fault, sort_array(
        collect_list(struct(*SORT_COLUMNS, "position", "fault"))
    ).alias("rows")


def _turn_flags(row: Column) -> Column:
    initial = make_valid_utf8(coalesce(left(row.role, lit(1)), lit("")))
    return struct(
        row.turn.alias("turn"), initial.alias("initial"), row.fault.alias("fault")
    )


def _group_conversations(turns: DataFrame) -> DataFrame:
    fault, rows_agg = _fault_and_rows_exprs(col("position") > 1)
    duplicate_rank = row_number().over(
        Window.partitionBy("conversation", "saying").orderBy("turn")
    )
    numbered = turns.repartition("conversation").withColumn("position", duplicate_rank)
    boundary_columns = {
        "part": lit(0).cast("bigint"),
        "before": lit(NOBODY),
        "after": lit(END),
        "neighbour": lit(None),
    }
    return (
        numbered.withColumn("fault", fault)
        .groupBy("conversation")
        .agg(rows_agg)
        .withColumns(boundary_columns)
    )


def _split_long_conversations(turns: DataFrame, rows_per_part: int) -> DataFrame:
    """Split conversations into parts, each with its `before` and `after` speakers and preceding row (`neighbour`)."""
    # A unique tiebreaker lets range partitioning spread identical rows across partitions.
    staged_turns = stage(
        turns.withColumn("serial", monotonically_increasing_id()), "long-conversations"
    )
    numbered = number_rows(staged_turns, [*SORT_COLUMNS, "serial"], ["conversation"])
    first_occurrences = numbered.groupBy("conversation", "saying").agg(
        F.min("position").alias("first")
    )
    fault, rows_agg = _fault_and_rows_exprs(col("position") > col("first"))
    with_faults = size_aware_join(
        numbered, first_occurrences, ["conversation", "saying"], ["position"]
    ).withColumn("fault", fault)
    grouped = with_faults.groupBy(
        "conversation", floor_div(col("position"), rows_per_part).alias("part")
    ).agg(rows_agg)
    parts = stage(grouped, "conversation-parts")

    part_flags = repartition_by_hash(
        parts.withColumn("flags", transform("rows", _turn_flags)).drop("rows"),
        "conversation",
        "part",
    )
    transitions = _apply_row_udf(
        _compute_part_transitions,
        "array<struct<before string, after string, cost bigint>>",
        col("flags"),
    )
    parts_agg = sort_array(collect_list(struct("part", "ways", "last")))
    with_transitions = part_flags.withColumns(
        {"ways": transitions, "last": element_at("flags", -1)}
    )
    by_conversation = with_transitions.groupBy("conversation").agg(
        parts_agg["ways"].alias("ways"), parts_agg["last"].alias("lasts")
    )
    best_path = _apply_row_udf(
        _select_best_transitions,
        "array<struct<before string, after string>>",
        col("ways"),
    )
    boundaries = (
        by_conversation.withColumns(
            {"ends": best_path, "neighbour": array_prepend("lasts", None)}
        )
        .select(
            "conversation",
            posexplode(arrays_zip("ends", "neighbour")).alias("part", "both"),
        )
        .select("conversation", "part", "both.ends.*", "both.neighbour")
    )
    return parts.join(boundaries, ["conversation", "part"])


def _repair_parts(parts: DataFrame, is_whole: bool) -> DataFrame:
    def build_message(step: Column) -> Column:
        row = get("rows", step.source)
        role = coalesce(step.role, row.role)
        text = coalesce(row.text, lit(""))
        return struct(row.turn.alias("turn"), role.alias("role"), text.alias("text"))

    metrics_ddl = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    plan_schema = (
        f"{metrics_ddl}, audit string, steps array<struct<source int, role string>>"
    )
    plan = _apply_batch_udf(
        _plan_parts,
        plan_schema,
        transform("rows", _turn_flags),
        *map(col, ("neighbour", "before", "after")),
    )
    return parts.withColumn("plan", plan).select(
        "conversation.conv_id",
        "part",
        lit(is_whole).alias("is_whole"),
        *(f"plan.{name}" for name in (*METRIC_COLUMNS, "audit")),
        transform("plan.steps", build_message).alias("messages"),
    )


def _apply_row_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    return _apply_batch_udf(functools.partial(map, func), return_type, *columns)


def _apply_batch_udf(
    func: Callable[..., Iterable], return_type: str, *columns: Column
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*(array.to_pylist() for array in arrays)), arrow_type)

    return arrow_udf(process_batch, return_type)(*columns)


def _build_turns(flags: list[dict]) -> tuple[Turn, ...]:
    return tuple(
        Turn(row["initial"], FAULT_PENALTIES.get(row["fault"], 0)) for row in flags
    )


def _plan_parts(*columns: list) -> Iterator[dict]:
    """Plan repairs for a batch, memoizing the search because many conversations share the same roles and faults."""
    return map(
        functools.partial(_plan_part, functools.cache(cheapest_repair)), *columns
    )


def _plan_part(
    solve: Callable, flags: list[dict], neighbour: dict | None, before: str, after: str
) -> dict:
    """Return a part's metrics, audit and steps. Each step holds a message's `source` row and new `role`, if any."""
    rows = [neighbour, *flags] if neighbour else flags
    turn_numbers = [row["turn"] for row in rows if row["turn"] is not None]
    initials = [row["initial"] for row in rows]
    repair = solve(_build_turns(flags), before, after)
    steps = []
    source_indices = itertools.count()
    last_speaker = before
    for edit in repair.audit:
        source_index = None if edit == search.INSERT else next(source_indices)
        if edit != search.DELETE:
            last_speaker = (
                flags[source_index]["initial"]
                if edit == search.KEEP
                else search.next_speaker(last_speaker)
            )
            steps.append(
                {
                    "source": source_index,
                    "role": None if edit == search.KEEP else ROLES[last_speaker],
                }
            )
    return {
        "gaps": (
            turn_numbers[-1] - turn_numbers[0] + 1 - len(set(turn_numbers))
            if turn_numbers
            else 0
        ),
        **{
            fault: sum(row["fault"] == fault for row in flags)
            for fault in FAULT_PENALTIES
        },
        "illegal": sum(
            first + second not in ("su", "ua", "au")
            for first, second in itertools.pairwise(initials)
        ),
        **repair._asdict(),
        "steps": steps,
    }


def _compute_part_transitions(flags: list[dict]) -> list[dict]:
    """Return the repair cost for each feasible pair of boundary speakers, sorted by audit."""
    turns = _build_turns(flags)
    repairs = {
        speakers: cheapest_repair(turns, *speakers)
        for speakers in itertools.product(SPEAKERS, [*SPEAKERS, END])
    }
    feasible = sorted(
        (repair.audit, *speakers, repair.cost)
        for speakers, repair in repairs.items()
        if repair
    )
    return [
        {"before": before, "after": after, "cost": cost}
        for _, before, after, cost in feasible
    ]


def _select_best_transitions(parts: list[list[dict]]) -> list[dict]:
    """Select one transition per part to minimize the total cost.

    No audit of a part is a prefix of another, so ties are broken by the earliest difference.
    """
    cost_to_go, choices = {END: 0}, []
    for transitions in reversed(parts):
        candidates = [
            (edge["cost"] + cost_to_go[edge["after"]], edge)
            for edge in transitions
            if edge["after"] in cost_to_go
        ]
        by_cost_desc = sorted(candidates, key=lambda candidate: candidate[0])[::-1]
        cost_to_go = {edge["before"]: cost for cost, edge in by_cost_desc}
        choices.append({edge["before"]: edge for _, edge in by_cost_desc})
    path = [choices.pop()[NOBODY]]
    while choices:
        path.append(choices.pop()[path[-1]["after"]])
    return path

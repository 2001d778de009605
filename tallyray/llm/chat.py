"""Format conversations as training windows within a token budget, with a loss mask over assistant text.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is
escaped with an extra backslash between ``<`` and ``|``, and roles are percent-encoded, so neither can
inject a special token and both can be restored exactly.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyray.llm.batches import Columns, map_slices
from tallyray.llm.frames import broadcast_if_small, text_or_empty
from tallyray.llm.tokenizer import Tokenizer
from tallyray.operators.ranking import with_rank
from tallyray.runtime import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"

_WINDOW_SCHEMA = (
    "first_turn bigint, n_repeated int, text string, loss_spans array<struct<start: int, end: int>>, "
    "token_ids array<int>, loss_mask array<boolean>, over_budget boolean"
)
_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, "
    "n_windows bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits: ``max_tokens`` overall, and ``history_turns`` and ``history_tokens`` for repeated history.

    A new window also starts every ``section_turns`` turns, so that the sections of a very long
    conversation can be formatted by separate tasks.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 256

    def __post_init__(self):
        if not (
            self.max_tokens > 0
            and self.history_tokens >= 0
            and 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(
                f"expected a positive budget and fewer history turns than a section has, not {self}"
            )


def escape(text: str) -> str:
    """Escape ``<|`` by adding a backslash wherever ``<`` and ``|`` are adjacent or separated only by backslashes."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a window's text into the original role and text of each turn."""
    turns = (
        turn.removesuffix(f"{END}\n").partition("\n")
        for turn in window_text.split(START)[1:]
    )
    return [(unquote(role), unescape(text)) for role, _, text in turns]


def choose_windows(
    token_counts: Sequence[int],
    roles: Sequence[str],
    n_pinned: int,
    n_seen: int,
    budget: TokenBudget,
) -> Iterator[tuple[list[int], int]]:
    """Pack turns into windows, yielding each window's turn indices and the index of its first new turn.

    The first ``n_pinned`` turns start every window, and the first ``n_seen`` belong to earlier windows. History is
    trimmed to fit the first new turn. Every window but the last ends on an assistant turn if it has a new one.
    """
    offsets = np.r_[0, np.cumsum(token_counts)]
    capacity = budget.max_tokens - offsets[n_pinned]
    start = n_seen
    while start < len(token_counts):
        body_start = max(start, n_pinned)
        end = min(body_start + 1, len(token_counts))
        earliest = np.searchsorted(
            offsets,
            max(offsets[end] - capacity, offsets[body_start] - budget.history_tokens),
        )
        history_start = min(
            body_start, max(n_pinned, body_start - budget.history_turns, earliest)
        )
        end = max(
            end,
            np.searchsorted(offsets, offsets[history_start] + capacity, "right") - 1,
        )
        if end < len(token_counts):
            end = next(
                (
                    i + 1
                    for i in range(end - 1, body_start - 1, -1)
                    if roles[i] == ASSISTANT
                ),
                end,
            )
        yield [*range(n_pinned), *range(history_start, end)], start
        start = int(end)


def format_conversations(
    turns: DataFrame, tokenizer: Tokenizer, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into one row per training window.

    A window holds consecutive whole turns, preceded by the conversation's initial system turn and some history.
    ``n_repeated`` counts these context turns and ``first_turn`` is the zero-based index of the first new turn.
    Each turn is new in exactly one window, and assistant text contributes to the loss only there:
    ``loss_spans`` holds character offsets into ``text`` and ``loss_mask`` is aligned with ``token_ids``.
    The two special tokens take the first ids after the vocabulary. Turns are never truncated: one that
    cannot fit gets a window flagged ``over_budget``.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are treated as empty,
    duplicate rows as separate turns, and rows with a null ``conv_id`` as one conversation. Other columns are ignored.
    """

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sections = groupby(
            _encode_turns(batches, tokenizer), itemgetter("conv_id", "section")
        )
        yield from _rows_to_column_batches(
            window
            for _, section in sections
            for window in _build_windows(list(section), budget)
        )

    sorted_df = _assign_sections(turns, budget).repartition("conv_id", "section")
    sorted_df = sorted_df.sortWithinPartitions(
        "conv_id", "section", "place", "unnumbered", "turn", "role", "text"
    )
    input_df = sorted_df.select("conv_id", "section", "place", "role", "text")
    return map_slices(
        input_df, format_partition, f"{_id_column_ddl(turns)}, {_WINDOW_SCHEMA}"
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from window texts and loss spans, to reconcile with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so a single task
    processes each conversation, but it holds only a few windows in memory at a time.
    """

    def summarize(conv_id: object, rows: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = np.zeros(5, np.int64)
        for row in rows:
            new_turns = parse_turns(row["text"])[row["n_repeated"] :]
            loss_text = "".join(
                unescape(row["text"][span["start"] : span["end"]])
                for span in row["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
            )
            loss_hash.update(loss_text.encode())
            totals += (
                len(new_turns),
                len(loss_text),
                len(row["text"]),
                1,
                row["n_tokens"],
            )
        n_turns, loss_chars, *sizes = totals.tolist()
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            *sizes,
        )

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _rows_to_column_batches(
            summarize(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )

    n_tokens = F.size("token_ids").alias("n_tokens")
    input_df = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans", n_tokens
    )
    sorted_df = input_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_slices(
        sorted_df, audit_partition, f"{_id_column_ddl(windows)}, {_AUDIT_SCHEMA}"
    )


def _id_column_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _assign_sections(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Assign each turn to its ``section`` and replicate it to later sections that need it as context.

    Only multi-section conversations are ranked; the others get a null ``place``.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    df = turns.select(
        F.struct("conv_id").alias("key"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    long_keys = broadcast_if_small(
        materialize(
            df.groupBy("key").count().filter(F.col("count") > budget.section_turns)
        )
    )
    unranked_exprs = ("0L as section", "bigint(null) as place")
    short_df = df.join(long_keys, "key", "left_anti").selectExpr(
        "key.conv_id", *sort_cols, *unranked_exprs
    )
    if long_keys.isEmpty():
        return short_df
    long_df = with_rank(
        df.join(long_keys, "key", "left_semi"), ["key"], sort_cols
    ).withColumn("place", F.col("rank") - 1)
    context_end = F.when(
        (F.col("place") > 0) | (F.col("role") != SYSTEM),
        F.col("place") + budget.history_turns,
    )
    bounds = (F.col("place"), F.least(context_end, F.col("group_size") - 1))
    section = F.explode(
        F.sequence(*(F.floor(position / budget.section_turns) for position in bounds))
    )
    return short_df.unionByName(
        long_df.select("key.conv_id", *sort_cols, section.alias("section"), "place")
    )


def _encode_turns(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[dict]:
    """Yield each turn with the ``texts`` and token ``ids`` of its prefix, body and suffix."""
    newline_ids = tokenizer.encode(pa.array(["\n"])).flatten().to_numpy()
    suffix_ids = np.r_[tokenizer.size + 1, newline_ids]
    for batch in batches:
        rows = batch.to_pylist()
        headers = {
            role: f"{quote(role)}\n" for role in batch["role"].unique().to_pylist()
        }
        header_ids = tokenizer.encode(pa.array(list(headers.values()))).to_pylist()
        prefix_ids = {
            role: np.array([tokenizer.size, *ids])
            for role, ids in zip(headers, header_ids)
        }
        bodies = [escape(row["text"]) for row in rows]
        for row, body, ids in zip(
            rows,
            bodies,
            tokenizer.encode(pa.array(bodies)).to_numpy(zero_copy_only=False),
        ):
            role = row["role"]
            yield row | {
                "texts": (START + headers[role], body, f"{END}\n"),
                "ids": (prefix_ids[role], ids, suffix_ids),
            }


def _build_windows(turns: list[dict], budget: TokenBudget) -> Iterator[tuple]:
    section_start = turns[0]["section"] * budget.section_turns
    roles = [turn["role"] for turn in turns]
    n_pinned = int(roles[0] == SYSTEM and not turns[0]["place"])
    n_seen = (
        sum(turn["place"] < section_start for turn in turns) if section_start else 0
    )
    token_counts = [sum(map(len, turn["ids"])) for turn in turns]
    for turn_indices, first_new in choose_windows(
        token_counts, roles, n_pinned, n_seen, budget
    ):
        texts = [part for i in turn_indices for part in turns[i]["texts"]]
        ids = [part for i in turn_indices for part in turns[i]["ids"]]
        turn_mask = (i >= first_new and roles[i] == ASSISTANT for i in turn_indices)
        part_mask = [
            flag for is_target in turn_mask for flag in (False, is_target, False)
        ]
        offsets = np.cumsum([0, *map(len, texts)]).tolist()
        spans = [
            (start, end)
            for start, end, is_target in zip(offsets, offsets[1:], part_mask)
            if is_target
        ]
        mask = np.repeat(part_mask, [len(part) for part in ids])
        first_turn = section_start + first_new - n_seen
        n_repeated = sum(i < first_new for i in turn_indices)
        tokens = np.concatenate(ids, dtype=np.int32, casting="unsafe")
        yield turns[0]["conv_id"], first_turn, n_repeated, "".join(
            texts
        ), spans, tokens, mask, len(mask) > budget.max_tokens


def _rows_to_column_batches(
    rows: Iterator[tuple], batch_size: int = 256
) -> Iterator[Columns]:
    for _, indexed_rows in groupby(enumerate(rows), lambda pair: pair[0] // batch_size):
        yield [list(column) for column in zip(*(row for _, row in indexed_rows))]

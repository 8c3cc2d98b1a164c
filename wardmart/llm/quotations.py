"""Reconstruct chat conversations from email or forum messages by matching quoted text.

Lines are grouped into quote levels by their ``>`` prefixes. Each level is split into sentences,
normalised and hashed, so that trimmed and re-wrapped quotes still match. Each quoted sentence is joined
to the latest earlier message that contains it unquoted, and the matches vote on the parent message.
Messages are parsed once, before any shuffle, so only the hashes of quoted text are ever shuffled.

Input columns are ``message_id``, ``sent`` (any orderable type), ``role`` and ``text``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, inline, struct, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from wardmart.llm.frames import ScratchSpace, materialize
from wardmart.llm.texts import blocks
from wardmart.operators.joins import join_lookup
from wardmart.operators.ordered import PrecedingLastValue, with_running_values

CHAT_TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_PREFIX_PATTERN = re.compile(r"(?: {0,3}>)*")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_BREAK_PATTERN = re.compile(r"(?<=[.!?])\s+|\n\s*\n")
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "passage": "int64",
            "level": "int32",
            "length": "int32",
            "level_length": "int32",
        }
    )
)


def build_conversations(
    messages: DataFrame, min_share: float = 0.5, turn_format: str = CHAT_TURN_FORMAT
) -> DataFrame:
    """Return one row per message with its conversation position and its ``text`` stripped of quotes.

    ``reply_to`` is the earlier message that contributed the largest share, at least ``min_share``, of
    the shallowest traceable quote level. Ties prefer the message with the same nested quote, then
    the latest one. ``thread_id`` is the root message of the reply tree. The earliest reply to a
    message inherits its ``conversation_id`` and takes the next ``turn``; every other reply starts
    a new conversation at turn 0. ``chat`` is the turn rendered with ``turn_format``.

    A null text is treated as empty, a null role defaults to "user", and a null ``sent`` sorts first;
    ties on ``sent`` are broken by id. Texts are never truncated. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored.
    """
    messages = messages.where("message_id IS NOT NULL").selectExpr(
        "CAST(message_id AS bigint)",
        "sent",
        "coalesce(role, 'user') AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    with ScratchSpace(messages.sparkSession) as scratch:
        earliest_row = F.min(struct("sent", "role", "text", "passages")).alias("row")
        messages = scratch.stage(
            _parse_messages(messages)
            .groupBy("message_id")
            .agg(earliest_row)
            .select("message_id", "row.*")
        )
        replies = scratch.stage(_infer_reply_links(messages, min_share))
        return materialize(
            _resolve_thread_positions(replies, scratch)
            .join(messages, "message_id")
            .select(
                "thread_id",
                "conversation_id",
                "turn",
                "message_id",
                "reply_to",
                "role",
                "text",
            )
        ).withColumn("chat", format_string(turn_format, "role", "text"))


def split_by_quote_level(text: str) -> dict[int, str]:
    """Map each quote depth (0 is unquoted) to its text, without ``>`` prefixes or "... wrote:" lines."""
    levels = defaultdict(list)
    next_depth = None
    next_nonblank_depth = 0
    for line in reversed(text.replace("\r\n", "\n").split("\n")):
        prefix_end = _QUOTE_PREFIX_PATTERN.match(line).end()
        depth, line = line.count(">", 0, prefix_end), line[prefix_end:].removeprefix(
            " " if prefix_end else ""
        )
        if depth != next_depth and depth in levels:
            levels[depth].append("")
        if not (depth < next_nonblank_depth and _ATTRIBUTION_PATTERN.search(line)):
            levels[depth].append(line)
        next_depth = depth
        next_nonblank_depth = depth if line.strip() else next_nonblank_depth
    return {
        depth: re.sub(r"\n{3,}", "\n\n", "\n".join(reversed(lines))).strip()
        for depth, lines in levels.items()
    }


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from ``text`` and add a ``passages`` column with the fingerprints of every quote level."""

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            parsed = [split_by_quote_level(text) for text in block["text"].to_pylist()]
            passthrough_cols = {
                name: block[name] for name in ("message_id", "sent", "role")
            }
            unquoted_texts = [levels.get(0, "") for levels in parsed]
            passages = pa.array(
                [_fingerprint_passages(levels) for levels in parsed], _PASSAGES_TYPE
            )
            yield pa.record_batch(
                {**passthrough_cols, "text": unquoted_texts, "passages": passages}
            )

    schema = StructType(
        [*messages.schema, StructField("passages", from_arrow_type(_PASSAGES_TYPE))]
    )
    return messages.mapInArrow(parse_batches, schema.toNullable())


def _fingerprint_passages(levels: dict[int, str]) -> list[tuple[int, int, int, int]]:
    """Return each sentence's hash and length, plus a context hash (length 0) of each level with the next."""
    passages = []
    sentences_by_depth = {
        depth: _split_sentences(text) for depth, text in levels.items()
    }
    for depth, sentences in sentences_by_depth.items():
        if level_length := sum(map(len, sentences)):
            passages += [
                (_hash_parts(sentence), depth, len(sentence), level_length)
                for sentence in sentences
            ]
            passages.append(
                (
                    _hash_parts(*sentences, "", *sentences_by_depth.get(depth + 1, ())),
                    depth,
                    0,
                    level_length,
                )
            )
    return passages


def _hash_parts(*parts: str) -> int:
    return int.from_bytes(
        blake2b("\n".join(parts).encode(), digest_size=8).digest(),
        "little",
        signed=True,
    )


def _split_sentences(text: str) -> list[str]:
    normalised = (
        " ".join(sentence.split())
        for sentence in _SENTENCE_BREAK_PATTERN.split(text.casefold())
    )
    return list(dict.fromkeys(filter(None, normalised)))


def _infer_reply_links(messages: DataFrame, min_share: float) -> DataFrame:
    """Return ``message_id``, ``sent`` and the inferred ``reply_to`` for every parsed message."""
    sent_times = messages.select("message_id", "sent")
    passages = messages.select("message_id", "sent", inline("passages")).withColumn(
        "is_own", col("level") == 0
    )
    # Scan each passage once in time order, so a quote matches one original however often the passage occurs.
    latest_original = PrecedingLastValue(
        when(col("is_own"), struct("sent", "message_id"))
    )
    votes = (
        with_running_values(
            passages,
            "passage",
            ["sent", "message_id", "is_own", "level"],
            {"original": latest_original},
        )
        .where("NOT is_own AND original IS NOT NULL")
        .groupBy("message_id", "level", "original")
        .agg(
            expr("min(length) = 0 AS in_context"),
            expr("sum(length) / max(level_length) AS share"),
        )
        .where(col("in_context") | (col("share") >= min_share))
    )
    ranking_key = struct(-col("level"), "in_context", "share", "original")
    parents = votes.groupBy("message_id").agg(
        F.max(ranking_key).original.message_id.alias("reply_to")
    )
    return sent_times.join(parents, "message_id", "left")


def _resolve_thread_positions(replies: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve each message's thread, conversation and turn by pointer doubling, in O(log depth) iterations."""
    first_reply = F.min(struct("sent", "message_id")).message_id.alias("first_reply")
    first_replies = (
        replies.where("reply_to IS NOT NULL").groupBy("reply_to").agg(first_reply)
    )
    positions = join_lookup(replies, first_replies, "reply_to").selectExpr(
        "message_id",
        "reply_to",
        "reply_to AS ancestor",
        "message_id AS thread_id",
        "IF(first_reply = message_id, NULL, message_id) AS conversation_id",
        "IF(first_reply = message_id, 1L, 0L) AS turn",
    )
    while not (
        unresolved := (positions := scratch.stage(positions)).where(
            "ancestor IS NOT NULL"
        )
    ).isEmpty():
        ancestors = positions.select(
            "message_id",
            struct("ancestor", "thread_id", "conversation_id", "turn").alias("above"),
        )
        updated = join_lookup(
            unresolved, ancestors, {"ancestor": "message_id"}
        ).selectExpr(
            "message_id",
            "reply_to",
            "above.ancestor",
            "above.thread_id",
            "coalesce(conversation_id, above.conversation_id) AS conversation_id",
            "turn + IF(conversation_id IS NULL, above.turn, 0) AS turn",
        )
        positions = (
            positions.where("ancestor IS NULL").unionByName(updated).hint("rebalance")
        )
    return positions

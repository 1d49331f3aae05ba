"""Compute digests from formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate, parse_turns, unescape

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "first_fault": pa.string(),
    }
)


def _digest_conversation(
    conv_id: int | None, rows: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    first_fault = None
    for row in rows:
        formatted = "".join(segment["text"] for segment in row["segments"])
        for role, text in parse_turns(formatted, template):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = unescape(
            "".join(segment["text"] for segment in row["segments"] if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        first_fault = first_fault or row["fault"]
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, (*values, first_fault), strict=True))


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return one digest row per conversation.

    ``turns_sha256`` covers role, LF, text, LF of every parsed turn, and ``loss_sha256`` covers all
    unescaped text included in the loss. SHA-256 must be computed sequentially, so each conversation
    is streamed through a single task, one turn at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*group, template)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(digest_batch), _DIGEST_SCHEMA)

    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))

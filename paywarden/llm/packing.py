"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on tokens, segments and loss tokens. The dot-product heuristic (Panigrahy, Talwar, Uyeda
and Wieder, 2011) fills one sequence at a time, always choosing the pending piece whose demand vector best aligns
with the remaining capacity. Each task packs bounded batches from its own partition, so there is no shuffle and no
source or group of duplicates can become a hot key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.tasks import (
    ColumnBatch,
    map_partitions,
    slice_batches,
    to_utf8_bytes,
)
from paywarden.llm.tokens import ID_TYPE, CachingTokenizer
from paywarden.operators.skew import skew_aware_join

POOL_EXAMPLES = 1024
PIECE_SCHEMA = "start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    An example that fits in one sequence is never split unless `max_padding` is set, in which case a larger gap is
    filled with a prefix of a pending piece.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_padding: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"limits must be positive: {self}")


class Piece(NamedTuple):
    """Token span [`start`, `end`) of an example whose first `prompt_tokens` tokens are masked from the loss."""

    example: int
    start: int
    end: int
    prompt_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        """The number of tokens, segments and loss tokens this piece requires."""
        return (
            self.end - self.start,
            1,
            max(0, self.end - max(self.start, self.prompt_tokens)),
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder. Either may be empty."""
        split_at = min(
            self.end,
            self.start + max_tokens,
            max(self.start, self.prompt_tokens) + max_loss_tokens,
        )
        return self._replace(end=split_at), self._replace(start=split_at)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    eos_id: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Pack all tokens of `examples` (integer `keys`, `text`) into sequences, returning the keys and PIECE_SCHEMA.

    Each example consists of the token IDs of `prompt_col` (if given), then those of its text, then `eos_id`. Only the
    prompt is masked, so the last `loss_tokens` of a piece contribute to the loss. `ids` are 32-bit little-endian.

    Null text is treated as empty, leaving only `eos_id`. Every row is an example, even with a null or duplicate ID.
    Long examples are split, ties go to the earlier row, other columns are ignored, and empty input produces empty
    output. All pieces of a sequence come from one task, so a task retry replaces whole sequences.
    """
    broadcast_tokenizer = examples.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        tokenizer, eos = None, np.array([eos_id], ID_TYPE)
        sequence_ids = count(TaskContext.get().partitionId() << 33)
        for batch in slice_batches(batches, max_rows=POOL_EXAMPLES):
            tokenizer = tokenizer or CachingTokenizer(broadcast_tokenizer.value)
            prompt_ids, text_ids = (
                tokenizer.encode(batch[name].to_pylist()) for name in ("prompt", "text")
            )
            token_ids = [
                np.concatenate([*parts, eos]) for parts in zip(prompt_ids, text_ids)
            ]
            unsplit_pieces = [
                Piece(i, 0, len(token_ids[i]), len(prompt_ids[i]))
                for i in range(len(batch))
            ]
            rows = []
            for sequence in fill_sequences(unsplit_pieces, limits):
                sequence_id, offset = next(sequence_ids), 0
                for piece in sequence:
                    example_tokens, (length, _, loss_tokens) = (
                        token_ids[piece.example],
                        piece.demand,
                    )
                    metadata = (
                        piece.example,
                        piece.start,
                        length,
                        loss_tokens,
                        len(example_tokens),
                        sequence_id,
                        offset,
                    )
                    rows.append(
                        (*metadata, example_tokens[piece.start : piece.end].tobytes())
                    )
                    offset += length
            example_indices, *columns = zip(*rows)
            yield *batch.select(keys).take(list(example_indices)).columns, *columns

    text_columns = to_utf8_bytes(prompt_col or F.lit("")).alias(
        "prompt"
    ), to_utf8_bytes("text").alias("text")
    schema = ", ".join([*[f"{key} bigint" for key in keys], PIECE_SCHEMA])
    return map_partitions(
        examples.select(*[F.col(key).cast("bigint") for key in keys], *text_columns),
        pack_partition,
        schema,
    )


def build_instruction_examples(
    conversations: DataFrame, response_role: str = "assistant"
) -> DataFrame:
    """Pair each response in `conversations` (`conv_id`, `turn`, `role`, `text`) with the previous turn as `prompt`.

    The join key is (`conv_id`, `turn`), so very long conversations do not cause skew. The prompt is null if the
    previous turn is missing or is itself a response, or if `conv_id` or `turn` is null. Duplicate prompt turns
    resolve to the minimum text, while duplicate responses are all retained. Other columns are ignored.
    """
    is_response = F.col("role").eqNullSafe(response_role)
    prompts_by_turn = conversations.filter(~is_response).groupBy(
        "conv_id", F.try_add("turn", F.lit(1)).alias("turn")
    )
    responses = conversations.filter(is_response).select("conv_id", "turn", "text")
    return skew_aware_join(
        responses,
        prompts_by_turn.agg(F.min("text").alias("prompt")),
        ["conv_id", "turn"],
        "left",
    )


def fill_sequences(
    examples: list[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack one batch of examples into sequences using the dot-product heuristic."""
    pieces = []
    for remainder in examples:
        while remainder.start < remainder.end:
            prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            pieces.append(prefix)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand for piece in pieces], float).T.copy()
    # Weight each dimension by its mean demand in the batch, normalising demand and remaining capacity by the limit.
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        sequence, available = [], capacity.copy()
        while available[0] and available[1]:
            scores = (weights * available) @ demands * pending
            feasible_scores = scores * (
                (demands[0] <= available[0]) & (demands[2] <= available[2])
            )
            if feasible_scores[best := feasible_scores.argmax()]:
                pending[best] = False
                sequence.append(pieces[best])
                available -= demands[:, best]
                continue
            if (
                limits.max_padding is not None
                and available[0] > limits.max_padding
                and pending[best := scores.argmax()]
            ):
                prefix, pieces[best] = pieces[best].cut(
                    int(available[0]), int(available[2])
                )
                demands[:, best] = pieces[best].demand
                sequence += [prefix] if prefix.start < prefix.end else []
            break
        yield sequence


def assemble_sequences(
    pieces: DataFrame, padded_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids` and ordered `segments` (`length`, `loss_tokens`).

    Token IDs are padded to `padded_length` unless the token count is already a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("tokens")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_ids = F.rpad(
        token_ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        F.when(F.bit_count("tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
        F.transform("parts", lambda part: part.dropFields("offset", "ids")).alias(
            "segments"
        ),
    )

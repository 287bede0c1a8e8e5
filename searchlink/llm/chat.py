"""Chat rendering from the perspective of every participant.

A dialogue of several speakers is rendered once per speaker: that speaker becomes the assistant, all
others become named users, and a mask marks the characters a model should learn, which are exactly
the assistant's own words and end marks. System turns keep their role in every rendering.

Long dialogues are cut into parts of a fixed number of turns by their turn numbers, so no task ever
holds a whole dialogue of unbounded length. Every part is rendered for everyone who speaks anywhere in
the dialogue, so a speaker's parts in order give the whole dialogue.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNNAMED = "unknown"


def render(turns: list[dict], speaker: str) -> tuple[str, list[dict[str, int]]]:
    """The text of ``turns`` with ``speaker`` as the assistant, and the character spans to learn."""
    pieces, mask, at = [], [], 0
    for t in turns:
        if t["role"] == SYSTEM:
            head = f"{START}system\n"
        elif t["role"] == speaker:
            head = f"{START}assistant\n"
        else:
            head = f"{START}user name={t['role']}\n"
        # A marker inside a turn is broken up, or its author could pose as someone else.
        body = t["text"].replace("<|", "<\u200b|") + END
        if t["role"] == speaker:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(pieces), mask


def rotate_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """One row per dialogue, part and speaker: ``conv_id``, ``part``, ``speaker``, ``text``, ``mask``, ``n_turns``.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Exact repeats of a turn count once; turns with
    equal numbers are ordered by role and text. A turn without a number goes to a part of its own (null)
    in that order, before all others; a null role speaks as ``unknown``, a null text is empty. Where a speaker
    is silent for a whole part, its mask is empty. A dialogue in which only the system speaks has nobody
    to learn from and gives no row; an empty table gives an empty result.
    """
    role = F.coalesce("role", F.lit(UNNAMED))
    turn = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = turns.select("conv_id", F.floor(F.col("turn") / part_turns).cast("long").alias("part"), turn.alias("said"))
    speakers = turns.select(F.col("conv_id").alias("of"), role.alias("speaker")).where(F.col("speaker") != SYSTEM).distinct()
    sides = said.select("conv_id", "part").distinct().join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    # The speakers come to the parts as further rows, so the texts are shuffled only once.
    parts = said.unionByName(sides, allowMissingColumns=True).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_set("said")).alias("turns"), F.sort_array(F.collect_set("speaker")).alias("speakers")
    )

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                cut = batch.slice(first, 500)
                rows = enumerate(zip(cut.column(2).to_pylist(), cut.column(3).to_pylist(), strict=True))
                for some in batched(((i, said, speaker) for i, (said, speakers) in rows for speaker in speakers), 1000):
                    source, said, speakers = zip(*some, strict=True)
                    texts, masks = zip(*map(render, said, speakers), strict=True)
                    take = pa.array(source, pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [cut.column(0).take(take), cut.column(1).take(take), pa.array(speakers, pa.string()), pa.array(texts, pa.string()),
                         pa.array(masks, mask_type), pa.array(map(len, said), pa.int64())],
                        names=["conv_id", "part", "speaker", "text", "mask", "n_turns"],
                    )

    conv = turns.schema["conv_id"].dataType.simpleString()
    return parts.mapInArrow(rotate, f"conv_id {conv}, part long, speaker string, text string, mask array<struct<start: int, end: int>>, n_turns long")

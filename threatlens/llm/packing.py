"""Best-fit packing of tokenized documents into sequences, planned over counts of lengths.

The plan places all pieces of one length at a time, longest first, each into the sequence with the
least room that still holds it. It works on runs of alike sequences, so its size follows the number
of lengths, not of documents. Each piece then takes the planned place of its rank within its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.documents import partitions_of, stored
from threatlens.llm.pieces import pieces
from threatlens.llm.workers import importable

END_OF_DOCUMENT = 0
SLOTS = "length long, first_rank long, last_rank long, sequence long, each long, room long"


def cut_documents(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each text's ids and the end mark, cut every ``limit`` ids."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = pieces(vocabulary), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join([*known.of_text(text or ""), end])
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    own = ids[at : at + 4 * limit]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return importable(docs).select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def plan_slots(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first_rank, last_rank, sequence, each, room)``.

    Ranks count from 0 within a length. ``each`` pieces in a row share a sequence, the first of them in
    ``sequence``, and start where ``room`` ids are left of ``limit``. ``counts`` has at most ``limit`` lengths.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    open_runs: list[tuple[int, int, int]] = []  # (room, first sequence, number of sequences), by room
    sequences = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            k = bisect_left(open_runs, (length, -1, -1))
            if k < len(open_runs):
                room, first, many = open_runs.pop(k)
            else:
                room, first = limit, sequences
                many = -(-left // (limit // length))
                sequences += many
            each = room // length
            full, rest = divmod(min(left, each * many), each)
            taken = full * each + rest
            slots.append((length, rank, rank + taken - 1, first, each, room))
            for room_left, start, n in (
                (room - each * length, first, full),
                (room - rest * length, first + full, int(rest > 0)),
                (room, first + full + (rest > 0), many - full - (rest > 0)),
            ):
                if n and room_left:
                    insort(open_runs, (room_left, start, n))
            left, rank = left - taken, rank + taken
    return slots


def pack(cut: DataFrame, limit: int = 2048) -> DataFrame:
    """``cut`` (see ``cut_documents``; it is read twice) with each piece's ``sequence_id`` and ``offset``."""
    groups = 4 * partitions_of(cut)
    dealt = cut.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    held = dealt.groupBy("length", "deal").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = held.withColumn("before", before).drop("n")
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = cut.sparkSession.createDataFrame(plan_slots(counts, limit), SLOTS).withColumnRenamed("length", "slot_length")
    within = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("within", F.row_number().over(within) - 1).join(starts, ["length", "deal"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within"))
    taken = (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    nth = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), taken).select(
        *cut.columns,
        (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.lit(limit) - F.col("room") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Pack every document into as few sequences of at most ``limit`` tokens as best fit finds.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row for each piece. A
    null or empty text is its end mark alone; repeated rows are packed each; an empty table gives none.
    """
    return pack(stored(cut_documents(docs, vocabulary, limit), "pieces"), limit)

"""Best-fit packing of token sequences into several permitted lengths.

Sequences are dealt into shards by a hash, so a shard holds a fair mix of
lengths and never more than about ``SHARD_ROWS`` pieces, however many there are.
Within a shard the longest pieces go first, each into the open bin that it
fills best.  If none has room, a bin of the size with the least cost per
expected token is opened.  At the end every bin shrinks to the smallest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.session import table_path

#: Permitted lengths in tokens.
LENGTHS = (1024, 2048, 4096, 8192)
SHARD_ROWS = 50_000


def sequence_cost(length: int) -> float:
    """Relative cost of a training sequence: linear layers plus attention."""
    return length * (1 + length / 32768)


def pack(sequences: DataFrame, lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Pack ``sequences`` (doc_id, n_tokens) into bins.

    Returns one row per piece: doc_id, start (first token of the piece in its
    document), n_tokens, bin_id, bin_start (its place in the bin), bin_length
    (the permitted length the bin was given) and bin_tokens (its contents).  A
    document longer than the largest length is cut into consecutive pieces, so
    every token is packed exactly once.  Null or zero lengths give no piece;
    rows that repeat a doc_id are packed one by one.
    """
    lengths = sorted(lengths)
    largest = lengths[-1]
    pieces = (sequences.where("n_tokens > 0")
              .select("doc_id", F.col("n_tokens").cast("long").alias("total"))
              .select("doc_id", "total", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.col("total") - 1, F.lit(largest).cast("long"))).alias("start"))
              .select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(largest)).alias("n_tokens")))
    count = sequences.where("n_tokens > 0").agg(F.sum(F.ceil(F.col("n_tokens") / largest))).first()[0] or 0
    shards = int(count) // SHARD_ROWS + 1

    def fill(shard: pd.DataFrame) -> pd.DataFrame:
        return _fill_shard(shard, lengths, cost)

    # Repeated rows have the same hash; the row number within the task spreads them.
    dealt = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(
        fill, "doc_id bigint, start bigint, n_tokens bigint, bin_id string, "
              "bin_start bigint, bin_length int, bin_tokens bigint")


def _fill_shard(shard: pd.DataFrame, lengths: list[int], cost: Callable[[int], float]) -> pd.DataFrame:
    shard = shard.sort_values(["n_tokens", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
    sizes = shard["n_tokens"].to_numpy()
    # Tokens in all pieces of at most a given length: what could still fill a gap.
    volume = np.cumsum(np.bincount(sizes, weights=sizes, minlength=lengths[-1] + 1))
    unplaced = float(sizes.sum())
    open_bins: dict[int, list[int]] = {}
    rooms: list[int] = []
    used: list[int] = []
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for row, size in enumerate(sizes.tolist()):
        unplaced -= size
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            def cost_per_token(length: int) -> float:
                return cost(length) / (size + min(length - size, volume[length - size], unplaced))
            room = min((length for length in lengths if length >= size), key=cost_per_token)
            chosen = len(used)
            used.append(0)
        bins[row], places[row] = chosen, used[chosen]
        used[chosen] += size
        room -= size
        if room:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append(chosen)
    contents = np.array(used, dtype=np.int64)
    final = np.array(lengths)[np.searchsorted(lengths, contents)]
    name = f"{shard['shard'].iloc[0]}-"
    return shard[["doc_id", "start", "n_tokens"]].assign(
        bin_id=[name + str(b) for b in bins], bin_start=places,
        bin_length=final[bins].astype("int32"), bin_tokens=contents[bins])


def byte_sequences(documents: DataFrame) -> DataFrame:
    """(doc_id, n_tokens) for a byte-level model: one token per UTF-8 byte."""
    return documents.select("doc_id", F.octet_length("text").cast("long").alias("n_tokens"))


def pack_texts(documents: DataFrame, lengths: Sequence[int] = LENGTHS,
               cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Pack the texts of ``documents`` (doc_id, text) for a byte-level model.

    Returns the columns of ``pack`` and ``tokens``, the UTF-8 bytes of each piece.  The
    pieces of a bin in the order of ``bin_start`` are one training sequence.  Null and
    empty texts have no tokens and give no piece.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.col("text").cast("binary").alias("bytes"))
    packed = pack(keyed.select(F.col("row_key").alias("doc_id"), F.octet_length("bytes").alias("n_tokens")), lengths, cost)
    # Repeated rows are packed one by one and share their bytes.
    return packed.withColumnRenamed("doc_id", "row_key").join(keyed.dropDuplicates(["row_key"]), "row_key").select(
        "doc_id", *packed.columns[1:], F.expr("substring(bytes, int(start) + 1, int(n_tokens))").alias("tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole documents table for a byte-level model."""
    return pack(byte_sequences(spark.read.parquet(table_path(folder, "documents"))))

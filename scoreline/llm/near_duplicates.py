"""Near-duplicate documents by an inverted join on MinHash coordinates.

Documents are posted under each (coordinate, value) of their MinHash
signature.  Two documents that share enough shingles collide in many
coordinates, so

1. values that only one document has are dropped, and with them every document
   left with fewer values than the match threshold;
2. the others are posted under their rarest values only (the prefix): two
   documents with enough collisions meet in at least one of those;
3. each posting list names a hub, its most central document.  Documents are
   compared with the hubs of their lists, never with the whole list, so a large
   group of copies gives one comparison per document and list;
4. a document that is too far from its hub can still be linked with another
   document of that hub.  Those few are compared with the hub's documents in
   blocks: collisions are counted on the prefix first, the rest is skipped
   unless the threshold is still in reach, and what remains is confirmed on the
   full shingle sets, held as differences from the hub.

Links feed a connected-components job.  Texts with equal shingle sets are one
node throughout, so exact copies cost nothing after the first step.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.components import connected_components
from scoreline.llm.shingles import WordHashes, mix, shingle_set
from scoreline.operators.sizing import broadcast_if_small
from scoreline.session import shared_root, table_path

COORDINATES = 40
#: Most that the chance of missing a pair right at the threshold may be.
MISSED = 0.00003
BLOCK = 2048
MAX_BROADCAST_ROWS = 2_000_000
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(percent: int) -> int:
    """Collisions that make a candidate: pairs at ``percent`` similarity rarely have fewer."""
    p, missed = percent / 100, 0.0
    for matches in range(COORDINATES):
        missed += comb(COORDINATES, matches) * p ** matches * (1 - p) ** (COORDINATES - matches)
        if missed > MISSED:
            return max(1, matches)
    return COORDINATES


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, text_hash.

    Documents are linked when ``100 * shared >= percent * union`` over their
    distinct five-word shingles; ``component_id`` is the smallest doc_id that
    links reach, and ``kept`` marks the document with that id.  A null or empty
    text has no shingles and no links.  Repeated rows are linked with one
    another; a row without doc_id takes part but never names a component unless
    no member has an id.  ``text_hash`` is ``xxhash64`` of the text.  Only
    ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    shared_root(spark)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketches = texts.mapInArrow(
        _sketch, "doc_id bigint, text_hash bigint, n_shingles bigint, node binary, signature array<bigint>"
    ).checkpoint()
    nodes = (sketches.where("n_shingles > 0").groupBy("node")
             .agg(F.min("text_hash").alias("text_hash"), F.first("signature").alias("signature")))
    members = _hub_members(nodes, least_matches(percent)).checkpoint()
    links = _links(members, _sets_of(texts, members), percent).checkpoint()
    components = connected_components(links)

    labelled = (sketches.select("doc_id", "n_shingles", "node", "text_hash")
                .join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = (labelled.where("n_shingles > 0").groupBy("component")
                .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("size"))
                .where("size > 1").drop("size"))
    component_id = F.coalesce("smallest", "doc_id")
    return (labelled.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component_id).alias("kept"), "text_hash"))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, nodes = [], []
        signatures = np.zeros((batch.num_rows, COORDINATES), dtype=np.uint64)
        for row, text in enumerate(batch["text"]):
            shingles = shingle_set(text.as_py(), hashes)
            sizes.append(len(shingles))
            nodes.append(_node(shingles))
            for start in range(0, len(shingles), 4096):
                lowest = (shingles[start:start + 4096, None] * _FACTORS).min(axis=0)
                signatures[row] = np.minimum(signatures[row], lowest) if start else lowest
        flat = pa.array(signatures.view(np.int64).ravel())
        offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * COORDINATES)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), batch["text_hash"], pa.array(sizes, pa.int64()),
             pa.array(nodes, pa.binary()), pa.ListArray.from_arrays(offsets, flat)],
            names=["doc_id", "text_hash", "n_shingles", "node", "signature"])


def _node(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _hub_members(nodes: DataFrame, matches: int) -> DataFrame:
    """(node, text_hash, signature, hub): each node with the hubs of its prefix lists."""
    postings = nodes.select("node", F.posexplode("signature").alias("coordinate", "value"))
    shared = (postings.groupBy("coordinate", "value").agg(F.count("*").alias("frequency"))
              .where("frequency > 1"))
    entry = F.struct("frequency", "coordinate", "value")
    prefixes = (postings.join(shared, ["coordinate", "value"])
                .groupBy("node")
                .agg(F.sort_array(F.collect_list(entry)).alias("entries"),
                     F.sum("frequency").alias("centrality"))
                .where(F.size("entries") >= matches)
                .select("node", "centrality",
                        F.explode(F.slice("entries", 1, F.size("entries") - matches + 1)).alias("entry"))
                .select("node", "centrality", "entry.coordinate", "entry.value"))
    hubs = (prefixes.groupBy("coordinate", "value")
            .agg(F.max(F.struct("centrality", "node")).alias("hub"), F.count("*").alias("size"))
            .where("size > 1").select("coordinate", "value", F.col("hub.node").alias("hub")))
    pairs = prefixes.join(hubs, ["coordinate", "value"]).select("node", "hub").distinct()
    return pairs.join(nodes, "node")


def _sets_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """(node, shingles) of the nodes that have a hub, made again from their texts."""
    wanted = broadcast_if_small(members.select("text_hash").distinct(), MAX_BROADCAST_ROWS)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py(), hashes) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_node, found), pa.binary()),
                 pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                names=["node", "shingles"])

    return (texts.join(wanted, "text_hash", "left_semi").select("text")
            .mapInArrow(sets, "node binary, shingles array<bigint>")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, other): links that connect every component of the full link graph."""
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    compared = (members.join(sets, "node").join(hub_sets, "hub")
                .select("hub", "node", "signature", F.size("shingles").alias("n"),
                        F.array_except("shingles", "hub_shingles").alias("extra"),
                        F.array_except("hub_shingles", "shingles").alias("missing"))
                .withColumn("linked", _similar(F.col("n") - F.size("extra"),
                                               F.col("n") + F.size("missing"), percent))
                .checkpoint())
    direct = compared.where("linked and node != hub").select("node", F.col("hub").alias("other"))

    # Only hubs with a document that is not linked to them need a second look.
    groups = (compared.groupBy("hub")
              .agg(F.count_if(~F.col("linked")).alias("loose"), F.count("*").alias("size"))
              .where("loose > 0 and size > 2")
              .select("hub", F.ceil(F.col("loose") / BLOCK).cast("int").alias("loose_blocks"),
                      F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    rows = compared.where("node != hub").join(broadcast_if_small(groups), "hub")
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["hub", "node", "signature", "n", "extra", "missing", "linked"]
    queries = (rows.where("not linked")
               .select(*columns, own("loose_blocks").alias("a"), every("blocks").alias("b"))
               .withColumn("query", F.lit(True)))
    against = (rows.select(*columns, own("blocks").alias("b"), every("loose_blocks").alias("a"))
               .withColumn("query", F.lit(False)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return _compare_block(group, percent)

    indirect = (queries.unionByName(against).groupBy("hub", "a", "b")
                .applyInPandas(compare, "node binary, other binary"))
    return direct.unionByName(indirect)


def _similar(shared: Column, union: Column, percent: int) -> Column:
    return 100 * shared >= percent * union


def _compare_block(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between documents far from their hub and the hub's other documents.

    With x and y as differences from hub h, shared(x, y) follows from the sizes
    and from the differences that x and y have in common.  A link is returned
    only if it joins two parts that were not connected yet, so the output grows
    with the documents and not with the pairs.
    """
    queries, others = group[group["query"]], group[~group["query"]]
    signatures = np.stack(others["signature"].to_numpy())
    names, sizes, linked = others["node"].to_numpy(), others["n"].to_numpy(), others["linked"].to_numpy()
    changes = [np.concatenate([extra, missing]) for extra, missing in zip(others["extra"], others["missing"])]
    lengths = np.array([len(c) for c in changes])
    elements = np.concatenate(changes)
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], np.repeat(np.arange(len(others)), lengths)[order]

    matches = least_matches(percent)
    prefix = COORDINATES - matches + 1
    places = {name: i for i, name in enumerate(names)}
    parts = np.where(linked, -1, np.arange(len(others)))
    left, right = [], []
    for node, signature, n, extra, missing in zip(*(queries[c] for c in ("node", "signature", "n", "extra", "missing"))):
        counts = (signatures[:, :prefix] == signature[:prefix]).sum(axis=1)
        rows = np.flatnonzero(counts > 0)
        counts = counts[rows] + (signatures[rows, prefix:] == signature[prefix:]).sum(axis=1)
        rows = rows[counts >= matches]
        own = np.concatenate([extra, missing])
        starts, ends = np.searchsorted(elements, own), np.searchsorted(elements, own, side="right")
        hits = [owners[s:e] for s, e in zip(starts, ends) if e > s]
        common = np.bincount(np.concatenate(hits), minlength=len(others))[rows] if hits else np.zeros(len(rows), int)
        differing = len(own) + lengths[rows] - 2 * common
        shared = (n + sizes[rows] - differing) // 2
        rows = rows[(100 * shared >= percent * (shared + differing)) & (names[rows] != node)]
        if node in places:
            rows = rows[parts[rows] != parts[places[node]]]
        joined, first = np.unique(parts[rows], return_index=True)
        left += [node] * len(first)
        right += list(names[rows[first]])
        if len(joined):
            if node in places:
                joined = np.append(joined, parts[places[node]])
            parts[np.isin(parts, joined)] = joined[0]
    return pd.DataFrame({"node": left, "other": right}, dtype=object)


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that stay, one id of each group linked from ``percent`` on, all columns kept."""
    gone = broadcast_if_small(
        near_duplicates(documents, percent).where("not kept")
        .select(F.col("doc_id").alias("gone_doc"), F.col("text_hash").alias("gone_text")), MAX_BROADCAST_ROWS)
    return documents.join(gone, documents["doc_id"].eqNullSafe(gone["gone_doc"])
                          & (F.xxhash64(documents["text"]) == gone["gone_text"]), "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components over the whole documents table."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))

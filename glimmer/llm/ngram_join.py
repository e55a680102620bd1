"""Set-similarity join of documents on word shingles by vertical partitioning.

All shingles are put into one global order, rarest first.  A document's
first shingles in that order (its prefix) must hold one that a similar
document has too, so most documents leave the join at once.  The order is
then cut into fragments.  Each fragment counts the overlaps of its own
shingles, and the partial counts are summed per pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.llm.graph import components, saved
from glimmer.llm.words import mix, shingle_sets
from glimmer.sources.tables import read_table

#: Shingles that one task indexes, and texts that one task compares with each other.
SHINGLES_PER_PART = 2_000_000
TEXTS_PER_BLOCK = 256
#: Bits of the order that say how common a shingle is; the rest are of its hash.
RARITY_BITS = 6


def _signature(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _long_column(values) -> pa.Array:
    return pa.array(np.asarray(values, np.int64))


def _sets(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """(doc_id, n, cls): the size of each document's set and a hash of the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _signature(s)) for s in shingle_sets(batch.column(1), width)]
            n, cls = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n.copy()), pa.array(cls.copy())], ["doc_id", "n", "cls"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, cls long")


def _shared_shingles(docs: DataFrame, text_column: str, width: int, parts: int) -> DataFrame:
    """(cls, key): shingles that two or more different sets hold, as places in the global order."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        held: list[np.ndarray] = []
        owners: list[int] = []

        def flush() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            own = np.repeat(np.array(owners, np.int64), [len(x) for x in held])
            part = ((tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            tokens, own, part = tokens[order], own[order], part[order]
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]).tolist()
            spans = list(zip(cuts, [*cuts[1:], len(part)]))
            held.clear()
            owners.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(part[cuts]), pa.array([tokens[a:b].tobytes() for a, b in spans], pa.binary()), pa.array([own[a:b].tobytes() for a, b in spans], pa.binary())],
                ["part", "tokens", "owners"],
            )

        size = 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                if len(shingles) and (cls := _signature(shingles)) not in done:
                    done.add(cls)
                    held.append(shingles)
                    owners.append(cls)
                    size += len(shingles)
                    if size >= SHINGLES_PER_PART // 2:
                        yield flush()
                        size = 0
        if held:
            yield flush()

    def shared(table: pa.Table) -> pa.Table:
        tokens = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("tokens")])
        owners = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("owners")])
        order = np.argsort(tokens)
        tokens, owners = tokens[order], owners[order]
        same = tokens[1:] == tokens[:-1]
        twice = np.r_[False, same] | np.r_[same, False]
        tokens, owners = tokens[twice], owners[twice]
        order = np.lexsort((owners, tokens))  # a set that several tasks met counts once
        tokens, owners = tokens[order], owners[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
        tokens, owners = tokens[new], owners[new]
        _, at, count = np.unique(tokens, return_inverse=True, return_counts=True)
        count = count[at] if len(at) else count
        keep = count > 1
        rarity = np.minimum(2 * np.log2(count[keep]), 2**RARITY_BITS - 1).astype(np.uint64)
        key = (rarity << np.uint64(63 - RARITY_BITS)) | (tokens[keep] >> np.uint64(RARITY_BITS + 1))
        return pa.table({"cls": owners[keep], "key": key.astype(np.int64)})

    dealt = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(deal, "part int, tokens binary, owners binary")
    return dealt.groupBy("part").applyInArrow(shared, "cls long, key long")


def _pivots(texts: DataFrame, fragments: int) -> list[int]:
    """Cuts of the global order that give each fragment about as many shingles."""
    fine = 63 - 16
    counts = texts.select(F.explode("keys").alias("key")).groupBy(F.shiftright("key", fine).alias("slot")).count().collect()  # 2**16 rows at most
    counts.sort()
    total, below, cuts = sum(c for _, c in counts), 0, []
    for slot, count in counts:
        if len(cuts) < fragments - 1 and below + count > total * (len(cuts) + 1) / fragments:
            cuts.append((slot + 1) << fine)
        below += count
    return cuts


def _partial_overlaps(table: pa.Table) -> pa.Table:
    """Overlap counts of every pair of a block within one fragment, as a matrix."""
    table = table.sort_by("cls")
    cls, side = table.column("cls").to_numpy(), table.column("side").to_numpy()
    keys = table.column("keys").combine_chunks()
    lengths = np.diff(keys.offsets.to_numpy())
    values, row = keys.flatten().to_numpy(), np.repeat(np.arange(len(cls)), lengths)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    wanted = count[column] > 1 if len(values) else np.zeros(0, bool)
    row, (_, column) = row[wanted], np.unique(column[wanted], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    total = np.zeros((len(left), len(right)), np.float32)
    step = 8192
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [lo, lo + step])
        held = np.zeros((len(cls), step), np.float32)
        held[row[a:b], column[a:b] - lo] = 1
        total += held[left] @ held[right].T
    first = {c: table.column(c)[:1] for c in ("cell", "i", "j")}
    return pa.table(first | {"cls": pa.array([cls.tobytes()]), "n": pa.array([table.column("n").to_numpy().tobytes()]), "side": pa.array([side.tobytes()]), "counts": pa.array([total.astype(np.int32).tobytes()])})


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        """Sum the fragments' counts per pair; each text's links, and the first text that links lead to."""
        cls, n, side = (np.frombuffer(table.column(c)[0].as_buffer(), t) for c, t in (("cls", np.int64), ("n", np.int64), ("side", np.int32)))
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        both = np.zeros(len(left) * len(right), np.int64)
        for part in table.column("counts"):
            both += np.frombuffer(part.as_buffer(), np.int32)
        both = both.reshape(len(left), len(right))
        linked = (100 * both >= percent * (n[left][:, None] + n[right][None, :] - both)) & (cls[left][:, None] != cls[right][None, :])
        links = np.zeros(len(cls), np.int64)
        links[left] += linked.sum(1)
        if side[0] != 2:
            links[right] += linked.sum(0)
        label = np.arange(len(cls))
        a, b = np.nonzero(linked)
        a, b = left[a], right[b]
        while True:
            old = label.copy()
            np.minimum.at(label, a, old[b])
            np.minimum.at(label, b, old[a])
            label = label[label]
            if (label == old).all():
                break
        found = links > 0
        return pa.table({"a": cls[found], "b": cls[label[found]], "links": links[found]})

    return run


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80, fragments: int = 4) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns a row for each row of ``docs``: (doc_id, n_shingles,
    component_id, n_links).  ``component_id`` is the smallest id reachable by
    links, ``n_links`` the number of other texts that the row's text links
    with; equal sets count as one text.

    The result is exact but for collisions of 64-bit hashes.  A null or empty
    text has an empty set and stays alone; a text of fewer than ``width``
    words is one shingle.  Rows with one id are judged each by their own
    text; a row without an id takes the component of its text, null if no
    row there has an id.  Other columns are ignored, and an empty table gives
    an empty result.
    """
    sets = saved(_sets(docs, id_column, text_column, width))
    total = sets.agg(F.sum("n")).first()[0] or 0
    texts = sets.where("n > 0").groupBy("cls").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))

    shared = _shared_shingles(docs, text_column, width, total // SHINGLES_PER_PART + 1)
    prefix = F.expr(f"n - (n * {percent} + 99) div 100 + 1 - (n - size(keys))")  # shingles that only one text has come first
    texts_left = saved(
        shared.groupBy("cls").agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .join(texts.select("cls", "n"), "cls").withColumn("prefix", prefix.cast("int")).where("prefix > 0")
    )
    firsts = texts_left.select("cls", F.explode(F.slice("keys", F.lit(1), F.col("prefix"))).alias("key"))
    hubs = firsts.groupBy("key").agg(F.min("cls").alias("hub"), F.count("*").alias("held")).where("held > 1")
    clusters = saved(components(firsts.join(hubs, "key").select(F.col("cls").alias("a"), F.col("hub").alias("b"))))

    sizes = clusters.groupBy("root").agg(F.count("*").alias("members"))
    small = sizes.where(F.col("members") <= TEXTS_PER_BLOCK).agg(F.sum("members")).first()[0] or 0
    cells = small // TEXTS_PER_BLOCK + 1
    blocks = F.expr(f"(members + {TEXTS_PER_BLOCK - 1}) div {TEXTS_PER_BLOCK}")
    placed = (
        texts_left.join(clusters.withColumnRenamed("node", "cls"), "cls").join(sizes, "root")
        .withColumn("blocks", blocks).withColumn("block", F.expr("pmod(xxhash64(cls, 7), blocks)"))
        # small clusters share a cell; a large one is compared block by block
        .withColumn("cell", F.when(F.col("blocks") == 1, F.expr(f"pmod(xxhash64(root), {cells})")).otherwise(F.col("root")))
        .withColumn("big", F.col("blocks") > 1)
    )
    cuts = [-1, *_pivots(texts_left, fragments), 2**63 - 1]
    pieces = F.array(*(F.struct(F.lit(k).alias("fragment"), F.expr(f"filter(keys, x -> x >= {a}L AND x < {b}L)").alias("keys")) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))))
    dealt = (
        placed.select("cell", "big", "cls", "n", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"), pieces.alias("pieces"))
        .select("cell", "big", "cls", "n", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                F.expr("CASE WHEN block = other THEN 2 WHEN block < other THEN 0 ELSE 1 END").alias("side"), F.explode("pieces").alias("piece"))
        .select("cell", "big", "i", "j", "cls", "n", "side", "piece.fragment", "piece.keys")
    )
    cell = [F.when(F.col("big"), F.xxhash64("cell", F.lit(1))).otherwise(F.col("cell")).alias("cell"), "i", "j"]
    counted = dealt.select(*cell, "cls", "n", "side", "fragment", "keys").groupBy("cell", "i", "j", "fragment").applyInArrow(
        _partial_overlaps, "cell long, i long, j long, cls binary, n binary, side binary, counts binary")
    links = saved(counted.groupBy("cell", "i", "j").applyInArrow(_links(percent), "a long, b long, links long"))

    roots = components(links).withColumnRenamed("node", "cls")
    joined = texts.join(roots, "cls", "left").join(links.groupBy(F.col("a").alias("cls")).agg(F.sum("links").alias("n_links")), "cls", "left").withColumn("root", F.coalesce("root", "cls"))
    smallest = joined.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    known = joined.join(smallest, "root").select("cls", "component_id", "n_links")
    return (
        sets.join(known, "cls", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def link_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return similar_texts(read_table(spark, table_root, "documents"))

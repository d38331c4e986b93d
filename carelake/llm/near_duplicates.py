"""Exact Jaccard similarity join of documents on word shingles, by prefix trees.

The join runs in three steps, each of which can only drop what provably has no partner:

1. Documents with equal shingle sets become one set. A set can have a similar one only if
   enough of its lowest-hashed shingles occur in another set, so most sets leave here.
2. Remaining sets that share one of their rarest shingles form a candidate group.
3. Within a group, sets are stored in a trie, most common shingles first. One walk over the
   trie compares it with many sets at once: each branch's overlap is counted once for all
   sets below it, and a branch is left when its remaining length cannot reach the threshold.

Large groups are split into blocks by size. Their blocks are first joined with themselves and
one common set, and then only with blocks that are not known to be linked yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import bytesets
from carelake.llm.components import component_labels
from carelake.session import fresh_dir

#: Shingles in one block of a candidate group.
BLOCK_SHINGLES = 1 << 18


def least_overlap(size, percent: int):
    """Fewest shingles that a set of ``size`` shares with any similar set."""
    return -(-percent * size // 100)


def least_sharing(size, percent: int):
    """Fewest of a set's ``low_part`` that occur in a similar set's ``low_part``."""
    return -(-least_overlap(size, percent) // 8)


def low_part(size: int, percent: int) -> int:
    """How many of a set's lowest-hashed shingles are looked up in other sets."""
    return min(size, size - least_overlap(size, percent) - (-size // 8))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set, the same for equal sets."""
    total = bytesets.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(bytesets.mix(np.array([total], np.uint64)).view(np.int64)[0])


def by_bucket(shingles: list[np.ndarray], owners: list[int], buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(bucket, shingles, owning sets) rows that send equal shingles to one bucket."""
    if not shingles:
        return
    owner = np.repeat(np.array(owners, np.int64), [len(s) for s in shingles])
    yield from owned_by_bucket(np.concatenate(shingles), owner, buckets)


def owned_by_bucket(values: np.ndarray, owner: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    for b, (own, owning) in bytesets.by_bucket(values, owner, buckets=buckets):
        yield b, own.tobytes(), owning.tobytes()


def gathered(batches) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a partition of ``by_bucket`` rows in order, with their owners."""
    values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for v, o in zip(batch.column("shingles").to_pylist(), batch.column("owners").to_pylist(), strict=True):
            if v is not None:
                values.append(np.frombuffer(v, np.uint64))
                owners.append(np.frombuffer(o, np.int64))
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(values)
    return values[order], owners[order]


def profile(documents: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Per document its set's id and size; per set, how many low shingles other sets have too."""

    def spread(batches):
        seen = 0
        for batch in bytesets.slices(batches):
            rows, low, owners, known = [], [], [], set()
            for doc, shingles in zip(
                batch.column("doc_id").to_pylist(), bytesets.shingle_sets(batch.column("text"), size), strict=True
            ):
                ident = set_id(shingles)
                rows.append((seen % buckets, doc, ident, len(shingles), None, None))
                seen += 1
                if len(shingles) and ident not in known:
                    known.add(ident)
                    low.append(shingles[: low_part(len(shingles), percent)])
                    owners.append(ident)
            rows += [(b, None, None, None, v, o) for b, v, o in by_bucket(low, owners, buckets)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), spread_types, strict=True)], spread_names
            )

    def count(batches):
        kept = []
        for batch in batches:
            documents = batch.filter(batch.column("set_id").is_valid())
            nulls = pa.nulls(len(documents), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [documents.column("doc_id"), documents.column("set_id"), documents.column("n"), nulls], names
            )
            kept.append(batch.filter(batch.column("set_id").is_null()))
        values, owners = gathered(kept)
        starts = bytesets.run_starts(values)
        if len(starts):
            shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
            sets, hits = np.unique(
                owners[np.repeat(shared, np.diff(np.r_[starts, len(values)]))], return_counts=True
            )
            nulls = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([nulls, pa.array(sets), nulls, pa.array(hits)], names)

    names = ["doc_id", "set_id", "n", "hits"]
    spread_names = ["bucket", "doc_id", "set_id", "n", "shingles", "owners"]
    spread_types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(spread, "bucket int, doc_id long, set_id long, n long, shingles binary, owners binary")
        .repartitionById(buckets, F.col("bucket"))
        .mapInArrow(count, "doc_id long, set_id long, n long, hits long")
    )


def stored_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(set_id, n, shingles) of the documents that stand for the wanted sets."""

    def shingled(batches):
        for batch in bytesets.slices(batches):
            sets = list(bytesets.shingle_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([set_id(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                ["set_id", "n", "shingles"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = texts.join(wanted.select("doc_id"), "doc_id", "left_semi").select("text")
    return sets.mapInArrow(shingled, "set_id long, n long, shingles binary").dropDuplicates(["set_id"])


BUCKET_SCHEMA = "bucket int, shingles binary, owners binary"


def bucket_rows(rows: Iterator[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    types = [pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["bucket", "shingles", "owners"]
    )


def candidate_links(sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Links (a, b) that connect all sets sharing a shingle of their rarest part.

    In any order of all shingles, two similar sets share one of their first
    ``n - least_overlap(n) + 1``. Here the order is by the number of sets with the shingle. So
    what no other set has comes first and need not be looked up, and a set with fewer shared
    shingles than any similar set would have drops out.

    Shingles first meet in the bucket of their own hash, where they are counted, and then in that
    of their set. Every exchange packs all that goes from one task to one bucket in one row.
    """
    names = ["bucket", "sets", "sizes", "times", "shingles"]

    def to_sets(sets: np.ndarray, *columns: tuple[str, np.ndarray]) -> pa.RecordBatch:
        """One row per bucket of sets, with the named columns of its sets."""
        rows = [
            {"bucket": b, "sets": own.tobytes()} | {n: c.tobytes() for (n, _), c in zip(columns, others, strict=True)}
            for b, (own, *others) in bytesets.by_bucket(sets.view(np.uint64), *[c for _, c in columns], buckets=buckets)
        ]
        fields = [("bucket", pa.int32()), *[(n, pa.binary()) for n in names[1:]]]
        return pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    def spread(batches):
        for batch in batches:
            low = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            yield bucket_rows(by_bucket(low, batch.column("set_id").to_pylist(), buckets))

    def size(batches):
        for batch in batches:
            sets, sizes = (batch.column(c).to_numpy() for c in ("set_id", "n"))
            yield to_sets(sets, ("sizes", sizes))

    def count(batches):
        values, owners = gathered(batches)
        times = bytesets.run_lengths(bytesets.run_starts(values), len(values))
        times = np.repeat(times, times)
        common = times > 1
        yield to_sets(owners[common], ("times", times[common]), ("shingles", values[common]))

    def rarest(batches):
        parts = {n: [np.zeros(0, np.uint64 if n == "shingles" else np.int64)] for n in ("all", *names[1:])}
        for batch in batches:
            for row in batch.to_pylist():
                known = {n: np.frombuffer(row[n], parts[n][0].dtype) for n in names[1:] if row[n] is not None}
                if "sizes" in known:
                    known["all"] = known.pop("sets")
                for n, values in known.items():
                    parts[n].append(values)
        ids, sets, sizes, times, shingles = (np.concatenate(parts[n]) for n in ("all", *names[1:]))
        order = np.lexsort((shingles, times, sets))
        sets, shingles = sets[order], shingles[order]
        starts = bytesets.run_starts(sets)
        found = bytesets.run_lengths(starts, len(sets))
        by_id = np.argsort(ids)
        least = least_overlap(sizes[by_id][np.searchsorted(ids[by_id], sets[starts])], percent)
        keep = np.arange(len(sets)) - np.repeat(starts, found) < np.repeat(found - least + 1, found)
        yield bucket_rows(owned_by_bucket(shingles[keep], sets[keep], buckets))

    def star(batches):
        values, owners = gathered(batches)
        starts = bytesets.run_starts(values)
        if len(starts):
            first = np.repeat(np.minimum.reduceat(owners, starts), bytesets.run_lengths(starts, len(values)))
            pairs = np.unique(np.stack([first, owners])[:, first != owners], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    dealt = lambda rows: rows.repartitionById(buckets, F.col("bucket"))
    of_sets = "bucket int, sets binary, sizes binary, times binary, shingles binary"
    shared = dealt(sets.select("set_id", "shingles").mapInArrow(spread, BUCKET_SCHEMA)).mapInArrow(count, of_sets)
    sized = sets.select("set_id", "n").mapInArrow(size, of_sets)
    low = dealt(shared.unionByName(sized)).mapInArrow(rarest, BUCKET_SCHEMA)
    return dealt(low).mapInArrow(star, "a long, b long")


class Trie:
    """Sets as paths of a compressed trie, most common members first.

    ``nodes`` holds, parents before children: parent, path members of the edge, the leaf's set
    or -1, and for the sets below: the smallest size, the most members below, the last set.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray):
        parent, depth, source, leaf, stack = [-1], [0], [0], [-1], [0]
        for i, path in enumerate(paths):
            shared = 0
            if i:
                both = min(len(path), len(paths[i - 1]))
                differ = np.flatnonzero(path[:both] != paths[i - 1][:both])
                shared = int(differ[0]) if len(differ) else both
            last = -1
            while depth[stack[-1]] > shared:
                last = stack.pop()
            if depth[stack[-1]] < shared:
                parent.append(stack[-1])
                depth.append(shared)
                source.append(i)
                leaf.append(-1)
                stack.append(len(parent) - 1)
                parent[last] = stack[-1]
            parent.append(stack[-1])
            depth.append(len(path))
            source.append(i)
            leaf.append(i)
            stack.append(len(parent) - 1)
        below = [[] for _ in parent]
        for node in range(1, len(parent)):
            below[parent[node]].append(node)
        order, todo = [], [0]
        while todo:
            node = todo.pop()
            order.append(node)
            todo += below[node]
        smallest = [1 << 60] * len(parent)
        longest, last = [0] * len(parent), [-1] * len(parent)
        for node in reversed(order):
            if leaf[node] >= 0:
                smallest[node] = min(smallest[node], int(sizes[leaf[node]]))
                longest[node] = max(longest[node], depth[node])
                last[node] = max(last[node], leaf[node])
            up = parent[node]
            if up >= 0:
                smallest[up] = min(smallest[up], smallest[node])
                longest[up] = max(longest[up], longest[node])
                last[up] = max(last[up], last[node])
        self.children = below
        self.nodes = [
            (
                parent[n],
                paths[source[n]][depth[parent[n]] if n else 0 : depth[n]],
                leaf[n],
                smallest[n],
                longest[n] - depth[n],
                last[n],
            )
            for n in range(len(parent))
        ]


def similar_sets(sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets, as numbers into ``sets``.

    ``labels`` may name known components; sets of equal label need no further pair.
    """
    labels = np.arange(len(sets)) if labels is None else np.unique(labels, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    values, inverse, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.int64)
    place[np.argsort(-times, kind="stable")] = np.arange(len(values))
    shared = int((times > 1).sum())
    paths = [np.sort(p[p < shared]) for p in np.split(place[inverse], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes, labels = [paths[i] for i in order], sizes[order], labels[order].copy()
    trie, found = Trie(paths, sizes), []
    step = max(1, (1 << 25) // max(1, shared))
    for low in range(0, len(sets), step):
        probes = np.arange(low, min(low + step, len(sets)))
        member = np.zeros((shared, len(probes)), np.uint8)
        for column, probe in enumerate(probes):
            member[paths[probe], column] = 1
        length = np.array([len(paths[p]) for p in probes])
        todo = [(0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while todo:
            node, alive, overlap = todo.pop()
            _, edge, leaf, smallest, remaining, last = trie.nodes[node]
            if len(edge):
                rows = member[edge] if len(alive) == len(probes) else member[np.ix_(edge, alive)]
                overlap = overlap + rows.sum(axis=0, dtype=np.int64)
            best = overlap + np.minimum(remaining, length[alive] - overlap)
            own = sizes[probes[alive]]
            keep = (best * (100 + percent) >= percent * (own + np.maximum(smallest, least_overlap(own, percent)))) & (
                probes[alive] < last
            )
            alive, overlap = alive[keep], overlap[keep]
            if not len(alive):
                continue
            if leaf >= 0:
                near = probes[alive]
                near = near[
                    (100 * overlap >= percent * (sizes[near] + sizes[leaf] - overlap)) & (labels[near] != labels[leaf])
                ]
                merged, first = np.unique(labels[near], return_index=True)
                found += [(order[near[i]], order[leaf]) for i in first.tolist()]
                labels[np.isin(labels, merged)] = labels[leaf]
            todo += [(child, alive, overlap) for child in trie.children[node]]
    return found


def linked_in_blocks(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found by one trie per ``block`` of (set_id, label, block) rows."""

    def join(block: pa.Table) -> pa.Table:
        ids, first = np.unique(block.column("set_id").to_numpy(), return_index=True)
        shingles = block.column("shingles").take(pa.array(first)).to_pylist()
        labels = block.column("label").to_numpy()[first]
        pairs = similar_sets([np.frombuffer(s, np.uint64) for s in shingles], percent, labels)
        a, b = (np.array([ids[p[i]] for p in pairs], np.int64) for i in (0, 1))
        return pa.table({"a": a, "b": b})

    rows = members.join(sets.select("set_id", "shingles"), "set_id")
    return rows.groupBy("block").applyInArrow(join, "a long, b long")


def similar_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets, searched within groups (node, label)."""
    sized = sets.select("set_id", "n").join(
        groups.select(F.col("node").alias("set_id"), F.col("label").alias("grp")), "set_id"
    )
    blocks = F.ceil(F.sum("n") / BLOCK_SHINGLES)
    grouped = sized.join(sized.groupBy("grp").agg(blocks.alias("blocks")), "grp").checkpoint()
    spread = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    label = F.col("set_id").alias("label")
    own = grouped.select("set_id", label, F.xxhash64("grp", spread).alias("block"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("i")
    centre = grouped.where("set_id = grp and blocks > 1").select("set_id", "grp", each)
    centre = centre.select("set_id", label, F.xxhash64("grp", "i").alias("block"))
    first = linked_in_blocks(sets, own.unionByName(centre), percent).checkpoint()
    large = grouped.where("blocks > 1").select("set_id", "n", "grp")
    if large.limit(1).count() == 0:
        return first
    return first.unionByName(links_between_blocks(sets, large, component_labels(first), percent))


def links_between_blocks(sets: DataFrame, large: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """The remaining links of groups that fill several blocks.

    Sets of one large component share blocks of their own, all others are mixed. Two blocks
    are joined unless both hold only sets of the same component.
    """
    known = large.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id")
    )
    weights = known.groupBy("grp", "label").agg(F.sum("n").alias("weight"))
    weights = weights.withColumn("pure", F.when(F.col("weight") >= BLOCK_SHINGLES, F.col("label")))
    parts = weights.groupBy("grp", "pure").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("parts"))
    placed = (
        known.join(weights.drop("weight"), ["grp", "label"])
        .join(parts.withColumnRenamed("pure", "p").withColumnRenamed("grp", "g"), F.expr("grp = g and pure <=> p"))
        .withColumn("part", F.xxhash64("pure", F.pmod(F.xxhash64("set_id"), F.col("parts"))))
        .select("grp", "set_id", "label", "pure", "part")
        .checkpoint()
    )
    kinds = placed.select("grp", "pure", "part").distinct()
    left, right = kinds.alias("l"), kinds.alias("r")
    pairs = left.join(right, F.expr("l.grp = r.grp and l.part <= r.part and not coalesce(l.pure = r.pure, false)"))
    pairs = pairs.select(F.col("l.grp").alias("grp"), F.col("l.part").alias("one"), F.col("r.part").alias("two"))
    sides = pairs.withColumn("block", F.xxhash64("grp", "one", "two"))
    sides = sides.select("grp", "block", F.explode(F.array_distinct(F.array("one", "two"))).alias("part"))
    return linked_in_blocks(sets, placed.join(sides, ["grp", "part"]).select("set_id", "label", "block"), percent)


def near_duplicate_classes(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents are linked when the Jaccard similarity of their sets of distinct
    ``size``-word shingles is at least ``percent`` percent. ``component_id`` is the smallest
    doc_id reachable over links. Words are lower-cased (A-Z) runs of non-blank characters; a
    text of fewer words is one shingle. Empty, blank and null texts have no shingles and form
    their own component. Repeated rows are kept, each with its class; rows with a null doc_id
    take part and get the class of their text. Other columns are ignored.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_dir(spark, "near-duplicates")
    profile(documents, size, percent, buckets).write.parquet(f"{folder}/profile")
    stored = spark.read.parquet(f"{folder}/profile")
    rows = stored.where("n is not null").select("doc_id", "set_id", "n")
    hits = stored.where("hits is not null").groupBy("set_id").agg(F.sum("hits").alias("hits"))
    distinct = rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    needed = F.ceil(F.ceil(F.col("n") * percent / 100) / 8)
    wanted = distinct.join(hits, "set_id").where(F.col("hits") >= needed)
    stored_sets(documents, wanted, size).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    groups = component_labels(candidate_links(sets, percent, buckets))
    labels = component_labels(similar_links(sets, groups, percent)).withColumnRenamed("node", "set_id")
    named = distinct.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    lowest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "label").select("set_id", "component_id")
    linked = rows.where("n > 0").join(named, "set_id").select("doc_id", "n", "component_id")
    alone = rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("n", "n_shingles")

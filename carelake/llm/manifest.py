"""A Merkle manifest of a dataset: one root hash for all rows, and proofs for single rows.

Every source's rows form a tree of SHA-256 hashes in runs of 16, and the sources' roots form
another. A parent keeps a copy of its hash state from before each child. To see what the root
would be with another child, the state before it goes on with the replacement and the children
to its right; those to its left are never hashed again.

Trees are built and walked in blocks of 16 runs. A block is one row, so no task needs a whole
source, and the path above a block is worked out once for all its members.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.bytesets import slices
from carelake.operators.ordering import numbered
from carelake.session import fresh_dir

#: Children of one parent, and nodes of one block (two levels).
FAN = 16
BLOCK = FAN * FAN
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf(text: Column) -> Column:
    """SHA-256 over a row's fields, each with its length in front, so that no two rows read alike."""
    parts = [text if c == "text" else F.col(c).cast("string") for c in FIELDS]
    told = [F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]
    return F.sha2(F.concat(*told), 256)


class Parent:
    """A run of child digests, the hash of all, and the hash state before each child."""

    def __init__(self, children: list[bytes]):
        self.children, self.states = children, []
        state = sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def right_of(self, slot: int) -> bytes:
        return b"".join(self.children[slot + 1 :])

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot]) + self.right_of(slot)

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """The parent's hash with another child at ``slot``."""
        state = self.states[slot].copy()
        state.update(replacement + self.right_of(slot))
        return state.hexdigest().encode()


def levels(nodes: list[bytes], whole_tree: bool) -> list[list[Parent]]:
    """The parents of a block, level by level: up to one root if the block is the whole tree, else two levels."""
    found = []
    while len(nodes) > 1 if whole_tree else len(found) < 2:
        found.append([Parent(nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)])
        nodes = [p.digest for p in found[-1]]
    return found


def blocks_of(nodes: DataFrame) -> DataFrame:
    """(tree, size, block, nodes, top) from (tree, size, place, node): blocks of neighbouring nodes."""

    def top(batches):
        for batch in batches:
            tops = []
            for size, nodes in zip(batch.column("size").to_pylist(), batch.column("nodes").to_pylist(), strict=True):
                above = levels([n.encode() for n in nodes], size <= BLOCK)
                tops.append(above[-1][0].digest.decode() if above else nodes[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())], [*batch.schema.names, "top"])

    ordered = F.transform(F.sort_array(F.collect_list(F.struct("place", "node"))), lambda n: n["node"])
    block = F.floor(F.col("place") / BLOCK).alias("block")
    grouped = nodes.groupBy("tree", "size", block).agg(ordered.alias("nodes"))
    return grouped.mapInArrow(top, "tree string, size long, block long, nodes array<string>, top string")


def grown(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The stored blocks of all trees, from the leaves up, until every tree has one top."""
    stored = []
    while True:
        path = f"{folder}/{len(stored)}"
        blocks_of(nodes).write.parquet(path)
        stored.append(nodes.sparkSession.read.parquet(path))
        open_trees = stored[-1].where(F.col("size") > BLOCK)
        if open_trees.limit(1).count() == 0:
            return stored
        nodes = open_trees.select(
            "tree",
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("block").alias("place"),
            F.col("top").alias("node"),
        )


PATH = "array<struct<slot: int, run: array<string>>>"


def no_path() -> dict[str, Column]:
    """The columns of a block with nothing above it."""
    return {"subroot": F.lit(None).cast("string"), "path": F.array().cast(PATH)}


def paths_of(blocks: DataFrame) -> DataFrame:
    """(tree, block, subroot, path) of the block below each member, from blocks with their own path.

    A path lists the runs that lead to the root, each with the place of the branch in it.
    """

    def walk(batches):
        for batch in slices(batches, 32):
            rows = []
            for row in batch.to_pylist():
                above = levels([n.encode() for n in row["nodes"]], row["size"] <= BLOCK)
                for place, node in enumerate(row["nodes"]):
                    path, at = [], place
                    for level in above:
                        run = [c.decode() for c in level[at // FAN].children]
                        path.append({"slot": at % FAN, "run": run})
                        at //= FAN
                    subroot = row["subroot"] or node
                    rows.append(
                        {
                            "tree": row["tree"],
                            "block": row["block"] * BLOCK + place,
                            "subroot": subroot,
                            "path": path + row["path"],
                        }
                    )
                if len(rows) >= 1024:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    run = pa.struct([("slot", pa.int32()), ("run", pa.list_(pa.string()))])
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("subroot", pa.string()), ("path", pa.list_(run))])
    return blocks.mapInArrow(walk, f"tree string, block long, subroot string, path {PATH}")


def with_paths(blocks: DataFrame, whole: DataFrame, partial: DataFrame | None) -> DataFrame:
    """Blocks with the path above them: ``whole`` has it for those that are a whole tree, ``partial`` for others.

    The tree's name may be NULL.
    """

    def joined(blocks: DataFrame, paths: DataFrame) -> DataFrame:
        above = paths.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), "subroot", "path")
        same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
        return blocks.join(above, same).drop("_tree", "_block")

    found = joined(blocks.where(F.col("size") <= BLOCK), whole)
    return found if partial is None else found.unionByName(joined(blocks.where(F.col("size") > BLOCK), partial))


def members(placed: DataFrame) -> DataFrame:
    """The leaves' blocks with their rows in order."""
    rows = F.sort_array(F.collect_list(F.struct("place", "doc_id", "leaf", "now")))
    block = F.floor(F.col("place") / BLOCK).alias("block")
    return placed.groupBy("tree", "size", block).agg(rows.alias("members"))


def checked(leaves: DataFrame, root: str) -> DataFrame:
    """Fold every row's present leaf into the root, from blocks of (doc_id, leaf, now) and their paths."""

    def fold(batches):
        for batch in slices(batches, 32):
            for row in batch.to_pylist():
                leaves = [m["leaf"].encode() for m in row["members"]]
                within = levels(leaves, row["size"] <= BLOCK)
                above = [(Parent([c.encode() for c in step["run"]]), step["slot"]) for step in row["path"]]
                above_siblings = b"".join(parent.siblings(slot) for parent, slot in above)
                out = []
                for place, member in enumerate(row["members"]):
                    node, proof, at = member["now"].encode(), sha256(), place
                    for level in within:
                        parent, slot = level[at // FAN], at % FAN
                        node = parent.fold(slot, node)
                        proof.update(parent.siblings(slot))
                        at //= FAN
                    proof.update(above_siblings)
                    for parent, slot in above:
                        node = parent.fold(slot, node)
                    top = row["subroot"]
                    out.append((member["doc_id"], member["leaf"], top, root, proof.hexdigest(), node.decode()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    types = [pa.int64(), *[pa.string()] * 5]
    found = leaves.mapInArrow(fold, "doc_id long, " + ", ".join(f"{n} string" for n in names[1:]))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest(documents: DataFrame, present: str = "text") -> DataFrame:
    """Hash all rows into one root, then check every row with its present text against it.

    ``documents`` has doc_id, source, lang, n_chars and text; the column ``present`` holds what a
    row's text is at the time of the check. Returns one row per document: doc_id, leaf, subroot
    (of its source), root, proof_sha256 (over all sibling hashes on the way to the root),
    folded_root (with the present text) and verified (whether that is the root).

    NULL differs from empty text and from every value. Rows without a source form a tree of
    their own. Repeated rows are kept; rows of one doc_id are ordered by their hash, those without
    a doc_id come first. An empty table gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "manifest")
    documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string").alias("tree"),
        leaf(F.col("text")).alias("leaf"),
        leaf(F.col(present)).alias("now"),
    ).write.parquet(f"{folder}/hashed")
    rows = spark.read.parquet(f"{folder}/hashed")
    placed = numbered(rows, ["tree"], ["doc_id", "leaf"], f"{folder}/leaves")
    within = grown(placed.select("tree", "size", "place", F.col("leaf").alias("node")), f"{folder}/within")
    tops = [level.where(F.col("size") <= BLOCK).select("tree", F.col("top").alias("node")) for level in within]
    sources = reduce(DataFrame.unionByName, tops).withColumn("all", F.lit(""))
    sources = numbered(sources, ["all"], ["tree"], f"{folder}/sources")
    across = grown(sources.select(F.col("all").alias("tree"), "size", "place", "node"), f"{folder}/across")
    root = across[-1].select("top").first()
    if root is None:
        return checked(members(placed).withColumns(no_path()), "")

    start = spark.createDataFrame([("", 0)], "tree string, block long").withColumns(no_path())
    to_source = None
    for level in reversed(across):
        if to_source is not None:
            to_source = to_source.withColumn("subroot", F.lit(None).cast("string"))
        to_source = paths_of(with_paths(level, start, to_source))
    of_source = to_source.select(F.col("block").alias("place"), "subroot", "path")
    whole = sources.join(of_source, "place").select("tree", F.lit(0).cast("long").alias("block"), "subroot", "path")
    partial = None
    for level in reversed(within[1:]):
        partial = paths_of(with_paths(level, whole, partial))
    return checked(with_paths(members(placed), whole, partial), root["top"])

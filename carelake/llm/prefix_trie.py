"""The prefix trie of conversations that branch off other conversations.

Many conversations start with turns of an earlier one. Here a conversation is its base's first
turns and then its own, but these sequences are never written out. A sequence has a fingerprint,
the sum of its turns' hashes times powers of a base by position. Fingerprints form a monoid: the
one of a head and a suffix follows from theirs, whatever the texts. So every prefix of every
rebuilt conversation gets its fingerprint from two stored running sums.

Prefixes of equal length and fingerprint are one node. Every prefix also carries a reference to
its last turn, the SHA-256 of role and text. If all prefixes of each node refer to the same turn,
all of them are equal from the first turn on; else the trie is built anew with other hashes.

Figures over a subtree need no walk. A node belongs to its smallest member, and a member's own
nodes are the last ones of its path. So each member adds the same two numbers, wherever its path
is looked at: the text on it that others own too, and whether it ends in a leaf of its own.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.joins import salted_join
from carelake.operators.ordering import join_segments, numbered
from carelake.session import fresh_dir

PRIME = (1 << 31) - 1
#: One fingerprint has a part for each of these bases.
BASES = (1_103_515_245, 1_664_525, 22_695_477, 69_069)
PARTS = range(len(BASES))
NODE = ["depth", "key1", "key2"]
#: Ids that travel as one text when the members that end in a node are hashed.
IDS_AT_ONCE = 512
STEP = 1024


def table(values: list[int]) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def power(part: int, exponent: Column) -> Column:
    """A base to a power below 2**30, modulo the prime."""
    result = None
    for digit in range(3):
        base = pow(BASES[part], STEP**digit, PRIME)
        known = table([pow(base, i, PRIME) for i in range(STEP)])
        factor = F.get(known, (F.floor(exponent / STEP**digit) % STEP).cast("int"))
        result = factor if result is None else result * factor % PRIME
    return result


def turn_hash(part: int, seed: int) -> Column:
    """A part's hash of the turn that ``ref`` refers to."""
    return F.pmod(F.xxhash64("ref", F.lit(part), F.lit(seed)), F.lit(PRIME))


def node_key(parts: list[Column]) -> list[Column]:
    return [(parts[i] * (1 << 31) + parts[i + 1]).alias(f"key{i // 2 + 1}") for i in (0, 2)]


def parent_key(seed: int) -> list[Column]:
    """depth, key1 and key2 of a node's parent: its fingerprint without the last turn."""
    packed = [F.col("key1"), F.col("key2")]
    parts = [F.shiftright(packed[i // 2], 31) if i % 2 == 0 else packed[i // 2].bitwiseAND(PRIME) for i in PARTS]
    depth = F.col("depth") - 1
    shorter = [F.pmod(parts[i] - turn_hash(i, seed) * power(i, depth) % PRIME, F.lit(PRIME)) for i in PARTS]
    return [depth.alias("depth"), *node_key(shorter)]


def own_sums(turns: DataFrame, seed: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every turn with running sums over its run, and every run with the sums before it.

    A run is what one task has of a conversation, so a very long one is added up by many tasks.
    """
    at = Window.partitionBy("part", "conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    sums = {f"sum{i}": F.sum(turn_hash(i, seed) * power(i, F.col("place")) % PRIME).over(at) for i in PARTS}
    turns.withColumns(sums | {"chars": F.sum("n_chars").over(at)}).write.parquet(folder)
    stored = turns.sparkSession.read.parquet(folder)
    names = [*sums, "chars"]
    runs = stored.groupBy("conv_id", "part", "size").agg(*[F.max_by(c, "place").alias(c) for c in names])
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = [F.coalesce(F.sum(F.col(c) % PRIME if c != "chars" else c).over(before), F.lit(0)) for c in names]
    return stored, runs.select("conv_id", "part", "size", *[e.alias(f"before_{c}") for e, c in zip(earlier, names, strict=True)])


def prefixes(turns: DataFrame, branches: DataFrame, seed: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every prefix of every rebuilt conversation as a stored row, and the runs that they come in.

    Prefixes: conv_id, part, the node's key, ref and n_chars of the last turn, chars (of all
    turns) and ends (whether it is the whole conversation). Runs: conv_id and part.
    """
    stored, runs = own_sums(turns, seed, f"{folder}/sums")
    longest = branches.agg(F.max("n_shared")).first()[0] or 0
    inside = stored.drop("size").where(F.col("place") < longest)
    sums = [((F.col(f"sum{i}") + F.col(f"before_sum{i}")) % PRIME).alias(f"sum{i}") for i in PARTS]
    chars = (F.col("chars") + F.col("before_chars")).alias("chars")
    turn = F.struct("place", *sums, chars, "ref", "n_chars")
    opening = join_segments(inside, runs, ["conv_id"]).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    every = runs.select("conv_id", "size").distinct()
    known = every.join(branches.dropDuplicates(["conv_id"]), "conv_id", "left").join(opening, "conv_id", "left")
    known = known.select(
        "conv_id", "size", "base_id", F.coalesce("n_shared", F.lit(0)).alias("n_shared"), F.col("turns").alias("own")
    )
    bases = opening.select(F.col("conv_id").alias("base_id"), F.col("turns").alias("of_base"))
    known = salted_join(known, bases, "base_id", "left", salt_by=["conv_id"])
    known = known.withColumn("head", F.coalesce(F.slice("of_base", 1, F.col("n_shared")), F.array()))
    known = known.withColumn("n_head", F.size("head"))

    def last(turns: str, length: Column, field: str) -> Column:
        return F.coalesce(F.get(turns, length - 1)[field], F.lit(0))

    skipped, missing = F.least("n_shared", F.size("own")), F.col("n_shared") - F.col("n_head")
    back = [table([pow(b, -i, PRIME) for i in range(longest + 1)]) for b in BASES]
    names = [*[f"sum{i}" for i in PARTS], "chars"]
    known = known.select(
        "conv_id",
        "head",
        "n_head",
        "n_shared",
        (F.col("n_head") + F.greatest(F.col("size") - F.col("n_shared"), F.lit(0))).alias("length"),
        *[last("head", F.col("n_head"), c).alias(f"head_{c}") for c in names],
        *[last("own", skipped, c).alias(f"skip_{c}") for c in names],
        *[F.get(back[i], missing.cast("int")).alias(f"back{i}") for i in PARTS],
    )
    known.write.parquet(f"{folder}/branches")
    known = turns.sparkSession.read.parquet(f"{folder}/branches")

    columns = ["conv_id", "part", *NODE, "ref", "n_chars", "chars", "ends"]
    ends = (F.col("depth") == F.col("length")).alias("ends")
    no_turn = F.struct(
        F.lit(-1).cast("long").alias("place"),
        *[F.lit(0).cast("long").alias(c) for c in names],
        F.lit("").alias("ref"),
        F.lit(0).cast("long").alias("n_chars"),
    )
    heads = known.select("conv_id", "length", F.explode(F.concat(F.array(no_turn), "head")).alias("t"))
    heads = heads.select("conv_id", F.lit(-1).alias("part"), (F.col("t.place") + 1).alias("depth"), "length", "t.*")
    heads = heads.select("*", *node_key([F.col(f"sum{i}") for i in PARTS]), ends).select(columns)

    # The own turns after the skipped ones, moved to their place behind the head.
    moved = join_segments(stored.drop("size"), runs.drop("size").join(known.drop("head"), "conv_id"), ["conv_id"])
    moved = moved.where(F.col("place") >= F.col("n_shared"))
    added = [F.pmod(F.col(f"sum{i}") + F.col(f"before_sum{i}") - F.col(f"skip_sum{i}"), F.lit(PRIME)) for i in PARTS]
    parts = [(F.col(f"head_sum{i}") + F.col(f"back{i}") * added[i] % PRIME) % PRIME for i in PARTS]
    own = moved.select(
        "conv_id",
        "part",
        (F.col("place") - F.col("n_shared") + F.col("n_head") + 1).alias("depth"),
        *node_key(parts),
        "ref",
        "n_chars",
        (F.col("head_chars") + F.col("before_chars") + F.col("chars") - F.col("skip_chars")).alias("chars"),
        "length",
    )
    heads.unionByName(own.select("*", ends).select(columns)).write.parquet(f"{folder}/prefixes")
    found = turns.sparkSession.read.parquet(f"{folder}/prefixes")
    return found, runs.select("conv_id", "part").unionByName(known.select("conv_id", F.lit(-1).alias("part")))


def id_lists_hashed(rows: DataFrame) -> DataFrame:
    """(node key, ends_sha256): SHA-256 of each node's conv_ids, ascending and comma-joined.

    The ids are sorted and joined to longer texts by many tasks. One task then hashes the texts
    of a node as they come, without holding them all.
    """

    def join(batches):
        for batch in batches:
            keys = list(zip(*[batch.column(c).to_pylist() for c in NODE], strict=True))
            ids, low, out = batch.column("conv_id").to_pylist(), 0, []
            for i in range(1, len(ids) + 1):
                if i == len(ids) or keys[i] != keys[low] or i - low == IDS_AT_ONCE:
                    out.append((*keys[low], ids[low], ",".join(map(str, ids[low:i]))))
                    low = i
            if out:
                columns = [pa.array(c) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [*NODE, "first", "ids"])

    def digest(batches):
        now, state, out = None, None, []

        def done():
            columns = list(zip(*out, strict=True)) or [()] * 4
            types = [pa.int64()] * 3 + [pa.string()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, [*NODE, "ends_sha256"])

        for batch in batches:
            keys = zip(*[batch.column(c).to_pylist() for c in NODE], strict=True)
            for key, ids in zip(keys, batch.column("ids").to_pylist(), strict=True):
                if key == now:
                    state.update(b",")
                else:
                    if now:
                        out.append((*now, state.hexdigest()))
                    now, state = key, sha256()
                state.update(ids.encode())
            yield done()
            out = []
        if now:
            out.append((*now, state.hexdigest()))
            yield done()

    key = "depth long, key1 long, key2 long"
    order = [*NODE, "conv_id"]
    texts = rows.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    texts = texts.mapInArrow(join, f"{key}, first long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, f"{key}, ends_sha256 string")


def verified_nodes(turns: DataFrame, branches: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Prefixes, their runs, the nodes, and the seed of the hashes that tell all nodes apart."""
    for seed in count():
        rows, runs = prefixes(turns, branches, seed, f"{folder}/{seed}")
        rows.groupBy(*NODE).agg(
            F.count(F.lit(1)).alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.min("ref").alias("ref"),
            (F.min("ref") == F.max("ref")).alias("equal"),
            F.first(F.col("chars") - F.col("n_chars")).alias("before"),
        ).write.parquet(f"{folder}/{seed}/nodes")
        nodes = turns.sparkSession.read.parquet(f"{folder}/{seed}/nodes")
        if nodes.where(~F.col("equal")).limit(1).count() == 0:
            return rows, runs, nodes, seed


def prefix_trie(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations, the empty one included.

    ``conversations`` has conv_id, turn, role and text. ``branches`` has conv_id, base_id and
    n_shared: the conversation is the first n_shared turns of its base (all, if there are fewer;
    none, if there is no such base), then its own turns after its first n_shared. One not listed
    is as it stands. A base's shared turns travel as one value, so n_shared should stay small.

    Returns conv_id (smallest member), depth, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves, saved_tokens (characters that members after the first need not store,
    in the whole subtree) and ends_sha256 (of the ids of the members that end here).

    Turns are ordered by turn, null first, and equal ones by the SHA-256 of role and text. Null
    role or text is empty text. Rows without conv_id take no part. Repeated rows are turns of
    their own. An empty table has no nodes. Other columns are ignored.
    """
    folder = fresh_dir(conversations.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256).alias("ref"),
        F.length(text).cast("long").alias("n_chars"),
    )
    turns.write.parquet(f"{folder}/turns")
    turns = conversations.sparkSession.read.parquet(f"{folder}/turns")
    turns = numbered(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), "ref"], f"{folder}/placed").drop("turn")
    branches = branches.select(F.col("conv_id").cast("long"), F.col("base_id").cast("long"), F.col("n_shared").cast("int"))
    rows, runs, nodes, seed = verified_nodes(turns, branches, folder)

    below = nodes.where("depth > 0").select(F.struct(*parent_key(seed)).alias("above"), "conv_id", "depth", "before")
    children = below.groupBy(*[F.col(f"above.{c}").alias(c) for c in NODE]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes.write.parquet(f"{folder}/counted")
    nodes = conversations.sparkSession.read.parquet(f"{folder}/counted")

    first = F.min_by(F.struct(*NODE, "ref", "before"), "depth")
    chains = nodes.groupBy("conv_id").agg(first.alias("first"), F.max(F.col("n_children") == 0).alias("leaf"))
    whole = rows.where("ends").select("conv_id", "chars", *NODE)
    shared = whole.join(chains, "conv_id", "left").select(
        "conv_id",
        F.coalesce("first.before", "chars").alias("reused"),
        F.coalesce(F.col("leaf").cast("long"), F.lit(0)).alias("leaf"),
    )
    spread = join_segments(rows, runs.join(shared, "conv_id"), ["conv_id"])
    saved = F.greatest(F.col("reused") - F.col("chars") + F.col("n_chars"), F.lit(0))
    totals = spread.groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_tokens"))

    named = lambda columns: F.concat_ws(",", *columns).alias("above")
    starts = chains.select("conv_id", "first.*").where("depth > 0")
    starts = starts.select(*NODE, named(parent_key(seed)))
    owners = nodes.where("n_children > 0").select(named([F.col(c) for c in NODE]), F.col("conv_id").alias("parent"))
    starts = salted_join(starts, owners, "above", salt_by=NODE).drop("above")

    found = nodes.join(totals, NODE).join(starts, NODE, "left").join(id_lists_hashed(whole), NODE, "left")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )

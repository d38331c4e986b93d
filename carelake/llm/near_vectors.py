"""Near-duplicate vectors of equal label, found by walking two cover trees at once.

On unit vectors, a cosine of at least t is a distance of at most r. A cover tree divides vectors
into balls around some of them, those into balls of half the radius, and so on; each node knows
how far its members really reach. For a pair of nodes, the distance of their centres and the two
reaches tell whether no members can be close, all must be, or the children have to be compared.
So a dense cluster is linked as a whole, and distant ones are left at their top.

A label with many vectors is cut into blocks of similar ones. Blocks out of reach of each other
are never joined. Equal vectors are one point with a weight.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import component_labels
from carelake.operators.joins import salted_join
from carelake.operators.ordering import numbered
from carelake.session import fresh_dir

#: Distinct vectors in one block.
BLOCK = 8192
#: Points compared with all others at once, and similarities held at once.
PROBES, CELLS = 256, 1 << 21
#: Balls below this radius are not divided, and bounds this near to the limit are looked into.
TINY, MARGIN = 1e-6, 1e-9
LABEL = ["label", "width"]


class CoverTree:
    """Nested balls over unit vectors; a node's members are a range of ``order``, its centre first."""

    def __init__(self, points: np.ndarray):
        self.points, self.order = points, np.arange(len(points))
        self.centre, self.low, self.high, self.reach = [0], [0], [len(points)], [2.0]
        self.children: dict[int, range] = {}
        todo = [(0, 2.0)]
        while todo:
            node, radius = todo.pop()
            low, high = self.low[node], self.high[node]
            balls = [self.order[low:high]]
            while len(balls) == 1 and radius > TINY and high - low > 1:
                radius /= 2
                balls = self.cover(balls[0], radius)
            if len(balls) == 1:
                continue
            self.order[low:high] = np.concatenate(balls)
            first = len(self.centre)
            for ball in balls:
                self.centre.append(ball[0])
                self.low.append(low)
                low += len(ball)
                self.high.append(low)
                nearness = points[ball] @ points[ball[0]] if len(ball) > 1 else np.ones(1)
                self.reach.append(float(np.sqrt(max(0.0, 2 - 2 * nearness.min()))) if len(ball) > 1 else 0.0)
                if len(ball) > 1:
                    todo.append((len(self.centre) - 1, radius))
            self.children[node] = range(first, len(self.centre))
        self.centre, self.low, self.high, self.reach = map(np.array, (self.centre, self.low, self.high, self.reach))

    def cover(self, left: np.ndarray, radius: float) -> list[np.ndarray]:
        """Balls of a radius that hold all of ``left``; no centre lies in another ball."""
        balls, least = [], 1 - radius * radius / 2
        while len(left):
            near = self.points[left[:PROBES]] @ self.points[left].T >= least
            near[np.arange(len(near)), np.arange(len(near))] = True
            covered, centres = np.zeros(len(near), bool), []
            for i in range(len(near)):
                if not covered[i]:
                    centres.append(i)
                    covered |= near[i, : len(near)]
            near = near[centres]
            held, ball = near.any(axis=0), near.argmax(axis=0)
            order = np.flatnonzero(held)[np.argsort(ball[held], kind="stable")]
            members = np.split(left[order], np.flatnonzero(np.diff(ball[order])) + 1)
            # A centre leads its ball, so that it is the centre of the next smaller one too.
            balls += [np.r_[left[c], m[m != left[c]]] for c, m in zip(centres, members, strict=True)]
            left = left[~held]
        return balls


class Links:
    """How much weight every point is linked with, and which points hang together."""

    def __init__(self, size: int):
        self.change, self.parent = np.zeros(size + 1), list(range(size))

    def add(self, low: np.ndarray, high: np.ndarray, weight: np.ndarray) -> None:
        np.add.at(self.change, low, weight)
        np.add.at(self.change, high, -weight)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def union(self, a: int, b: int) -> None:
        self.parent[self.find(int(a))] = self.find(int(b))

    def connect(self, linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Unite all linked pairs of a matrix; pairs that hang together by then are passed over."""
        while linked.any():
            rows = np.flatnonzero(linked.any(axis=1))
            for i, j in zip(left[rows].tolist(), right[linked[rows].argmax(axis=1)].tolist(), strict=True):
                self.union(i, j)
            roots = [np.array([self.find(i) for i in side.tolist()]) for side in (left, right)]
            linked = linked & (roots[0][:, None] != roots[1][None, :])


def link(one: CoverTree, two: CoverTree, weights: list[np.ndarray], least: float) -> Links:
    """All links between the points of two trees, or within one if both are the same.

    Points are numbered by their place in ``order``, those of a second tree after the first's.
    """
    same, shift = one is two, 0 if one is two else len(one.points)
    links, limit = Links(shift + len(two.points)), float(np.sqrt(2 - 2 * least))
    totals = [np.r_[0.0, np.cumsum(w[t.order])] for w, t in zip(weights, (one, two), strict=True)]

    def weight(side: int, nodes: np.ndarray) -> np.ndarray:
        tree = (one, two)[side]
        return totals[side][tree.high[nodes]] - totals[side][tree.low[nodes]]

    def whole(low: int, high: int) -> None:
        for i in range(low + 1, high):
            links.union(low, i)

    todo = [(0, 0)]
    while todo:
        a, b = todo.pop()
        if a not in one.children and b not in two.children:
            # Balls too small to divide: every pair counts for itself.
            rows, columns = np.arange(one.low[a], one.high[a]), np.arange(two.low[b], two.high[b])
            step = max(1, CELLS // len(columns))
            for low in range(0, len(rows), step):
                part = rows[low : low + step]
                linked = one.points[one.order[part]] @ two.points[two.order[columns]].T >= least
                if same and a == b:
                    linked &= part[:, None] < columns[None, :]
                links.add(part, part + 1, linked @ weights[0 if same else 1][two.order[columns]])
                links.add(columns + shift, columns + shift + 1, linked.T @ weights[0][one.order[part]])
                links.connect(linked, part, columns + shift)
            continue
        left = np.array(one.children.get(a, [a]))
        right = np.array(two.children.get(b, [b]))
        step = max(1, CELLS // len(right))
        for low in range(0, len(left), step):
            part = left[low : low + step]
            nearness = one.points[one.centre[part]] @ two.points[two.centre[right]].T
            apart = np.sqrt(np.maximum(0, 2 - 2 * nearness))
            reach = one.reach[part][:, None] + two.reach[right][None, :]
            single = reach == 0
            linked = np.where(single, nearness >= least, apart + reach <= limit - MARGIN)
            open_ = ~single & ~linked & (apart - reach <= limit + MARGIN)
            if same and a == b:
                later = part[:, None] < right[None, :]
                own = part[(one.high[part] - one.low[part]) > 1]
                dense = 2 * one.reach[own] <= limit - MARGIN
                for node in own[dense].tolist():
                    lows = np.arange(one.low[node], one.high[node])
                    links.add(lows, lows + 1, weight(0, np.array([node])) - weights[0][one.order[lows]])
                    whole(int(lows[0]), int(one.high[node]))
                todo += [(n, n) for n in own[~dense].tolist()]
                linked, open_ = linked & later, open_ & later
            rows, columns = linked.any(axis=1), linked.any(axis=0)
            links.add(one.low[part], one.high[part], linked @ weight(1, right))
            links.add(two.low[right] + shift, two.high[right] + shift, linked.T @ weight(0, part))
            for node in part[rows].tolist():
                whole(int(one.low[node]), int(one.high[node]))
            for node in right[columns].tolist():
                whole(int(two.low[node]) + shift, int(two.high[node]) + shift)
            links.connect(linked, one.low[part], two.low[right] + shift)
            i, j = np.nonzero(open_)
            todo += zip(part[i].tolist(), right[j].tolist(), strict=True)
    return links


def unit(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as vectors of length one; scaled first, so that squares stay finite."""
    values = np.array(vectors.combine_chunks().flatten().to_numpy(), float).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """(label, width, same, vec_id, copies, vector): one row for all equal vectors of a label."""
    return rows.where("same is not null").groupBy(*LABEL, "same").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")
    )


def direction() -> Column:
    """The four components of a vector that say most of its direction, with their signs.

    Vectors that are near each other mostly agree in them, so sorting by them makes compact blocks.
    """
    sized = F.transform("vector", lambda x, i: F.struct(-F.abs(x), F.when(x < 0, -i - 1).otherwise(i + 1).alias("axis")))
    return F.transform(F.slice(F.sort_array(sized), 1, 4), lambda c: c["axis"])


def joined_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """(label, width, one, two): every block with itself and with the later ones within reach."""

    def ball(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        points = unit(rows.column("vector"))
        centre = points.mean(axis=0)
        reach = float(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))
        columns = [pa.array([k.as_py()]) for k in key]
        return pa.table([*columns, pa.array([centre.tolist()]), pa.array([reach])], names)

    names = [*LABEL, "block", "centre", "reach"]
    schema = "label string, width long, block long, centre array<double>, reach double"
    balls = blocks.where(F.col("size") > BLOCK).groupBy(*LABEL, "block").applyInArrow(ball, schema)
    one, two = balls.alias("one"), balls.alias("two")
    gap = F.zip_with("one.centre", "two.centre", lambda x, y: (x - y) * (x - y))
    gap = F.sqrt(F.aggregate(gap, F.lit(0.0), lambda total, x: total + x))
    within = gap <= F.col("one.reach") + F.col("two.reach") + float(np.sqrt(2 - 2 * least)) + MARGIN
    same = [F.col(f"one.{c}") == F.col(f"two.{c}") for c in LABEL]
    near = one.join(two, reduce(and_, same, (F.col("one.block") < F.col("two.block")) & within))
    near = near.select(*[F.col(f"one.{c}") for c in LABEL], F.col("one.block").alias("one"), F.col("two.block").alias("two"))
    return blocks.select(*LABEL, F.col("block").alias("one"), F.col("block").alias("two")).distinct().unionByName(near)


def linked_vectors(blocks: DataFrame, least: float) -> DataFrame:
    """(same, vec_id, links, with_id) of all linked vectors: the weight they are linked with, and one of their component."""

    def join(rows: pa.Table) -> pa.Table:
        blocks = rows.column("block").to_numpy()
        sides = [rows.filter(pa.array(blocks == b)) for b in np.unique(blocks)]
        trees = [CoverTree(unit(s.column("vector"))) for s in sides]
        weights = [s.column("copies").to_numpy().astype(float) for s in sides]
        links = link(trees[0], trees[-1], [weights[0], weights[-1]], least)
        order = np.concatenate([t.order + low for t, low in zip(trees, (0, len(sides[0])), strict=False)])
        members = pa.concat_tables(sides).take(pa.array(order))
        ids, found = members.column("vec_id").to_numpy(), np.rint(np.cumsum(links.change)[:-1]).astype(np.int64)
        linked = np.flatnonzero(found > 0)
        roots = np.array([links.find(i) for i in linked.tolist()], np.int64)
        return pa.table(
            {
                "same": members.column("same").take(pa.array(linked)),
                "vec_id": ids[linked],
                "links": found[linked],
                "with_id": ids[roots],
            }
        )

    pairs = joined_blocks(blocks, least)
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("one", "two"))))
    rows = blocks.join(sides, [*LABEL, "block"]).select(*LABEL, "one", "two", "block", "same", "vec_id", "copies", "vector")
    return rows.groupBy(*LABEL, "one", "two").applyInArrow(join, "same string, vec_id long, links long, with_id long")


def near_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Which vectors of the same label have a cosine of at least ``least``.

    Returns one row per row of ``embeddings`` (vec_id, embedding, label): vec_id, n_links (other
    rows linked directly), component_id (smallest vec_id reachable over links, its own included)
    and kept (whether that is its own).

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing,
    nor do rows without a label or vec_id; vectors of different lengths are not compared. Each
    repeated row is a vector of its own. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    folder = fresh_dir(spark, "near-vectors")
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = finite & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    label, width = F.col("label").cast("string").alias("label"), F.size("embedding").cast("long").alias("width")
    hashes = [F.xxhash64(vector, F.col("label"), F.lit(i)).cast("string") for i in range(2)]
    same = F.when(usable, F.concat_ws(",", *hashes)).alias("same")
    rows = embeddings.select(F.col("vec_id").cast("long"), label, width, same, vector.alias("vector"))
    distinct_vectors(rows).write.parquet(f"{folder}/distinct")
    points = spark.read.parquet(f"{folder}/distinct").withColumn("direction", direction())
    placed = numbered(points, LABEL, ["direction", "vec_id"], f"{folder}/placed").drop("direction")
    linked_vectors(placed.withColumn("block", F.floor(F.col("place") / BLOCK)), least).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    labels = component_labels(links.select(F.col("vec_id").alias("a"), F.col("with_id").alias("b")))
    counts = links.groupBy("same").agg(F.sum("links").alias("links"))
    found = points.select("same", "vec_id", "copies").join(counts, "same", "left")
    found = found.join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "same",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("label", "vec_id").alias("component_id"),
    )
    result = salted_join(rows.select("vec_id", "same"), found, "same", "left", salt_by=["vec_id"])
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )

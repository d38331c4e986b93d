"""Benchmark passages in training texts, found with a positional inverted index.

The index is distributed by documents: every row is the index of some neighbouring documents,
with the sorted hashes of their words and, for each word, its positions. Phrases are looked up
in blocks of bounded size. Within an index row a phrase starts from the positions of its rarest
word there, moved back by the word's place in the phrase, and intersects them with those of
its other words, rarest first.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import bytesets

#: Benchmark items, at most about, that are cut into phrases at once.
ITEMS_PER_PASS = 50_000

INDEX_SCHEMA = (
    "doc_ids array<long>, first_words array<long>, terms binary, term_starts binary, positions binary"
)


def hashed_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, first word of each row) for chunks of a text column."""
    data, offsets = bytesets.text_buffer(column)
    for low, high in bytesets.chunks(data, offsets):
        part = bytesets.LOWER[data[offsets[low] : offsets[high]]]
        starts, ends, first = bytesets.words(part, offsets[low : high + 1] - offsets[low], bytesets.ALPHANUMERIC)
        yield low, high, bytesets.word_hashes(part, starts, ends), first


def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``positional_index`` for batches of doc_id and text."""
    for batch in batches:
        ids = batch.column("doc_id")
        for low, high, hashes, first in hashed_words(batch.column("text")):
            order = np.argsort(hashes, kind="stable").astype(np.int32)
            values = hashes[order]
            starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else order
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids.slice(low, high - low).to_pylist()], pa.list_(pa.int64())),
                    pa.array([first], pa.list_(pa.int64())),
                    pa.array([values[starts].tobytes()], pa.binary()),
                    pa.array([starts.astype(np.int32).tobytes()], pa.binary()),
                    pa.array([order.tobytes()], pa.binary()),
                ],
                ["doc_ids", "first_words", "terms", "term_starts", "positions"],
            )


def ids_and_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def positional_index(documents: DataFrame) -> DataFrame:
    """One row per megabyte of documents: their ids and first word numbers, and for every
    distinct word its hash and sorted word numbers.

    Words are lower-cased (A-Z) runs of ASCII letters and digits and of all non-ASCII
    characters. Null and empty texts are kept without words.
    """
    return ids_and_texts(documents).mapInArrow(index_rows, INDEX_SCHEMA)


@dataclass(frozen=True)
class Index:
    """One row of the positional index, unpacked."""

    first: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    positions: np.ndarray

    @classmethod
    def unpack(cls, row: dict) -> Index:
        first = np.array(row["first_words"], np.int64)
        starts = np.frombuffer(row["term_starts"], np.int32).astype(np.int64)
        positions = np.frombuffer(row["positions"], np.int32)
        return cls(first, np.frombuffer(row["terms"], np.uint64), np.r_[starts, len(positions)], positions)

    def postings(self, term: int) -> np.ndarray:
        """The sorted word numbers of a term given by its place among the row's terms."""
        return self.positions[self.starts[term] : self.starts[term + 1]]

    def places(self, words: np.ndarray) -> np.ndarray:
        """Each word hash's place among the row's terms, or -1."""
        if not len(self.terms):
            return np.full(words.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def within_text(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Those starts whose whole span of ``length`` words lies in one document."""
        starts = starts[(starts >= 0) & (starts + length <= self.first[-1])]
        doc = np.searchsorted(self.first, starts, side="right")
        return starts[starts + length <= self.first[doc]]

    def phrase(self, places: np.ndarray) -> np.ndarray:
        """Word numbers at which the phrase of these terms starts."""
        counts = self.starts[places + 1] - self.starts[places]
        order = np.argsort(counts, kind="stable")
        starts = self.postings(places[order[0]]).astype(np.int64) - order[0]
        for offset in order[1:]:
            if not len(starts):
                break
            postings = self.postings(places[offset])
            at = np.searchsorted(postings, starts + offset)
            starts = starts[postings[np.minimum(at, len(postings) - 1)] == starts + offset]
        return self.within_text(starts, len(places))

    def near(self, places: np.ndarray, within: int) -> np.ndarray:
        """Word numbers of the rarest term that have all others at most ``within`` words away."""
        counts = self.starts[places + 1] - self.starts[places]
        order = np.argsort(counts, kind="stable")
        centres = self.postings(places[order[0]]).astype(np.int64)
        doc = np.searchsorted(self.first, centres, side="right")
        low, high = np.maximum(self.first[doc - 1], centres - within), np.minimum(self.first[doc], centres + within + 1)
        keep = np.ones(len(centres), bool)
        for other in order[1:]:
            postings = self.postings(places[other])
            keep &= np.searchsorted(postings, low) < np.searchsorted(postings, high)
        return centres[keep]


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases by length, each with the numbers of the items that hold it."""

    by_length: dict[int, tuple[np.ndarray, list[list[int]]]]


def item_phrases(items: list[tuple[int, str | None]], window: int) -> Phrases:
    """All runs of ``window`` words of the items; a shorter item is one phrase."""
    found: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
    texts = pa.array([t for _, t in items], pa.string())
    for low, high, hashes, first in hashed_words(texts):
        for row in range(low, high):
            own = hashes[first[row - low] : first[row - low + 1]]
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if size else 0):
                found[size][own[i : i + size].tobytes()].add(items[row][0])
    return Phrases(
        {
            size: (
                np.frombuffer(b"".join(phrases), np.uint64).reshape(-1, size),
                [sorted(owners) for owners in phrases.values()],
            )
            for size, phrases in found.items()
        }
    )


def phrase_hits(documents: DataFrame, blocks: list[Phrases]) -> DataFrame:
    """(doc_id, n_words, hits, items) per document.

    ``hits`` holds the numbers of words inside any occurrence, ``items`` the items with one.
    Each row of the positional index is built, searched for every block of phrases and summed up
    by the same Python worker. Steps of their own would each keep one more worker per task.
    """
    context = documents.sparkSession.sparkContext
    shared = [context.broadcast(phrases) for phrases in blocks]

    def search(held: Index) -> tuple[np.ndarray, np.ndarray]:
        """The (start, end) words of all occurrences, and the (document, item) pairs with one."""
        spans, owned = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
        for phrases in shared:
            for size, (words, owners) in phrases.value.by_length.items():
                places = held.places(words)
                for i in np.flatnonzero((places >= 0).all(axis=1)).tolist():
                    starts = held.phrase(places[i])
                    docs = np.unique(np.searchsorted(held.first, starts, side="right") - 1)
                    spans.append(np.stack([starts, starts + size], axis=1))
                    owned += [np.stack([docs, np.full(len(docs), o)], axis=1) for o in owners[i]]
        return np.concatenate(spans), np.unique(np.concatenate(owned), axis=0)

    def find(batches):
        for batch in index_rows(batches):
            for row in batch.to_pylist():
                spans, owned = search(Index.unpack(row))
                first = np.array(row["first_words"], np.int64)
                depth = np.zeros(first[-1] + 1, np.int64)
                np.add.at(depth, spans[:, 0], 1)
                np.add.at(depth, spans[:, 1], -1)
                inside = np.flatnonzero(np.cumsum(depth) > 0)
                cuts = np.searchsorted(inside, first)
                items = defaultdict(list)
                for doc, item in owned.tolist():
                    items[doc].append(item)
                docs = range(len(row["doc_ids"]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.diff(first), pa.int64()),
                        pa.array([inside[cuts[d] : cuts[d + 1]] - first[d] for d in docs], pa.list_(pa.int64())),
                        pa.array([items.get(d, []) for d in docs], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_words", "hits", "items"],
                )

    return ids_and_texts(documents).mapInArrow(find, "doc_id long, n_words long, hits array<long>, items array<long>")


def near_terms(index: DataFrame, terms: list[str], within: int) -> DataFrame:
    """(doc_id, position) of the rarest of ``terms`` where all others are within some words."""
    hashes = np.concatenate([h for _, _, h, _ in hashed_words(pa.array(terms, pa.string()))])

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                held = Index.unpack(row)
                places = held.places(hashes)
                found = held.near(places, within) if len(places) and (places >= 0).all() else np.zeros(0, np.int64)
                doc = np.searchsorted(held.first, found, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc_ids"][d] for d in doc], pa.int64()),
                        pa.array(found - held.first[doc], pa.int64()),
                    ],
                    ["doc_id", "position"],
                )

    return index.mapInArrow(search, "doc_id long, position long")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per document, its words inside benchmark passages and the items these come from.

    A passage is any run of ``window`` words of an item, or the whole of a shorter one. Returns
    doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids, sorted as text and joined
    by commas), contaminated (at least a twentieth of the words are hit) and items. Items with a
    null id are left out; null texts have no words. Documents with repeated or null ids are
    judged one by one. An empty benchmark hits nothing.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    passes = -(-items.count() // ITEMS_PER_PASS)
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, passes)))
    blocks = [item_phrases([tuple(r) for r in items.where(share == k).collect()], window) for k in range(passes)]
    found = phrase_hits(documents, blocks)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"),
        "items",
    )

"""Passages that repeat across documents, found by sorting suffixes.

A byte is a repeat if a 50-byte window around it also starts in a document of smaller id. The
windows of a document fall into runs with the same lowest-hashed 24 bytes (their anchor); equal
windows have equal anchors. First only anchors are exchanged, to find those of several
documents. Then the text of their runs is brought together by anchor, and its suffixes are
sorted, so that equal windows stand next to each other.

The sort is deep-shallow: keys of eight bytes order the suffixes to a shallow depth, and the
groups that are still equal there are finished by blind tries, which compare each member only
with the group's first one and branch where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import bytesets

ANCHOR = 24
SHALLOW = 16
CHUNK_BYTES = 1_000_000
#: Where the highest differing byte of two eight-byte words changes.
BYTE_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)
#: Windows sorted at once in a task; a single anchor's windows stay together.
WINDOWS_AT_ONCE = 1 << 19


def words_of_eight(data: np.ndarray) -> np.ndarray:
    """At every byte, the next eight bytes as a big-endian number; zeros follow the end."""
    value = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step, shift in ((1, 8), (2, 16), (4, 32)):
        value[:-step] = (value[:-step] << np.uint64(shift)) | value[step:]
    return value[: len(data)]


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``length`` bytes, the lowest hash of the 24-byte strings in it."""
    value, count = words_of_eight(data), len(data) - ANCHOR + 1
    hashes = np.zeros(count, np.uint64)
    for start in range(0, ANCHOR, 8):
        hashes = hashes * bytesets.BASE + value[start : start + count]
    hashes = bytesets.mix(hashes)
    width, span = 1, length - ANCHOR + 1
    while 2 * width <= span:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[: len(hashes) - (span - width)], hashes[span - width :]) if span > width else hashes


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, anchor, start, end) of every run of windows with one anchor; ``end`` is the first
    start after the run. Texts shorter than a window have none."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    value = anchors(data, length)
    starts = np.arange(len(value))
    row = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + length <= offsets[row + 1]
    new = np.r_[True, (value[1:] != value[:-1]) | (row[1:] != row[:-1])] & inside
    first = np.flatnonzero(new)
    last = np.minimum(np.r_[first[1:], len(value)], offsets[row[first] + 1] - length + 1)
    return row[first], value[first], first, last


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``length`` bytes, and for each
    place in that order whether its suffix differs from the one before."""
    keys, count = words_of_eight(data), len(starts)
    order, new = np.arange(count), np.zeros(count, bool)
    new[:1] = True

    def arrange(members: np.ndarray, columns: list[np.ndarray]) -> None:
        """Sort the members within their groups by the columns, and mark new groups."""
        group = np.cumsum(new)[members]
        inner = np.lexsort((*columns[::-1], group))
        order[members] = order[members][inner]
        changed = np.zeros(len(members), bool)
        for column in columns:
            sorted_column = column[inner]
            changed[1:] |= sorted_column[1:] != sorted_column[:-1]
        new[members] |= changed & (np.r_[-1, group[:-1]] == group)

    def unsettled(done: np.ndarray) -> np.ndarray:
        alone = new & np.r_[new[1:], True]
        return np.flatnonzero(~alone & ~done)

    settled = np.zeros(count, bool)
    for depth in range(0, min(SHALLOW, length), 8):
        members = unsettled(settled)
        if len(members):
            key = keys[starts[order[members]] + depth] >> np.uint64(8 * max(0, depth + 8 - length))
            arrange(members, [key])
    while length > SHALLOW and len(members := unsettled(settled)):
        heads = np.flatnonzero(new)
        leader = starts[order[heads[np.cumsum(new)[members] - 1]]]
        own = starts[order[members]]
        differs = np.full(len(members), length)
        byte = np.zeros(len(members), np.int64)
        above = np.zeros(len(members), bool)
        left = np.arange(len(members))
        for depth in range(SHALLOW, length, 8):
            at = min(depth, length - 8)
            mine, other = keys[own[left] + at], keys[leader[left] + at]
            unequal = mine != other
            hit, a, b = left[unequal], mine[unequal], other[unequal]
            high = np.searchsorted(BYTE_STEPS, a ^ b, side="right")
            differs[hit], above[hit] = at + 7 - high, a > b
            byte[hit] = data[own[hit] + differs[hit]]
            left = left[~unequal]
            if not len(left):
                break
        same = differs == length
        side = np.where(same, 1, np.where(above, 2, 0))
        equal = np.zeros(count, bool)
        equal[order[members]] = same
        arrange(members, [side, np.where(above, -differs, differs), byte])
        settled[members] = equal[order[members]]
    return order, new


def repeated_windows(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Which windows also occur in a document of smaller id."""
    order, new = sorted_suffixes(data, starts, length)
    heads = np.flatnonzero(new)
    lowest = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(np.r_[heads, len(order)]))
    out = np.empty(len(starts), bool)
    out[order] = lowest < docs[order]
    return out


def text_chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for chunks of a batch's texts."""
    data, offsets = bytesets.text_buffer(batch.column("text"))
    for low, high in bytesets.chunks(data, offsets, CHUNK_BYTES):
        yield low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]


def packed(names: list[str], keys: list[np.ndarray], values: np.ndarray) -> pa.RecordBatch:
    """One row per distinct combination of the key columns, with its values as bytes."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    starts = bytesets.run_starts(*keys)
    parts = np.split(values[order], starts[1:]) if len(starts) else []
    columns = [pa.array(k[starts], pa.int64()) for k in keys]
    return pa.RecordBatch.from_arrays([*columns, pa.array([p.tobytes() for p in parts], pa.binary())], names)


def settled_rows(rows: pa.RecordBatch, schema: pa.Schema, buckets: int) -> pa.RecordBatch:
    """Rows that only pass through the exchange, dealt evenly over its buckets."""
    bucket = pa.array(np.arange(len(rows)) % buckets, pa.int32())
    found = dict(zip(rows.schema.names, rows.columns, strict=True)) | {"bucket": bucket}
    return pa.RecordBatch.from_arrays([found.get(f.name, pa.nulls(len(rows), f.type)) for f in schema], schema=schema)


def sent_rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def joined(rows: list[bytes], kind) -> np.ndarray:
    return np.frombuffer(b"".join(rows), kind)


def pack(column: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(column.tobytes())


def unpack(part: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(part)


ANCHOR_ROWS = pa.schema(
    [("bucket", pa.int32()), ("settled", pa.bool_()), ("anchors", pa.binary()), ("owners", pa.binary())]
)


def short(anchor: np.ndarray) -> np.ndarray:
    """The upper half of anchors, which is what tasks exchange to find common ones.

    The bucket adds some of the lower half. A rare mix-up only sends a run to the sort in vain.
    """
    return (anchor >> np.uint64(32)).astype(np.uint32)


def shared_anchors(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """(doc_id, anchors): the anchors that a document has in common with another one.

    Anchors shared within a chunk of neighbouring documents are settled there, and only the
    smallest document's is sent on. So the task that gathers an anchor of very many documents
    gets it once per chunk. Every exchange packs many anchors and their documents in one row.
    """

    def spread(batches):
        seen = 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, data, offsets in text_chunks(batch):
                row, anchor, _, _ = window_runs(data, offsets, length)
                doc = ids[low + row]
                order = np.lexsort((doc, anchor))
                order = order[bytesets.run_starts(anchor[order], doc[order])]
                anchor, doc = anchor[order], doc[order]
                starts = bytesets.run_starts(anchor)
                sizes = bytesets.run_lengths(starts, len(anchor))
                common = np.flatnonzero(np.repeat(sizes > 1, sizes))
                common = common[np.argsort(doc[common], kind="stable")]
                rows = [(seen % buckets, True, short(anchor[common]), doc[common])]
                seen += 1
                sent = starts[np.argsort(doc[starts], kind="stable")]
                for b, (own, of) in bytesets.by_bucket(anchor[sent], doc[sent], buckets=buckets):
                    rows.append((b, False, short(own), of))
                yield sent_rows(
                    [
                        {"bucket": b, "settled": known, "anchors": own.tobytes(), "owners": pack(of)}
                        for b, known, own, of in rows
                    ],
                    ANCHOR_ROWS,
                )

    def gathered(rows) -> tuple[np.ndarray, np.ndarray]:
        owners = [unpack(part) for part in rows.column("owners").to_pylist()]
        return joined(rows.column("anchors").to_pylist(), np.uint32), joined(owners, np.int64)

    def match(batches):
        found, open_rows = [], [(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        for batch in batches:
            found.append(gathered(batch.filter(batch.column("settled"))))
            open_rows.append(gathered(batch.filter(pc.invert(batch.column("settled")))))
        anchor, doc = (np.concatenate(c) for c in zip(*open_rows, strict=True))
        order = np.argsort(anchor)
        anchor, doc = anchor[order], doc[order]
        starts = bytesets.run_starts(anchor)
        if len(starts):
            several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
            several = np.repeat(several, bytesets.run_lengths(starts, len(anchor)))
            found.append((anchor[several], doc[several]))
        if found:
            anchor, doc = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.argsort(doc, kind="stable")
            mixed = bytesets.mix(doc[order].view(np.uint64))
            yield sent_rows(
                [
                    {"bucket": b, "anchors": own.tobytes(), "owners": pack(of)}
                    for b, (_, own, of) in bytesets.by_bucket(mixed, anchor[order], doc[order], buckets=buckets)
                ],
                ANCHOR_ROWS,
            )

    def by_document(batches):
        parts = [gathered(batch) for batch in batches]
        if parts:
            anchor, doc = (np.concatenate(c) for c in zip(*parts, strict=True))
            yield packed(["doc_id", "anchors"], [doc], anchor)

    columns = "bucket int, settled boolean, anchors binary, owners binary"
    sent = documents.select("doc_id", "text").mapInArrow(spread, columns)
    matched = sent.repartitionById(buckets, F.col("bucket")).mapInArrow(match, columns)
    return matched.repartitionById(buckets, F.col("bucket")).mapInArrow(by_document, "doc_id long, anchors binary")


#: Columns of window runs on their way to the task that sorts them; each holds many values.
RUN_COLUMNS = {"anchor": np.uint64, "doc": np.int64, "key": np.int64, "first": np.int64, "count": np.int64}
RUN_ROWS = pa.schema(
    [("bucket", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("spans", pa.binary())]
    + [(c, pa.binary()) for c in [*RUN_COLUMNS, "text"]]
)
SPANS = ["doc_id", "text_key", "spans"]


def covered_spans(marked: DataFrame, length: int, buckets: int) -> DataFrame:
    """(doc_id, text_key, spans): byte ranges of windows that also start in a smaller document.

    ``marked`` has the texts with the anchors that they share. Equal runs of a chunk are settled
    there, and only those of the smallest document are sent to the task that sorts them.
    """

    def spread(batches):
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
            shared = batch.column("anchors").to_pylist()
            for low, data, offsets in text_chunks(batch):
                row, anchor, first, last = window_runs(data, offsets, length)
                marks = [np.frombuffer(shared[low + r], np.uint32) for r in range(len(offsets) - 1)]
                owner = np.repeat(np.arange(len(marks), dtype=np.uint64), [len(m) for m in marks])
                within = lambda a, r: (r << np.uint64(32)) | a
                keep = np.isin(within(short(anchor), row.astype(np.uint64)), within(np.concatenate(marks), owner))
                row, anchor, first, last = row[keep], anchor[keep], first[keep], last[keep]
                doc, key, size = ids[low + row], keys[low + row], last - first + length - 1
                sums, inverse = bytesets.prefix_hashes(data)
                content = bytesets.mix((sums[first + size] - sums[first]) * inverse[first] + size.astype(np.uint64))
                order = np.lexsort((doc, content, anchor))
                heads = bytesets.run_starts(anchor[order], content[order])
                lowest = np.empty(len(order), np.int64)
                lowest[order] = np.repeat(doc[order][heads], bytesets.run_lengths(heads, len(order)))
                begin, done = first - offsets[row], lowest < doc
                spans = np.stack([begin, begin + size], axis=1)[done]
                yield settled_rows(packed(SPANS, [doc[done], key[done]], spans), RUN_ROWS, buckets)
                left = np.flatnonzero(~done)
                columns = [c[left] for c in (doc, key, begin, last - first, first, size)]
                rows = []
                for b, (*own, at, width) in bytesets.by_bucket(anchor[left], *columns, buckets=buckets):
                    own.append(data[bytesets.concatenated_ranges(at, width)])
                    blobs = zip([*RUN_COLUMNS, "text"], own, strict=True)
                    rows.append({"bucket": b} | {name: pack(column) for name, column in blobs})
                yield sent_rows(rows, RUN_ROWS)

    def sort(batches):
        blobs = {name: [] for name in [*RUN_COLUMNS, "text"]}
        for batch in batches:
            yield batch.filter(batch.column("doc_id").is_valid()).select(SPANS)
            rest = batch.filter(batch.column("doc_id").is_null())
            for name, parts in blobs.items():
                parts += [unpack(part) for part in rest.column(name).to_pylist()]
        runs = {name: joined(blobs.pop(name), kind) for name, kind in RUN_COLUMNS.items()}
        text = joined(blobs.pop("text"), np.uint8)
        size = runs["count"] + length - 1
        at = np.cumsum(size) - size
        order = np.argsort(runs["anchor"], kind="stable")
        heads = bytesets.run_starts(runs["anchor"][order])
        if not len(heads):
            return
        doc = runs["doc"][order]
        several = np.minimum.reduceat(doc, heads) != np.maximum.reduceat(doc, heads)
        order = order[np.repeat(several, bytesets.run_lengths(heads, len(order)))]
        heads = np.r_[bytesets.run_starts(runs["anchor"][order]), len(order)]
        windows = np.r_[0, np.cumsum(runs["count"][order])][heads]
        low = 0
        while low < len(heads) - 1:
            high = max(low + 1, int(np.searchsorted(windows, windows[low] + WINDOWS_AT_ONCE, side="right")) - 1)
            part = order[heads[low] : heads[high]]
            low = high
            count, width = runs["count"][part], size[part]
            data = text[bytesets.concatenated_ranges(at[part], width)]
            starts = bytesets.concatenated_ranges(np.cumsum(width) - width, count)
            owner = np.repeat(np.arange(len(part)), count)
            found = repeated_windows(data, starts, runs["doc"][part][owner], length)
            same = np.r_[False, owner[1:] == owner[:-1]]
            begins = np.flatnonzero(found & ~(np.r_[False, found[:-1]] & same))
            ends = np.flatnonzero(found & ~np.r_[found[1:] & same[1:], False])
            position = bytesets.concatenated_ranges(runs["first"][part], count)
            spans = np.stack([position[begins], position[ends] + length], axis=1)
            run = part[owner[begins]]
            yield packed(SPANS, [runs["doc"][run], runs["key"][run]], spans)

    blob_columns = ", ".join(f"{c} binary" for c in [*RUN_COLUMNS, "text"])
    return (
        marked.select("doc_id", "text_key", "text", "anchors")
        .mapInArrow(spread, f"bucket int, doc_id long, text_key long, spans binary, {blob_columns}")
        .repartitionById(buckets, F.col("bucket"))
        .mapInArrow(sort, "doc_id long, text_key long, spans binary")
    )


def cut(found: DataFrame, whole_characters: bool) -> DataFrame:
    """Remove the spans from each text; texts without spans pass with what is known of them."""

    def remove(batches):
        for batch in batches:
            removed, pieces, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                if spans is None:
                    removed.append(0)
                    pieces.append(0)
                    kept.append(None)
                    continue
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                spans = joined(spans, np.int64).reshape(-1, 2)
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, spans[:, 0], 1)
                np.add.at(depth, spans[:, 1], -1)
                gone = np.cumsum(depth)[:-1] > 0
                if whole_characters:
                    heads = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.minimum.reduceat(gone, heads), bytesets.run_lengths(heads, len(data)))
                removed.append(int(gone.sum()))
                pieces.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "text_key", "n_bytes", "whole_sha256")]
                + [pa.array(removed, pa.int64()), pa.array(pieces, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "text_key", "n_bytes", "whole_sha256", "n_removed", "n_spans", "kept"],
            )

    return found.mapInArrow(
        remove,
        "doc_id long, text_key long, n_bytes long, whole_sha256 string, n_removed long, n_spans long, kept binary",
    )


def without_repeats(documents: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Each document after removing passages that a document of smaller id has too.

    Texts are UTF-8 bytes; every byte inside a ``length``-byte string that also starts in a
    document of smaller doc_id is removed, judged on the unchanged texts. Returns doc_id,
    text_key (tells texts of one id apart), n_bytes, n_removed, n_spans (runs of removed bytes),
    kept (the remaining bytes; null if nothing was removed) and kept_sha256. Null texts are
    empty. Documents with equal ids do not affect each other, and rows with a null id neither
    lose nor cause anything. With ``whole_characters``, a character stays if any of its bytes
    does. ``length`` is at least 24. Other columns are ignored.

    Both joins take the texts by doc_id alone, so that Spark shuffles them once for both.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    # Spark sees that both joins read the same texts only if no needless cast renames the id.
    wide = dict(documents.dtypes)["doc_id"] == "bigint"
    every = documents.select("doc_id" if wide else F.col("doc_id").cast("long"), text)
    texts, text_key = every.where("doc_id is not null"), F.xxhash64("doc_id", "text").alias("text_key")
    marked = texts.join(shared_anchors(texts, length, buckets), "doc_id").select("doc_id", text_key, "text", "anchors")
    # A fixed order makes a repeated task form the same chunks again.
    spans = covered_spans(marked.sortWithinPartitions("doc_id", "text_key"), length, buckets)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "spans")).alias("found"))
    own = F.transform(F.filter("found", lambda s: s["text_key"] == F.col("text_key")), lambda s: s["spans"])
    found = texts.join(spans, "doc_id", "left").select("doc_id", text_key, "text", "found")
    found = found.unionByName(every.where("doc_id is null").select("doc_id", text_key, "text"), allowMissingColumns=True)
    found = found.withColumn("spans", F.when(F.size(own) > 0, own)).select(
        "doc_id",
        "text_key",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(F.col("spans").isNull(), F.sha2(F.col("text").cast("binary"), 256)).alias("whole_sha256"),
        F.when(F.col("spans").isNotNull(), F.col("text")).alias("text"),
        "spans",
    )
    return cut(found, whole_characters).select(
        "doc_id",
        "text_key",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.when(F.col("n_removed") > 0, F.col("kept")).alias("kept"),
        F.coalesce("whole_sha256", F.sha2("kept", 256)).alias("kept_sha256"),
    )

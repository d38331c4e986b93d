"""SentencePiece tokens by a Viterbi search over many words at once.

The vocabulary's own ids come from merging neighbouring pieces, the best-scored merge first. A
sequence of pieces is that result exactly if merging the joined text of any two neighbours gives
the same two again. So the search goes from left to right: of the pieces that end at a character,
one fits the last piece of the text before it, and is noted for tracing back.

No piece continues past a blank, so every blank-led word is solved on its own, and only once
while a task remembers it. Words of equal length advance together: the hashes of all their
substrings that end at one character are looked up in the sorted hashes of the pieces.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Shift that leaves the first 20 bits of a hash.
BEGINNING = np.uint64(44)
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
#: The model type whose pieces come from merging pairs.
MERGES = 2
#: Words that a task remembers before it starts anew.
REMEMBERED = 200_000
#: Shift that leaves the first 20 bits of a pair's hash, its place among the remembered pairs.
PAIR_PLACE = np.uint64(44)
#: Characters encoded between two results of a task.
CHARACTERS_AT_ONCE = 1 << 21


def powers(count: int) -> np.ndarray:
    out = np.full(count, BASE)
    out[0] = 1
    return np.cumprod(out)


def text_hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(BASE) + ord(c) + 1) % (1 << 64)
    return value


def last_merge(text: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """The two pieces whose merge completes ``text``; None if merging its characters ends before."""
    parts = list(text)
    while len(parts) > 2:
        joined = [scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
        i = joined.index(max(joined))
        if joined[i] == -np.inf:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


class Pairs:
    """Which pairs of pieces stay apart, as far as remembered.

    Every pair has one place, given by its hash, and a later pair of the same place replaces it.
    So the memory is fixed, and many pairs are looked up at once.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        count = 1 << (64 - int(PAIR_PLACE))
        self.pairs, self.apart = np.full(count, -1), np.zeros(count, bool)

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """As ``Pieces.stay_apart``; ``first`` is -1 where no piece comes before, which always fits."""
        pairs = (first + 1) << 32 | second
        places = (pairs.view(np.uint64) * BASE) >> PAIR_PLACE
        apart = self.apart[places]
        fresh = np.flatnonzero(self.pairs[places] != pairs)
        if len(fresh):
            new, inverse = np.unique(pairs[fresh], return_inverse=True)
            before, after = (new >> 32) - 1, new & 0xFFFFFFFF
            found = (before < 0) | self.pieces.stay_apart(before, after)
            apart[fresh] = found[inverse]
            # Of new pairs with one place, the same one must leave both its name and its answer.
            into, which = np.unique((new.view(np.uint64) * BASE) >> PAIR_PLACE, return_index=True)
            self.pairs[into], self.apart[into] = new[which], found[which]
        return apart


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: its pieces in the order of their hashes, and the bytes of all ids.

    ``left`` and ``right`` are the places of the two pieces that a piece is merged from. ``made``
    is the score of that merge, and infinite for single characters. ``begins`` tells for the first
    bits of a hash whether any piece has them.
    """

    hashes: np.ndarray
    begins: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    made: np.ndarray
    left: np.ndarray
    right: np.ndarray
    unknown: int
    byte_ids: tuple[int, ...]
    content: tuple[bytes, ...]
    prefix: bool

    @classmethod
    def load(cls, path: str | None = None) -> Pieces:
        """Read a model file; by default the one in the folder named by TOKENIZER_DIR."""
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        if any(BLANK in p.piece.lstrip(BLANK) for p in proto.pieces):
            raise ValueError("only models whose pieces end before a blank are supported")
        scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        if proto.trainer_spec.model_type != MERGES or any(p.type == USER_DEFINED for p in proto.pieces):
            raise ValueError("only models that merge pairs, without pieces defined by a user, are supported")
        if not scores.keys() >= set("".join(scores)):
            raise ValueError("only models that have every character of their pieces are supported")
        halves = {p: last_merge(p, scores) if len(p) > 1 else (p, p) for p in scores}
        ids = {p.piece: i for i, p in enumerate(proto.pieces)}
        known = sorted((p for p, parts in halves.items() if parts), key=text_hash)
        place = {p: i for i, p in enumerate(known)}
        as_bytes = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        content = {NORMAL: lambda p: p.piece.replace(BLANK, " ").encode(), BYTE: lambda p: bytes([int(p.piece[3:5], 16)])}
        hashes = np.array([text_hash(p) for p in known], np.uint64)
        begins = np.zeros(1 << (64 - int(BEGINNING)), bool)
        begins[hashes >> BEGINNING] = True
        return cls(
            hashes,
            begins,
            np.array([ids[p] for p in known], np.int64),
            np.array([len(p) for p in known], np.int64),
            np.array([scores[p] if len(p) > 1 else np.inf for p in known]),
            np.array([place[halves[p][0]] for p in known], np.int64),
            np.array([place[halves[p][1]] for p in known], np.int64),
            next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN),
            tuple(as_bytes[f"<0x{b:02X}>"] for b in range(256)) if as_bytes else (),
            tuple(content.get(p.type, lambda p: b"")(p) for p in proto.pieces),
            rules.add_dummy_prefix,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash among the pieces, and whether it is there at all."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces, given by place, gives these two again.

        Their merges are undone from the last one back. If the parts that then meet could have
        merged before either of them went on to grow, they would have. Of equal scores, the merge
        further left comes first.
        """
        apart, at = np.ones(len(first), bool), np.arange(len(first))
        power = powers(int(self.sizes.max()) + 1)
        first_grows = second_grows = np.full(len(first), -np.inf)
        while len(at):
            joined, known = self.find(self.hashes[first] * power[self.sizes[second]] + self.hashes[second])
            merge = np.where(known, self.made[joined], -np.inf)
            merged = known & (merge > first_grows) & (merge >= second_grows)
            apart[at[merged]] = False
            one, two = self.made[first], self.made[second]
            undo_first = one < two
            first_grows, second_grows = np.where(undo_first, one, first_grows), np.where(undo_first, second_grows, two)
            first, second = np.where(undo_first, self.right[first], first), np.where(undo_first, second, self.left[second])
            more = ~merged & np.isfinite(np.minimum(one, two))
            at, first, second = at[more], first[more], second[more]
            first_grows, second_grows = first_grows[more], second_grows[more]
        return apart

    def best_paths(self, words: np.ndarray, tested: Pairs) -> np.ndarray:
        """For equal-length words given as rows of code points, the ids of their pieces.

        Rows are filled with -1 in front. A character that no piece holds is ``-2 - code point``.
        ``tested`` remembers which pairs of pieces stay apart.
        """
        count, length = words.shape
        longest = int(self.sizes.max())
        power = powers(longest + 1)
        sums = np.zeros((count, length + 1), np.uint64)
        for i in range(length):
            sums[:, i + 1] = sums[:, i] * BASE + words[:, i].astype(np.uint64) + np.uint64(1)
        # The last piece up to each character, by place; -1 at the start and for unknown characters.
        last, origin = np.full((count, length + 1), -1), np.zeros((count, length + 1), np.int64)
        for end in range(1, length + 1):
            low = max(0, end - longest)
            hashes = sums[:, end, None] - sums[:, low:end] * power[end - low : 0 : -1]
            row, start = np.nonzero(self.begins[hashes >> BEGINNING])
            piece, known = self.find(hashes[row, start])
            row, start, piece = row[known], start[known] + low, piece[known]
            fits = tested.stay_apart(last[row, start], piece)
            # One piece fits at most. Without any, the character is unknown.
            origin[:, end] = end - 1
            last[row[fits], end] = piece[fits]
            origin[row[fits], end] = start[fits]
        rows, path, column = np.arange(count), np.full((count, length), -1), length
        place = np.full(count, length)
        while (active := place > 0).any():
            column -= 1
            piece, end = last[rows[active], place[active]], place[active]
            path[active, column] = np.where(piece >= 0, self.ids[piece], -2 - words[rows[active], end - 1])
            place[active] = origin[rows[active], end]
        return path

    def encode_words(self, words: list[str], tested: Pairs) -> list[bytes]:
        """Piece ids of each word, as the bytes of 32-bit numbers; ``tested`` as for ``best_paths``."""
        out = [b""] * len(words)
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, members in by_length.items():
            step = max(1, (1 << 18) // length)
            for low in range(0, len(members), step):
                part = members[low : low + step]
                text = "".join([words[i] for i in part])
                codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)
                paths = self.best_paths(codes.astype(np.int64), tested)
                used = paths != -1
                ends = np.cumsum(used.sum(axis=1) * 4).tolist()
                ids, start = paths[used].astype(np.int32).tobytes(), 0
                for i, end in zip(part, ends, strict=True):
                    out[i] = ids[start:end]
                    start = end
                for row in np.flatnonzero((paths < -1).any(axis=1)).tolist():
                    out[part[row]] = self.spelled(paths[row, used[row]])
        return out

    def spelled(self, ids: np.ndarray) -> bytes:
        """Ids in which characters that no piece holds are replaced by their bytes, or by the
        unknown piece."""
        out = []
        for i in ids.tolist():
            if i >= 0:
                out.append(i)
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in chr(-2 - i).encode("utf-8", "surrogatepass")]
            else:
                out.append(self.unknown)
        return np.array(out, np.int32).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids."""
        text = b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


class Encoder:
    """Encodes texts, remembering the pieces of words and which pairs of pieces stay apart."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.tested = pieces, Pairs(pieces)
        # A word that is looked up for the first time gets the next number.
        self.number, self.found = defaultdict(), []
        self.number.default_factory = self.number.__len__

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (one entry more)."""
        if len(self.number) > REMEMBERED:
            self.number.clear()
            self.found.clear()
        words, ends = [], [0]
        for text in texts:
            marked = (BLANK if self.pieces.prefix and text else "") + text.replace(" ", BLANK)
            words.extend(map(self.number.__getitem__, WORD.findall(marked)))
            ends.append(len(words))
        self.found += self.pieces.encode_words(list(islice(self.number, len(self.found), None)), self.tested)
        ids = list(map(self.found.__getitem__, words))
        sizes = np.cumsum(np.fromiter(chain([0], map(len, ids)), np.int64, len(ids) + 1)) // 4
        return np.frombuffer(b"".join(ids), np.int32), sizes[ends]


def encoded_documents(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, token_ids, n_tokens, round_trip) for every row.

    ``round_trip`` tells whether decoding gives the text back; only texts that hold the blank
    marker U+2581 themselves differ. Null and empty texts have no tokens. Repeated rows and null
    ids are kept; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            low, size = 0, 0
            lengths = [n or 0 for n in pc.utf8_length(batch.column("text")).to_pylist()]
            for high, length in enumerate(lengths, 1):
                size += length
                if size < CHARACTERS_AT_ONCE and high < len(lengths):
                    continue
                part = batch.slice(low, high - low)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids, starts = encoder.encode(texts)
                same = [
                    encoder.pieces.decode(ids[a:b].tolist()) == t
                    for t, a, b in zip(texts, starts[:-1], starts[1:], strict=True)
                ]
                tokens = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), tokens, pa.array(np.diff(starts), pa.int64()), pa.array(same, pa.bool_())],
                    ["doc_id", "token_ids", "n_tokens", "round_trip"],
                )
                low, size = high, 0

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean")


def decoded_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, text) of encoded documents; null tokens give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decode(batches):
        for batch in batches:
            texts = [None if (ids := row.as_py()) is None else shared.value.decode(ids) for row in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")

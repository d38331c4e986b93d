"""Toxicity by a factorization machine over hashed terms.

A document's terms are its distinct words and their first three, four and five bytes, which stand for
word stems. The model adds a weight for every term and, through a short vector for every term,
a weight for every pair of terms that occur together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import bytesets
from carelake.llm.labelled import labelled_texts, remainder, sigmoid

#: Labelled documents of each class that the model is fitted on.
TRAINING_DOCUMENTS = 6000
SLOTS = 1 << 19
FACTORS = 4
STEMS = (3, 4, 5)
#: Terms in fewer examples keep the weight zero: too little is seen of them, alone or in pairs.
LEAST_EXAMPLES = 20


def term_slots(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the distinct hash slots of its terms; none for a null or empty text."""
    data, offsets = bytesets.text_buffer(column)
    for low, high in bytesets.chunks(data, offsets):
        part = bytesets.LOWER[data[offsets[low] : offsets[high]]]
        starts, ends, first = bytesets.words(part, offsets[low : high + 1] - offsets[low], bytesets.ALPHANUMERIC)
        sums, inverse = bytesets.prefix_hashes(part)
        lengths = ends - starts
        slots = np.empty((len(starts), 1 + len(STEMS)), np.int64)
        for i, length in enumerate((None, *STEMS)):
            stop = ends if length is None else np.minimum(ends, starts + length)
            hashes = bytesets.mix((sums[stop] - sums[starts]) * inverse[starts] + np.uint64(i))
            slots[:, i] = hashes % np.uint64(SLOTS)
            if length is not None:
                slots[lengths <= length, i] = slots[lengths <= length, 0]
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield np.unique(slots[begin:end])


@dataclass(frozen=True)
class ToxicityModel:
    """``bias + sum of weights + sum of products of vectors`` over a document's terms."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, slots: list[np.ndarray]) -> np.ndarray:
        """The model's value for each document given by its slots."""
        counts = np.array([len(s) for s in slots])
        out = np.full(len(slots), self.bias)
        some = counts > 0
        if some.any():
            terms = np.concatenate(slots)
            starts = np.r_[0, np.cumsum(counts[some])[:-1]]
            v = self.vectors[terms]
            total, squares = np.add.reduceat(v, starts), np.add.reduceat((v * v).sum(axis=1), starts)
            out[some] += np.add.reduceat(self.weights[terms], starts)
            out[some] += 0.5 * ((total * total).sum(axis=1) - squares)
        return out


def fit_toxicity(examples: pd.DataFrame, rounds: int = 10, batch: int = 256, seed: int = 7) -> ToxicityModel:
    """A model from (text, label) rows, label 1 for toxic text, by Adam on shuffled batches.

    All terms of ``LEAST_EXAMPLES`` examples take part, since one that tells nothing alone may do so
    beside another. Regularisation shrinks those that never tell anything.
    """
    labels = examples["label"].to_numpy(float)
    slots = list(term_slots(pa.array(examples["text"], pa.string())))
    rng = np.random.default_rng(seed)
    model = ToxicityModel(0.0, np.zeros(SLOTS), np.zeros((SLOTS, FACTORS)))
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return ToxicityModel(float(np.log(share / (1 - share))), model.weights, model.vectors)
    often = np.bincount(np.concatenate(slots), minlength=SLOTS) >= LEAST_EXAMPLES
    used = np.flatnonzero(often)
    place = np.full(SLOTS, -1)
    place[used] = np.arange(len(used))
    slots = [place[s[often[s]]] for s in slots]
    # One row of parameters per term: its weight, then its vector. The last row is the bias.
    values = np.zeros((len(used) + 1, 1 + FACTORS))
    values[:-1, 1:] = rng.normal(0, 0.01, (len(used), FACTORS))
    mean, square, step = np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(rounds):
        order = rng.permutation(len(labels))
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            counts = [len(slots[r]) for r in rows]
            terms, owner = np.concatenate([slots[r] for r in rows]), np.repeat(np.arange(len(rows)), counts)
            v = values[terms, 1:]
            total = np.stack([np.bincount(owner, v[:, f], len(rows)) for f in range(FACTORS)], axis=1)
            logits = values[-1, 0] + np.bincount(owner, values[terms, 0], len(rows))
            logits += 0.5 * ((total**2).sum(axis=1) - np.bincount(owner, (v**2).sum(axis=1), len(rows)))
            error = (sigmoid(logits) - labels[rows]) / len(rows)
            touched, local = np.unique(terms, return_inverse=True)
            slope = np.empty((len(touched) + 1, 1 + FACTORS))
            slope[:-1, 0] = np.bincount(local, error[owner], len(touched))
            for f in range(FACTORS):
                pull = error[owner] * (total[owner, f] - v[:, f])
                slope[:-1, 1 + f] = np.bincount(local, pull, len(touched))
            slope[-1] = [error.sum()] + [0.0] * FACTORS
            touched = np.r_[touched, len(used)]
            slope[:-1] += 1e-4 * values[touched[:-1]]
            step += 1
            mean[touched] = 0.9 * mean[touched] + 0.1 * slope
            square[touched] = 0.99 * square[touched] + 0.01 * slope**2
            rate = 0.05 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            values[touched] -= rate * mean[touched] / (np.sqrt(square[touched]) + 1e-6)
    model.weights[used], model.vectors[used] = values[:-1, 0], values[:-1, 1:]
    return ToxicityModel(float(values[-1, 0]), model.weights, model.vectors)


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that a text is toxic.

    Null and empty texts have no terms and get the model's base rate. Repeated rows and null
    ids are kept; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.bias, model.weights.astype(np.float32), model.vectors.astype(np.float32))
    )

    def score(batches):
        held = ToxicityModel(*shared.value)
        for batch in batches:
            scores, some = [], []
            for slots in term_slots(batch.column("text")):
                some.append(slots)
                if len(some) == 500:
                    scores.append(sigmoid(held.logits(some)))
                    some = []
            scores.append(sigmoid(held.logits(some)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores), pa.float64())], ["doc_id", "score"]
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double")


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model learned from three quarters of the labelled ones.

    Documents whose crc32(doc_id) leaves 2 when divided by 4 are held out. ``predicted`` is 1
    from a score of 0.3 on.
    """
    known = labels.where(remainder("doc_id", 4) != 2)
    examples, shift = labelled_texts(documents, known, "toxic", TRAINING_DOCUMENTS)
    model = fit_toxicity(examples)
    model = replace(model, bias=model.bias + shift)
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    return toxicity_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

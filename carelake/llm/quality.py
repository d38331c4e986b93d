"""Text quality from compression with a dictionary of good and one of bad text.

Text that resembles the good examples compresses better with their dictionary. The difference
of the two compressed sizes, divided by the text's own size, becomes a probability through a
logistic curve fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.bytesets import slices, text_buffer
from carelake.llm.labelled import fit_logistic, labelled_texts, remainder, sigmoid

#: Labelled documents of each class used for the dictionaries and the curve.
TRAINING_DOCUMENTS = 3000
DICTIONARY_BYTES = 1 << 17
LEVEL = 3


def dictionary(texts: list[bytes]) -> bytes:
    """Equal shares of all texts, as the content of one compression dictionary.

    A text's own hash tells where its share begins, so that openings, middles and ends all occur.
    """
    share = max(64, DICTIONARY_BYTES // max(1, len(texts)))
    starts = [zlib.crc32(t) % max(1, len(t) - share + 1) for t in texts]
    return b"".join(t[a : a + share] for t, a in zip(texts, starts, strict=True))[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionary contents and the weights of the calibration curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def differences(self, texts: list) -> np.ndarray:
        """Per text: (size with bad - size with good) / own size, signed root of it, 0 if empty."""
        packers = [
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for content in (self.good, self.bad)
        ]
        sizes = np.array([[len(p.compress(t)) for p in packers] + [max(1, len(t))] for t in texts]).reshape(-1, 3)
        return (sizes[:, 1] - sizes[:, 0]) / sizes[:, 2]

    def scores(self, texts: list) -> np.ndarray:
        return sigmoid(np.column_stack([self.differences(texts), np.ones(len(texts))]) @ np.array(self.weights))


def fit_quality(examples: pd.DataFrame) -> QualityModel:
    """A model from (text, label) rows, label 1 for good text."""
    texts = [t.encode() for t in examples["text"]]
    labels = examples["label"].to_numpy(float)
    half = np.arange(len(texts)) % 2 == 0
    parts = [dictionary([t for t, h, y in zip(texts, half, labels, strict=True) if h and y == c]) for c in (1, 0)]
    model = QualityModel(parts[0] or b"\n" * 8, parts[1] or b"\n" * 8, ())
    rest = [t for t, h in zip(texts, half, strict=True) if not h]
    weights = fit_logistic(model.differences(rest)[:, None], labels[~half]) if rest else np.array([0.0, 0.0])
    return QualityModel(model.good, model.bad, tuple(weights.tolist()))


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that a text is good.

    Null and empty texts get the curve's value at no difference. Repeated rows and null ids
    are kept; other columns are ignored.
    """

    def score(batches):
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            whole = memoryview(data.tobytes())
            texts = [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(texts), pa.float64())], ["doc_id", "score"]
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double")


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model learned from four fifths of the labelled ones.

    Documents whose crc32(doc_id) is divisible by 5 are held out. ``predicted`` is 1 from a
    score of 0.3 on.
    """
    known = labels.where(remainder("doc_id", 5) != 0)
    examples, shift = labelled_texts(documents, known, "quality", TRAINING_DOCUMENTS)
    model = fit_quality(examples)
    model = replace(model, weights=(*model.weights[:-1], model.weights[-1] + shift))
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    return quality_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )

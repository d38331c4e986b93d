"""Language identification from known words, with a back-off to character n-grams.

A known word adds its log frequency in every language. An unseen word is cut into its longest
character n-grams that the training words contain, from five characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from carelake.llm.bytesets import slices
from carelake.llm.labelled import remainder
from carelake.session import fresh_dir

UNDETERMINED = "und"
#: Training documents of each language.
TRAINING_DOCUMENTS = 3000
LONGEST_GRAM = 5
#: Words whose scores a task remembers before it starts anew.
REMEMBERED = 1 << 17

WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> Counter:
    """How often each run of letters occurs. The pattern also finds numerals such as a half, which are no letters."""
    counts = Counter(WORD.findall(text.lower()))
    for word in [w for w in counts if not w.isalpha()]:
        times = counts.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            counts[part] += times
    return counts


@dataclass(frozen=True)
class Scores:
    """Log frequencies per language, by the sorted hashes of their keys."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are known, and the scores of those."""
        hashes = hashed(keys)
        at = np.searchsorted(self.keys, hashes)
        at[at == len(self.keys)] = 0
        known = self.keys[at] == hashes if len(self.keys) else np.zeros(len(keys), bool)
        return known, self.values[at[known]]


def hashed(keys: list[str]) -> np.ndarray:
    return np.array([xxh64_intdigest(k) for k in keys], np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """Scores of words and of character n-grams."""

    languages: list[str]
    words: Scores
    grams: Scores

    def unseen(self, word: str) -> np.ndarray:
        """Mean log frequency of a word's n-grams, at the longest length of which one is known."""
        padded = f" {word} "
        for length in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known, scores = self.grams.find([padded[i : i + length] for i in range(len(padded) - length + 1)])
            if known.any():
                return scores.mean(axis=0)
        return np.zeros(len(self.languages))


def fit_languages(words: pa.Table, grams: pa.Table) -> LanguageModel:
    """A model from (lang, key, times) tables of words and of character n-grams."""
    languages = sorted(words.column("lang").unique().to_pylist())
    column = pa.array(languages, pa.string())

    def counted(rows: pa.Table, by_length: bool) -> Scores:
        keys = rows.column("key").combine_chunks().dictionary_encode()
        table = np.full((len(keys.dictionary), len(languages)), 0.05)
        table[keys.indices.to_numpy(), pc.index_in(rows.column("lang"), column).to_numpy()] += rows.column("times").to_numpy()
        lengths = pc.utf8_length(keys.dictionary).to_numpy() if by_length else np.zeros(len(table), int)
        for length in np.unique(lengths):
            same = lengths == length
            table[same] = np.log(table[same] / table[same].sum(axis=0))
        hashes = hashed(keys.dictionary.to_pylist())
        order = np.argsort(hashes)
        return Scores(hashes[order], table[order].astype(np.float32))

    return LanguageModel(languages, counted(words, False), counted(grams, True))


class Scorer:
    """Applies a model to texts, remembering the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self):
        self.rows: dict[str, int] = {}
        self.table = np.empty((REMEMBERED, len(self.model.languages)))

    def remember(self, words: list[str]) -> None:
        """Work out the scores of words that are not remembered."""
        first = len(self.rows)
        known, scores = self.model.words.find(words)
        self.table[first + np.flatnonzero(known)] = scores
        for i in np.flatnonzero(~known).tolist():
            self.table[first + i] = self.model.unseen(words[i])
        self.rows.update(zip(words, range(first, first + len(words)), strict=True))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; undetermined without letters."""
        counts = words_of(text or "")
        if not counts or not self.model.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.model.languages))
        items = list(counts.items())
        for low in range(0, len(items), REMEMBERED // 2):
            part = items[low : low + REMEMBERED // 2]
            new = [w for w, _ in part if w not in self.rows]
            if len(self.rows) + len(new) > REMEMBERED:
                self.forget()
                new = [w for w, _ in part]
            if new:
                self.remember(new)
            rows = [self.rows[w] for w, _ in part]
            total += np.array([n for _, n in part], float) @ self.table[rows]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def word_counts(labelled: DataFrame) -> DataFrame:
    """Stored (lang, key, times) of all words in a bounded sample of (text, lang) rows.

    Every language gives about ``TRAINING_DOCUMENTS`` texts, chosen by a hash of the text.
    """
    totals = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = [F.lit(x) for k, n in totals.items() for x in (k, min(1.0, TRAINING_DOCUMENTS / n))]
    share = F.create_map(*shares)[F.col("lang")] if shares else F.lit(0.0)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("key"))
    folder = fresh_dir(labelled.sparkSession, "words")
    words.groupBy("lang", "key").agg(F.count(F.lit(1)).cast("double").alias("times")).write.parquet(folder)
    return labelled.sparkSession.read.parquet(folder)


def gram_counts(words: DataFrame) -> DataFrame:
    """(lang, key, times) of the character n-grams in words; a frequent word counts by its square root."""
    padded = words.select("lang", "times", F.concat(F.lit(" "), "key", F.lit(" ")).alias("word"))
    sized = padded.select("*", F.explode(F.sequence(F.lit(1), F.least(F.length("word"), F.lit(LONGEST_GRAM)))).alias("n"))
    starts = F.sequence(F.lit(1), F.length("word") - F.col("n") + 1)
    grams = sized.select("lang", "times", F.explode(F.transform(starts, lambda i: F.substr("word", i, F.col("n")))).alias("key"))
    return grams.groupBy("lang", "key").agg(F.sum(F.sqrt("times")).alias("times"))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row.

    ``lang_pred`` is ``und`` with score 0 if the text is null or has no letter, or if the model
    knows no language. Repeated rows and null ids are kept; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return with_languages(texts, model, ["doc_id"])


def with_languages(documents: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """The given columns of every row, with ``lang_pred`` and ``score`` of its text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        scorer = Scorer(shared.value)
        for batch in slices(batches):
            found = [scorer.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in columns],
                    pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                ],
                [*columns, "lang_pred", "score"],
            )

    schema = StructType([documents.schema[c] for c in columns]).add("lang_pred", "string").add("score", "double")
    return documents.mapInArrow(predict, schema)


def learned_languages(documents: DataFrame) -> LanguageModel:
    """A model from the ``lang`` column of all documents but those held out."""
    learn = (remainder("doc_id", 3) != 1) & F.col("lang").isNotNull() & F.col("text").isNotNull()
    words = word_counts(documents.where(learn).select("text", "lang"))
    return fit_languages(words.toArrow(), gram_counts(words).toArrow())


def document_languages(documents: DataFrame) -> DataFrame:
    """Predict all documents' languages from the ``lang`` column of two thirds of them.

    Documents whose crc32(doc_id) leaves 1 when divided by 3 are held out.
    """
    model = learned_languages(documents)
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    return predict_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

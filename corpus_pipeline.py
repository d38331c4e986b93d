"""Prepare a text corpus for training: five stages from raw documents to token ids.

Each stage takes (spark, docs, root) and returns a DataFrame. It works on everything that the
stage before kept, and every stage but the last returns the columns of ``documents`` and one
more, a number of the row. All stages decide by it, so rows with a null doc_id are treated like
any others, and of rows that came twice one remains. The column is called ``row_id``, with
underscores in front if the documents have such a column themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import decontaminate, language, near_duplicates, pieces, repeats
from carelake.session import fresh_dir

#: Documents that go to a Python worker at once. Spark's default suits short rows; this many texts
#: of ordinary length are a few megabytes.
DOCUMENTS_PER_BATCH = 2000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: Marks the column that tells rows apart, in its metadata.
MARK = {"row_number_of_pipeline": True}


def in_small_batches(spark: SparkSession) -> None:
    """Let the session hand documents to Python in small batches, unless it has smaller ones already."""
    now = int(spark.conf.get(BATCH_SETTING))
    if not 0 < now <= DOCUMENTS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, DOCUMENTS_PER_BATCH)


def free_name(name: str, docs: DataFrame) -> str:
    """The name, with underscores in front as long as ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def row_column(docs: DataFrame) -> str | None:
    """The column that numbers the rows, if they are numbered."""
    return next((f.name for f in docs.schema if f.metadata == MARK), None)


def numbered(docs: DataFrame) -> DataFrame:
    """Every row with a number of its own. Numbers hold only once the result is stored."""
    return docs.select("*", F.monotonically_increasing_id().alias(free_name("row_id", docs), metadata=MARK))


def with_row_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as they are if they are numbered, else a stored copy that is."""
    in_small_batches(spark)
    if row_column(docs):
        return docs
    folder = fresh_dir(spark, "rows")
    numbered(docs).write.parquet(folder)
    return spark.read.parquet(folder)


def by_order(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number that is unique and ascends by doc_id, and that column's name.

    It is the doc_id itself (below 2**62) but for rows without one and for all but the first row
    of a repeated one. Those few come after all others.
    """
    row, order = row_column(docs), free_name("order", docs)
    ids = docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("id"))
    several = ids.where("id is not null").groupBy("id").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    later = ids.join(several.where("first < last"), "id").where("row > first").select("row")
    later = later.unionByName(ids.where("id is null").select("row"))
    if later.limit(1).count() == 0:
        wide = dict(docs.dtypes)["doc_id"] == "bigint"
        return (docs, "doc_id") if wide else (docs.withColumn(order, F.col("doc_id").cast("long")), order)
    start = (ids.agg(F.max("id")).first()[0] or 0) + 1
    moved = later.select(F.col("row").alias(row), (F.col("row") + start).alias(order))
    return docs.join(moved, row, "left").withColumn(order, F.coalesce(order, F.col("doc_id").cast("long"))), order


def as_ids(docs: DataFrame, column: str) -> DataFrame:
    """(doc_id, text) with the given column as doc_id, so that every row is judged by itself.

    Spark shuffles texts once for several joins only if their id is not renamed without need.
    """
    return docs.select("doc_id" if column == "doc_id" else F.col(column).alias("doc_id"), "text")


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text or letters, and set ``lang`` of the rest.

    If no document tells its language, none can be learned, and ``lang`` stays as it is.
    """
    in_small_batches(spark)
    rows = numbered(docs.where(F.col("text").rlike(r"\p{L}")))
    names = {c: c if c == "text" else f"column{i}" for i, c in enumerate(rows.columns)}
    plain = rows.select([F.col(f"`{c}`").alias(n) for c, n in names.items()])
    found = language.with_languages(plain, language.learned_languages(docs), plain.columns)
    known = F.when(F.col("lang_pred") != language.UNDETERMINED, F.col("lang_pred"))
    found = found.withColumn(names["lang"], F.coalesce(known, names["lang"]))
    return found.select([F.col(n).alias(c, metadata=rows.schema[c].metadata) for c, n in names.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of every group of similar ones: the first of the smallest doc_id."""
    docs = with_row_ids(spark, docs)
    ordered, order = by_order(docs)
    classes = near_duplicates.near_duplicate_classes(as_ids(ordered, order))
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias(order))
    return ordered.join(kept, order, "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that a document of smaller doc_id has too; one that was nothing else goes."""
    docs = with_row_ids(spark, docs)
    ordered, order = by_order(docs)
    found = repeats.without_repeats(as_ids(ordered, order), whole_characters=True).where("n_removed > 0")
    kept = free_name("kept", ordered)
    cut = found.select(F.col("doc_id").alias(order), F.col("kept").cast("string").alias(kept))
    changed = ordered.join(cut, order, "left").where(F.col(kept).isNull() | (F.length(F.trim(kept)) > 0))
    text = F.coalesce(kept, "text")
    return changed.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark passages."""
    docs = with_row_ids(spark, docs)
    row = row_column(docs)
    found = decontaminate.benchmark_overlap(as_ids(docs, row), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = found.where("contaminated").select(F.col("doc_id").alias(row))
    return docs.join(hit, row, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    in_small_batches(spark)
    return pieces.encoded_documents(docs, pieces.Pieces.load())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read by the next."""
    folder = fresh_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

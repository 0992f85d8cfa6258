"""Pipeline that turns raw documents into packed training sequences.

Each stage has the signature ``stage(spark, docs, sf_dir)`` and processes the full output of the
previous stage. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerbook.llm.corpus import read_table, resolve_tokenizer_path
from offerbook.llm.decontamination import drop_contaminated
from offerbook.llm.line_dedup import drop_repeated_lines
from offerbook.llm.near_dedup import drop_near_duplicates
from offerbook.llm.packing import pack_sequences
from offerbook.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from offerbook.llm.toxicity import ToxicityFilter
from offerbook.scratch import new_scratch_path, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``sf_dir``."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return ToxicityFilter.fit(training_docs, labels).drop_toxic(
        docs.select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the last document that contains it.

    All rows are kept, even if no lines remain. ``n_chars`` is recomputed where the text changed.
    """
    deduplicated = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS), keep="last")
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduplicated.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    sequences = pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return sequences.select("sequence_id", F.inline("pieces"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared scratch directory.

    Columns outside the ``documents`` schema are dropped. Nulls, empty texts and duplicate rows are
    handled as documented by each operator. An empty input table produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Detect and remove benchmark contamination in training text, using only built-in functions.

Only ASCII letters are lowercased, and a word is a run of ASCII letters, digits and non-ASCII
characters. Each benchmark item yields all n-grams of ``ngram_size`` words, or one shorter n-gram if
it has fewer words. The n-gram hashes are broadcast and semi-joined with the document n-grams
without a shuffle. Only hash matches are then verified by exact text comparison.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerbook.llm.corpus import (
    row_key,
    text_or_empty,
    join_annotations,
    join_sparse_annotations,
    drop_annotated_rows,
)
from offerbook.llm.expressions import index_range, drop_at_positions
from offerbook.operators.skew import salted_join
from offerbook.scratch import materialize

# All non-alphanumeric ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Listed individually: Java regex uses a lookup table for single characters but tests ranges in sequence.
_ESCAPED_SEPARATORS = "".join(rf"\x{ord(char):02X}" for char in _SEPARATORS)
_SEPARATOR = f"[{_ESCAPED_SEPARATORS}]"
_WORD = f"[^{_ESCAPED_SEPARATORS}]+"
_OPTIONAL_SEPARATORS = f"{_SEPARATOR}*"

_NGRAM_SIZE = 10
_MAX_HASHES = 2**23


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = _NGRAM_SIZE,
    max_hashes: int = _MAX_HASHES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions of words in matching n-grams) and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Both output arrays are sorted, deduplicated
    and empty for a clean document. Null text has no words, an item without words matches nothing,
    and an item with a null id contributes to ``hit_words`` but not to ``item_ids``.

    Each broadcast holds at most about ``max_hashes`` n-gram hashes. A larger benchmark is split
    into shards of that size, each costing one scan of the documents.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {
            name: F.coalesce(annotation[name], F.array())
            for name in ("hit_words", "item_ids")
        }

    with_counts = docs.withColumn("n_words", _word_count(text_or_empty()))
    return join_annotations(
        with_counts,
        _find_contamination(docs, benchmark, ngram_size, max_hashes),
        row_key(),
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = _NGRAM_SIZE,
    max_hashes: int = _MAX_HASHES,
) -> DataFrame:
    """Drop rows that contain any benchmark n-gram; see ``with_contamination``."""
    contamination = _find_contamination(docs, benchmark, ngram_size, max_hashes)
    return drop_annotated_rows(docs, materialize(contamination.select("key")))


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = _NGRAM_SIZE,
    max_hashes: int = _MAX_HASHES,
) -> DataFrame:
    """Remove each contaminated word and its trailing separators from ``text``, preserving the rest."""

    def build_columns(annotation: Column) -> dict[str, Column]:
        leading_separators = F.regexp_extract("text", f"^{_OPTIONAL_SEPARATORS}", 0)
        words = F.regexp_extract_all("text", F.lit(_WORD + _OPTIONAL_SEPARATORS), 0)
        cleaned_text = F.concat(
            leading_separators,
            F.array_join(drop_at_positions(words, annotation["hit_words"]), ""),
        )
        return {
            "text": F.when(annotation.isNull(), F.col("text")).otherwise(cleaned_text)
        }

    contamination = _find_contamination(docs, benchmark, ngram_size, max_hashes)
    return join_sparse_annotations(docs, materialize(contamination), build_columns)


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_hashes: int
) -> DataFrame:
    """Return ``(key, hit_words, item_ids)`` for each contaminated row."""
    benchmark_ngrams = materialize(_benchmark_ngrams(benchmark, ngram_size))
    num_ngrams, lengths = benchmark_ngrams.agg(
        F.count("*"), F.collect_set("length")
    ).first()
    doc_ngrams = _document_ngrams(docs, sorted(lengths) or [ngram_size])
    num_shards = num_ngrams // max_hashes + 1
    benchmark_hashes = benchmark_ngrams.select("hash").distinct()
    hash_shards = [
        benchmark_hashes.filter(F.pmod("hash", num_shards) == shard)
        for shard in range(num_shards)
    ]
    candidates = reduce(
        DataFrame.union,
        [
            doc_ngrams.join(F.broadcast(hashes), "hash", "left_semi")
            for hashes in hash_shards
        ],
    )
    candidates = materialize(
        candidates.select("key", "start", _ngram_text().alias("window"))
    )

    items_by_ngram = benchmark_ngrams.groupBy("window", "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    verified = salted_join(candidates, items_by_ngram, ["window"], spread_by="key")
    word_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    return verified.groupBy("key").agg(
        _array_union_agg(word_positions).alias("hit_words"),
        _array_union_agg(F.col("item_ids")).alias("item_ids"),
    )


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = _with_words(benchmark, F.col("item_id")).withColumn(
        "length", F.least(F.size("words"), F.lit(ngram_size))
    )
    ngrams = _explode_ngrams(
        items.filter(F.col("length") > 0), list(range(1, ngram_size + 1))
    )
    return ngrams.select("item_id", "length", "hash", _ngram_text().alias("window"))


def _document_ngrams(docs: DataFrame, lengths: list[int]) -> DataFrame:
    tokenized = _with_words(docs, row_key().alias("key"))
    return _explode_ngrams(
        tokenized.withColumn("length", F.explode(F.lit(lengths))), lengths
    )


def _with_words(df: DataFrame, key: Column) -> DataFrame:
    tokenized = df.select(key, _split_words(text_or_empty()).alias("words"))
    return tokenized.withColumn(
        "word_hashes", F.transform("words", lambda word: F.xxhash64(word))
    )


def _split_words(text: Column) -> Column:
    """Split text into lowercase words. Mapping separators to spaces in the same pass avoids a regex."""
    non_space_separators = _SEPARATORS.replace(" ", "")
    normalized = F.translate(
        text,
        string.ascii_uppercase + non_space_separators,
        string.ascii_lowercase + " " * len(non_space_separators),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _word_count(text: Column) -> Column:
    """Count words. Padding with spaces makes the split yield the words plus exactly two empty strings."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return (F.size(F.split(padded, f"{_SEPARATOR}+")) - 2).cast("bigint")


def _explode_ngrams(tokenized: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode each row into its n-grams of ``length`` words, adding their ``start`` and ``hash``."""
    starts = index_range(F.size("words") - F.col("length") + 1)
    word_hashes = [
        F.col("word_hashes")[F.col("start") + offset] for offset in range(max(lengths))
    ]
    hashes_by_length = [
        F.when(F.col("length") == n, F.xxhash64(*word_hashes[:n])) for n in lengths
    ]
    # The fallback is never used. It makes the column non-nullable, so the planner adds no null check.
    ngram_hash = F.coalesce(*hashes_by_length, F.lit(0))
    return tokenized.withColumn("start", F.explode(starts)).withColumn(
        "hash", ngram_hash
    )


def _ngram_text() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")


def _array_union_agg(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

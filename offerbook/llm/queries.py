"""Queries that run each operator on a directory's ``documents`` table: ``query(spark, data_dir)``.

Each returns one narrow row per document or chunk, with hashes in place of long values. Where a
query can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB equivalent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerbook.llm.corpus import read_table, resolve_tokenizer_path, text_or_empty
from offerbook.llm.decontamination import with_contamination
from offerbook.llm.licenses import with_licenses
from offerbook.llm.line_dedup import drop_repeated_lines
from offerbook.llm.near_dedup import with_duplicate_classes
from offerbook.llm.packing import pack_sequences
from offerbook.llm.secret_scan import HEURISTIC_RULES, with_secrets
from offerbook.llm.sharding import write_shards
from offerbook.llm.token_counts import UnigramVocabulary, with_token_counts
from offerbook.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from offerbook.scratch import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SHARD_BYTES = 2**24


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's toxicity, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = ToxicityFilter.fit(docs, train_labels).with_verdicts(docs)
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep repeated lines only in their last document and return line counts and a text hash."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), keep="last"
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

REPEATED_LINES_SQL = rf"""
    WITH texts AS (
        SELECT row_number() OVER () AS row_no, doc_id, split(coalesce(text, ''), chr(10)) AS parts
        FROM documents),
    lines AS (
        SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                            {_ASCII_LOWER}) AS key
        FROM (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
              FROM texts)),
    repeated AS (
        SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
    judged AS (
        SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
        FROM lines LEFT JOIN repeated USING (key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged GROUP BY row_no, doc_id"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the heuristic ones."""

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    heuristic_kinds = [rule.kind for rule in HEURISTIC_RULES]
    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in heuristic_kinds
        ],
        F.sha2(format_spans(filter_spans(heuristic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack 4096-token sequences that match the corpus mix and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_sequences(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return sequences.select("sequence_id", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, if any, and all as ``license:start:end``."""
    annotated = with_licenses(read_table(spark, data_dir, "documents"))
    similarities = F.col("licenses.similarity")
    best_match = F.get(
        "licenses", F.array_position(similarities, F.array_max(similarities)) - 1
    )
    spans = F.transform(
        "licenses", lambda s: F.concat_ws(":", s.license, s.start, s.end)
    )
    return annotated.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["similarity"].alias("similarity"),
        F.size("licenses").cast("bigint").alias("n_notices"),
        F.array_join(spans, ",").alias("notices"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"""regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER}),
                                 '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
    item_windows AS (
        SELECT item_id, n, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS w
        FROM items WHERE n > 0),
    text_words AS (
        SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    text_windows AS (
        SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
                                   ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM text_words),
    hits AS (
        SELECT row_no, item_id, unnest(range(place, place + n)) AS hit
        FROM text_windows JOIN item_windows ON word = w[1] AND ahead[1 : n] = w),
    leaks AS (
        SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
        FROM hits GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
           leaks.row_no IS NOT NULL AS contaminated
    FROM texts LEFT JOIN leaks USING (row_no)"""


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards of at most 16 MiB of text and return each document's shard assignment."""
    docs = read_table(spark, data_dir, "documents")
    sharded = write_shards(docs, new_scratch_path(spark, "shards"), SHARD_BYTES)
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    return sharded.select(
        "doc_id", n_bytes, "shard", "depth", "shard_bytes", "oversized"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    clustered = with_duplicate_classes(read_table(spark, data_dir, "documents"))
    is_representative = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clustered.select("doc_id", "class_id", is_representative.alias("keep"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's Viterbi segmentation with a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    counted = with_token_counts(read_table(spark, data_dir, "documents"), vocabulary)
    return counted.select("doc_id", "n_tokens")

"""Ready-to-run corpus jobs, each taking a Spark session and a folder of tables.

Where a job can be expressed in SQL, the adjacent constant holds the equivalent DuckDB query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import mixing, search, tokens, warc
from halfstar.llm.class_lm import fit_class_model
from halfstar.llm.decontamination import MatchConfig, mark_contamination
from halfstar.llm.filter_audit import DuplicateFilter, LossCategories, audit_filters
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.integer_vectors import quantize
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.near_duplicates import group_near_duplicates
from halfstar.llm.passages import remove_repeated_passages
from halfstar.llm.quality import fit_quality_model
from halfstar.llm.sharding import shuffle_into_shards
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.words import BY_WHITESPACE
from halfstar.operators.lookup import Lookup, attach, materialize_and_coalesce
from halfstar.operators.ordering import with_row_number
from halfstar.sources.storage import job_folder, materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
VECTOR_SCALE = 1024
QUERY_STRIDE = 100
N_NEIGHBORS = 10
MIN_QUALITY = 0.3
BENCHMARK_MATCHING = MatchConfig(window_words=10, containment=1.0, verbatim=True)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
MINING_SCALE = 256
N_SHARDS = 24


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the source mix, including repeats."""
    docs = read_corpus_table(spark, folder, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", BY_WHITESPACE.count("text").alias("size"))
    )
    targets = Lookup.measure(source_targets(doc_sizes), "source")
    mix_plan = mixing.plan_mix(doc_sizes, F.col("size"), targets.frame, MAX_REPEATS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return attach(
        mix_plan, targets.select("source_size"), null_safe=True, skewed_like=doc_sizes
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def source_targets(doc_sizes: DataFrame) -> DataFrame:
    """Compute the target word count per source from each document's ``source`` and ``size``.

    Sources are sorted by name, nulls last, and assigned the repeating weights 5, 2, 1. The total
    budget is 1.5 times the corpus size, and each source is capped at twice its own size.
    """
    source_sizes = materialize_and_coalesce(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources, _ = with_row_number(source_sizes, [F.asc_nulls_last("source")])
    weight_index = ((F.col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weighted_sources = sources.withColumn(
        "weight", F.lit(list(SOURCE_WEIGHTS))[weight_index]
    )
    total_words = source_sizes.agg(F.sum("source_size")).first()[0] or 0
    return mixing.allocate_budget(
        weighted_sources, MIX_SHARE * total_words, MAX_REPEATS
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, then read back each page's record metadata."""
    output_folder = job_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, folder, "pages"), output_folder)
    records = warc.resolve_revisits(warc.read_archives(spark, output_folder))
    page_id_field = warc.PAGE_ID_FIELD.lower()
    corrupt_record_error = F.raise_error(
        F.concat_ws(" ", "path", F.lit("at"), "offset", "error")
    )
    return records.select(
        F.col("fields")[page_id_field].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.coalesce("record_type", corrupt_record_error).alias("record_type"),
        F.col("original")[page_id_field].cast("bigint").alias("refers_to"),
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by quantized inner product."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return search.find_top_inner_products(queries, vectors, N_NEIGHBORS)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds."""
    docs = read_corpus_table(spark, folder, "documents")
    score = quality_score(docs, read_corpus_table(spark, folder, "labels"))
    scored_docs = docs.select(
        "doc_id", _is_in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a quality model and return its score column. It uses only the text, not the source."""
    text = F.coalesce("text", F.lit(""))
    length_bucket = F.floor(F.log1p(F.length(text)))
    is_ascii = F.length(text) == F.octet_length(text)
    return fit_quality_model(
        docs, labels.filter(~_is_in_fold(0, of=5)), [length_bucket, is_ascii]
    ).score()


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based bigram model, holding out one of seven folds."""
    docs = read_corpus_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", _is_in_fold(2, of=7).alias("held_out"))
    model = fit_class_model(docs.filter(~F.col("held_out")))
    count_columns = (
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
    )
    score_columns = "base_score", "score", "perplexity"
    return model.score(docs).select(
        "doc_id", "held_out", *count_columns, *score_columns
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated passages of 50 or more words and its deduplicated text."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items.

    The items are reported as the SHA-256 of their ids, sorted as strings and joined by commas.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    items = read_corpus_table(spark, folder, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return mark_contamination(docs, items, BENCHMARK_MATCHING).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
), worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id, is_item, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS wording
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id AS doc_id, i.id AS item_id, unnest(range(d.start, d.start + d.size)) AS place
    FROM windows d JOIN windows i USING (wording)
    WHERE i.is_item AND NOT d.is_item
), findings AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       findings.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN findings ON id = findings.doc_id
WHERE NOT is_item
"""


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses each document names or quotes, their positions and the strictest type."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as packed token ids, then read back a summary of each document."""
    return packed(read_corpus_table(spark, folder, "documents"))


def packed(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum.

    The tokenizer is loaded from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_folder = job_folder(docs.sparkSession, "tokens")
    tokens.write_tokens(
        docs,
        output_folder,
        tokens.TokenizerConfig(tokenizer_path, END_ID, by_word=True),
    )
    tokens_df = tokens.read_tokens(docs.sparkSession, output_folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report removals and losses by label, per language, for every ordering of five filters.

    A text fails A if it has under 200 words, B if under half of them are distinct, C if over 3% of
    it is uppercase, D if it contains any of ``#$%&*|``, and E if it duplicates an earlier document.
    Null text is treated as empty, so it fails A, and also E unless it is the first occurrence.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("bigint")
    filters = {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)) < F.size(words),
        "C": 100 * n_uppercase > 3 * F.length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }
    loss_conditions = {
        "good_lost": F.col("quality") == 1,
        "toxic_lost": F.col("toxic") == 1,
    }
    losses = LossCategories(
        read_corpus_table(spark, folder, "labels", "toxic"), loss_conditions
    )
    docs = read_corpus_table(spark, folder, "documents")
    return audit_filters(docs, filters, F.col("lang"), losses, separator="")


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, concat(
               if(len(words) < 200, 'A', ''),
               if(2 * len(list_distinct(words)) < len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(rank() OVER (PARTITION BY body ORDER BY doc_id) > 1, 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), traced AS (
    SELECT *, instr(filter_order, letter)::INT AS step, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, orders, letters
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (NOT arrives AND fails) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (arrives AND fails AND is_good) AS good_lost,
           count(*) FILTER (arrives AND fails AND is_toxic) AS toxic_lost
    FROM traced GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS filter
FROM counted
"""


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`mined_triplets` on the labelled embeddings."""
    return mined_triplets(read_corpus_table(spark, folder, "embeddings", "label"))


def mined_triplets(embeddings: DataFrame) -> DataFrame:
    """For every 100th embedding, mine up to 10 hard negatives for each of its top 5 positives."""
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", MINING_SCALE).alias("vector")
    )
    return mine_hard_negatives(vectors, F.col("vec_id") % QUERY_STRIDE == 0)


HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS is_alike,
           list_dot_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id <> v.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score,
           row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) AS positive_rank
    FROM scored WHERE is_alike
    QUALIFY positive_rank <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT
           AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score,
       positive_rank::INT AS positive_rank
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
"""


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position and text checksum after a uniform shuffle into 24 shards.

    Shards are balanced by row count. ``size`` is the text length in bytes plus 8 bytes for the id.
    Changing the number of shards may move any row, so ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        read_corpus_table(spark, folder, "documents"), N_SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

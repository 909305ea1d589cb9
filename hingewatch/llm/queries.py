"""The corpus operators applied to whole tables, with their results as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hingewatch.llm import (decontamination, language_spans, ngram_join, packing, personal_data, quality_score,
                            secret_scan, substring_dedup, vector_links, vector_whitening, warc)
from hingewatch.session import new_run_dir
from hingewatch.sources.tables import read_table


def id_remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of doc_id as text, which deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and a digest of those of fixed form."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s.kind.isin(*secret_scan.FIXED_KINDS))
    return found.select("doc_id", *map(count, secret_scan.FIXED_KINDS),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and a digest of what has a fixed form."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    fixed = F.filter("personal_data", lambda s: s.fixed)

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s.fixed & (s.kind == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.FIXED), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words."""
    return substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), new_run_dir(spark, "pages"))
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return ngram_join.near_duplicate_groups(read_table(spark, folder, "documents"), width=3, percent=90)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = quality_score.fit_quality_model(documents, labels.where(id_remainder(5) != 0))
    score = F.col("quality_score")
    return quality_score.score_quality(documents, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h.end - h.start)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, as link counts and groups."""
    return vector_links.link_vectors(read_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings on their eight main directions, a row for each. They are turned
    into whole numbers first, so that sums over all of them are exact."""
    vectors = vector_whitening.usable(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows, learned = vector_whitening.whiten_vectors(vectors.select("vec_id", whole.alias("embedding")), components=8)
    if learned is None:
        return rows.selectExpr("vec_id", "1 as component", "0L as n", "0L as deviation", "0D as whitened",
                               "0D as explained", "0D as identity_error")
    apart = F.zip_with("embedding", F.array(*map(F.lit, learned.sums)), lambda x, total: x * learned.count - total)
    # Null if the sum is too large for a long.
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    explained = F.array(*[F.lit(s / learned.total) for s in learned.spreads])
    return rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(learned.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "i").alias("explained"), F.lit(learned.identity_error).alias("identity_error"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_spans.fit_language_model(documents.where(id_remainder(4) != 2))
    main = F.try_element_at("languages", F.lit(1))
    return language_spans.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), F.coalesce(main.lang, F.lit("und")).alias("lang_pred"),
        F.coalesce(main.share, F.lit(0.0)).alias("score"))

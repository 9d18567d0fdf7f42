"""Jobs of (spark, tables_dir) that apply the operators to landed tables."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm import audit, bpe, classifier, codebooks, minhash, packing, pii, quality, sharding, simhash, vectors
from marketlane.llm.tables import stored
from marketlane.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of pattern matches, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.with_personal_data(docs)
    base = F.filter("personal_data", lambda d: ~d["by_model"])

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda d: d["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda d: F.concat_ws(":", d["kind"], d["start"], d["end"])), ",")

    return found.select(
        "doc_id",
        *(counted(kind) for kind in pii.KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; shards differ by one row at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens."""
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        return packing.pack_documents(read_table(spark, tables_dir, "documents"), file.read(), capacity=2048)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(tokenizer_path or default_tokenizer())
    docs = read_table(spark, tables_dir, "documents")
    digests = bpe.digests(bpe.encoded(F.col("text"), vocabulary), vocabulary)
    return docs.select("doc_id", digests.alias("_digests")).select("doc_id", "_digests.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    score = classifier.score(F.col("text"), quality_model(spark, tables_dir))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", accepted(F.col("score")).cast("int")
    )


def quality_model(spark: SparkSession, tables_dir: str, sample_rows: int = 1500) -> classifier.Classifier:
    """Train on at most `sample_rows` labelled documents outside the held-out fifth, drawn by hash."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    sample = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return classifier.train_classifier(docs.join(F.broadcast(sample), "doc_id"), "quality")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def accepted(score: Column) -> Column:
    return score >= 0.3


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.with_quality(docs, keep_text=False).select("doc_id", *(f"quality.{c}" for c in counts))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return vectors.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, neighbours=20).select(
        "query_id", "rank", "vec_id", "score"
    )


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by shared word shingles, and whether it stands for its group."""
    groups = minhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, similarity=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every embedding, its error and that of its label, and a digest of the codebooks."""
    embeddings = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = codebooks.compress_vectors(embeddings)
    digest = sha256(",".join(str(n) for book in books for n in book.ravel()).encode()).hexdigest()
    # Stored, so that the planner knows whether the labels are few enough to broadcast.
    by_label = stored(
        coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")), "label-errors"
    )
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five simple text filters remove in each language, in every order.

    A: under 100 words. B: under 80% of the words are distinct. C: over 10%
    capitals A-Z. D: any of `#$%&*|`. E: a smaller doc_id has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(quality.SPACE))
    # A step of its own, because the words are read several times.
    words = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", text.alias("text"), F.split(trimmed, r"[\x20\x09-\x0D]+").alias("words"), (trimmed != "").alias("any")
    )
    n_words = F.when(F.col("any"), F.size("words")).otherwise(0)
    measured = words.select(
        "doc_id",
        "lang",
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        (n_words < 100).alias("A"),
        (F.col("any") & (100 * F.size(F.array_distinct("words")) < 80 * n_words)).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    labels = (
        read_table(spark, tables_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    )
    flagged = audit.with_later_copies(stored(measured, "filter-flags"), "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return audit.audit_filters(
        flagged, {name: F.col(name) for name in "ABCDE"}, F.col("lang"), {"good": F.col("good"), "toxic": F.col("toxic")}
    )


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

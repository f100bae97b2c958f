"""One function of (session, folder of tables) per operator, with the parameters used in production."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.llm import hamming_search, language_id, personal_data, quality, secrets_scan
from quartet.llm.collocations import collocations
from quartet.llm.decontamination import contaminated_words
from quartet.llm.likelihood import text_likelihood
from quartet.llm.mixing import mixed_documents
from quartet.llm.near_duplicates import near_duplicate_groups
from quartet.llm.sequence_packing import packed_documents
from quartet.llm.spans import listed
from quartet.llm.vector_codes import vector_codes
from quartet.sources.tables import read_raw


def _remainder(n: int) -> F.Column:
    """A fixed split of documents into ``n`` parts."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items found."""
    found = contaminated_words(read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a weighted mix of all sources takes of every document: how many words, and their text by shard."""
    return mixed_documents(read_raw(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of them."""
    docs = read_raw(spark, source_dir, "documents")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.predict_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict kinds, and all spans."""
    docs = read_raw(spark, source_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_classifier(docs))
    return found.select(
        "doc_id",
        *(_count("strict", kind) for kind in personal_data.STRICT),
        F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, and all spans."""
    docs = read_raw(spark, source_dir, "documents")
    ratio = secrets_scan.fit_markov_models(secrets_scan.labelled_samples(docs))
    found = secrets_scan.find_secrets(docs, ratio)
    return found.select(
        "doc_id",
        *(_count("known", kind) for kind in secrets_scan.KNOWN),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def _count(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of every document whose four-word shingles repeat another's at a similarity of 0.8 or more."""
    return near_duplicate_groups(read_raw(spark, source_dir, "documents"), width=4, percent=80)


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document, by word counts and by a subword lattice learnt from four fifths."""
    docs = read_raw(spark, source_dir, "documents")
    split = "crc32(cast(doc_id as string)) % 5"
    scored = text_likelihood(docs, learn=f"{split} <> 1")
    return scored.select(
        "doc_id",
        F.coalesce(F.expr(f"{split} = 1"), F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest binary codes, among all vectors, of every twentieth vector."""
    vectors = read_raw(spark, source_dir, "embeddings")
    codes = hamming_search.binary_codes(vectors, "vec_id", "embedding").checkpoint()
    return hamming_search.nearest_codes(codes, codes.where("id % 20 = 0"), k=10)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, by a model fitted to labels of four fifths of them."""
    docs, labels = read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "labels")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    known = labels.where(~held_out).where("quality is not null").select("doc_id", "quality")
    labelled = quality.labelled_sample(docs.select("doc_id", "text", "n_chars"), known)
    scored = quality.score_quality(docs, quality.fit_quality(labelled))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def coded_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, and how much of each vector and of each label's vectors they lose."""
    coded, books = vector_codes(read_raw(spark, source_dir, "embeddings"))
    numbers = ",".join(map(str, books.reshape(-1).tolist()))
    # A label may hold a third of all vectors, so its total is offered under several numbers.
    copies = 16
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    coded = coded.withColumn("copy", F.pmod(F.xxhash64("vec_id"), F.lit(copies)).cast("int"))
    return coded.join(totals, coded["label"].eqNullSafe(totals["of"]) & (coded["copy"] == totals["copy"]), "left").select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens."""
    pieces = packed_documents(read_raw(spark, source_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def frequent_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return collocations(read_raw(spark, source_dir, "documents"))

"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder with the Parquet tables
``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``, and returns
one row per document, page or match.  Rows that a model may not learn from are set apart by a
checksum of their id, so that its accuracy on them can be measured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from . import (decontaminate, fill_middle, hosts, language, mixing, near_copies, quality, repeated_lines,
               resampling, top_matches, toxicity, web_archive, word_model)

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(n: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n, F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _read(spark, folder, "documents")
    apart = _remainder(4) == 2
    model = language.fit(docs.where(~apart))
    found = language.predict_language(docs.select("doc_id", "text", apart.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed and blocked pages."""
    rules = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES])).alias("r")).select("r.*")
    return hosts.judge_urls(_read(spark, folder, "pages"), rules)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams."""
    return near_copies.near_copy_groups(_read(spark, folder, "documents"), words=4, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass two firm limits and the weighed quality rules."""
    docs = quality.judge_quality(_read(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs, apart = _read(spark, folder, "documents"), _remainder(5) == 0
    model = toxicity.fit(docs, _read(spark, folder, "labels"), ~apart)
    found = toxicity.toxicity_scores(docs.select("doc_id", "text", apart.alias("held_out")), model)
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain ten consecutive words of a benchmark item."""
    found = decontaminate.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under counts and under the word model."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", (_remainder(7) != 2).alias("learn"))
    found = word_model.score_texts(docs, "learn")
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to a web archive and read back from it."""
    place = f"{ensure_checkpoint_dir(spark)}/archives/{uuid.uuid4().hex}"
    web_archive.write_archive(_read(spark, folder, "pages"), place)
    return web_archive.read_archive(spark, place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return repeated_lines.remove_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with target weights takes."""
    found = mixing.mix_sources(_read(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches.best_matches(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of documents that resemble the benchmark's texts."""
    found = resampling.resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def fill_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged for filling in the middle, and rebuilt from that."""
    found = fill_middle.restore(fill_middle.rearrange(_read(spark, folder, "documents")))
    digest = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output").alias("output_sha256"),
                        digest("text").alias("restored_sha256"))

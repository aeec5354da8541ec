"""Ready-made jobs `(spark, folder) -> DataFrame` over the tables documents, pages, benchmark and embeddings.

Each job applies one operator of this package to a whole table and returns one row per
document or page.  The operators themselves take any DataFrame with the same columns and
return texts, spans or token ids, from which the jobs derive counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carefabric.llm import (bpe, chat_format, decontamination, html_extraction, language_id, licenses, line_dedup, near_dedup,
                            personal_data, quality, sharding, vector_codes)
from carefabric.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sha256_of_list(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ",").cast("binary"), 256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document, exactly or nearly."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    keyed = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(keyed, 40, fallback="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 80 % similar; one stays of each."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), near_dedup.Settings(shingle_words=4))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of what stands there as written, and all spans, disguised ones included."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and stated licences per document; score is the confidence of the clearest statement."""
    found = licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    places, phrases, stated = F.col("phrases.word"), F.col("phrases.label"), F.col("licenses.label")
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(phrases).alias("base_labels"), joined(F.concat(phrases, stated)).alias("labels"),
        F.coalesce(F.array_max("licenses.confidence"), F.when(F.size("phrases") > 0, 0.5), F.lit(0.0)).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the fixed rules and the outlier test."""
    return quality.judge(_table(spark, folder, "documents")).drop("text_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = html_extraction.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold runs of ten words of a benchmark item, or a whole shorter item."""
    found = decontamination.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    n_hit = F.size("leaked_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
                        _sha256_of_list(F.col("leaked_items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids, and of the text they decode to."""
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return bpe.decode(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _sha256_of_list(F.col("token_ids")).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four codes, with its error, the error of all vectors of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(_table(spark, folder, "embeddings"))
    coded = materialize(coded, "vector-errors")
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation what its training windows hold: all turns once, and the text that counts for the loss."""
    joined = lambda texts: F.array_join(texts, "")
    windows = chat_format.format_conversations(turns).select(
        "conv_id", "window", F.length("text").alias("chars"), chat_format.trained_texts(F.col("text"), F.col("loss")).alias("trained"),
        F.expr("n_repeated + 1").alias("first_new"), chat_format.read_turns(F.col("text")).alias("turns"))
    new = F.slice("turns", F.col("first_new"), F.size("turns"))
    parts = windows.select("conv_id", "chars", F.size("turns") - F.col("first_new") + 1, F.struct(
        "window", joined(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns"),
        joined(F.col("trained")).alias("trained")).alias("part")).toDF("conv_id", "chars", "new_turns", "part")
    whole = parts.groupBy("conv_id").agg(
        F.sum("new_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sum(F.length("part.trained")).alias("loss_chars"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    digest = lambda field: F.sha2(joined(F.col(f"parts.{field}")).cast("binary"), 256)
    return whole.select("conv_id", "n_turns", digest("turns").alias("turns_sha256"), "loss_chars",
                        digest("trained").alias("loss_sha256"), "formatted_chars")

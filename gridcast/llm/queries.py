"""Jobs that run each operator over a whole table of a dataset folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import archive, bpe, chat_format, license_notices, ngram_model, overlap_join, packing, periodic_runs, quality, ranked_search, winnowing
from gridcast.llm import line_dedup as repeats
from gridcast.llm import near_duplicates as duplicates
from gridcast.session import new_work_dir, shared_dir
from gridcast.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its counts, whether it fails the base rules on length and
    repetition, and whether the whole rule table keeps it."""
    m = F.col("quality")
    base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    counts = [m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality.assess(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *counts, base_failed.alias("base_failed"), (~base_failed & m["kept"]).alias("kept"), m["broken"].alias("broken_rules")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the group of texts that pairs of neighbouring words link at
    80% overlap, and whether it is the one to keep."""
    return duplicates.near_duplicates(read(spark, data_dir, "documents"), words=2, percent=80)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a new web archive and list its records as read back."""
    folder = new_work_dir(spark, "web-archive")
    archive.write_archive(read(spark, data_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    return archive.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select("doc_id", "text", "removed_chunks")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text."""
    formatted = chat_format.format_conversations(conversations)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", chat_format.read_turns(F.col("formatted")))
        .withColumn("learned", chat_format.read_learned(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that say most of what each benchmark item says."""
    return ranked_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the group of texts that runs of four words link at 85% overlap."""
    return overlap_join.overlapping(read(spark, data_dir, "documents"), words=4, percent=85)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and
    of the text without what they repeat."""
    best = periodic_runs.strongest(F.col("runs"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return periodic_runs.find_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them; the others,
    chosen by their id, are held out and show how well it carries over."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    shared_dir(spark)
    model = ngram_model.train(docs.where(~held_out), new_work_dir(spark, "language-model"))
    return ngram_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; a row per piece."""
    packed = packing.pack(read(spark, data_dir, "documents"), packing.tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return packed.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        packing.ids_crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to word-piece ids and decode them again."""
    docs, tokenizer = read(spark, data_dir, "documents"), packing.tokenizer_file("word_bpe_49k.json")
    lexicon = bpe.build_lexicon(docs, tokenizer, new_work_dir(spark, "lexicon"))
    return bpe.encode_texts(docs, tokenizer, lexicon).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices, also slightly misspelt ones, per document."""
    exact = F.filter("found", lambda x: x["phrase"])
    starts = F.transform(exact, lambda x: x["first_word"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return license_notices.find_notices(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )


def fingerprint_likeness(texts: DataFrame) -> DataFrame:
    """Takes doc_id, n_chars, edited_sha256, text, edited and following. Gives the
    fingerprints of ``text`` and ``edited`` (hexadecimal hashes in order), and how
    like that of ``text`` the ones of ``edited`` and ``following`` are."""
    prints = winnowing.fingerprints(texts, ["text", "edited", "following"], keep=["doc_id", "n_chars", "edited_sha256"])
    mine, edited, following = (prints[name]["hashes"] for name in ("text", "edited", "following"))
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex(mine)).alias("fingerprint"),
        F.lower(F.hex(edited)).alias("edited_fingerprint"),
        winnowing.likeness(mine, edited).alias("near_edited"),
        winnowing.likeness(mine, following).alias("near_next"),
    )

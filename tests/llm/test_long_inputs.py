"""Work on long texts and conversations grows with their length, and the pipeline's
stages keep the columns of documents. All texts are made up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcast.llm import bpe, chat_format, license_notices, packing, quality
from gridcast.llm.mapped import map_arrays
from gridcast.session import new_work_dir

MISSPELT = "relaesed under the mit licence"


def test_many_misspelt_notices_are_found_in_steady_time():
    scanner = license_notices.Scanner({}, license_notices.NOTICES)
    seconds = []
    for count in (500, 4000):
        text = " ".join(f"{MISSPELT} w{i}" for i in range(count))
        begun = time.perf_counter()
        found = scanner.notices_in(text)
        seconds.append(time.perf_counter() - begun)
        assert [text[start:end] for _, start, end, label, _ in found if label == "mit"] == [MISSPELT] * count
    assert seconds[1] < 24 * seconds[0]


def test_long_conversations_read_back(spark):
    rows = [(i % 2, i // 2, "assistant" if i % 3 else "user", f"ñ<|{i}\\") for i in range(20_000)]
    made = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    read = made.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"), "formatted", "loss_spans")
    for row in read.collect():
        turns = [(role, text) for conv, _, role, text in rows if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.learned == "".join(text for role, text in turns if role == "assistant")
        last = row.loss_spans[-1]
        assert row.formatted[last.start : last.start + last.length] == row.formatted.encode()[last.first_byte : last.first_byte + last.bytes].decode()


def test_lexicon_takes_no_more_words_than_asked(spark):
    texts = spark.createDataFrame([(" ".join(f"word{i % (k + 1)}" for i in range(200)),) for k in range(30)], "text string")
    path = packing.tokenizer_file("word_bpe_49k.json")
    small, none = (map_arrays(bpe.build_lexicon(texts, path, new_work_dir(spark, "lexicon-test"), size)) for size in (10, 0))
    held = [ids for ids in bpe.look_up(small, [f"word{i}".encode() for i in range(30)]) if ids is not None]
    assert len(held) <= 10 and bpe.look_up(none, [b"word0"]) == [None]


@pytest.mark.parametrize("stage", [corpus_pipeline.good_quality, corpus_pipeline.without_repeats, corpus_pipeline.one_of_each])
def test_stages_keep_clashing_columns(spark, stage):
    lines = "\n".join(" ".join(f"the river{i}{k}" for k in range(6)) for i in range(12))
    rows = [(i, f"{lines}\nbut number {i} is not", "mine", 7, i) for i in range(2)] + [(None, lines, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, removed_chunks int, row int")
    if stage is corpus_pipeline.without_repeats:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    first = left.where("doc_id = 0").first()
    assert first is not None and (first.quality, first.removed_chunks, first.row) == ("mine", 7, 0)


def test_repeated_lines_count_as_a_share_of_lines(spark):
    lines = [f"the river of house {i} is old and the lamp is in it" for i in range(20)]
    docs = spark.createDataFrame([(1, "\n".join(lines + lines[:9])), (2, "\n".join(lines + lines[:2]))], "doc_id long, text string")
    broken = {row.doc_id: row.quality.broken for row in quality.assess(docs).collect()}
    assert any("duplicate_line_ratio" in rule for rule in broken[1]) and not any("duplicate_line_ratio" in rule for rule in broken[2])

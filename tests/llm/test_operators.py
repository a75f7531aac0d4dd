"""Each corpus operator on small made-up rows, against brute force or a round trip.

All texts, pages and conversations here are made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridcast.llm import archive, bpe, chat_format, license_notices, line_dedup, near_duplicates, ngram_model, packing, quality, winnowing
from gridcast.llm.elias_fano import EliasFano, encode
from gridcast.session import new_work_dir

WORDS = "the of and stone river lamp green walks under seven birds while it rains on old roofs near a quiet harbour".split()
ODD = [None, "", " \n\t ", "x", "a\xa0  b", "é <|endoftext|> ΣΑΣ \x00 🎉", "same same same", "same same same"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    texts = [*ODD, base, base, " ".join(near), prose(2, 300), "word " * 30_000]
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(3)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_quality_counts_and_rules(docs):
    rows = by_id(quality.assess(docs))
    assert rows[0].quality.n_words == rows[1].quality.n_words == 0 and not rows[0].quality.kept
    assert (rows[6].quality.n_words, rows[6].quality.n_repeat_words) == (3, 0)
    assert rows[12].quality.n_repeat_words == 30_000 and not rows[12].quality.kept


def test_quality_has_no_upper_length(spark):
    counts = {"n_words": 3_000_000, "word_chars": 15_000_000, "n_symbols": 0, "n_lines": 0, "n_dup_lines": 0, "n_repeat_words": 0, "n_stop_words": 900_000}
    row = spark.range(1).select(F.struct(*(F.lit(n).alias(name) for name, n in counts.items())).alias("m"))
    assert row.select(quality.broken_rules(F.col("m")).alias("broken")).first().broken == []


def test_near_duplicates_group_copies_only(docs):
    rows = by_id(near_duplicates.near_duplicates(docs))
    assert {i for i, row in rows.items() if row.component_id != i} == {7, 9, 10}
    assert rows[9].component_id == rows[10].component_id == 8 and rows[8].kept and not rows[9].kept
    assert rows[0].n_shingles == 0 and rows[0].kept


def test_near_duplicates_of_a_large_loose_group_match_all_pairs(spark):
    # Copies with up to 45 changed words: some link directly, some only in a chain.
    base, pick = prose(3, 300).split(), random.Random(5)
    texts = []
    for i in range(120):
        copy = list(base)
        for at in pick.sample(range(300), i % 46):
            copy[at] = f"new{i}_{at}"
        texts.append(copy)
    sets = [{*zip(t, t[1:], strict=False)} for t in texts]
    root = list(range(120))
    for _ in range(120):
        for i in range(120):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(120)):
            break
    given = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = by_id(near_duplicates.near_duplicates(given, words=2))
    assert [rows[i].component_id for i in range(120)] == root


def test_pipeline_keeps_rows_without_id_and_one_of_repeated_rows(spark):
    rows = [(None, prose(30, 80)), (None, prose(31, 80)), (1, prose(32, 80)), (1, prose(32, 80)), (2, prose(32, 80)), (3, prose(33, 80))]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each(spark, given, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([*rows[:3], rows[5]], key=str)


def test_archive_gives_back_every_record(spark):
    pages = spark.createDataFrame([(1, "http://a/", "<p>é</p>"), (2, "b\r\nc", "<p>é</p>"), (3, None, None)], "page_id long, url string, html string")
    folder = new_work_dir(spark, "archive-test")
    archive.write_archive(pages, folder, "2024-01-01T00:00:00Z")
    rows = {row.page_id: row for row in archive.read_archive(spark, folder).collect()}
    assert (rows[1].record_type, rows[1].refers_to, rows[2].record_type, rows[3].payload_bytes) == ("revisit", 2, "response", 0)
    assert bytes(rows[2].record).endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode()) and b"b%0D%0Ac\r\n" in bytes(rows[2].record)


def test_repeated_passage_stays_once(spark):
    passage = "\n".join(prose(seed, 30) for seed in (10, 11, 12))
    rows = [(1, f"{prose(20, 40)}\n{passage}\n{prose(21, 40)}"), (2, f"{prose(22, 40)}\n{passage}"), (3, "short line\nshort line"), (4, None), (5, "")]
    found = by_id(line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].text == rows[0][1] and found[2].text == prose(22, 40)
    assert (found[3].text, found[4].text, found[5].text) == ("short line\nshort line", None, "")


def test_repeated_paragraphs_go_with_the_blank_lines_between(spark):
    paragraphs = [prose(seed, 30) for seed in (13, 14, 15)]
    rows = [(1, "\n\n".join([prose(23, 40), *paragraphs])), (2, "\n\n".join([prose(24, 40), *paragraphs, prose(25, 40)]))]
    rows += [(3, "\n \n\n".join(paragraphs)), (4, f"{paragraphs[0]}\n\n{prose(26, 40)}")]
    found = by_id(line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].text == rows[0][1] and found[4].text == rows[3][1]
    assert found[2].text == f"{prose(24, 40)}\n\n\n{prose(25, 40)}" and found[3].text == ""


def test_repeated_passages_of_short_lines_go_whatever_surrounds_them(spark):
    rows, wanted = [], {}
    for i in range(20):
        passage = [prose(100 * i + k, 9) for k in range(6)]
        for copy in (0, 1):
            before, after = ([prose(5000 + 100 * i + 10 * k + copy, 9) for k in span] for span in (range(4), range(4, 8)))
            rows.append((20 * copy + i, "\n".join([*before, *passage, *after])))
            wanted[20 * copy + i] = "\n".join([*before, *after]) if copy else rows[-1][1]
    rows.append((40, "\n".join([prose(0, 9), *(prose(k, 9) for k in range(2, 6)), prose(1, 9)])))  # other order: at most 36 words in a row
    wanted[40] = rows[-1][1]
    found = by_id(line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: row.text for i, row in found.items()} == wanted


def test_equal_hashes_of_other_lines_remove_nothing(spark, monkeypatch):
    # Every chunk is given the same hash: only equal bytes may go.
    cut = line_dedup.chunks
    monkeypatch.setattr(line_dedup, "chunks", lambda *given: cut(*given).withColumn("mark", F.lit(1)))
    rows = [(1, f"{prose(30, 60)}\n{prose(31, 60)}"), (2, f"{prose(32, 60)}\n{prose(33, 60)}"), (3, prose(30, 60))]
    found = by_id(line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].text for i in (1, 2, 3)] == [rows[0][1], rows[1][1], ""]


def test_all_repeated_passages_go_and_nothing_else(spark):
    pick = random.Random(9)
    passages = [[prose(7000 + 50 * p + k, pick.choice([1, 4, 12, 30, 60])) for k in range(40)] for p in range(30)]
    for i, lines in enumerate(passages):  # just enough lines for 50 words
        count = next(n for n in range(1, 41) if sum(len(line.split()) for line in lines[:n]) >= 50)
        passages[i] = lines[:count]
    rows, wanted = [], {}
    for i in range(90):
        before, after = ([prose(20_000 + 20 * i + 10 * side + k, pick.choice([1, 8, 49])) for k in range(pick.randrange(1, 9))] for side in (0, 1))
        rows.append((i, "\n".join([*before, *passages[i % 30], *after])))
        wanted[i] = "\n".join([*before, *after]) if i >= 30 else rows[-1][1]
    found = by_id(line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: row.text for i, row in found.items()} == wanted


def test_elias_fano_reads_and_searches():
    values = np.sort(np.random.default_rng(0).integers(0, 2**50, 3000, dtype=np.uint64))
    coded = EliasFano(encode(values, "v"), "v")
    wanted = np.concatenate([values, values + np.uint64(1)])
    assert (coded.get(np.arange(3000)) == values).all() and (coded.successor(wanted) == np.searchsorted(values, wanted)).all()


def test_language_model_sums_to_one_and_knows_pairs(spark):
    train = spark.createDataFrame([("a b a b a c",), (None,)], "text string")
    model = ngram_model.train(train, new_work_dir(spark, "model-test"))
    assert (model.tokens, model.words) == (8, 4)
    given = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b", "c", "zzz", "", None])], "doc_id long, text string")
    rows = by_id(ngram_model.score(given, model))
    assert (rows[0].n_tokens, rows[0].n_known, rows[3].n_known, rows[5].n_tokens) == (2, 2, 1, 1)
    assert rows[4].word_score == pytest.approx(math.log10(3 / 13)) and rows[4].score == rows[5].score
    # After the end of a text: seen once before "a" and once before the end, of two.
    assert rows[4].score == pytest.approx(math.log10(1 / 3 + 3 / 13 / 3), abs=1e-3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    path = packing.tokenizer_file(name)
    library = Tokenizer.from_file(path)
    texts = [t or "" for t in ODD] + [prose(1, 50), "don't  I'LL\r\n\n 12 ", "e \u0301x \u1e9e"]
    ids, bounds = bpe.Encoder(path).encode(pa.array(texts))
    wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == wanted
    assert bpe.Encoder(path).decode(ids, bounds) == [library.decode(w, skip_special_tokens=False) for w in wanted]


def test_lexicon_encodes_like_the_merges(spark, docs):
    path = packing.tokenizer_file("word_bpe_49k.json")
    lexicon = bpe.build_lexicon(docs, path, new_work_dir(spark, "lexicon-test"), size=50)
    assert by_id(bpe.encode_texts(docs, path, lexicon)) == by_id(bpe.encode_texts(docs, path))


def test_packing_keeps_every_token_once(docs):
    path = packing.tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(docs, path, end_id=1, length=64).collect()
    places = sorted((row.sequence_id, row.offset, len(row.ids) // 4) for row in rows)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places[:-1], places[1:], strict=True))
    assert all(offset + size <= 64 for _, offset, size in places)
    library = Tokenizer.from_file(path)
    for doc in docs.collect():
        own = sorted((row.start, bytes(row.ids)) for row in rows if row.doc_id == doc.doc_id)
        wanted = [*library.encode(doc.text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(ids for _, ids in own), np.uint32).tolist() == wanted


def test_notices_with_edits_are_found(spark):
    texts = ["Released under the MIT License.", "Licensed under teh Apache Licence, Version 2.0", "the river under the lamp", None]
    rows = by_id(license_notices.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {x.label for x in rows[0].found} == {"mit"} and [x.first_word for x in rows[0].found if x.phrase] == [1]
    assert [(x.label, x.phrase) for x in rows[1].found] == [("apache-2", False)] and 0.8 < rows[1].found[0].score < 1
    assert rows[2].found == rows[3].found == []


def test_misspelt_notice_before_an_exact_one_is_found():
    scanner = license_notices.Scanner({}, license_notices.NOTICES[:1])
    text = "relaesed under the mit license released under the mit license released under teh mit license"
    assert [text[start:end].split()[0] for _, start, end, _, _ in scanner.notices_in(text)] == ["relaesed", "released", "released"]


def test_short_texts_share_a_fingerprint_with_their_first_half():
    for seed in range(50):
        text, other = prose(seed, 20)[:60], prose(seed + 100, 20)[:30]
        hashes, _, first = winnowing.winnow(pa.array([text, text[:30] + other]))
        assert {*hashes[: first[1]].tolist()} & {*hashes[first[1] :].tolist()}


def test_winnowing_matches_brute_force_and_its_guarantee():
    texts = ["", "abc", prose(4, 8), prose(5, 200), "a" * 500]
    hashes, places, first = winnowing.winnow(pa.array(texts), gram=5, window=8)
    for i, text in enumerate(texts):
        data = text.encode()
        runs = [data[j : j + 5] for j in range(max(len(data) - 4, min(len(data), 1)))]
        # The hash of a run, as the function gives it for a text that is just that run.
        known = {run: int(winnowing.winnow(pa.array([run.decode()]), gram=5, window=8)[0][0]) for run in {*runs}}
        values = [known[run] for run in runs]
        spans = [range(j, min(j + 8, len(runs))) for j in range(max(len(runs) - 7, min(len(runs), 1)))]
        wanted = sorted({min(span, key=lambda j: (values[j], -j)) for span in spans})
        assert places[first[i] : first[i + 1]].tolist() == wanted
        assert hashes[first[i] : first[i + 1]].tolist() == [values[j] for j in wanted]


def test_conversations_read_back(spark):
    control = "\\<|turn|>x<|end|>\n<|next|>\\"
    turns = [(1, 2, "assistant", control), (1, 1, "user", None), (1, 3, "assistant", "<"), (None, 1, None, control)]
    given = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    made = chat_format.format_conversations(given)
    rows = {
        row.conv_id: row
        for row in made.select(
            "conv_id",
            chat_format.read_turns(F.col("formatted")).alias("turns"),
            chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        ).collect()
    }
    assert [tuple(t) for t in rows[1].turns] == [("user", ""), ("assistant", control), ("assistant", "<")]
    assert rows[1].learned == control + "<" and [tuple(t) for t in rows[None].turns] == [("", control)]


def test_empty_table(spark, docs):
    none = docs.where("false")
    path = packing.tokenizer_file("word_bpe_49k.json")
    model = ngram_model.train(none, new_work_dir(spark, "empty-model"))
    for result in (
        quality.assess(none),
        near_duplicates.near_duplicates(none),
        line_dedup.remove_repeats(none),
        ngram_model.score(none, model),
        packing.pack(none, packing.tokenizer_file("byte_bpe_50k.json"), end_id=1),
        bpe.encode_texts(none, path, bpe.build_lexicon(none, path, new_work_dir(spark, "empty-lexicon"))),
        license_notices.find_notices(none),
        winnowing.fingerprints(none, ["text"], keep=["doc_id"]),
    ):
        assert result.count() == 0
    assert ngram_model.score(docs, model).count() == docs.count() and os.environ["TOKENIZER_DIR"]

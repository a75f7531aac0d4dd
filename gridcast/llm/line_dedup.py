"""Removal of passages that occur in several places of a corpus.

A passage consists of whole lines. A rolling minimum over the hashes of lines chooses
where chunks begin, so the same lines are cut alike whatever stands around them. A chunk
runs on until it has most of the words that a passage needs; every repeated passage
holds a whole one. Chunks with the hash of an earlier one are compared with it line by
line, by their bytes, and extended as far as the lines around them agree as well. Only
DataFrame operations are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.quality import let
from gridcast.session import new_work_dir, shared_dir

WORDS = r"[^ \t-\r]+"
#: Cells of 64 bits in the filter that picks texts by their key: two megabytes at most.
CELLS = 1 << 17


def chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """``mark`` (the hash), ``id``, ``version`` and ``row`` of every chunk; rows number
    the lines with words.

    A line begins a chunk where it has the least hash of all lines that begin within a
    third of ``min_words`` words from some line on. So each run of ``min_words`` words
    has such a line in its first third, and the rest of it holds the chunk."""
    reach = min_words // 3
    lines = docs.select("id", "version", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    words = F.regexp_count("line", F.lit(WORDS)).cast("long").alias("words")
    own = Window.partitionBy("id", "version")
    placed = (
        lines.select("id", "version", "at", words, F.xxhash64("line").alias("mark"))
        .where("words > 0")
        .repartition("id", "version")
        .distinct()
        .withColumn("before", F.sum("words").over(own.orderBy("at")) - F.col("words"))
        .withColumn("row", F.row_number().over(own.orderBy("at")) - 1)
    )
    ahead, chunk = (own.orderBy("before").rangeBetween(0, length - 1) for length in (reach, min_words - reach + 1))
    # The least hash from each line on; its line is chosen if any line up to there says so.
    least = F.min(F.struct("mark", "row")).over(ahead)["row"].alias("least")
    whole = F.sum("words").over(chunk) > min_words - reach
    cut = placed.select("id", "version", "row", "before", least, whole.alias("whole"), F.xxhash64(F.collect_list("mark").over(chunk)).alias("mark"))
    behind = own.orderBy("before").rangeBetween(1 - reach, 0)
    chosen = F.array_contains(F.collect_set("least").over(behind), F.col("row"))
    return cut.withColumn("chosen", chosen).where("chosen and whole").select("mark", "id", "version", "row")


def agreeing(lines: Column, earlier: Column, row: Column, first: Column, step: int, most: Column) -> Column:
    """How many lines are the same from ``row`` and ``first`` on, up to ``most``."""
    places = F.when(most > 0, F.sequence(F.lit(0), most - 1)).otherwise(F.array().cast("array<int>"))
    same = F.transform(places, lambda i: lines[row + step * i]["line"] == earlier[first + step * i]["line"])
    end = F.array_position(same, F.lit(False)).cast("int")
    return F.when(end == 0, F.size(same)).otherwise(end - 1)


def repeated_stretch(match: Column, lines: Column, earlier: Column, min_words: int) -> Column:
    """First and last line of what stands around a matching chunk in both texts; null
    for less than ``min_words`` words. The chunks before and after see to the rest."""
    row, first = match["row"], match["first_row"]
    onward = agreeing(lines, earlier, row, first, 1, F.least(F.size(lines) - row, F.size(earlier) - first, F.lit(2 * min_words)))
    back = agreeing(lines, earlier, row - 1, first - 1, -1, F.least(row, first, F.lit(min_words)))

    def stretch(span: Column) -> Column:
        held = F.slice(lines, row - span["back"] + 1, span["back"] + span["onward"])
        total = F.aggregate(held, F.lit(0), lambda words, line: words + line["words"])
        return F.when((span["onward"] > 0) & (total >= min_words), F.struct(held[0]["at"].alias("start"), F.element_at(held, -1)["at"].alias("end")))

    return let(F.struct(back.alias("back"), onward.alias("onward")), stretch)


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` from files, for the several joins that read it."""
    path = new_work_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def picked(rows: DataFrame, key: list[Column], keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``key`` is in ``keys``, and some others (``left_anti``: the rest).

    Each key sets one bit of a filter that has the same size for any number of keys, so
    it can be broadcast; only texts that pass need to travel for the exact join."""

    def place(columns: list[Column]) -> tuple[Column, Column]:
        mark = F.xxhash64(*columns)
        return F.pmod(mark, F.lit(CELLS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(mark, 58).cast("int"))

    cell, bit = place([keys[name] for name in keys.columns])
    cells = keys.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    cell, bit = place(key)
    return rows.join(F.broadcast(cells), (cell == cells["cell"]) & (cells["bits"].bitwiseAND(bit) != 0), how)


def repeated_stretches(docs: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """``id``, ``version``, ``start`` and ``end`` (lines) of what stands earlier too."""
    place = F.struct("id", "version", "row")
    first = found.groupBy("mark").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").drop("last")
    later = found.join(first, "mark").where((place > F.col("first")) & F.col("id").isNotNull())
    matches = later.groupBy("id", "version", F.struct("first.id", "first.version").alias("source"))
    matches = stored(matches.agg(F.collect_set(F.struct("row", F.col("first.row").alias("first_row"))).alias("matches")), "repeated-lines")

    # Only texts that take part in a match travel.
    key = [docs["id"], docs["version"]]
    texts = picked(docs, key, matches.select("id", "version")).join(matches.hint("merge"), ["id", "version"]).dropDuplicates(["id", "version", "source"])
    earlier = picked(docs, key, matches.select("source.id", "source.version")).select(F.struct("id", "version").alias("source"), F.col("text").alias("first_text"))
    earlier = earlier.join(matches.select("source").distinct().hint("merge"), "source", "left_semi").dropDuplicates(["source"])
    pairs = texts.join(earlier, "source")

    def with_words(text: str) -> Column:
        numbered = F.transform(F.split(text, "\n"), lambda line, at: F.struct(line.alias("line"), at.alias("at"), F.regexp_count(line, F.lit(WORDS)).alias("words")))
        return F.filter(numbered, lambda line: line["words"] > 0)

    both = F.struct(with_words("text").alias("lines"), with_words("first_text").alias("earlier"))
    spans = let(both, lambda of: F.transform("matches", lambda match: repeated_stretch(match, of["lines"], of["earlier"], min_words)))
    return pairs.select("id", "version", F.inline(F.array_distinct(F.array_compact(spans))))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and the new column
    ``removed_chunks``: how many stretches are gone (0: the text is as it was).

    A passage is a run of lines with ``min_words`` words or more that stands earlier in
    the corpus as well (at a smaller doc_id, or further up in the text). Blank lines
    in it may differ, and go with it. What a text loses is its lines, and the line
    breaks that joined them. Null and empty texts stay as they are. Equal rows count
    as one text and come out alike; rows without an id keep their text."""
    shared_dir(docs.sparkSession)
    given = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    found = chunks(given, min_words).checkpoint()
    later = repeated_stretches(given, found, min_words)

    order = Window.partitionBy("id", "version").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        later.select("id", "version", "start", "end", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int").alias("opens"))
        .withColumn("stretch", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "version", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    removed = stored(stretches.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("gone")), "repeated-stretches")

    def without(lines: Column, gone: Column) -> Column:
        def kept(stretch: Column, i: Column) -> Column:
            begin = F.coalesce(F.get(gone, i - 1)["end"] + 1, F.lit(0))
            return F.slice(lines, begin + 1, stretch["start"] - begin)

        rest = F.struct(F.size(lines).alias("start"), F.size(lines).alias("end"))
        return F.array_join(F.flatten(F.transform(F.array_append(gone, rest), kept)), "\n")

    given = docs.withColumn("removed_chunks", F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version")))
    key, keys = given["removed_chunks"], removed.select("id", "version")
    left = picked(given, [key["id"], key["version"]], keys)
    lost = removed.toDF("lost_id", "lost_version", "gone")
    same = (left["removed_chunks"]["id"] == lost["lost_id"]) & (left["removed_chunks"]["version"] == lost["lost_version"])
    joined = left.join(lost.hint("merge"), same, "left")
    others = [left[name] for name in docs.columns if name not in (text, "removed_chunks")]
    changed = joined.select(
        *others,
        F.when(lost["gone"].isNull(), left[text]).otherwise(let(F.split(left[text], "\n"), lambda lines: without(lines, lost["gone"]))).alias(text),
        F.coalesce(F.size(lost["gone"]), F.lit(0)).alias("removed_chunks"),
    )
    names = [*(name for name in docs.columns if name != "removed_chunks"), "removed_chunks"]
    whole = picked(given, [key["id"], key["version"]], keys, "left_anti").withColumn("removed_chunks", F.lit(0))
    return changed.select(names).union(whole.select(names))

"""Quality rules: repetition inside a document, and boilerplate lines across documents.

A line that a large share of a host's documents carry is boilerplate. Lines
are normalised and hashed, the distinct documents of each are counted per
host, lines above the limit are removed, and a document with little text left
is rejected. Copies and near copies of a document must not turn its own lines
into boilerplate, while documents that share a long notice and differ in a few
words must. So for each line, documents count as one when the text around that line has the same
smallest hash of five words: near copies nearly always do, and other documents don't.

Everything runs as built-in expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import keep, whole_row, with_value

BLANK = r"[ \x09-\x0D]+"
INK = r"[^ \x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


def _line_key(host: Column, line: Column) -> Column:
    return F.xxhash64(host, F.lower(F.regexp_replace(F.trim(line), BLANK, " ")))


def _least_window(line: Column) -> Column:
    """The smallest hash of up to five words in a row of a line."""
    return with_value(F.array_remove(F.split(line, BLANK), ""), lambda words: F.array_min(F.transform(
        words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside five-word windows that the text holds twice or more.

    The windows are hashed; where one repeats, they are sorted with their
    positions, which brings equal ones together, and the stretches that the
    repeated ones cover are added up. The steps are separate projections, so
    that each array is built once per document.
    """
    windows = F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)]))
    hashed = docs.withColumn("windows", F.when(
        F.col("n_words") >= WINDOW, F.slice(windows, F.lit(1), F.col("n_words") - (WINDOW - 1)))).drop("words")
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    again = ordered.withColumn("again", F.sort_array(F.transform(
        F.filter("ordered", lambda s, i: (s["h"] == F.get("ordered", i - 1)["h"]) |
                 (s["h"] == F.get("ordered", i + 1)["h"])), lambda s: s["i"]))).drop("ordered")
    covered = F.transform("again", lambda p, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("again", i + 1) - p, F.lit(WINDOW))))
    return again.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x), F.lit(0).cast("bigint"))).drop("again")


def measure(docs: DataFrame, text: str = "text", host: str = "source", carry: list[str] | None = None) -> DataFrame:
    """Counts of each document, with the keys and sizes of its lines.

    ``row`` holds the carried columns (all by default) as they were. A null
    text counts as empty, a null host is a host of its own, and each repeated
    row is measured as a document of its own.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(
        whole_row(docs, carry).alias("row"), F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"),
        F.array_remove(F.split(body, BLANK), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(INK)).alias("lines"),
        (F.octet_length(body) - F.octet_length(F.regexp_replace(body, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.xxhash64(body).alias("digest"))
    counted = split.select(
        "row", "host", "n_symbols", "digest", "words", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(
            _line_key(F.col("host"), x).alias("key"), F.length(x).alias("chars"), _least_window(x).alias("least"))).alias("lines"))
    return _repeated_words(counted)


def common_lines(measured: DataFrame, share: float, least: int) -> DataFrame:
    """Keys of the lines that at least ``share`` of their host's distinct documents, and ``least`` of them, carry.

    For a line, documents are told apart by the text around it.
    """
    hashes = F.slice(F.array_sort(F.array_distinct("lines.least")), 1, 2)
    lines = measured.select("host", hashes.alias("own"), F.explode("lines").alias("line"))
    around = F.coalesce(F.get("own", F.when(F.get("own", F.lit(0)) == F.col("line.least"), 1).otherwise(0)), F.lit(0))
    spread = lines.groupBy("host", F.col("line.key").alias("key")).agg(F.countDistinct(around).alias("n")).where(F.col("n") >= least)
    hosts = measured.groupBy("host").agg(F.countDistinct("digest").alias("documents"))
    return spread.join(hosts, "host").where(F.col("n") >= share * F.col("documents")).select("key")


def judge(docs: DataFrame, text: str = "text", host: str = "source", carry: list[str] | None = None,
          share: float = 0.05, least: int = 20, left: float = 0.2) -> DataFrame:
    """The verdict on every document, one row for each input row.

    ``base_failed`` marks documents under ten words, or with over a fifth of
    their words in repeated windows. ``kept`` is false for those and for
    depleted documents: those whose boilerplate lines (see ``common_lines``)
    leave less than ``left`` of the text. ``common`` lists the keys of the
    lines to remove. An empty table gives an empty result.
    """
    rows = keep(measure(docs, text, host, carry).withColumn("id", F.monotonically_increasing_id()), "quality")
    common = keep(common_lines(rows, share, least), "common-lines")
    found = (rows.select("id", F.explode("lines").alias("line"))
             .join(common, F.col("line.key") == common["key"])
             .groupBy("id").agg(F.collect_set("line.key").alias("common"), F.sum("line.chars").alias("removed")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    total = F.aggregate("lines.chars", F.lit(0).cast("bigint"), lambda a, x: a + x)
    depleted = F.coalesce(F.col("removed") > (1 - left) * total, F.lit(False))
    return rows.join(found, "id", "left").select(
        "row", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "common",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"))


def clean(docs: DataFrame, text: str = "text", host: str = "source", size: str = "n_chars", **limits) -> DataFrame:
    """The documents that pass, without their boilerplate lines; same columns, ``size`` brought up to date."""
    judged = judge(docs, text, host, None, **limits).where("kept")
    old = F.col(f"row.`{text}`")
    rest = F.array_join(F.filter(F.split(old, "\n"), lambda x: ~F.coalesce(
        F.array_contains("common", _line_key(F.col("host"), x)), F.lit(False))), "\n")
    new = F.when(F.col("common").isNull(), old).otherwise(rest)
    judged = judged.withColumn("new", new)
    own = {text: F.col("new"), size: F.when(F.col("common").isNull(), F.col(f"row.`{size}`")).otherwise(
        F.length("new"))} if size in docs.columns else {text: F.col("new")}
    return judged.select(*[own.get(f.name, F.col(f"row.`{f.name}`")).cast(f.dataType).alias(f.name)
                           for f in docs.schema])

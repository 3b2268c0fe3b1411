"""Secret scans: known credential patterns, and strings that read like random characters.

Passwords, keys and tokens that fit no pattern still look random. Two
character Markov models, one of random strings and one of ordinary
identifiers, score each long run of key characters by its log-likelihood
ratio. They are trained on labelled samples, by default on made-up ones:
random strings in the alphabets that keys are written in, and names joined
from common words. So a secret that no pattern knows never counts as ordinary.

Everything runs as built-in expressions in the JVM. Positions count code
points, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import running, whole_row, with_value

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
#: Kind, pattern, the group whose length counts and its least length, in the order of ties.
KINDS = (("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]{16,}", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24))
RUN = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MASK = "[secret]"
#: Spans masked in one part of a text.
SLICE = 256
SPANS = "array<struct<start:bigint,kind:int,stop:bigint,run:string>>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of a pattern's non-overlapping matches, as an array; null where there are none.

    Built-in functions give the matches and the stretches between them but no
    positions, so these are added up from both.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), sized.alias("own"))

    def spans(steps: Column) -> Column:
        length = lambda s: (F.length(s["gap"]) + F.coalesce(F.length(s["hit"]), F.lit(0))).cast("bigint")
        placed = F.arrays_zip(steps.alias("s"), running(F.transform(steps, length), lambda a, b: a + b).alias("stop"))
        return F.transform(F.filter(placed, lambda p: F.length(p["s"]["own"]) >= least), lambda p: F.struct(
            (p["stop"] - F.length(p["s"]["hit"])).alias("start"), F.lit(kind).alias("kind"), p["stop"].alias("stop"),
            p["s"]["hit"].alias("run")))

    return F.when(text.rlike(pattern), with_value(steps, spans))


def _none() -> Column:
    return F.array().cast(SPANS)


def scan(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Pattern spans (``found``) and runs of key characters outside them (``runs``) of every document.

    ``row`` holds the carried columns (all by default). A null or empty text
    has no spans; a repeated row is scanned as a document of its own.
    """
    body = docs.select(whole_row(docs, carry).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    found = F.concat(*[F.coalesce(_matches(F.col("text"), p, k, group, least), _none())
                       for k, (_, p, group, least) in enumerate(KINDS)])
    spans = body.select("row", F.array_sort(found).alias("found"),
                        F.coalesce(_matches(F.col("text"), RUN, len(KINDS)), _none()).alias("runs"))
    return spans.withColumn("runs", F.when((F.size("found") > 0) & (F.size("runs") > 0), _outside(F.col("runs"), F.col("found")))
                            .otherwise(F.col("runs")))


def _outside(runs: Column, found: Column) -> Column:
    """The runs that overlap nothing found, told in one pass over both in order."""
    def apart(every: Column) -> Column:
        known = F.transform(every, lambda s: F.when(s["kind"] < len(KINDS), s["stop"]).otherwise(F.lit(0).cast("bigint")))
        return with_value(running(known, F.greatest), lambda reach: F.filter(
            every, lambda s, k: (s["kind"] == len(KINDS)) & (F.get(reach, k) <= s["start"]) & F.coalesce(
                F.get(every, k + 1)["start"] >= s["stop"], F.lit(True))))

    # At the same start the run comes first, and then what follows it overlaps.
    order = F.transform(F.concat(runs, found), lambda s: F.struct(s["start"].alias("start"), (-s["kind"]).alias("turn"), s.alias("s")))
    return with_value(F.transform(F.array_sort(order), lambda o: o["s"]), apart)


#: Common parts of names in code, configuration and web addresses.
PARTS = """account action active add address all api app application archive array auth author backup base batch block body book
 box branch buffer build button byte cache call card case category center change channel chart check child class clean click client
 close cloud code collection color column comment commit company component config connection contact container content context control
 copy core count country create current customer data database date day debug default delete desk detail device dialog display document
 domain down download draft driver edit element email enable end engine entry error event example export factory feature field file
 filter find first folder font form format frame free from full function get global graph group handler hash head header height help
 home host html http icon id image import index info input install interface internal invoice item job json key label language last
 layout level library license light limit line link list load local location lock log login main manager map mark master max media
 member menu message method min mode model module month name native network new news next node note number object offset online open
 option order output owner package page parent part password path payment people phone photo plan player plugin point policy pool post
 prefix price print private process product profile program project property public query queue rate read record region register
 release remove render report request reset resource response result role root route row rule run sample save scale schema score
 screen script search section secure select send server service session set shop show simple site size sort source space stage start
 state static status stop storage store stream string style submit success summary support switch sync system table tag target task
 team template test text theme thread time title token tool top total track transfer tree type unit update upload url user util valid
 value version video view visit web week widget width window word work world write year zone""".split()


def samples(spark: SparkSession, size: int = 20_000) -> DataFrame:
    """Labelled made-up strings: ``run`` and whether it is ``random``.

    Half are digests written in the alphabets of keys (letters and digits,
    capitals and digits, small letters and digits, base 64), half are names of three to six
    common words, joined by an underscore, a hyphen, a slash, capitals or nothing, some with a number.
    """
    digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.base64(F.unhex(digest))
    mixed = F.regexp_replace(base64, "[+/=]", "")
    written = F.array(mixed, F.upper(mixed), F.lower(mixed), F.regexp_replace(base64, "=", ""))
    random = F.substring(F.get(written, F.pmod("id", F.lit(4)).cast("int")), 1, 40)
    table = F.array(*[F.lit(p) for p in PARTS])
    number = lambda k, n: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(n)).cast("int")
    words = F.transform(F.sequence(F.lit(1), number(0, 4) + 3), lambda k: F.get(table, F.pmod(F.xxhash64("id", k), F.lit(len(PARTS))).cast("int")))
    names = F.array(*[F.array_join(words, x) for x in ("_", "-", "/", "")], F.upper(F.array_join(words, "_")),
                    F.array_join(F.transform(words, lambda w: F.initcap(w)), ""))
    ordinary = F.concat(F.get(names, number(9, 6)), F.when(number(10, 4) == 0, number(11, 2030).cast("string")).otherwise(""))
    return spark.range(size).select(F.when(F.col("id") % 2 == 0, random).otherwise(ordinary).alias("run"),
                                    (F.col("id") % 2 == 0).alias("random"))


def train(samples: DataFrame, weight: float = 10.0) -> list[float]:
    """Log-likelihood ratio of each character after each other, random over ordinary, row by row.

    ``samples`` has ``run`` and ``random``. Spark counts the pairs of all
    samples; the driver gets the counts alone, at most two for each pair of the
    alphabet. Pairs seen rarely lean on how frequent their second character is,
    as if ``weight`` more had been seen, so empty samples lean to neither side.
    """
    own = samples.select("random", F.regexp_extract("run", r"[A-Za-z0-9+/_=-]+", 0).alias("run")).where(F.length("run") > 1)
    pairs = own.select("random", "run", F.explode(F.sequence(F.lit(1), F.length("run") - 1)).alias("i")).groupBy(
        "random", F.substring("run", F.col("i"), F.lit(2)).alias("pair")).agg(F.count("*").alias("n"))
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.collect()}

    def chances(label: bool) -> list[float]:
        seen = [[counts.get((label, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        each = [1 + sum(column) for column in zip(*seen, strict=True)]
        return [(n + weight * each[k] / sum(each)) / (sum(row) + weight) for row in seen for k, n in enumerate(row)]

    return [math.log(x / y) for x, y in zip(chances(True), chances(False), strict=True)]


def score(run: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a run's character pairs; above zero it reads more like a random string."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in model)), ",").cast("array<double>")
    code = lambda i: F.instr(F.lit(ALPHABET), F.substring(run, i, F.lit(1))) - 1
    steps = F.sequence(F.lit(1), F.length(run) - 1)
    return F.aggregate(steps, F.lit(0.0), lambda a, i: a + F.get(table, code(i) * len(ALPHABET) + code(i + 1)))


def find(docs: DataFrame, text: str = "text", carry: list[str] | None = None, labelled: DataFrame | None = None,
         rarity: float = 1e6) -> DataFrame:
    """All secrets of every document: ``found`` by pattern and ``spans`` with the random strings too, both in order.

    One row for each input row; null and empty texts have none, and a text of
    any length is read whole. ``labelled`` has ``run`` and ``random``, by default as ``samples`` makes them.
    ``rarity`` is how many ordinary strings there are to a secret: a string has to be that much likelier to be random.
    """
    model = train(samples(docs.sparkSession) if labelled is None else labelled)
    random = F.filter("runs", lambda r: score(r["run"], model) >= math.log(rarity))
    return scan(docs, text, carry).select("row", "found", F.array_sort(F.concat("found", random)).alias("spans"))


def mask(docs: DataFrame, text: str = "text", size: str = "n_chars", labelled: DataFrame | None = None) -> DataFrame:
    """All documents, each secret replaced by a mark; same columns, ``size`` brought up to date.

    Null, empty and clean texts stay as they are, and a repeated row is masked again.
    """
    found = find(docs, text, None, labelled)
    old = F.col(f"row.`{text}`")

    def between(whole: Column, start: Column, end: Column) -> Column:
        return F.substring(whole, (start + 1).cast("int"), (end - start).cast("int"))

    def pieces(spans: Column) -> Column:
        """For each span the text since all before it ended, and its mark; then what is left."""
        cuts = with_value(running(F.transform(spans, lambda s: s["stop"]), F.greatest), lambda ends: F.transform(
            spans, lambda s, k: F.struct(F.coalesce(F.get(ends, k - 1), F.lit(0)).alias("last"), s["start"].alias("start"),
                                         F.get(ends, k).alias("stop"))))
        # Finding a place in a text means reading up to it, so each slice of spans gets its own part of the text.
        slices = with_value(cuts, lambda cuts: F.transform(F.sequence(F.lit(1), F.size(cuts), F.lit(SLICE)), lambda at: F.slice(cuts, at, SLICE)))
        marked = F.transform(slices, lambda own: with_value(
            between(old, F.get(own, 0)["last"], F.get(own, F.size(own) - 1)["stop"]), lambda part: F.array_join(F.transform(own, lambda c: F.when(
                c["start"] >= c["last"], F.concat(between(part, c["last"] - F.get(own, 0)["last"], c["start"] - F.get(own, 0)["last"]), F.lit(MASK)))
                .otherwise("")), "")))
        return F.concat(F.array_join(marked, ""), between(old, F.array_max(F.transform(spans, lambda s: s["stop"])), F.length(old)))

    new = F.when(F.size("spans") > 0, with_value(F.col("spans"), pieces)).otherwise(old)
    masked = found.withColumn("new", new)
    own = {text: F.col("new")}
    if size in docs.columns:
        own[size] = F.when(F.size("spans") > 0, F.length("new")).otherwise(F.col(f"row.`{size}`"))
    return masked.select(*[own.get(f.name, F.col(f"row.`{f.name}`")).cast(f.dataType).alias(f.name)
                           for f in docs.schema])


def written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")

"""Secrets in texts: assignments, access keys, long hex strings, and strings that pass tests of randomness.

A string of 20 or more characters without spaces is a candidate if it has a
letter; shorter ones are too short for the tests.  Its encoding
(hex, base32, or the kinds of characters of base64 that occur) gives the
alphabet, and four tests ask whether its characters look drawn from that
alphabet at random: a chi-squared test that all are equally frequent, a runs
test above and below the middle of the alphabet, a test of the correlation of
neighbours, and a likelihood ratio against the letter pairs of words, names and
numbers.  Ordinary words, names and numbers fail clearly.  Which candidates fail is decided over the whole corpus
with the Benjamini-Hochberg procedure, apart for each class of lengths, as
short strings can fail less clearly than long ones: among the strings put
aside as ordinary, at most the given share is random after all.  So a string
that fails as one random string in 32 does is ordinary among words and names,
but is reported in a corpus full of keys.  Protein sequences are ordinary too.

Everything runs as Spark SQL functions; positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annospark.llm.common import id_and_text, saved

ASSIGNMENT = (r"""(?i)(?:password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# An equals sign may stand before a candidate (NAME=VALUE) and belongs to it only as padding at its end.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"

# Order of kinds among spans with the same start.
KINDS = ("assign", "access", "hex", "random")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# How likely each character follows another in words, names and numbers: minus four times the binary logarithm, from "0" on.
# Rows (the first character) and columns are in the order of _FOLDED: letters of either case, any digit, any other character.
_FOLDED = LOWER + "0-"
_PAIRS = (
    "IC@@RLDSDUH<@?VDV<>;GILIJSPK:HBK?POP?BR;LL@HSCCK=TQRAOHD=PIK=NP>EU>@JQ9MSCI=EMRVLVMC@JJC8JMO;SSCMM@LUECGBPORLUL:"
    "BM@@HFJQNUQDE>MFJ;:?OIJBKTM>?QJF@=KR9TV@NK<PU?EDAUQUJVIADNJM7MFC@TRBJAGLU@>ECMQTQNI<9OML8OSP>UPJJL;PTBIBFRSULTM="
    "FH@CFGCUPTO@B8>ETD?=UGVIVFTL@LIL7SPKCMBJMM<DOLDL:ONOKKDADMII7LHL>PQAPFLJPH?HJPCULTJ9>LLD8KQR;VQ?OO<IVODBDORWDSQ@"
    ":EPJ8OTR@VQGDN><UOCHDSSWGTOA?O@>=E=OBTIING@ITO@<EFRUOTM?HFA?OHHTJTHB@9EAW;CBAHDLSQSC;PJJ;NPJBWQ>RP?BR<F?EMPW@WMA"
    "INMONSNOLVKGNHRLLEFL2ONOQRJC=OFF8KES>WKIEG=KWB@@FJNUFVO?FREP;OLD?UKIMODDQN?6BRNTGUN?@OGK8KS@=WSKJOBIV@CEGQNTERN:"
    "EAEI?EGUCVT=@:I?W>?<OSVQVTPN8NNQ4LQP>STPHOHOUONORSNTPPCD;OJG?MPC9SUGK@?NV=BLPOJLUTJ>DM<J?FSK?PQJEMK<SLH9OPPCCPD="
    "IGDICIOOFTQEC@H;RI?<JJGMDKK9@QML4NMP=RQHGOCKROKNPPJGH=EEYYYYYYYYYYYYYYYYYYYYYYYYYY0DAC>AA@FFAOKCBBDAOB>@FGEORPFC")
LENGTH_CLASSES = (32, 48, 80)
_BINS = 60
_PROTEIN = "^[ACDEFGHIKLMNPQRSTVWY]+$"
_RUN = 256  # matches that are added up together
_BLOCK = 4096  # characters of a text from which secrets are cut together


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there, also within functions over arrays."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str, keep=lambda match: F.lit(True)) -> Column:
    """``start``, ``end`` and ``value`` of every match, leftmost first; ``keep`` may refuse a match, which still uses up its text."""
    # Each piece is the text since the last match with the next match at its end, so lengths add up to positions.
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern}|\z)"), F.lit(0))
    empty = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:long,end:long,value:string>>").alias("out"))

    def add(acc: Column, piece: Column) -> Column:
        match, end = F.regexp_extract(piece, pattern, 0), acc["at"] + F.length(piece)
        found = F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("value"))
        return F.struct(end.alias("at"), F.when((match != "") & keep(match), F.concat(acc["out"], F.array(found)))
                        .otherwise(acc["out"]).alias("out"))

    def join(acc: Column, part: Column) -> Column:
        moved = F.transform(part["out"], lambda m: F.struct(
            (acc["at"] + m["start"]).alias("start"), (acc["at"] + m["end"]).alias("end"), m["value"].alias("value")))
        return F.struct((acc["at"] + part["at"]).alias("at"), F.concat(acc["out"], moved).alias("out"))

    # Growing an array copies it, so a text with very many matches is added up in runs of pieces first.
    runs = _let(pieces, lambda all_: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(_RUN)),
                                                 lambda k: F.aggregate(F.slice(all_, k, _RUN), empty, add)))
    return F.when(text.rlike(pattern), F.aggregate(runs, empty, join, lambda acc: acc["out"])).otherwise(empty["out"])


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                   m["end"].alias("end")))


def known_secrets(text: Column) -> Column:
    """Spans (``start``, ``kind``, ``end``) of assignments, access keys and hex strings, by start and kind."""
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 1)) >= 6
    return F.array_sort(F.concat(_spans(_matches(text, ASSIGNMENT, long_value), "assign"),
                                 _spans(_matches(text, ACCESS_KEY), "access"), _spans(_matches(text, HEX), "hex")))


def _log_p(value: Column) -> Column:
    """Minus the binary logarithm of the largest p-value that the tests leave to a random string (bound of the normal tail)."""
    value = F.rtrim(value, F.lit("="))
    alphabet = (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), DIGITS + "abcdef")
                .when(value.rlike("^(?=.*[2-7])[A-Z2-7]+$"), UPPER + "234567")
                .otherwise(F.concat(*(F.when(value.rlike(f"[{kind}]"), chars).otherwise("") for kind, chars in
                                      (("A-Z", UPPER), ("a-z", LOWER), ("0-9", DIGITS), ("+/_-", "+/"))))))
    urlsafe = F.translate(value, "-_", "+/")
    plain = F.when(F.length(alphabet) == 16, F.lower(value)).otherwise(urlsafe)
    numbers = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c).cast("double"))
    folded = F.translate(F.lower(value), DIGITS + "+/_-", "0" * 10 + "-" * 4)
    # Characters of the alphabet that fold to a letter, to the digit and to the other sign.
    same = [F.length(F.regexp_replace(alphabet, f"[^{kind}]", "")).cast("double") for kind in ("Aa", "0-9", "+/")]
    count = lambda kind: F.length(F.regexp_replace(F.substring(folded, 2, 1 << 30), f"[^{kind}]", "")).cast("double")
    chance = sum(count(kind) * F.log2(F.greatest(n, F.lit(1.0))) for kind, n in zip(("a-z", "0", "-"), same))
    places = F.transform(F.split(folded, ""), lambda c: F.instr(F.lit(_FOLDED), c))
    facts = F.struct(places.alias("places"), chance.alias("chance"), numbers.alias("x"), F.length(value).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"))

    def tests(f: Column) -> Column:
        x, n, k = f["x"], f["n"], f["k"]
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        squares = total(F.transform(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda y: y == v)).cast("double"), F.lit(2.0))))
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1))
        high = F.transform(x, lambda v: F.when(v > k / 2, 1.0).otherwise(0.0))
        ones = total(high)
        product = 2 * ones * (n - ones)
        changes = total(F.zip_with(F.slice(high, 2, 1 << 30), high, lambda a, b: F.when(a.isNull(), 0.0).otherwise(F.abs(a - b))))
        spread = F.sqrt(F.greatest(product * (product - n) / (n * n * (n - 1)), F.lit(1e-9)))
        # All on one side of the middle: as unlikely as n equal coin flips.
        runs = F.when(product == 0, F.sqrt(2 * n * 0.69)).otherwise(F.abs(changes + 1 - (product / n + 1)) / spread)
        mean = total(x) / n
        variance = total(F.transform(x, lambda v: (v - mean) * (v - mean)))
        lagged = total(F.zip_with(F.slice(x, 2, 1 << 30), x,
                                  lambda a, b: F.when(a.isNull(), 0.0).otherwise((a - mean) * (b - mean))))
        serial = F.when(variance == 0, n).otherwise(F.abs(lagged / variance + 1 / n) * F.sqrt(n))
        z = F.greatest(uniform, runs, serial, F.lit(0.0))
        # A random string reaches a likelihood ratio of 2^b with a probability of at most 2^-b.
        pairs = total(F.zip_with(F.slice(f["places"], 2, 1 << 30), f["places"], lambda b, a: F.when(b.isNull(), 0.0).otherwise(
            (F.ascii(F.substring(F.lit(_PAIRS), (a - 1) * len(_FOLDED) + b, F.lit(1))) - ord("0")) / 4)))
        words = (n - 1) * F.log2(k) - f["chance"] - pairs
        return F.greatest(F.lit(0.0), F.greatest(z * z / 2 * 1.4427, words) - 2)  # of four tests, the strictest counts fourfold

    return _let(facts, tests)


def _candidates(text: Column, known: Column) -> Column:
    """Candidates outside ``known`` with their class of lengths and the clearness (bin) with which they fail."""
    found = F.filter(_matches(text, CANDIDATE), lambda m: ~F.exists(
        known, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))

    def judged(m: Column) -> Column:
        length = m["end"] - m["start"]
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        sum((length >= c).cast("int") for c in LENGTH_CLASSES).alias("class"),
                        F.when(m["value"].rlike(_PROTEIN), _BINS)
                        .otherwise(F.least(F.floor(_log_p(m["value"])).cast("int"), F.lit(_BINS))).alias("bin"))

    return F.transform(found, judged)


def ordinary_from(candidates: DataFrame, rate: float) -> dict[int, int]:
    """For each class of lengths, the bin from which on candidates are ordinary (column ``found``: arrays of candidates).

    A class without ordinary candidates is left out.

    Benjamini-Hochberg on binned p-values: the largest p-value that is at most
    ``rate`` times the share of candidates with the same or a smaller one.
    """
    counts = candidates.select(F.explode("found").alias("c")).groupBy("c.class", "c.bin").count()
    clearer = Window.partitionBy("class").orderBy(F.desc("bin"))
    ranked = counts.withColumn("rank", F.sum("count").over(clearer)).withColumn("all", F.sum("count").over(Window.partitionBy("class")))
    passed = ranked.where(F.pow(F.lit(2.0), -F.col("bin")) <= rate * F.col("rank") / F.col("all"))
    return {r["class"]: r["bin"] for r in passed.groupBy("class").agg(F.min("bin").alias("bin")).collect()}


def _with_random(known: Column, found: Column, ordinary: dict[int, int]) -> Column:
    limits = F.array(*(F.lit(ordinary.get(c, _BINS + 1)) for c in range(len(LENGTH_CLASSES) + 1)))
    random = F.filter(found, lambda c: c["bin"] < F.element_at(limits, c["class"] + 1))
    return F.array_sort(F.concat(known, _spans(random, "random")))


def find_secrets(docs: DataFrame, rate: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, by start and then by kind.

    A span has its ``start``, ``kind`` (place in :data:`KINDS`) and exclusive
    ``end``.  A null or empty text has none.  Repeated rows stay.  ``rate`` is
    the largest share of random strings among those put aside as ordinary.
    """
    known = id_and_text(docs, id_col, text_col).withColumn("known", known_secrets(F.col("text")))
    rows = saved(known.select("doc_id", "known", _candidates(F.col("text"), F.col("known")).alias("found")), "secrets")
    return rows.select("doc_id", _with_random(F.col("known"), F.col("found"), ordinary_from(rows, rate)).alias("spans"))


def redact_secrets(docs: DataFrame, rate: float = 0.05, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """``docs`` with all its rows and columns, each secret in the text replaced by ``mark``; a null text stays null.

    The texts are scanned once: rows are saved with what was found in them, and cut from there.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scan = _let(known_secrets(text), lambda known: F.struct(known.alias("known"), _candidates(text, known).alias("found")))
    rows = saved(docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), scan.alias("scan")), "secrets")
    ordinary = ordinary_from(rows.select("scan.found"), rate)
    spans = _with_random(F.col("scan.known"), F.col("scan.found"), ordinary)
    text = F.col("row")[text_col]

    def without(spans: Column, block: Column, k: Column) -> Column:
        """Block ``k`` of the text without the spans that reach into it; a mark stands where a secret starts."""
        begin = k.cast("long") * _BLOCK
        here = F.filter(spans, lambda s: (s["start"] < begin + _BLOCK) & (s["end"] > begin))
        start = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts"))

        def cut(acc: Column, s: Column) -> Column:
            before = F.substring(block, (acc["at"] - begin + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                            F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(before, F.lit(mark))))
                            .otherwise(acc["parts"]).alias("parts"))

        rest = lambda acc: F.concat(F.array_join(acc["parts"], ""),
                                    F.substring(block, (acc["at"] - begin + 1).cast("int"), F.lit(_BLOCK)))
        return F.aggregate(here, start, cut, rest)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    cleaned = lambda spans: F.when(F.size(spans) > 0, F.array_join(F.transform(blocks, lambda b, k: without(spans, b, k)), ""))
    clean = F.coalesce(_let(spans, cleaned), text)
    return rows.select(F.col("row").withField(text_col, clean).alias("row")).select("row.*")

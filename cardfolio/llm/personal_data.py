"""Personal data in texts, found and confirmed by Spark expressions alone.

Patterns propose spans, checks of digits and checksums confirm them, and words nearby raise or lower a span's score.
Spark has no function for the places of all matches, so they follow from the lengths of the matches and of the text
between them.  Repeats in the patterns are possessive: a match never backtracks, and very long runs of digits or letters
take time in proportion to their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.llm.common import documents, unused_name

#: In the order in which spans that begin at one place are listed; the first ones are the plain kinds.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
N_PLAIN = 4
#: Countries by the length of their bank account numbers (IBAN), spaces aside.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                for length, codes in IBAN_COUNTRIES.items())
#: A match begins where its first run of characters does, or right after the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}}[ A-Z0-9])(?=({IBAN})(?![A-Za-z0-9]))[A-Z0-9]{{4}}",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Kinds whose pattern has the span as its first group and passes only so many characters, so that what looks like the
#: beginning of a span doesn't hide a real one behind it.
PASSES = {"iban": 4}
#: How sure a confirmed span is before the words around it count.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
#: Words within ``NEARBY`` characters before or after a span that make it likelier, and any before it that make it less
#: likely.  In a list, whose members are no farther apart than that, the former count for all members.
CONTEXT = {
    "email": r"e-?mail|contact|write to", "ip": r"\bip\b|address|host|server", "card": r"card|visa|credit|payment",
    "phone": r"phone|call|tel|mobile|fax", "iban": r"iban|bank|account|transfer", "ssn": r"\bssns?\b|social security",
}
AGAINST = r"example|version|part no|order no|isbn"
NEARBY = 40
#: Spans of the plain kinds are always given; the others need this score.
THRESHOLD = 0.6


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_mod_97(text: Column) -> Column:
    """Whether a bank account number's check digits are right: its value, letters as 10 to 35, leaves 1 by 97."""
    bare = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.ascii(c))
    rest = F.aggregate(values, F.lit(0), lambda r, a: F.when(a >= 65, (r * 100 + a - 55) % 97).when(
        a >= 48, (r * 10 + a - 48) % 97).otherwise(r))
    return F.length(bare).between(15, 34) & (rest == 1)


def confirmed(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is one: number ranges, numbers of digits and checksums."""
    digits = digits_of(match)
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(match, r"\."), lambda p: p.rlike("^0*([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
        "iban": passes_mod_97(match),
        "ssn": ~match.rlike("^(000|666|9)|-00-|-0000$"),
    }[kind]


def spans_of(kind: str, text: Column, matches: Column) -> Column:
    """Confirmed spans of one kind: ``start``, ``rank``, ``kind``, ``stop`` and ``score``."""
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,stop:int,score:double>>")
    # What stands before each match, and the match; the last step has only what follows the last match.
    steps = F.arrays_zip(F.split(text, PATTERNS[kind]).alias("gap"), matches.alias("match"))

    def settled(state: Column, told: Column) -> Column:
        """All spans so far, those of the latest list with a higher score if a word nearby tells their kind."""
        likelier = F.transform(state["list"], lambda s: s.withField("score", F.least(F.lit(1.0), s["score"] + 0.4)))
        return F.concat(state["done"], F.when(told, likelier).otherwise(state["list"]))

    def take(state: Column, step: Column) -> Column:
        gap, match = step["gap"], step["match"]
        start = state["at"] + F.char_length(gap)
        stop, before = start + F.coalesce(F.char_length(match), F.lit(0)), F.lower(F.right(gap, F.lit(NEARBY)))
        passed = start + PASSES[kind] if kind in PASSES else stop
        score = F.lit(BASE_SCORE[kind]) - F.when(before.rlike(AGAINST), 0.2).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        stop.alias("stop"), score.alias("score"))
        is_span = match.isNotNull() & (start >= state["free"]) & confirmed(kind, match)
        found = F.when(is_span, F.array(span)).otherwise(none)
        # A span that its pattern passed only in part goes on in the gap.
        rest = F.greatest(state["free"] - state["at"], F.lit(0))
        told = state["told"] | F.lower(F.substring(gap, rest + 1, F.lit(NEARBY))).rlike(CONTEXT[kind])
        ends = F.char_length(gap) - rest > NEARBY
        return F.struct(
            passed.alias("at"),
            (F.when(is_span, stop).otherwise(state["free"]) if kind in PASSES else F.lit(0)).alias("free"),
            F.when(ends, before.rlike(CONTEXT[kind])).otherwise(told).alias("told"),
            F.when(ends, found).otherwise(F.concat(state["list"], found)).alias("list"),
            F.when(ends, settled(state, told)).otherwise(state["done"]).alias("done"))

    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("free"), F.lit(False).alias("told"), none.alias("list"),
                     none.alias("done"))
    placed = F.aggregate(steps, begin, take, lambda state: settled(state, state["told"]))
    return F.when(F.size(matches) > 0, placed).otherwise(none)


def add_spans(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add the confirmed spans of a text column, in the order of their start and then of :data:`KINDS`.

    Places count code points from 0, and ``stop`` is the first after the span.  Spans of different kinds may overlap.  A
    null or empty text has none.
    """
    found = [f"_{out}_{kind}" for kind in KINDS]
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns({column: F.regexp_extract_all(whole, F.lit(PATTERNS[kind]), F.lit(int(kind in PASSES)))
                             for kind, column in zip(KINDS, found)})
    spans = F.concat(*[spans_of(kind, F.col(text), F.col(column)) for kind, column in zip(KINDS, found)])
    likely = F.filter(spans, lambda s: (s["rank"] < N_PLAIN) | (s["score"] >= THRESHOLD))
    return docs.withColumn(out, F.sort_array(likely)).drop(*found)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span by its kind in brackets; of overlapping spans the first names the whole.

    Null texts stay null, and other columns stay as they are.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(before, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(span["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"))

    found = unused_name(docs, "spans")
    clean = F.aggregate(F.col(found), start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col(text), s["at"] + 1, F.char_length(F.col(text)))))
    marked = add_spans(docs, text, found)
    return marked.withColumn(text, F.when(F.size(found) > 0, clean).otherwise(F.col(text))).drop(found)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of spans of each plain kind, a digest of these spans, and all spans found."""
    docs = add_spans(documents(spark, folder)).drop("text")
    plain = F.filter("spans", lambda s: s["rank"] < N_PLAIN)

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return docs.select("doc_id", *map(number, KINDS[:N_PLAIN]), F.sha2(listed(plain), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))

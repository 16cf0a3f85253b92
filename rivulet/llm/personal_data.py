"""Personal data: regular expressions propose spans, checksums confirm them, context adjusts their score.

All work is done by built-in functions inside one projection, so nothing is shuffled
and no row leaves the JVM.  Places are code points, end exclusive.  The cost grows with the
length of a text and the number of its matches, not with their square.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import let, read_table


class Kind(NamedTuple):
    """A kind of personal data.

    A span counts when ``score`` plus the bonus for a context word nearby reaches
    ``NEEDED``.  ``hint`` is a string without which a text cannot hold the kind.
    """

    name: str
    pattern: str
    score: float
    context: str = ""
    hint: str = ""


NEEDED = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_REACH = 40
# Matches of kinds with a context have 11 characters or more, so this many on either side cover the reach.
NEIGHBOURS = 4

# The possessive quantifiers match what greedy ones would, without going back over long runs.
# An address can only start where its run of characters starts, or where the last match ended (\G).
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

BASE_KINDS = (
    Kind("email", EMAIL, 0.9, hint="@"),
    Kind("ip", IP, 0.6, hint="."),
    Kind("card", CARD, 0.8),
    Kind("phone", PHONE, 0.7, hint="+"),
)

# Kinds that need a checksum or a word such as "phone" beside them to count.
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", 0.9),
    Kind("national_phone", r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", 0.3,
         context=r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|telefon|teléfono|téléphone)\b"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3,
         context=r"(?i)\b(?:ssn|social security)\b"),
    # a long value given to a name such as "token"; the span covers both
    Kind("credential", r"(?i)(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\x20{0,3}[:=]\x20{0,3}[\"']?"
                       r"[A-Za-z0-9_+/.~-]{16,}+", 0.8),
)

# Numbers added up at once, and steps that find a place in any array by halving.
BLOCK = 256
HALVES = [1 << bit for bit in range(30, -1, -1)]
_AT_MOST_255 = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def running_sums(numbers: Column) -> Column:
    """Each of ``numbers`` added to all before it.

    Appending to an array copies it, so sums are built in blocks, each from the total of the blocks before.
    """
    def sums(begin: Column, part: Column) -> Column:
        def step(state: Column, number: Column) -> Column:
            total = state["total"] + number
            return F.struct(total.alias("total"), F.array_append(state["sums"], total).alias("sums"))

        none = F.array().cast("array<bigint>")
        return F.aggregate(part, F.struct(begin.alias("total"), none.alias("sums")), step)["sums"]

    def joined(blocks: Column) -> Column:
        zero = F.lit(0).cast("long")
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, number: total + number))
        return let(sums(zero, totals), lambda ends: F.flatten(F.transform(
            blocks, lambda block, i: sums(F.coalesce(F.get(ends, i - 1), zero), block))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
    return let(F.transform(starts, lambda start: F.slice(numbers, start, BLOCK)), joined)


def matches_with_places(text: Column, pattern: str, reach: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` with their start and end.

    The pieces between the matches give the places: each match ends after all pieces and matches up
    to it.  With a ``reach``, ``near`` is the match with that many characters on either side.
    """
    def placed(matches: Column) -> Column:
        def near(cuts: Column, match: Column, i: Column) -> Column:
            before = F.slice(cuts, F.greatest(2 * (i - NEIGHBOURS) + 2, F.lit(1)), F.least(2 * i + 1, F.lit(2 * NEIGHBOURS)))
            after = F.slice(cuts, 2 * i + 3, 2 * NEIGHBOURS)
            return F.concat(F.right(F.array_join(before, ""), F.lit(reach)), match,
                            F.left(F.array_join(after, ""), F.lit(reach)))

        def walk(pieces: Column) -> Column:
            ends = running_sums(F.transform(matches, lambda m, i: (F.length(pieces[i]) + F.length(m)).cast("long")))
            # piece, match, piece, match and so on
            cuts = F.flatten(F.transform(pieces, lambda piece, i: F.array(piece, F.coalesce(F.get(matches, i), F.lit("")))))

            def found(ends: Column, cuts: Column | None = None) -> Column:
                return F.transform(matches, lambda m, i: F.struct(
                    (ends[i] - F.length(m)).alias("start"), ends[i].alias("end"), m.alias("match"),
                    (F.lit("") if cuts is None else near(cuts, m, i)).alias("near")))

            return let(ends, lambda e: let(cuts, lambda c: found(e, c)) if reach else found(e))

        none = F.array().cast("array<struct<start:bigint,end:bigint,match:string,near:string>>")
        return F.when(F.size(matches) == 0, none).otherwise(let(F.split(text, pattern, -1), walk))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` overlaps one of ``others``, which are in order and do not overlap one another.

    Only the last one that starts before the end of ``span`` can.
    """
    last = F.aggregate(F.array(*map(F.lit, HALVES)), F.lit(-1), lambda at, jump: F.when(
        F.get(others, at + jump)["start"] < span["end"], at + jump).otherwise(at))
    return let(last, lambda at: F.coalesce(F.get(others, at)["end"] > span["start"], F.lit(False)))


def valid(kind: str, match: Column) -> Column:
    """The check that confirms a match: ranges, digit counts, Luhn or the remainder by 97."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_AT_MOST_255}(?:\.{_AT_MOST_255}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "credential":
        return F.length(digits) > 0
    if kind == "iban":
        return let(F.regexp_replace(match, " ", ""), lambda code: _remainder_97(code) == 1)
    return F.lit(True)


def _remainder_97(code: Column) -> Column:
    """Remainder by 97 of an account code, its first four characters moved to the end, A = 10 to Z = 35."""
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
    letters = F.array_remove(F.split(moved, ""), "")

    def step(rest: Column, letter: Column) -> Column:
        value = F.ascii(letter)
        return F.when(value < 58, (rest * 10 + value - 48) % 97).otherwise((rest * 100 + value - 55) % 97)

    return F.aggregate(letters, F.lit(0), step)


def of_kind(name: str) -> Column:
    """The base spans of one kind."""
    return F.filter("base_spans", lambda span: span["kind"] == name)


def outside(spans: Column, others: Column) -> Column:
    """``spans`` without those that overlap one of ``others``."""
    return let(others, lambda others: F.filter(spans, lambda span: ~overlaps(span, others)))


def spans_of_kind(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind as structs that sort by start, then by the order of kinds."""
    def score(found: Column) -> Column:
        if not kind.context:
            return F.lit(kind.score)
        return F.lit(kind.score) + F.when(found["near"].rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)

    found = matches_with_places(text, kind.pattern, CONTEXT_REACH if kind.context else 0)
    scored = F.transform(
        F.filter(found, lambda found: valid(kind.name, found["match"])),
        lambda found: F.struct(found["start"].alias("start"), F.lit(order).alias("order"),
                               found["end"].alias("end"), F.lit(kind.name).alias("kind"),
                               score(found).cast("double").alias("score")))
    kept = F.filter(scored, lambda span: span["score"] >= NEEDED)
    if not kind.hint:
        return kept
    return F.when(F.contains(text, F.lit(kind.hint)), kept).otherwise(F.array().cast(
        "array<struct<start:bigint,order:int,end:bigint,kind:string,score:double>>"))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``, arrays of (start, order, end, kind, score).

    ``spans`` also holds further kinds where they do not overlap a base span.  Null counts
    as an empty text, which has no spans.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    base = F.sort_array(F.concat(*[spans_of_kind(content, k, i) for i, k in enumerate(BASE_KINDS)]))
    more = F.concat(*[spans_of_kind(content, k, i + len(BASE_KINDS)) for i, k in enumerate(MORE_KINDS)])
    found = docs.withColumn("base_spans", base)
    for kind in BASE_KINDS:
        more = outside(more, of_kind(kind.name))
    return found.withColumn("spans", F.sort_array(F.concat("base_spans", more)))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k.name) for k in BASE_KINDS],
                        F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))

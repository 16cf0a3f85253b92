"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: its length, or the share of symbols, stop
words, repeated lines or repeated passages.  ``compile_rules`` turns the table into a single
boolean column, so any number of rules costs one pass over the text, without
user functions, joins or shuffles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import WORD_CHARACTER, let, read_table, words_of

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Frequent function words of English, German, French and Spanish, and the codes of these languages.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in is it that for on with as was are be by this from or an at not have he she they you we "
    "der die das und ist nicht ein eine zu den von mit sich des auf für im dem als auch "
    "le la les et un une des du en est que qui dans pour pas au sur par plus avec "
    "el los las una y no se del al lo con por su para como más o pero sus"
).split()


class Rule(NamedTuple):
    """``measure`` must lie in [``least``, ``most``]; None leaves a side open.

    A rule with ``languages`` says nothing about texts that are known to be in another one.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] | None = None


RULES = (
    Rule("n_words", least=20),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02, languages=STOP_WORD_LANGUAGES),
    Rule("duplicate_line_share", most=0.5),
    Rule("repeated_word_share", most=0.3),
)


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a run of ``width`` words that the text holds twice or more.

    Windows are compared by 64-bit hash.  Most texts repeat none, which one pass over
    the hashes shows; for the others the hashes are sorted with their places, so
    equal windows are neighbours, and the words that their places cover are counted once.
    """
    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda at, i: F.least(
            F.lit(width), F.coalesce(F.get(places, i + 1) - at, F.lit(width))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        def equal(window: Column, i: Column) -> Column:
            return (F.coalesce(F.get(windows, i - 1)["h"] == window["h"], F.lit(False))
                    | F.coalesce(F.get(windows, i + 1)["h"] == window["h"], F.lit(False)))
        places = F.transform(F.filter(windows, equal), lambda window: window["at"])
        return let(F.sort_array(places), covered)

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
                .otherwise(let(F.sort_array(pairs), repeated)))

    def hashed(all_words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_words) - width + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(all_words, i, width)))

    return let(words, lambda w: F.when(F.size(w) <= width, F.lit(0).cast("long"))
               .otherwise(let(hashed(w), count)))


def _measures(text: Column) -> Column:
    """Counts of a text as one struct, with the text split into words once."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    from_lines = let(lines, lambda kept: F.struct(
        F.size(kept).cast("long").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines")))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        from_lines.alias("lines"),
        repeated_window_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words")))


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality`` of counts and the ratios that rules name.

    Null counts as an empty text.  Ratios of a text without words are 0.  Existing
    columns stay as they are, but for one named ``quality``, which is replaced.
    """
    counted = docs.withColumn("quality", _measures(F.coalesce(F.col(text), F.lit(""))))
    q = F.col("quality")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    return counted.withColumn("quality", F.struct(
        q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"),
        q["n_symbols"].alias("n_symbols"), q["lines"]["n_dup_lines"].alias("n_dup_lines"),
        q["n_repeat_words"].alias("n_repeat_words"),
        share(q["word_chars"], q["n_words"]).alias("mean_word_length"),
        share(q["n_symbols"], q["n_words"]).alias("symbols_per_word"),
        share(q["n_stop_words"], q["n_words"]).alias("stop_word_share"),
        share(q["lines"]["n_dup_lines"], q["lines"]["n_lines"]).alias("duplicate_line_share"),
        share(q["n_repeat_words"], q["n_words"]).alias("repeated_word_share")))


def language_of(docs: DataFrame) -> Column:
    """The language code of each row, such as "de" for "de-AT"; empty where unknown."""
    if "lang" not in docs.columns:
        return F.lit("")
    return F.coalesce(F.lower(F.regexp_extract("lang", "^[A-Za-z]+", 0)), F.lit(""))


def compile_rules(rules: tuple[Rule, ...], quality: Column, language: Column) -> Column:
    """One boolean column: whether the measures in ``quality`` meet every rule for ``language``."""
    verdict = F.lit(True)
    for rule in rules:
        other = F.lit(False) if rule.languages is None else ~language.isin("", "und", *rule.languages)
        if rule.least is not None:
            verdict = verdict & (other | (quality[rule.measure] >= rule.least))
        if rule.most is not None:
            verdict = verdict & (other | (quality[rule.measure] <= rule.most))
    return verdict


def base_failed(quality: Column) -> Column:
    """Too short, or more than 30% of the words in repeated passages; no rule table overrides it."""
    return (quality["n_words"] < 20) | (100 * quality["n_repeat_words"] > 30 * quality["n_words"])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str | None = None,
              rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with the columns unchanged."""
    measured = measure_quality(docs.select(
        F.struct("*").alias("row"), F.col("text").alias("text"), language_of(docs).alias("language")))
    kept = measured.where(~base_failed(F.col("quality")) & compile_rules(rules, F.col("quality"), F.col("language")))
    return kept.select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether it passes the rules."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", language_of(docs).alias("language"))
    q = F.col("quality")
    return measure_quality(docs).select(
        "doc_id", q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"),
        q["n_symbols"].alias("n_symbols"), q["n_dup_lines"].alias("n_dup_lines"),
        q["n_repeat_words"].alias("n_repeat_words"), base_failed(q).alias("base_failed"),
        (~base_failed(q) & compile_rules(RULES, q, F.col("language"))).alias("kept"),
        q["symbols_per_word"].alias("symbols_per_word"), q["stop_word_share"].alias("stop_word_share"),
        q["duplicate_line_share"].alias("duplicate_line_share"),
        q["mean_word_length"].alias("mean_word_length"))

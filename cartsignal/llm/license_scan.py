"""Finds licence statements in texts, in Spark SQL only.

Rules are patterns in the order of what they say. A text meets none of them unless it holds one
of a few stems; a rule's pattern runs only where the text holds the rule's keyword. Of the
places found, those inside a longer one go, and where two overlap in part, the one of higher
priority stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.license_rules import LIST, rules

#: Phrases whose places are always reported, and their labels.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
STEMS = (
    "licen[sc]| (?:spdx|permission|redistributions?|public domain|(?:this|the) software|this (?:document|file|notice|product|stuff)"
    "|altered source|as perl itself|what the fuck|waived all copyright|remotely through|the mpl|as a service|proprietary information"
    "|(?:released|distributed|published|available|provided|redistributed) under) "
)
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The name of a metadata field for the licence, with the sign before its value.
_FIELD = r"""licen[sc]es?(?:[ _-](?:expression|identifier|type|name|id))?["']?\s*[:=]"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """(first, last, found) of each match in " word word ... ": word numbers from 0, and the words."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    found = F.regexp_extract_all(words, whole, F.lit(0))
    before = F.slice(F.split(words, whole, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,last:int,found:string>>").alias("places"))

    def add(state: Column, piece: Column) -> Column:
        first = state["at"] + _spaces(piece["before"])
        last = first + _spaces(piece["found"])
        place = F.struct(first.alias("first"), last.alias("last"), piece["found"].alias("found"))
        return F.struct(last.alias("at"), F.concat(state["places"], F.array(place)).alias("places"))

    pieces = F.arrays_zip(before.alias("before"), found.alias("found"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, add)["places"])


def _detections(words: Column) -> Column:
    """(label, score) of each detection that no other one suppresses."""
    table = F.array(*[
        F.struct(*[F.lit(v).alias(k) for k, v in zip(("label", "priority", "score", "keyword", "names", "pattern"), rule)])
        for rule in rules()
    ])
    named = lambda r: F.exists(r["names"], lambda name: F.contains(words, name))
    gated = F.filter(table, lambda r: F.contains(words, r["keyword"]) & named(r))
    detect = lambda r: F.transform(
        F.coalesce(_places(words, r["pattern"]), F.array()),
        lambda p: F.struct(p["first"].alias("first"), (-p["last"]).alias("minus_last"), (-r["priority"]).alias("minus_priority"), r["label"].alias("label"), r["score"].alias("score")),
    )
    ordered = F.array_sort(F.flatten(F.transform(gated, detect)))

    def settle(kept: Column, new: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (new["first"] > -last["minus_last"])
        beyond = new["minus_last"] < last["minus_last"]
        stronger = beyond & (new["minus_priority"] < last["minus_priority"])
        replaced = F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(new))
        return F.when(apart, F.concat(kept, F.array(new))).when(stronger, replaced).otherwise(kept)

    kind = "array<struct<first:int,minus_last:int,minus_priority:int,label:string,score:double>>"
    return F.aggregate(ordered.cast(kind), F.array().cast(kind), settle)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document (doc_id, text).

    n_words: words of the text. n_base, first_word, last_word, base_labels: the places of the
    phrases in ``BASE``, where the first and the last begin, and their labels. labels: these and
    the rules' labels. score: how sure the surest statement is, 0 if there is none. Null and
    empty texts have no words and no labels; each row is judged on its own.
    """
    spaced = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    lower = F.translate(spaced, _UPPER, _LOWER)
    candidates = docs.select(F.col("doc_id").cast("long").alias("doc_id"), lower.alias("lower"))
    candidates = candidates.withColumn("words", F.regexp_replace("lower", _BETWEEN, " "))
    # The rules see two more words: IS after the name of a field and ALSO before another name in a
    # list. No text has these, being in lower case.
    marked = F.regexp_replace(F.regexp_replace("lower", _FIELD, "$0 IS "), _BETWEEN, " ")
    marked = F.regexp_replace(marked, LIST, "$0ALSO ")
    candidates = candidates.select("doc_id", "words", F.when(F.col("words").rlike(STEMS), marked).alias("marked"))
    found = F.when(F.col("marked").isNotNull(), F.struct(
        _places(F.col("words"), F.lit("|".join(BASE))).alias("base"), _detections(F.col("marked")).alias("rules"),
    ))
    label = F.create_map(*[F.lit(x) for item in BASE.items() for x in item])
    base = F.coalesce(F.col("found.base"), F.array().cast("array<struct<first:int,last:int,found:string>>"))
    base_labels = F.transform(base, lambda p: label[p["found"]])
    more = F.coalesce(F.col("found.rules.label"), F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    n_words = (_spaces(F.col("words")) - 1).cast("long")
    return candidates.select("doc_id", n_words.alias("n_words"), found.alias("found")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).cast("long").alias("first_word"),
        F.array_max(base["first"]).cast("long").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(F.concat(base_labels, more)).alias("labels"),
        F.greatest(F.coalesce(F.array_max("found.rules.score"), F.lit(0.0)), F.when(F.size(base) > 0, 0.6).otherwise(0.0)).alias("score"),
    )

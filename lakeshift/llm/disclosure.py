"""Removing personal data, and the terms that give it away.

Identifying values (mail and network addresses, card and phone numbers) are found by pattern.
A term can reveal such a value without being one: a name or a nickname that stands nearly only
beside one phone number.  How much a term tells is measured on the whole corpus.  A value ``c`` that
stands beside a share ``p(c)`` of all words carries ``-log p(c)`` of information; among the
occurrences of a term ``t`` the share is ``p(c|t)``, so ``t`` gives away

    log(p(c|t) / p(c)) / -log p(c)

of it: 0 for a term that is independent of the value, 1 for one that never stands elsewhere.
Terms above one threshold are generalised to their kind, above a higher one removed, wherever they occur.

Everything is a Spark expression, join or aggregation; no Python worker takes part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import read_table, stored

# A pattern may start only where a run of its first characters starts, or where the match before
# ended: a start inside the run would fail for the same reason, again and again in long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{M}]{3,}+"
SPAN = "struct<start: int, end: int, value: string>"
# What a term must be seen beside in different surroundings before it can count as telling.
LEAST_CONTEXTS = 3
CONTEXT_CHARS = 80


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}")


def _is_card(value: Column) -> Column:
    """14 to 19 digits whose Luhn sum, every second digit from the right doubled, is a multiple of ten."""
    digits = F.reverse(_digits(value))
    doubled = F.translate(digits, "0123456789", "0246813579")

    def add(total: Column, place: Column) -> Column:
        return total + F.when(place % 2 == 1, digits.substr(place, F.lit(1))).otherwise(doubled.substr(place, F.lit(1))).cast("int")

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


# kind -> (pattern, check of a match), in the order in which spans with one start are listed
KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL, lambda value: F.lit(True)),
    "ip": (IP, _is_ip),
    "card": (CARD, _is_card),
    "phone": (PHONE, _is_phone),
}


def _gaps(text: Column, pattern: str) -> Column:
    """What stands before, between and after the matches."""
    return F.split(text, pattern, -1)


def _found(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def spans_of(text: Column, pattern: str, check: Callable[[Column], Column]) -> Column:
    """The matches of ``pattern`` that pass ``check``, as (start, end, value) in code points, end exclusive."""
    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.zip_with(_gaps(text, pattern), _found(text, pattern),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        wanted = pair["value"].isNotNull() & check(pair["value"])
        return F.struct(end.alias("at"), F.when(wanted, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    every = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), every).otherwise(none)


def value_contexts(texts: DataFrame) -> DataFrame:
    """(value, context): every identifying value found, with the text to its left and right."""
    parts = []
    for kind, (pattern, check) in KINDS.items():
        near = F.transform(_gaps(F.col("text"), pattern), lambda gap: F.struct(
            # A word that the cut goes through is left out.
            F.regexp_replace(F.right(gap, F.lit(CONTEXT_CHARS)), r"^[\p{L}\p{M}]+", "").alias("before"),
            F.regexp_replace(F.left(gap, F.lit(CONTEXT_CHARS)), r"[\p{L}\p{M}]+$", "").alias("after")))
        found = texts.where(F.col("text").rlike(pattern)).select(near.alias("near"), _found(F.col("text"), pattern).alias("value"))
        found = found.select(F.explode(F.arrays_zip(
            "value", F.col("near").alias("left"), F.expr("slice(near, 2, size(near))").alias("right"))).alias("m")).select("m.*")
        found = found.where(F.col("value").isNotNull() & check(F.col("value")))
        parts.append(found.select(
            F.concat(F.lit(f"{kind}:"), F.lower("value") if kind == "email" else _digits(F.col("value"))).alias("value"),
            F.concat_ws(" ", "left.before", "right.after").alias("context")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every


def _terms(text: Column) -> Column:
    return _found(F.lower(text), TERM)


def telling_terms(texts: DataFrame, generalise: float, remove: float) -> DataFrame:
    """(term, removed) for the terms that give away at least a share ``generalise`` of some value.

    ``removed`` is true from a share of ``remove`` on.  Counts cover the whole corpus and are summed
    before they are shuffled; copies of a passage are one context.
    """
    seen = value_contexts(texts).groupBy("value", "context").count()
    pairs = seen.select("value", "count", F.explode(_terms(F.col("context"))).alias("term")).groupBy("value", "term").agg(
        F.sum("count").alias("together"), F.count("*").alias("contexts"))
    pairs = stored(pairs, "value-terms")
    beside = pairs.groupBy("value").agg(F.sum("together").alias("beside"))
    words = stored(texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count(), "term-counts")
    total = words.agg(F.sum("count")).first()[0] or 0
    if not total:
        return words.select("term", F.lit(False).alias("removed"))
    candidates = pairs.where(F.col("contexts") >= LEAST_CONTEXTS).join(beside, "value").join(words, "term")
    information = -F.log(F.least(F.lit(1.0), F.col("beside") / total))
    given = F.log(F.least(F.lit(1.0), F.col("together") / F.col("count"))) + information
    share = F.when(information > 0, given / information)
    told = candidates.select("term", share.alias("share")).groupBy("term").agg(F.max("share").alias("share"))
    return stored(told.where(F.col("share") >= generalise).select("term", (F.col("share") >= remove).alias("removed")), "telling-terms")


def _base_spans(text: Column) -> Column:
    """Spans of all kinds, by start, then by kind as listed in ``KINDS``."""
    def marked(nth: int, kind: str) -> Column:
        return F.transform(spans_of(text, *KINDS[kind]), lambda s: F.struct(
            s["start"].alias("start"), F.lit(nth).alias("nth"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            F.lit(f"[{kind}]").alias("instead")))

    return F.array_sort(F.concat(*[marked(nth, kind) for nth, kind in enumerate(KINDS)]))


def _term_spans(text: Column, removed: Column, base: Column) -> Column:
    """Spans of the terms in the map ``removed`` that lie outside the ``base`` spans."""
    found = spans_of(text, TERM, lambda value: F.map_contains_key(removed, F.lower(value)))
    free = F.filter(found, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.transform(free, lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(KINDS)).alias("nth"), s["end"].alias("end"), F.lit("term").alias("kind"),
        F.when(F.element_at(removed, F.lower(s["value"])), "").when(s["value"].rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]").alias("instead")))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced; of overlapping spans the first one's replacement stands for all."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(gap, span["instead"]))).alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, finish))


def sanitise(docs: DataFrame, generalise: float = 0.9, remove: float = 0.95) -> DataFrame:
    """Find personal data and telling terms in every text, and replace them.

    Returns the columns of ``docs`` (any, with a ``text``) with ``spans``, an array of (kind, start, end)
    in code points, by start, and ``sanitised``, the text with each value replaced by its kind, telling terms
    generalised to ``[name]`` or ``[word]`` or removed.  Kinds are those of ``KINDS`` and ``term``.  Columns of
    ``docs`` with these two names are replaced.  A null text has no spans and stays null, repeated rows are treated alike, no rows give no rows.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("spans", "sanitised")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("text"), F.xxhash64("text").alias("text_key"))
    told = telling_terms(docs.select("text").where("text is not null"), generalise, remove)
    # Which telling terms a text holds depends on the text alone, so copies are looked up once.  Should
    # two texts share a key, each is only searched for the other's terms too.
    held = rows.select("text_key", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).join(told, "term")
    held = held.groupBy("text_key", "term").agg(F.first("removed").alias("removed")).groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "removed"))).alias("removed"))
    found = rows.join(stored(held, "telling-texts"), "text_key", "left").withColumn("base", _base_spans(F.coalesce("text", F.lit(""))))
    terms = F.when(F.col("removed").isNull(), F.expr("slice(base, 1, 0)")).otherwise(_term_spans(F.col("text"), F.col("removed"), F.col("base")))
    found = found.select("row", "text", F.array_sort(F.concat("base", terms)).alias("every"))
    return found.select(
        "row.*",
        F.transform("every", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"),
        _without(F.col("text"), F.col("every")).alias("sanitised"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and telling terms of every document: counts by kind, a digest of the values' places, and all places."""
    found = sanitise(read_table(spark, data_dir, "documents")).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *[number(kind) for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )

r"""Finding personal data, and the words that give it away, with SQL functions alone.

Patterns find the *protected entities*: e-mail addresses, IP addresses, card numbers and phone numbers. Hiding one
is not enough if a nearby word, say a surname, occurs hardly anywhere else. As in C-sanitisation (Sanchez and Batet,
2016), an entity c holds ``IC(c) = -log p(c)`` of information and a term t discloses ``PMI(c; t)`` of it, both
estimated from the documents of the whole corpus. Terms that disclose too much are removed with the entity.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    decode,
    encode,
    explode,
    flatten,
    forall,
    get,
    isnotnull,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillbook.functions.evaluation import pushdown_barrier
from tillbook.llm.bloom import BloomFilter
from tillbook.llm.words import select_id_and_text
from tillbook.storage import stored

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _is_ipv4_address(found: Column) -> Column:
    return forall(
        split(found, r"\."),
        lambda part: part.rlike("^0*+(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(found: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(found)), ""), luhn_value),
        lit(0),
        operator.add,
    )
    return when(
        length(_extract_digits(found)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """A kind of entity: the leftmost matches of ``pattern`` that pass ``is_valid``. Each contains ``hint``."""

    pattern: str
    is_valid: Callable[[Column], Column]
    hint: str = ""

    def may_be_in(self, text: Column) -> Column:
        return text.contains(self.hint) & text.rlike(self.pattern)


# Repeats are possessive and matches start only where a run does, so long runs cost linear time and no stack.
PII_KINDS = {
    "email": Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        "@",
    ),
    "ip": Kind(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    "phone": Kind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: length(_extract_digits(found)).between(10, 15),
        "+",
    ),
}
_KIND_NAMES = [*PII_KINDS, TERM_KIND]


def redact_pii(
    docs: DataFrame, disclosure: float = 0.95, min_support: int = 3
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``spans`` and the sanitised ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points; spans are ordered by start, then
    kind. In the text an entity is generalised to its kind, as in ``[EMAIL]``, and overlapping spans become one.
    A term becomes ``[TERM]`` in the documents that hold an entity if it discloses the share ``disclosure`` or more of
    that entity's information and the two meet in ``min_support`` different texts. Terms ignore case.

    A document without an entity is left as it is, and is not shuffled. Texts count whole, and null counts as
    empty. Repeated rows and null ids each get their row. An empty table gives no rows.
    """
    texts = select_id_and_text(docs)
    suspect = reduce(
        operator.or_, (kind.may_be_in(col("text")) for kind in PII_KINDS.values())
    )
    suspects = stored(
        texts.where(suspect).withColumn("serial", monotonically_increasing_id()),
        "suspects",
    )
    entities = stored(_find_entity_spans(suspects), "entities")
    revealing = stored(
        _find_revealing_terms(texts, suspects, entities, disclosure, min_support),
        "revealing-terms",
    )
    spans = entities.drop("found").unionByName(_find_term_spans(suspects, revealing))

    sanitised = _redact_spans(suspects, spans)
    no_spans = array().cast(sanitised.schema["spans"].dataType)
    return sanitised.unionByName(texts.where(~suspect).withColumn("spans", no_spans))


def _extract_matches(pattern: str, kind: int) -> Column:
    """Every match, with the ``step`` in code points from the end of the match before to its own end."""
    found = regexp_extract_all("text", lit(pattern), 0)
    return zip_with(
        split("text", pattern),
        found,
        lambda gap, match: struct(
            lit(kind).alias("kind"),
            match.alias("found"),
            (length(gap) + length(match)).alias("step"),
        ),
    )


def _locate_matches(texts: DataFrame, matches: Column) -> DataFrame:
    """``serial``, ``kind``, ``found``, ``start`` and ``end``. A window here holds matches of one document."""
    rows = texts.select("serial", posexplode(matches).alias("place", "match")).select(
        "serial", "place", "match.*"
    )
    so_far = (
        Window.partitionBy("serial", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ended = rows.where(col("found").isNotNull()).withColumn(
        "end", F.sum("step").over(so_far).cast("int")
    )
    return ended.select(
        "serial", "kind", "found", (col("end") - length("found")).alias("start"), "end"
    )


def _find_entity_spans(suspects: DataFrame) -> DataFrame:
    kinds = list(enumerate(PII_KINDS.values()))
    matches = [
        when(kind.may_be_in(col("text")), _extract_matches(kind.pattern, number))
        for number, kind in kinds
    ]
    valid = coalesce(
        *(
            when(col("kind") == number, kind.is_valid(col("found")))
            for number, kind in kinds
        )
    )
    return _locate_matches(suspects, flatten(array_compact(array(*matches)))).where(
        valid
    )


def _distinct_terms() -> Column:
    terms = regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0)
    return explode(array_distinct(terms)).alias("term")


def _find_revealing_terms(
    texts: DataFrame,
    suspects: DataFrame,
    entities: DataFrame,
    disclosure: float,
    min_support: int,
) -> DataFrame:
    """``serial`` and ``term`` for each term that gives away an entity of that document."""
    holders = stored(
        _build_entity_postings(suspects, entities, min_support), "entity-holders"
    )
    held_terms = suspects.join(holders, "serial", "left_semi").select(
        "serial", _distinct_terms()
    )
    meetings = stored(holders.join(held_terms, "serial"), "meetings")
    pairs = meetings.groupBy("entity", "entity_docs", "term").agg(
        count("*").alias("together"), count_distinct("text_hash").alias("support")
    )
    pairs = stored(pairs.where(col("support") >= min_support), "pairs")

    relevant, _ = BloomFilter.of(pairs, col("term")).split(
        texts.select(_distinct_terms()), col("term")
    )
    term_docs = stored(
        relevant.groupBy("term").agg(count("*").alias("term_docs")), "term-counts"
    )
    information = log(texts.count() / col("entity_docs"))
    disclosed = information + log(col("together") / col("term_docs"))
    risky = pairs.join(term_docs, "term").where(
        (disclosed > 0) & (disclosed >= disclosure * information)
    )
    return (
        meetings.join(stored(risky, "risky-pairs"), ["entity", "term"])
        .select("serial", "term")
        .distinct()
    )


def _build_entity_postings(
    suspects: DataFrame, entities: DataFrame, min_support: int
) -> DataFrame:
    """The documents of each entity that occurs in enough different texts.

    Entities that occur in the same documents are given away by the same terms, so one stands for all. A long
    address list that is published again and again thus costs no more than a single address.
    """
    mentions = entities.select("serial", lower("found").alias("entity")).distinct()
    mentions = stored(
        mentions.join(
            suspects.select("serial", xxhash64("text").alias("text_hash")), "serial"
        ),
        "uses",
    )
    recurring = (
        mentions.groupBy("entity")
        .agg(
            count("*").alias("entity_docs"),
            bit_xor(xxhash64("serial")).alias("documents"),
            count_distinct("text_hash").alias("support"),
        )
        .where(col("support") >= min_support)
        .groupBy("entity_docs", "documents")
        .agg(F.min("entity").alias("entity"))
    )
    return mentions.join(
        stored(recurring.drop("documents"), "recurring-entities"), "entity"
    )


def _find_term_spans(suspects: DataFrame, revealing: DataFrame) -> DataFrame:
    terms = _locate_matches(
        suspects.join(revealing, "serial", "left_semi"),
        _extract_matches(_TERM_PATTERN, _KIND_NAMES.index(TERM_KIND)),
    )
    terms = terms.withColumn("term", lower("found")).join(
        revealing, ["serial", "term"], "left_semi"
    )
    return terms.select("serial", "kind", "start", "end")


def _redact_spans(suspects: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace the spans. A term that lies within an entity is not a span of its own."""
    earlier = (
        Window.partitionBy("serial")
        .orderBy("start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    listed = (
        spans.withColumn("covered", coalesce(F.max("end").over(earlier), lit(0)))
        .where(
            (col("kind") != _KIND_NAMES.index(TERM_KIND))
            | (col("end") > col("covered"))
        )
        .groupBy("serial")
        .agg(
            sort_array(collect_list(struct("start", "kind", "end", "covered"))).alias(
                "spans"
            )
        )
    )
    # With four bytes to a code point, cutting out a piece does not scan the text before it.
    wide = suspects.join(listed, "serial", "left").select(
        "doc_id",
        coalesce("spans", array()).alias("spans"),
        pushdown_barrier(encode("text", "UTF-32").alias("wide")),
    )

    def between(start: Column, end: Column) -> Column:
        return decode(
            concat(
                lit(_UTF32_BOM), substring("wide", 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    def name(span: Column) -> Column:
        return get(lit(_KIND_NAMES), span["kind"])

    def up_to_end_of(span: Column) -> Column:
        replaced = concat(
            between(span["covered"], span["start"]),
            lit("["),
            upper(name(span)),
            lit("]"),
        )
        return when(span["start"] >= span["covered"], replaced)

    rest = between(
        coalesce(array_max("spans.end"), lit(0)), shiftright(length("wide"), 2)
    )
    named = transform(
        "spans",
        lambda span: struct(
            name(span).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    text = concat(array_join(transform("spans", up_to_end_of), ""), rest)
    return wide.select("doc_id", named.alias("spans"), text.alias("text"))

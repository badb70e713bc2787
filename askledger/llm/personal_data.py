"""Masking personal data, and the words from which it could be inferred, with built-in functions.

The protected entities are the e-mail addresses, IP addresses, card numbers and phone numbers in
the corpus. Masking an entity is not enough if the text keeps a word that goes with it and little
else. With probabilities taken as shares of all documents, an entity c carries the information
IC(c) = -log p(c), of which a term t gives away PMI(c, t) = log(p(c | t) / p(c)). A term that gives
away too large a share is replaced by a broader term, or removed if that one says too much as well.
See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization",
JASIST 2016.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askledger.llm.spans import Pattern, matches_any, find_spans
from askledger.llm.staging import stage, text_digest, row_struct, text_or_empty
from askledger.operators.joins import semi_join, lookup, union_by_name
from askledger.sources.files import scratch_folder

# Possessive loops and look-behinds do not change what these patterns find. They keep Java's
# matcher from recursing, or from starting anew at every character of a long run.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = Pattern(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
ENTITIES = (
    _EMAIL,
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    Pattern("card", r"[0-9](?:[ -]?[0-9]){15,}+"),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+"),
)
ENTITY_KINDS = tuple(pattern.kind for pattern in ENTITIES)
KINDS = (*ENTITY_KINDS, "generalised", "removed")
REMOVED = "[REMOVED]"

_WORDS = Pattern("word", r"[\p{L}\p{M}\p{N}]++")


def by_prefix(term: Column) -> Column:
    """Generalise a term to its first three characters, as is usual for postcodes and surnames."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


def by_spelling(word: Column) -> Column:
    """Whether a word may be a name or a code: it has a capital, a digit or a caseless letter."""
    return word.rlike(r"[^\p{Ll}\p{M}]")


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term says too much about an entity.

    That is when it gives away `max_share` of the entity's information or more. Every entity is
    scored, even that of a single text. But any rare word goes with everything around it, so one
    that meets the entity in just one distinct text is put down to chance unless it is `name_like`
    as written there, or is part of an e-mail address of that text.
    `generalise` maps a term in lower case to a broader one, or to null if there is none.
    """

    max_share: float = 0.9
    name_like: Callable[[Column], Column] = by_spelling
    generalise: Callable[[Column], Column] = by_prefix


def find_personal_data(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """`doc_id`, `spans` and `sanitised` for every row, repeated or not.

    `spans` lists the `kind`, `start`, `end` and `replacement` of each entity, and of each word
    that discloses an entity of the same text; a text without entities is left as it is. Entities of
    different kinds may overlap; in `sanitised` the first and longest then stands for them all. A
    null text has no spans and stays null. Ids may be null, and other columns are ignored.
    """
    rows = _with_findings(
        docs, docs.select("doc_id", "text", text_digest()), disclosure
    )
    return rows.select(
        "doc_id",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("sanitised", "text").alias("sanitised"),
    )


def sanitise(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Every row with all its columns, and `text` as `find_personal_data` rewrites it."""
    suspect = matches_any(ENTITIES, text_or_empty())
    rows = _with_findings(
        docs, docs.filter(suspect).select(row_struct(), text_digest()), disclosure
    )
    rewritten = F.col("row").withField("text", F.coalesce("sanitised", "row.text"))
    return docs.filter(~suspect).union(
        rows.select(rewritten.alias("row")).select("row.*")
    )


def _with_findings(
    docs: DataFrame, rows: DataFrame, disclosure: DisclosurePolicy
) -> DataFrame:
    """Each distinct text with a possible entity is worked on once, however many copies it has."""
    texts = docs.select(text_digest(), text_or_empty().alias("text"))
    with scratch_folder(docs.sparkSession) as scratch:
        suspects = texts.filter(matches_any(ENTITIES, F.col("text"))).groupBy("digest")
        suspects = suspects.agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        suspects = stage(suspects, scratch)
        entities = stage(
            find_spans(suspects, ENTITIES).filter(_is_valid_entity()), scratch
        )
        telling = stage(
            _find_disclosing_terms(texts, suspects, entities, disclosure), scratch
        )
        spans = _build_redaction_spans(suspects, entities, telling)
        return lookup(rows, stage(_redact_texts(suspects, spans)), ["digest"])


def _is_valid_entity() -> Column:
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_address = F.forall(
        F.split(value, r"\."), lambda part: part.cast("double") <= 255
    )
    return (
        F.when(kind == "ip", is_address)
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    from_right = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    return (
        F.aggregate(F.transform(from_right, worth), F.lit(0), lambda a, b: a + b) % 10
        == 0
    )


def _extract_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORDS.regex), 0))


def _extract_names(text: Column, disclosure: DisclosurePolicy) -> Column:
    addresses = F.array_join(F.regexp_extract_all(text, F.lit(_EMAIL.regex), 0), " ")
    return F.concat(
        F.filter(_extract_words(text), disclosure.name_like), _extract_words(addresses)
    )


def _with_generalised_terms(words: str, disclosure: DisclosurePolicy) -> Column:
    return F.array_union(words, F.transform(words, disclosure.generalise))


def _extract_terms(texts: DataFrame, disclosure: DisclosurePolicy) -> DataFrame:
    """One row for each distinct `term` of each text: its words, and their broader terms."""
    worded = texts.select(
        F.transform(_extract_words(F.col("text")), F.lower).alias("words")
    )
    return worded.select(
        F.explode(_with_generalised_terms("words", disclosure)).alias("term")
    ).dropna()


def _find_cooccurrences(
    suspects: DataFrame, mentions: DataFrame, disclosure: DisclosurePolicy
) -> DataFrame:
    """Each mention with each distinct `term` of its text, and whether that `is_name` there."""
    text = F.col("text")
    worded = mentions.join(suspects.select("digest", "text"), "digest").select(
        *mentions.columns,
        F.transform(_extract_words(text), F.lower).alias("words"),
        F.transform(_extract_names(text, disclosure), F.lower).alias("names"),
    )
    names = _with_generalised_terms("names", disclosure)
    others = F.array_except(_with_generalised_terms("words", disclosure), names)
    both = F.create_map(F.lit(True), names, F.lit(False), others)
    sorted_out = worded.select(
        *mentions.columns, F.explode(both).alias("is_name", "term")
    )
    return sorted_out.withColumn("term", F.explode("term")).dropna(subset="term")


def _find_disclosing_terms(
    texts: DataFrame,
    suspects: DataFrame,
    entities: DataFrame,
    disclosure: DisclosurePolicy,
) -> DataFrame:
    """The `term`s that disclose an entity of the text `digest`, each with its `replacement`."""
    spelled_alike = F.when(
        F.col("kind").isin("email", "ip"), F.lower("value")
    ).otherwise(F.regexp_replace("value", "[^0-9]", ""))
    mentions = entities.select(
        "digest", F.concat_ws(":", "kind", spelled_alike).alias("entity")
    )
    mentions = _representative_mentions(mentions.distinct(), suspects)

    # No word can meet the entity of a single text twice, so only its names need to be shuffled.
    meetings = _find_cooccurrences(suspects, mentions, disclosure).filter(
        "is_name or entity_texts > 1"
    )
    pairs = meetings.groupBy("entity", "with_entity", "term").agg(
        F.sum("copies").alias("with_both"),
        ((F.count("*") > 1) | F.bool_or("is_name")).alias("beyond_chance"),
    )
    frequencies = (
        _extract_terms(texts, disclosure)
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    pairs = lookup(pairs.filter("beyond_chance"), frequencies, ["term"])

    information = F.log(F.lit(texts.count()) / F.col("with_entity"))
    given_away = information + F.log(F.col("with_both") / F.col("with_term"))
    risky = pairs.filter(
        (given_away > 0) & (given_away >= disclosure.max_share * information)
    )
    return (
        semi_join(meetings, risky, ["entity", "term"])
        .select("digest", "term", disclosure.generalise(F.col("term")).alias("broader"))
        .distinct()
    )


def _representative_mentions(mentions: DataFrame, suspects: DataFrame) -> DataFrame:
    """The mentions of entities, with the number of documents `with_entity` and of `entity_texts`.

    Entities that occur in the very same texts are disclosed by the same terms, so one stands for
    all. That keeps a much-copied directory from pairing each of its entries with each word.
    """
    mentions = mentions.join(suspects.select("digest", "copies"), "digest")
    per_entity = mentions.groupBy("entity").agg(
        F.count("*").alias("entity_texts"),
        F.sum("copies").alias("with_entity"),
        F.bit_xor(F.xxhash64("digest")).alias("texts_xor"),
        F.min(F.xxhash64("digest")).alias("texts_min"),
    )
    leaders = per_entity.groupBy(
        "texts_xor", "texts_min", "with_entity", "entity_texts"
    ).agg(F.min("entity").alias("entity"))
    return lookup(mentions, leaders.drop("texts_xor", "texts_min"), ["entity"], "inner")


def _build_redaction_spans(
    suspects: DataFrame, entities: DataFrame, telling: DataFrame
) -> DataFrame:
    """Entities and telling words, each with the byte up to which earlier spans have `covered`."""
    also_telling = telling.select(
        "digest", F.col("term").alias("broader"), F.lit(True).alias("too")
    )
    hopeless = F.isnotnull("too") | F.isnull("broader")
    remedies = lookup(telling, also_telling, ["digest", "broader"]).select(
        "digest",
        "term",
        F.when(hopeless, "removed").otherwise("generalised").alias("kind"),
        F.when(hopeless, REMOVED).otherwise(F.col("broader")).alias("replacement"),
    )
    words = find_spans(semi_join(suspects, telling, ["digest"]), [_WORDS])
    words = words.withColumn("term", F.lower("value")).drop("kind")
    words = words.join(remedies, ["digest", "term"])
    masks = entities.withColumn("replacement", F.format_string("[%s]", F.upper("kind")))

    in_order = Window.partitionBy("digest").orderBy(
        "start", F.desc("end"), F.isnotnull("term"), "kind"
    )
    covered = F.max("byte_end").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = union_by_name(masks, words).withColumn(
        "covered", F.coalesce(covered, F.lit(0))
    )
    return spans.filter(F.isnull("term") | (F.col("byte_end") > F.col("covered")))


def _redact_texts(suspects: DataFrame, spans: DataFrame) -> DataFrame:
    """Texts are cut as bytes, which takes no walk from their start for every span."""
    edit = F.when(
        F.col("byte_start") >= F.col("covered"),
        F.struct("covered", "byte_start", "replacement"),
    )
    span = F.struct("start", "end", "kind", "replacement")
    per_text = spans.groupBy("digest").agg(
        F.sort_array(F.collect_list(span)).alias("spans"),
        F.sort_array(F.collect_list(edit)).alias("edits"),
        F.max("byte_end").alias("rest"),
    )

    def rewritten(data: Column) -> Column:
        def piece(edit: Column) -> Column:
            kept = F.substr(
                data, edit["covered"] + 1, edit["byte_start"] - edit["covered"]
            )
            return F.concat(kept.cast("string"), edit["replacement"])

        rest = F.substr(data, F.col("rest") + 1).cast("string")
        return F.concat(F.array_join(F.transform("edits", piece), ""), rest)

    sanitised = F.transform(F.array(F.col("text").cast("binary")), rewritten)[0]
    return suspects.join(per_text, "digest").select(
        "digest", "spans", sanitised.alias("sanitised")
    )

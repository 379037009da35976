"""Redact personally identifiable information (PII) and terms that could be used to re-identify it.

Protected entities are detected with regular expressions. A term's disclosure risk for an entity is then estimated from
the corpus as their pointwise mutual information (PMI) divided by the entity's information content (Sanchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    every,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ratesmith.functions.columns import evaluate_once
from ratesmith.llm.rows import join_skewed_lookup, document_key, join_annotations
from ratesmith.llm.spans import find_matches, replace_spans
from ratesmith.sources.storage import ScratchFolder, materialize

# Possessive quantifiers and lookbehinds avoid quadratic time and stack overflows on long runs without changing matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_KIND = "term"
KINDS = (*PATTERNS, TERM_KIND)

_TERM_PATTERN = r"[\p{L}\p{M}]+"
_REDACTION_PLACEHOLDER = "[REMOVED]"


def first_letters(term: Column) -> Column:
    """Generalise a term to its three-letter prefix followed by ``*``. This is the default generalisation."""
    return concat(substring(term, 1, 3), lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Rules for deciding when a term discloses an entity and how to generalise it.

    max_disclosure: fraction of an entity's information content at or above which a term is redacted. A score of 1
        means the term implies the entity.
    min_contexts: minimum number of distinct documents in which the term and entity must co-occur. Documents with
        the same set of terms count once, because duplicates add no evidence.
    generalise: maps a lowercase term to a broader one, or to null if there is none.
    """

    max_disclosure: float = 0.8
    min_contexts: int = 3
    generalise: Callable[[Column], Column] = first_letters


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return forall(
            split(value, r"\."),
            lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
        )
    if kind == "card":
        return length(digits).between(16, 19) & call_function("luhn_check", digits)
    return length(digits).between(8, 15) if kind == "phone" else lit(True)


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _extract_distinct_terms(text: str) -> Column:
    return array_distinct(_extract_terms(lower(text)))


def _find_entity_mentions(text: Column, kind: str) -> Column:
    """Return the valid matches for one kind of PII, each with a hash of its normalised value as the entity id."""

    def build_mention(match: Column) -> Column:
        value = match["value"]
        normalised = (
            regexp_replace(value, "[^0-9]", "")
            if kind in ("card", "phone")
            else lower(value)
        )
        return struct(
            lit(KINDS.index(kind)).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(f"[{kind.upper()}]").alias("replacement"),
            xxhash64(lit(kind), normalised).alias("entity"),
        )

    matches = find_matches(text, PATTERNS[kind])
    return transform(
        F.filter(matches, lambda match: _is_valid(kind, match["value"])), build_mention
    )


def _disclosure_score(
    joint_count: Column, entity_count: Column, term_count: Column, num_docs: int
) -> Column:
    """Compute PMI over the entity's information content from document counts. Null if every document has the entity."""
    return try_divide(
        log(joint_count / term_count * num_docs / entity_count),
        log(num_docs / entity_count),
    )


def _find_recurring_entities(
    pii_docs: DataFrame, policy: DisclosurePolicy, scratch: ScratchFolder
) -> DataFrame:
    """Return ``(document, context, entity, with_entity)`` for entities in at least ``policy.min_contexts`` contexts.

    Entities that occur in exactly the same documents are merged, because the same terms disclose them.
    """
    context = xxhash64(sort_array(_extract_distinct_terms("text"))).alias("context")
    doc_entities = pii_docs.select(
        "document", context, array_distinct("mentions.entity").alias("entities")
    )
    doc_entities = scratch.store(
        doc_entities.select("document", "context", explode("entities").alias("entity"))
    )
    entities = doc_entities.groupBy("entity").agg(
        count("*").alias("with_entity"),
        count_distinct("context").alias("contexts"),
        xxhash64(F.sum(xxhash64("document").cast("decimal(28, 0)"))).alias("places"),
    )
    entities = scratch.store(entities.filter(col("contexts") >= policy.min_contexts))
    recurring = join_skewed_lookup(
        doc_entities, entities, "entity", "with_entity"
    ).filter(isnotnull("with_entity"))
    return recurring.select(
        "document", "context", col("places").alias("entity"), "with_entity"
    ).distinct()


def _find_disclosing_terms(
    texts: DataFrame,
    pii_docs: DataFrame,
    policy: DisclosurePolicy,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return ``(document, term, replacement)`` for terms that disclose an entity in the same document."""
    num_docs = texts.count()
    vocabulary = texts.select(explode(_extract_distinct_terms("text")).alias("term"))
    terms = scratch.store(vocabulary.groupBy("term").agg(count("*").alias("with_term")))
    entities = scratch.store(_find_recurring_entities(pii_docs, policy, scratch))

    doc_terms = pii_docs.join(entities, "document", "left_semi")
    doc_terms = doc_terms.select(
        "document", explode(_extract_distinct_terms("text")).alias("term")
    )
    doc_terms = join_skewed_lookup(
        doc_terms,
        terms.filter(col("with_term") >= policy.min_contexts),
        "term",
        "with_term",
    )
    # The smaller document frequency bounds the co-occurrence count, so most pairs can be pruned before aggregation.
    entity_count = col("with_entity")
    term_count = col("with_term")
    may_disclose = (
        _disclosure_score(
            least(entity_count, term_count), entity_count, term_count, num_docs
        )
        >= policy.max_disclosure
    )
    cooccurrences = doc_terms.join(entities, "document").filter(may_disclose)
    cooccurrences = scratch.store(cooccurrences).withColumn(
        "pair", xxhash64("entity", "term")
    )
    pairs = cooccurrences.groupBy("pair", "term", "with_entity", "with_term").agg(
        count("*").alias("together"), count_distinct("context").alias("contexts")
    )
    pairs = pairs.filter(col("contexts") >= policy.min_contexts)
    disclosure = _disclosure_score(col("together"), entity_count, term_count, num_docs)
    generalised_term = policy.generalise(col("term")).alias("broader")
    disclosing_pairs = scratch.store(
        pairs.filter(disclosure >= policy.max_disclosure).select("*", generalised_term)
    )

    # Use an upper bound on the generalised term's score: its document frequency is at least that of the most frequent
    # term it covers, and its co-occurrence count is at most the entity's document frequency.
    generalisations = scratch.store(
        terms.groupBy(generalised_term).agg(F.max("with_term").alias("with_class"))
    )
    is_safe = (
        _disclosure_score(entity_count, entity_count, col("with_class"), num_docs)
        < policy.max_disclosure
    )
    pair_replacements = join_skewed_lookup(
        disclosing_pairs, generalisations, "broader", "with_class"
    ).select("pair", "together", when(is_safe, col("broader")).alias("broader"))
    matches = join_skewed_lookup(
        cooccurrences, scratch.store(pair_replacements), "pair", "together"
    ).filter(isnotnull("together"))
    replacement = when(every(isnotnull("broader")), F.min("broader")).otherwise(
        _REDACTION_PLACEHOLDER
    )
    return matches.groupBy("document", "term").agg(replacement.alias("replacement"))


def _find_term_spans(pii_docs: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return a span for every occurrence of a document's disclosing terms."""
    affected_docs = pii_docs.join(disclosing_terms, "document", "left_semi")
    occurrences = affected_docs.select(
        "document", inline(find_matches(col("text"), _TERM_PATTERN))
    )
    matches = occurrences.withColumn("term", lower("value")).join(
        disclosing_terms, ["document", "term"]
    )
    return matches.withColumn("kind", lit(KINDS.index(TERM_KIND)))


def _drop_nested_term_spans(spans: DataFrame) -> DataFrame:
    """Drop term spans already covered by an entity span, such as a name inside an email address."""
    is_entity = col("kind") != KINDS.index(TERM_KIND)
    max_entity_end = F.max(when(is_entity, col("end")).otherwise(0)).over(
        Window.partitionBy("document").orderBy("start")
    )
    return spans.withColumn("covered", max_entity_end).filter(
        is_entity | (col("end") > col("covered"))
    )


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``pii_spans``, an array of ``(kind, start, end)``, and ``sanitised_text`` to every document.

    Email addresses, IP addresses, card numbers and phone numbers are replaced with a placeholder for their kind.
    A term that discloses one of a document's entities is replaced throughout that document, with its generalisation
    if that is provably below the threshold and with ``[REMOVED]`` otherwise. Documents without entities are unchanged.
    Spans are end-exclusive code point offsets into the original text, sorted in ``KINDS`` order and then by start.
    Spans of different kinds may overlap.

    Texts are never truncated. Null and empty texts have no spans and are unchanged. Duplicate rows and rows with
    a null id are processed normally. Empty input returns an empty DataFrame.
    """
    doc_key = document_key(key, text)
    fields = ("kind", "start", "end", "replacement")
    texts = documents.select(doc_key, coalesce(col(text), lit("")).alias("text"))
    mentions_expr = concat(
        *(_find_entity_mentions(col("text"), kind) for kind in PATTERNS)
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        candidates = texts.filter(col("text").rlike("[0-9@]")).withColumn(
            "mentions", evaluate_once(mentions_expr)
        )
        pii_docs = scratch.store(candidates.filter(size("mentions") > 0))
        mentions = pii_docs.select("document", inline("mentions"))
        term_spans = _find_term_spans(
            pii_docs,
            scratch.store(_find_disclosing_terms(texts, pii_docs, policy, scratch)),
        )
        spans = mentions.select("document", *fields).unionByName(
            term_spans.select("document", *fields)
        )
        spans = _drop_nested_term_spans(spans)
        findings = materialize(
            spans.groupBy("document").agg(collect_set(struct(*fields)).alias("spans"))
        )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        def format_span(span: Column) -> Column:
            kind = get(lit(list(KINDS)), span["kind"])
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        sorted_spans = sort_array(coalesce(finding["spans"], array()))
        edits = transform(
            sorted_spans,
            lambda span: struct(*(span[name].alias(name) for name in fields[1:])),
        )
        return {
            "pii_spans": transform(sorted_spans, format_span),
            "sanitised_text": replace_spans(col(text), edits),
        }

    return join_annotations(documents, doc_key, findings, build_output_columns)

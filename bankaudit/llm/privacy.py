"""Redact personal data and the terms that disclose it (based on Sánchez and Batet's C-sanitisation, 2016).

Masking an address is not enough if the name next to it remains. Each identifier in the corpus is therefore a protected
entity c with information content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c | t) / p(c).
Probabilities come from document frequencies: p(c | t) is the fraction of documents containing t in which t occurs near
c. A term's disclosure is its maximum PMI / IC over all entities, and is 1 if it only ever occurs near one of them.
Terms above the generalisation threshold are generalised everywhere, and those above the removal threshold are removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankaudit.llm import identifiers
from bankaudit.llm.arrays import (
    lengths_to_bounds,
    folded_code_points,
    mix64,
    parent_row_indices,
)
from bankaudit.llm.identifiers import Identifier, find_identifiers
from bankaudit.llm.rows import (
    ROW_KEY,
    join_on_row_key,
    nest_with_row_key,
    select_keyed_texts,
    row_key,
    unnest_documents,
    text_or_empty,
)
from bankaudit.llm.screens import BitmapFilter
from bankaudit.llm.tasks import batch_udf, split_batches, map_batches
from bankaudit.operators.joins import join_parent
from bankaudit.sources.scratch import materialize

TOPIC, HINT, ALIAS = "topic", "hint", "alias"
SPAN_KINDS = (*identifiers.IDENTIFIER_KINDS, TOPIC, HINT, ALIAS)
"""Span kinds in order of precedence: identifiers, policy-protected terms, terms to generalise, terms to remove."""

TERMS_IN_MEMORY = 1 << 18
"""Number of distinct terms at which a task flushes its partial counts."""


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration for protected entities and disclosure thresholds.

    A term co-occurs with an entity if it is within `reach` terms of it. It must do so in at least `min_texts` distinct
    texts, because one co-occurrence gives any rare word a high score, and duplicate texts add no evidence.
    `protected_terms`, such as diagnoses, are treated as entities alongside the identifiers. `broader_terms` maps a
    lowercase term to its generalisation; unmapped terms become `[number]`, `[name]` or `[word]`.
    """

    generalise_at: float = 0.95
    remove_at: float = 1.0
    reach: int = 15
    min_texts: int = 3
    protected_terms: tuple[str, ...] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)


DEFAULT_PRIVACY_POLICY = PrivacyPolicy()


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = DEFAULT_PRIVACY_POLICY
) -> DataFrame:
    """Return each document's `spans` (`kind`, `start`, `end`) in code points, sorted by start, then `SPAN_KINDS`.

    Documents with no matches, including those with null or empty text, get an empty array.
    """
    docs_with_spans = join_on_row_key(
        docs.select(*row_key()), _collect_spans_by_document(docs, policy)
    )
    return docs_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def sanitise(
    docs: DataFrame, policy: PrivacyPolicy = DEFAULT_PRIVACY_POLICY
) -> DataFrame:
    """Return all documents with entities masked by kind (e.g. `[email]`) and disclosing terms generalised or removed.

    When spans overlap, the first determines the replacement. Texts without spans, including nulls, are unchanged.
    """

    def redact_texts(texts: pa.Array, spans: pa.Array) -> list[str | None]:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return [
            doc_spans and _redact_spans(text, doc_spans, policy.broader_terms)
            for text, doc_spans in rows
        ]

    # Most documents have no spans, and the bitmap filter lets them skip the shuffle.
    spans = _collect_spans_by_document(docs, policy)
    keyed_docs = nest_with_row_key(docs)
    may_have_spans = BitmapFilter(spans, "row_hash").admits_column("row_hash")
    redacted_text = batch_udf(redact_texts, "string")(
        text_or_empty("doc.text"), "spans"
    )
    # Repartition to run filtering and redaction in separate stages. One stage would need two Python workers per core.
    candidates = join_on_row_key(
        keyed_docs.filter(may_have_spans).repartition("row_hash"), spans
    )
    return unnest_documents(keyed_docs.filter(~may_have_spans)).union(
        unnest_documents(candidates, redacted_text)
    )


def compute_term_disclosures(
    docs: DataFrame, policy: PrivacyPolicy = DEFAULT_PRIVACY_POLICY
) -> DataFrame:
    """Return the `disclosure` score of each hashed `term` with enough support, for tuning the thresholds."""
    return _compute_disclosures(docs, _find_mentions(docs, policy), policy)


class _Terms:
    """The alphanumeric terms in a batch, with their case-insensitive `hashes`, `starts`, `ends` and `rows`."""

    def __init__(self, texts: pa.Array):
        code_points, bounds = folded_code_points(texts, "LMN")
        starts, ends = (
            np.flatnonzero(np.diff(code_points != 0, prepend=False)).reshape(-1, 2).T
        )
        chars = code_points[code_points != 0].astype(np.uint64)
        offsets = lengths_to_bounds(ends - starts)[:-1]
        positions = np.arange(len(chars), dtype=np.uint64) - np.repeat(
            offsets.astype(np.uint64), ends - starts
        )
        self.hashes = mix64(
            np.add.reduceat(mix64(mix64(chars | positions << np.uint64(21))), offsets)
        ).view(np.int64)
        self.bounds = np.searchsorted(starts, bounds)
        self.rows = parent_row_indices(self.bounds)
        self.starts, self.ends = starts - bounds[self.rows], ends - bounds[self.rows]

    def within(self, row: int, start: int, end: int) -> slice:
        """Return the slice of terms in `row` that overlap the given span."""
        row_terms = slice(*self.bounds[row : row + 2])
        first = np.searchsorted(self.ends[row_terms], start, "right")
        stop = np.searchsorted(self.starts[row_terms], end)
        return slice(row_terms.start + first, row_terms.start + stop)


def _collect_spans_by_document(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    mentions = _find_mentions(docs, policy)
    kind = (
        F.when(F.col("disclosure") >= policy.remove_at, ALIAS)
        .otherwise(HINT)
        .alias("kind")
    )
    is_risky = F.col("disclosure") >= min(policy.generalise_at, policy.remove_at)
    risky_terms = materialize(
        _compute_disclosures(docs, mentions, policy)
        .filter(is_risky)
        .select("term", kind),
        "risky-terms",
    )
    term_spans = join_parent(
        _find_term_occurrences(docs, BitmapFilter(risky_terms, "term"), policy),
        risky_terms,
        "term",
        "inner",
    )

    precedence = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind")).alias(
        "precedence"
    )
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", precedence, "kind", "end"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    all_spans = mentions.drop("entity", "text_hash", "near").unionByName(
        term_spans.drop("term")
    )
    return materialize(all_spans.groupBy(*ROW_KEY).agg(spans.alias("spans")), "spans")


def _compute_disclosures(
    docs: DataFrame, mentions: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    first_mentions = mentions.filter("near IS NOT NULL")
    entity_doc_counts = first_mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity")
    )
    frequent_entities = entity_doc_counts.filter(
        F.col("with_entity") >= policy.min_texts
    )
    cooccurrences = materialize(
        join_parent(first_mentions, frequent_entities, "entity", "inner")
        .select("entity", "with_entity", "text_hash", F.explode("near").alias("term"))
        .groupBy("term", "entity", "with_entity")
        .agg(
            F.count("*").alias("with_both"),
            F.count_distinct("text_hash").alias("texts"),
        )
        .filter(F.col("texts") >= policy.min_texts),
        "co-occurrences",
    )
    term_doc_counts = _count_document_frequencies(
        docs, BitmapFilter(cooccurrences, "term")
    )
    information_content = -F.log2(F.col("with_entity") / max(docs.count(), 1))
    pmi = information_content + F.log2(F.col("with_both") / F.col("with_term"))
    return (
        join_parent(cooccurrences, term_doc_counts, "term", "inner")
        .groupBy("term")
        .agg(
            F.coalesce(F.max(F.try_divide(pmi, information_content)), F.lit(0.0)).alias(
                "disclosure"
            )
        )
    )


def _find_mentions(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row per `entity` mention. Its first row per document lists the terms `near` any mention there."""

    def find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches):
            if not policy.protected_terms:
                batch = batch.filter(
                    pc.match_substring_regex(
                        batch["text"], identifiers.PREFILTER_PATTERN
                    )
                )
            terms = _Terms(batch["text"])
            entities, entity_mask = _extract_entities(
                batch["text"], terms, np.arange(len(batch)), policy
            )
            if entities:
                rows, matches = zip(*entities)
                keys = batch.drop_columns("text").take(list(rows))
                nearby_terms = _collect_nearby_terms(
                    entities, terms, entity_mask, policy.reach
                )
                yield dict(
                    zip(
                        [*keys.schema.names, *Identifier._fields],
                        [*keys.columns, *zip(*matches)],
                    ),
                    near=nearby_terms,
                )

    texts = select_keyed_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    mention_schema = "kind string, start int, end int, value string, near array<long>"
    mentions = map_batches(
        texts,
        find_mentions,
        f"doc_id long, row_hash long, text_hash long, {mention_schema}",
    )
    return materialize(
        mentions.withColumn("entity", F.xxhash64("kind", "value")).drop("value"),
        "mentions",
    )


def _extract_entities(
    texts: pa.Array, terms: _Terms, rows: np.ndarray, policy: PrivacyPolicy
) -> tuple[list[tuple[int, Identifier]], np.ndarray]:
    """Return (row, mention) pairs for identifiers in `rows` and for protected terms, plus a mask of their terms."""
    entities = [
        (row, mention)
        for row in rows.tolist()
        for mention in find_identifiers(texts[row].as_py())
    ]
    in_identifier = np.zeros(len(terms.hashes), bool)
    for row, mention in entities:
        in_identifier[terms.within(row, mention.start, mention.end)] = True
    is_protected = (
        np.isin(
            terms.hashes, _Terms(pa.array(policy.protected_terms, pa.string())).hashes
        )
        & ~in_identifier
    )
    columns = (
        values[is_protected].tolist()
        for values in (terms.rows, terms.starts, terms.ends, terms.hashes)
    )
    entities += [
        (row, Identifier(TOPIC, start, end, str(term)))
        for row, start, end, term in zip(*columns)
    ]
    return entities, in_identifier | is_protected


def _collect_nearby_terms(
    entities: list[tuple[int, Identifier]],
    terms: _Terms,
    entity_mask: np.ndarray,
    radius: int,
) -> list[set[int] | None]:
    terms_by_entity: dict[tuple, set[int]] = {}
    nearby_terms = []
    for row, mention in entities:
        span = terms.within(row, mention.start, mention.end)
        window = slice(
            max(span.start - radius, terms.bounds[row]),
            min(span.stop + radius, terms.bounds[row + 1]),
        )
        entity_key = (row, mention.kind, mention.value)
        nearby_terms.append(
            None
            if entity_key in terms_by_entity
            else terms_by_entity.setdefault(entity_key, set())
        )
        terms_by_entity[entity_key].update(
            terms.hashes[window][~entity_mask[window]].tolist()
        )
    return nearby_terms


def _count_document_frequencies(
    docs: DataFrame, term_filter: BitmapFilter
) -> DataFrame:
    """Return the document frequency (`with_term`) of each term that passes `term_filter`.

    Common terms appear in every batch, so each task pre-aggregates across batches and emits a term once per flush.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = Counter()
        for batch in split_batches(batches):
            terms = _Terms(batch["text"])
            candidates = pa.table({"term": terms.hashes, "row": terms.rows}).filter(
                term_filter.admits(terms.hashes)
            )
            counts = candidates.group_by("term", use_threads=False).aggregate(
                [("row", "count_distinct")]
            )
            totals.update(
                dict(
                    zip(
                        counts["term"].to_pylist(),
                        counts["row_count_distinct"].to_pylist(),
                    )
                )
            )
            if len(totals) >= TERMS_IN_MEMORY:
                yield {"term": list(totals), "documents": list(totals.values())}
                totals.clear()
        yield {"term": list(totals), "documents": list(totals.values())}

    partial_counts = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_documents,
        "term long, documents long",
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _find_term_occurrences(
    docs: DataFrame, term_filter: BitmapFilter, policy: PrivacyPolicy
) -> DataFrame:
    """Return the spans of terms that pass `term_filter`, excluding those inside an entity mention."""

    def locate_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches):
            terms = _Terms(batch["text"])
            is_candidate = term_filter.admits(terms.hashes)
            _, entity_mask = _extract_entities(
                batch["text"], terms, np.unique(terms.rows[is_candidate]), policy
            )
            is_match = is_candidate & ~entity_mask
            keys = {name: batch[name].take(terms.rows[is_match]) for name in ROW_KEY}
            yield keys | {
                "term": terms.hashes[is_match],
                "start": terms.starts[is_match],
                "end": terms.ends[is_match],
            }

    return map_batches(
        select_keyed_texts(docs),
        locate_terms,
        "doc_id long, row_hash long, term long, start int, end int",
    )


def _redact_spans(
    text: str, spans: list[dict], broader_terms: Mapping[str, str]
) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            replacement = _get_replacement(
                span["kind"], text[span["start"] : span["end"]], broader_terms
            )
            parts += [text[position : span["start"]], replacement]
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])


def _get_replacement(kind: str, term: str, broader_terms: Mapping[str, str]) -> str:
    if kind == HINT:
        category = (
            "number" if term.isnumeric() else "name" if term[0].isupper() else "word"
        )
        return broader_terms.get(term.lower(), f"[{category}]")
    return "" if kind == ALIAS else f"[{kind}]"

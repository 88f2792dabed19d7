"""I-Match fingerprints with randomized lexicons, implemented with built-in Spark functions.

The method is from Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and
Kołcz et al., "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization" (2004). The
lexicon contains the terms that are neither common nor rare. A signature is the hash of a text's sorted distinct terms
within the lexicon, or within a random subset of it, so edits to any other terms leave it unchanged.

A fingerprint lists `subset:signature` for each subset in which the text has terms:

- subset 0 is the whole lexicon;
- each broad subset contains two thirds of the lexicon, and a match in any of them indicates a near-duplicate;
- the narrow subsets split the lexicon into progressively smaller parts. A text of any length has some with only
  one or two terms, and those still match when much of the text differs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
    lower,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from hearthline.errors import InputError
from hearthline.functions.columns import prevent_inlining, quote_identifier
from hearthline.llm.corpus import deduplicate_by_id
from hearthline.operators.skew import broadcast_or_salted_join
from hearthline.sources.folders import materialize

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class IMatchConfig:
    """Settings for the lexicon and its subsets.

    Attributes:
        min_idf, max_idf: Bounds on the normalized IDF, ln(documents / documents with the term) / ln(documents),
            which ranges from 0 for a term in every document to 1 for a term in only one.
        broad_subsets: The number of subsets that each contain two thirds of the lexicon.
        narrow_per_halving: The number of narrow subsets over which the subset size halves.
    """

    min_idf: float = 0.2
    max_idf: float = 0.8
    broad_subsets: int = 4
    narrow_per_halving: int = 12


def build_lexicon(docs: DataFrame, config: IMatchConfig = IMatchConfig()) -> DataFrame:
    """Return the hash of each `term` within the IDF bounds, using document frequencies over all rows.

    Fingerprints are comparable only if they were computed with the same lexicon.
    """
    if not 0 <= config.min_idf <= config.max_idf <= 1:
        raise InputError(f"the band must lie within 0 and 1: {config}")
    num_docs = docs.count()
    doc_freqs = (
        docs.select(explode(_extract_terms()).alias("term"))
        .groupBy(xxhash64("term").alias("term"))
        .count()
    )
    in_idf_range = col("count").between(
        num_docs ** (1 - config.max_idf), num_docs ** (1 - config.min_idf)
    )
    return materialize(doc_freqs.filter(in_idf_range).select("term"), "lexicon")


def compute_fingerprints(
    docs: DataFrame, config: IMatchConfig = IMatchConfig()
) -> DataFrame:
    """Return each document's `doc_id` and `fingerprint`, using a lexicon built from `docs`. See `with_fingerprint`.

    Null and duplicate ids are handled by `deduplicate_by_id`. Empty input returns no rows. Other columns are
    ignored.
    """
    deduped_df = deduplicate_by_id(docs.select("doc_id", "text"))
    return with_fingerprint(
        deduped_df, ["doc_id"], build_lexicon(deduped_df, config), config
    )


def with_fingerprint(
    df: DataFrame,
    keys: Sequence[str],
    lexicon: DataFrame,
    config: IMatchConfig = IMatchConfig(),
) -> DataFrame:
    """Replace each row's `text` with its `fingerprint`. The `keys` columns must uniquely identify a row.

    Terms are lowercased runs of letters and digits, extracted without truncating the text. Null text is treated as
    empty. A text with no lexicon terms gets one signature, the hash of the text, so it matches only exact duplicates.
    Rows already partitioned by a subset of the keys are not shuffled, provided the lexicon can be broadcast.
    """
    other_cols = [
        quote_identifier(name)
        for name in df.columns
        if name not in (*keys, "text", "fingerprint")
    ]
    text_hash = xxhash64(coalesce("text", lit("")))
    payload = struct(
        struct(*keys, *other_cols).alias("row"), text_hash.alias("text_hash")
    ).alias("_whole")
    tokenized_df = df.select(*keys, payload, _extract_terms().alias("_terms"))
    # Keep the row's payload on its first term only, to avoid duplicating it for every term.
    postings = tokenized_df.select(
        *keys, "_whole", posexplode_outer("_terms").alias("_at", "_term")
    ).select(
        *keys,
        expr("if(_at > 0, NULL, _whole) AS _whole"),
        xxhash64("_term").alias("_term"),
    )
    lexicon_terms = lexicon.selectExpr("term AS _term", "true AS _known")
    doc_terms = (
        broadcast_or_salted_join(
            postings, lexicon_terms, ["_term"], "left", lexicon.count()
        )
        .filter("_known OR _whole IS NOT NULL")
        .groupBy(*keys)
        .agg(
            first("_whole", ignorenulls=True).alias("_whole"),
            expr(
                "sort_array(collect_list(if(_known, shiftrightunsigned(_term, 1), NULL)))"
            ).alias("_terms"),
        )
    )
    fingerprints = _with_signatures(doc_terms, config)
    return fingerprints.select(
        *keys, *(f"_whole.row.{name}" for name in other_cols), "fingerprint"
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, from 0 to 1, over the subsets present in either fingerprint."""
    signatures = [split(fingerprint, ",") for fingerprint in (left, right)]
    subsets = [
        transform(entries, lambda signature: substring_index(signature, ":", 1))
        for entries in signatures
    ]
    return size(array_intersect(*signatures)) / size(array_union(*subsets))


def _extract_terms() -> Column:
    return array_remove(
        array_distinct(
            split(lower(coalesce("text", lit(""))), _TERM_SEPARATOR_PATTERN)
        ),
        "",
    )


def _with_signatures(doc_terms: DataFrame, config: IMatchConfig) -> DataFrame:
    """Add the `fingerprint` column, computed from each row's sorted term hashes.

    The magnitude of a term's hash determines its narrow subset, so each one is a contiguous slice of the terms.
    """
    narrow_ids = f"transform(_terms, t -> {config.broad_subsets + 1} + int({config.narrow_per_halving} * (63 - log2(t))))"
    slice_starts = "filter(transform(_narrow, (s, i) -> if(s <=> get(_narrow, i - 1), -1, i)), i -> i >= 0)"
    narrow_terms = (
        "slice(_terms, at + 1, coalesce(get(_openings, i + 1), size(_terms)) - at)"
    )
    broad_terms = (
        f"filter(_terms, t -> pmod(xxhash64(t, {subset}), 3) > 0)"
        for subset in range(config.broad_subsets)
    )
    signatures = (
        f"transform(array({', '.join(['_terms', *broad_terms])}), (terms, subset) -> {_build_signature_sql('subset', 'terms')})",
        f"transform(_openings, (at, i) -> {_build_signature_sql('_narrow[at]', narrow_terms)})",
    )
    fingerprint = f"if(size(_terms) = 0, '0:' || hex(_whole.text_hash), concat_ws(',', {', '.join(signatures)}))"
    return (
        doc_terms.withColumn("_narrow", prevent_inlining(expr(narrow_ids)))
        .withColumn("_openings", prevent_inlining(expr(slice_starts)))
        .withColumn("fingerprint", expr(fingerprint))
    )


def _build_signature_sql(subset: str, terms: str) -> str:
    return f"if(size({terms}) > 0, {subset} || ':' || hex(xxhash64({terms})), NULL)"

"""Detect licence texts and notices by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole file or a single line, so each text is compared in full and by multi-paragraph span,
paragraph, line and sentence. Matching ignores case, punctuation, comment markers and the spelling of "licence".
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_size,
    array_union,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    element_at,
    exists,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tastemap.llm.license_templates import default_templates

# Bounds the size of the broadcast template table, which has fewer than one row per two characters.
_MAX_TEMPLATE_CHARS = 8_000_000

# Prevents floating-point rounding from dropping a coefficient that is exactly at the threshold.
_TOLERANCE = 1e-9

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"

# Bigram sets. ``first`` and ``last`` are paragraph indices, populated only for paragraph spans.
_BIGRAM_SETS_SCHEMA = "array<struct<first: int, last: int, bigrams: array<bigint>>>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``dice`` and the template's ``n_bigrams`` for each passage matching a template.

    ``templates`` are (licence ID, text) pairs. Each passage keeps only its best match; ties are broken by the longer
    template, then by licence name. Where paragraph spans overlap, only the best match is kept.
    Null, empty and duplicate inputs are handled as in :func:`scan_licenses`.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    min_dice -= _TOLERANCE
    # To reach min_dice, both the smaller set and the intersection must be at least this fraction of the larger set.
    min_ratio = min_dice / (2 - min_dice)
    template_bigrams_df = _build_template_bigrams(
        docs.sparkSession, default_templates() if templates is None else templates
    )

    candidates_df = docs.select("doc_id", col("text").cast("string")).where(
        _contains_any_bigram(_select_prefilter_bigrams(template_bigrams_df, min_ratio))
    )
    paragraphs_df = candidates_df.withColumns(
        {
            "version": xxhash64("text"),
            "paragraphs": _extract_paragraph_bigrams(col("text")),
        }
    )
    spans = _build_paragraph_spans(
        col("paragraphs"),
        min_ratio,
        *template_bigrams_df.agg(collect_set("bigram"), F.max("n_bigrams")).first(),
    )
    passages = concat(
        transform(_split_passages(col("text")), _passage_to_bigram_set), spans
    )
    passages_df = paragraphs_df.select(
        "doc_id", "version", posexplode(passages).alias("passage", "own")
    )
    passage_keys = "doc_id", "version", "passage", "first", "last"
    passages_df = passages_df.selectExpr(
        "doc_id", "version", "passage", "own.*", "size(own.bigrams) AS size"
    )
    bigrams_df = passages_df.selectExpr(
        *passage_keys, "size", "explode_outer(bigrams) AS bigram"
    )

    sizes = col("size"), col("n_bigrams")
    joined_df = bigrams_df.join(broadcast(template_bigrams_df), "bigram").where(
        least(*sizes) >= min_ratio * greatest(*sizes)
    )
    grouped = joined_df.groupBy(
        *passage_keys, "size", "template", "license", "n_bigrams"
    )
    scored_df = grouped.agg(
        (2 * F.size(collect_set("bigram")) / (sizes[0] + sizes[1])).alias("dice")
    )
    best_matches_df = (
        scored_df.where(col("dice") >= min_dice)
        .groupBy(*passage_keys)
        .agg(_select_best_match())
        .select(*passage_keys, "closest.*")
    )
    match = struct(
        _match_sort_key().alias("order"),
        expr("last - first"),
        "first",
        "last",
        "license",
        "dice",
        "n_bigrams",
    )
    text_matches_df = best_matches_df.groupBy("doc_id", "version").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    deduplicated_df = text_matches_df.select(
        "doc_id", inline(_drop_overlapping_matches(col("matches")))
    )
    return deduplicated_df.select("doc_id", "license", "dice", "n_bigrams")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return one row per ``doc_id`` with the best-matching ``license``, its ``dice`` and all ``licenses``, sorted.

    Texts of any length are scanned in full. If nothing matches, as with null and empty texts, ``license`` and ``dice``
    are null and ``licenses`` is empty. Rows with the same ``doc_id``, including null, are treated as one document.
    Empty input gives empty output. Other columns are ignored.
    """
    combined_df = docs.select("doc_id").unionByName(
        find_licenses(docs, templates, min_dice), allowMissingColumns=True
    )
    aggregated_df = combined_df.groupBy("doc_id").agg(
        _select_best_match(), sort_array(collect_set("license")).alias("licenses")
    )
    return aggregated_df.select("doc_id", "closest.license", "closest.dice", "licenses")


def _match_sort_key() -> Column:
    return struct(-col("dice"), -col("n_bigrams"), "license")


def _select_best_match() -> Column:
    sort_key = when(col("dice").isNotNull(), _match_sort_key())
    return min_by(struct("license", "dice", "n_bigrams"), sort_key).alias("closest")


def _drop_overlapping_matches(matches: Column) -> Column:
    """Greedily drop overlapping spans from sorted matches, since part of one licence may resemble another."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        overlaps = exists(
            acc,
            lambda other: (other["first"] <= span["last"])
            & (span["first"] <= other["last"]),
        )
        return when(overlaps, acc).otherwise(concat(acc, array(span)))

    spans = aggregate(
        F.filter(matches, lambda match: match["first"].isNotNull()),
        F.slice(matches, 1, 0),
        append_if_disjoint,
    )
    return concat(F.filter(matches, lambda match: match["first"].isNull()), spans)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return transform(array(value), lambda x: func(x))[0]


def _words(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _build_bigrams(
    words: Column, describe: Callable[[Column, Column], Column] = xxhash64
) -> Column:
    count = greatest(F.size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda left, right: describe(left, right),
    )


def _split_passages(text: Column) -> Column:
    separators = _PARAGRAPH_BREAK, r"\n", r"(?<=[.!?])\s"
    return array_distinct(
        concat(array(text), *(split(text, separator) for separator in separators))
    )


def _make_bigram_set(first: Column, last: Column, bigrams: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"), bigrams.alias("bigrams"))


def _passage_to_bigram_set(passage: Column) -> Column:
    null_idx = lit(None).cast("int")
    return _make_bigram_set(
        null_idx, null_idx, array_distinct(_let(_words(passage), _build_bigrams))
    )


def _extract_paragraph_bigrams(text: Column) -> Column:
    """For a multi-paragraph text, return each paragraph's index ``at``, ``bigrams`` and two boundary bigrams."""

    def build_paragraph_structs(paragraph_words: Column) -> Column:
        return transform(
            paragraph_words,
            lambda words, idx: struct(
                idx.alias("at"),
                array_distinct(_build_bigrams(words)).alias("bigrams"),
                xxhash64(element_at(get(paragraph_words, idx - 1), -1), words[0]).alias(
                    "before"
                ),
                xxhash64(element_at(words, -1), get(paragraph_words, idx + 1)[0]).alias(
                    "after"
                ),
            ),
        )

    paragraphs = _let(
        split(text, _PARAGRAPH_BREAK), lambda parts: when(F.size(parts) > 1, parts)
    )
    return _let(
        F.filter(transform(paragraphs, _words), lambda words: F.size(words) > 0),
        build_paragraph_structs,
    )


def _build_paragraph_spans(
    paragraphs: Column,
    min_ratio: float,
    template_bigrams: list[int],
    max_template_size: int | None,
) -> Column:
    """Build bigram sets for the spans of two or more paragraphs that could be the best match for a template.

    A single pass extends all open spans. A span is closed once it is too large to match the largest template or has
    the same set as a shorter span. Spans never start with a paragraph that contributes none of ``template_bigrams``,
    since they would score higher without it.
    """
    empty_spans = array().cast(_BIGRAM_SETS_SCHEMA)
    if not template_bigrams:
        return empty_spans
    is_template_bigram = _build_membership_predicate(template_bigrams)

    def count_template_bigrams(bigrams: Column) -> Column:
        return F.size(call_function("filter", bigrams, is_template_bigram))

    def merge_paragraph(state: Column, paragraph: Column) -> Column:
        def update_state(spans: Column) -> Column:
            def is_open(span: Column, idx: Column) -> Column:
                shorter_span_size = array_size(get(spans, idx + 1).bigrams)
                return (
                    min_ratio * F.size(span.bigrams) <= max_template_size
                ) & ~F.size(span.bigrams).eqNullSafe(shorter_span_size)

            def is_candidate(span: Column, idx: Column) -> Column:
                size = F.size(span.bigrams)
                has_new_bigrams = size > F.size(get(state.open, idx).bigrams)
                return (
                    has_new_bigrams
                    & (min_ratio * size <= max_template_size)
                    & (count_template_bigrams(span.bigrams) >= min_ratio * size)
                )

            seed_spans = array(
                _make_bigram_set(paragraph.at, paragraph.at, paragraph.bigrams)
            )
            new_spans = F.filter(
                seed_spans,
                lambda span: count_template_bigrams(
                    array_append(span.bigrams, paragraph.after)
                )
                > 0,
            )
            return struct(
                concat(F.filter(spans, is_open), new_spans).alias("open"),
                concat(state.found, F.filter(spans, is_candidate)).alias("found"),
            )

        added_bigrams = array_append(paragraph.bigrams, paragraph.before)
        extended_spans = transform(
            state.open,
            lambda span: _make_bigram_set(
                span["first"], paragraph.at, array_union(span.bigrams, added_bigrams)
            ),
        )
        return _let(extended_spans, update_state)

    initial_state = struct(empty_spans.alias("open"), empty_spans.alias("found"))
    return coalesce(
        aggregate(
            paragraphs, initial_state, merge_paragraph, lambda state: state.found
        ),
        empty_spans,
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return a row per ``template`` and distinct ``bigram``, with ``license``, ``n_bigrams`` and ``letters`` count."""
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(f"Templates may have {_MAX_TEMPLATE_CHARS} characters in all.")
    pairs = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    indexed_df = spark.range(1, numPartitions=1).select(
        posexplode(pairs).alias("template", "pair")
    )
    templates_df = indexed_df.selectExpr(
        "template", "pair[0] AS license", "pair[1] AS text"
    )

    def build_bigram_struct(left: Column, right: Column) -> Column:
        return struct(
            xxhash64(left, right).alias("bigram"),
            (length(left) + length(right)).alias("letters"),
        )

    bigram_sets_df = templates_df.withColumn(
        "bigrams",
        array_distinct(_build_bigrams(_words(col("text")), build_bigram_struct)),
    )
    return bigram_sets_df.select(
        "template", "license", F.size("bigrams").alias("n_bigrams"), inline("bigrams")
    )


def _select_prefilter_bigrams(
    template_bigrams_df: DataFrame, min_ratio: float
) -> list[int]:
    """Select enough of each template's longest bigrams that any match must contain one (prefix filtering)."""
    rank = row_number().over(
        Window.partitionBy("template").orderBy(desc("letters"), "bigram")
    )
    max_missing = col("n_bigrams") - ceil(min_ratio * col("n_bigrams"))
    prefix_df = template_bigrams_df.withColumn("place", rank).where(
        col("place") <= max_missing + 1
    )
    return prefix_df.agg(collect_set("bigram")).first()[0]


def _build_membership_predicate(bigrams: list[int]) -> Column:
    return expr(
        f"bigram -> bigram IN ({', '.join(f'{bigram}L' for bigram in sorted(bigrams))})"
    )


def _contains_any_bigram(bigrams: list[int]) -> Column:
    """Check whether ``text`` has any of the bigrams. Texts with none cannot match, so they skip passage splitting."""
    if not bigrams:
        return lit(False)
    predicate = _build_membership_predicate(bigrams)
    # The single-element array binds the words to a lambda variable, so the text is tokenised only once.
    return exists(
        array(_words(col("text"))),
        lambda words: call_function("exists", _build_bigrams(words), predicate),
    )

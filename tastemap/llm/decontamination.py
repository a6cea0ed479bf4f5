"""Detect benchmark items in documents, even with changed numbers, names or units. Uses only built-in Spark functions.

Documents and items are normalized to *templates*: sequences of lowercase words with typed placeholders (*slots*) for
numbers, names and units. Their n-grams are joined by hash. Within one alignment of an item with a document, the slots
must then be substituted consistently, which distinguishes a re-parameterised question from a different one with the
same phrasing: "Ann pays Bob, and Bob pays Ann" matches "Eve pays Joe, and Joe pays Eve" but not "... and Joe pays Kim".
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tastemap.llm.tables import select_texts_with_id, semi_join_ids, anti_join_ids
from tastemap.runtime.limits import BROADCAST_BYTES, fits_broadcast, limit
from tastemap.runtime.scratch import Counted, materialize_table

# Words that are treated as numbers.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()

# Units of length, mass, volume, time, money, etc., split by whether they have a regular plural.
_REGULAR_UNITS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre milligram
gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon second minute hour day week
month year cent dollar euro rupee degree volt watt joule calorie""".split()
_OTHER_UNITS = "inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml l mph kph yen percent".split()
UNIT_WORDS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]

_WORD = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,8}"

# Template tokens for the placeholders. Every other word is represented by its hash.
_NUMBER, _NAME, _UNIT = 1, 2, 3

# Shorter items would produce too many false positives.
_MIN_ITEM_WORDS = 4

# Estimated size of an n-gram in a broadcast hash table, per word.
_WORD_BYTES = 128

# Estimated size of a 64-bit Bloom filter block in a broadcast hash table.
_BLOOM_BLOCK_BYTES = 64


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_share: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``matched_words``, ``item_words`` and ``changed_slots`` for each leaked item.

    An item has leaked if matching n-grams of ``window`` words cover at least ``min_words`` of its words, or a
    fraction ``min_share`` of them. Case, punctuation and whitespace are ignored. Any mixed-case word is treated as a
    name. Verbatim matches always count. Template matches count only if the alignment has at least half a window of
    literal words, each slot value has a single substitution throughout, and distinct names remain distinct.

    Items shorter than ``window`` are matched in full; null items and items under four words never match.
    Documents are handled as in :func:`flag_leaks`.
    """
    items_df = (
        benchmark.select("item_id", col("text").cast("string"))
        .where("text IS NOT NULL")
        .distinct()
    )
    # An all-lowercase or all-uppercase copy has no detectable names, so also index a lowercase variant of each item.
    variants_df = items_df.select(
        "item_id", explode(array_distinct(array("text", lower("text")))).alias("text")
    )
    variants_df = _with_template(
        variants_df.withColumns(
            {"form": xxhash64("text"), "item": xxhash64(lower("text"))}
        )
    )
    sized_df = variants_df.withColumns(
        {"item_words": size("words"), "width": least(size("words"), lit(window))}
    )
    item_ngrams_df = _build_ngram_windows(
        sized_df.where(col("item_words") >= min(window, _MIN_ITEM_WORDS)), window
    ).selectExpr(
        "key",
        "loose",
        "item_id",
        "item",
        "form",
        "item_words",
        "kinds",
        "at AS item_at",
        "now AS was",
    )
    ngram_index = materialize_table(
        item_ngrams_df, widths=collect_set(size("was")), loose=count_if("loose")
    )
    anchor_index = ngram_index.where("NOT loose")

    def build_doc_ngrams(df: DataFrame) -> DataFrame:
        widths = explode(lit(sorted(ngram_index.totals["widths"]) or [window]))
        return _build_ngram_windows(
            _with_template(df).withColumn("width", widths), window
        )

    texts_df = select_texts_with_id(docs)
    probe_cols = ["key", "doc_id", "at", "now"]
    probe_df = build_doc_ngrams(texts_df).select(probe_cols)
    if fits_broadcast(anchor_index.spark, anchor_index.rows, window * _WORD_BYTES):
        matches_df = probe_df.join(broadcast(anchor_index.frame), "key")
    else:
        matches_df = apply_bloom_filter(probe_df, anchor_index).join(
            anchor_index.frame, "key"
        )
    if ngram_index.totals["loose"]:
        # Placeholder-only (loose) keys match any table of numbers, so join them only on alignments already found.
        matches_df = materialize_table(matches_df).frame
        alignments_df = matches_df.selectExpr(
            "doc_id", "form", "at - item_at AS shift"
        ).distinct()
        expected_df = alignments_df.join(
            ngram_index.frame.where("loose"), "form"
        ).withColumn("at", expr("item_at + shift"))
        candidates_df = semi_join_ids(
            texts_df, materialize_table(expected_df.select("doc_id").distinct())
        )
        loose_matches_df = (
            build_doc_ngrams(candidates_df)
            .where("loose")
            .select(probe_cols)
            .join(expected_df, ["key", "doc_id", "at"])
        )
        matches_df = matches_df.unionByName(loose_matches_df.drop("shift"))
    coverage_df = (
        _align_matches(matches_df)
        .groupBy("doc_id", "item_id", "item")
        .agg(
            size(_collect_array_union("places")).alias("matched_words"),
            F.max("item_words").alias("item_words"),
            F.max("changed_slots").alias("changed_slots"),
        )
    )
    meets_threshold = col("matched_words") >= least(
        lit(min_words), min_share * col("item_words")
    )
    return coverage_df.where(meets_threshold).drop("item")


def flag_leaks(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return ``contaminated``, the leaked ``item_ids``, ``matched_words`` and ``changed_slots`` for each ``doc_id``.

    ``kwargs`` are passed to :func:`find_leaks`. Texts are searched in full, regardless of length. Null and empty texts
    are never flagged, and an empty benchmark flags nothing. Rows that share a ``doc_id`` count as one document; rows
    with a null ``doc_id`` are omitted. Empty input gives empty output. Other columns are ignored.
    """
    leaks_df = find_leaks(docs, benchmark, **kwargs)
    all_docs_df = (
        select_texts_with_id(docs)
        .select("doc_id")
        .unionByName(leaks_df, allowMissingColumns=True)
    )
    return all_docs_df.groupBy("doc_id").agg(
        (count("matched_words") > 0).alias("contaminated"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("matched_words", "changed_slots")
        ),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents that :func:`flag_leaks` marks as contaminated, preserving all columns."""
    return anti_join_ids(
        docs,
        materialize_table(
            find_leaks(docs, benchmark, **kwargs).select("doc_id").distinct()
        ),
    )


def apply_bloom_filter(probe_df: DataFrame, build_table: Counted) -> DataFrame:
    """Keep the rows whose hash ``key`` is in ``build_table``, plus a few false positives, without shuffling them.

    Each key sets three bits in one block of a Bloom filter. The block count is capped by the broadcast size limit.
    """
    n_blocks = max(
        1,
        min(
            build_table.rows,
            limit(build_table.spark, BROADCAST_BYTES) // _BLOOM_BLOCK_BYTES,
        ),
    )
    block = pmod(shiftright("key", 18), lit(n_blocks))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_df = build_table.frame.groupBy(block.alias("cell")).agg(
        bit_or(mask).alias("bits")
    )
    return probe_df.join(
        broadcast(bloom_df),
        (block == bloom_df.cell) & (mask.bitwiseAND(bloom_df.bits) == mask),
        "semi",
    )


def _with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase ``words`` and its ``template``."""

    def to_template_token(raw_word: Column, word: Column) -> Column:
        return (
            when((word < ":") | word.isin(NUMBER_WORDS), _NUMBER)
            .when(word.isin(UNIT_WORDS), _UNIT)
            .when((raw_word != word) & (raw_word != upper(raw_word)), _NAME)
            .otherwise(xxhash64(word))
        )

    tokenized_df = df.withColumn("written", regexp_extract_all("text", lit(_WORD), 0))
    lowercase_df = tokenized_df.withColumn(
        "words", transform("written", lambda word: lower(word))
    )
    return lowercase_df.withColumn(
        "template", zip_with("written", "words", to_template_token)
    ).drop("text", "written")


def _is_slot(token: Column) -> Column:
    return token.isin(_NUMBER, _NAME, _UNIT)


def _build_ngram_windows(templates_df: DataFrame, max_width: int) -> DataFrame:
    """Explode into n-grams of ``width`` words: position ``at``, words ``now``, template ``kinds`` and a join ``key``.

    Every n-gram is keyed by its words, because different capitalization in a copy changes which words are names.
    N-grams with placeholders get a second row keyed by template. That key is ``loose`` if it has no literal words.
    """
    last_start = size("words") - col("width") + 1
    positions_df = templates_df.withColumn(
        "at", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    ngrams_df = positions_df.withColumns(
        {
            "kinds": F.slice("template", "at", "width"),
            "now": F.slice("words", "at", "width"),
        }
    )
    n_slots = reduce(
        operator.add,
        (when(_is_slot(get("kinds", i)), 1).otherwise(0) for i in range(max_width)),
    )
    words_key = xxhash64("now")
    template_key = xxhash64("kinds")
    join_keys = when(col("slots") > 0, array(words_key, template_key)).otherwise(
        array(words_key)
    )
    keyed_df = ngrams_df.withColumn("slots", n_slots).select(
        "*", posexplode(join_keys).alias("nth_key", "key")
    )
    return keyed_df.withColumn(
        "loose", (col("nth_key") > 0) & (col("slots") == col("width"))
    )


def _collect_array_union(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _align_matches(matches_df: DataFrame) -> DataFrame:
    """Compute the accepted item positions (``places``) and ``changed_slots`` for each item-document alignment."""
    positions = sequence("item_at", col("item_at") + size("was") - 1)
    substitutions = F.filter(
        arrays_zip("kinds", "was", "now"), lambda word: _is_slot(word.kinds)
    )
    literal_positions = F.filter(positions, lambda _, i: ~_is_slot(get("kinds", i)))
    offset = (col("at") - col("item_at")).alias("shift")
    alignments_df = matches_df.groupBy(
        "doc_id", "item_id", "item", "form", "item_words", offset
    ).agg(
        _collect_array_union(positions).alias("matching"),
        _collect_array_union(when(col("was") == col("now"), positions)).alias(
            "verbatim"
        ),
        _collect_array_union(substitutions).alias("fillings"),
        (size(_collect_array_union(literal_positions)) >= F.max(size("was")) / 2).alias(
            "specific"
        ),
    )

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    name_slots = F.filter("fillings", lambda slot: slot.kinds == _NAME)
    is_consistent = all_distinct(col("fillings.was")) & all_distinct(
        name_slots.getField("now")
    )
    is_template_match = col("specific") & is_consistent
    n_changed_slots = size(F.filter("fillings", lambda slot: slot.was != slot.now))
    return alignments_df.withColumns(
        {
            "places": when(is_template_match, col("matching")).otherwise(
                col("verbatim")
            ),
            "changed_slots": when(is_template_match, n_changed_slots).otherwise(0),
        }
    )

from tastemap.llm.decontamination import (
    drop_leaks,
    find_leaks,
    flag_leaks,
    apply_bloom_filter,
)
from tastemap.runtime.limits import BROADCAST_BYTES
from tastemap.runtime.scratch import count_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted_rows, settings

ITEM_SCHEMA = "item_id bigint, text string"

# All benchmark items in this module, including this one, are synthetic.
QUESTION_TEMPLATE = "{0} walks {2} {4} to see {1} and then {3} {4} to the shop where {5} waits for {6} every evening."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ann", "Bob", 3, 4, "miles", "Bob", "Ann")


def test_flags_copies_with_consistent_placeholder_substitutions(spark, either_plan):
    cases = {
        ORIGINAL_QUESTION: (True, 0),
        ORIGINAL_QUESTION.lower().replace(" ", ",\n "): (True, 0),
        ORIGINAL_QUESTION.upper(): (True, 0),
        ORIGINAL_QUESTION.title(): (True, 0),
        ORIGINAL_QUESTION.replace("see", "See").replace("shop", "Shop"): (True, 0),
        QUESTION_TEMPLATE.format(
            "Zoë", "McKay", "1,200.5", "twelve", "km", "McKay", "Zoë"
        ): (True, 5),
        QUESTION_TEMPLATE.format("Bob", "Ann", 7, 7, "miles", "Ann", "Bob"): (True, 4),
        QUESTION_TEMPLATE.format("Eve", "Joe", 5, 6, "km", "Kim", "Eve"): (False, 0),
        QUESTION_TEMPLATE.format("Eve", "Eve", 5, 6, "km", "Eve", "Eve"): (False, 0),
        " ".join(ORIGINAL_QUESTION.split()[:12]): (False, 0),
        " ".join(ORIGINAL_QUESTION.split()[:13]): (True, 0),
    }
    docs = documents(
        spark,
        [
            (n, f"{random_text(n, 30)} {text} {random_text(-n - 50, 30)}")
            for n, text in enumerate(cases)
        ],
    )
    flagged = flag_leaks(docs, frame(spark, [(1, ORIGINAL_QUESTION)], ITEM_SCHEMA))
    assert [(row[1], row[4]) for row in collect_sorted_rows(flagged)] == list(
        cases.values()
    )
    assert_native_plan(flagged)


def test_verbatim_leaks_match_brute_force_ngram_search(spark):
    items = {
        item_id: random_text(item_id, 14 + item_id, "bcdfjpqvwxz").split()
        for item_id in range(30)
    }
    texts = []
    for doc_id in range(90):
        words = items[doc_id % 30][doc_id % 4 :]
        words.insert(doc_id % 23, "inserted")
        texts.append(
            f"{random_text(100 + doc_id, 20)} {' '.join(words[: 8 + doc_id // 2])} end"
        )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, words in items.items():
            starts = [
                start
                for start in range(len(words) - 7)
                if f" {' '.join(words[start : start + 8])} " in text
            ]
            if (
                n_covered := len(
                    {start + offset for start in starts for offset in range(8)}
                )
            ) >= min(13, 0.8 * len(words)):
                expected.append((doc_id, item_id, n_covered, len(words), 0))
    benchmark = frame(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        ITEM_SCHEMA,
    )
    assert 30 < len(expected) < 80
    assert (
        collect_sorted_rows(
            find_leaks(documents(spark, list(enumerate(texts))), benchmark)
        )
        == expected
    )


def test_mostly_placeholder_items_require_exact_values(spark):
    original_numbers, other_numbers = (
        " ".join(map(str, range(start, start + 20))) for start in (100, 300)
    )
    leaks = find_leaks(
        documents(spark, [(1, original_numbers), (2, other_numbers)]),
        frame(spark, [(7, original_numbers)], ITEM_SCHEMA),
    )
    assert collect_sorted_rows(leaks) == [(1, 7, 20, 20, 0)]


def test_placeholder_heavy_items_count_literal_words_across_full_match(
    spark, either_plan
):
    # Synthetic questions with few literal words, and copies with substituted values.
    money_template = "Tom has {} dollars and Ann has {} dollars. How many dollars do {} and Ann have?"
    original_numbers, other_numbers = (
        " ".join(map(str, range(start, start + 20))) for start in (100, 300)
    )
    items = [
        money_template.format(3, 5, "Tom"),
        f"What is the mean of {original_numbers}?",
        f"sum of {original_numbers}",
    ]
    texts = [
        money_template.format(7, 9, "Tom"),
        f"What is the mean of {other_numbers}?",
        f"sum of {other_numbers}",
        money_template.format(7, 9, "Kim"),
    ]
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))),
        frame(spark, list(enumerate(items)), ITEM_SCHEMA),
    )
    assert collect_sorted_rows(leaks) == [(0, 0, 17, 17, 2), (1, 1, 25, 25, 20)]
    assert_native_plan(leaks)


def test_bloom_filter_for_large_benchmark_keeps_all_keys_with_few_false_positives(
    spark,
):
    df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS key")
    with settings(spark, {BROADCAST_BYTES: 320_000}):
        counts = (
            apply_bloom_filter(df, count_frame(df.where("id < 20000")))
            .selectExpr("count_if(id < 20000)", "count(*)")
            .first()
        )
    assert counts[0] == 20_000 and counts[1] < 23_000


def test_handles_edge_case_rows(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (3, None),
        (4, ""),
        (5, "x"),
        (None, "what is a short item"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, ORIGINAL_QUESTION),
        (20, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    rows += [
        (21, f"{random_text(1, 200_000)} {ORIGINAL_QUESTION}"),
        (22, "so what is a short item here"),
        (23, "1," * 50_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark = with_clashing_columns(frame(spark, items, ITEM_SCHEMA))
    clean_ids = [*range(len(EDGE_CASE_TEXTS)), 23]
    leaked_rows = [
        (20, True, [1, 2], 42, 0),
        (21, True, [1, 2], 42, 0),
        (22, True, [], 5, 0),
    ]
    assert collect_sorted_rows(flag_leaks(docs, benchmark)) == sorted(
        [*((n, False, [], 0, 0) for n in clean_ids), *leaked_rows]
    )

    clean_docs = drop_leaks(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(clean_docs)] == [None, *clean_ids]


def test_handles_empty_inputs(spark):
    assert (
        flag_leaks(
            documents(spark, []), frame(spark, [(1, ORIGINAL_QUESTION)], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        flag_leaks(
            documents(spark, [(1, ORIGINAL_QUESTION)]), frame(spark, [], ITEM_SCHEMA)
        )
    ) == [(1, False, [], 0, 0)]

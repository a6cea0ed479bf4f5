import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm import gear
from tastemap.llm.substring_dedup import (
    deduplicate_and_drop_blank,
    remove_duplicate_substrings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


def brute_force_remove_repeats(texts, min_words=50):
    """Yield the words of each text, excluding those covered by a previously seen `min_words`-word window."""
    seen = set()
    for text in texts:
        words, duplicate_positions = text.split(), set()
        for pos in range(len(words) - min_words + 1):
            if (window := tuple(words[pos : pos + min_words])) in seen:
                duplicate_positions.update(range(pos, pos + min_words))
            seen.add(window)
        yield [word for pos, word in enumerate(words) if pos not in duplicate_positions]


def deduplicate_texts(spark, texts, min_words=50):
    return [
        row.text
        for row in sorted(
            remove_duplicate_substrings(
                documents(spark, list(enumerate(texts))), min_words
            ).collect()
        )
    ]


def count_brute_force_mismatches(spark, texts, min_words=50):
    pairs = zip(
        deduplicate_texts(spark, texts, min_words),
        brute_force_remove_repeats(texts, min_words),
        strict=True,
    )
    return sum(text.split() != words for text, words in pairs)


def test_gear_hashes_match_bytewise_rolling_hash():
    data = random_text(1, 40).encode()
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + int(gear.compute_gear_hashes(bytes([byte]))[0])) % 2**32
        expected.append(state)
    assert gear.compute_gear_hashes(data).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    data = random_text(2, 3000).encode()
    before, after = (
        set(gear.digest_chunks(text)[2])
        for text in (data, data[:9000] + b"!" + data[9000:])
    )
    assert len(before) > 300 and len(before - after) <= 4
    assert np.diff(gear.find_chunk_starts(data)).max() <= 96


@settings(max_examples=200, deadline=None)
@given(st.integers(), st.lists(st.binary(max_size=200), min_size=4, max_size=4))
def test_duplicate_passages_share_a_chunk_regardless_of_context(seed, padding):
    passage = random_text(seed, 100).encode()[: gear.GUARANTEED_MATCH_BYTES]
    digests_a, digests_b = (
        set(gear.digest_chunks(prefix + passage + suffix)[2])
        for prefix, suffix in (padding[:2], padding[2:])
    )
    assert digests_a & digests_b


def test_removes_only_later_occurrences_of_long_passages(spark, either_plan):
    passages = [
        random_text(size, size, "abcdefghijklmnoé語")
        for size in (20, 49, 50, 51, 70, 400)
    ]
    texts = [
        f"{random_text(1000 + n, n % 7 * 9)} <{n}> {passages[n % 6]} [{n}] {random_text(2000 + n, 30)}"
        for n in range(60)
    ]
    texts += [
        passages[4],
        f"{random_text(3000, 80)} (1) {random_text(3000, 80)}",
        *(random_text(seed, 90) for seed in range(500, 520)),
    ]
    result = sorted(
        remove_duplicate_substrings(
            documents(spark, list(enumerate(texts))[::-1])
        ).collect()
    )
    assert [row.text.split() for row in result] == list(
        brute_force_remove_repeats(texts)
    )
    for row, text in zip(result, texts):
        assert row.removed_chars == len(text) - len(row.text)
        for start, length in reversed(row.removed_spans):
            text = text[:start] + text[start + length :]
        assert text == row.text


def test_large_near_duplicate_group_matches_brute_force(spark):
    rng, texts = random.Random(1), []
    # Synthetic near-duplicates: copies of one text, each with six words replaced.
    for copy_index in range(400):
        words = random_text(8, 300).split()
        for pos in rng.sample(range(300), 6):
            words[pos] = f"<{copy_index}.{pos}>"
        texts.append(" ".join(words))
    assert count_brute_force_mismatches(spark, texts) == 0


def test_deduplicates_unspaced_passage_when_first_occurrence_is_partial(spark):
    passages = [
        random_text(seed, 100, "日本語文字漢").replace(" ", "")[:335]
        for seed in range(10)
    ]
    texts = [
        text
        for passage in passages
        for text in (f"a{passage[:331]}a", f"b{passage}b", f"c{passage}c")
    ]
    assert deduplicate_texts(spark, texts) == [
        "cc" if text[0] == "c" else text for text in texts
    ]


def test_passages_of_very_short_words_match_brute_force(spark):
    rng = random.Random(2)
    passages = [
        " ".join(str(rng.randrange(10 ** (n % 3 + 1))) for _ in range(49 + n % 4))
        for n in range(60)
    ]
    texts = [
        f"{random_text(n, 20)} <{n}> {passage} [{n}] {random_text(n + 500, 20)}"
        for n, passage in enumerate(passages * 2)
    ]
    assert min(len(passage) for passage in passages if len(passage.split()) == 50) == 99
    assert count_brute_force_mismatches(spark, texts) == 0


def test_deduplicate_and_drop_blank_handles_edge_cases(spark):
    long_text = random_text(3, 200_000)
    unspaced = random_text(4, 100, "日本語文字漢").replace(" ", "")
    line = f"{random_text(5, 12)}\n"
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, unspaced),
        *[(22, random_text(6, 90))] * 2,
        (None, long_text),
    ]
    changed_rows = [
        (30, f"{long_text[:600_000]} new {long_text[600_000:]}"),
        (31, f"旦{unspaced}旦"),
        (32, line * 500),
    ]
    changed_rows += [
        (33, random_text(6, 90)),
        (33, random_text(7, 90)),
        (34, "la " * 100_000),
    ]
    docs_df = with_clashing_columns(documents(spark, unchanged_rows + changed_rows))
    deduplicated_df = deduplicate_and_drop_blank(docs_df)
    result = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes and all(
        set(row[2:]) == {"extra"} for row in result
    )
    texts = {row.doc_id: row.text for row in result}
    assert len(result) == len(unchanged_rows) + 5 and all(
        texts[doc_id] == text for doc_id, text in unchanged_rows
    )
    assert [texts[doc_id].strip() for doc_id in range(30, 35)] == [
        "new",
        "旦旦",
        line.strip(),
        random_text(7, 90),
        "la",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []

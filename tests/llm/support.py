"""Synthetic texts and assertions shared by the operator tests."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import frame

DOC_SCHEMA = "doc_id bigint, text string"

# Synthetic texts covering whitespace, symbols and scripts that could break tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345,6 !!!",
    "it's  they'RE   we've\n\n\nnew \n line  ",
    "a  b  c　 \u0085d \x1c e\x00f",
    "﻿naïve İstanbul ΣΟΦΟΣ é 日本語のテキスト 🙂🙂 👩‍👩‍👧",
    "<|endoftext|> stays text",
    "a" * 3000 + " " * 700 + "=" * 900 + "ab" * 500,
]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """size digest bands bucket label pivot start end score rank ids decoded words template key at width n
license dice position count working_ row member component_id removed_chars payload sha1 tree vector_id""".split()


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def documents(spark, rows):
    return frame(spark, rows, DOC_SCHEMA)


def with_clashing_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CLASHING_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)

"""Common table expressions and snippets shared by the queries' SQL statements."""

from tastemap.queries.inputs import HOLDOUT_CUTOFF


def as_id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def as_number(expr: str) -> str:
    number = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+([.][0-9]+)?') AND isfinite({number}) THEN {number} END"


def top(relation: str, partition_by: str, order_by: str, k: int = 10) -> str:
    """Build a subquery that selects the top ``k`` rows per partition with their ``rank``."""
    rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"(SELECT *, {rank}::INTEGER AS rank FROM {relation} QUALIFY {rank} <= {k})"


def top_items(relation: str, k: int = 10) -> str:
    """Build a subquery that selects each user's top ``k`` items by score."""
    return f"(SELECT user_id, rank, item_id, score FROM {top(relation, 'user_id', 'score DESC, item_id', k)})"


IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
IS_HELD_OUT = f"coalesce(ts >= {HOLDOUT_CUTOFF}, false)"

VALID_RATINGS = f"used AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"
RATED_PAIRS = (
    f"rated AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE {IS_VALID_RATING})"
)
EVENTS = f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING})"
REMOVED_USERS = "removed AS (SELECT DISTINCT user_id FROM account_removals WHERE user_id IS NOT NULL)"

MATRIX = """matrix AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n FROM used a JOIN used b USING (user_id) GROUP BY ALL
)"""

SCORES = """scores AS (
    SELECT user_id, item_b AS item_id, sum(rating * n) AS score FROM used JOIN matrix ON item_id = item_a GROUP BY 1, 2
)"""

UNSEEN_SCORES = (
    "unseen AS (SELECT * FROM scores ANTI JOIN used USING (user_id, item_id))"
)

TYPED_LINES = f"""typed_lines AS (
    SELECT file_name, byte_offset, len(f) AS n_fields, {as_id("f[1]")} AS user_id, {as_id("f[2]")} AS item_id,
           {as_number("f[3]")} AS rating, {as_id("f[4]")} AS ts
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM rating_lines)
)"""

UPLOAD = """upload AS (
    SELECT file_name, byte_offset, f[1] AS user_text, f[2] AS item_text, f[3] AS rating_text, f[4] AS time_text,
           'row' || row_number() OVER (ORDER BY file_name, byte_offset) AS row_key
    FROM (SELECT *, string_split(rtrim(line_text, ' '), ' ') AS f FROM loader_lines)
    WHERE len(f) >= 4
)"""


def records_cte(cells_table: str) -> str:
    return f"""records AS (
        SELECT row_key,
               arg_max(cell_value, col_family) FILTER (qualifier = 'usrId') AS user_text,
               arg_max(cell_value, col_family) FILTER (qualifier = 'mvId') AS item_text,
               arg_max(cell_value, col_family) FILTER (qualifier = 'rate') AS rating_text,
               arg_max(cell_value, col_family) FILTER (qualifier = 'time') AS time_text
        FROM {cells_table} GROUP BY row_key
    )"""


RECORDS = records_cte("rating_cells")

TYPED_FIELDS = f"{as_id('user_text')} AS user_id, {as_id('item_text')} AS item_id, {as_number('rating_text')} AS rating"

MERGED_CELLS = """merged AS (
    SELECT row_key, col_family, qualifier, cell_value
    FROM (SELECT * FROM cell_puts UNION ALL BY NAME SELECT * FROM rating_cells)
    QUALIFY cell_value IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY row_key, col_family, qualifier ORDER BY written_at DESC NULLS LAST, put_id DESC
    )
)"""

STAGED = """staged AS (
    SELECT *, coalesce(string_split(file_path, '/')[-2], '') AS source, string_split(line_text, chr(9)) AS f
    FROM stage_lines
)"""

VECTOR_ENTRIES = f"""entries AS (
    SELECT file_path, byte_offset, {as_id("f[1]")} AS user_id, {as_id("e[1]")} AS item_id, {as_number("e[2]")} AS rating
    FROM (SELECT *, string_split(unnest(string_split(f[2], ',')), ':') AS e FROM staged WHERE source = 'output1')
    QUALIFY bool_and(len(f) = 2 AND len(e) = 2 AND coalesce({IS_VALID_RATING}, false))
        OVER (PARTITION BY file_path, byte_offset)
)"""

_IS_VALID_VECTOR = (
    "len(features) = 5 AND len(list_filter(features, lambda x: isfinite(x))) = 5"
)

MODEL = f"""model_users AS (SELECT * FROM user_factors WHERE {_IS_VALID_VECTOR}),
model_items AS (SELECT * FROM item_factors WHERE {_IS_VALID_VECTOR})"""


def dot(left: str, right: str) -> str:
    return (
        "("
        + " + ".join(
            f"{left}.features[{i}] * {right}.features[{i}]" for i in range(1, 6)
        )
        + ")"
    )


PREDICTIONS = f"""predictions AS NOT MATERIALIZED (
    SELECT user_id, item_id, {dot("u", "i")} AS score FROM model_users u, model_items i
)"""

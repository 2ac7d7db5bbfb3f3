"""Shared DuckDB SQL fragments for the reference queries that define the jobs' expected results.

The queries favor simplicity over scalability. Scores use integer arithmetic on ratings rounded to six
decimal places, which provides an independent check of the library's floating-point rounding.
"""

WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
SPLIT_EXPR = """CASE WHEN (ts % 10 + 10) % 10 < 6 THEN 'training'
    WHEN (ts % 10 + 10) % 10 < 8 THEN 'validation' ELSE 'test' END"""
ERROR_METRICS = """count(rating) AS n_total, count(prediction) AS n_scored,
    sqrt(sum((prediction - rating) ^ 2) / count(rating)) AS rmse,
    sqrt(avg((prediction - rating) ^ 2)) AS rmse_scored"""


def build_query(result: str, **ctes: str) -> str:
    """Prefix the ``result`` query with materialized CTEs, each of which may reference earlier ones."""
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH RECURSIVE {cte_definitions}\n{result}"


def select_valid_ratings(table: str) -> str:
    """Select rows with non-null IDs and a finite rating."""
    return f"SELECT * FROM {table} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"


def _parse_integer(expr: str) -> str:
    trimmed = f"trim({expr}, {WHITESPACE_CHARS})"
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN try_cast({trimmed} AS BIGINT) END"


def _parse_decimal(expr: str) -> str:
    trimmed = f"trim({expr}, {WHITESPACE_CHARS})"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END"""


def _parse_lines(
    table: str, split_expr: str, fields: str, n_fields: int, error_cases: str
) -> str:
    return f"""SELECT line_no, {fields},
        CASE WHEN trim(line, {WHITESPACE_CHARS}) = '' THEN 'blank' WHEN len(f) < {n_fields} THEN 'too_few_fields' {error_cases} END
            AS reason
        FROM (SELECT *, {split_expr} AS f FROM {table})"""


def parse_movie_ratings(table: str) -> str:
    """Parse ``::``-delimited rating lines into typed fields, with a ``reason`` for each malformed line."""
    fields = f"""{_parse_integer("f[1]")} AS user_id, {_parse_integer("f[2]")} AS item_id,
        {_parse_decimal("f[3]")} AS rating, {_parse_integer("f[4]")} AS ts"""
    error_cases = """WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id' WHEN rating IS NULL THEN 'bad_rating'
        WHEN ts IS NULL THEN 'bad_timestamp'"""
    return _parse_lines(table, "string_split(line, '::')", fields, 4, error_cases)


def select_valid_lines(parsed: str) -> str:
    """Select the parsed lines that passed validation."""
    return f"SELECT * EXCLUDE (reason) FROM ({parsed}) WHERE reason IS NULL"


PARSED_SONG_LINES = _parse_lines(
    "song_rating_lines",
    "string_split(line, '|')",
    f"""f[1] AS user_id, f[2] AS item_id, {_parse_decimal("f[3]")} AS rating,
    to_timestamp(CASE WHEN regexp_full_match(f[4], '[0-9]{{1,10}}') THEN try_cast(f[4] AS BIGINT) END) AS rated_at""",
    3,
    "WHEN rating IS NULL THEN 'bad_rating'",
)
PARSED_CATALOG_LINES = _parse_lines(
    "movie_lines",
    f"string_split(trim(line, {WHITESPACE_CHARS}), '::')",
    f"{_parse_integer('f[1]')} AS item_id, f[2] AS title",
    2,
    "WHEN item_id IS NULL THEN 'bad_id'",
)

SONG_LINES = select_valid_lines(PARSED_SONG_LINES)
MOVIE_LINES = select_valid_lines(parse_movie_ratings("movie_rating_lines"))
PERSONAL_LINES = (
    f"{select_valid_lines(parse_movie_ratings('personal_lines'))} AND rating > 0"
)
CATALOG = f"SELECT item_id, arg_max(title, line_no) AS title FROM ({select_valid_lines(PARSED_CATALOG_LINES)}) GROUP BY ALL"

SONGS = select_valid_ratings("song_ratings")
MOVIES = select_valid_ratings("movie_ratings")
PERSONAL = f"{select_valid_ratings('personal_ratings')} AND rating > 0"
HOLDOUT = f"SELECT *, {SPLIT_EXPR} AS split, false AS personal FROM ({MOVIES}) WHERE ts IS NOT NULL"
HOLDOUT_WITH_PERSONAL = (
    f"FROM ({HOLDOUT} UNION ALL SELECT *, 'training', true FROM ({PERSONAL}))"
)
TRAINING = f"FROM ({HOLDOUT}) WHERE split = 'training'"
VALIDATION = f"FROM ({HOLDOUT}) WHERE split = 'validation'"
TEST = f"FROM ({HOLDOUT}) WHERE split = 'test'"


def unpivot_by_kind(table: str) -> str:
    """Unpivot each row into two: one keyed by user and one keyed by item."""
    return f"""FROM (SELECT 'user' AS kind, user_id AS id, item_id AS other_id, * FROM {table}
        UNION ALL SELECT 'item', item_id, user_id, * FROM {table})"""


def select_latest_ratings(table: str) -> str:
    """Select the latest rating for each user-item pair."""
    return f"""SELECT user_id, item_id, rating, rated_at FROM {table}
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


def cap_groups(ratings: str, group_col: str, cap: int = 500) -> str:
    """Deterministically sample at most ``cap`` ratings per ``group_col`` value."""
    return f"""SELECT user_id, item_id, rating FROM ({ratings})
        QUALIFY row_number() OVER (PARTITION BY {group_col} ORDER BY md5('42:' || user_id || ':' || item_id), rating)
            <= {cap}"""


def co_ratings(member_col: str, kept: str = "kept") -> str:
    """Self-join ``kept`` to pair ratings ``x`` and ``y`` of different ``member_col`` IDs per group, in both orders."""
    join_key = "item_id" if member_col == "user_id" else "user_id"
    return f"""SELECT a.{member_col} AS id, b.{member_col} AS neighbor_id, a.rating AS x, b.rating AS y
        FROM {kept} a JOIN {kept} b ON a.{join_key} = b.{join_key} AND a.{member_col} <> b.{member_col}"""


COSINE = "CASE WHEN sum(x * x) * sum(y * y) > 0 THEN sum(x * y) / sqrt(sum(x * x) * sum(y * y)) ELSE 0 END"
PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ELSE 0 END"


def weights(member_col: str, measure: str = COSINE, kept: str = "kept") -> str:
    """Compute the similarity, in millionths, of every ordered pair with a co-rating."""
    return f"""SELECT id, neighbor_id, round(round(({measure}) * 1e6, 8))::BIGINT AS weight, count(*) AS n_common
        FROM ({co_ratings(member_col, kept)}) GROUP BY id, neighbor_id"""


def select_nearest_neighbors(pairs: str, k: int = 50, min_common: int = 1) -> str:
    """Select the ``k`` nearest neighbors of each ID from the weighted ``pairs``."""
    return f"""SELECT *, row_number() OVER (PARTITION BY id ORDER BY weight DESC, neighbor_id) AS rank
        FROM ({pairs}) WHERE n_common >= {min_common} QUALIFY rank <= {k}"""


ITEM_CONTRIBUTIONS = """SELECT r.user_id, n.neighbor_id AS item_id, r.item_id AS source_id, n.weight, r.rating
    FROM kept r JOIN neighbors n ON n.id = r.item_id"""
USER_CONTRIBUTIONS = """SELECT n.id AS user_id, r.item_id, n.weight, r.rating
    FROM neighbors n JOIN ratings r ON r.user_id = n.neighbor_id"""


def rounded_weighted_mean(weight: str) -> str:
    """Build an aggregate for the weighted mean of ``rating``, rounded half up to six decimal places."""
    numer = f"sum({weight} * round(rating * 1e6)::HUGEINT)"
    denom = f"sum({weight})"
    return f"(sign({numer}) * sign({denom}) * ((2 * abs({numer}) + abs({denom})) // (2 * abs({denom})))) / 1e6"


def scores(contributions: str) -> str:
    """Aggregate neighbor contributions into a rounded score per user-item pair."""
    return f"""SELECT user_id, item_id, {rounded_weighted_mean("weight")} AS score
        FROM ({contributions}) GROUP BY user_id, item_id HAVING sum(weight) <> 0"""


def predictions(contributions: str) -> str:
    """Aggregate neighbor contributions into an unrounded prediction per user-item pair."""
    return f"""SELECT user_id, item_id, sum(weight * rating) / sum(weight) AS prediction
        FROM ({contributions}) GROUP BY user_id, item_id HAVING sum(weight) <> 0"""


def best(contributions: str, top_n: int, seen_cte: str | None = None) -> str:
    """Select each user's ``top_n`` items by score, excluding user-item pairs in ``seen_cte`` if given."""
    anti_join = f"ANTI JOIN {seen_cte} USING (user_id, item_id)" if seen_cte else ""
    return f"""SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id DESC) AS rank
        FROM ({scores(contributions)}) {anti_join} QUALIFY rank <= {top_n}"""


def item_model_ctes(
    ratings: str,
    measure: str = COSINE,
    cap: int = 500,
    k: int = 50,
    min_common: int = 1,
) -> dict[str, str]:
    """Build the ``ratings``, ``kept`` and ``neighbors`` CTEs for item-based collaborative filtering."""
    neighbors = select_nearest_neighbors(weights("item_id", measure), k, min_common)
    return {
        "ratings": ratings,
        "kept": cap_groups("FROM ratings", "user_id", cap),
        "neighbors": neighbors,
    }


def user_model_ctes(
    ratings: str,
    measure: str = COSINE,
    cap: int = 500,
    k: int = 50,
    min_common: int = 1,
) -> dict[str, str]:
    """Build the ``ratings``, ``kept`` and ``neighbors`` CTEs for user-based collaborative filtering."""
    neighbors = select_nearest_neighbors(weights("user_id", measure), k, min_common)
    return {
        "ratings": ratings,
        "kept": cap_groups("FROM ratings", "item_id", cap),
        "neighbors": neighbors,
    }

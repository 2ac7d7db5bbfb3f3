"""DuckDB reference queries for the ``matrix`` jobs."""

from corate.plans import shared_sql as sql


def _paged_lists_query(group_col: str, member_col: str, alias: str) -> str:
    return f"""
    SELECT {group_col}, page, n_ratings, list(struct_pack({member_col}, rating) ORDER BY {member_col}, rating) AS {alias}
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY {group_col} ORDER BY {member_col}, rating) + 499) // 500 AS page,
            count(*) OVER (PARTITION BY {group_col}) AS n_ratings
        FROM ({sql.SONGS})
    ) GROUP BY ALL"""


CAP_RATERS_PER_ITEM = sql.cap_groups(sql.SONGS, "item_id")

CAP_ITEMS_PER_USER = sql.cap_groups(sql.SONGS, "user_id")

USER_HISTORIES = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
    list(struct_pack(item_id, rating) ORDER BY item_id, rating) AS history
FROM ({sql.SONGS}) GROUP BY user_id"""

USER_HISTORY_PAGES = _paged_lists_query("user_id", "item_id", "history")

ITEM_RATERS = _paged_lists_query("item_id", "user_id", "raters")

FIRST_PAIR_PER_GROUP = sql.build_query(
    f"""SELECT kind, id AS group_id, other_id AS id_a, rating AS rating_a,
        lead(other_id) OVER members AS id_b, lead(rating) OVER members AS rating_b
    FROM ({sql.unpivot_by_kind("ratings")})
    WINDOW members AS (PARTITION BY kind, id ORDER BY other_id, rating)
    QUALIFY row_number() OVER members = 1 AND id_b IS NOT NULL""",
    ratings=sql.SONGS,
)

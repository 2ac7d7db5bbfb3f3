"""DuckDB reference queries for the jobs in ``filtering``."""

from corate.plans import shared_sql as sql

USER_CF_RECOMMEND = sql.build_query(
    sql.best(sql.USER_CONTRIBUTIONS, 100), **sql.user_model_ctes(sql.SONG_LINES)
)

ITEM_CF_RECOMMEND = sql.build_query(
    sql.best(sql.ITEM_CONTRIBUTIONS, 500), **sql.item_model_ctes(sql.SONG_LINES)
)

HYBRID_CF_RECOMMEND = sql.build_query(
    """SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY user_score + item_score IS NULL, round(score * 2e6) DESC, item_id DESC
    ) AS rank FROM blended QUALIFY rank <= 20""",
    by_users=f"FROM ({USER_CF_RECOMMEND})",
    by_items=f"FROM ({ITEM_CF_RECOMMEND})",
    blended="""SELECT user_id, item_id, u.score AS user_score, i.score AS item_score,
        coalesce((u.score + i.score) / 2, u.score, i.score) AS score
    FROM by_users u FULL JOIN by_items i USING (user_id, item_id)""",
)

_CURRENT_RATINGS = f"""FROM (SELECT user_id, item_id, rating FROM ({sql.SONGS})
    UNION ALL SELECT user_id, item_id, rating FROM ({sql.SONG_LINES}))"""
_SAVED_USER_CF_RECOMMEND = sql.build_query(
    sql.best(sql.USER_CONTRIBUTIONS, 100),
    neighbors=sql.build_query("FROM neighbors", **sql.user_model_ctes(sql.SONGS)),
    ratings=_CURRENT_RATINGS,
)
_SAVED_ITEM_CF_RECOMMEND = sql.build_query(
    sql.best(sql.ITEM_CONTRIBUTIONS, 500),
    neighbors=sql.build_query("FROM neighbors", **sql.item_model_ctes(sql.SONGS)),
    kept=sql.cap_groups(_CURRENT_RATINGS, "user_id"),
)
RECOMMEND_FROM_SAVED_NEIGHBORS = f"""
SELECT 'user' AS method, * FROM ({_SAVED_USER_CF_RECOMMEND}) UNION ALL SELECT 'item', * FROM ({_SAVED_ITEM_CF_RECOMMEND})"""

USER_CF_UNSEEN = sql.build_query(
    sql.best(sql.USER_CONTRIBUTIONS, 10, "ratings"),
    **sql.user_model_ctes(sql.SONGS, min_common=2),
)

ITEM_CF_EXPLAINED = sql.build_query(
    f"""SELECT user_id, item_id, score, rank, source_id AS because_id
    FROM ({sql.best("FROM votes", 10, "ratings")}) JOIN votes USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY weight * round(rating * 1e6) DESC, source_id) = 1
    """,
    **sql.item_model_ctes(sql.SONGS),
    votes=sql.ITEM_CONTRIBUTIONS,
)

ITEM_CF_PEARSON_RECOMMEND = sql.build_query(
    sql.best(sql.ITEM_CONTRIBUTIONS, 10), **sql.item_model_ctes(sql.MOVIES, sql.PEARSON)
)

NEIGHBOR_SCORES = sql.build_query(
    """SELECT id AS user_id, neighbor_id, score,
        row_number() OVER (PARTITION BY id ORDER BY score DESC, neighbor_id DESC) AS rank
    FROM neighbors JOIN means USING (neighbor_id) WHERE weight <> 0""",
    **sql.user_model_ctes(sql.SONGS),
    means=f"""SELECT user_id AS neighbor_id, {sql.rounded_weighted_mean("1")} AS score
    FROM ratings WHERE user_id <> item_id GROUP BY user_id""",
)

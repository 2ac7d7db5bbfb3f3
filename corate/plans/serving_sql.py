"""DuckDB reference queries for the ``serving`` jobs."""

from corate.plans import shared_sql as sql

UNRATED_CANDIDATES = f"""
SELECT user_id, item_id FROM (SELECT DISTINCT user_id FROM ({sql.PERSONAL})), movies
EXCEPT SELECT user_id, item_id FROM ({sql.PERSONAL})"""

RECOMMENDATION_REPORT = sql.build_query(
    r"""SELECT *, printf('%2d: %s', rank, regexp_replace(coalesce(title, ''), '[^\x00-\x7F]', '', 'g')) AS line
    FROM ranked WHERE rank <= 50""",
    means=f"""SELECT item_id, {sql.rounded_weighted_mean("1")} AS prediction
    FROM ({sql.MOVIES}) GROUP BY item_id HAVING count(*) >= 5""",
    ranked=f"""SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS rank,
        item_id, prediction, title
    FROM ({UNRATED_CANDIDATES}) JOIN means USING (item_id) JOIN movies USING (item_id)""",
)

PUBLISH_RANKED_LISTS = sql.build_query(
    """SELECT user_id, coalesce((list(item_id ORDER BY place) FILTER (item_id IS NOT NULL))[:10], []) AS item_ids,
        count(*) FILTER (place <= 10) AS n_scored
    FROM users LEFT JOIN (SELECT user_id, item_id, rank AS place FROM picks UNION ALL FROM fillers) USING (user_id)
    GROUP BY user_id""",
    **sql.item_model_ctes(sql.SONGS),
    picks=sql.best(sql.ITEM_CONTRIBUTIONS, 10, "ratings"),
    users="SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id",
    chart="SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place FROM ratings GROUP BY item_id",
    fillers="""SELECT user_id, item_id, 10 + place FROM users JOIN chart ON place <= n + 20
    ANTI JOIN ratings USING (user_id, item_id) ANTI JOIN picks USING (user_id, item_id)""",
)

RECOMMENDATION_EXPOSURE = sql.build_query(
    """SELECT item_id, n_raters, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first
    FROM raters LEFT JOIN picks USING (item_id) GROUP BY ALL""",
    **sql.item_model_ctes(sql.SONGS),
    picks=sql.best(sql.ITEM_CONTRIBUTIONS, 10),
    raters="SELECT item_id, count(DISTINCT user_id) AS n_raters FROM ratings GROUP BY item_id",
)

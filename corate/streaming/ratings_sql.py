"""DuckDB SQL for the expected results of the ``ratings`` streams after all input is processed."""

from corate.plans import shared_sql as sql

SPLIT_RATING_LINES = f"SELECT *, {sql.SPLIT_EXPR} AS split FROM ({sql.MOVIE_LINES})"

LATEST_RATINGS = sql.select_latest_ratings(f"({sql.SONGS})")

ITEM_STATS = f"""
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ({sql.SONGS})) GROUP BY item_id"""

WEEKLY_TOP_ITEMS = f"""
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_users DESC, item_id) AS rank FROM (
    SELECT date_trunc('week', make_timestamp(epoch_us(rated_at)))::DATE AS week_start, item_id,
        count(DISTINCT user_id) AS n_users
    FROM ({sql.SONGS}) WHERE rating > 0 AND rated_at IS NOT NULL GROUP BY ALL
) QUALIFY rank <= 20"""

"""DuckDB reference queries for the ``profiling`` jobs that compute exact results."""

from corate.plans import shared_sql as sql


def _stats_query(table: str) -> str:
    def count_pairable(key: str) -> str:
        return f"(SELECT count(*) FROM (SELECT 1 FROM ({sql.select_valid_ratings(table)}) GROUP BY {key} HAVING count(*) > 1))"

    return f"""
    SELECT '{table}' AS source, (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n_ratings,
        count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        {count_pairable("user_id")} AS n_pairable_users, {count_pairable("item_id")} AS n_pairable_items
    FROM ({sql.select_valid_ratings(table)})"""


DATASET_STATS = (
    f"{_stats_query('song_ratings')} UNION ALL {_stats_query('movie_ratings')}"
)

RATING_QUALITY_AUDIT = """
SELECT *, (SELECT count(*) FROM movie_ratings) AS n_total FROM (
    SELECT 'null_id' AS check_name, count(*) AS n_rows FROM movie_ratings WHERE user_id IS NULL OR item_id IS NULL
    UNION ALL SELECT 'null_ts', count(*) FROM movie_ratings WHERE ts IS NULL
    UNION ALL SELECT 'no_rating', count(*) FROM movie_ratings WHERE rating IS NULL OR NOT isfinite(rating)
    UNION ALL SELECT 'out_of_range', count(*) FROM movie_ratings WHERE isfinite(rating) AND rating NOT BETWEEN 0 AND 5
    UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings))
        FROM movie_ratings
    UNION ALL SELECT 'repeated_key', count(*) - count(DISTINCT (user_id, item_id))
        FROM movie_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    UNION ALL SELECT 'unknown_item', count(*) FROM movie_ratings ANTI JOIN movies USING (item_id)
        WHERE item_id IS NOT NULL
    UNION ALL SELECT 'untitled_item', count(*) FROM movie_ratings JOIN movies USING (item_id) WHERE title IS NULL
)"""

PAIR_VOLUME_BY_CAP = sql.build_query(
    """SELECT kind, cap::BIGINT AS cap, count(n) AS n_groups, count(n) FILTER (n > cap) AS n_capped,
        coalesce(sum(k), 0)::BIGINT AS n_kept, coalesce(sum(k * (k - 1) // 2), 0)::BIGINT AS n_pairs,
        coalesce(sum(n * (n - 1) // 2), 0)::DECIMAL(38, 0) AS n_pairs_uncapped
    FROM (SELECT *, CASE WHEN n > cap THEN cap ELSE n END AS k FROM grid LEFT JOIN sizes USING (kind))
    GROUP BY ALL""",
    ratings=sql.SONGS,
    sizes=f"SELECT kind, count(*) AS n FROM ({sql.unpivot_by_kind('ratings')}) GROUP BY kind, id",
    grid="SELECT kind, unnest([20, 100, 500, 2000]) AS cap FROM (VALUES ('user'), ('item')) kinds(kind)",
)

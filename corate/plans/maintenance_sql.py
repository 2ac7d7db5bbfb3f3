"""DuckDB reference queries for the ``maintenance`` jobs. Each is a full recomputation, with no table store."""

from corate.plans import shared_sql as sql

RATINGS_UPSERT = sql.build_query(
    """SELECT user_id, item_id, rating, rated_at,
        CASE WHEN stored THEN 'kept' WHEN count(*) OVER (PARTITION BY user_id, item_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS action
    FROM (SELECT *, true AS stored FROM store UNION ALL SELECT *, false FROM batch)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC, stored DESC
    ) = 1""",
    store=sql.select_latest_ratings(f"({sql.SONGS})"),
    batch=sql.select_latest_ratings(f"({sql.SONG_LINES})"),
)

CATALOG_UPSERT = f"""
SELECT item_id, coalesce(batch.title, movies.title) AS title,
    CASE WHEN movies.item_id IS NULL THEN 'inserted' WHEN batch.title IS NULL OR batch.title = movies.title THEN 'kept'
        ELSE 'updated' END AS action
FROM movies FULL JOIN ({sql.CATALOG}) batch USING (item_id)"""

ID_INDEX = f"""
SELECT kind, id, (row_number() OVER (PARTITION BY kind ORDER BY min(received_at), id) - 1)::INTEGER AS idx,
    min(received_at) AS first_seen
FROM ({sql.unpivot_by_kind("song_ratings")}) WHERE id IS NOT NULL GROUP BY kind, id"""

ITEM_PAIR_MOMENTS = sql.build_query(
    f"""SELECT id AS item_a, neighbor_id AS item_b, count(*) AS n_common, sum(x) AS sum_x, sum(y) AS sum_y,
        sum(x * x) AS sum_xx, sum(y * y) AS sum_yy, sum(x * y) AS sum_xy
    FROM ({sql.co_ratings("item_id")}) WHERE id < neighbor_id GROUP BY ALL""",
    kept=sql.cap_groups(sql.SONGS, "user_id"),
)

ITEM_NEIGHBOR_CHANGES = sql.build_query(
    """SELECT id AS item_id, neighbor_id,
        CASE WHEN a.weight IS NULL THEN 'added' WHEN b.weight IS NULL THEN 'removed' ELSE 'changed' END AS change,
        a.weight / 1e6 AS old_sim, b.weight / 1e6 AS new_sim
    FROM old_lists a FULL JOIN new_lists b USING (id, neighbor_id) WHERE a.weight IS DISTINCT FROM b.weight""",
    kept_before=sql.cap_groups(
        f"{sql.SONGS} AND received_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'", "user_id"
    ),
    old_lists=sql.select_nearest_neighbors(sql.weights("item_id", kept="kept_before")),
    kept=sql.cap_groups(sql.SONGS, "user_id"),
    new_lists=sql.select_nearest_neighbors(sql.weights("item_id")),
)

"""DuckDB reference queries for the ``neighbors`` jobs."""

from corate.plans import shared_sql as sql


def _pair_similarity_query(kind: str, measure: str = sql.COSINE) -> str:
    return f"""SELECT id AS {kind}_a, neighbor_id AS {kind}_b, weight / 1e6 AS sim, n_common
    FROM ({sql.weights(f"{kind}_id", measure)}) WHERE id < neighbor_id"""


USER_COSINE = sql.build_query(
    _pair_similarity_query("user"), kept=sql.cap_groups(sql.SONGS, "item_id")
)

ITEM_COSINE = sql.build_query(
    _pair_similarity_query("item"), kept=sql.cap_groups(sql.SONGS, "user_id")
)

ITEM_PEARSON = sql.build_query(
    _pair_similarity_query("item", sql.PEARSON),
    kept=sql.cap_groups(sql.MOVIES, "user_id"),
)

USER_NEIGHBORS = sql.build_query(
    "SELECT id AS user_id, neighbor_id, weight / 1e6 AS sim, n_common, rank FROM neighbors",
    **sql.user_model_ctes(sql.SONGS),
)

ITEM_NEIGHBORS = sql.build_query(
    "SELECT id AS item_id, neighbor_id, weight / 1e6 AS sim, n_common, rank FROM neighbors",
    **sql.item_model_ctes(sql.SONGS),
)

_CAPS = (20, 100, 500)

NEIGHBOR_OVERLAP_BY_CAP = sql.build_query(
    " UNION ALL ".join(
        f"""SELECT {cap}::BIGINT AS cap, count(*) AS n_entries, count(b.weight) AS n_shared,
            count(b.weight) / (SELECT nullif(count(*), 0) FROM lists_500) AS recall,
            avg(abs(a.weight - b.weight)) / 1e6 AS mean_sim_error
        FROM lists_{cap} a LEFT JOIN lists_500 b USING (id, neighbor_id)"""
        for cap in _CAPS
    ),
    **{f"kept_{cap}": sql.cap_groups(sql.SONGS, "user_id", cap) for cap in _CAPS},
    **{
        f"lists_{cap}": sql.select_nearest_neighbors(
            sql.weights("item_id", kept=f"kept_{cap}")
        )
        for cap in _CAPS
    },
)

SIMILAR_TITLES = sql.build_query(
    """SELECT a.item_id, a.title, neighbor_id, b.title AS neighbor_title, weight / 1e6 AS sim, n_common, rank
    FROM neighbors JOIN movies a ON a.item_id = id JOIN movies b ON b.item_id = neighbor_id""",
    kept=f"FROM ({sql.cap_groups(sql.MOVIES, 'user_id')}) SEMI JOIN movies USING (item_id)",
    neighbors=sql.select_nearest_neighbors(sql.weights("item_id"), k=10, min_common=5),
)

STRONG_ITEM_COSINE = sql.build_query(
    """SELECT a.item_id AS item_a, b.item_id AS item_b, least(sum(a.x * b.x), 1) AS sim
    FROM units a JOIN units b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY ALL HAVING sim >= 0.6 - 1e-9""",
    means=f"SELECT user_id, item_id, avg(rating) AS x FROM ({sql.SONGS}) WHERE rating > 0 GROUP BY ALL",
    units="SELECT user_id, item_id, x / sqrt(sum(x * x) OVER (PARTITION BY item_id)) AS x FROM means",
)

OVERLAPPING_USERS = sql.build_query(
    """SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b ON a.item_id = b.item_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.5""",
    links=f"SELECT DISTINCT user_id, item_id FROM ({sql.SONGS})",
    members="SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM links QUALIFY size >= 5",
)

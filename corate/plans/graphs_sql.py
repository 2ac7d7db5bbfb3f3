"""DuckDB reference queries for the jobs in ``graphs``."""

from corate.plans import shared_sql as sql

_SONG_EDGES = f"SELECT DISTINCT user_id, item_id FROM ({sql.SONGS})"


def _unroll_iterations(query_template: str, n_iterations: int) -> dict[str, str]:
    """Build one CTE per iteration, starting at ``state_1``, with ``{previous}`` replaced by the preceding CTE's name."""
    return {
        f"state_{n}": query_template.format(previous=f"state_{n - 1}")
        for n in range(1, n_iterations + 1)
    }


RATING_GRAPH_COMPONENTS = sql.build_query(
    f"""SELECT *, count(*) OVER (PARTITION BY component_id) AS n_nodes
    FROM (SELECT DISTINCT kind, id, label AS component_id FROM ({sql.unpivot_by_kind("settled")}))""",
    flood=f"""SELECT 0 AS step, user_id, item_id, item_id AS label FROM ({_SONG_EDGES})
    UNION ALL SELECT step + 1, user_id, item_id, lowest FROM (
        SELECT *, min(by_user) OVER (PARTITION BY item_id) AS lowest
        FROM (SELECT *, min(label) OVER (PARTITION BY user_id) AS by_user FROM flood)
    ) QUALIFY bool_or(lowest <> label) OVER ()""",
    settled="FROM flood QUALIFY step = max(step) OVER ()",
)

_IS_DENSE = "least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY item_id)) >= 5"

RATING_MATRIX_CORE = sql.build_query(
    f"""SELECT * FROM (SELECT kind, id, count(*) AS degree FROM ({sql.unpivot_by_kind("core")}) GROUP BY ALL)
    JOIN (SELECT kind, id, count(*) AS full_degree FROM ({sql.unpivot_by_kind("links")}) GROUP BY ALL) USING (kind, id)""",
    links=_SONG_EDGES,
    peel=f"""SELECT 0 AS step, * FROM links
    UNION ALL SELECT step + 1, user_id, item_id FROM (SELECT *, {_IS_DENSE} AS dense FROM peel)
    QUALIFY dense AND NOT bool_and(dense) OVER ()""",
    core=f"FROM (FROM peel QUALIFY step = max(step) OVER ()) QUALIFY {_IS_DENSE}",
)

ITEM_GRAPH_PAGERANK = sql.build_query(
    "SELECT id AS item_id, score FROM state_20",
    **sql.item_model_ctes(sql.SONGS),
    arcs="SELECT id, neighbor_id, weight / sum(weight) OVER (PARTITION BY id) AS share FROM neighbors WHERE weight > 0",
    nodes="""SELECT *, count(*) OVER () AS n, id NOT IN (SELECT id FROM arcs) AS dead_end
    FROM (SELECT DISTINCT item_id AS id FROM kept)""",
    moves="FROM (FROM arcs UNION ALL SELECT id, NULL, 1 FROM nodes WHERE dead_end)",
    state_0="SELECT id, 1 / n AS score FROM nodes",
    **_unroll_iterations(
        """SELECT id, 0.15 / n + 0.85 * (coalesce(mass, 0) + coalesce(sum(mass) FILTER (id IS NULL) OVER (), 0) / n)
            AS score
        FROM nodes FULL JOIN (
            SELECT neighbor_id AS id, sum(score * share) AS mass FROM {previous} JOIN moves USING (id)
            GROUP BY neighbor_id
        ) USING (id) QUALIFY id IS NOT NULL""",
        20,
    ),
)

ITEM_COMMUNITIES = sql.build_query(
    "SELECT id AS item_id, label AS community_id, count(*) OVER (PARTITION BY label) AS n_items FROM state_10",
    members=f"""SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM (SELECT DISTINCT user_id, item_id FROM ({sql.cap_groups(sql.SONGS, "user_id")}))""",
    voters="""SELECT a.item_id AS id, b.item_id AS voter FROM members a JOIN members b USING (user_id)
    GROUP BY a.item_id, b.item_id, a.size, b.size
    HAVING a.item_id = b.item_id OR (count(*) >= 2 AND 10 * count(*) >= a.size + b.size - count(*))""",
    state_0="SELECT DISTINCT item_id AS id, item_id AS label FROM members",
    **_unroll_iterations(
        """SELECT v.id, label FROM voters v JOIN {previous} p ON p.id = v.voter GROUP BY v.id, label
        QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY count(*) DESC, label) = 1""",
        10,
    ),
)

PERSONAL_RANDOM_WALK = sql.build_query(
    """SELECT walker AS user_id, item_id, mass AS score
    FROM state_10 ANTI JOIN state_0 USING (walker, item_id) WHERE mass > 0""",
    links=f"""SELECT *, count(*) OVER (PARTITION BY item_id) AS n_users, count(*) OVER (PARTITION BY user_id) AS n_items
    FROM (SELECT DISTINCT user_id, item_id FROM ({sql.MOVIE_LINES}) WHERE rating > 0)""",
    state_0=f"""SELECT *, 1 / count(*) OVER (PARTITION BY walker) AS mass
    FROM (SELECT DISTINCT user_id AS walker, item_id FROM ({sql.PERSONAL_LINES}) SEMI JOIN links USING (item_id))""",
    **_unroll_iterations(
        """SELECT walker, item_id, sum(mass) AS mass FROM (
            SELECT walker, item_id, 0.85 * mass / n_items AS mass FROM links JOIN (
                SELECT walker, user_id, sum(mass / n_users) AS mass FROM {previous} JOIN links USING (item_id)
                GROUP BY ALL
            ) USING (user_id)
            UNION ALL SELECT walker, item_id, 0.15 * mass FROM state_0
        ) GROUP BY ALL""",
        10,
    ),
)

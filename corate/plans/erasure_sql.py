"""DuckDB reference query for ``erase_users``: both neighbor tables, rebuilt without the erased users' ratings."""

from corate.plans import shared_sql as sql

_REMAINING_RATINGS = f"FROM ({sql.MOVIES}) ANTI JOIN personal_ratings USING (user_id)"
_NEIGHBOR_ENTRIES = (
    "SELECT id, neighbor_id, weight / 1e6 AS sim, n_common, rank FROM neighbors"
)

NEIGHBORS_AFTER_ERASURE = f"""
SELECT 'user' AS kind, * FROM ({sql.build_query(_NEIGHBOR_ENTRIES, **sql.user_model_ctes(_REMAINING_RATINGS))})
UNION ALL SELECT 'item', * FROM ({sql.build_query(_NEIGHBOR_ENTRIES, **sql.item_model_ctes(_REMAINING_RATINGS))})"""

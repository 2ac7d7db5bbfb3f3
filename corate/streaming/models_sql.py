"""DuckDB reference queries for the results of the streaming jobs in ``models`` after all input is processed."""

from corate.plans import shared_sql as sql
from corate.plans.neighbors_sql import ITEM_COSINE, ITEM_NEIGHBORS

SUPPORTED_ITEM_COSINE = f"SELECT * FROM ({ITEM_COSINE}) WHERE n_common >= 2"

ITEM_NEIGHBOR_ENTRIES = f"SELECT item_id, neighbor_id, sim FROM ({ITEM_NEIGHBORS})"

PERSONAL_TOP_ITEMS = sql.build_query(
    sql.best("FROM votes", 10, "personal"),
    **sql.item_model_ctes(sql.MOVIES),
    personal=sql.PERSONAL,
    votes="SELECT user_id, neighbor_id AS item_id, weight, rating FROM personal p JOIN neighbors ON id = p.item_id",
)

WEEKLY_PREDICTION_ERROR = f"""
SELECT floor(ts / 604800)::BIGINT AS week, {sql.ERROR_METRICS}
FROM ({sql.HOLDOUT})
LEFT JOIN (SELECT item_id, avg(rating) AS prediction FROM ({sql.TRAINING}) GROUP BY item_id) USING (item_id)
WHERE split <> 'training' GROUP BY week"""

"""DuckDB reference queries for the jobs in ``holdout``."""

from corate.plans import shared_sql as sql

HOLDOUT_SPLIT = f"SELECT user_id, item_id, rating, split, personal FROM ({sql.HOLDOUT_WITH_PERSONAL})"

SPLIT_COUNTS = sql.build_query(
    """SELECT split, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        count(*) FILTER (NOT known_user) AS n_cold_user, count(*) FILTER (NOT known_item) AS n_cold_item,
        count(*) FILTER (known_user AND known_item) AS n_scorable
    FROM (VALUES ('training'), ('validation'), ('test')) splits(split) LEFT JOIN marked USING (split) GROUP BY split""",
    marked=f"""SELECT *, bool_or(split = 'training') OVER (PARTITION BY user_id) AS known_user,
        bool_or(split = 'training') OVER (PARTITION BY item_id) AS known_item
    FROM ({sql.HOLDOUT_WITH_PERSONAL})""",
)

BASELINE_RMSE = sql.build_query(
    """SELECT *, 100 - 100 * rmse / (SELECT nullif(rmse, 0) FROM errors WHERE predictor = 'global_mean')
        AS improvement_pct FROM errors""",
    known=f"FROM ({sql.HOLDOUT_WITH_PERSONAL}) WHERE split <> 'test'",
    predicted=f"""SELECT rating, unnest(['global_mean', 'user_mean', 'item_mean']) AS predictor,
        unnest([(SELECT avg(rating) FROM known), user_mean, item_mean]) AS prediction
    FROM ({sql.TEST})
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM known GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(rating) AS item_mean FROM known GROUP BY ALL) USING (item_id)""",
    errors=f"""SELECT predictor, {sql.ERROR_METRICS}
    FROM (VALUES ('global_mean'), ('user_mean'), ('item_mean')) predictors(predictor)
    LEFT JOIN predicted USING (predictor) GROUP BY predictor""",
)


def _bias_iteration_ctes(n_iterations: int) -> dict[str, str]:
    ctes = {"user_0": "SELECT DISTINCT user_id, 0 AS bias FROM training"}
    for iteration in range(1, n_iterations + 1):
        for kind, other_kind, other_iteration in (
            ("item", "user", iteration - 1),
            ("user", "item", iteration),
        ):
            ctes[
                f"{kind}_{iteration}"
            ] = f"""SELECT {kind}_id, sum(rating - (FROM mean) - bias) / (count(*) + 10) AS bias
            FROM training JOIN {other_kind}_{other_iteration} USING ({other_kind}_id) GROUP BY {kind}_id"""
    return ctes


BIAS_BASELINE = sql.build_query(
    f"""SELECT DISTINCT user_id, item_id, (FROM mean) + coalesce(u.bias, 0) + coalesce(i.bias, 0) AS prediction
    FROM ({sql.TEST}) LEFT JOIN user_10 u USING (user_id) LEFT JOIN item_10 i USING (item_id)
    WHERE (FROM mean) IS NOT NULL""",
    training=sql.TRAINING,
    mean="SELECT avg(rating) FROM training",
    **_bias_iteration_ctes(10),
)

ITEM_CF_HOLDOUT_PREDICTIONS = sql.build_query(
    f"""SELECT user_id, item_id, ts, rating, prediction
    FROM ({sql.TEST}) JOIN ({sql.predictions(sql.ITEM_CONTRIBUTIONS)}) USING (user_id, item_id)""",
    **sql.item_model_ctes(sql.TRAINING),
)

USER_CF_HOLDOUT_RMSE = sql.build_query(
    f"""SELECT {sql.ERROR_METRICS}
    FROM ({sql.TEST}) LEFT JOIN ({sql.predictions(sql.USER_CONTRIBUTIONS)}) USING (user_id, item_id)""",
    **sql.user_model_ctes(sql.TRAINING),
)


def _validation_error_query(k: int, min_common: int) -> str:
    contributions = f"WITH neighbors AS ({sql.select_nearest_neighbors('FROM pairs', k, min_common)}) {sql.ITEM_CONTRIBUTIONS}"
    return f"""SELECT {k}::BIGINT AS k, {min_common}::BIGINT AS min_common, count(prediction) AS n_scored,
        sqrt(avg((coalesce(prediction, (FROM mean)) - rating) ^ 2)) AS rmse
    FROM ({sql.VALIDATION}) LEFT JOIN ({sql.predictions(contributions)}) USING (user_id, item_id)"""


ITEM_CF_TUNING = sql.build_query(
    "SELECT *, row_number() OVER (ORDER BY round(rmse, 12), k, min_common) = 1 AS best FROM errors",
    kept=sql.cap_groups(sql.TRAINING, "user_id"),
    pairs=sql.weights("item_id"),
    mean=f"SELECT avg(rating) FROM ({sql.TRAINING})",
    errors=f"FROM ({' UNION ALL '.join(_validation_error_query(k, min_common) for k in (10, 20, 50) for min_common in (1, 3, 5))})",
)


def _top_10_metrics_query(model: dict[str, str], contributions: str) -> str:
    return sql.build_query(
        """SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits,
            count(rank) / 10 AS precision_at_10, count(rank) / count(*) AS recall_at_10
        FROM relevant LEFT JOIN picks USING (user_id, item_id) GROUP BY user_id""",
        **model,
        picks=sql.best(contributions, 10, "ratings"),
        relevant=f"SELECT DISTINCT user_id, item_id FROM ({sql.TEST}) WHERE rating >= 4",
    )


ITEM_CF_RANKING_METRICS = _top_10_metrics_query(
    sql.item_model_ctes(sql.TRAINING), sql.ITEM_CONTRIBUTIONS
)

USER_CF_RANKING_METRICS = _top_10_metrics_query(
    sql.user_model_ctes(sql.TRAINING), sql.USER_CONTRIBUTIONS
)

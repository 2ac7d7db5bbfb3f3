"""A factor model: one vector per user and per item, whose dot product predicts a rating."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.cluster import run_concurrently
from corate.functions.arrays import dot
from corate.operators.skew import skew_join
from corate.sources.store import Commit, TableStore

SOLVERS = ("blocks", "sums")


@dataclass(frozen=True)
class AlsSettings:
    """Settings for alternating least squares (ALS).

    Attributes:
        factors: Number of latent factors per vector.
        reg: Regularization strength. A vector's penalty is ``reg`` times its rating count times its squared L2 norm.
        iterations: Number of iterations. Each solves the item vectors and then the user vectors.
        alpha: If set, feedback is implicit: a rated pair has preference 1 and confidence
            1 + alpha * (sum of its ratings), and every other pair has preference 0 and confidence 1.
        seed: Random seed for the initial vectors.
        solver: ``"blocks"`` uses Spark ML, which holds all ratings of an id in one task. ``"sums"`` uses joins and
            aggregations, which distribute them across tasks. The two initialize differently, so their models differ.
        blocks: Number of user blocks, and maximum number of item blocks, for Spark ML's solver. Initialization is
            per block, so this value is saved with the model. If unset, it is derived from the number of ratings.
    """

    factors: int = 8
    reg: float = 0.1
    iterations: int = 10
    alpha: float | None = None
    seed: int = 42
    solver: str = "blocks"
    blocks: int | None = None

    def __post_init__(self):
        if self.solver not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}, not {self.solver!r}.")
        if (
            self.factors < 1
            or self.iterations < 1
            or self.reg <= 0
            or (self.blocks is not None and self.blocks < 1)
        ):
            raise ValueError("factors, iterations, reg and blocks must be positive.")


@dataclass(frozen=True)
class FactorModel:
    """Stored or checkpointed user and item factors, each with the original id, ``n_ratings`` and ``features``."""

    settings: AlsSettings
    users: DataFrame
    items: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column to ``df``, which is null if the user or item is unknown."""
        # Join users first: they exceed the broadcast limit sooner, and this keeps item vectors out of that shuffle.
        joined = skew_join(
            df,
            self.users.select("user_id", F.col("features").alias("_user")),
            ["user_id"],
            "left",
        )
        joined = skew_join(
            joined,
            self.items.select("item_id", F.col("features").alias("_item")),
            ["item_id"],
            "left",
        )
        prediction = dot(F.col("_user"), F.col("_item"), self.settings.factors)
        return joined.select(*df.columns, prediction.alias("prediction"))

    def vectors(self) -> DataFrame:
        """Return the union of user and item factors as ``kind``, ``id``, ``n_ratings`` and ``features``."""
        users = self.users.select(
            F.lit("user").alias("kind"),
            F.col("user_id").alias("id"),
            "n_ratings",
            "features",
        )
        return users.union(
            self.items.select(F.lit("item"), "item_id", "n_ratings", "features")
        )

    def save(self, store: TableStore) -> "FactorModel":
        """Save this as the store's current model and return the reloaded model."""
        with store.commit() as commit:
            self.write(commit)
        return self.load(store)

    def write(self, commit: Commit) -> None:
        """Write the factor tables and settings as part of ``commit``."""
        run_concurrently(
            commit.store.spark,
            lambda: commit.replace("user_factors", self.users),
            lambda: commit.replace("item_factors", self.items),
        )
        commit.record(als=asdict(self.settings))

    @classmethod
    def load(cls, store: TableStore) -> "FactorModel":
        """Load the store's current model."""
        users = store.read("user_factors")
        items = store.read("item_factors")
        return cls(AlsSettings(**store.properties()["als"]), users, items)

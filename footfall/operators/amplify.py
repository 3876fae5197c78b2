"""Scale up a log for load testing by replicating it with new user ids."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.enrich import filter_identified
from footfall.plans.lineage import materialize
from footfall.plans.sizing import broadcast_if_small

_COPY_KEYS = ["copy_no", "source_user_id"]


@dataclass(frozen=True, eq=False)
class UserCopier:
    """Replicates rows with user ids offset by ``span`` per copy, or hashed if ``retries`` is set."""

    copies: int
    span: int
    retries: DataFrame | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        replicated_df = _replicate_rows(rows, self.copies)
        if self.retries is None:
            return replicated_df.withColumn(
                "user_id", F.col("source_user_id") + self._shift()
            )
        return _with_hashed_ids(replicated_df, self.retries).drop("attempt")

    def count_views(self, replicated_df: DataFrame, users: DataFrame) -> DataFrame:
        """Return each source user's id in each copy, with its row count in ``replicated_df`` as ``views``.

        Offset ids are reversible, so the log's distinct ``users`` are only read when the ids are hashed.
        """
        if self.retries is None:
            counts = (
                replicated_df.groupBy("copy_no", "user_id")
                .agg(F.count("*").alias("views"))
                .withColumn("source_user_id", F.col("user_id") - self._shift())
            )
        else:
            counts = (
                self(users)
                .unionByName(
                    replicated_df.withColumn("is_view", F.lit(True)),
                    allowMissingColumns=True,
                )
                .groupBy("copy_no", "user_id")
                .agg(
                    F.max("source_user_id").alias("source_user_id"),
                    F.count("is_view").alias("views"),
                )
            )
        return counts.select(*_COPY_KEYS, "user_id", "views")

    def _shift(self) -> Column:
        return F.col("copy_no").cast("bigint") * self.span


def build_user_copier(views: DataFrame, num_copies: int) -> UserCopier:
    """Build a transformation that replicates rows for the log's users, with new ids after the first copy.

    It adds ``copy_no`` (zero-based) and ``source_user_id``. The ids are deterministic and unique within and
    across copies. Null user ids stay null.

    Each copy is offset into its own id range if all ranges fit in 64 bits. Otherwise, for example when the
    source ids are already hashes, new ids are generated by hashing.
    """
    if num_copies < 1:
        raise ValueError("copies must be positive")
    min_id, max_id = views.agg(
        F.zeroifnull(F.min("user_id")), F.zeroifnull(F.max("user_id"))
    ).first()
    span = max_id - min_id + 1

    if max(max_id, 0) + span * num_copies < 2**63:
        return UserCopier(num_copies, span)

    retries = _resolve_collisions(
        _replicate_rows(
            filter_identified(views).select("user_id").distinct(), num_copies
        )
    )
    return UserCopier(num_copies, span, retries)


def _replicate_rows(rows: DataFrame, num_copies: int) -> DataFrame:
    copy_no = F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    return rows.withColumnRenamed("user_id", "source_user_id").withColumn(
        "copy_no", copy_no
    )


def _with_hashed_ids(replicated_df: DataFrame, retries: DataFrame) -> DataFrame:
    source_id = F.col("source_user_id")
    hashed_id = F.xxhash64(source_id, "copy_no", F.zeroifnull("attempt"))
    user_id = F.when((F.col("copy_no") == 0) | source_id.isNull(), source_id).otherwise(
        hashed_id
    )
    return replicated_df.join(
        broadcast_if_small(retries), _COPY_KEYS, "left"
    ).withColumn("user_id", user_id)


def _resolve_collisions(users: DataFrame) -> DataFrame:
    """Return the few replicated users whose first hash collides, with the ``attempt`` giving a unique id."""
    retries = users.select(*_COPY_KEYS, F.lit(0).alias("attempt")).limit(0)
    collision_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(*_COPY_KEYS)
    )
    for attempt in count(1):
        collisions = (
            _with_hashed_ids(users, retries)
            .withColumn("claim", collision_rank)
            .filter(F.col("claim") > 1)
        )
        collisions = materialize(
            collisions.select(*_COPY_KEYS, F.lit(attempt).alias("attempt")),
            "id-collisions",
        )
        if collisions.isEmpty():
            return retries
        retries = retries.join(collisions, _COPY_KEYS, "left_anti").unionByName(
            collisions
        )

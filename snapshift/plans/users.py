"""User upgrade: user types, base-group memberships and group copies.

Group memberships live on the user row as a list of group ids, so these jobs
are per-row projections and explodes with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.functions import null_as_false
from snapshift.operators import columns, rows
from snapshift.sources import read_table

INTERNAL_GROUP = 1
PORTAL_GROUP = 3
PUBLIC_GROUP = 4
# groups a user may belong to and still count as portal-only
PORTAL_ONLY_GROUPS = [PORTAL_GROUP, PUBLIC_GROUP]
MEMBERSHIP_SOURCE_GROUP = 5
MEMBERSHIP_TARGET_GROUP = 6


def _users(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return read_table(spark, snapshot_dir, "users")


def recode_user_type(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Portal flag to the new user-type code and its inverse flag."""
    u = columns.recode_flag(_users(spark, snapshot_dir), "external", "user_type", "portal", "internal")
    return u.select("id", "user_type", (~null_as_false("external")).alias("internal"))


RECODE_USER_TYPE_SQL = """
SELECT id, CASE WHEN external THEN 'portal' ELSE 'internal' END AS user_type,
       NOT coalesce(external, false) AS internal
FROM users
"""


def ensure_base_group(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Membership pairs with each user's implied base group added when missing."""
    u = _users(spark, snapshot_dir)
    implied = F.when(F.col("external") == F.lit(True), F.lit(PORTAL_GROUP)).when(
        F.col("external") == F.lit(False), F.lit(INTERNAL_GROUP)
    ).cast("bigint")
    groups = F.array_distinct(F.concat(F.coalesce(F.col("group_ids"), F.array().cast("array<bigint>")), F.array_compact(F.array(implied))))
    return u.select(F.col("id").alias("user_id"), F.explode(groups).alias("group_id")).filter(F.col("group_id").isNotNull())


ENSURE_BASE_GROUP_SQL = """
SELECT DISTINCT user_id, group_id FROM (
  SELECT u.id AS user_id, g.group_id FROM users u, unnest(u.group_ids) AS g(group_id)
  UNION ALL
  SELECT id, CASE WHEN external THEN 3 ELSE 1 END FROM users WHERE external IS NOT NULL
) WHERE group_id IS NOT NULL
"""


def users_only_in_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Users in at least one group and in no group outside the portal set."""
    g = F.col("group_ids")
    only = (F.size(g) > 0) & F.forall(g, lambda x: x.isin(PORTAL_ONLY_GROUPS))
    return _users(spark, snapshot_dir).filter(F.coalesce(only, F.lit(False))).select("id")


USERS_ONLY_IN_GROUPS_SQL = """
SELECT id FROM users
WHERE len(group_ids) > 0 AND len(list_filter(group_ids, lambda g: g NOT IN (3, 4))) = 0
"""


def grant_group_membership(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Users added to the target group because they are in the source group."""
    added, _updated = grant_group_membership_tables(spark, snapshot_dir)
    return added


def grant_group_membership_tables(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """Added user ids and the users with their updated group lists."""
    exclude = null_as_false("external") | ~F.coalesce(F.col("template") == F.lit(False), F.lit(False))
    return rows.grant_membership(_users(spark, snapshot_dir), MEMBERSHIP_SOURCE_GROUP, MEMBERSHIP_TARGET_GROUP, exclude)


GRANT_GROUP_MEMBERSHIP_SQL = """
SELECT id AS user_id FROM users
WHERE list_contains(group_ids, 5) AND NOT list_contains(group_ids, 6)
  AND external IS NOT TRUE AND template = false
"""

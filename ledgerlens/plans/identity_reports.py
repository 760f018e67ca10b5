"""Identity resolution over the sign-up feed: exact email clusters and fuzzy matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.fuzzy import email_parts, skeleton, with_deletion_variants
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.groups import broadcast_if_small
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import USERS, read_table, table_path

SHARED_KEYS_BROADCAST = 1_000_000


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "users"), schema=USERS)


def _star_links(keyed: DataFrame) -> DataFrame:
    """Link every id to the smallest id sharing its key (no pairs of a group).

    Keys that only one id has, most of them, are left out before the join. The
    shared keys are a table of their own, so that a key with very many ids is
    broadcast or split over tasks.
    """
    shared = (keyed.groupBy("key").agg(F.min("user_id").alias("other"), F.max("user_id").alias("__last"))
              .where(F.col("other") != F.col("__last")).drop("__last"))
    return (keyed.join(broadcast_if_small(shared, SHARED_KEYS_BROADCAST), "key")
            .select(F.col("user_id").alias("node"), "other").distinct())


def _clusters(ids: DataFrame, links: DataFrame) -> DataFrame:
    nodes = ids.select(F.col("user_id").alias("node"), F.lit(None).cast("long").alias("other"))
    comp = connected_components(nodes.unionByName(links))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"))


def identity_clusters(users: DataFrame) -> DataFrame:
    ids = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    keyed = (users.where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
             .select("user_id", F.lower(F.trim("email")).alias("key")).distinct())
    return _clusters(ids, _star_links(keyed))


def user_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per user id: its cluster (smallest id linked through shared emails) and size."""
    return identity_clusters(read_users(spark, folder))


EMAIL_CLUSTERS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
e AS (SELECT DISTINCT user_id, lower(trim(email, ' ')) AS k FROM users
      WHERE user_id IS NOT NULL AND email IS NOT NULL),
edge AS (SELECT a.user_id AS u, b.user_id AS v FROM e a JOIN e b ON a.k = b.k
         UNION SELECT user_id, user_id FROM ids),
reach(u, v) AS (SELECT u, v FROM edge UNION SELECT r.u, edge.v FROM reach r JOIN edge ON edge.u = r.v)
SELECT u AS user_id, min(v) AS cluster_id, CAST(count(DISTINCT v) AS BIGINT) AS cluster_size
FROM reach GROUP BY u
"""


def _near_keys(people: DataFrame, equal: list[str], near: str) -> DataFrame:
    """Keys that rows share when their ``equal`` columns are equal and ``near`` is near-equal.

    Only values of ``equal`` that occur with several values of ``near`` can link
    different texts, so only their rows get a key for each deletion.
    """
    keyed = people.select("user_id", near, F.xxhash64(*equal).alias("same"))
    text = F.xxhash64(near)
    several = keyed.groupBy("same").agg((F.min(text) != F.max(text)).alias("several")).where("several").select("same")
    close = keyed.join(broadcast_if_small(several, SHARED_KEYS_BROADCAST), "same", "left_semi")
    return with_deletion_variants(close, near, "v").select("user_id", F.xxhash64(F.lit(near), "same", "v").alias("key"))


def fuzzy_keys(users: DataFrame) -> DataFrame:
    """Matching keys per user id; a key may come more than once.

    Two ids match when their email skeletons (local part without dots,
    separators and +tag, plus the domain) are equal, or when one of name
    skeleton and email skeleton is equal and the other near-equal. An email
    without a domain matches nothing. Keys are 64-bit hashes of what must be equal.
    """
    local, domain = email_parts("email")
    rows = (users.where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
            .select("user_id", skeleton("user_name").alias("name"), local.alias("local"),
                    domain.alias("domain"))
            .where((F.length("local") > 0) & F.col("domain").isNotNull()))
    checkpoint_root(users.sparkSession)
    rows = rows.checkpoint(eager=True)  # read by several steps
    exact = rows.select("user_id", F.xxhash64(F.lit("e"), "local", "domain").alias("key"))
    named = rows.where(F.col("name").isNotNull() & (F.length("name") > 0))
    return (exact.unionByName(_near_keys(named, ["name", "domain"], "local"))
            .unionByName(_near_keys(named, ["local", "domain"], "name")))


def fuzzy_duplicates(users: DataFrame) -> DataFrame:
    """Groups of two or more matching ids; ids that match no other take no part in the search for groups."""
    links = _star_links(fuzzy_keys(users))
    return _clusters(links.select(F.col("node").alias("user_id")).distinct(), links).select(
        "user_id", F.col("cluster_id").alias("person_id"),
        F.col("cluster_size").alias("person_ids"))


def user_fuzzy_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """User ids that probably belong to one person, grouped under the smallest id.

    One row per user id in a group of two or more: user_id, person_id (the
    group's smallest id) and person_ids (the number of ids in the group).
    """
    return fuzzy_duplicates(read_users(spark, folder))

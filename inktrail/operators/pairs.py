"""An exact overlap join: pairs of members that share at least two groups.

Pairing all members of each group would be quadratic in the largest group. Prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006) avoids that: two members with two groups in common must
share a group that is the largest of neither. Each member's largest group is therefore skipped,
so a bulk send generates candidate pairs only among members who also belong to a larger group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.joins import join_salted
from inktrail.session import materialize

# Members per salted split of a large group. Each split is joined against the whole group.
_MEMBERS_PER_SPLIT = 16


def _prefixes(memberships: DataFrame) -> DataFrame:
    """Return each member's groups, excluding the largest.

    The `profile` struct holds the member, its group count and its largest group.
    """
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    with_sizes = materialize(join_salted(memberships, group_sizes, ["group"], "member"))
    profiles = (
        with_sizes.groupBy("member")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("size", "group")).alias("largest"),
        )
        .where(F.col("groups") > 1)
    )
    return materialize(
        join_salted(with_sizes.where(F.col("size") > 1), profiles, ["member"], "group")
        .where(F.col("group") != F.col("largest.group"))
        .select("group", F.struct("member", "groups", "largest").alias("profile"))
    )


def pairs_within_groups(profiles: DataFrame) -> DataFrame:
    """Self-join `(group, profile)` rows into pairs `a` < `b` within each group.

    Salting balances the work across tasks even when there are few groups.
    """
    pairs = join_salted(
        profiles.withColumnRenamed("profile", "a"),
        profiles.withColumnRenamed("profile", "b"),
        ["group"],
        spread_by="a",
        piece_rows=_MEMBERS_PER_SPLIT,
        tasks=int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return pairs.where("a.member < b.member")


def pairs_sharing_groups(memberships: DataFrame) -> DataFrame:
    """Find pairs `member_a` < `member_b` with two or more groups in common.

    Takes `(group, member)` rows, which may contain duplicates. Returns the number of `shared`
    groups and each member's total group count, `groups_a` and `groups_b`.
    """
    memberships = materialize(memberships.select("group", "member").distinct())
    a, b = F.col("a"), F.col("b")
    candidates = pairs_within_groups(_prefixes(memberships)).groupBy("a", "b").count()

    # Only the smaller of the two skipped groups can be shared, so one lookup is enough.
    a_is_smaller = a["largest"] < b["largest"]
    lookup_keys = {
        "group": F.least(a["largest"], b["largest"])["group"],
        "member": F.when(a_is_smaller, b["member"]).otherwise(a["member"]),
    }
    return (
        candidates.withColumns(lookup_keys)
        .join(memberships.withColumn("extra", F.lit(1)), ["group", "member"], "left")
        .select(
            a["member"].alias("member_a"),
            b["member"].alias("member_b"),
            (F.col("count") + F.coalesce("extra", F.lit(0))).alias("shared"),
            a["groups"].alias("groups_a"),
            b["groups"].alias("groups_b"),
        )
        .where(F.col("shared") >= 2)
    )

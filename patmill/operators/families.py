"""Publications of one invention and inventors of one name, recognised by what they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patmill.functions.keys import POSITION
from patmill.operators.components import groups_by_shared_keys
from patmill.session import stable


def _sizes(groups: DataFrame, name: str) -> DataFrame:
    """Adds the number of nodes of each group."""
    return groups.join(groups.groupBy("first").agg(F.count(F.lit(1)).alias(name)), "first")


def patent_families(records: DataFrame) -> DataFrame:
    """The extended family of every source position, named by its first one.

    Patents belong together when they stand in one family of a file, have the same publication number
    or share a priority number, also through other patents. Numbers compare exactly; missing and empty
    ones link nothing. Repeated rows count once. ``members`` is the number of patents in the family.
    """
    node = F.struct(*POSITION)
    numbers = F.transform(F.coalesce("priorities", F.array()), lambda p: F.struct(F.lit("priority").alias("kind"), p["number"].alias("value")))
    keys = F.concat(numbers, F.array(
        F.struct(F.lit("pn").alias("kind"), F.col("pn").alias("value")),
        F.struct(F.lit("family").alias("kind"), F.concat_ws(":", "file_idx", "family_pos").alias("value"))))
    keyed = records.select(node.alias("node"), F.explode(keys).alias("key")).where("key.value <> ''")
    families = stable(groups_by_shared_keys(records.select(node.alias("node")).distinct(), keyed))
    return _sizes(families, "members").select("node.*", *[F.col(f"first.{c}").alias(f"first_{c}") for c in POSITION], "members")


def name_words(name: Column) -> Column:
    """The distinct lower-case words of a name in alphabetical order; empty when it has none.

    Every character that is no letter, mark or digit separates words.
    """
    words = F.split(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+")
    return F.array_join(F.array_sort(F.array_distinct(F.filter(words, lambda w: w != ""))), " ")


def resolve_inventors(records: DataFrame) -> DataFrame:
    """The person behind every inventor occurrence, named by the person's first occurrence.

    A shared name alone links nobody: occurrences with equal names are one person when they are on
    the same patent, or when their patents also share an assignee or an inventor of another name, and
    so are occurrences linked through others. Names compare as sets of words, see :func:`name_words`;
    occurrences without any word are left out. Repeated rows count once. ``patents`` is the number of
    patents the person is on.
    """
    def names(parties: str) -> Column:
        return F.transform(F.coalesce(parties, F.array()), lambda p: F.coalesce(name_words(p["name"]), F.lit("")))

    def shared(role: str, others: Column) -> Column:
        """Keys of 128 bits, one for each other name that may link the name to its namesakes."""
        return F.transform(F.filter(others, lambda n: n != ""), lambda n: F.struct(
            F.xxhash64("name", F.lit(role), n).alias("one"), F.xxhash64(n, F.lit(role), "name").alias("two")))

    patents = (records.select(*POSITION, names("inventors").alias("inventors"), names("assignees").alias("assignees"))
               .where(F.size("inventors") > 0).dropDuplicates(POSITION))
    entries = F.filter(F.transform("inventors", lambda n, i: F.when(n == F.col("name"), i + 1)), lambda i: i.isNotNull())
    # All occurrences of a name on one patent are one person. They get a number, as links between numbers take least room.
    own = stable(patents.select("*", F.explode(F.array_distinct("inventors")).alias("name")).where("name <> ''").select(
        F.monotonically_increasing_id().alias("node"), *POSITION, entries.alias("entries"),
        F.concat(shared("assignee", F.array_distinct("assignees")),
                 shared("inventor", F.array_except("inventors", F.array("name")))).alias("keys")))
    groups = groups_by_shared_keys(own.select("node"), own.select("node", F.explode("keys").alias("key")))
    members = stable(own.drop("keys").join(groups, "node").drop("node"))
    people = members.groupBy("first").agg(
        F.min(F.struct(*POSITION, F.col("entries")[0].alias("entry_no"))).alias("person"), F.count(F.lit(1)).alias("patents"))
    return members.join(people, "first").select(
        *POSITION, F.explode("entries").alias("entry_no"),
        *[F.col(f"person.{c}").alias(f"first_{c}") for c in [*POSITION, "entry_no"]], "patents")

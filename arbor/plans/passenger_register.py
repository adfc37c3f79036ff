"""Jobs over the raw passenger register, where a passenger can have several
records: exact copies, and later records that correct earlier ones.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; those that
write tables also take the folder to write to, by default a new one under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.sources.tables import PASSENGER_KEY, passengers
from arbor.workspace import cut_lineage, fresh_path

BREAKDOWN = ["sex", "pclass", "embarked"]


def newest_records(df: DataFrame) -> DataFrame:
    """Each passenger's record with the latest ``loaded_at``; copies count once."""
    newest = Window.partitionBy("passenger_id").orderBy(F.desc("loaded_at"))
    return df.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")


def tidy_sex(sex: Column) -> Column:
    """Lower case without outer spaces; ``m`` and ``f`` written out."""
    plain = F.lower(F.trim(sex))
    return F.when(plain == "m", "male").when(plain == "f", "female").otherwise(plain)


def _table(df: DataFrame, location: str | None, name: str) -> DataFrame:
    """Write ``df`` as a table and read it back."""
    path = location or fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def passenger_feature_table(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """One model-ready row per passenger, written as a table.

    Unknown ages get the mean known age of passengers with the same title, else
    that of all. A travel group shares a ticket; the deck is the cabin's first letter.
    """
    title = F.trim(F.regexp_extract("name", r"^[^,]*,([^.]*)\.", 1))
    port = F.upper(F.trim("embarked"))
    sex = tidy_sex(F.col("sex"))
    kept = newest_records(passengers(spark, data_dir)).select(
        "passenger_id", F.col("survived").alias("label"), "pclass",
        F.when(sex.isin("male", "female"), sex).alias("sex"),
        F.when(port.isin("S", "C", "Q"), port).alias("embarked"),
        F.when(title != "", title).alias("title"),
        (F.col("age").isNotNull() & ~F.isnan("age")).alias("age_known"), F.nanvl("age", F.lit(None)).alias("age"),
        (F.col("sib_sp") + F.col("parch") + 1).alias("family_size"), "ticket",
        F.nanvl("fare", F.lit(None)).alias("fare"),
        F.when(F.ltrim("cabin") != "", F.substring(F.ltrim("cabin"), 1, 1)).alias("deck"),
    )
    kept = cut_lineage(kept, "newest-passengers")
    # Titles are counted before they are joined, so a frequent one is no hot key of the means.
    by_title = kept.groupBy("title").agg(F.avg("age").alias("_title_age")).withColumnRenamed("title", "_title")
    overall = kept.agg(F.avg("age").alias("mean")).collect()[0]["mean"]
    groups = kept.groupBy("ticket").agg(F.count(F.lit(1)).alias("group_size"))
    filled = kept.join(by_title, kept["title"].eqNullSafe(by_title["_title"])).join(groups, "ticket").select(
        "passenger_id", "label", "pclass", "sex", "embarked", "title", "age_known",
        F.coalesce("age", "_title_age", F.lit(overall).cast("double")).alias("age"), "family_size", "group_size", "fare", "deck",
    )
    return _table(filled, location, "passenger-features")


def survival_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors by sex, class and port, with every subtotal and the grand total.

    ``grouped_by`` names the columns of a row's grouping, which tells a null
    value from a column that is summed over.
    """
    people = newest_records(passengers(spark, data_dir)).where("survived is not null").select(
        tidy_sex(F.col("sex")).alias("sex"), "pclass", F.lower(F.trim("embarked")).alias("embarked"), "survived"
    )
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in BREAKDOWN])
    n, survivors = F.count(F.lit(1)), F.count_if(F.col("survived") == 1)
    return people.cube(*BREAKDOWN).agg(
        names.alias("grouped_by"), n.alias("n"), survivors.alias("n_survived"), (survivors / n).alias("rate")
    ).where("n > 0").select("grouped_by", *BREAKDOWN, "n", "n_survived", "rate")


def passenger_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The versions of every passenger's record with the time each was valid.

    ``changed`` names the columns that differ from the version before. The rows
    valid at a time are the register as it stood then. Written as a table.
    """
    table = passengers(spark, data_dir)
    facts = [c for c in table.columns if c not in PASSENGER_KEY]
    in_order = Window.partitionBy("passenger_id").orderBy("loaded_at")
    before = F.lag(F.struct(*facts)).over(in_order)
    once = table.dropDuplicates(PASSENGER_KEY).select(
        "*", F.row_number().over(in_order).alias("version"), F.lead("loaded_at").over(in_order).alias("valid_to"),
        before.alias("_before"),
    )
    # Spark holds NaN equal to NaN.
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in facts])
    return _table(once.select(
        "passenger_id", "version", F.col("loaded_at").alias("valid_from"), "valid_to",
        F.when(F.col("version") > 1, changed).alias("changed"), *facts,
    ), location, "passenger-history")


def register_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The rows of a :func:`passenger_history` table that were valid at ``moment``."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def _rules() -> dict[str, Column]:
    """What a record breaks; a null breaks nothing."""
    def no_amount(c: str) -> Column:
        return F.isnan(c) | (F.col(c) < 0) | (F.col(c) == float("inf"))

    return {
        "survived": ~F.col("survived").isin(0, 1),
        "pclass": ~F.col("pclass").isin(1, 2, 3),
        "sex": ~F.col("sex").isin("male", "female"),
        "embarked": ~F.col("embarked").isin("S", "C", "Q"),
        "age": no_amount("age"),
        "fare": no_amount("fare"),
        "sib_sp": F.col("sib_sp") < 0,
        "parch": F.col("parch") < 0,
        "loaded_at": F.col("loaded_at") < F.col("booked_at"),
        "outdated": F.col("loaded_at") < F.col("_latest"),
        "copy": F.col("_copy") > 1,
    }


def check_register(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Count the records that break each rule, and part sound records from the rest.

    Writes two tables under ``location``: ``sound``, with the table's columns, and
    ``quarantine``, which adds ``broken``, the names of all rules a record breaks.
    """
    base = location or fresh_path(spark, "checked-register")
    table = passengers(spark, data_dir)
    rules = _rules()
    checked = table.select(
        "*", F.max("loaded_at").over(Window.partitionBy("passenger_id")).alias("_latest"),
        F.row_number().over(Window.partitionBy(*PASSENGER_KEY).orderBy("name")).alias("_copy"),
    )
    broken = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules.items()]))
    checked = cut_lineage(checked.select(*table.columns, broken.alias("broken")), "checked-records")
    checked.where(F.size("broken") == 0).drop("broken").write.parquet(f"{base}/sound")
    checked.where(F.size("broken") > 0).write.parquet(f"{base}/quarantine")
    counts = checked.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.array_contains("broken", name)).alias(name) for name in rules],
    )
    cells = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("n_broken")) for name in rules])
    return counts.select("_all", F.inline(cells)).select(
        "rule", "n_broken", F.try_divide(F.col("n_broken").cast("double"), F.col("_all").cast("double")).alias("share")
    )

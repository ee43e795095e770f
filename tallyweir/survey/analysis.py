"""Analytical queries over the processed survey. Each respondent is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_union,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tallyweir.functions.text import distinct_items
from tallyweir.operators.pagerank import pagerank
from tallyweir.session import materialize
from tallyweir.survey.dimensions import distinct_names
from tallyweir.survey.normalize import filter_complete_responses
from tallyweir.survey.schema import (
    DATABASE,
    LANGUAGE,
    LIST_ANSWERS,
    TECHNOLOGIES,
    get_technology_columns,
)


def select_respondents(processed_df: DataFrame, *columns: str) -> DataFrame:
    """Select `response_id` and `columns` from complete responses, dropping duplicates left by repeated loads."""
    return (
        filter_complete_responses(processed_df)
        .select("response_id", *columns)
        .distinct()
    )


def _explode_technologies(
    respondents_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode to one row per respondent and listed technology, with `kind`, `name`, and `have` and `want` flags."""
    kind_structs = []
    for technology in TECHNOLOGIES:
        used, wanted = map(distinct_items, get_technology_columns(technology))
        kind_structs.append(
            struct(
                lit(technology.kind).alias("kind"),
                used.alias("had"),
                wanted.alias("wanted"),
            )
        )
    per_kind_df = respondents_df.select(
        *passthrough_columns, inline(array(*kind_structs))
    )
    exploded_df = per_kind_df.withColumn("name", explode(array_union("had", "wanted")))
    flags = {
        "have": array_contains("had", col("name")),
        "want": array_contains("wanted", col("name")),
    }
    return exploded_df.withColumns(flags).drop("had", "wanted")


def popularity_by_country(processed_df: DataFrame) -> DataFrame:
    """Count the respondents who have used each technology and those who want to, by country."""
    respondents_df = select_respondents(processed_df, "country", *LIST_ANSWERS)
    totals_df = respondents_df.groupBy("country").agg(count("*").alias("n_respondents"))
    counts_df = (
        _explode_technologies(respondents_df, "country")
        .groupBy("country", "kind", "name")
        .agg(count_if("have").alias("n_have"), count_if("want").alias("n_want"))
    )
    return counts_df.join(totals_df, "country").withColumn(
        "share_have", col("n_have") / col("n_respondents")
    )


def retention(processed_df: DataFrame) -> DataFrame:
    """Count the respondents who want to keep using, stop using or adopt each technology."""
    have, want = col("have"), col("want")
    return (
        _explode_technologies(select_respondents(processed_df, *LIST_ANSWERS))
        .groupBy("kind", "name")
        .agg(
            count_if(have & want).alias("n_stay"),
            count_if(have & ~want).alias("n_leave"),
            count_if(~have & want).alias("n_adopt"),
        )
        .withColumn("stay_share", try_divide("n_stay", col("n_stay") + col("n_leave")))
    )


def language_database_pairs(processed_df: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and `lift` for each language and database pair.

    Pairs are generated only within each response's short lists, and are partially aggregated before shuffling.
    """
    languages_column = get_technology_columns(LANGUAGE)[0]
    databases_column = get_technology_columns(DATABASE)[0]
    language = col("language_name")
    database = col("database_name")
    # Append a null wildcard to each array so the same pass also computes both marginal counts and the grand total.
    wildcard = lit(None).cast("string")
    counts_df = materialize(
        select_respondents(processed_df, languages_column, databases_column)
        .withColumn(
            "language_name",
            explode(array_append(distinct_items(languages_column), wildcard)),
        )
        .withColumn(
            "database_name",
            explode(array_append(distinct_items(databases_column), wildcard)),
        )
        .groupBy(language, database)
        .agg(count("*").alias("n_both"))
    )
    n_respondents = (
        counts_df.filter(language.isNull() & database.isNull())
        .select("n_both")
        .scalar()
    )
    language_counts_df = counts_df.filter(database.isNull()).select(
        language, col("n_both").alias("n_language")
    )
    database_counts_df = counts_df.filter(language.isNull()).select(
        database, col("n_both").alias("n_database")
    )
    lift = (
        col("n_both").cast("double")
        * n_respondents
        / (col("n_language").cast("double") * col("n_database"))
    )
    joined_df = counts_df.join(language_counts_df, "language_name").join(
        database_counts_df, "database_name"
    )
    return joined_df.select(language, database, "n_both", lift.alias("lift"))


def experience_by_education(processed_df: DataFrame) -> DataFrame:
    """Compute mean years of coding and the exact median of professional years, by country and education level.

    The median is computed from a histogram, so each group needs only one row per distinct number of years.
    """
    group_keys = ["country", "ed_level"]
    pro_years = col("years_code_pro")
    n = col("n")
    histogram_df = (
        select_respondents(processed_df, *group_keys, "years_code", "years_code_pro")
        .groupBy(*group_keys, pro_years)
        .agg(
            count("*").alias("n"),
            F.sum(col("years_code").cast("double")).alias("coding_years"),
        )
    )
    window = Window.partitionBy(*group_keys).orderBy(pro_years)
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, 0)),
            "half": F.sum(n).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            / 2,
        }
    )
    is_median_bin = (col("up_to") >= col("half")) & (col("up_to") - n <= col("half"))
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum(n).alias("n_respondents"),
        (F.sum("coding_years") / F.sum(n)).alias("mean_years_code"),
        (F.sum(pro_years.cast("double") * n) / F.sum(n)).alias("mean_years_code_pro"),
        avg(when(is_median_bin, pro_years)).alias("median_years_code_pro"),
    )


def language_flows(processed_df: DataFrame) -> DataFrame:
    """Build language edges whose `weight` counts respondents who used `source` and want, but have not used, `target`."""
    used, wanted = get_technology_columns(LANGUAGE)
    transitions_df = select_respondents(processed_df, used, wanted).select(
        distinct_items(used).alias("had"),
        explode(array_except(distinct_items(wanted), used)).alias("target"),
    )
    edges_df = transitions_df.select(explode("had").alias("source"), "target")
    return edges_df.groupBy("source", "target").agg(count("*").alias("weight"))


def language_flow_rank(processed_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Score languages by running PageRank on the `language_flows` graph."""
    nodes_df = distinct_names(
        filter_complete_responses(processed_df), [LANGUAGE]
    ).select(col("name").alias("node"))
    return pagerank(
        nodes_df, language_flows(processed_df), iterations
    ).withColumnRenamed("node", "name")

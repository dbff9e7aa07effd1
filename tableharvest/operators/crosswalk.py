"""Tables of one yearly edition matched with their counterparts in the one before, by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableharvest.session import materialize

CROSSWALK_COLUMNS = ["year", "previous_year", "url", "previous_url", "table_number", "previous_table_number",
                     "title", "previous_title", "relation", "similarity"]


def titled_tables(catalog: DataFrame) -> DataFrame:
    """The distinct tables of each year with number and title of their first anchor, and the title's ``words``.

    ``words`` are the distinct runs of letters before the first colon, in lower case and sorted.
    """
    first = F.min_by(F.struct("table_number", F.col("table_title").alias("title")), F.struct("menu_url", "link_pos"))
    runs = F.regexp_extract_all(F.substring_index("title", ":", 1), F.lit(r"(\p{L}+)"))
    words = F.array_join(F.array_sort(F.array_distinct(F.transform(runs, lambda w: F.lower(w)))), " ")
    return catalog.groupBy("year", "url").agg(first.alias("t")).select("year", "url", "t.*").withColumn(
        "words", F.coalesce(words, F.lit("")))


def successive_years(tables: DataFrame) -> DataFrame:
    """``year`` and ``previous_year`` for each present year but the first; there are at most 100."""
    order = Window.orderBy(F.substring("year", 2, 2).cast("int"), "year")
    return tables.select("year").distinct().withColumn("previous_year", F.lag("year").over(order)).where(
        F.col("previous_year").isNotNull())


def similar_titles(tables: DataFrame, years: DataFrame, least: float) -> DataFrame:
    """Pairs of distinct word sets of successive years with a similarity of at least ``least``.

    Two such sets share one of the rarest words of each, so only those are joined: a set of
    n words may lack n - least * n of them, and one more is enough.
    """
    sets = tables.where(F.col("words") != "").select("year", "words").distinct()
    each = sets.withColumn("word", F.explode(F.split("words", " ")))
    rarity = each.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = each.join(rarity, "word").groupBy("year", "words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("w"))
    kept = F.size("w") - F.ceil(F.size("w") * F.lit(least) - F.lit(1e-9)).cast("int") + 1
    keys = ranked.select("year", "words", F.explode(F.slice("w", F.lit(1), F.least(kept, F.size("w")))["word"]).alias("word"))
    earlier = keys.select(F.col("year").alias("previous_year"), F.col("words").alias("previous_words"), "word")
    pairs = keys.join(F.broadcast(years), "year").join(earlier, ["previous_year", "word"]).select(
        "year", "words", "previous_year", "previous_words").distinct()
    own, other = F.split("words", " "), F.split("previous_words", " ")
    similarity = F.size(F.array_intersect(own, other)) / F.size(F.array_union(own, other))
    return pairs.withColumn("similarity", similarity).where(F.col("similarity") >= least)


def preferred(tables: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each table the one it prefers: the most similar, then of equal number, then of the smallest URL.

    ``pairs`` relate ``year, words`` to ``other_year, other_words``.  Tables with the same
    title are compared as one, so many of them do not make many pairs.
    """
    own = ["year", "words"]
    top = F.max("similarity").over(Window.partitionBy(*own))
    best = pairs.withColumn("top", top).where(F.col("similarity") == F.col("top"))
    others = tables.groupBy(F.col("year").alias("other_year"), F.col("words").alias("other_words"),
                            F.col("table_number").alias("number")).agg(F.min("url").alias("other_url"))
    numbered = best.join(others, ["other_year", "other_words"]).groupBy(*own, "other_year", "similarity", "number").agg(
        F.min("other_url").alias("other_url"))
    smallest = numbered.groupBy(*own, "other_year", "similarity").agg(F.min("other_url").alias("any_url"))
    same = numbered.select(F.col("year").alias("_year"), F.col("words").alias("_words"), "number", "other_url")
    match = ((F.col("year") == F.col("_year")) & (F.col("words") == F.col("_words"))
             & F.col("table_number").eqNullSafe(F.col("number")))
    return tables.join(smallest, own).join(same, match, "left").select(
        "year", "url", "other_year", F.coalesce("other_url", "any_url").alias("other_url"), "similarity")


def edition_crosswalk(catalog: DataFrame, least: float = 0.8) -> DataFrame:
    """Which table of the previous edition each table continues (``CROSSWALK_COLUMNS``).

    Titles are compared by their words before the first colon: shared words over all distinct
    words, ``least`` or more.  Two tables match if each prefers the other (see ``preferred``).
    ``relation`` is ``kept`` or ``renumbered`` for a match, ``new`` for a table without one in
    the later year and ``dropped`` for one in the earlier year.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    tables = materialize(titled_tables(catalog))
    years = materialize(successive_years(tables))
    pairs = materialize(similar_titles(tables, years, least))
    forward = preferred(tables, pairs.withColumnsRenamed({"previous_year": "other_year", "previous_words": "other_words"}))
    backward = preferred(tables, pairs.select(
        F.col("previous_year").alias("year"), F.col("previous_words").alias("words"), F.col("year").alias("other_year"),
        F.col("words").alias("other_words"), "similarity"))
    matches = materialize(
        forward.select("year", "url", F.col("other_year").alias("previous_year"), F.col("other_url").alias("previous_url"), "similarity")
        .join(backward.select(F.col("other_year").alias("year"), F.col("other_url").alias("url"), F.col("year").alias("previous_year"),
                              F.col("url").alias("previous_url")), ["year", "url", "previous_year", "previous_url"]))
    later = tables.drop("words").join(F.broadcast(years), "year")
    earlier = tables.select(F.col("year").alias("previous_year"), F.col("url").alias("previous_url"),
                            F.col("table_number").alias("previous_table_number"), F.col("title").alias("previous_title"))
    relation = F.when(F.col("previous_url").isNull(), "new").when(
        F.col("table_number").eqNullSafe(F.col("previous_table_number")), "kept").otherwise("renumbered")
    followed = later.join(matches, ["year", "url", "previous_year"], "left").join(
        earlier, ["previous_year", "previous_url"], "left").withColumn("relation", relation)
    dropped = earlier.join(F.broadcast(years), "previous_year").join(
        matches, ["previous_year", "previous_url"], "left_anti").withColumn("relation", F.lit("dropped"))
    return followed.unionByName(dropped, allowMissingColumns=True).select(*CROSSWALK_COLUMNS)

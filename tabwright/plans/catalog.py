"""Streaming-catalog titles and the small movie list: country rankings, added dates, and
the basic movie questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.scalars import parse_date_any
from tabwright.operators.columns import split_explode
from tabwright.operators.indexing import add_row_index
from tabwright.operators.windows import ranked_top
from tabwright.sources.files import read_table

TITLES = "catalog_titles"
MOVIES = "film_ratings"
DATE_ADDED_FORMATS = ["MMMM d, yyyy", "yyyy-MM-dd"]


def movie_countries(titles: DataFrame) -> DataFrame:
    """(show_id, country, rating) for movies: the country list split on ',', trimmed, empty
    elements and null lists dropped, each country once per title."""
    movies = titles.where(F.col("type") == "Movie").select("show_id", "country", "rating")
    return split_explode(movies, "country", ",", strip=True, distinct=True)


def top_countries(titles: DataFrame, k: int = 10, min_rating: float | None = None) -> DataFrame:
    mc = movie_countries(titles)
    if min_rating is not None:
        mc = mc.where(F.col("rating").isNotNull() & (F.col("rating") >= min_rating))
    counts = mc.groupBy("country").agg(F.count("*").alias("movie_count"))
    return ranked_top(counts, [F.col("movie_count").desc(), F.col("country").asc()], k)


def top_countries_rated(titles: DataFrame, threshold: float = 7, k: int = 10) -> DataFrame:
    return top_countries(titles, k, min_rating=threshold)


def country_score(titles: DataFrame, k: int = 10, scale: float = 5.0) -> DataFrame:
    """Rating sum per country (null ratings add 0), min-max scaled to 0..scale over all
    countries, top k by sum."""
    totals = movie_countries(titles).groupBy("country").agg(F.coalesce(F.sum("rating"), F.lit(0.0)).alias("Total_rating"))
    everywhere = Window.partitionBy()
    lo, hi = F.min("Total_rating").over(everywhere), F.max("Total_rating").over(everywhere)
    scored = totals.withColumn(
        "Country_Score", F.when(hi == lo, F.lit(None).cast("double")).otherwise(F.lit(scale) * (F.col("Total_rating") - lo) / (hi - lo))
    )
    return ranked_top(scored, [F.col("Total_rating").desc(), F.col("country").asc()], k)


def year_added(titles: DataFrame) -> DataFrame:
    added = parse_date_any("date_added", DATE_ADDED_FORMATS, strip=True)
    return titles.select("show_id", "date_added", added.alias("added_date")).withColumn("year_added", F.year("added_date"))


def years_by_movie_count(movies: DataFrame) -> DataFrame:
    counts = movies.groupBy("year").agg(F.count("*").alias("movie_count"))
    w = Window.orderBy(F.col("movie_count").asc(), F.col("year").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def titles_sorted(movies: DataFrame) -> DataFrame:
    order = ["title", "director", "year", "rating", "country_origin"]
    ranked = add_row_index(movies, order, name="position", start=1)
    return ranked.select(F.col("position").cast("int"), "title", "director", "rating", "year", "country_origin")


def movies_in_year(movies: DataFrame, year: int = 2018) -> DataFrame:
    return movies.agg(F.count_if(F.col("year") == year).alias("movie_count")).select(
        F.lit(year).cast("int").alias("year"), F.col("movie_count").cast("long")
    )


def earliest_movie(movies: DataFrame) -> DataFrame:
    return movies.orderBy(F.col("year").asc_nulls_last(), "title", "director").limit(1)


def director_avg_rating(movies: DataFrame, name: str | None = None) -> DataFrame:
    """Per director: film count and mean rating in double precision; ``name`` filters to one."""
    src = movies if name is None else movies.where(F.col("director") == name)
    return src.groupBy("director").agg(F.count("*").alias("film_count"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))


# ---- (spark, base_dir) entry points -------------------------------------------------------

def read_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TITLES)


def read_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MOVIES)


def top_countries_at(spark, base_dir):
    return top_countries(read_titles(spark, base_dir))


def top_countries_rated_at(spark, base_dir):
    return top_countries_rated(read_titles(spark, base_dir))


def country_score_at(spark, base_dir):
    return country_score(read_titles(spark, base_dir))


def year_added_at(spark, base_dir):
    return year_added(read_titles(spark, base_dir))


def years_by_movie_count_at(spark, base_dir):
    return years_by_movie_count(read_movies(spark, base_dir))


def titles_sorted_at(spark, base_dir):
    return titles_sorted(read_movies(spark, base_dir))


def movies_in_year_at(spark, base_dir):
    return movies_in_year(read_movies(spark, base_dir))


def earliest_movie_at(spark, base_dir):
    return earliest_movie(read_movies(spark, base_dir))


def director_avg_rating_at(spark, base_dir):
    return director_avg_rating(read_movies(spark, base_dir))


# ---- Reference SQL (DuckDB dialect, over a view per table) ---------------------------------

_MOVIE_COUNTRIES = """
WITH e AS (SELECT show_id, rating, regexp_replace(unnest(string_split(country, ',')), '^\\s+|\\s+$', '', 'g') AS country
           FROM catalog_titles WHERE type = 'Movie' AND country IS NOT NULL),
mc AS (SELECT DISTINCT show_id, rating, country FROM e WHERE country <> '')"""

TOP_COUNTRIES_SQL = _MOVIE_COUNTRIES + """
SELECT country, count(*) AS movie_count, CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank
FROM mc GROUP BY country ORDER BY rank LIMIT 10"""

TOP_COUNTRIES_RATED_SQL = _MOVIE_COUNTRIES + """
SELECT country, count(*) AS movie_count, CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank
FROM mc WHERE rating IS NOT NULL AND rating >= 7 GROUP BY country ORDER BY rank LIMIT 10"""

COUNTRY_SCORE_SQL = _MOVIE_COUNTRIES + """,
t AS (SELECT country, coalesce(sum(rating), 0) AS total FROM mc GROUP BY country)
SELECT country, total AS "Total_rating",
       CASE WHEN max(total) OVER () = min(total) OVER () THEN NULL
            ELSE 5 * (total - min(total) OVER ()) / (max(total) OVER () - min(total) OVER ()) END AS "Country_Score",
       CAST(row_number() OVER (ORDER BY total DESC, country) AS INTEGER) AS rank
FROM t ORDER BY rank LIMIT 10"""

YEAR_ADDED_SQL = """
SELECT show_id, date_added, d AS added_date, CAST(year(d) AS INTEGER) AS year_added FROM (
  SELECT show_id, date_added, CAST(coalesce(
      try_strptime(regexp_replace(date_added, '^\\s+|\\s+$', '', 'g'), '%B %d, %Y'),
      try_strptime(regexp_replace(date_added, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')) AS DATE) AS d
  FROM catalog_titles)"""

YEARS_BY_MOVIE_COUNT_SQL = """
SELECT year, count(*) AS movie_count, CAST(row_number() OVER (ORDER BY count(*), year) AS INTEGER) AS position
FROM film_ratings GROUP BY year"""

TITLES_SORTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title, director, year, rating, country_origin) AS INTEGER) AS position,
       title, director, rating, year, country_origin
FROM film_ratings"""

MOVIES_IN_YEAR_SQL = """
SELECT CAST(2018 AS INTEGER) AS year, count(*) FILTER (WHERE year = 2018) AS movie_count FROM film_ratings"""

EARLIEST_MOVIE_SQL = """
SELECT * FROM film_ratings ORDER BY year, title, director LIMIT 1"""

DIRECTOR_AVG_RATING_SQL = """
SELECT director, count(*) AS film_count, avg(CAST(rating AS DOUBLE)) AS avg_rating FROM film_ratings GROUP BY director"""

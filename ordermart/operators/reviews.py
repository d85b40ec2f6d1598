"""What reviews say: the words of complaints, and scores per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import pct
from ordermart.operators.monthly import dated_fact

#: Reviews with at most this score count as complaints.
LOW_SCORE = 2
#: A word: letters with their combining marks; accents make different words.
WORD = r"[\p{L}\p{M}]+"


def review_complaint_terms(reviews: DataFrame) -> DataFrame:
    """Per word of titles and messages: reviews that use it, and how often these have a low score.

    A word counts once per review, whatever its case; copies of a review count once and reviews
    without a score not at all.  ``lift`` compares the share of low scores with that of all reviews
    that have words: 2 means that the word comes with complaints twice as often.
    """
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    terms = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    scored = (reviews.where(F.col("review_score").isNotNull())
              .select("review_id", "order_id", (F.col("review_score") <= LOW_SCORE).alias("low"),
                      terms.alias("terms"))
              .where(F.size("terms") > 0).dropDuplicates(["review_id", "order_id"]))
    overall = scored.agg(pct(F.count_if("low"), F.count(F.lit(1))).alias("overall_pct"))
    by_term = (scored.select(F.explode("terms").alias("term"), "low").groupBy("term")
               .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews")))
    share = pct("low_reviews", "reviews")
    return by_term.crossJoin(F.broadcast(overall)).select(  # a single row
        "term", "reviews", "low_reviews", share.alias("low_score_pct"),
        F.when(F.col("overall_pct") > 0, share / F.col("overall_pct")).alias("lift"))


def category_review_scores(fact: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product category and purchase month: orders, reviews, mean score and share of low scores.

    An order counts once in each of its categories, with all its reviews.  Reviews are summed per
    order first, so every review weighs the same and none is repeated by the order's lines.
    """
    scores = reviews.groupBy("order_id").agg(
        F.count("review_score").alias("n"), F.sum("review_score").alias("total"),
        F.count_if(F.col("review_score") <= LOW_SCORE).alias("low"))
    categories = lines.select("order_id", "product_category").distinct()
    return (dated_fact(fact).select("order_id", "month_start").join(categories, "order_id")
            .join(scores, "order_id", "left").groupBy("product_category", "month_start")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
                 F.sum("total").alias("_total"), F.sum("low").alias("_low"))
            .select("product_category", "month_start", "orders", "reviews",
                    (pct("_total", "reviews") / 100).alias("avg_score"),
                    pct("_low", "reviews").alias("low_score_pct")))

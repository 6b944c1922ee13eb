"""Sentiment of tweets by hashtag and day, kept up to date by a stream of tweets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentistream.functions import text as T
from sentistream.functions.hashing import DEFAULT_WIDTH
from sentistream.operators import bayes
from sentistream.operators.lexicon import Lexicon
from sentistream.plans.inputs import TWEET_KEY, vectors_of
from sentistream.streaming.models import ModelStore
from sentistream.streaming.store import read_or_empty, write_part

SCORED = "tweet_id bigint, day date, hashtags array<string>, prediction int"
DAYS_BEFORE = 7


def hashtags(tweet: Column) -> Column:
    """The different hashtags of a text, in lower case and without the ``#``."""
    return F.array_distinct(F.transform(F.regexp_extract_all(T.as_text(tweet), F.lit(f"#({T.WORD_CHAR}+)"), F.lit(1)), T.lowercase))


def utc_day(at: Column) -> Column:
    """The UTC day of a timestamp, in any session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


class HashtagSentiment:
    """A ``foreachBatch`` function that scores tweets with hashtags by a saved multinomial model.

    Each epoch has its own folder, which a repeated epoch rewrites. The model is never changed.
    """

    def __init__(self, spark: SparkSession, model_dir: str, path: str, lexicon: Lexicon, width: int = DEFAULT_WIDTH):
        self.spark, self.path, self.lexicon, self.width = spark, path, lexicon, width
        self.model, _ = ModelStore(spark, model_dir).load("multinomial")

    def __call__(self, tweets: DataFrame, epoch: int) -> None:
        tagged = tweets.where("posted_at is not null").select("tweet_id", utc_day(F.col("posted_at")).alias("day"), hashtags(F.col("tweet")).alias("hashtags"), F.col("tweet").alias("text"))
        tagged = tagged.where(F.size("hashtags") > 0).dropDuplicates(TWEET_KEY)
        vectors = vectors_of(tagged, TWEET_KEY, self.lexicon, self.width, ("day", "hashtags"), partitioned=True)
        scored = bayes.multinomial_predict(bayes.multinomial_inputs(vectors), [*TWEET_KEY, "day", "hashtags"], self.model, self.width)
        write_part(scored.drop("margin"), f"{self.path}/epoch={epoch}")

    def trend(self) -> DataFrame:
        """Per hashtag and day with tweets: their number, the positive share, and both for the week before."""
        return trend(read_or_empty(self.spark, self.path, SCORED).dropDuplicates(TWEET_KEY))


def trend(scored: DataFrame) -> DataFrame:
    """``hashtag, day, n_tweets, share_positive, n_before, share_before`` of distinct scored tweets.

    A window holds the days of one hashtag, however many tweets have it.
    """
    days = scored.select(F.explode("hashtags").alias("hashtag"), "day", "prediction").groupBy("hashtag", "day").agg(
        F.count("*").alias("n_tweets"), F.count_if(F.col("prediction") == 4).alias("n_positive"))
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    return days.withColumns({"n_before": earlier("n_tweets"), "positive_before": earlier("n_positive")}).select(
        "hashtag", "day", "n_tweets", (F.col("n_positive") / F.col("n_tweets")).alias("share_positive"),
        "n_before", F.try_divide("positive_before", "n_before").alias("share_before"))

"""Text analytics: extractive summaries of long posts and community sentiment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.numbers import SCORE_DECIMALS, score_desc, wilson_lower_bound
from feedlake.functions.text import has_text, null_to_empty, terms
from feedlake.functions.times import truncate_to_week
from feedlake.operators.joins import lookup_join
from feedlake.operators.picks import get_last_rows, latest_posts
from feedlake.schemas import POSTS
from feedlake.sources.tables import read_snapshots
from feedlake.sources.workspace import checkpoint, counted, publish

# Default English sentiment lexicons. Pass custom word lists for other languages.
FRIENDLY_WORDS = tuple(
    """amazing appreciate awesome beautiful brilliant congrats congratulations enjoy enjoyed
    excellent fantastic friendly fun glad good grateful great happy helpful inspiring love loved
    lovely nice perfect proud recommend thank thanks useful welcome wonderful""".split()
)
HOSTILE_WORDS = tuple(
    """angry awful clueless disgrace disgusting dumb fraud garbage hate hated horrible idiot idiots
    liar liars loser losers moron morons nasty pathetic ridiculous scam scum stupid terrible toxic
    trash troll useless worst worthless""".split()
)

# Sentence boundaries: whitespace after terminal punctuation, CJK terminal punctuation or a newline.
_SENTENCE_END = r"(?U)(?<=[.!?])\s+|(?<=[。！？])|\n"

# Neutral pseudo-count added to the denominator of the vote and word polarity scores.
_SMOOTHING = 4


def summarize_posts(
    posts: DataFrame, min_body_length: int = 500, max_length: int = 240
) -> DataFrame:
    """Build an extractive `summary` of at most `max_length` characters for each long post.

    The full body is split into passages: sentences, or chunks of overlong sentences. Each term's
    TF-IDF weight is credited only to the densest passage containing it, so redundant passages add
    no gain. The highest-gain passages that fit are concatenated in their original order.
    """
    latest = latest_posts(posts, null_to_empty("title").alias("title"), "body")
    long_posts, num_posts = counted(
        latest.where((F.length("body") >= min_body_length) & has_text("body"))
    )
    passage_cols = ["post_id", "turn", "passage"]
    passage_terms = (
        long_posts.select(
            "post_id", F.posexplode(_split_passages("body", max_length // 2 - 1))
        )
        .toDF(*passage_cols)
        .withColumn("term", F.explode_outer(F.array_distinct(terms("passage"))))
        .join(_compute_tfidf(long_posts, num_posts), ["post_id", "term"], "left")
        .repartition("post_id")
    )

    passage_window = Window.partitionBy("post_id", "turn")
    density = F.round(
        F.sum("weight").over(passage_window)
        / F.sqrt(F.count("*").over(passage_window)),
        SCORE_DECIMALS,
    )
    density_window = Window.partitionBy("post_id", "term").orderBy(
        F.desc("density"), "turn"
    )
    gain_window = Window.partitionBy("post_id").orderBy(score_desc("gain"), "turn")
    summaries = (
        passage_terms.withColumn("density", density)
        .withColumn(
            "gain", F.when(F.row_number().over(density_window) == 1, F.col("weight"))
        )
        .groupBy(*passage_cols)
        .agg(F.sum("gain").alias("gain"))
        .withColumn("used", F.sum(F.length("passage") + 1).over(gain_window) - 1)
        .where(f"used <= {max_length} AND (gain > 0 OR used = length(passage))")
        .groupBy("post_id")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list((turn, passage))).passage, ' ') summary"
            )
        )
    )
    post_metadata = long_posts.selectExpr(
        "post_id", "title", "bigint(length(body)) AS body_length"
    )
    return post_metadata.join(summaries, "post_id")


def post_summaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an extractive summary of every long post, for previews and digests."""
    summaries = summarize_posts(read_snapshots(spark, data_dir, POSTS))
    return publish(summaries, out_dir, "post_summaries")


def compute_weekly_sentiment(
    posts: DataFrame,
    friendly_words: Sequence[str] = FRIENDLY_WORDS,
    hostile_words: Sequence[str] = HOSTILE_WORDS,
    max_negative_share: float = 0.3,
    site_share_multiplier: float = 1.5,
) -> DataFrame:
    """Compute mean post sentiment, from -1 to 1, by community and week of first listing.

    `tone` is a post's lexicon polarity and `reception` is its vote polarity. `mood` is their mean,
    falling back to `reception` when no lexicon words match (e.g. in other languages). `basis`
    records whether a week uses 'votes' or 'votes and words'. `is_hostile` is set when the 99%
    Wilson lower bound of the negative post share exceeds `max_negative_share` or
    `site_share_multiplier` times `site_share`. One or two negative posts are treated as noise.
    """

    def compute_polarity(positive: Column, negative: Column) -> Column:
        return (positive - negative) / (positive + negative + _SMOOTHING)

    def count_matches(words: Sequence[str]) -> Column:
        return F.size(F.filter("terms", lambda term: term.isin(*words)))

    votes = [F.greatest(F.col(name), F.lit(0.0)) for name in ("upvotes", "downvotes")]
    friendly_count = F.col("kind")
    hostile_count = F.col("harsh")
    post_sentiment = (
        get_last_rows(
            posts.where("post_id > 0"),
            ["post_id"],
            [
                "community_name",
                "title",
                "body",
                compute_polarity(*votes).alias("reception"),
            ],
            truncate_to_week(F.min("fetched_at")).alias("week_start"),
        )
        .where(has_text("community_name"))
        .withColumn("terms", terms(F.concat_ws(" ", "title", "body")))
        .withColumns(
            {
                "kind": count_matches(friendly_words),
                "harsh": count_matches(hostile_words),
            }
        )
        .withColumn(
            "tone",
            F.when(
                friendly_count + hostile_count > 0,
                compute_polarity(friendly_count, hostile_count),
            ),
        )
        .withColumn("mood", F.expr("coalesce((tone + reception) / 2, reception)"))
    )
    share_lower_bound = wilson_lower_bound("negative_posts", "posts", z=2.58)
    weekly = checkpoint(
        post_sentiment.groupBy("community_name", "week_start")
        .agg(
            F.count("*").alias("posts"),
            F.expr("count_if(mood < 0) AS negative_posts"),
            *[F.avg(name).alias(name) for name in ("tone", "reception", "mood")],
        )
        .withColumn("negative_share", F.col("negative_posts") / F.col("posts"))
        .withColumn("basis", F.expr("if(tone IS NULL, 'votes', 'votes and words')"))
    )
    site_baseline = weekly.groupBy("week_start").agg(
        F.expr("sum(negative_posts) / sum(posts) AS site_share")
    )
    threshold = F.least(
        F.lit(max_negative_share), site_share_multiplier * F.col("site_share")
    )
    is_hostile = (share_lower_bound > threshold) & (F.col("negative_posts") > 2)
    with_baseline = weekly.join(site_baseline, "week_start")
    return with_baseline.select(
        *weekly.columns, "site_share", is_hostile.alias("is_hostile")
    )


def community_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly post sentiment for each community and flag hostile communities."""
    return compute_weekly_sentiment(read_snapshots(spark, data_dir, POSTS))


def _compute_tfidf(posts: DataFrame, num_posts: int) -> DataFrame:
    """Compute the TF-IDF weight of each term in each post's title and body."""
    term_counts = (
        posts.select(
            "post_id", F.explode(terms(F.concat_ws(" ", "title", "body"))).alias("term")
        )
        .groupBy("post_id", "term")
        .count()
    )
    idf = term_counts.groupBy("term").agg(
        F.ln((num_posts + 1) / F.count("*")).alias("idf")
    )
    weight = F.expr("ln(1 + count) * idf AS weight")
    return lookup_join(term_counts, idf, ["term"]).select("post_id", "term", weight)


def _split_passages(text_col: str, max_length: int) -> Column:
    """Split text into distinct sentences in order, chunking long ones at whitespace if possible."""
    chunk_pattern = (
        rf"(?Us)\S(?:.{{0,{max_length - 2}}}\S)?(?=\s|\z)|\S{{{max_length}}}"
    )
    sentences = F.split(text_col, _SENTENCE_END)
    chunks = F.transform(
        sentences,
        lambda sentence: F.regexp_extract_all(sentence, F.lit(chunk_pattern), 0),
    )
    return F.array_distinct(F.flatten(chunks))

"""Report jobs over the relational article table: authors, words, lags, duplicates, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_mart.functions import lexicons
from article_mart.operators import duplicates, sampling, sketches, stories
from article_mart.plans import articles as article_plans
from article_mart.session import run_dir, use_utc
from article_mart.sources.tables import read_articles, read_feeds

SAMPLE_SEED = 7


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_articles(spark, folder)


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: articles, outlets, first and last publication, labels."""
    return article_plans.author_activity(_articles(spark, folder))


def author_tone_vs_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Per author and slug: label shares next to the slug's, for authors with five or more articles."""
    return article_plans.author_tone_vs_outlet(_articles(spark, folder), 5)


def top_authors_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each slug's three most prolific authors."""
    return article_plans.top_authors_per_source(_articles(spark, folder), 3)


def lexicon_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon word: articles containing it and their labels."""
    return article_plans.lexicon_word_frequency(_articles(spark, folder))


def lexicon_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per word outside the lexicon: articles using it, their labels and tone."""
    return article_plans.lexicon_word_candidates(_articles(spark, folder))


def monthly_trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: the twenty words whose use rose most against the month before."""
    return article_plans.trending_words(_articles(spark, folder))


def relabel_with_wider_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Widen the lexicon by words that lean one way and label every article by both."""
    articles = _articles(spark, folder)
    location = run_dir(spark, "wider-lexicon")
    lexicons.widened_lexicon(article_plans.lexicon_word_candidates(articles)).write.parquet(location)
    return lexicons.relabelled(articles, spark.read.parquet(location))


def syndication_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of outlets: shared stories that one published first, the other's lag and changes of tone."""
    return stories.syndication_flow(_articles(spark, folder))


def source_lexicon_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per slug, month and lexicon word: articles containing it, share and change."""
    return article_plans.source_lexicon_drift(_articles(spark, folder))


def neutral_label_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per slug: neutral articles with no lexicon word and with tied hits."""
    return article_plans.neutral_label_breakdown(_articles(spark, folder))


def headline_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per slug: how often the headline's label matches the whole text's."""
    return article_plans.headline_label_agreement(_articles(spark, folder))


def publish_to_load_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per slug: publication-to-insert lag in hours."""
    return article_plans.publish_to_load_lag(_articles(spark, folder))


def title_length_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Headline and body lengths per label."""
    return article_plans.title_length_by_sentiment(_articles(spark, folder))


def duplicate_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Urls stored more than once."""
    return duplicates.duplicate_urls(_articles(spark, folder))


def dedupe_articles_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """One article per url plus every article without one."""
    return duplicates.dedupe_by_url(_articles(spark, folder))


def repeated_article_report(spark: SparkSession, folder: str) -> DataFrame:
    """Articles inserted more than once."""
    return duplicates.repeated_articles(_articles(spark, folder))


def source_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Slugs carried with more than one name."""
    return duplicates.source_name_conflicts(_articles(spark, folder))


def approx_distinct_authors_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per slug."""
    return sketches.distinct_authors_by_source(_articles(spark, folder))


def approx_content_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated body-length quantiles per label."""
    return sketches.content_length_quantiles(_articles(spark, folder))


def approx_top_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent headline words."""
    return sketches.top_title_words(_articles(spark, folder), 50)


def approx_daily_distinct_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct landed urls per delivery day."""
    use_utc(spark)
    feed, legacy = read_feeds(spark, folder)
    lines = feed.select("export_file", "url").unionByName(legacy.select("export_file", "url"))
    return sketches.daily_distinct_urls(lines)


def stratified_sample_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """About one article in a hundred from each label, reproducibly."""
    return sampling.stratified_sample(_articles(spark, folder), 0.01, SAMPLE_SEED)


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Articles grouped into stories by shared url or headline."""
    from article_mart.operators.stories import story_clusters as clusters

    return clusters(_articles(spark, folder))


def source_similarity_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Outlets grouped through the stories they share."""
    from article_mart.operators.stories import source_similarity_graph as graph

    return graph(_articles(spark, folder))


def near_duplicate_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of articles whose bodies are near copies."""
    from article_mart.operators.near_duplicates import near_duplicate_pairs

    return near_duplicate_pairs(_articles(spark, folder))


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Topics from article wording, with the label mix of each."""
    from article_mart.operators import models

    articles = _articles(spark, folder)
    return models.topic_report(models.fit_topics(articles), articles)


def learned_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the lexicon labels of the article table, score the landed lines."""
    from article_mart.operators import models
    from article_mart.sources.exports import prepared_rows

    rows = models.training_rows(_articles(spark, folder)).checkpoint(eager=True)
    model = models.fit_classifier(rows.where(~F.col("held_out")))
    feed, legacy = read_feeds(spark, folder)
    return models.score_lines(model, prepared_rows(feed, legacy))


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Bylines stored under several spellings."""
    return article_plans.author_name_variants(_articles(spark, folder))

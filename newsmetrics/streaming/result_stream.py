"""Keep the result table current from the observation and archive streams together.

Both inputs are read by one streaming query (their union), so one
checkpoint covers both and no two writers race on the result table.  Each
micro-batch:

1. lands its kept observations and its candidate news rows (articles that
   name a watched country and a topic, with their archive period) in
   landing tables partitioned by month and micro-batch id, so a replayed
   batch overwrites its own partitions with the same rows;
2. adds the batch's country-months to the key table (countries x months);
3. collects the country-days the batch can change: days of its
   observations, days of its news rows, and the days of every landed news
   row whose (country, period) key the batch introduced;
4. recomputes those days from all landed rows and stores them as a layer of
   their own; the rows of other days are not written.  ``current_result`` reads
   each day from its newest layer, ``compact_result`` folds the layers into one.

Because every step reads all data seen so far and replaces whole
country-days, the final table equals the batch build whatever the order or
batching of the two streams.  Kept observations with a NULL country code
are left out (as the metrics stream quarantines them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newsmetrics import schemas
from newsmetrics.config import MetricsParams, NewsParams, ResultParams
from newsmetrics.operators.articles import filter_topics, tag_articles
from newsmetrics.operators.common import broadcast_if_bounded
from newsmetrics.operators.enrich import build_result
from newsmetrics.operators.metrics import daily_sums, filter_countries_dates
from newsmetrics.plans.tables import ensure_table, newest_layer, overwrite_partitions, replace_table
from newsmetrics.sources.archive import article_occurrences
from newsmetrics.streaming.streams import create_partitioned, merge_by_key, trigger_settings

OBS_LANDING = T.StructType([
    T.StructField("country_name", T.StringType()), T.StructField("country_code", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("new_confirmed", T.LongType()),
    T.StructField("new_deceased", T.LongType()), T.StructField("new_persons_vaccinated", T.LongType()),
    T.StructField("month", T.StringType()), T.StructField("batch_id", T.LongType())])

NEWS_LANDING = T.StructType([
    *[f for f in schemas.NEWS.fields if f.name != "created_at"],
    T.StructField("period_year", T.IntegerType()), T.StructField("period_month", T.IntegerType()),
    T.StructField("month", T.StringType()), T.StructField("batch_id", T.LongType())])

KEYS = T.StructType([T.StructField("country_name", T.StringType()),
                     T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                     T.StructField("part", T.StringType())])

RESULT_STREAM = T.StructType([*schemas.RESULT.fields, T.StructField("batch_id", T.LongType())])
DAY = ("country_name", "date")

OBS_COLUMNS = ["country_name", "country_code", "date", "new_confirmed", "new_deceased",
               "new_persons_vaccinated"]
PAGE_COLUMNS = [f.name for f in schemas.ARCHIVE_PAGES.fields]


def _watched_keys(spark: SparkSession, params: MetricsParams) -> DataFrame:
    """Every watched country for every month of the date range: candidates are tagged against these.

    The set is built from the parameters (countries x months), not from data.
    """
    from newsmetrics.config import months_in_range

    pairs = [F.struct(F.lit(c).alias("country_name"), F.lit(y).alias("year"), F.lit(m).alias("month"))
             for c in params.countries for y, m in months_in_range(params.date_from, params.date_to)]
    return spark.range(1).select(F.explode(F.array(*pairs)).alias("k")).select("k.*")


def start_result_stream(observations: DataFrame, pages: DataFrame, names: dict[str, str], checkpoint: str,
                        metrics_params: MetricsParams = MetricsParams(),
                        news_params: NewsParams = NewsParams(),
                        result_params: ResultParams = ResultParams(), trigger: dict | None = None) -> StreamingQuery:
    """Start the combined stream; ``names`` maps obs, news, keys and result to table names."""
    spark = observations.sparkSession
    create_partitioned(spark, names["obs"], OBS_LANDING, ["month", "batch_id"])
    create_partitioned(spark, names["news"], NEWS_LANDING, ["month", "batch_id"])
    create_partitioned(spark, names["keys"], KEYS, ["part"])
    ensure_table(spark, names["result"], RESULT_STREAM, ["batch_id"], dynamic_partitions=True)
    candidates = _watched_keys(spark, metrics_params).checkpoint()

    both = (observations.select(F.lit("obs").alias("kind"), *OBS_COLUMNS)
            .unionByName(pages.select(F.lit("page").alias("kind"), *PAGE_COLUMNS),
                         allowMissingColumns=True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches run on the stream's own session; read tables through
        # it so refreshes after each overwrite are seen.
        spark = batch.sparkSession
        batch = batch.checkpoint()
        obs = filter_countries_dates(batch.where(F.col("kind") == "obs").select(*OBS_COLUMNS),
                                     metrics_params).where(F.col("country_code").isNotNull())
        obs = obs.withColumn("month", F.date_format("date", "yyyy-MM"))
        page_rows = batch.where(F.col("kind") == "page").select(*PAGE_COLUMNS)
        tagged = tag_articles(filter_topics(article_occurrences(page_rows), news_params), candidates)
        news = _news_with_period(tagged).where(F.col("published_at").isNotNull()).withColumn(
            "month", F.date_format("published_at", "yyyy-MM"))
        obs = obs.checkpoint()
        news = news.checkpoint()
        overwrite_partitions(obs.withColumn("batch_id", F.lit(batch_id).cast("long")), names["obs"])
        overwrite_partitions(news.withColumn("batch_id", F.lit(batch_id).cast("long")), names["news"])

        new_keys = obs.select("country_name", F.year("date").alias("year"), F.month("date").alias("month"))
        merge_by_key(new_keys.distinct().withColumn("part", F.lit("all")), names["keys"],
                     ["country_name", "year", "month"])
        keys = spark.table(names["keys"]).select("country_name", "year", "month")

        landed_news = spark.table(names["news"])
        days = (obs.select("country_name", "date")
                .unionByName(news.select("country_name", F.to_date("published_at").alias("date")))
                .unionByName(landed_news.join(
                    broadcast_if_bounded(new_keys.distinct().select(
                        "country_name", F.col("year").alias("period_year"),
                        F.col("month").alias("period_month"))),
                    ["country_name", "period_year", "period_month"], "left_semi")
                    .select("country_name", F.to_date("published_at").alias("date")))
                .distinct()).checkpoint()
        if days.limit(1).count() == 0:
            return
        touched = broadcast_if_bounded(days)
        months = [r[0] for r in days.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
        metrics = daily_sums(spark.table(names["obs"]).where(F.col("month").isin(months))
                             .join(touched, ["country_name", "date"], "left_semi"))
        day_news = (landed_news.where(F.col("month").isin(months))
                    .withColumn("date", F.to_date("published_at"))
                    .join(touched, ["country_name", "date"], "left_semi")
                    .join(broadcast_if_bounded(keys.select(
                        "country_name", F.col("year").alias("period_year"),
                        F.col("month").alias("period_month"))),
                        ["country_name", "period_year", "period_month"], "left_semi"))
        result = build_result(metrics, day_news, result_params.slots)
        # A repeated micro-batch overwrites its own layer.
        overwrite_partitions(result.withColumn("batch_id", F.lit(batch_id).cast("long")), names["result"])

    return (both.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**trigger_settings(trigger)).start())


def current_result(spark: SparkSession, table: str) -> DataFrame:
    """The result as of the last micro-batch: each country-day from its newest layer."""
    return newest_layer(spark.table(table), DAY, "batch_id").select(*[f.name for f in schemas.RESULT.fields])


def compact_result(spark: SparkSession, table: str) -> int:
    """Fold all layers into one while the stream is stopped, for when reads grow slow; return the row count."""
    # Any later micro-batch, and a repetition of the last one, comes after the folded layer.
    folded = current_result(spark, table).withColumn("batch_id", F.lit(-1).cast("long"))
    return replace_table(folded, table, RESULT_STREAM, ["batch_id"], dynamic_partitions=True)


def _news_with_period(tagged: DataFrame) -> DataFrame:
    from newsmetrics.functions.jsonfields import article_variant, long_field, string_field, text_field
    from newsmetrics.functions.timeparse import parse_offset_time

    parsed = tagged.select("country_name", "period_year", "period_month",
                           article_variant(F.col("doc")).alias("__v"))
    v = F.col("__v")
    fields = parsed.select(
        "country_name", "period_year", "period_month",
        text_field(v, "$.abstract").alias("abstract"), text_field(v, "$.snippet").alias("snippet"),
        text_field(v, "$.byline.original").alias("author"), long_field(v, "$.word_count").alias("word_count"),
        string_field(v, "$.pub_date").alias("__pub_date"))
    return fields.select("country_name", "abstract", "snippet", "author", "word_count",
                         parse_offset_time(F.col("__pub_date")).alias("published_at"),
                         "period_year", "period_month")


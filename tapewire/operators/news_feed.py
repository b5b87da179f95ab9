"""Parse and validate news feed JSON responses and archived articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    length,
    lit,
    posexplode_outer,
    struct,
    to_json,
    try_variant_get,
    unix_seconds,
    when,
)

from tapewire.functions import variants
from tapewire.functions.aggregates import sum_columns
from tapewire.functions.times import from_epoch_seconds, utc_date
from tapewire.operators.dedup import deduplicate_by_key
from tapewire.runtime import checkpoint_to_shared_dir, repartition_for_parallelism
from tapewire.schemas import MAX_CATEGORY_LENGTH, MAX_SOURCE_LENGTH, MAX_SYMBOL_LENGTH

# Arrival order: poll time, response sequence number, then position within the response.
ARRIVAL_ORDER = ("polled_at", "seq", "pos")

# The JSON field that records which symbol an article was fetched for, and its fallback.
SYMBOL_FIELD = "_symbol"
UNKNOWN_SYMBOL = "UNKNOWN"

OPTIONAL_TEXT_FIELDS = ("summary", "source", "url", "category")


def _reject_reason() -> Column:
    too_long = (
        (length("symbol") > MAX_SYMBOL_LENGTH)
        | (length("source") > MAX_SOURCE_LENGTH)
        | (length("category") > MAX_CATEGORY_LENGTH)
    )
    return (
        when(col("article_id").isNull(), "missing_id")
        .when(coalesce("headline", lit("")) == "", "missing_headline")
        .when(col("published_at").isNull(), "bad_time")
        .when(too_long, "too_long")
    )


def _with_article_fields(df: DataFrame) -> DataFrame:
    typed = variants.with_columns_once(
        df,
        article_id=variants.integer_field("article", "id"),
        headline=variants.string_field("article", "headline"),
        epoch_seconds=variants.integer_field("article", "datetime"),
    )
    optional_cols = {
        name: variants.field_or_default("article", name, "string", lit(""))
        for name in OPTIONAL_TEXT_FIELDS
    }
    articles = typed.withColumns(
        {"published_at": from_epoch_seconds(col("epoch_seconds")), **optional_cols}
    )
    return articles.withColumn("reason", _reject_reason())


def has_required_fields(reason: Column | None = None) -> Column:
    """Check whether an article has an id, headline and timestamp, ignoring length limits."""
    reason = col("reason") if reason is None else reason
    return reason.isNull() | (reason == "too_long")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per article occurrence, with its `pos` and any rejection `reason`.

    A response without articles yields one row with a null `pos`. If it isn't a JSON array, its raw
    text is kept in `unreadable`.
    """
    articles = try_variant_get("answer", "$", "array<variant>")
    parsed = variants.with_parsed_json(
        repartition_for_parallelism(responses, "seq"), "value", "answer"
    ).select(
        "seq",
        "polled_at",
        "symbol",
        when(articles.isNull(), col("value")).alias("unreadable"),
        articles.alias("articles"),
    )
    exploded = parsed.select("*", posexplode_outer("articles").alias("pos", "article"))
    return _with_article_fields(exploded.drop("articles"))


def with_raw_json(articles: DataFrame) -> DataFrame:
    """Add the whole article as JSON text, tagged with the symbol it was fetched for."""
    tagged_json = variants.set_json_fields("article", {SYMBOL_FIELD: col("symbol")})
    return articles.withColumn("raw_json", tagged_json)


def first_copies(parsed: DataFrame) -> DataFrame:
    """Deduplicate by poll and article id, keeping the first occurrence even if it is invalid."""
    articles_with_id = parsed.where(col("article_id").isNotNull())
    return deduplicate_by_key(
        articles_with_id, ["polled_at", "article_id"], ARRIVAL_ORDER
    )


def get_accepted_articles(parsed: DataFrame) -> DataFrame:
    """Return each poll's accepted articles. Those with a `reason` exceed the raw table's length limits."""
    accepted = first_copies(parsed).where(has_required_fields())
    return (
        with_raw_json(accepted)
        .withColumns(
            {"ingest_date": utc_date("polled_at"), "ingested_at": col("polled_at")}
        )
        .drop("article", "unreadable")
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return unparseable responses (with `pos` -1) and rejected articles.

    `hidden_copies` counts the valid duplicates dropped because the rejected article arrived first.
    """
    is_unreadable = col("unreadable").isNotNull()
    occurrence = struct(
        "seq",
        coalesce("pos", lit(-1)).alias("pos"),
        "symbol",
        when(is_unreadable, "unreadable_response")
        .otherwise(col("reason"))
        .alias("reason"),
        when(
            col("reason").isNotNull(), coalesce("unreadable", to_json("article"))
        ).alias("payload"),
    )
    # Rows without an id can't be deduplicated, so give each one a unique grouping key.
    fallback_key = when(col("article_id").isNull(), struct("seq", "pos")).alias("alone")
    return (
        parsed.where(is_unreadable | col("pos").isNotNull())
        .groupBy("polled_at", "article_id", fallback_key)
        .agg(
            F.min(occurrence).alias("first"),
            count_if(isnull("reason")).alias("hidden_copies"),
        )
        .where(col("first.reason").isNotNull())
        .select("polled_at", "article_id", "first.*", "hidden_copies")
    )


def parse_archive(entries: DataFrame) -> DataFrame:
    """Parse archive entries into article fields, with a `reason` for those that can't be restored.

    `symbol` is read from the JSON body; the entry's original `symbol` is renamed to `folder_symbol`.
    """
    body_symbol = coalesce(
        variants.field("article", SYMBOL_FIELD, "string"), lit(UNKNOWN_SYMBOL)
    )
    parsed = (
        variants.with_parsed_json(entries, "body", "article")
        .withColumnRenamed("symbol", "folder_symbol")
        .withColumn("symbol", body_symbol)
    )
    is_readable = variants.is_object("body", "article")
    return _with_article_fields(parsed).withColumn(
        "reason", when(is_readable, col("reason")).otherwise("unreadable_body")
    )


def get_earliest_archive_entries(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each article's first valid archive entry in polling order."""
    symbol_order = watchlist.groupBy("symbol").agg(
        F.min("list_order").alias("list_order")
    )
    valid_entries = (
        parsed.where(col("reason").isNull())
        .drop("article")
        .join(symbol_order, "symbol", "left")
    )
    order_cols = ["ingest_date", asc_nulls_last("list_order"), "object_key"]
    return deduplicate_by_key(valid_entries, ["article_id"], order_cols)


def find_unarchived_articles(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Return stored articles that have no readable archive entry, formatted for archiving.

    Stored columns override the fields in `raw_json`, so an article can be restored even if its
    original JSON is missing.
    """
    fields = {
        "id": col("article_id"),
        "datetime": unix_seconds("published_at"),
        SYMBOL_FIELD: col("symbol"),
    }
    fields |= {name: col(name) for name in ("headline", *OPTIONAL_TEXT_FIELDS)}
    unarchived = stored.join(
        parse_archive(entries).select("article_id").distinct(),
        "article_id",
        "left_anti",
    )
    return variants.with_parsed_json(unarchived, "raw_json", "article").select(
        "article_id",
        "symbol",
        col("ingested_at").alias("polled_at"),
        utc_date("ingested_at").alias("ingest_date"),
        variants.set_json_fields("article", fields).alias("raw_json"),
    )


def audit_archive_entries(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Validate each entry against the raw table's constraints and reconcile it with the stored article."""
    validation_error = when(col("reason") == "unreadable_body", "unreadable").when(
        ~has_required_fields(), col("reason")
    )
    for name, max_length in (
        (SYMBOL_FIELD, MAX_SYMBOL_LENGTH),
        ("source", MAX_SOURCE_LENGTH),
        ("category", MAX_CATEGORY_LENGTH),
    ):
        too_long = length(variants.string_field("article", name)) > max_length
        validation_error = validation_error.when(
            too_long, f"{name.lstrip('_')}_too_long"
        )
    content = struct("headline", "published_at")
    validated = parse_archive(entries).select(
        "object_key",
        "article_id",
        validation_error.alias("fault"),
        content.alias("own"),
    )
    stored_content = stored.select(
        "article_id", col("symbol").alias("stored_symbol"), content.alias("stored")
    )
    match_status = when(isnull("stored"), "not_stored").when(
        col("own") != col("stored"), "differs"
    )
    return validated.join(stored_content, "article_id", "left").select(
        "object_key",
        "article_id",
        coalesce("fault", match_status.otherwise("matches")).alias("verdict"),
        "stored_symbol",
    )


def _with_is_stored(df: DataFrame, stored: DataFrame) -> DataFrame:
    stored_ids = stored.select("article_id", lit(True).alias("is_stored"))
    return df.join(stored_ids, "article_id", "left").fillna({"is_stored": False})


def compute_poll_counts(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the articles received, kept, inserted and skipped per poll and symbol."""
    # Collapse duplicates to one row per article, poll and symbol.
    occurrences = checkpoint_to_shared_dir(
        parse_responses(responses)
        .groupBy("article_id", "polled_at", "symbol")
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("responses"),
            count("pos").alias("received"),
            F.min(struct("seq", "pos", "reason")).alias("first"),
        )
    )
    reason = col("first.reason")
    first_seq = F.min("first.seq").over(Window.partitionBy("article_id", "polled_at"))
    is_valid = col("is_kept") & reason.isNull()
    first_valid_poll = F.min(when(is_valid, col("polled_at"))).over(
        Window.partitionBy("article_id")
    )
    # Rows without an id are only counted. They bypass the window functions to avoid skew, since
    # every null id in the history would land in one partition.
    has_id = col("article_id").isNotNull()
    return (
        _with_is_stored(occurrences.where(has_id).repartition("article_id"), stored)
        .withColumn(
            "is_kept", (col("first.seq") == first_seq) & has_required_fields(reason)
        )
        .withColumn(
            "is_new",
            is_valid & (col("polled_at") == first_valid_poll) & ~col("is_stored"),
        )
        .unionByName(occurrences.where(~has_id), allowMissingColumns=True)
        .groupBy("polled_at", "symbol")
        .agg(
            *sum_columns("responses", "received"),
            count_if("is_kept").alias("kept"),
            count_if(col("is_kept") & ~is_valid).alias("too_long"),
            count_if("is_new").alias("inserted"),
            count_if(is_valid & ~col("is_new")).alias("skipped"),
        )
    )


def compute_lookback_yield(
    responses: DataFrame, stored: DataFrame, lookback_days: int
) -> DataFrame:
    """Count returned and new articles by poll date, symbol and age in days."""
    poll_date = utc_date("polled_at")
    occurrences = (
        parse_responses(responses)
        .where(col("article_id").isNotNull() & col("published_at").isNotNull())
        .groupBy(
            "article_id",
            poll_date.alias("poll_date"),
            "symbol",
            datediff(poll_date, utc_date("published_at")).alias("age_days"),
        )
        .agg(count("*").alias("copies"), F.min(struct(*ARRIVAL_ORDER)).alias("first"))
    )
    is_first = col("first") == F.min("first").over(Window.partitionBy("article_id"))
    in_range = col("age_days").between(0, lookback_days)
    return (
        _with_is_stored(occurrences, stored)
        .withColumn("is_new", is_first & ~col("is_stored"))
        .groupBy("poll_date", "symbol", "age_days", in_range.alias("in_range"))
        .agg(*sum_columns("copies"), count_if("is_new").alias("new_articles"))
    )

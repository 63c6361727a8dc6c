"""Price jobs: landed vendor quotes to the eight-column history, archive merge, window and documents.

The history table has the key (uuid, price_date, source, provider,
price_type, finish) plus price and currency.  It is stored partitioned by
``price_date``, so a day is replaced atomically by dynamic partition
overwrite and the 90-day window reads only the partitions it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.functions import expressions as X
from cardfolio.operators import items as I
from cardfolio.operators import ordering as O
from cardfolio.plans import items as P
from cardfolio.session import cut_lineage, work_dir
from cardfolio.sources.tables import SCHEMAS, Tables

KEY = ["uuid", "price_date", "source", "provider", "price_type", "finish"]
HISTORY_COLUMNS = [*KEY, "price", "currency"]
QUOTE_KEY = ["provider", "source_id", "finish", "price_kind", "quote_date"]
QUOTE_COLUMNS = [*QUOTE_KEY, "price", "currency", "received_at"]


def typed_quotes(feed: DataFrame) -> DataFrame:
    """Parse landed quote rows: price from text or integer cents, normalised finish and currency.

    Rows whose price is missing, unparseable or not above 0 get a null price
    (the caller drops them); ``_bad_price`` marks text that failed to parse.
    """
    parsed = X.parse_money("price_text")
    cents = F.when(F.col("price_cents") > 0, F.col("price_cents") / F.lit(100.0))
    price = F.when(F.col("provider") == "pennypool", cents).otherwise(parsed)
    finish = F.coalesce(F.lower(F.trim(F.col("sub_type"))), F.lit("normal"))
    return feed.select(
        "provider", "source_id", finish.alias("finish"), "price_kind", "quote_date",
        F.when(price > 0, price).alias("price"), F.upper("currency").alias("currency"), "received_at", "quantity",
        ((F.col("provider") != "pennypool") & F.col("price_text").isNotNull() & parsed.isNull()).alias("_bad_price"))


def latest_quotes(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per quote key: greatest ``received_at``, ties to the greater price."""
    valid = typed.filter(F.col("price").isNotNull())
    best = O.keep_best(valid, QUOTE_KEY, [F.col("received_at").desc(), F.col("price").desc()])
    return best.select(*QUOTE_COLUMNS, *keep)


def parse_quotes(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed landed quotes reduced to the latest receipt per quote key."""
    return latest_quotes(typed_quotes(feed), keep)


def quote_parse_report(feed: DataFrame) -> DataFrame:
    """Per provider: landed rows, rows whose price text does not parse, rows dropped for no positive price,
    and quotes kept after keeping the latest receipt per quote key.

    One pass over the typed rows (partial aggregation per provider) plus the
    kept-quote count from the latest-quote plan.
    """
    t = typed_quotes(feed)
    counts = t.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_bad_price")).cast("bigint").alias("n_unparseable"),
        F.count_if(F.col("price").isNull()).cast("bigint").alias("n_dropped"))
    kept = latest_quotes(t).groupBy("provider").agg(F.count(F.lit(1)).alias("n_quotes"))
    return counts.join(kept, "provider", "left").select(
        "provider", "n_rows", "n_unparseable", "n_dropped", F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"))


def quote_parse_counts(spark: SparkSession, base: str) -> DataFrame:
    """The parse report of the landed quote feed of ``base``."""
    return quote_parse_report(Tables(spark, base).price_feed)


def parse_vendor_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Typed latest quote per (provider, source id, finish, kind, date)."""
    return parse_quotes(Tables(spark, base).price_feed)


def to_history(df: DataFrame, source: str = "paper") -> DataFrame:
    """Typed quotes with a ``uuid`` in the eight-column history layout."""
    return df.select(
        "uuid", F.date_format("quote_date", "yyyy-MM-dd").alias("price_date"), F.lit(source).alias("source"),
        "provider", F.col("price_kind").alias("price_type"), "finish", "price", "currency")


def finish_for_item(finish: F.Column, finishes: F.Column) -> F.Column:
    """Non-normal quotes are ``etched`` for items offering etched but not foil, else ``foil``."""
    etched_only = F.coalesce(F.array_contains(finishes, "etched") & ~F.array_contains(finishes, "foil"), F.lit(False))
    return F.when(finish == "normal", F.lit("normal")).when(etched_only, F.lit("etched")).otherwise(F.lit("foil"))


def market_prices(quotes: DataFrame, items: DataFrame, provider: str = "northmarket") -> DataFrame:
    """One vendor's product-id quotes mapped to every item with that product; lowest product id wins a key.

    The join is on the product id; AQE splits a hot product (one product can
    carry a large share of quotes) across tasks.
    """
    q = quotes.filter(F.col("provider") == provider).withColumn("_pid", F.col("source_id").try_cast("bigint"))
    it = items.select(I.printing_uuid("id").alias("uuid"), F.col("market_product_id").alias("_pid"), F.col("finishes").alias("_fin"))
    j = q.join(it, "_pid").withColumn("finish", finish_for_item(F.col("finish"), F.col("_fin")))
    h = j.select("*", F.date_format("quote_date", "yyyy-MM-dd").alias("price_date"), F.lit("paper").alias("source"),
                 F.col("price_kind").alias("price_type"))
    best = O.keep_best(h, KEY, [F.col("_pid").asc(), F.col("price").desc()])
    return best.select(*HISTORY_COLUMNS)


def vendor_price_priority(spark: SparkSession, base: str) -> DataFrame:
    """Market prices of the product-id vendor mapped to built uuids."""
    t = Tables(spark, base)
    return market_prices(parse_quotes(t.price_feed), P.current(spark, base))


def cents_and_trend(quotes: DataFrame, items: DataFrame) -> DataFrame:
    """Integer-cents quotes keyed by printing id, and euro trends keyed by the euro market id."""
    cents = quotes.filter(F.col("provider") == "pennypool").withColumn("uuid", I.printing_uuid("source_id"))
    cents = to_history(cents)
    eu = quotes.filter(F.col("provider") == "euromart").withColumn("_eid", F.col("source_id").try_cast("bigint"))
    it = items.select(I.printing_uuid("id").alias("uuid"), F.col("eu_market_id").alias("_eid"), F.col("finishes").alias("_fin"))
    eu = eu.join(it, "_eid")
    etched_only = F.coalesce(F.array_contains("_fin", "etched") & ~F.array_contains("_fin", "foil"), F.lit(False))
    eu = eu.withColumn("finish", F.when((F.col("finish") == "foil") & etched_only, F.lit("etched")).otherwise(F.col("finish")))
    both = cents.unionByName(to_history(eu)).filter(F.col("price") > 0)
    return O.keep_best(both, KEY, [F.col("price").desc()]).select(*HISTORY_COLUMNS)


def cents_and_trend_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """Integer-cents and euro-trend vendor prices mapped to built uuids."""
    t = Tables(spark, base)
    return cents_and_trend(parse_quotes(t.price_feed), P.current(spark, base))


def listing(quotes_with_qty: DataFrame, items: DataFrame, provider: str = "cardvault") -> DataFrame:
    """Retail and buylist quotes of the listing vendor for known printings, each with price and quantity above 0."""
    q = quotes_with_qty.filter((F.col("provider") == provider) & (F.col("price") > 0) & (F.col("quantity") > 0))
    known = items.select(F.col("id").alias("source_id"))
    q = q.join(known, "source_id", "left_semi").withColumn("uuid", I.printing_uuid("source_id"))
    h = q.select(*[c for c in q.columns], F.date_format("quote_date", "yyyy-MM-dd").alias("price_date"),
                 F.lit("paper").alias("source"), F.col("price_kind").alias("price_type"))
    return O.keep_best(h, KEY, [F.col("received_at").desc(), F.col("price").desc()]).select(*HISTORY_COLUMNS)


def listing_prices(spark: SparkSession, base: str) -> DataFrame:
    """Listing-vendor retail and buylist prices of known printings, with price and quantity above 0."""
    t = Tables(spark, base)
    return listing(parse_quotes(t.price_feed, keep=("quantity",)), P.current(spark, base))


def map_all_vendors(quotes: DataFrame, items: DataFrame) -> DataFrame:
    """Typed quotes (with quantity) of every vendor mapped to the eight-column layout and unioned."""
    return (market_prices(quotes.drop("quantity"), items)
            .unionByName(cents_and_trend(quotes.drop("quantity"), items))
            .unionByName(listing(quotes, items)))


def write_quotes(quotes: DataFrame, path: str) -> DataFrame:
    """Store typed quotes partitioned by provider and read them back.

    The landed feed is parsed once; each vendor mapping then reads only its
    provider's folder (partition pruning) instead of re-parsing the feed.
    There are few providers, so every task writes a file for each where it is.
    """
    quotes.write.mode("overwrite").partitionBy("provider").parquet(path)
    schema = "source_id string, finish string, price_kind string, quote_date date, price double, currency string, " \
             "received_at timestamp, quantity bigint, provider string"
    return quotes.sparkSession.read.schema(schema).parquet(path)


def todays_prices(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """All vendors mapped to the eight-column layout and unioned; quotes are parsed once into ``work``."""
    t = Tables(spark, base)
    quotes = write_quotes(parse_quotes(t.price_feed, keep=("quantity",)), f"{work or work_dir(spark, 'quotes')}/quotes")
    # The three vendor mappings read the same narrow item columns: stored once instead of recomputed per vendor.
    items = cut_lineage(P.current(spark, base).select("id", "market_product_id", "eu_market_id", "finishes"))
    return map_all_vendors(quotes, items)


def by_day(rows: DataFrame) -> DataFrame:
    """Deal rows out in ranges of day and uuid.

    A day fills few tasks and a large one spreads over several, and the rows of a key lie together: merging them and writing
    them by day then moves no row again.
    """
    return rows.repartitionByRange("price_date", "uuid")


def clean_archive(archive: DataFrame) -> DataFrame:
    """Archive rows with null prices dropped and repeated keys resolved to the greatest price."""
    a = archive.filter(F.col("price").isNotNull())
    return a.groupBy(*KEY).agg(F.max_by(F.struct("price", "currency"), F.struct("price", "currency")).alias("_v")) \
        .select(*KEY, "_v.price", "_v.currency")


def upsert(archive: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new rows into the archive: on the six-column key the new price and currency win.

    One aggregate over the union, which lies by day (a priority column orders
    the candidates); a rerun with the same new rows is a no-op.
    """
    a = archive.filter(F.col("price").isNotNull()).select(*HISTORY_COLUMNS, F.lit(0).alias("_prio"))
    n = new.select(*HISTORY_COLUMNS, F.lit(1).alias("_prio"))
    u = by_day(a.unionByName(n))
    return u.groupBy(*KEY).agg(F.max_by(F.struct("price", "currency"), F.struct("_prio", "price", "currency")).alias("_v")) \
        .select(*KEY, "_v.price", "_v.currency")


def merge_days(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Merge new prices into the history stored at ``path``.

    Only the days that have new prices are read, merged and replaced; the files of other days stay as they are.  The
    merged days are stored on their own first, so that a stopped run leaves the history whole and a rerun changes nothing.
    """
    new = cut_lineage(new)
    days = [row.price_date for row in new.select("price_date").distinct().collect()]  # calendar days only
    touched = F.col("price_date").isin([day for day in days if day is not None])
    if None in days:
        touched = touched | F.col("price_date").isNull()
    write_days(cut_lineage(upsert(read_history(spark, path).filter(touched), new)), path)


def archive_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Store the landed archive by date, merge today's mapped prices into it, and read it back."""
    path = work_dir(spark, "price-history")
    write_days(clean_archive(by_day(Tables(spark, base).price_archive)), f"{path}/history")
    merge_days(spark, f"{path}/history", todays_prices(spark, base, path))
    return read_history(spark, f"{path}/history").select(*HISTORY_COLUMNS)


def write_history(df: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Write history partitioned by ``price_date``; only the partitions present in ``df`` are replaced.

    With dynamic partition overwrite a rerun of the same day replaces that
    day's folder at job commit, so a stopped run leaves the stored table as
    it was and never duplicates a day.
    """
    out = df.select(*HISTORY_COLUMNS)
    if days is not None:
        out = out.filter(F.col("price_date").isin(*days))
    # Rebalanced on the date: adaptive execution splits a large day over several tasks and packs small days
    # together, so each day gets a few well-sized files instead of one per upstream task.
    write_days(out.hint("rebalance", "price_date"), path)


def write_days(rows: DataFrame, path: str) -> None:
    """Write history rows that already lie by day, replacing the days that they have."""
    (rows.select(*HISTORY_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("price_date").parquet(path))


def read_history(spark: SparkSession, path: str, since: str | None = None) -> DataFrame:
    """Read the stored history; a ``since`` bound prunes whole date partitions."""
    schema = SCHEMAS["price_archive"]
    df = spark.read.schema(schema).parquet(path)
    if since is not None:
        df = df.filter(F.col("price_date") >= F.lit(since))
    return df


def cutoff_date(as_of: str, days: int = 90) -> str:
    """The first day kept by a window of ``days`` days ending on ``as_of`` (ISO dates)."""
    return (dt.date.fromisoformat(as_of) - dt.timedelta(days=days)).isoformat()


def window_rows(history: DataFrame, as_of: str = "2026-12-31", days: int = 90) -> DataFrame:
    """Rows on or after ``as_of - days``, null prices dropped, one row per key (greatest price)."""
    return clean_archive(history.filter(F.col("price_date") >= F.lit(cutoff_date(as_of, days))))


def expired_dates(history: DataFrame, as_of: str = "2026-12-31", days: int = 90) -> DataFrame:
    """Sorted distinct dates before the cutoff: the partitions a pruned copy leaves out."""
    return (history.filter(F.col("price_date") < F.lit(cutoff_date(as_of, days)))
            .select("price_date").distinct().orderBy("price_date"))


def ninety_day_window(spark: SparkSession, base: str, as_of: str = "2026-12-31", days: int = 90) -> DataFrame:
    """Store the archive's 90-day window by date, without the expired days, and read it back.

    The expired days are listed in a table of their own, ``expired-days``, beside the stored window.
    """
    root, archive = work_dir(spark, "price-window"), Tables(spark, base).price_archive
    expired_dates(archive, as_of, days).write.parquet(f"{root}/expired-days")
    write_history(window_rows(archive, as_of, days), f"{root}/window")
    return read_history(spark, f"{root}/window").select(*HISTORY_COLUMNS)


def sorted_map(key: str, value: str) -> F.Column:
    """Aggregate: a map of ``key -> value`` with entries in ascending key order (values may be maps)."""
    entries = F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v")))
    ordered = F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))
    return F.map_from_entries(ordered)


def nest_prices(rows: DataFrame) -> DataFrame:
    """Per uuid: source > provider > {buylist, currency, retail} > finish > date > price, as JSON.

    The rows are hash-partitioned by uuid once; every later aggregate groups by
    uuid plus more columns, so Spark reuses that partitioning and adds no
    shuffle.  Keys and dates are sorted; buylist and retail are always present.
    """
    empty = F.create_map().cast("map<string, map<string, double>>")
    r = rows.filter(F.col("price").isNotNull()).repartition("uuid")
    by_finish = r.groupBy("uuid", "source", "provider", "price_type", "finish").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("price_date", "price")))).alias("dates"),
        F.min("currency").alias("_cur"))
    by_type = by_finish.groupBy("uuid", "source", "provider", "price_type").agg(
        sorted_map("finish", "dates").alias("finishes"),
        F.min("_cur").alias("_cur"))
    by_provider = by_type.groupBy("uuid", "source", "provider").agg(
        F.struct(
            F.coalesce(F.first(F.when(F.col("price_type") == "buylist", F.col("finishes")), ignorenulls=True), empty).alias("buylist"),
            F.min("_cur").alias("currency"),
            F.coalesce(F.first(F.when(F.col("price_type") == "retail", F.col("finishes")), ignorenulls=True), empty).alias("retail"),
        ).alias("doc"))
    by_source = by_provider.groupBy("uuid", "source").agg(
        sorted_map("provider", "doc").alias("providers"))
    per_uuid = by_source.groupBy("uuid").agg(
        sorted_map("source", "providers").alias("prices"))
    return per_uuid.select("uuid", F.to_json("prices").alias("prices_json"))


def nested_price_document(spark: SparkSession, base: str) -> DataFrame:
    """Nested price document per uuid over the 90-day window of the archive."""
    return nest_prices(window_rows(Tables(spark, base).price_archive))


PRICE_DOC_SCHEMA = ("map<string, map<string, struct<buylist: map<string, map<string, double>>, currency: string, "
                    "retail: map<string, map<string, double>>>>>")


def flatten_prices(docs: DataFrame) -> DataFrame:
    """Inverse of :func:`nest_prices`: one row per leaf price; null prices skipped, currency defaults to USD."""
    d = docs.select("uuid", F.from_json("prices_json", PRICE_DOC_SCHEMA).alias("m"))
    s = d.select("uuid", F.explode("m").alias("source", "pm"))
    p = s.select("uuid", "source", F.explode("pm").alias("provider", "doc"))
    t = p.select("uuid", "source", "provider", F.coalesce(F.col("doc.currency"), F.lit("USD")).alias("currency"),
                 F.explode(F.map_concat(
                     F.map_from_arrays(F.array(F.lit("buylist")), F.array(F.col("doc.buylist"))),
                     F.map_from_arrays(F.array(F.lit("retail")), F.array(F.col("doc.retail"))))).alias("price_type", "fm"))
    f = t.select("uuid", "source", "provider", "currency", "price_type", F.explode("fm").alias("finish", "dm"))
    rows = f.select("uuid", "source", "provider", "currency", "price_type", "finish",
                    F.explode("dm").alias("price_date", "price"))
    return rows.filter(F.col("price").isNotNull()).select(*HISTORY_COLUMNS)


def flatten_price_document(spark: SparkSession, base: str) -> DataFrame:
    """The nested price documents flattened back to eight-column rows."""
    return flatten_prices(nested_price_document(spark, base))


def store_day(spark: SparkSession, rows: DataFrame, path: str, day: str) -> DataFrame:
    """Replace the stored partition of ``day`` with ``rows`` of that day and read it back."""
    write_history(rows, path, days=[day])
    return read_history(spark, path).filter(F.col("price_date") == F.lit(day)).select(*HISTORY_COLUMNS)


def restart_price_day(spark: SparkSession, base: str, day: str = "2026-12-15") -> DataFrame:
    """Write one day into a date-partitioned table twice (a rerun) and read that day back."""
    archive = Tables(spark, base).price_archive
    path = work_dir(spark, "price-day")
    write_history(archive, path)
    store_day(spark, archive, path, day)
    return store_day(spark, archive, path, day)


def price_history_build(spark: SparkSession, base: str, as_of: str = "2026-12-31", days: int = 90) -> DataFrame:
    """Daily job: map today's quotes, merge them into the archive by date, and nest the 90-day window per uuid.

    The window is read from the stored history, of which days before it are never opened.
    """
    root = work_dir(spark, "price-build")
    write_days(clean_archive(by_day(Tables(spark, base).price_archive)), f"{root}/history")
    merge_days(spark, f"{root}/history", todays_prices(spark, base, root))
    docs = nest_prices(read_history(spark, f"{root}/history", since=cutoff_date(as_of, days)))
    docs.write.mode("overwrite").parquet(f"{root}/documents")
    return spark.read.parquet(f"{root}/documents")


def listing_ids_by_finish(spark: SparkSession, base: str) -> DataFrame:
    """One row per printing with its highest vendor listing id of each finish; etched goes before foil."""
    listings = Tables(spark, base).vendor_listings.filter("printing_id is not null")
    finish = (F.when(F.contains("variation", F.lit("Foil Etched")), "etched")
              .when(F.lower("is_foil") == "true", "foil").otherwise("nonfoil"))
    highest = [F.max(F.when(finish == name, F.col("listing_id"))).cast("string").alias(f"{name}_id")
               for name in ("nonfoil", "foil", "etched")]
    return listings.groupBy("printing_id").agg(*highest)

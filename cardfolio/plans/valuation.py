"""What sealed boosters and preconstructed decks are worth, from the price archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardfolio.operators import items as I
from cardfolio.plans import decks as D
from cardfolio.plans import items as P
from cardfolio.plans import prices as PR
from cardfolio.plans import releases as R
from cardfolio.sources.tables import Tables

PRICED_BOARDS = ("main_board", "side_board", "commander")


def retail_prices(archive: DataFrame, provider: str) -> DataFrame:
    """One vendor's retail prices of paper items: the greatest per (uuid, finish, price_date)."""
    rows = archive.filter((F.col("source") == "paper") & (F.col("price_type") == "retail")
                          & (F.col("provider") == provider) & F.col("price").isNotNull())
    return rows.groupBy("uuid", "finish", "price_date").agg(F.max("price").alias("price"))


def booster_draws(boosters: DataFrame) -> DataFrame:
    """Expected number of cards drawn from each sheet (``draws``) when one booster is opened.

    ``boosters`` holds each booster's configuration in ``b``.  A layout is drawn in proportion to its weight.
    """
    def weight(layout: Column) -> Column:
        return F.coalesce(layout["weight"], F.lit(1)).cast("double")

    total = F.aggregate(F.transform("b.boosters", weight), F.lit(0.0), lambda a, w: a + w)
    layouts = boosters.select("set_code", "booster", total.alias("total"), F.explode("b.boosters").alias("layout"))
    drawn = layouts.select("set_code", "booster", F.try_divide(weight(F.col("layout")), "total").alias("chance"),
                           F.explode("layout.contents").alias("sheet", "n"))
    return drawn.groupBy("set_code", "booster", "sheet").agg(F.sum(F.col("chance") * F.col("n")).alias("draws"))


def expected_values(rs: DataFrame, archive: DataFrame, provider: str = "northmarket",
                    as_of: str = "2026-12-31") -> DataFrame:
    """Per booster: expected number of cards, their expected price, and the share of them that has a price.

    A card counts with its last price up to ``as_of``, on foil sheets that of its foil version.
    """
    boosters = rs.select("set_code", "booster_json").distinct().select(
        "set_code", F.explode(F.from_json("booster_json", R.BOOSTER_SCHEMA)).alias("booster", "b"))
    finish = F.when(F.col("s.foil"), "foil").otherwise("normal")
    cards = boosters.select("set_code", "booster", F.explode("b.sheets").alias("sheet", "s")).select(
        "set_code", "booster", "sheet", finish.alias("finish"), F.explode("s.cards").alias("uuid", "weight"))
    last = retail_prices(archive.filter(F.col("price_date") <= as_of), provider).groupBy("uuid", "finish").agg(
        F.max_by("price", "price_date").alias("price"))
    weight = F.col("weight").cast("double")
    sheets = cards.join(last, ["uuid", "finish"], "left").groupBy("set_code", "booster", "sheet").agg(
        F.try_divide(F.sum(weight * F.coalesce("price", F.lit(0.0))), F.sum(weight)).alias("card_price"),
        F.try_divide(F.sum(F.when(F.col("price").isNotNull(), weight).otherwise(0.0)), F.sum(weight)).alias("priced"))
    drawn = booster_draws(boosters).join(sheets.filter("card_price is not null"), ["set_code", "booster", "sheet"])
    sums = drawn.groupBy("set_code", "booster").agg(
        F.sum("draws").alias("n"), F.sum(F.col("draws") * F.col("card_price")).alias("price"),
        F.sum(F.col("draws") * F.col("priced")).alias("n_priced"))
    return boosters.select("set_code", "booster").distinct().join(sums, ["set_code", "booster"], "left").select(
        "set_code", "booster", F.coalesce("n", F.lit(0.0)).alias("n_cards"),
        F.coalesce("price", F.lit(0.0)).alias("expected_price"), F.try_divide("n_priced", "n").alias("priced_share"))


def pack_expected_value(spark: SparkSession, base: str) -> DataFrame:
    """Expected market value of opening one booster of each release and type."""
    t = Tables(spark, base)
    return expected_values(t.release_sets, t.price_archive)


def deck_values(decks: DataFrame, archive: DataFrame, provider: str = "northmarket") -> DataFrame:
    """Each deck's total price on every day with prices; a card keeps its last known price.

    Only the days on which a card's price changes are joined to the decks, as differences; a running sum over the days
    of a deck gives its totals.  Sums are exact to eight decimals.
    """
    finish = F.when(F.col("is_etched"), "etched").when(F.col("is_foil"), "foil").otherwise("normal")
    entries = D.stack_boards(decks.select("deck_name", *PRICED_BOARDS), PRICED_BOARDS).groupBy(
        "deck_name", "uuid", finish.alias("finish")).agg(
        F.sum(F.coalesce("count", F.lit(1))).alias("cards"), F.count(F.lit(1)).alias("entries"))
    prices = retail_prices(archive, provider).withColumn("price", F.col("price").cast("decimal(20,8)"))
    before = F.lag("price").over(Window.partitionBy("uuid", "finish").orderBy("price_date"))
    changes = prices.withColumn("before", before).filter("before is null or before <> price")
    is_first = F.col("before").isNull()
    steps = entries.join(changes, ["uuid", "finish"]).groupBy("deck_name", "price_date").agg(
        F.sum((F.col("price") - F.coalesce("before", F.lit(0))) * F.col("cards").cast("decimal(12,0)")).alias("price_step"),
        F.sum(F.when(is_first, F.col("cards")).otherwise(0)).alias("cards_step"),
        F.sum(F.when(is_first, F.col("entries")).otherwise(0)).alias("entries_step"))
    sizes = decks.select("deck_name").distinct().join(
        entries.groupBy("deck_name").agg(F.sum("cards").alias("n_cards")), "deck_name", "left")
    # The result has a row for each deck and day.  Days are few, so their sorted list goes to every deck.
    days = prices.select("price_date").distinct().agg(F.array_sort(F.collect_list("price_date")).alias("days"))
    calendar = sizes.join(F.broadcast(days)).select("deck_name", "n_cards", F.explode("days").alias("price_date"))
    so_far = Window.partitionBy("deck_name").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = calendar.join(steps, ["deck_name", "price_date"], "left").select(
        "deck_name", "price_date", "n_cards", *[F.sum(c).over(so_far).alias(c) for c in ("price_step", "cards_step", "entries_step")])
    return totals.select(
        "deck_name", "price_date", F.when(F.col("entries_step") > 0, F.col("price_step").cast("double")).alias("total_price"),
        F.coalesce("n_cards", F.lit(0)).alias("n_cards"), F.coalesce("cards_step", F.lit(0)).alias("n_priced"))


def deck_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Total price of every preconstructed deck on every archived day."""
    t = Tables(spark, base)
    return deck_values(t.deck_lists, t.price_archive)


def cheapest(archive: DataFrame, items: DataFrame, as_of: str = "2026-12-31", currency: str = "USD", days: int = 90) -> DataFrame:
    """Per canonical entity, the lowest current retail price of any of its printings, finishes and vendors.

    A price is current if it is the last one of its printing, vendor and finish in the ``days`` up to ``as_of``.  Among
    equal prices the later one counts, then the smaller id.  Prices are reduced to one per printing before the join.
    """
    offers = archive.filter(
        (F.col("source") == "paper") & (F.col("price_type") == "retail") & (F.upper("currency") == currency.upper())
        & (F.col("price") > 0) & F.col("price_date").between(PR.cutoff_date(as_of, days), as_of))
    current = offers.groupBy("uuid", "provider", "finish").agg(F.max(F.struct("price_date", "price")).alias("last"))
    age = F.datediff(F.lit(as_of), F.to_date("last.price_date"))
    lowest = current.groupBy("uuid").agg(F.min(F.struct(
        F.col("last.price"), age.alias("age"), "provider", "finish", F.col("last.price_date"))).alias("offer"))
    printings = items.filter("oracle_id is not null").select(
        "oracle_id", "id", F.upper("set_code").alias("set_code"), I.printing_uuid("id").alias("uuid"))
    best = printings.join(lowest, "uuid").groupBy("oracle_id").agg(F.min(F.struct(
        "offer.price", "offer.age", "id", "offer.provider", "offer.finish", "set_code", "offer.price_date")).alias("b"))
    return best.select("oracle_id", "b.id", "b.set_code", "b.provider", "b.finish", "b.price_date", "b.price")


def cheapest_printings(spark: SparkSession, base: str) -> DataFrame:
    """The cheapest way to buy each canonical entity today."""
    return cheapest(Tables(spark, base).price_archive, P.current(spark, base))

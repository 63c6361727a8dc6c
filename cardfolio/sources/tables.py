"""Readers for the landed catalog tables.

Each landed table has an explicit schema here, so a job never depends on
schema inference and a drifting feed fails at read time instead of deep inside
a plan.  ``read_table`` reads ``<base>/<name>.parquet``; Catalyst prunes the
columns and pushes the filters a job uses into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FACE = (
    "struct<name:string, mana_cost:string, type_line:string, oracle_text:string, colors:array<string>, "
    "power:string, toughness:string, flavor_text:string, watermark:string, illustration_id:string, "
    "oracle_id:string, printed_name:string>"
)
_PART = "struct<id:string, component:string, name:string, type_line:string>"
_LEGALITIES = (
    "struct<standard:string, pioneer:string, modern:string, legacy:string, vintage:string, "
    "commander:string, pauper:string>"
)
_DECK_ENTRY = "array<struct<uuid:string, count:bigint, is_foil:boolean, is_etched:boolean>>"

SCHEMAS: dict[str, str] = {
    "card_feed": (
        "id string, oracle_id string, name string, lang string, set_code string, collector_number string, "
        "released_at string, layout string, rarity string, type_line string, oracle_text string, "
        "mana_cost string, cmc double, power string, toughness string, colors array<string>, "
        "color_identity array<string>, finishes array<string>, games array<string>, keywords array<string>, "
        "promo_types array<string>, frame_effects array<string>, multiverse_ids array<bigint>, "
        "market_product_id bigint, eu_market_id bigint, mtgo_id bigint, illustration_id string, artist string, "
        "border_color string, frame string, booster boolean, printed_name string, watermark string, "
        f"legalities {_LEGALITIES}, all_parts array<{_PART}>, card_faces array<{_FACE}>, updated_at timestamp"
    ),
    "release_sets": (
        "set_code string, set_name string, set_type string, release_date string, parent_code string, "
        "token_set_code string, keyrune_code string, is_foil_only boolean, is_online_only boolean, "
        "printed_size bigint, legal_from string, legal_until string, translations map<string,string>, "
        "booster_json string"
    ),
    "vendor_catalog": (
        "product_id bigint, name string, group_id bigint, group_name string, extended_number string, url string, "
        "skus array<struct<sku_id:bigint, language_id:bigint, printing_id:bigint, condition_id:bigint>>, "
        "modified_on timestamp"
    ),
    "price_feed": (
        "provider string, source_id string, sub_type string, price_kind string, price_text string, "
        "price_cents bigint, quantity bigint, currency string, quote_date date, received_at timestamp"
    ),
    "price_archive": (
        "uuid string, price_date string, source string, provider string, price_type string, finish string, "
        "price double, currency string"
    ),
    "card_rulings": "oracle_id string, published_at string, source string, comment string",
    "deck_lists": (
        "set_code string, deck_name string, deck_type string, release_date string, source_set_codes array<string>, "
        f"main_board {_DECK_ENTRY}, side_board {_DECK_ENTRY}, commander {_DECK_ENTRY}, "
        f"display_commander {_DECK_ENTRY}, tokens {_DECK_ENTRY}, planes {_DECK_ENTRY}, schemes {_DECK_ENTRY}"
    ),
    "sealed_products": (
        "set_code string, product_name string, category string, subtype string, release_date string, "
        "vendor_product_id bigint"
    ),
    "sealed_contents": (
        "set_code string, product_name string, content_type string, ref_set string, ref_name string, "
        "ref_number string, ref_code string, count bigint, foil boolean, "
        "options array<struct<chance:bigint, contents:array<struct<content_type:string, ref_set:string, "
        "ref_name:string, ref_number:string, count:bigint>>>>, declared_weight bigint"
    ),
    "field_patches": (
        "target_id string, side string, field string, mode string, value_json string, patched_at timestamp"
    ),
    "legacy_uuids": "source_id string, side string, legacy_uuid string",
    "language_codes": "code string, language string, is_current boolean",
    "vendor_listings": (
        "listing_id bigint, printing_id string, name string, variation string, is_foil string, url string"
    ),
    "product_definitions": "set_code string, definition_json string",
    "release_pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}


def table_path(base: str, name: str) -> str:
    """Path of landed table ``name`` in folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, explicit_schema: bool = True) -> DataFrame:
    """Read landed table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    if explicit_schema and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, base).card_feed``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

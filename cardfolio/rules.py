"""Default rule tables of the card catalog.

These are the domain constants the operators take as defaults.  Every operator
accepts its table as a parameter, so a different catalog can pass its own.
"""

from __future__ import annotations

# Colour letters in their canonical order (white, blue, black, red, green).
COLOR_ORDER = ("W", "U", "B", "R", "G")

# Side letters of the parts of a multi-part item, by 0-based part index.
SIDE_LETTERS = ("a", "b", "c", "d", "e")

# Finish ranking: unknown finishes sort after these, alphabetically.
FINISH_ORDER = ("nonfoil", "foil", "etched", "signed")

# Multi-character ASCII folds, applied before the single-character table.
ASCII_EXPANSIONS = (("Æ", "AE"), ("æ", "ae"), ("ß", "ss"))

# Single-character ASCII folds: Latin letters with diacritics and their base letter.
ASCII_FOLD_FROM = "áàâäãåéèêëíìîïóòôöõúùûüñçÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
ASCII_FOLD_TO = "aaaaaaeeeeiiiiooooouuuuncAAAAAAEEEEIIIIOOOOOUUUUNC"

# Words of the left half of a type line that are supertypes.
SUPERTYPES = ("Basic", "Host", "Legendary", "Ongoing", "Snow", "World")

# Subtypes made of more than one word, kept whole when a type line is split.
MULTI_WORD_SUBTYPES = ("Time Lord",)

# Layouts whose parts carry their own face name.
FACE_NAME_LAYOUTS = (
    "split",
    "transform",
    "modal_dfc",
    "adventure",
    "flip",
    "aftermath",
    "meld",
    "reversible_card",
)

# Layouts whose part colours come from the part's own cost.
COST_COLOR_LAYOUTS = ("split", "aftermath")

# Layouts whose mana value is the part's own score.
FACE_MANA_VALUE_LAYOUTS = ("modal_dfc", "reversible_card")

# Layouts and type lines that make an item an auxiliary token.
TOKEN_LAYOUTS = ("token", "double_faced_token", "emblem")
TOKEN_TYPE_LINES = ("Dungeon", "Card")

# Play formats carried in the legality struct.
FORMATS = ("standard", "pioneer", "modern", "legacy", "vintage", "commander", "pauper")

# Formats carried on canonical entities.
CANONICAL_FORMATS = ("standard", "modern", "legacy", "vintage", "commander", "pauper")

# Release types whose items all need a status for a release to count as fully rated.
RATED_SET_TYPES = ("expansion", "core", "draft_innovation", "commander", "masters")

# Release types never added as same-day children of a requested release.
SCOPE_EXCLUDED_TYPES = ("token", "memorabilia")

# Vendor SKU code tables.
SKU_LANGUAGES = {
    1: "ENGLISH",
    2: "CHINESE SIMPLIFIED",
    3: "CHINESE TRADITIONAL",
    4: "FRENCH",
    5: "GERMAN",
    6: "ITALIAN",
    7: "JAPANESE",
}
SKU_PRINTINGS = {1: "NON FOIL", 2: "FOIL"}
SKU_CONDITIONS = {
    1: "NEAR MINT",
    2: "LIGHTLY PLAYED",
    3: "MODERATELY PLAYED",
    4: "HEAVILY PLAYED",
    5: "DAMAGED",
}

# Deck boards, in output order.
DECK_BOARDS = ("main_board", "side_board", "commander", "display_commander", "tokens", "planes", "schemes")

# Sealed content kinds.
CONTENT_TYPES = ("card", "pack", "deck", "sealed", "variable", "other")

# Booster pools: pool name and (rarity, weight) members.
BOOSTER_POOLS = (
    ("common", (("common", 1),)),
    ("uncommon", (("uncommon", 1),)),
    ("rare", (("rare", 2), ("mythic", 1))),
)

# Cards that a draft pack takes from each pool.
DRAFT_PACK = {"rare": 1, "uncommon": 3, "common": 10, "basic_land": 1}

# What every item must fulfil: path, reason, allowed values.
ITEM_MODEL = (
    *((path, "required") for path in ("name", "cmc", "finishes", "card_faces.name", "card_faces.mana_cost", "all_parts.id",
                                      "all_parts.name")),
    ("rarity", "allowed", ("common", "uncommon", "rare", "mythic", "special", "bonus")),
    ("border_color", "allowed", ("black", "white", "borderless", "silver", "gold")),
    ("finishes", "allowed", ("foil", "nonfoil", "etched", "glossy")),
    ("all_parts.component", "allowed", ("token", "meld_part", "meld_result", "combo_piece")),
    ("legalities.vintage", "allowed", ("legal", "not_legal", "restricted", "banned")),
)

# Lead-ins of prose lists in rules documents.
PROSE_LIST_LEADS = ("supertypes", "card types", "artifact types")

# Base URL of short purchase links and of the euro market's product pages.
LINK_BASE_URL = "https://links.example/links/"
EU_MARKET_PRODUCT_URL = "https://market.example/product/"

# Formats in which an item can be the leader, as SQL conditions on a part; later ones may use earlier ones.
LEADER_CONDITIONS = {
    "oathbreaker": "type_line like '%Planeswalker%'",
    "commander": "oracle_text like '%can be your commander%' or (coalesce(side, 'a') = 'a' "
                 "and type_line like '%Legendary%' and (type_line like '%Creature%' "
                 "or (type_line rlike 'Vehicle|Spacecraft' and power is not null)))",
    "pauper_commander": "rarity = 'uncommon' and coalesce(side, 'a') = 'a' "
                        "and type_line rlike 'Creature|Vehicle|Spacecraft'",
    "predh": "commander and lower(statuses['predh']) = 'legal'",
    "brawl": "is_active and (commander or oathbreaker)",
}

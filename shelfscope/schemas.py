"""Fixed table contracts: the market feed, the decision table, the report and the eligibility report.

Codes are zero-padded strings everywhere and are never inferred as numbers, so every text source is
read against one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

from shelfscope.config import DECISION_COMPETITORS

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


# The 37 columns of the competitor market feed, in file order. Every feed number is a double.
MARKET_COLUMNS: list[tuple[str, T.DataType]] = [
    ("division_nbr", S), ("item_nbr", S), ("div_item", S), ("manufacturer", S), ("product_name", S),
    ("sku", S), ("price_match_all_items", S), ("price_match_url", S), ("price_match_avail", S),
    ("price_match_incart", S), ("min_max_diff_pct", D), ("amazon_price_match", D), ("final_all", D),
    ("item_condition", S), ("min2_min1_delta_pct", D), ("avg_price", D), ("final1", D), ("final_price", D),
    ("min1", D), ("min2", D), ("min2_min1", D), ("blank2", S), ("max_price", D), ("count", D),
    ("avg_min_min1", D), ("avg_div_min1", D), ("abt_electronics_us_price", D),
    ("amazon_marketplace_us_price", D), ("amazon_us_price", D), ("ashley_furniture", D),
    ("bestbuy_us_price", D), ("costco_us_price", D), ("home_depot_us_price", D), ("jc_penney_us_price", D),
    ("lowes_us_price", D), ("menards_us_price", D), ("sears_us_price", D),
]
MARKET_SCHEMA = struct(MARKET_COLUMNS)
MARKET_NUMERIC = [name for name, dtype in MARKET_COLUMNS if dtype == D]

# The 50 columns of the decision table, in stored order.
DECISION_COLUMNS: list[tuple[str, T.DataType]] = (
    [
        ("store_group", S), ("division_nbr", S), ("item_nbr", S), ("model_nbr", S), ("current_store_nbr", S),
        ("ha_non_ha", S), ("region", S), ("district", S), ("location_city_desc", S), ("store_type", S),
        ("sku_nbr", S), ("sho_cost", D), ("snc_uid_cd", S), ("IMA_brand_name", S), ("ecom_item_desc", S),
        ("market_data_brand_name", S), ("market_item_desc", S), ("Current_Price_amt", D),
        ("regular_price_amt", D), ("min_market_price", D), ("avg_market_price", D),
        ("price_comp_amazon_or_other", S), ("price_diff_SHO_vs_market", D),
        ("percent_off_from_market_price", D), ("price_change_recommendation", S), ("price_after_rules", D),
        ("loss_value", D), ("adjusted_price_vs_cost", D), ("comments", S), ("price_match_incart", S),
        ("price_match_avail", S), ("price_match_url", S), ("price_match_competetor", S),
        ("item_condition", S),
    ]
    + [(name, D) for name in DECISION_COMPETITORS]
    + [("cadence_level_flg", S)]
    + [(f"outlier{i}", I) for i in range(1, 6)]
)
DECISION_SCHEMA = struct(DECISION_COLUMNS)
DECISION_NAMES = [name for name, _ in DECISION_COLUMNS]

# Columns of the report that are shown as text with '-' for a missing value.
REPORT_DASHED = (
    ["sho_cost", "price_diff_SHO_vs_market", "loss_value", "adj_price_vs_cost"]
    + list(DECISION_COMPETITORS)
    + ["cadence_level_flg"]
)

# The 45 columns of the recommendation report, in file order.
REPORT_COLUMNS: list[tuple[str, T.DataType]] = (
    [
        ("store_group", S), ("division_nbr", S), ("item_nbr", S), ("model_nbr", S), ("current_store_nbr", S),
        ("ha_non_ha", S), ("region", S), ("district", S), ("location_city_desc", S), ("store_type", S),
        ("sku_nbr", S), ("sho_cost", S), ("snc_uid_cd", S), ("IMA_brand_name", S), ("ecom_item_desc", S),
        ("market_data_brand_name", S), ("market_item_desc", S), ("Current_Price_amt", D),
        ("regular_price_amt", D), ("min_market_price", D), ("avg_market_price", D),
        ("price_comp_amazon_or_other", S), ("price_diff_SHO_vs_market", S),
        ("percent_off_from_market_price", D), ("price_change_recommendation", S), ("price_after_rules", D),
        ("loss_value", S), ("adj_price_vs_cost", S), ("comments", S), ("price_match_avail", S),
        ("price_match_incart", S), ("price_match_url", S), ("price_match_competetor", S),
        ("item_condition", S),
    ]
    + [(name, S) for name in DECISION_COMPETITORS]
    + [("cadence_level_flg", S)]
)
REPORT_NAMES = [name for name, _ in REPORT_COLUMNS]
# The report rows are unique on every column but the cost and the two margins computed from it.
REPORT_KEYS = [n for n in REPORT_NAMES if n not in ("sho_cost", "price_diff_SHO_vs_market", "adj_price_vs_cost")]

# The 13 columns of the eligibility report and its ten grouping keys.
ELIGIBILITY_KEYS = ["DIV_NO", "LN_NO", "SBL_NO", "CLS_NO", "ITM_NO", "SKU_NO", "LOC_NO", "PRD_STS", "AGE_IND", "prd_ds"]
ELIGIBILITY_NAMES = [
    "DIV_NO", "LN_NO", "SBL_NO", "CLS_NO", "ITM_NO", "SKU_NO", "LOC_NO", "PRD_STS", "AGE_IND",
    "COST_AMT", "CUR_SLL_PRC", "ON_HAND", "prd_ds",
]

# Columns of one unit snapshot row, as delivered.
UNIT_NAMES = [
    "snc_uid_cd", "division_nbr", "item_nbr", "line_nbr", "subline_nbr", "store_nbr", "sku_nbr",
    "transaction_nbr", "item_desc", "current_price_amt", "regular_price_amt", "cadence_level_flg",
    "active_flg", "store_unit_type_cd", "last_update_ts",
]

# Columns of one inventory history row, as delivered.
INVENTORY_NAMES = [
    "create_dt", "store_nbr", "division_nbr", "line_nbr", "subline_nbr", "class_nbr", "item_nbr",
    "sku_nbr", "status_cd", "age_cd", "item_desc", "current_sell_price_amt", "on_hand_qty", "load_ts",
]

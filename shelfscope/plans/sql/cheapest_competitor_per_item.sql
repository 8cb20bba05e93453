-- Lowest competitor price per item over all its market rows; ties go to the alphabetically first column.
WITH l AS (
  UNPIVOT (SELECT division_nbr, item_nbr, abt_electronics_us_price, amazon_marketplace_us_price, amazon_us_price,
      ashley_furniture, bestbuy_us_price, costco_us_price, home_depot_us_price, jc_penney_us_price,
      lowes_us_price, menards_us_price, sears_us_price FROM market_prices)
  ON COLUMNS(* EXCLUDE (division_nbr, item_nbr)) INTO NAME competitor VALUE price
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY division_nbr, item_nbr ORDER BY price, competitor) AS rn,
    COUNT(*) OVER (PARTITION BY division_nbr, item_nbr) AS offers
  FROM l WHERE price IS NOT NULL
)
SELECT division_nbr, item_nbr, competitor, price AS low_price, offers FROM r WHERE rn = 1
